"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per bit position that is set in over half of the
document's shingle hashes. Fingerprints within ``max_bits`` bits link, and
linked documents form a group. Links are found without comparing all pairs:
the 64 bits are cut into segments so few that two close fingerprints must agree
in one segment up to a single bit; each fingerprint looks up the small Hamming
ball around its own segment values and the full distance is verified on every match.

Defined cases: a null or empty text has fingerprint zero and links like any
other; a text with fewer words than a shingle is hashed whole; repeated rows
of one id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposcape.llm.common import by_batch, written
from exposcape.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shingle hashes whose bits are counted at once; bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text, folding only A-Z to lower case."""
    words = text.lower().split()  # for bytes: A-Z, and ASCII white space
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shift = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - shift].tolist(), ends[shift:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed long."""

    def work(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", shingle_words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "fingerprint"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return by_batch(ids, work, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int, bool]]:
    """``(first bit, width, search one flipped bit)`` of each segment.

    With m = max_bits // 2 + 1 segments, two fingerprints within ``max_bits``
    cannot differ by two bits in each of the first ones and by one in each of the rest.
    """
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    near = max_bits - count + 1 if max_bits >= count else 0
    return [(a, b - a, i < near) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]


def _segment_values(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and segment: ``segment``, its ``value``, and the bits to flip in a search."""
    parts = [
        F.struct(F.lit(i).alias("segment"),
                 F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1)).alias("value"),
                 F.lit(width if near else 0).alias("flips"))
        for i, (first, width, near) in enumerate(_segments(max_bits))
    ]
    return prints.select("*", F.inline(F.array(*parts)))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join up all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``fingerprint`` values. Large groups of near copies
    would link almost every pair, so neighbours in each segment's sorted
    order are linked first; after that, only matches between fingerprints not yet
    joined are returned. No connection is lost, and no group is expanded into all its pairs.
    """
    apart = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))
    order = Window.partitionBy("segment", "value").orderBy("fingerprint")
    first = (_segment_values(prints, max_bits).select("segment", "value", F.col("fingerprint").alias("a"), "fingerprint")
             .withColumn("b", F.lag("fingerprint").over(order)).where(apart("a", "b") <= max_bits).select("a", "b"))
    first = written(first, "near-neighbours")
    roots = connected_components(first)
    joined = written(prints.join(roots, prints["fingerprint"] == roots["node"], "left")
                     .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")), "joined-fingerprints")

    table = _segment_values(joined, max_bits)
    # Setting one clear bit finds each pair that differs in that bit from one side only.
    ball = F.array_distinct(F.concat(F.array("value"), F.when(
        F.col("flips") > 0, F.transform(F.sequence(F.lit(0), F.col("flips") - 1),
                                        lambda i: F.col("value").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    ).otherwise(F.array().cast("array<bigint>"))))
    searches = table.select("segment", F.explode(ball).alias("value"), F.col("fingerprint").alias("a"), F.col("root").alias("a_root"))
    matches = searches.join(table.select("segment", "value", F.col("fingerprint").alias("b"), F.col("root").alias("b_root")),
                            ["segment", "value"])
    later = matches.where((F.col("a_root") != F.col("b_root")) & (apart("a", "b") <= max_bits))
    return first.unionByName(later.select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``; the component is the smallest doc_id reachable by links."""
    found = written(fingerprints(docs, shingle_words), "fingerprints")
    prints = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = written(connected_components(close_pairs(prints.select("fingerprint"), max_bits)), "fingerprint-roots")
    linked = prints.join(roots, prints["fingerprint"] == roots["node"])
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = roots.join(smallest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    labels = written(prints.join(labels, "fingerprint", "left")
                     .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "fingerprint-labels")
    return found.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those that follow another of their group; rows with a null id stay."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    later = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "later-copies")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
