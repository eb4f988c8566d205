"""Collocations: frequent phrases whose words occur together far more often than apart.

Phrases are counted by Rabin-Karp fingerprints. A phrase can only be frequent if its parts are, so
words are counted first, then pairs of frequent words, then longer phrases made of
frequent pairs; each pass adds up fingerprints per task before they are shuffled. Frequent
fingerprints pass from one pass to the next as a bit table of fixed size, whose rare false hits are
counted and dropped like any rare phrase. The last pass cuts the text of frequent phrases only, each
from the first place where a task meets it, compares all other places with that text, and counts by
text. Colliding fingerprints thus never merge two phrases.

Defined cases: a null language counts as ``und``; a null text has no words; repeated rows count each; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposcape.llm import rolling
from exposcape.llm.common import by_batch, written

MIN_COUNT = 100
MAX_WORDS = 5
#: Phrases listed per language.
LISTED = 2000
#: Bits of the table of frequent fingerprints, as a power of two (8 MB).
TABLE_BITS = 26
#: Every character that ends a piece of text becomes a full stop, a tab a blank, and A-Z lower case.
FOLDED = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r" + bytes(range(65, 91)), b" " + b"." * 9 + bytes(range(97, 123)))
BREAK = re.compile(rb"[ .]")
BLANKS = re.compile(rb" {2,}")
#: Bytes of text whose phrases are held at once.
TEXT_BYTES = 1 << 22
#: Distinct phrases that a task adds up before it passes them on (some 100 bytes each).
HELD_PHRASES = 500_000
#: Turns a word's fingerprint into the mark of a word that stands in a frequent pair.
PART_OF_PAIR = np.uint64(0x5851F42D4C957F2D)


def text_slices(batch: pa.RecordBatch):
    """``(language, folded text)`` of the rows of a batch, each language's texts joined and cut into slices at full stops."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
        texts.setdefault(lang, []).append((text or "").encode().translate(FOLDED))
    for lang, parts in texts.items():
        data, begin = b".".join(parts), 0
        while begin < len(data):
            end = data.find(b".", begin + TEXT_BYTES)
            end = len(data) if end < 0 else end
            yield lang, data[begin:end]
            begin = end


class Phrases:
    """The words of one slice and the fingerprints of its phrases, which depend on the language."""

    def __init__(self, lang: str, data: bytes):
        self.starts, self.ends, self.words = rolling.words(data, BREAK)
        stops = np.cumsum(np.frombuffer(data, dtype=np.uint8) == ord("."), dtype=np.int32)
        self.piece = stops[self.starts]
        self.lang = np.uint64(xxhash.xxh64_intdigest(lang.encode()))

    def of(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``count`` words, and whether each lies within one piece."""
        inside = self.piece[: max(len(self.piece) - count + 1, 0)] == self.piece[count - 1 :]
        return rolling.sequences(self.words, count) ^ self.lang, inside


def table_hits(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether the table may hold each fingerprint: each has two bits there."""
    bits = (len(table) * 8).bit_length() - 1
    cells = np.stack((prints >> np.uint64(64 - bits), prints >> np.uint64(64 - 2 * bits) & np.uint64((1 << bits) - 1)))
    return (table[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def table_of(frequent: DataFrame, table_bits: int) -> np.ndarray:
    """A bit table of the ``print`` column; what reaches the driver has the table's size at most, whatever the input."""
    cells = [F.shiftrightunsigned("print", 64 - table_bits * part).bitwiseAND(F.lit((1 << table_bits) - 1)) for part in (1, 2)]
    cell = F.col("cell")
    rows = frequent.select(F.explode(F.array(*cells)).alias("cell")).groupBy(F.shiftright(cell, 5).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), cell.bitwiseAND(F.lit(31)).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(1 << (table_bits - 5), dtype="<u4")
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint8)


def part_marks(words: np.ndarray) -> np.ndarray:
    return rolling.mixed(words ^ PART_OF_PAIR)


def frequent_table(docs: DataFrame, lengths: list[int], known: np.ndarray | None, min_count: int, table_bits: int, mark_parts: bool = False) -> np.ndarray:
    """The table of all phrases of the given lengths with at least ``min_count`` occurrences, joined with ``known``.

    Phrases of several words count only if ``known`` may hold their words and, beyond pairs, each pair of neighbours.
    With ``mark_parts``, words that stand in a frequent pair are marked in the table.
    """
    earlier = docs.sparkSession.sparkContext.broadcast(known)

    def work(batches):
        for batch in batches:
            for lang, data in text_slices(batch):
                phrases, found = Phrases(lang, data), []
                for length in lengths:
                    prints, possible = phrases.of(length)
                    if length > 1:
                        parts = min(length - 1, 2)
                        hits = table_hits(earlier.value, phrases.of(parts)[0])
                        for k in range(length - parts + 1):
                            possible = possible & hits[k : k + len(possible)]
                    found.append(prints[possible])
                counts = [np.ones(len(f), dtype=np.int64) for f in found]
                if mark_parts:
                    words, pairs = phrases.of(1)[0], np.flatnonzero(table_hits(earlier.value, phrases.of(2)[0]) & phrases.of(2)[1])
                    found.append(np.unique(part_marks(words[np.concatenate((pairs, pairs + 1))])))
                    counts.append(np.full(len(found[-1]), min_count))
                prints, group = np.unique(np.concatenate(found), return_inverse=True)
                sums = np.bincount(group, weights=np.concatenate(counts), minlength=len(prints)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(sums)], names=["print", "n"])

    counts = by_batch(docs, work, "print long, n long").groupBy("print").agg(F.sum("n").alias("n"))
    table = table_of(counts.where(F.col("n") >= min_count), table_bits)
    return table if known is None else table | known


def count_by_text(data: bytes, starts: np.ndarray, ends: np.ndarray, prints: np.ndarray) -> Counter[bytes]:
    """How often each text between ``starts`` and ``ends`` occurs; places of one fingerprint are compared with the first of them."""
    _, first, group, counts = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    lengths, model = ends - starts, first[group]
    shared = np.minimum(lengths, lengths[model])
    begins = np.cumsum(shared) - shared
    offset = np.arange(shared.sum()) - np.repeat(begins, shared)
    text = np.frombuffer(data, dtype=np.uint8)
    unlike = text[np.repeat(starts, shared) + offset] != text[np.repeat(starts[model], shared) + offset]
    other = np.flatnonzero((np.add.reduceat(unlike, begins, dtype=np.int64) > 0) | (lengths != lengths[model])) if len(starts) else first
    np.subtract.at(counts, group[other], 1)
    found = Counter(data[a:b] for a, b in zip(starts[other].tolist(), ends[other].tolist(), strict=True))
    for a, b, n in zip(starts[first].tolist(), ends[first].tolist(), counts.tolist(), strict=True):
        found[data[a:b]] += n
    return found


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, table_bits: int = TABLE_BITS) -> DataFrame:
    """``(lang, n_words, phrase, n)`` of every phrase of two words or more with at least ``min_count`` occurrences in its language.

    Words are listed if they stand in such a phrase; a few others may be among them.
    The row with ``n_words`` 0 counts all words of the language.
    """
    table = None
    for lengths in ([1], [2], list(range(3, max_words + 1))):
        table = frequent_table(docs, lengths, table, min_count, table_bits, mark_parts=lengths not in ([1], [2]))
    frequent = docs.sparkSession.sparkContext.broadcast(table)

    def rows(held):
        found = [(lang, length, text.decode(), n) for (lang, length), texts in held.items() for text, n in texts.items()]
        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int32(), pa.string(), pa.int64()), strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "n_words", "phrase", "n"])

    def work(batches):
        held: dict[tuple[str, int], Counter[bytes]] = {}
        for lang, data in (part for batch in batches for part in text_slices(batch)):
            data = BLANKS.sub(b" ", data)
            phrases = Phrases(lang, data)
            held.setdefault((lang, 0), Counter())[b""] += len(phrases.words)
            hits = None
            for length in range(1, max_words + 1):
                prints, inside = phrases.of(length)
                # Both phrases of one word less must be frequent too.
                # Words count only as parts of frequent pairs; most frequent words stand in none.
                hits = inside & table_hits(frequent.value, part_marks(prints) if length == 1 else prints) & (True if hits is None else hits[:-1] & hits[1:])
                at = np.flatnonzero(hits)
                held.setdefault((lang, length), Counter()).update(
                    count_by_text(data, phrases.starts[at], phrases.ends[at + length - 1], prints[at]))
            if sum(map(len, held.values())) > HELD_PHRASES:
                yield rows(held)
                held = {}
        if held:
            yield rows(held)

    # One task per core: every task passes on most frequent phrases, and both they and the parts of the input grow with the text.
    shares = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    counts = by_batch(shares, work, "lang string, n_words int, phrase string, n long").groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("n_words") == 0))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, contained_percent: int = 100,
                 listed: int = LISTED, table_bits: int = TABLE_BITS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``listed`` best phrases of two to ``max_words`` words per language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where ``1000 * a * n / (l * r)``, rounded down, is
    lowest, and ``n`` all words. A phrase is left out if a longer frequent one holds it in ``contained_percent`` of its occurrences.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = written(phrase_counts(texts, max_words, min_count, table_bits), "phrase-counts")
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.where("n_words > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    def part(begin, length):
        return F.array_join(F.slice("words", begin, length), " ")

    longer = phrases.where(F.size("words") > 2).select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("held")).select(
        "lang", "a", "words", "held", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("held") + 1)).alias("begin"))
    holders = longer.groupBy("lang", part(F.col("begin"), F.col("held")).alias("phrase")).agg(F.max("a").alias("longest"))
    free = phrases.join(holders, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (F.lit(100) * F.col("longest") < F.lit(contained_percent) * F.col("a")))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("rest"))
    known = lambda text, count: counts.where("n_words > 0").select("lang", F.col("phrase").alias(text), F.col("n").alias(count))
    scored = cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = lambda c: F.col(c).cast("decimal(18,0)")  # products have up to 38 digits
    score = F.call_function("div", exact("a") * (exact("total") * F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,0)"), exact("l") * exact("r"))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= listed).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
