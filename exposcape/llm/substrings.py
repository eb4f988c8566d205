"""Removal of passages that an earlier document already holds.

A window is a fixed number of consecutive words. Words of a document go if a window over them
also starts in a document with a smaller id. Few windows repeat, so two passes find them:

1. Every task adds its windows to a count-min sketch of fixed size; the merged sketch never
   counts a window too low. Windows are counted by their anchor, the least fingerprint
   among the shorter word sequences in them: equal windows have equal anchors, and
   neighbouring windows mostly share one, so the sketch holds fewer entries.
2. Only windows that the sketch has seen twice are grouped exactly, by fingerprints of 96 bits.

The sketch saves work and decides nothing: where a very large corpus fills it, more windows are
grouped exactly and the result stays the same. Whole copies are found by their texts beforehand and
send no windows at all.

Defined cases: a null text has no words; rows with a null id lose nothing and remove nothing; rows that
share an id never remove each other's words; an empty table gives an empty result.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcape.llm import rolling
from exposcape.llm.common import by_batch, written

WINDOW_WORDS = 13
#: Cells in each row of the sketch, as a power of two; the two rows take 2**(CELL_BITS - 2) bytes in every Python worker.
CELL_BITS = 27
BLANK = re.compile(rb"[\x20\x09-\x0D]")
#: Cells of the sketch that travel together.
PART_BITS = 16
#: Bytes of text whose windows are held at once; a longer text is taken alone.
TEXT_BYTES = 1 << 21


class Windows:
    """The windows of some texts: the text and place where each starts, its fingerprints and its anchor."""

    def __init__(self, texts: list[bytes], size: int):
        starts, _, prints = rolling.words(b"\n".join(texts), BLANK)
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        whole = text[: max(len(text) - size + 1, 0)] == text[size - 1 :]
        first = np.flatnonzero(np.diff(text, prepend=-1))
        self.text = text[: len(whole)][whole]
        self.place = np.flatnonzero(whole) - first[np.searchsorted(first, np.flatnonzero(whole), side="right") - 1]
        self.prints = [rolling.sequences(p, size)[whole] for p in (prints, rolling.mixed(prints + np.uint64(1)))]
        width = size // 2 + 1
        inner = rolling.sequences(prints, size - width + 1)
        self.anchor = rolling.mixed(np.lib.stride_tricks.sliding_window_view(inner, width).min(axis=1)[whole] if len(whole) else inner[:0])


def sketch_cells(anchors: np.ndarray, cell_bits: int) -> np.ndarray:
    """The cell of each anchor in each of the two rows; the second row follows the first."""
    shift = np.uint64(64 - cell_bits)
    return np.stack((anchors >> shift, (rolling.mixed(anchors) >> shift) + np.uint64(1 << cell_bits)))


def text_groups(batch: pa.RecordBatch):
    """The rows of a batch as ``(first row, UTF-8 texts)``, some megabytes at a time."""
    texts, first, held = [], 0, 0
    for row, text in enumerate(batch.column("text").to_pylist()):
        texts.append((text or "").encode())
        held += len(texts[-1])
        if held >= TEXT_BYTES:
            yield first, texts
            texts, first, held = [], row + 1, 0
    if texts:
        yield first, texts


def repeated_cells(docs: DataFrame, window_words: int, cell_bits: int) -> np.ndarray:
    """The merged sketch as one bit per cell: whether its count is two or more."""
    part_cells = 1 << min(PART_BITS, cell_bits)

    def count(batches):
        for batch in batches:
            for _, texts in text_groups(batch):
                found = Windows(texts, window_words)
                new = (np.diff(found.anchor, prepend=~found.anchor[:1]) != 0) | (np.diff(found.text, prepend=-1) != 0)
                cells, counts = np.unique(sketch_cells(found.anchor[new], cell_bits), return_counts=True)
                parts, begins = np.unique(cells // np.uint64(part_cells), return_index=True)
                inside = (cells % np.uint64(part_cells)).astype("<u2")
                held = [(once[c == 1].tobytes(), once[c > 1].tobytes()) for once, c in
                        zip(np.split(inside, begins[1:]), np.split(counts, begins[1:]), strict=True)] if len(parts) else []
                yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array([h[0] for h in held], pa.binary()),
                                                  pa.array([h[1] for h in held], pa.binary())], names=["part", "once", "more"])

    def merge(batches):
        part, counts = None, None

        def bits():
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])], names=["part", "bits"])

        for batch in batches:  # sorted, so that one part at a time is held
            for row in batch.to_pylist():
                if row["part"] != part:
                    if part is not None:
                        yield bits()
                    part, counts = row["part"], np.zeros(part_cells, dtype=np.uint8)
                for name, seen in (("once", 1), ("more", 2)):
                    cells = np.frombuffer(row[name], dtype="<u2")
                    counts[cells] = np.minimum(counts[cells] + seen, 2)
        if part is not None:
            yield bits()

    counted = by_batch(docs.select("text"), count, "part int, once binary, more binary")
    merged = by_batch(counted.repartition("part").sortWithinPartitions("part"), merge, "part int, bits binary")
    sketch = np.zeros((-(-(2 << cell_bits) // part_cells), -(-part_cells // 8)), dtype=np.uint8)
    for row in merged.toLocalIterator():  # as many bytes as the sketch has, whatever the input
        sketch[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return sketch.reshape(-1)


def suspected_windows(docs: DataFrame, window_words: int, cell_bits: int) -> DataFrame:
    """``(doc_id, place, high, low)``: the windows that the sketch has seen twice or more.

    ``place`` holds the document's ``tag`` in its upper half and the window's first word in its lower half.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window_words, cell_bits))

    def work(batches):
        twice = sketch.value
        for batch in batches:
            ids, tags = (batch.column(c).to_numpy() for c in ("doc_id", "tag"))
            for first, texts in text_groups(batch):
                found = Windows(texts, window_words)
                cells = sketch_cells(found.anchor, cell_bits)
                seen = (twice[cells >> np.uint64(3)] >> (np.uint64(7) - (cells & np.uint64(7))).astype(np.uint8) & 1).all(axis=0)
                rows = found.text[seen] + first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a) for a in (ids[rows], tags[rows] << 32 | found.place[seen], found.prints[0][seen].view(np.int64),
                                           (found.prints[1][seen] >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    names=["doc_id", "place", "high", "low"])

    return by_batch(docs.select("doc_id", "tag", "text"), work, "doc_id long, place long, high long, low int")


def repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS, cell_bits: int = CELL_BITS) -> DataFrame:
    """``(doc_id, tag, starts, ends)``: the word ranges of each document that stand in one with a smaller id.

    ``docs`` has ``doc_id``, ``text`` and ``tag``, a number of up to 31 bits that tells texts of one id apart.
    """
    docs = docs.where("doc_id IS NOT NULL")
    texts = docs.select("doc_id", "tag", F.md5(F.col("text").cast("binary")).alias("copy"))
    first = texts.groupBy("copy").agg(F.min("doc_id").alias("first_id"))
    copies = written(texts.join(first, "copy").where("doc_id > first_id").select("doc_id", "tag").distinct(), "whole-copies")
    # Not written: finding the windows again for the join costs less than storing them.
    windows = suspected_windows(docs.join(copies, ["doc_id", "tag"], "left_anti"), window_words, cell_bits)
    firsts = windows.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    # Written, so that adaptive execution can split the join at windows that very many documents hold.
    later = windows.join(written(firsts.drop("last_id"), "repeated-windows"), ["high", "low"]).where("doc_id > first_id")
    tag = F.shiftright("place", 32).alias("tag")
    places = later.groupBy("doc_id", tag).agg(F.collect_list(F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")).alias("places"))

    def join_up(batches):
        for batch in batches:
            starts, ends = [], []
            for places in batch.column("places"):
                at = np.sort(places.values.to_numpy())
                gaps = np.flatnonzero(np.diff(at) > window_words)
                starts.append(at[np.concatenate(([0], gaps + 1))])
                ends.append(at[np.concatenate((gaps, [len(at) - 1]))] + window_words)
            spans = [pa.array(s, pa.list_(pa.int32())) for s in (starts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), *spans], names=["doc_id", "tag", "starts", "ends"])

    everything = [F.array(F.lit(n)).alias(name) for n, name in ((0, "starts"), ((1 << 31) - 1, "ends"))]
    return by_batch(places, join_up, "doc_id long, tag long, starts array<int>, ends array<int>").unionByName(
        copies.select("doc_id", "tag", *everything))


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, cell_bits: int = CELL_BITS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each document's words that stay, joined by one blank."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("tag", F.shiftrightunsigned(F.xxhash64("text"), 33))
    spans = written(repeated_spans(docs, window_words, cell_bits), "repeated-spans")

    def work(batches):
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends")), strict=True):
                words = text.encode().split()  # for bytes: ASCII white space
                n_words.append(len(words))
                if starts and len(words) >= window_words:
                    words = [w for a, b in zip([0, *ends], [*starts, len(words)], strict=True) for w in words[a:b]]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    return by_batch(docs.join(spans.hint("shuffle_hash"), ["doc_id", "tag"], "left").select("doc_id", "text", "starts", "ends"), work,
                    "doc_id long, n_words long, n_removed long, kept string")
