"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Near words are found with Gram matrices. Each word is a vector of letter counts, and the
matrix product of two blocks of words gives all squared distances between them at
once. One inserted, deleted or replaced letter changes the distance by at most two, so only
such pairs are compared letter by letter. Words are blocked by their length, and within
it by how their letters spread over a few groups; one edit leads only to the same or
an adjacent block. Busy blocks are cut into pieces of bounded size, and every pair of pieces is a
task's row of its own.

Defined cases: a null text has no words; repeated rows count each; words without a near
word keep null forms and are their own root; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcape.llm.common import by_batch, written

MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
#: Letters dealt to groups in order of their frequency in European languages, so that groups weigh about the same.
LETTER_GROUPS = ("eumé", "ndgó", "tcf", "alwz", "isbyè", "ohrpkvqxj")
#: Words multiplied with each other at once; bounds a task's memory.
PIECE_WORDS = 1500
#: Dimensions of the letter counts: letters that share one only make words look nearer.
DIMENSIONS = 32


def run_counts(docs: DataFrame, drop_share: int | None = None, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n)``: how often each run of Latin letters occurs in the texts, with A-Z folded to lower case.

    With ``drop_share`` d, one in d pairs of document and run loses a letter first, chosen by the crc32 of
    ``<doc_id>:<run>``: a repeatable way to put known misspellings into a corpus.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")

    def work(batches):
        for batch in batches:
            counts: Counter[str] = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = Counter(runs.findall((text or "").encode().lower().decode()))  # for bytes: only A-Z
                if drop_share:
                    start = zlib.crc32(f"{doc_id}:".encode())
                    for word in list(found):
                        chance = zlib.crc32(word.encode(), start)
                        if chance % drop_share == 0:
                            at = chance % len(word)
                            counts[word[:at] + word[at + 1 :]] += found.pop(word)
                counts.update(found)
            kept = {word: n for word, n in counts.items() if len(word) >= min_letters}
            yield pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return by_batch(texts, work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_block(word: Column) -> Column:
    """A word's length and its number of letters in each group."""
    inside = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in LETTER_GROUPS]
    return F.array(F.length(word) - sum(inside[1:], inside[0]), *inside)


def block_steps() -> list[list[int]]:
    """How a block changes, up to its direction, when one letter of a word is replaced or inserted."""
    groups = range(len(LETTER_GROUPS) + 1)
    inserted = [[int(g == i) for g in groups] for i in groups]
    replaced = [[int(g == i) - int(g == j) for g in groups] for i, j in combinations(groups, 2)]
    return [[0 for _ in groups], *inserted, *replaced]


def word_pieces(words: DataFrame, piece_words: int = PIECE_WORDS) -> DataFrame:
    """``(block, piece, size, letters, counts)``: the words of each block, joined up in pieces of about ``piece_words``."""
    blocked = words.select("word", "n", letter_block(F.col("word")).alias("block"))
    sizes = blocked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / piece_words).alias("pieces"))
    held = blocked.join(sizes, "block").groupBy("block", F.pmod(F.xxhash64("word"), "pieces").alias("piece")).agg(
        F.collect_list(F.struct("word", "n")).alias("held"))
    return held.select("block", "piece", F.length(F.col("held")[0]["word"]).alias("size"),
                       F.array_join("held.word", "").alias("letters"), F.col("held.n").alias("counts"))


def letters_of(joined: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The letters of equally long words, one row each, and their letter counts."""
    letters = np.frombuffer(joined.encode("latin-1"), dtype=np.uint8).reshape(-1, size)
    cells = np.arange(len(letters))[:, None] * DIMENSIONS + letters % DIMENSIONS
    counts = np.bincount(cells.reshape(-1), minlength=len(letters) * DIMENSIONS)
    return letters, counts.reshape(-1, DIMENSIONS).astype(np.float32)


def near_rows(short: tuple[np.ndarray, np.ndarray], long: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs that one edit apart; words of ``long`` have as many letters as those of ``short`` or one more."""
    (a, a_counts), (b, b_counts) = short, long
    products = a_counts @ b_counts.T
    products *= -2
    products += (a_counts**2).sum(axis=1)[:, None]
    products += (b_counts**2).sum(axis=1)
    left, right = np.nonzero(products <= 2)
    x, y = a[left], b[right]
    width = a.shape[1]
    ahead = np.logical_and.accumulate(x == y[:, :width], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate(x[:, ::-1] == y[:, ::-1][:, :width], axis=1).sum(axis=1)
    # Equal words share every letter in both directions; one edit leaves at most one letter unshared.
    same = (ahead == width) if b.shape[1] == width else False
    near = (ahead + behind >= b.shape[1] - 1) & ~np.asarray(same)
    return left[near], right[near]


def near_words(words: DataFrame, piece_words: int = PIECE_WORDS) -> DataFrame:
    """``(word, near, near_n)``: every pair of distinct ``words(word, n)`` one edit apart, in both directions."""
    pieces = written(word_pieces(words, piece_words), "word-pieces")
    steps = F.array(*[F.array(*[F.lit(x) for x in step]) for step in block_steps()])
    short = pieces.select(F.struct("block", "piece").alias("a_key"), *[F.col(c).alias(f"a_{c}") for c in ("size", "letters", "counts")],
                          F.explode(steps).alias("step"))
    short = short.withColumn("block", F.zip_with(F.col("a_key")["block"], "step", lambda x, s: x + s)).drop("step")
    joined = short.join(pieces, "block").where((F.col("a_key")["block"] != F.col("block")) | (F.col("a_key")["piece"] <= F.col("piece")))

    def work(batches):
        for batch in batches:
            for row in batch.to_pylist():
                short = letters_of(row["a_letters"], row["a_size"])
                long = letters_of(row["letters"], row["size"])
                left, right = near_rows(short, long)
                if row["itself"]:
                    left, right = left[left < right], right[left < right]
                if not len(left):
                    continue
                texts = [[joined[i * size : (i + 1) * size] for i in rows.tolist()] for joined, size, rows in
                         ((row["a_letters"], row["a_size"], left), (row["letters"], row["size"], right))]
                counts = [np.array(row["a_counts"])[left], np.array(row["counts"])[right]]
                yield pa.RecordBatch.from_arrays([pa.array(texts[0] + texts[1]), pa.array(texts[1] + texts[0]),
                                                  pa.array(np.concatenate((counts[1], counts[0])))], names=["word", "near", "near_n"])

    itself = (F.col("a_key") == F.struct("block", "piece")).alias("itself")
    pairs = joined.select("a_size", "a_letters", "a_counts", "size", "letters", "counts", itself)
    return by_batch(pairs, work, "word string, near string, near_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: where the chain of forms that starts at each word ends.

    Every step at least multiplies the count, so chains are short; each turn doubles the steps taken.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, form_ratio: int = FORM_RATIO, piece_words: int = PIECE_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of the distinct ``words(word, n)``.

    A word's ``form`` is its most frequent near word (of equals the first in code-point order) if that is at least
    ``form_ratio`` times as frequent, else null; ``root`` is the last word that forms lead to.
    """
    words = written(words.select("word", "n"), "counted-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words, piece_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best")["order"] >= form_ratio * F.col("n")
    found = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best")["near"]).alias("form"), F.when(is_form, -F.col("best")["order"]).alias("form_n")), "word-forms")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, drop_share: int | None = None, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts with at least ``min_letters`` letters and ``min_count`` occurrences, grouped by :func:`group_variants`."""
    return group_variants(run_counts(docs, drop_share, min_letters).where(F.col("n") >= min_count))
