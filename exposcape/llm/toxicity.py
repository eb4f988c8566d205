"""Toxicity scores from boosted trees over a few dense features.

Features are densities of lexicon words, their nearness to words that address the reader,
and rates of capitals, punctuation and obfuscated words. The lexicon holds a short list of
insults and the words that labelled toxic texts use far more than others do. Trees, lexicon and
the isotonic calibration learn from separate parts of a bounded sample of labelled texts.

Defined cases: a null or empty text has all features zero and gets the score of such a
text; labels without a document, or null, are not learned from; with fewer than two texts of
either label every score is the share of toxic ones; an empty table gives an empty result;
repeated rows are scored alike.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exposcape.llm.common import by_batch, written

#: Labelled texts learned from at most, chosen by a hash of their id.
SAMPLE = 40_000
#: A learned word occurs in this many toxic texts at least, and this many times as often as in others.
MIN_TOXIC_TEXTS = 3
MIN_RATIO = 12.0
MAX_LEXICON = 20_000

INSULTS = ("bastard", "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "ihr", "euch", "tu", "te", "toi",
                 "ton", "ta", "vous", "votre", "tú", "ti", "tus", "usted", "ustedes", "vosotros")

FEATURES = ("insults", "insult_share", "learned", "learned_share", "near_reader", "capital_share", "shouted_share",
            "punctuation_share", "obfuscated_share", "log_words")

EDGES = re.compile(r"^[\W_]+|[\W_]+$")
OBFUSCATED = re.compile(r"[^\W\d_][*@$!0-9]+[^\W\d_]")
INSULT, LEARNED, READER, SHOUTED, HIDDEN = 1, 2, 4, 8, 16
KEPT_WORDS = 500_000


def bare(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    return EDGES.sub("", word).lower()


class Marks(dict):
    """Maps a raw word to the bits of what it counts as."""

    def __init__(self, learned: frozenset[str]):
        super().__init__()
        self.groups = ((INSULT, frozenset(INSULTS)), (LEARNED, learned), (READER, frozenset(SECOND_PERSON)))

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        clean = bare(word)
        marks = sum(bit for bit, words in self.groups if clean in words)
        marks |= SHOUTED * (len(word) > 2 and word.isupper()) | HIDDEN * bool(OBFUSCATED.search(word))
        self[word] = marks
        return marks


def features(text: str, marks: Marks) -> list[float]:
    """The values of ``FEATURES`` for a whole text."""
    words = text.split()
    found = np.fromiter(map(marks.__getitem__, words), dtype=np.uint8, count=len(words))
    count = lambda bit: float(np.count_nonzero(found & bit))
    hits, readers = np.flatnonzero(found & (INSULT | LEARNED)), np.flatnonzero(found & READER)
    near = 0.0
    if len(hits) and len(readers):
        at = np.searchsorted(readers, hits)
        gaps = np.minimum(np.abs(readers[np.minimum(at, len(readers) - 1)] - hits), np.abs(hits - readers[np.maximum(at - 1, 0)]))
        near = 1.0 / (1.0 + gaps.min())
    chars = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    capitals = np.count_nonzero((chars >= 65) & (chars <= 90))
    punctuation = np.count_nonzero((chars > 32) & (chars < 48) | (chars > 57) & (chars < 65) | (chars > 90) & (chars < 97) | (chars > 122) & (chars < 127))
    n, size = max(len(words), 1), max(len(chars), 1)
    return [count(INSULT), count(INSULT) / n, count(LEARNED), count(LEARNED) / n, near, capitals / size, count(SHOUTED) / n,
            punctuation / size, count(HIDDEN) / n, float(np.log1p(len(words)))]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """The words that toxic texts use far more than others, at most ``MAX_LEXICON``."""

    def work(batches):
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text"), strict=True):
                seen[toxic].update({w for w in map(bare, (text.as_py() or "").split()) if w} | {""})
        for toxic, words in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array([toxic] * len(words), pa.int32()), pa.array(words.values(), pa.int64())],
                                             names=["word", "toxic", "texts"])

    in_class = lambda label: F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("texts"))), F.lit(0))
    words = written(by_batch(labelled.select("toxic", "text"), work, "word string, toxic int, texts long")
                    .groupBy("word").agg(in_class(1).alias("bad"), in_class(0).alias("good")), "toxic-words")
    total = words.where("word = ''").first()
    if not total or not total.bad:
        return frozenset()
    ratio = (F.col("bad") / total.bad) / ((F.col("good") + 0.5) / (total.good + 1))
    chosen = words.where((F.col("word") != "") & (F.col("bad") >= MIN_TOXIC_TEXTS) & (ratio >= MIN_RATIO))
    return frozenset(r.word for r in chosen.orderBy(F.desc("bad"), "word").limit(MAX_LEXICON).collect())


def with_parts(sample: DataFrame) -> DataFrame:
    """Add ``part``, 0 to 9 by a hash of the id: words are chosen from parts 0-4, trees grown from 5-7, scores calibrated on 8-9.

    The first text of each label goes to the trees and the second to the calibration, so that both always know both labels.
    """
    by_hash = F.xxhash64("doc_id", F.lit("part"))
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy(by_hash, "doc_id"))
    return sample.withColumn("part", F.when(turn == 1, 5).when(turn == 2, 8).otherwise(F.pmod(by_hash, F.lit(10))))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` of every document, learned from ``labels(doc_id, toxic)`` with toxic 0 or 1."""
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    sample = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic")).orderBy(order, "doc_id").limit(SAMPLE)
    sample = written(with_parts(sample), "toxicity-sample")
    for_words = _texts(docs).join(sample.where("part < 5"), "doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(learn_lexicon(for_words))

    def work(batches):
        marks = Marks(shared.value)
        for batch in batches:
            rows = np.array([features(text.as_py() or "", marks) for text in batch.column("text")]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], names=["doc_id", *FEATURES])

    measured = written(by_batch(_texts(docs), work, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)), "toxicity-features")
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured)
    known = inputs.join(sample.where("part >= 5"), "doc_id").withColumn("label", F.col("toxic").cast("double"))
    known = known.select("doc_id", "features", "label", "part").coalesce(2).checkpoint()
    counts = {(r.fit, r.label): r.n for r in known.groupBy((F.col("part") < 8).alias("fit"), "label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 4:  # too few labels to learn or calibrate
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return measured.select("doc_id", F.lit(float(share)).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=1, maxMemoryInMB=64).fit(known.where("part < 8"))
    chance = lambda scored: scored.withColumn("chance", vector_to_array("probability")[1]).select("doc_id", "chance", *[c for c in ("label",) if c in scored.columns])
    calibration = IsotonicRegression(featuresCol="chance", predictionCol="score").fit(chance(trees.transform(known.where("part >= 8"))))
    return calibration.transform(chance(trees.transform(inputs))).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
