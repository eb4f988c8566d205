"""A quality classifier learned without hand-made labels.

Several overlapping heuristics vote on every document or abstain. Expectation-maximisation
over the counts of all vote patterns estimates how accurate each heuristic is and gives
every pattern a probability of being good text. These posterior labels train a linear scorer over
hashed word shapes, which then judges every document.

Defined cases: a null or empty text gets no votes and no shapes and is kept, as nothing
speaks against it; an empty table gives an empty result; repeated rows are judged alike.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcape.llm.common import by_batch, written

#: Hashed word shapes and shape pairs; the scorer has one weight for each.
BUCKETS = 1 << 10
#: Documents that the scorer learns from, chosen by a hash of their id.
SAMPLE = 10_000
ROUNDS = 50
#: Right votes assumed beforehand of every heuristic on either kind of text, as a share of the documents.
TRUST = 0.05
#: Documents scored lower are rejected.
MIN_SCORE = 0.3

GOOD, BAD, ABSTAIN = 1, 0, 2
HEURISTICS = ("symbols", "capitals", "variety", "short_words", "separators", "endings", "marked_words", "plain_words", "echoes")
KEPT_WORDS = 500_000

SMALL, LARGE, DIGITS = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), re.compile(r"[A-ZÀ-ÖØ-Þ]+"), re.compile(r"\d+")


def shape(word: str) -> str:
    """The kinds of characters of a word in order: ``Aa`` for a name, ``a#`` for a word with a mark."""
    marked = DIGITS.sub("9", LARGE.sub("A", SMALL.sub("a", word)))
    return marked[:8]


class Shapes(dict):
    """Maps a raw word to (shape bucket, flags); the flags count it in the heuristics."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        kind = shape(word)
        letters = sum(map(str.isalpha, word))
        flags = (letters == 0) | (letters > 1 and word.isupper()) << 1 | (0 < letters <= 3) << 2 | (word[-1] in ".,;:!?") << 3
        flags |= (letters > 0 and any(c in "#*$%&|<>!_=" for c in word)) << 4
        flags |= (letters < len(word) - 1 or word.isupper() and letters > 1) << 5
        self[word] = found = zlib.crc32(kind.encode()) % BUCKETS << 8 | int(flags)
        return found


def votes_and_shapes(text: str, shapes: Shapes) -> tuple[int, np.ndarray, np.ndarray]:
    """The vote pattern of a whole text, and its hashed shapes with their shares."""
    words = text.split()
    if not words:
        return sum(ABSTAIN * 3**i for i in range(len(HEURISTICS))), np.zeros(0, np.int64), np.zeros(0)
    found = np.fromiter(map(shapes.__getitem__, words), dtype=np.int64, count=len(words))
    share = lambda bit: np.count_nonzero(found & 1 << bit) / len(words)
    variety = len(set(words)) / len(words) ** 0.85
    repeated = np.array([a == b for a, b in zip(words[1:], words[:-1], strict=True)], dtype=np.int64)
    long = len(words) >= 30  # shares of a few words say little

    def vote(value: float, good: float, bad: float) -> int:
        """Good up to one limit and bad from the other on; between them no vote."""
        return GOOD if value <= good else BAD if value >= bad else ABSTAIN

    votes = (
        vote(share(0), 0.03, 0.2) if long else ABSTAIN,
        vote(share(1), 0.05, 0.4),
        vote(-variety, -0.8, -0.25) if long else ABSTAIN,
        vote(-share(2), -0.08, -0.02) if long else ABSTAIN,
        vote(text.count("|") / len(words), 0.01, 0.1),
        vote(share(3), 0.3, 0.6) if long else ABSTAIN,
        vote(share(4), 0.05, 0.3),
        vote(share(5), 0.1, 0.4) if long else ABSTAIN,
        vote(repeated.mean(), 0.05, 0.3) if long else ABSTAIN,
    )
    kinds = found >> 8
    pairs = (kinds[1:] * 31 + kinds[:-1] * 17 + repeated * 7) % BUCKETS
    used, times = np.unique(np.concatenate((kinds, pairs)), return_counts=True)
    return sum(v * 3**i for i, v in enumerate(votes)), used, times / np.linalg.norm(times)


def pattern_posteriors(patterns: dict[int, int]) -> dict[int, float]:
    """The probability that a document with each vote pattern is good, by expectation-maximisation.

    Every heuristic has its own chances to be right on good and on bad text. A prior
    expects right votes, so that a corpus without bad text isn't split into two kinds of good text.
    """
    keys, counts = np.array(list(patterns), dtype=np.int64), np.array(list(patterns.values()), dtype=float)
    votes = keys[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.9)  # a first guess; heuristics seldom object to good text
    for _ in range(ROUNDS):
        logs = []
        for weight, expected in ((good * counts, GOOD), ((1 - good) * counts, BAD)):
            chances = np.stack([((votes == v) * weight[:, None]).sum(axis=0) for v in (BAD, GOOD)]) + 1.0
            chances[expected] += TRUST * counts.sum()
            chances = np.vstack((chances / chances.sum(axis=0), np.ones(len(HEURISTICS))))  # an abstention says nothing
            logs.append(np.log(weight.sum() + 1.0) + np.log(chances[votes, np.arange(len(HEURISTICS))]).sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(keys.tolist(), good.tolist(), strict=True))


def train_scorer(rows: list, posteriors: dict[int, float]) -> np.ndarray:
    """Weights and intercept of a ridge logistic regression on posterior labels."""
    x, y = np.zeros((len(rows), BUCKETS + 1), dtype=np.float32), np.array([posteriors[r.pattern] for r in rows])
    x[:, BUCKETS] = 1
    for i, r in enumerate(rows):
        x[i, r.shapes] = r.shares
    weights = np.zeros(BUCKETS + 1)
    for _ in range(12):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x
        weights -= np.linalg.solve(curve + 0.1 * np.eye(BUCKETS + 1), slope)
    return weights


def classify(docs: DataFrame) -> DataFrame:
    """``(doc_id, score, kept)`` of every document; the score is the chance of good text."""

    def measure(batches):
        shapes = Shapes()
        for batch in batches:
            rows = [votes_and_shapes(text or "", shapes) for text in batch.column("text").to_pylist()]
            columns = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate((pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "pattern", "shapes", "shares"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = written(by_batch(texts, measure, "doc_id long, pattern long, shapes array<long>, shares array<double>"), "word-shapes")
    posteriors = pattern_posteriors({r.pattern: r["count"] for r in measured.groupBy("pattern").count().collect()})
    chosen = written(measured.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit("quality")), "doc_id").limit(SAMPLE), "quality-sample")
    sample = measured.join(chosen.distinct(), "doc_id").where(F.size("shapes") > 0).limit(SAMPLE).collect()
    shared = docs.sparkSession.sparkContext.broadcast(train_scorer(sample, posteriors) if sample else np.zeros(BUCKETS + 1))

    def score(batches):
        weights = shared.value
        for batch in batches:
            rows = zip(batch.column("shapes").to_pylist(), batch.column("shares").to_pylist(), strict=True)
            sums = np.array([weights[used] @ np.array(shares) + weights[BUCKETS] if used else np.inf for used, shares in rows], dtype=float)
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(scores >= MIN_SCORE)], names=["doc_id", "score", "kept"])

    return by_batch(measured.select("doc_id", "shapes", "shares"), score, "doc_id long, score double, kept boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the classifier keeps; rows with a null id stay."""
    rejected = written(classify(docs).where("NOT kept").select("doc_id").distinct(), "rejected-documents")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
