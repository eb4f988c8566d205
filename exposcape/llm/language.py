"""Language identification with error-correcting output codes.

Every language has a codeword. One binary n-gram classifier per code bit tells the
languages with a one from those with a zero; the nearest codeword, with the losses of
the bits weighted by how well each bit separates the languages, is the prediction.
All labelled texts are counted, in one distributed pass.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and so is
every text if no labelled text was given; rows without a language are not learned from;
an empty table gives an empty result; repeated rows are predicted alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcape.llm.common import by_batch

UNKNOWN = "und"
#: Hashed byte trigrams.
BITS = 13
#: Up to this many languages, the code has every possible bit; beyond, as many random bits.
EXHAUSTIVE = 7
#: Runner-up losses closer than this flag an ambiguous text.
AMBIGUOUS = 0.2

#: Evidence of a trigram counts at most this many times over.
SURE = 8.0

#: ASCII letters in lower case; every other ASCII character as a blank.
FOLDED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def trigrams(text: str) -> np.ndarray:
    """Counts of the hashed trigrams of a whole text; runs of blanks are left out."""
    codes = np.frombuffer(text.lower().encode().translate(FOLDED).join((b" ", b" ")), dtype=np.uint8).astype(np.uint32)
    joined = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    joined = joined[codes[1:-1] != 32]
    return np.bincount(joined * np.uint32(2654435761) >> np.uint32(32 - BITS), minlength=1 << BITS)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; no column is constant or repeats another's complement."""
    if languages <= EXHAUSTIVE:
        columns = np.arange(max(2 ** (languages - 1) - 1, 0))
        rest = columns >> np.arange(languages - 1)[:, None] & 1
        return np.vstack([np.ones((1, len(columns)), dtype=np.int64), 2 * rest - 1])
    draws = np.random.default_rng(0).permuted(np.tile(np.arange(languages) % 2, (2**EXHAUSTIVE // 2, 1)), axis=1)
    return 2 * draws.T - 1


class Identifier:
    """Bit classifiers learned from the trigram counts of each language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages)) if counts else np.zeros((0, 0))
        if not counts:
            return
        seen = np.array([counts[name] for name in self.languages], dtype=float) + 0.5
        shares = seen / seen.sum(axis=1, keepdims=True)
        ones = self.code > 0
        side = lambda chosen: (chosen.T @ shares) / np.maximum(chosen.sum(axis=0), 1)[:, None]
        self.weights = np.log(side(ones) / side(~ones)).T
        margins = self.code * (shares @ self.weights)  # what a typical text of each language yields
        self.trust = np.maximum(margins.min(axis=0, initial=np.inf), 0.01) if self.code.size else np.zeros(0)
        self.trust /= max(self.trust.sum(), 1e-9)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """The language, the decoder's confidence from 0 to 1, and whether another codeword is about as near."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        counts = trigrams(text)
        total = max(int(counts.sum()), 1)
        # The mean evidence per trigram, surer with length up to a point: a long text in two languages stays ambiguous.
        margins = counts @ self.weights / total * min(np.sqrt(total), SURE)
        losses = np.logaddexp(0, -self.code * margins) @ self.trust
        first, second = np.argsort(losses, kind="stable")[:2]
        odds = np.exp((losses[first] - losses) * len(self.trust))
        return self.languages[first], float(1 / odds.sum()), bool(losses[second] - losses[first] < AMBIGUOUS)


def learn(labelled: DataFrame) -> Identifier:
    """Count the trigrams of every ``text`` per ``lang``; the counts are bounded by languages x buckets."""

    def work(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                if has_letter(text.as_py()):
                    counts[lang] = counts.get(lang, 0) + trigrams(text.as_py())
        for lang, seen in counts.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(seen[used])],
                                             names=["lang", "bucket", "times"])

    texts = labelled.where("lang IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    summed = by_batch(texts, work, "lang string, bucket long, times long").groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas()
    counts = {}
    for lang, part in summed.groupby("lang"):
        counts[lang] = np.zeros(1 << BITS)
        counts[lang][part["bucket"]] = part["times"]
    return Identifier(counts)


def identify_languages(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` of every document, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    def work(batches):
        for batch in batches:
            found = [shared.value.identify(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array([f[i] for f in found], type=t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return by_batch(ids, work, "doc_id long, lang_pred string, score double, ambiguous boolean")
