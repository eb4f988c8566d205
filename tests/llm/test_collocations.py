"""Collocations against a plain version, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from exposcape.llm import collocations, rolling


def plain_collocations(rows, min_count, max_words, listed):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + n])] += 1
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        held = {p[i : i + n] for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1) if frequent[p] >= found[p[i : i + n]]}
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, _, l, r = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:listed], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def phrases():
    rng = random.Random(11)
    words = [*"abcdefghij", "Übel", "übel", "x-y", "\x1c", " ", "Zug"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: "".join(w + rng.choice([" "] * 9 + ["\t", "  ", ". ", "\r\n", " , ", "!"]) for w in rng.choices(words, weights, k=n))
    rows = [(rng.choice(["en", "de", None]), text(rng.choice((3, 80, 300))) + "new York city " * rng.randint(0, 3)) for _ in range(60)]
    return [*rows, ("en", None), ("en", ""), ("fr", "only rare words"), ("en", "a " * 500), rows[0], rows[0]]


@pytest.mark.parametrize("table_bits", [20, 6])
def test_collocations_equal_a_plain_version(spark, phrases, table_bits):
    docs = spark.createDataFrame(phrases, "lang string, text string").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, min_count=12, listed=40, table_bits=table_bits).collect()))
    assert got == plain_collocations(phrases, 12, 5, 40)


def test_colliding_fingerprints_do_not_merge_phrases():
    """Cut to one bit, the fingerprints of different words collide."""
    data = b"one two one three one two four"
    starts, ends, prints = rolling.words(data, collocations.BREAK)
    assert collocations.count_by_text(data, starts, ends, prints & np.uint64(1)) == Counter(data.split())


def test_phrases_are_passed_on_once_per_core(spark, monkeypatch):
    """However many parts the texts come in, each core adds up its share before its phrases are shuffled."""
    parts, by_batch = [], collocations.by_batch

    def noting(df, work, schema):
        if "phrase" in schema:
            parts.append(df.rdd.getNumPartitions())
        return by_batch(df, work, schema)

    monkeypatch.setattr(collocations, "by_batch", noting)
    cores = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame([("en", "new york " * 20)] * 50, "lang string, text string").repartition(3 * cores)
    found = collocations.phrase_counts(docs, max_words=2, min_count=100, table_bits=16).where("phrase = 'new york'").collect()
    assert parts == [cores] and found[0].n == 1000


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [("en", 0, "", 9 * 10**14), ("en", 1, "a", 3 * 10**13), ("en", 1, "b", 2 * 10**13), ("en", 2, "a b", 10**13 + 7)]
    made = spark.createDataFrame(counts, "lang string, n_words int, phrase string, n long")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(collocations, "phrase_counts", lambda *_: made)
        (row,) = collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect()
    assert row.score == 1000 * (10**13 + 7) * 9 * 10**14 // (6 * 10**26)


def test_collocations_of_odd_rows(docs, rows, empty):
    got = sorted(map(tuple, collocations.collocations(docs, min_count=20, listed=50, table_bits=16).collect()))
    assert got == plain_collocations([(r[2], r[1]) for r in rows], 20, 5, 50)
    assert collocations.collocations(empty, table_bits=16).collect() == []
