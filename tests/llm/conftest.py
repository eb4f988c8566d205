"""Documents made up for these tests, with the odd rows every operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string, score string"
WORDS = {
    "en": "the river runs past old stone houses where people keep small boats and talk about weather in spring".split(),
    "de": "der fluss zieht an alten häusern vorbei und die leute reden über das wetter für morgen nicht sehr viel".split(),
}


def prose(rng: random.Random, lang: str, n: int) -> str:
    words = [rng.choice(WORDS[lang]) + rng.choice(["", "", "", rng.choice("aeiou") + "n"]) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Columns ``n_words``, ``kept`` and ``score`` clash with names that operators use themselves."""
    rng = random.Random(5)
    texts = [(prose(rng, lang, rng.choice([5, 60, 120, 400])), lang) for _ in range(60) for lang in WORDS]
    long = prose(rng, "en", 30_000)
    texts += [(None, "en"), ("", "de"), (" \n\t ", None), ("12 !! --", "en"), (long, "en"), ("x" * 5000, None), (texts[0][0], "en"), (texts[0][0], "en")]
    made = [(i, text, lang, None if i % 7 == 0 else f"src{i % 3}", "7", "no", "0.5") for i, (text, lang) in enumerate(texts)]
    return [*made, made[3], (None, "a row without an id", "en", "src0", None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
