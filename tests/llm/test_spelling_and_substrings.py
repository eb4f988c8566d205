"""Spelling variants and repeated passages against plain versions, on small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from exposcape.llm import spelling, substrings


def edits_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(rows, drop_share, min_letters, min_count, ratio):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            chance = zlib.crc32(f"{doc_id}:{run}".encode())
            if chance % drop_share == 0:
                run = run[: chance % len(run)] + run[chance % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: sorted((-counts[x], x) for x in counts if edits_apart(w, x)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= ratio * counts[w] else None for w in counts}
    result = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        result[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return result


@pytest.mark.parametrize("piece_words", [3, 1000])
def test_spelling_variants_equal_a_plain_version(spark, piece_words):
    rng = random.Random(3)
    words = ["".join(rng.choice("abeinÉüß") for _ in range(rng.randint(6, 8))) for _ in range(40)]
    words += [w[:3] + rng.choice("abei") + w[rng.choice((3, 4)) :] for w in words for _ in range(3)]
    rows = [(i, " ".join(rng.choices(words, [1 / (1 + j % 40) ** 3 for j in range(len(words))], k=300)).title()) for i in range(12)]
    rows += [(99, None), (100, ""), (None, "12 a-b"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counted = spelling.run_counts(docs, drop_share=5, min_letters=5).where("n >= 2")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(counted, 4, piece_words).collect()}
    want = plain_variants(rows, 5, 5, 2, 4)
    assert got == want
    assert any(root not in (word, form) for word, (form, root, *_) in want.items()), "no chain of forms in the test's words"


def test_spelling_variants_of_odd_rows(docs, empty):
    found = spelling.spelling_variants(docs, drop_share=31).collect()
    assert len({r.word for r in found}) == len(found) > 0
    assert spelling.spelling_variants(empty).collect() == []


def plain_removal(rows, size):
    owners = defaultdict(set)
    split = [(doc_id, [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]) for doc_id, text in rows]
    for doc_id, words in split:
        for i in range(len(words) - size + 1):
            if doc_id is not None:
                owners[tuple(words[i : i + size])].add(doc_id)
    found = []
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - size + 1):
            if doc_id is not None and min(owners[tuple(words[i : i + size])]) < doc_id:
                gone.update(range(i, i + size))
        found.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found, key=repr)


@pytest.mark.parametrize(("size", "cell_bits"), [(4, 20), (4, 5), (13, 20)])
def test_removed_repeats_equal_a_plain_version(spark, size, cell_bits):
    rng = random.Random(size)
    passages = [[rng.choice("abcdefgh") + str(rng.randint(0, 9)) for _ in range(rng.choice((5, 20, 60)))] for _ in range(12)]
    rows = [(i * 3 % 101, "\t ".join(w for p in rng.sample(passages, 3) for w in [*p, str(rng.random())])) for i in range(40)]
    rows += [(200, rows[0][1]), (201, rows[0][1]), (201, rows[5][1]), (None, rows[3][1]), (5000, None), (5001, ""), (5002, "a b"), (7000, "a b"), rows[7]]
    rows += [(6000, "same word " * 30), (6001, "same word " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted(map(tuple, substrings.remove_repeats(docs, size, cell_bits).collect()), key=repr)
    assert got == plain_removal(rows, size)


def test_removed_repeats_of_odd_rows(docs, rows, empty):
    assert sorted(map(tuple, substrings.remove_repeats(docs, cell_bits=16).collect()), key=repr) == plain_removal([r[:2] for r in rows], 13)
    assert substrings.remove_repeats(empty, cell_bits=16).collect() == []
