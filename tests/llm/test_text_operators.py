"""Operators that work on each text, against plain Python versions, the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from exposcape.llm import bpe, language, licences, quality_rules, token_files
from exposcape.llm.words import tokenizer_json


def plain_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics_match_plain_counts(spark, docs, rows):
    extra = [(1000, "a b c\na b c\n\nx a b c d a b a b\na b c", "en", "s", "", "", ""), (1001, "#a *b* $ é|<ü> a b", "en", "s", "", "", "")]
    found = quality_rules.judge(docs.unionByName(spark.createDataFrame(extra, docs.schema)), carry=["doc_id"]).collect()
    texts = {r[0]: r[1] or "" for r in [*rows, *extra]}
    assert len(found) == len(rows) + len(extra)
    for r in found:
        expected = plain_statistics(texts[r.doc.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.kept and r.base_failed)


def test_quality_limits_reject_marked_text_only(spark):
    # Markup debris made up for the test.
    clean = " ".join(f"word{i}" for i in range(80))
    junk = " ".join(f"word{i}###" for i in range(80))
    docs = spark.createDataFrame([(i, junk if i % 10 == 0 else clean, "en", None) for i in range(300)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert kept == {i for i in range(300) if i % 10}


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("kind", [bpe.Vocabulary, token_files.LibraryVocabulary])
def test_encoding_equals_the_library(library, kind):
    texts = ["", "  ", "Hello  World's", "a<|endoftext|>b <|endoftext|>", "É é İ ß", "ΑΣ ΣΑΣ", "don't can'T 12", "ǅ 日本語 😀", "a\x1cb c",
             "x" * 3000, "ab" * 700, "--'s <|start", "́a​ é"]
    vocabulary = bpe.Vocabulary(tokenizer_json())
    for text, ids in zip(texts, vocabulary.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert vocabulary.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_merges_take_the_leftmost_lowest_rank():
    merges = bpe.Merges([(1, 1), (3, 1), (1, 2)], [3, 4, 5])
    assert [[i for i in row if i >= 0] for row in merges.apply(np.array([[1, 1, 1, 2], [2, 1, 2, -1], [1, -1, -1, -1]])).tolist()] == [[4, 2], [2, 5], [1]]


def test_encoding_job_covers_all_rows(docs, rows, empty, library):
    found = bpe.encode_decode(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids for r in found)
    assert bpe.encoding_digests(empty).count() == 0


@pytest.mark.parametrize("count", [1, 127, 128, 129, 3000])
@pytest.mark.parametrize("bound", [1, 2, 300, 49408, 2**32 - 1])
def test_packed_blocks_round_trip(count, bound):
    ids = np.random.default_rng(count).integers(0, bound, count, dtype=np.uint64).astype("<u4")
    ids[count // 2 :] = 7
    ids[-1] = bound
    record = token_files.pack(ids)
    assert (token_files.unpack(record, 0, count) == ids).all()
    assert (token_files.unpack(record, count // 3, count // 2) == ids[count // 3 :][: count // 2]).all()


def test_token_files_read_back_in_order(spark, docs, rows, empty, library, out_dir):
    token_files.write_token_files(docs, f"{out_dir}/files")
    found = token_files.read_token_files(spark.read.parquet(f"{out_dir}/files")).collect()
    expected = sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in rows))
    start = 0
    for (doc_id, text), r in zip(expected, sorted(found, key=lambda r: r.start), strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        assert (r.doc_id if r.doc_id is not None else -1, r.start, r.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(empty, f"{out_dir}/none")
    assert token_files.token_file_checksums(spark.read.parquet(f"{out_dir}/none")).count() == 0


def test_languages_of_held_out_texts(docs, rows, empty):
    learned = language.learn(docs.where("crc32(cast(doc_id AS string)) % 5 <> 0"))
    found = {r.doc_id: r for r in language.identify_languages(docs, learned).collect()}
    checked = [(r[0], r[2]) for r in rows if r[0] is not None and r[0] < 120 and zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert len(checked) > 10 and all(found[i].lang_pred == lang for i, lang in checked)
    for i in range(120, 124):  # null, empty, blank, and no letter
        assert (found[i].lang_pred, found[i].score) == ("und", 0.0)
    assert language.identify_languages(docs, language.learn(empty)).where("lang_pred <> 'und'").count() == 0


def test_codewords_differ_and_have_no_constant_bit():
    for n in (2, 4, 7, 12):
        code = language.codewords(n)
        assert len({tuple(w) for w in code.tolist()}) == n and (abs(code.sum(axis=0)) < n).all()


def test_licences_need_their_sentences_in_order(spark, empty):
    first, second = "One may copy this work.", "The notice must stay."
    notices = (("Short", first), ("Full", f"{first}\n{second}"))
    texts = [f"Intro.\n{first} {second}", f"{second} {first}", f"{first.upper()}\n\n(c) someone\n{second}", None, "", first[:-5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.licence) for r in licences.find_licences(docs, notices).collect()}
    assert found == {(0, "Short"), (0, "Full"), (1, "Short"), (2, "Short"), (2, "Full")}
    assert licences.find_licences(empty).count() == 0


def test_licences_are_found_with_one_word_on_each_line():
    notice = max((text for name, text in licences.NOTICES if name == "BSD-2-Clause"), key=len)
    assert set(licences.LicenceRules().licences(notice.replace(" ", "\n"))) == {"BSD-2-Clause"}


def test_licences_are_found_in_wrapped_notices():
    rules = licences.LicenceRules()
    for licence in ("MIT", "BSD-2-Clause", "GPL-2.0-or-later", "GPL-3.0-or-later"):
        notice = max((text for name, text in licences.NOTICES if name == licence), key=len)
        for width, mark, item in ((70, "", ""), (80, " * ", "1. "), (72, "# ", "(2) "), (76, "// ", "* ")):
            parts = ["Copyright (c) 2020 Someone", *(item * (i > 0) + part for i, part in enumerate(notice.split("\n")))]
            lines = [line for part in parts for line in [*textwrap.wrap(part, width), ""]]
            header = "\n".join(mark + line for line in lines)
            assert set(rules.licences(f"{header}\nimport os\n")) == {licence}
    assert set(rules.licences("A line without an end\nReleased under the MIT License.\nMore")) == {"MIT"}


def test_common_licences_and_reserved_rights():
    rules = licences.LicenceRules()
    bsd = next(text for name, text in licences.NOTICES if name == "BSD-2-Clause")
    names = "Neither the name of Some Company, Inc. nor the names of its\ncontributors may be used to endorse or promote products derived from\n" \
            "this software without specific prior written permission."
    gnu = "Thing is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation{} version {}"
    later = " of the License, or\n(at your option) any later version."
    cases = {
        bsd: {"BSD-2-Clause"},
        f"{bsd}\n3. {names}": {"BSD-3-Clause"},
        f"{bsd}\n3. {names}\n\n{'Other text. ' * 9}\n{bsd}": {"BSD-2-Clause", "BSD-3-Clause"},
        f"{bsd}\n3. {licences.BSD_ADVERTISING}\nThis product includes software by Someone.\n4. {names}": {"BSD-4-Clause"},
        gnu.format(";", "Lesser General Public License", "; either", "2.1" + later): {"LGPL-2.1-or-later"},
        gnu.format(":", "Affero General Public License", ", either", "3" + later): {"AGPL-3.0-or-later"},
        gnu.format(";", "General Public License", ";", "2 of the License."): {"GPL-2.0-only"},
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": {"MPL-2.0"},
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.": {"ISC"},
        "Licensed under CC0 1.0.": {"CC0-1.0"},
        "© 2020 Someone, all rights reserved.": {"LicenseRef-All-Rights-Reserved"},
        "Copyright 2020 Someone. All rights reserved.": {"LicenseRef-All-Rights-Reserved"},
        "They left with all rights reserved.": set(),
    }
    for text, expected in cases.items():
        assert set(rules.licences(text)) == expected, text
