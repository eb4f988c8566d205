"""The jobs over stored tables and the whole pipeline, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from exposcape.llm import queries
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(17)
    made = {i: prose(rng, "en" if i % 2 else "de", rng.choice([60, 90, 200])) for i in range(240)}
    item = prose(random.Random(3), "en", 40)
    made |= {300: made[7], 301: made[7] + " again", 302: None, 303: "", 304: "too short", 305: f"{made[9]} {item} {made[11]}"}
    return made | {306: "same words here " * 40, 307: "Released under the MIT License.\n" + made[13]}


@pytest.fixture(scope="module")
def stored(spark, texts, tmp_path_factory) -> str:
    base = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, text, None if i % 11 == 0 else "en" if i % 2 else "de", f"src{i % 3}", len(text or "")) for i, text in texts.items()]
    rude = [(i, 1, int(i % 5 == 0)) for i in range(200)]
    pages = [(i, url, "") for i, url in enumerate([
        "http://Shop.COM/a?b#c", "https://example.com/en/x", "https://www.example.com/en/x", "http://a.net/es/1", "http://a.net/de/1",
        "http://notexample.com.org/", "no scheme", "", None])]
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", rude, "doc_id long, quality int, toxic int"),
        ("pages", pages, "page_id long, url string, html string"),
        ("benchmark", [(1, prose(random.Random(3), "en", 40))], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def plain_fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_brute_force(spark, stored, texts):
    prints = {i: plain_fingerprint(text or "") for i, text in texts.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.group_near_duplicates(spark, stored).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_token_jobs_equal_the_library(spark, stored, texts, library):
    ids = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in texts.items()}
    coded = lambda values: np.array(values, dtype="<u4").tobytes()
    files, start = {}, 0
    for i in sorted(ids):
        files[i] = (start, len(ids[i]) + 1, zlib.crc32(coded([*ids[i], 2])))
        start += len(ids[i]) + 1
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.store_token_files(spark, stored).collect()} == files
    digest = lambda data: hashlib.sha256(data).hexdigest()
    trips = {i: (len(x), digest(coded(x)), digest(library.decode(x, skip_special_tokens=False).encode())) for i, x in ids.items()}
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.check_token_round_trip(spark, stored).collect()} == trips


def test_url_rules_decide_by_their_longest_match(spark, stored):
    found = {r.page_id: (r.host, r.path, r.rule) for r in queries.judge_page_urls(spark, stored).collect()}
    assert found == {
        0: ("shop.com", "/a", "com/"), 1: ("example.com", "/en/x", "example.com/en/"), 2: ("www.example.com", "/en/x", "www.example.com/en/"),
        3: ("a.net", "/es/1", "net/es/"), 4: ("a.net", "/de/1", None), 5: ("notexample.com.org", "/", None), 6: ("", "", None), 7: ("", "", None), 8: ("", "", None)}


def test_learned_scores_hold_out_their_folds(spark, stored, texts):
    fold = lambda i, folds: zlib.crc32(str(i).encode()) % folds
    toxic = queries.score_toxic_documents(spark, stored).collect()
    assert {r.doc_id: r.held_out for r in toxic} == {i: fold(i, 4) == 2 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in toxic)
    languages = queries.identify_document_languages(spark, stored).collect()
    assert {r.doc_id: r.held_out for r in languages} == {i: fold(i, 5) == 0 for i in texts}
    assert {r.lang_pred for r in languages if not texts[r.doc_id]} == {"und"}
    told = [r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in languages if r.held_out and r.doc_id < 240]
    assert sum(told) >= 0.9 * len(told)


def test_leaks_and_licences_are_found_where_planted(spark, stored):
    assert {(r.doc_id, r.item_id) for r in queries.find_benchmark_leaks(spark, stored).collect()} == {(305, 1)}
    assert {(r.doc_id, r.licence) for r in queries.find_licence_notices(spark, stored).collect()} == {(307, "MIT")}


def test_pipeline_drops_what_its_stages_reject(spark, stored, texts):
    found = {r.doc_id for r in corpus_pipeline.run(spark, stored).select("doc_id").collect()}
    assert not found & {300, 301, 302, 303, 304, 305, 306}
    same = defaultdict(list)
    for i in found:
        same[texts[i]].append(i)
    assert all(len(ids) == 1 for ids in same.values())
    assert len(found & set(range(240))) >= 200
