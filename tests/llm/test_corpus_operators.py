"""Operators that compare documents or learn from them, against brute force and held-out rows."""

from __future__ import annotations

import random

import numpy as np

from exposcape.llm import components, decontamination, quality_classifier, simhash, toxicity, urls
from tests.llm.conftest import prose


def groups_by_brute_force(prints: dict[int, int], links) -> dict[int, int]:
    """The smallest id reachable from each id."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if links(prints[a], prints[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_close_fingerprints_join_up_like_brute_force(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(15)] + [0, 2**64 - 1]
    flipped = [c ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 4, 5, 9]))) for c in centres for _ in range(6)]
    values = sorted({*centres, *flipped})
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    for max_bits in (0, 3, 4, 6):
        links = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
        roots = {r.node: r.root for r in components.connected_components(links).collect()}
        expected = groups_by_brute_force(dict(enumerate(values)), lambda a, b, m=max_bits: (a ^ b).bit_count() <= m)
        found = [roots.get(v, v) for v in signed]
        assert all((found[a] == found[b]) == (expected[a] == expected[b]) for a in expected for b in expected)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id a", "id + 1 b").unionByName(spark.createDataFrame([(900, 901), (900, 900)], "a long, b long"))
    roots = {r.node: r.root for r in components.connected_components(chain).collect()}
    assert len(roots) == 303 and len({roots[i] for i in range(301)}) == 1 and roots[900] == roots[901] != roots[0]


def test_near_duplicates_keep_one_document(docs, rows, empty):
    groups = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[126].component_id == groups[127].component_id == 0
    assert {groups[i].fingerprint for i in (120, 121, 122)} == {0} and groups[122].component_id == 120
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert None in ids and 0 in ids and not {126, 127, 121, 122} & set(ids)
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_leaks_are_found_verbatim_and_reworded(spark, docs, empty):
    rng = random.Random(8)
    # Benchmark questions made up for the test.
    items = [(i, " ".join("".join(rng.choices("bcdfglmnoprstuaei", k=6)) for _ in range(rng.choice([16, 30, 58])))) for i in range(30)]
    planted = [(5000 + i, f"{prose(rng, 'en', 37 + i)} {text.upper()}, {prose(rng, 'en', 50)}", "en", "s", "", "", "") for i, text in items[:20]]
    reworded = " ".join(w if k % 7 else "other" for k, w in enumerate(items[20][1].split()))
    planted.append((5020, f"{prose(rng, 'en', 90)} {reworded}", "en", "s", "", "", ""))
    corpus = docs.unionByName(spark.createDataFrame(planted, docs.schema))
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), items[0]], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(corpus, benchmark).collect()}
    assert found == {(5000 + i, i) for i in range(21)}
    assert decontamination.drop_contaminated(corpus, benchmark).count() == docs.count()
    assert decontamination.find_leaks(empty, benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_however_many_documents_hold_them(spark):
    rng = random.Random(9)
    # Benchmark questions made up for the test.
    items = [(i, " ".join("".join(rng.choices("bcdfglmnoprstuaei", k=6)) for _ in range(n))) for i, n in enumerate((16, 30, 58))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for n_docs, holding in ((1, 1), (2, 1), (40, 30), (40, 40)):
        texts = [(d, " ".join([prose(rng, "en", 40 + d), *(text for _, text in items if d < holding), prose(rng, "en", 30)])) for d in range(n_docs)]
        found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(d, i) for d in range(holding) for i in range(3)}


def test_short_items_are_found_like_brute_force(spark):
    rng = random.Random(10)
    # Words, short questions and texts made up for the test; the answers have no word, so the items alone decide.
    words = ["".join(rng.choices("bcdfglmnoprstuaei", k=6)) for _ in range(3000)]
    draw = lambda n: [words[int(len(words) * rng.random() ** 3)] for _ in range(n)]
    items = {i: draw(rng.choice([1, 2, 3, 4, 5, 8, 12, 20, 24])) for i in range(3000)}
    items = {i: item for i, item in items.items() if len(item) > 2 or i % 50 == 0}
    texts = {}
    for d in range(60):
        held = [w for i in rng.sample(sorted(items), 4) for w in [*draw(9), *(w for k, w in enumerate(items[i]) if d % 3 or k % 6 != 4)]]
        texts[d] = [*held, *draw(d % 12)]

    def held_in(item: list[str], text: list[str]) -> bool:
        reach, least = len(item) * 5 // 4, 0.7 * len(item) - 1e-9
        return decontamination.in_order(item, text) >= least and any(decontamination.in_order(item, text[k : k + reach]) >= least for k in range(len(text)))

    benchmark = spark.createDataFrame([(i, " ".join(item), "!") for i, item in items.items()], "item_id long, text string, answer string")
    docs = spark.createDataFrame([(d, " ".join(text)) for d, text in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(d, i) for d, text in texts.items() for i, item in items.items() if held_in(item, text)}


def test_longest_common_subsequence():
    assert decontamination.in_order([1, 2, 3, 2], [2, 9, 3, 1, 2]) == 3
    assert decontamination.in_order([], [1]) == decontamination.in_order([1], []) == 0


def test_classifier_keeps_clean_text_and_rejects_junk(spark, docs, empty):
    # Damaged text made up for the test.
    rng = random.Random(2)
    junk = [(3000 + i, " ".join(w.upper() + "!!" if i % 2 else w + "&&&" for w in prose(rng, "en", 80).split()), "en", "s", "", "", "") for i in range(40)]
    kept = quality_classifier.keep_good(docs.unionByName(spark.createDataFrame(junk, docs.schema)))
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(122)) <= ids and not any(i >= 3000 for i in ids - {None})
    assert quality_classifier.classify(empty).count() == 0


def test_toxic_texts_score_higher_when_held_out(spark, empty):
    rng = random.Random(4)
    # Insults made up for the test; "zorgle" is only learnable from labels.
    made = [(i, " ".join([*prose(rng, "en", 40).split(), *(["you", rng.choice(["idiot", "zorgle"])] if i % 4 == 0 else [])])) for i in range(600)]
    docs = spark.createDataFrame([*made, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(450)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(450, 600) if i % 4 == 0) > max(scores[i] for i in range(450, 600) if i % 4)
    assert scores[900] == scores[901] < 0.3
    assert toxicity.score_toxicity(empty, labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_two_texts_of_a_label_reach_trees_and_calibration(spark):
    for start in range(0, 50, 5):
        sample = spark.createDataFrame([(start + i, int(i < 2)) for i in range(5)], "doc_id long, toxic int")
        parts = {(r.toxic, r.part // 8) for r in toxicity.with_parts(sample).where("part >= 5").collect()}
        assert parts == {(0, 0), (0, 1), (1, 0), (1, 1)}


def test_url_rules_and_learned_verdicts(spark):
    rules = {"com/": "allow", "shop.com/en/": "block"}
    cases = {
        "http://A.Shop.com/en/1?x=2": ("a.shop.com", "/en/1", "shop.com/en/", "block"),
        "http://shop.com/de#en/": ("shop.com", "/de", "com/", "allow"),
        "http://notshop.com/en/": ("notshop.com", "/en/", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, None),
        "ftp://x.org?q=http://shop.com/en/": ("x.org", "", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(cases)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([(f"http://h{i}.org/{'a/b/c/d/' if i % 2 else ''}{i}", "block" if i % 2 else "allow") for i in range(200)], "url string, verdict string")
    for known in (None, labelled, labelled.limit(0)):
        for r in urls.judge_urls(pages, rules, known).collect():
            host, path, rule, verdict = cases[r.doc.url]
            assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")
    fresh = spark.createDataFrame([(1, "http://new.org/a/b/c/d/7"), (2, "http://new.org/8")], "page_id long, url string")
    assert {r.doc.page_id: r.verdict for r in urls.judge_urls(fresh, {}, labelled).collect()} == {1: "block", 2: "allow"}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
