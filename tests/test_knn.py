"""The exact kNN joins against a brute-force search on small random inputs built here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from exposcape.operators import knn


def _brute_site_time(q: pd.DataFrame, e: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, r in q.iterrows():
        for bag, eb in e[e.g == r.g].groupby("bag"):
            d2 = (r.q_lon - eb.e_lon) ** 2 + (r.q_lat - eb.e_lat) ** 2 + (r.c * (r.q_month - eb.e_month)) ** 2
            cand = eb.assign(d2=d2.values).sort_values(["d2", "tie"])
            before = 0
            for _, c in cand.iterrows():
                if before >= r.k:
                    break
                take = int(min(c.mult, r.k - before))
                out.append((r.g, r.qid, bag, int(c.tie), before, take))
                before += int(c.mult)
    return pd.DataFrame(out, columns=["g", "qid", "bag", "tie", "before", "take"])


@pytest.mark.parametrize("seed,c,k,shared", [(1, 1.2, 3, False), (2, 0.01, 3, True), (3, 2.0, 5, False), (4, 0.17, 2, True)])
def test_site_time_knn_equals_brute_force(spark, seed, c, k, shared):
    rng = np.random.default_rng(seed)
    sites = rng.integers(-6, 7, size=(9, 2)).astype(float)  # integer grid: many exact ties
    rows = []
    for g in ("p", "q"):
        for bag in range(3):
            tie = 0
            for s in sites:
                months = rng.choice(np.arange(1, 40), size=int(rng.integers(0, 12)), replace=False)
                for m in sorted(months):
                    rows.append((g, bag, float(s[0]), float(s[1]), int(m), tie, int(rng.integers(1, 3))))
                    tie += 1
    e = pd.DataFrame(rows, columns=["g", "bag", "e_lon", "e_lat", "e_month", "tie", "mult"])
    qs = []
    for g in ("p", "q"):
        for i in range(25):
            lon, lat = rng.integers(-9, 10, size=2).astype(float)
            if i == 0:
                lon, lat = 60.0, 60.0  # far from every site
            qs.append((g, i, lon, lat, int(rng.integers(1, 40)), c, k))
    q = pd.DataFrame(qs, columns=["g", "qid", "q_lon", "q_lat", "q_month", "c", "k"])
    ed = spark.createDataFrame(e).withColumn("tie", __import__("pyspark.sql.functions", fromlist=["x"]).col("tie").cast("bigint"))
    got = knn.knn_site_time(spark.createDataFrame(q), ed, group_cols=["g"], bag_cols=["bag"], query_cols=["qid"], k_max=k,
                            shared_probes=shared)
    got = got.select("g", "qid", "bag", "tie", "before", "take").toPandas()
    want = _brute_site_time(q, e)
    key = ["g", "qid", "bag", "tie"]
    a = got.sort_values(key).reset_index(drop=True)
    b = want.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a[key + ["before", "take"]].astype("int64", errors="ignore").values == b[key + ["before", "take"]].values).all()


def test_bag_smaller_than_k_returns_all(spark):
    e = spark.createDataFrame([("p", 0, 0.0, 0.0, 5, 0, 1), ("p", 0, 1.0, 1.0, 7, 1, 1)],
                              "g string, bag int, e_lon double, e_lat double, e_month int, tie bigint, mult int")
    q = spark.createDataFrame([("p", 0, 3.0, 3.0, 1, 1.0, 5)], "g string, qid int, q_lon double, q_lat double, q_month int, c double, k int")
    got = knn.knn_site_time(q, e, group_cols=["g"], bag_cols=["bag"], query_cols=["qid"], k_max=5).collect()
    assert sorted(r["tie"] for r in got) == [0, 1]


def test_planar_knn_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    pts = pd.DataFrame({"g": "p", "e_lon": rng.integers(-20, 21, 60).astype(float), "e_lat": rng.integers(-10, 11, 60).astype(float)})
    pts = pts.drop_duplicates()
    qs = pd.DataFrame({"g": "p", "qid": range(30), "q_lon": rng.normal(0, 15, 30), "q_lat": rng.normal(0, 8, 30)})
    got = knn.knn_planar(spark.createDataFrame(qs), spark.createDataFrame(pts), group_cols=["g"], query_cols=["qid"], k=3,
                         tie_cols=["e_lon", "e_lat"]).toPandas()
    for _, r in qs.iterrows():
        d2 = (pts.e_lon - r.q_lon) ** 2 + (pts.e_lat - r.q_lat) ** 2
        want = pts.assign(d2=d2).sort_values(["d2", "e_lon", "e_lat"]).head(3)
        g = got[got.qid == r.qid].sort_values("rank")
        assert list(zip(g.e_lon, g.e_lat)) == list(zip(want.e_lon, want.e_lat))


def test_observations_are_never_broadcast(spark):
    entries = spark.createDataFrame([("p", 0, float(i), 0.0, m, 10 * i + m, 1, 5.0) for i in range(4) for m in range(1, 6)],
                                    "g string, bag int, e_lon double, e_lat double, e_month int, tie long, mult int, value double")
    queries = spark.createDataFrame([("p", 1, 0.4, 0.0, 2, 1.0, 3)], "g string, qid int, q_lon double, q_lat double, q_month int, c double, k int")
    found = knn.knn_site_time(queries, entries, group_cols=["g"], bag_cols=["bag"], query_cols=["qid"], k_max=3)
    assert found.count() == 3
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "strategy=merge" in joins[0]  # the outermost join brings in the observations


def test_queries_without_draws_nearby_look_at_more_sites(spark, monkeypatch):
    """Bag 1 has no draw at the sixty sites nearest the queries, and bag 2 fewer draws than are asked for."""
    rows = [("p", 0, float(i), 0.0, 5, i, 1) for i in range(100)] + [("p", 1, float(i), 0.0, 5 + i % 3, i, 1) for i in range(60, 100)]
    rows += [("p", 2, 99.0, 0.0, 4, 99, 2)]
    e = pd.DataFrame(rows, columns=["g", "bag", "e_lon", "e_lat", "e_month", "tie", "mult"])
    q = pd.DataFrame([("p", i, i / 4, 1.0, 5, 0.5, 3) for i in range(8)], columns=["g", "qid", "q_lon", "q_lat", "q_month", "c", "k"])
    tables, store = {}, knn.stored

    def keep(df, name):
        tables[name] = store(df, name)
        return tables[name]

    monkeypatch.setattr(knn, "stored", keep)
    schema = "g string, bag int, e_lon double, e_lat double, e_month int, tie long, mult int"
    found = knn.knn_site_time(spark.createDataFrame(q, "g string, qid int, q_lon double, q_lat double, q_month int, c double, k int"),
                              spark.createDataFrame(e, schema), group_cols=["g"], bag_cols=["bag"], query_cols=["qid"], k_max=3)
    got = sorted(map(tuple, found.select("g", "qid", "bag", "tie", "before", "take").collect()))
    assert got == sorted(_brute_site_time(q, e).itertuples(index=False, name=None))
    assert tables["wider-bounds"].where("_u2 IS NULL").isEmpty()
    # The queries of bag 0 meet the sites around them only.
    assert tables["location-sites"].where("_level = 0 AND abs(q_lon - e_lon) > 50").isEmpty()
