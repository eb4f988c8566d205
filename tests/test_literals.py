"""Small literal cases for each formula and each cleaning, sampling and scoring rule."""

from __future__ import annotations

import datetime as dt
import io
import math
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from exposcape.functions import dates
from exposcape.functions.codes import check_request
from exposcape.functions.hashing import seeded_hash
from exposcape.operators import idw, knn, rollups, sampling


def test_hash_matches_published_value(spark):
    assert spark.range(1).select(seeded_hash(42, 0, 0)).first()[0] == 635248576170209179


def test_mean_of_daily_means(spark):
    rows = [("x", 1.0, 2.0, dt.date(2000, 1, 1), 2.0, 5.0), ("x", 1.0, 2.0, dt.date(2000, 1, 1), 4.0, 6.0),
            ("x", 1.0, 2.0, dt.date(2000, 1, 2), 9.0, 7.0)]
    df = spark.createDataFrame(rows, "pollutant string, longitude double, latitude double, obs_date date, mean_value double, max_value double")
    m = rollups.monthly_rollup(rollups.daily_site_values(df)).first()
    assert m["mean_value"] == 6.0 and m["max_value"] == 7.0


def test_instruments_of_a_site_day_merge(spark):
    # Site one reports twice on one day and once on the next; site two shares the day but not the place.
    rows = [(-80.5, 1, 2.0, 9.0), (-80.5, 1, 6.0, 7.5), (-80.5, 2, 1.25, 1.5), (-81.0, 1, 3.0, 3.5)]
    df = spark.createDataFrame(
        [("x", lon, 41.0, dt.date(2003, 6, day), mean, top) for lon, day, mean, top in rows],
        "pollutant string, longitude double, latitude double, obs_date date, mean_value double, max_value double",
    )
    days = {(r["longitude"], r["obs_date"].day): (r["mean_value"], r["max_value"]) for r in rollups.daily_site_values(df).collect()}
    assert days == {(-80.5, 1): (4.0, 9.0), (-80.5, 2): (1.25, 1.5), (-81.0, 1): (3.0, 3.5)}


@pytest.mark.parametrize("m,year,month,lyear,lmonth", [(1, 1990, 1, 1990, 2), (12, 1990, 12, 1991, 1), (88, 1997, 4, 1997, 5), (312, 2015, 12, 2016, 1)])
def test_month_labels(spark, m, year, month, lyear, lmonth):
    c = F.lit(m)
    r = spark.range(1).select(dates.label_year(c), dates.label_month(c), dates.legacy_year(c), dates.legacy_month(c)).first()
    assert tuple(r) == (year, month, lyear, lmonth)
    d = spark.range(1).select(dates.month_index(F.make_date(F.lit(year), F.lit(month), F.lit(1)))).first()[0]
    assert d == m


def test_date_parsing(spark):
    texts = ["1997-4-3", "1997-04-03", "1997-02-30", "1990", "x", "01997-1-1", "2015-12-31"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dates.parse_ymd(F.col("t"))).collect()]
    assert got == [dt.date(1997, 4, 3), dt.date(1997, 4, 3), None, None, None, None, dt.date(2015, 12, 31)]


def test_request_checks():
    assert check_request("ozone", 1990) == "44201"
    for bad in [("lead", 2000), ("ozone", 1980), ("no2", 2020)]:
        with pytest.raises(ValueError):
            check_request(*bad)


# Neighbours and IDW: query at (0, 0, month 1), time scale 0.5, k = 3.
POINTS = {"a": (1.0, 0.0, 1, 10.0, 5.0), "b": (0.0, 2.0, 1, 20.0, 8.0), "c": (0.0, 0.0, 9, 40.0, 11.0), "d": (3.0, 4.0, 1, 99.0, 50.0)}


def _estimate(spark, bag: list[str], power: float, q=(0.0, 0.0, 1)):
    counts = {p: bag.count(p) for p in dict.fromkeys(bag)}
    entries = spark.createDataFrame(
        [("g", 0, POINTS[p][0], POINTS[p][1], POINTS[p][2], i, n, POINTS[p][3], POINTS[p][4], list(range(n)))
         for i, (p, n) in enumerate(counts.items())],
        "g string, bag int, e_lon double, e_lat double, e_month int, tie bigint, mult int, max_value double, mean_value double, draws array<bigint>",
    )
    queries = spark.createDataFrame([("g", 1, q[0], q[1], q[2], 0.5, 3, power)],
                                    "g string, qid int, q_lon double, q_lat double, q_month int, c double, k int, power double")
    nb = knn.knn_site_time(queries, entries, group_cols=["g"], bag_cols=["bag"], query_cols=["qid"], k_max=3)
    return idw.idw_estimate(nb, ["g", "qid", "bag", "power"], {"max_est": "max_value", "mean_est": "mean_value"}).first()


@pytest.mark.parametrize("bag,power,mx,mean", [
    (["a", "b", "c", "d"], 2.0, 13.333333, 5.857143),
    (["a", "b", "c", "d"], 4.5, 10.478456, 5.137936),
    (["a", "a", "b", "c"], 2.0, 11.111111, 5.333333),
    (["a", "b"], 2.0, 12.0, 5.6),
])
def test_idw_cases(spark, bag, power, mx, mean):
    r = _estimate(spark, bag, power)
    assert math.isclose(r["max_est"], mx, abs_tol=1e-6) and math.isclose(r["mean_est"], mean, abs_tol=1e-6)


def test_zero_distance_takes_plain_mean(spark):
    r = _estimate(spark, ["a", "b", "c", "d"], 2.0, q=(1.0, 0.0, 1))
    assert r["max_est"] == 10.0 and r["mean_est"] == 5.0


def test_fold_sizes_and_bag_sizes(spark):
    p = spark.range(23).withColumnRenamed("id", "pos")
    sizes = sorted(r[1] for r in sampling.assign_folds(p, 10).groupBy("fold").count().collect())
    assert sizes == [2] * 7 + [3] * 3
    plan = spark.createDataFrame([("x", 0, 20, 1, 0.75), ("x", 1, 21, 1, 0.75)], "pollutant string, fold int, n bigint, bags int, alpha double")
    counts = {r["fold"]: r["count"] for r in sampling.bootstrap_draws(spark, plan).groupBy("fold").count().collect()}
    assert counts == {0: 15, 1: 15}


def test_training_index_round_trip(spark):
    df = spark.range(0, 57).withColumnRenamed("id", "pos").crossJoin(spark.range(10).withColumnRenamed("id", "fold"))
    f = F.lit(10)
    r = df.withColumn("j", sampling.train_index(F.col("pos"), F.col("fold"), f)).where("j is not null")
    r = r.withColumn("back", sampling.train_pos(F.col("j"), F.col("fold"), f))
    assert r.where("back != pos").count() == 0
    # j numbers the training rows 0..n-1 in ascending pos.
    from pyspark.sql import Window
    w = Window.partitionBy("fold").orderBy("pos")
    assert r.withColumn("rn", F.row_number().over(w) - 1).where("rn != j").count() == 0


HEADER = ",".join(f"h{i}" for i in range(29))


def _line(lat="33.5", lon="-86.5", day="1995-4-3", mean="0.03", mx="0.05", quote_name=False):
    fields = ["01", "073", "0023", "44201", "1", lat, lon, "WGS84", "Ozone", "1 HOUR", "std", day, "ppm", "None",
              "24", "100.0", mean, mx, "9", "40", "087", "m", "x", "y", "s", "c", "t", "mm", "z"]
    if quote_name:
        fields[8] = '"Ozone, ""total"""'
    return ",".join(fields)
