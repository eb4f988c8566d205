"""Streaming and incremental jobs on small made-up readings landed by the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from exposcape.operators import rollups
from exposcape.streaming import refresh
from exposcape.streaming.keyed_table import read_current, upsert
from tests.helpers import assert_frames_match

SCHEMA = (
    "file_name string, parameter_code string, latitude double, longitude double, date_local string, "
    "mean_value double, max_value double, poc int, loaded_at timestamp"
)


def _readings(spark):
    # Made-up readings: two sites, a repeat, a late arrival, an invalid code and a NaN value.
    t = dt.datetime
    rows = [
        ("f", "44201", 30.0, -90.0, "2000-01-05", 1.0, 2.0, 1, t(2000, 1, 6)),
        ("f", "44201", 30.0, -90.0, "2000-01-05", 3.0, 5.0, 2, t(2000, 1, 6)),
        ("f", "44201", 30.0, -90.0, "2000-1-9", 9.0, 9.5, 1, t(2000, 1, 10)),
        ("f", "44201", 30.0, -90.0, "2000-1-9", 9.0, 9.5, 1, t(2000, 1, 10)),
        ("f", "44201", 31.0, -91.0, "2000-02-01", 4.0, 4.0, 1, t(2000, 2, 2)),
        ("f", "88101", 31.0, -91.0, "1999-02-01", 7.0, 8.0, 1, t(2003, 5, 1)),
        ("f", "44201", 30.0, -90.0, "2000-01-20", 6.0, 7.0, 1, t(2005, 1, 1)),
        ("f", "12345", 30.0, -90.0, "2000-01-20", 6.0, 7.0, 1, t(2000, 1, 21)),
        ("f", "44201", 30.0, -90.0, "2000-01-21", float("nan"), 7.0, 1, t(2000, 1, 22)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _land(df, landing: str) -> None:
    times = sorted({r[0] for r in df.select("loaded_at").distinct().collect()})
    for i, ts in enumerate(times):
        df.where(F.col("loaded_at") == F.lit(ts)).coalesce(1).write.parquet(f"{landing}/part={i:04d}")


def test_monthly_refresh_equals_batch_cleaning(spark):
    work = tempfile.mkdtemp(prefix="exposcape-stream-")
    df = _readings(spark)
    _land(df, f"{work}/landing")
    for _ in range(2):  # a second start finds nothing new and changes nothing
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
        refresh.start_monthly_refresh(stream, f"{work}/monthly", f"{work}/ckpt").awaitTermination()
    got = refresh.read_merged_monthly(spark, f"{work}/monthly").select(*refresh.MONTHLY_COLS).toPandas()
    want = rollups.monthly_from_readings(df).select(*refresh.MONTHLY_COLS).toPandas()
    assert_frames_match(got, want, refresh.MONTH_KEY, rel=1e-12)


def test_daily_refresh_equals_batch_merge(spark):
    work = tempfile.mkdtemp(prefix="exposcape-stream-")
    df = _readings(spark)
    _land(df, f"{work}/landing")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
    refresh.start_daily_refresh(stream, f"{work}/daily", f"{work}/ckpt").awaitTermination()
    got = read_current(spark, f"{work}/daily").select(*refresh.DAILY_COLS).toPandas()
    want = rollups.daily_site_values(rollups.valid_readings(df)).select(*refresh.DAILY_COLS).toPandas()
    assert_frames_match(got, want, refresh.DAY_KEY, rel=1e-12)


def test_arrival_merges_survive_stops_repeats_and_split_days(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="exposcape-merge-")
    df = _readings(spark)
    early = F.col("loaded_at") < F.lit(dt.datetime(2001, 1, 1))
    parts = [df.where(early & (F.col("poc") == 1)), df.where(early & (F.col("poc") == 2)), df.where(~early)]  # one arrival day comes in two parts
    write = DataFrameWriter.parquet
    for part in parts:
        for allowed in (0, 1):  # stopped before its first and before its second write
            left = [allowed]

            def stopping(self, path, left=left, **options):
                if not left[0]:
                    raise InterruptedError(path)
                left[0] -= 1
                write(self, path, **options)

            monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
            with pytest.raises(InterruptedError):
                refresh.merge_arrivals(part, work)
            monkeypatch.setattr(DataFrameWriter, "parquet", write)
        refresh.merge_arrivals(part, work)
    refresh.merge_arrivals(parts[0], work)
    got = refresh.read_merged_monthly(spark, work).toPandas()
    want = rollups.monthly_from_readings(df).toPandas()
    assert_frames_match(got[list(want.columns)], want, refresh.MONTH_KEY, rel=1e-12)
    jan = got[(got.pollutant == "ozone") & (got.month_idx == 121) & (got.latitude == 30.0)].iloc[0]
    assert jan.n_days == 3 and pd.Timestamp(jan.last_loaded_at) == pd.Timestamp(2005, 1, 1)


def test_a_delivery_does_not_shuffle_the_days_of_earlier_ones(spark, monkeypatch):
    """Its few site-months are sent to the stored days, even where the delivery itself is too large for that."""
    work = tempfile.mkdtemp(prefix="exposcape-merge-")
    number = F.col("id")
    # Made-up readings: ten a day at one site.
    day = F.date_add(F.lit("2000-01-01").cast("date"), (number % 700).cast("int")).cast("string")
    made = spark.range(7000).select(
        F.lit("f").alias("file_name"), F.lit("44201").alias("parameter_code"), F.lit(30.0).alias("latitude"), F.lit(-90.0).alias("longitude"),
        day.alias("date_local"), F.rand(1).alias("mean_value"), F.rand(2).alias("max_value"), F.lit(1).alias("poc"),
        F.timestamp_seconds(number + 10**9).alias("loaded_at"))
    joins = []
    write = DataFrameWriter.parquet

    def noting(self, path, **options):
        if "/monthly/" in path:
            joins.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        refresh.merge_arrivals(made, work)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in joins[0] and "SortMergeJoin" not in joins[0]
    assert refresh.read_merged_monthly(spark, work).count() == 23


def test_upsert_replaces_by_key_and_survives_stops(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="exposcape-table-") + "/t"
    schema = "k string, m int, v double, year int"
    read = lambda: sorted((r.k, r.m, r.v) for r in read_current(spark, path).collect())
    first = [("x", 1, 1.0), ("x", 2, 2.0), ("y", 1, 3.0)]
    upsert(spark.createDataFrame([(*row, 2000 + (row[0] == "y")) for row in first], schema), path, ["k", "m"], ["year"], version=0)
    assert read() == first
    b = spark.createDataFrame([("x", 2, 20.0, 2000), ("x", 3, 30.0, 2000), ("z", 1, 5.0, 2002)], schema)

    write = DataFrameWriter.parquet

    def stopping(self, target, **options):
        if "/current/" in target:
            raise InterruptedError(target)
        write(self, target, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(InterruptedError):
        upsert(b, path, ["k", "m"], ["year"], version=1)
    assert read() == first
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    for _ in range(2):
        upsert(b, path, ["k", "m"], ["year"], version=1)
        assert read() == [("x", 1, 1.0), ("x", 2, 20.0), ("x", 3, 30.0), ("y", 1, 3.0), ("z", 1, 5.0)]
