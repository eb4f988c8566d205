"""Data-quality and network reports over monitor readings and the monthly series.

All reports are single aggregation plans: Spark combines partial aggregates
before shuffling, and windows are only used over bounded partitions (one
site's months, or one pollutant-year's site-months with a top-k limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposcape.functions.dates import (
    days_in_month_of_index,
    label_month,
    label_year,
    legacy_month,
    legacy_year,
    month_index,
    parse_ymd,
)
from exposcape.operators import rollups
from exposcape.plans.cleaning import daily_series, monthly_series
from exposcape.session import scratch_path
from exposcape.sources import tables

SITE = ["pollutant", "longitude", "latitude"]

# A source file name that names a parameter code and a data year.
FILE_NAME_PATTERN = r"daily_([0-9]+)_([0-9]+)\.csv$"


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_index_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct date text that is a real year-month-day date, with its parts and month index."""
    texts = tables.monitor_readings(spark, base_dir).select("date_local").distinct()
    d = parse_ymd(F.col("date_local"))
    return (
        texts.withColumn("obs_date", d)
        .where(F.col("obs_date").isNotNull())
        .select(
            "date_local",
            "obs_date",
            F.year("obs_date").alias("year"),
            F.month("obs_date").alias("month"),
            F.dayofmonth("obs_date").alias("day"),
            month_index(F.col("obs_date")).alias("month_idx"),
        )
    )


def month_label_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar and legacy labels of every month index present in the monthly series."""
    m = monthly_series(spark, base_dir).select("month_idx").distinct()
    return m.select(
        "month_idx",
        label_year(F.col("month_idx")).alias("year"),
        label_month(F.col("month_idx")).alias("month"),
        legacy_year(F.col("month_idx")).alias("legacy_year"),
        legacy_month(F.col("month_idx")).alias("legacy_month"),
    )


def monthly_pollutant_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pollutant and month: reporting sites, average of site means, highest maximum."""
    m = monthly_series(spark, base_dir)
    return (
        m.groupBy("pollutant", "month_idx")
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.avg("mean_value").alias("avg_mean_value"),
            F.max("max_value").alias("max_max_value"),
        )
        .select(
            "pollutant", "month_idx",
            label_year(F.col("month_idx")).alias("year"), label_month(F.col("month_idx")).alias("month"),
            "n_sites", "avg_mean_value", "max_max_value",
        )
    )


def _site_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and month: valid days and readings (one row per monthly row)."""
    daily = daily_series(spark, base_dir)
    return (
        daily.withColumn("month_idx", month_index(F.col("obs_date")))
        .groupBy(*SITE, "month_idx")
        .agg(F.count(F.lit(1)).alias("n_days"), F.sum("n_readings").alias("n_readings"))
    )


def site_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site per pollutant with its span of months, months, days and readings."""
    sm = _site_months(spark, base_dir)
    return sm.groupBy(*SITE).agg(
        F.min("month_idx").alias("first_month_idx"),
        F.max("month_idx").alias("last_month_idx"),
        F.count(F.lit(1)).alias("n_months"),
        F.sum("n_days").cast("bigint").alias("n_days"),
        F.sum("n_readings").cast("bigint").alias("n_readings"),
    )


def site_month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of calendar days in each site-month that carry valid data."""
    sm = _site_months(spark, base_dir)
    dim = days_in_month_of_index(F.col("month_idx"))
    return sm.select(
        *SITE, "month_idx",
        F.col("n_days").cast("int").alias("n_days"),
        dim.alias("days_in_month"),
        (F.col("n_days") / dim).alias("coverage"),
    )


def monthly_series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holes in each site's monthly series: missing months and the longest run of them."""
    m = monthly_series(spark, base_dir).select(*SITE, "month_idx")
    w = Window.partitionBy(*SITE).orderBy("month_idx")
    gaps = m.withColumn("_gap", F.col("month_idx") - F.lag("month_idx").over(w) - F.lit(1))
    return gaps.groupBy(*SITE).agg(
        F.min("month_idx").alias("first_month_idx"),
        F.max("month_idx").alias("last_month_idx"),
        F.count(F.lit(1)).alias("n_months"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    ).select(
        *SITE, "first_month_idx", "last_month_idx", "n_months",
        (F.col("last_month_idx") - F.col("first_month_idx") + F.lit(1) - F.col("n_months")).cast("bigint").alias("n_missing"),
        "longest_gap",
    )


def multi_instrument_site_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-days merged from more than one valid reading, with their spread."""
    v = rollups.valid_readings(tables.monitor_readings(spark, base_dir))
    return (
        v.groupBy(*SITE, "obs_date")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_distinct("poc").alias("n_instruments"),
            F.min("mean_value").alias("min_mean"),
            F.max("mean_value").alias("max_mean"),
            F.max("max_value").alias("max_max"),
        )
        .where(F.col("n_readings") > 1)
    )


def duplicate_reading_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: rows, distinct rows over all columns, and the extra copies."""
    r = tables.monitor_readings(spark, base_dir)
    copies = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy("file_name")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))
    )


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per parameter code and data year: rows, rows over a year late, and the longest delay."""
    r = tables.monitor_readings(spark, base_dir).withColumn("_d", parse_ymd(F.col("date_local")))
    r = r.where(F.col("_d").isNotNull()).withColumn("_delay", F.datediff(utc_date(F.col("loaded_at")), F.col("_d")))
    return r.groupBy("parameter_code", F.year("_d").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("_delay") > 365, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def reading_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left out by cleaning, counted by raw parameter code and first reason."""
    q = rollups.quarantined_readings(tables.monitor_readings(spark, base_dir))
    return q.groupBy("parameter_code", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def file_name_consistency_check(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per source file: rows whose code, date or year disagree with the file name.

    Rows that disagree are written to ``<output_dir>/mismatches`` with a reason.
    """
    out = output_dir or scratch_path(spark, "file_name_check")
    r = tables.monitor_readings(spark, base_dir)
    base_name = F.regexp_extract(F.col("file_name"), r"([^/]+)$", 1)
    r = (
        r.withColumn("_code", F.regexp_extract(base_name, "^" + FILE_NAME_PATTERN, 1))
        .withColumn("_year", F.regexp_extract(base_name, "^" + FILE_NAME_PATTERN, 2))
        .where(F.col("_code") != "")
        .withColumn("_d", parse_ymd(F.col("date_local")))
        .withColumn("_code_bad", F.col("parameter_code") != F.col("_code"))
        .withColumn("_date_bad", F.col("_d").isNull())
        .withColumn("_year_bad", F.col("_d").isNotNull() & (F.year("_d") != F.col("_year").try_cast("int")))
    )
    reason = (
        F.when(F.col("_code_bad"), F.lit("code_mismatch"))
        .when(F.col("_date_bad"), F.lit("bad_date"))
        .when(F.col("_year_bad"), F.lit("year_mismatch"))
    )
    bad = r.withColumn("reason", reason).where(F.col("reason").isNotNull())
    bad.drop("_code", "_year", "_d", "_code_bad", "_date_bad", "_year_bad").write.mode("overwrite").parquet(
        f"{out}/mismatches"
    )
    def flag(c: str) -> F.Column:
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("bigint")

    return r.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        flag("_code_bad").alias("n_code_mismatch"),
        flag("_date_bad").alias("n_bad_date"),
        flag("_year_bad").alias("n_year_mismatch"),
    )


def site_coordinate_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site codes that report more than one coordinate pair."""
    r = tables.monitor_readings(spark, base_dir)
    codes = ["state_code", "county_code", "site_num"]
    pairs = r.groupBy(*codes, "latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy(*codes)
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.min("latitude").alias("lat_min"),
            F.max("latitude").alias("lat_max"),
            F.min("longitude").alias("lon_min"),
            F.max("longitude").alias("lon_max"),
        )
        .where(F.col("n_pairs") > 1)
    )


def top_monthly_max_sites(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Per pollutant and year, the site-months with the highest monthly maximum."""
    m = monthly_series(spark, base_dir).withColumn("year", label_year(F.col("month_idx")))
    w = Window.partitionBy("pollutant", "year").orderBy(
        F.col("max_value").desc(), "longitude", "latitude", "month_idx"
    )
    return (
        m.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("pollutant", "year", F.col("rank").cast("int"), "longitude", "latitude", "month_idx", "max_value")
    )


def approx_distinct_sites_by_month(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting sites per pollutant and month (HyperLogLog++)."""
    v = rollups.valid_readings(tables.monitor_readings(spark, base_dir))
    return (
        v.withColumn("month_idx", month_index(F.col("obs_date")))
        .groupBy("pollutant", "month_idx")
        .agg(F.approx_count_distinct(F.xxhash64("longitude", "latitude"), rsd).cast("double").alias("n_sites_est"))
    )


def approx_daily_mean_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily mean readings per pollutant and year."""
    v = rollups.valid_readings(tables.monitor_readings(spark, base_dir))
    q = F.percentile_approx("mean_value", [0.5, 0.9], accuracy)
    return (
        v.groupBy("pollutant", F.year("obs_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select("pollutant", "year", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
