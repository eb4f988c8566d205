"""Cleaning rules and roll-ups: readings -> site-days -> site-months -> block-years.

A site has no id; it is its (longitude, latitude) pair compared as doubles.
All roll-ups are plain ``groupBy`` aggregations, so Spark combines partial
aggregates map-side before shuffling and a hot site never funnels its raw rows
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcape.functions.codes import pollutant_from_code
from exposcape.functions.dates import in_series, label_year, month_index, parse_ymd

SITE = ["pollutant", "longitude", "latitude"]

# Reasons a reading is left out, in the order they are tested.
REASONS = ["unknown_code", "bad_date", "date_out_of_range", "null_mean", "nan_mean", "null_max", "nan_max"]


def rejection_reason(pollutant: Column, obs_date: Column, mean_value: Column, max_value: Column) -> Column:
    """The first reason that makes a reading invalid, or null for a valid reading."""
    return (
        F.when(pollutant.isNull(), F.lit("unknown_code"))
        .when(obs_date.isNull(), F.lit("bad_date"))
        .when(~in_series(obs_date), F.lit("date_out_of_range"))
        .when(mean_value.isNull(), F.lit("null_mean"))
        .when(F.isnan(mean_value), F.lit("nan_mean"))
        .when(max_value.isNull(), F.lit("null_max"))
        .when(F.isnan(max_value), F.lit("nan_max"))
    )


def classify_readings(readings: DataFrame) -> DataFrame:
    """Add ``pollutant``, ``obs_date`` and ``reason`` (null when valid) to monitor readings."""
    return (
        readings.withColumn("pollutant", pollutant_from_code(F.col("parameter_code")))
        .withColumn("obs_date", parse_ymd(F.col("date_local")))
        .withColumn(
            "reason",
            rejection_reason(F.col("pollutant"), F.col("obs_date"), F.col("mean_value"), F.col("max_value")),
        )
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Valid readings: known code, a real date inside the series, non-null non-NaN values.

    Returns pollutant, longitude, latitude, obs_date, mean_value, max_value plus
    any extra columns requested by later steps (they are pruned by Catalyst when
    unused). Repeated rows are kept; every row counts.
    """
    return classify_readings(readings).where(F.col("reason").isNull()).drop("reason")


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Rows left out by cleaning, each with the first reason that applies."""
    return classify_readings(readings).where(F.col("reason").isNotNull())


def daily_site_values(valid: DataFrame) -> DataFrame:
    """Merge readings of one site and day: mean of means, max of maxima, row count."""
    return valid.groupBy(*SITE, "obs_date").agg(
        F.avg("mean_value").alias("mean_value"),
        F.max("max_value").alias("max_value"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Per site and month: unweighted mean of daily means, max of daily maxima."""
    return (
        daily.withColumn("month_idx", month_index(F.col("obs_date")))
        .groupBy(*SITE, "month_idx")
        .agg(F.max("max_value").alias("max_value"), F.avg("mean_value").alias("mean_value"))
        .select(*SITE, "month_idx", "max_value", "mean_value")
    )


def monthly_from_readings(readings: DataFrame) -> DataFrame:
    """The monthly series straight from raw monitor readings."""
    return monthly_rollup(daily_site_values(valid_readings(readings)))


def annual_exposure(estimates: DataFrame) -> DataFrame:
    """Per block and calendar year: max of max, max of mean, mean of max estimates."""
    return (
        estimates.withColumn("year", label_year(F.col("month_idx")))
        .groupBy("pollutant", "blk_id", "longitude", "latitude", "year")
        .agg(
            F.max("max_est").alias("max_of_max"),
            F.max("mean_est").alias("max_of_mean"),
            F.avg("max_est").alias("mean_of_max"),
        )
        .select("pollutant", "blk_id", "longitude", "latitude", "year", "max_of_max", "max_of_mean", "mean_of_max")
    )
