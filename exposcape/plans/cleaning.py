"""Cleaning jobs: monitor readings -> typed, validated site-day and site-month tables.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the input tables,
plus an optional output folder (a fresh folder under the session's checkpoint
folder when omitted). Outputs are replaced on rerun (Spark ``overwrite`` save
mode); appending is opt-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcape.operators import rollups
from exposcape.session import scratch_path
from exposcape.sources import tables
from exposcape.sources.files import read_monthly_csv, write_monthly_csv

MONTHLY_COLS = ["pollutant", "longitude", "latitude", "month_idx", "max_value", "mean_value"]


def monthly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned monthly series (lazy; nothing is written)."""
    return rollups.monthly_from_readings(tables.monitor_readings(spark, base_dir)).select(*MONTHLY_COLS)


def daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged site-day values of valid readings (lazy)."""
    valid = rollups.valid_readings(tables.monitor_readings(spark, base_dir))
    return rollups.daily_site_values(valid).select(
        "pollutant", "longitude", "latitude", "obs_date", "mean_value", "max_value", "n_readings"
    )


def write_monthly_table(monthly: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the monthly table as Parquet partitioned by pollutant and read it back."""
    monthly.select(*MONTHLY_COLS).write.mode(mode).partitionBy("pollutant").parquet(path)
    return monthly.sparkSession.read.parquet(path).select(*MONTHLY_COLS)


def clean_readings_to_monthly(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate readings, quarantine the rest with a reason, write and return the monthly table.

    Writes ``<output_dir>/monthly`` (Parquet, partitioned by pollutant) and
    ``<output_dir>/quarantine`` (the left-out rows with ``reason``).
    """
    out = output_dir or scratch_path(spark, "clean_readings")
    readings = tables.monitor_readings(spark, base_dir)
    rollups.quarantined_readings(readings).write.mode("overwrite").parquet(f"{out}/quarantine")
    return write_monthly_table(rollups.monthly_from_readings(readings), f"{out}/monthly")


def daily_site_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site-day values: mean of means, max of maxima and number of readings merged."""
    return daily_series(spark, base_dir)


def export_monthly_csv(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write the monthly series as headerless CSV per pollutant folder and read it back."""
    out = output_dir or scratch_path(spark, "monthly_csv")
    write_monthly_csv(monthly_series(spark, base_dir), out, mode=mode)
    return read_monthly_csv(spark, out)


def monthly_long_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two rows per monthly row: target 'max' and 'mean' with the value in ``actual``."""
    m = monthly_series(spark, base_dir)
    return m.unpivot(
        ["pollutant", "longitude", "latitude", "month_idx"],
        [F.col("max_value").alias("max"), F.col("mean_value").alias("mean")],
        "target",
        "actual",
    )
