"""Readers for the stored input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The input tables the jobs read.
MONITOR_READINGS = "monitor_readings"
DAILY_FILES = "daily_files"
DAILY_ARCHIVES = "daily_archives"
BLOCK_CENTROIDS = "block_centroids"
COUNTY_BLOCKS = "county_blocks"
MODEL_SETTINGS = "model_settings"
GRID_VALUES = "grid_values"
SCORE_FILES = "score_files"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def monitor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MONITOR_READINGS)


def daily_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DAILY_FILES)


def daily_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DAILY_ARCHIVES)


def block_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BLOCK_CENTROIDS)


def county_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COUNTY_BLOCKS)


def model_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MODEL_SETTINGS)


def grid_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, GRID_VALUES)


def score_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SCORE_FILES)
