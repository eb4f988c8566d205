"""A Parquet table updated by key, whose readers never see half an update.

Rows are partitioned (for example by pollutant and year). An update writes new versions of the partitions it
touches beside the old ones, under ``data/version=<n>``, and then one small file that names them, under
``current/version=<n>``. Readers take the latest version named of every partition, so an update that was stopped at
any point changes nothing and is simply run again. Earlier versions stay until the table's owner removes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def upsert(updates: DataFrame, path: str, keys: list[str], partition_cols: list[str], version: int) -> None:
    """Replace or insert ``updates`` (full rows, no null in ``partition_cols``) by ``keys`` into the table at ``path``.

    Versions are numbered by the caller in ascending order, such as by the batches of a stream; a version that is
    complete is not written again. The touched partitions are collected to the driver: their number is bounded by
    the partitioning (such as pollutants x years), not by the data.
    """
    spark = updates.sparkSession
    if path_exists(spark, f"{path}/current/version={version}/_SUCCESS"):
        return
    merged = updates = updates.checkpoint(eager=True)
    touched = updates.select(*partition_cols).distinct()
    if path_exists(spark, f"{path}/current"):
        same = lambda row: reduce(lambda a, b: a & b, [F.col(c) == F.lit(row[c]) for c in row.asDict()])
        replaced = latest_versions(spark, path).join(touched, partition_cols).collect()
        if replaced:
            # Literal conditions, so that only these partitions are listed and read.
            old = spark.read.parquet(f"{path}/data").where(reduce(lambda a, b: a | b, map(same, replaced))).select(*updates.columns)
            merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{path}/data/version={version}")
    touched.coalesce(1).write.mode("overwrite").parquet(f"{path}/current/version={version}")


def latest_versions(spark: SparkSession, path: str) -> DataFrame:
    """The partition columns and the current ``version`` of every partition."""
    named = spark.read.parquet(f"{path}/current")
    return named.groupBy(*[c for c in named.columns if c != "version"]).agg(F.max("version").alias("version"))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the table as the last finished update left them."""
    latest = latest_versions(spark, path)
    # One row per partition.
    return spark.read.parquet(f"{path}/data").join(F.broadcast(latest), latest.columns, "left_semi").drop("version")
