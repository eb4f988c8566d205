"""Continuous and incremental maintenance of the daily and monthly tables.

Late readings are never dropped: a reading arriving years after its date
updates its own day and month. Restarts resume from the streaming checkpoint
(Structured Streaming records finished batches), and every write is an
idempotent upsert by key or an overwrite of the batch's own folder, so a
replayed batch neither loses nor double-counts rows.

* :func:`start_monthly_refresh` keeps the monthly table current: each batch adds
  its partial sums per site-day, and the site-months it touched are recomputed.
* :func:`start_daily_refresh` keeps the daily table current with Spark's own
  streaming aggregation (sum, count and max per site-day, update mode).
* :func:`start_file_ingest` parses delivered raw files as they arrive.
* :func:`merge_arrivals` merges deliveries into a monthly table in the same way; a
  repeated delivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exposcape.functions.dates import month_index
from exposcape.operators import rollups
from exposcape.sources import raw
from exposcape.streaming.keyed_table import upsert

SITE = ["pollutant", "longitude", "latitude"]
MONTH_KEY = [*SITE, "month_idx"]
DAY_KEY = [*SITE, "obs_date"]
MONTHLY_COLS = [*MONTH_KEY, "max_value", "mean_value"]
DAILY_COLS = [*DAY_KEY, "mean_value", "max_value", "n_readings"]

PARTIAL_COLS = ["sum_mean", "n", "max_value", "last_loaded_at"]


def days_of_months(parts: DataFrame, months: DataFrame) -> DataFrame:
    """The site-days of the given site-months, summed over all deliveries.

    ``months`` is a stored table: by its true size Spark sends the few months of a delivery to the days of all
    earlier ones, which would otherwise be shuffled again for every delivery.
    """
    month = month_index(F.col("obs_date")).alias("month_idx")
    return parts.select(*DAY_KEY, "year", month, *PARTIAL_COLS).join(months, [*MONTH_KEY, "year"], "left_semi").groupBy(*DAY_KEY, "month_idx").agg(
        F.sum("sum_mean").alias("sum_mean"), F.sum("n").alias("n"), F.max("max_value").alias("max_value"),
        F.max("last_loaded_at").alias("last_loaded_at"))


def merge_part(readings: DataFrame, table_path: str, part: str) -> None:
    """Merge one delivery of readings into the monthly table at ``table_path``; merging it again changes nothing.

    ``daily`` keeps the partial sums of every site-day per delivery, ``touched`` names the site-months of each
    delivery, and ``monthly`` has their values, computed over all deliveries so far. A delivery writes
    only folders of its own, so a merge that was stopped at any point is simply run again.
    """
    spark = readings.sparkSession
    partial = rollups.valid_readings(readings).groupBy(*DAY_KEY).agg(
        F.sum("mean_value").alias("sum_mean"), F.count(F.lit(1)).alias("n"), F.max("max_value").alias("max_value"),
        F.max("loaded_at").alias("last_loaded_at"))
    own = f"{table_path}/daily/part={part}"
    partial.withColumn("year", F.year("obs_date")).repartition("pollutant", "year").write.mode("overwrite").partitionBy(
        "pollutant", "year").parquet(own)
    schema = "pollutant string, year int, longitude double, latitude double, obs_date date, sum_mean double, n long, max_value double, last_loaded_at timestamp"
    months_of_part = f"{table_path}/touched/part={part}"
    spark.read.schema(schema).parquet(own).select(*SITE, "year", month_index(F.col("obs_date")).alias("month_idx")).distinct().write.mode(
        "overwrite").parquet(months_of_part)
    days = days_of_months(spark.read.schema(f"part string, {schema}").parquet(f"{table_path}/daily"),
                          spark.read.schema("pollutant string, longitude double, latitude double, year int, month_idx int").parquet(months_of_part))
    months = days.groupBy(*MONTH_KEY).agg(
        F.max("max_value").alias("max_value"), F.avg(F.col("sum_mean") / F.col("n")).alias("mean_value"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("n").alias("n_readings"))
    months.write.mode("overwrite").parquet(f"{table_path}/monthly/part={part}")


def read_merged_monthly(spark: SparkSession, table_path: str) -> DataFrame:
    """The current row of every site-month: the one that rests on the most readings."""
    values = ["max_value", "mean_value", "n_days", "last_loaded_at"]
    rows = spark.read.parquet(f"{table_path}/monthly").groupBy(*MONTH_KEY).agg(F.max_by(F.struct(*values), "n_readings").alias("row"))
    return rows.select(*MONTH_KEY, *[F.col("row")[v].alias(v) for v in values])


def start_monthly_refresh(readings: DataFrame, table_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain the monthly table at ``table_path`` from a stream of monitor readings."""
    return (
        readings.writeStream.foreachBatch(lambda batch, batch_id: merge_part(batch, table_path, f"batch-{batch_id}"))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_daily_refresh(readings: DataFrame, table_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain merged site-day values at ``table_path`` from a stream of monitor readings; read them with ``read_current``."""
    valid = rollups.valid_readings(readings)
    days = valid.groupBy(*DAY_KEY).agg(
        F.sum("mean_value").alias("_sum"), F.count(F.lit(1)).alias("n_readings"), F.max("max_value").alias("max_value")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *DAY_KEY, (F.col("_sum") / F.col("n_readings")).alias("mean_value"), "max_value", "n_readings",
            F.year("obs_date").alias("year"),
        )
        upsert(rows, table_path, DAY_KEY, ["pollutant", "year"], version=batch_id)

    return (
        days.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_file_ingest(lines: DataFrame, out: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse a stream of raw file lines (each file arriving whole) into ``<out>/readings``.

    Bad lines go to ``<out>/quarantine`` and rejected files to
    ``<out>/rejected_files``. Each batch writes its own ``batch=<id>`` folder
    with overwrite, so a replayed batch replaces its earlier attempt.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = raw.parse_lines(batch).checkpoint(eager=True)
        good = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *raw.READING_COLS)
        good.write.mode("overwrite").parquet(f"{out}/readings/batch={batch_id}")
        parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine/batch={batch_id}")
        raw.rejected_files(batch).write.mode("overwrite").parquet(f"{out}/rejected_files/batch={batch_id}")

    return (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/readings").select("file_name", "line_no", *raw.READING_COLS)


def arrival_date(ts) -> F.Column:
    """UTC calendar date of a load time."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def merge_arrivals(readings: DataFrame, table_path: str) -> None:
    """Merge the readings of one or more arrival dates into a monthly table.

    The delivery is known by its content: the same rows again change nothing, and
    other rows of a date already merged, such as the second part of a day, are added.
    """
    row = F.xxhash64(*sorted(readings.columns)).cast("decimal(38,0)")
    count, total = readings.agg(F.count(F.lit(1)), F.sum(row)).first()
    if count:
        merge_part(readings, table_path, f"rows-{count}-{int(total) % 2**64:x}" if total is not None else f"rows-{count}")
