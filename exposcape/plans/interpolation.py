"""Bagged space-time IDW estimates at block centroids.

The model, for a query q with time scale c, power p, k neighbours and m bags:

    d(q, o)  = sqrt((lon_q - lon_o)^2 + (lat_q - lat_o)^2 + (c * (month_q - month_o))^2)
    N_b(q)   = the k draws of bag b with the smallest d (ties: lower pos, then lower draw)
    est_b(q) = sum(d^-p * value) / sum(d^-p) over N_b(q)  (zero-distance draws: their plain mean)
    est(q)   = mean over bags of est_b(q)

Observations are the monthly series numbered by :func:`shuffle_positions`;
bag b draws floor(n * alpha) positions with replacement. One plan handles all
pollutants: pollutant and bag are key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exposcape.functions.dates import LAST_MONTH, label_month, label_year, legacy_month, legacy_year
from exposcape.operators import areas, knn, sampling
from exposcape.operators.rollups import annual_exposure as annual_rollup
from exposcape.plans.cleaning import monthly_series
from exposcape.session import scratch_path
from exposcape.sources import tables

MODEL_COLS = ["time_scale", "neighbors", "power", "alpha", "bags"]
ESTIMATE_COLS = ["pollutant", "blk_id", "longitude", "latitude", "month_idx", "year", "month", "max_est", "mean_est"]


def usable_settings(settings: DataFrame, pollutants: list[str] | None = None) -> DataFrame:
    """Model settings of pollutants whose five model columns are all set.

    When ``pollutants`` is given, every one of them must have settings;
    otherwise a ``ValueError`` is raised before any other work.
    """
    ok = settings
    for c in MODEL_COLS:
        ok = ok.where(F.col(c).isNotNull())
    ok = ok.select("pollutant", "parameter_code", "first_month", *MODEL_COLS)
    if pollutants is not None:
        have = {r[0] for r in ok.select("pollutant").collect()}
        missing = sorted(set(pollutants) - have)
        if missing:
            raise ValueError(f"no model settings for pollutant(s) {missing}")
        ok = ok.where(F.col("pollutant").isin(list(pollutants)))
    return ok


def positioned_observations(monthly: DataFrame, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """The monthly series with its repeatable random position ``pos`` per pollutant."""
    return sampling.shuffle_positions(monthly, seed=seed)


def bag_draws(spark: SparkSession, positioned: DataFrame, settings: DataFrame, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Every bootstrap draw with the drawn observation's values.

    Columns: pollutant, bag, draw, pos, longitude, latitude, month_idx,
    max_value, mean_value. Bag b of a pollutant with n observations has exactly
    floor(n * alpha) draws; draw d takes pos = H(seed, pollutant, -1, b, d) mod n.
    """
    n = positioned.groupBy("pollutant").agg(F.count(F.lit(1)).alias("n"))
    plan = settings.join(n, "pollutant").select(
        "pollutant", F.lit(sampling.NO_FOLD).alias("fold"), "n", "bags", "alpha"
    )
    draws = sampling.bootstrap_draws(spark, plan, seed=seed)
    return draws.join(positioned, (draws.pollutant == positioned.pollutant) & (draws.idx == positioned.pos)).select(
        draws.pollutant, "bag", "draw", "pos", "longitude", "latitude", "month_idx", "max_value", "mean_value"
    )


def drawn_observations(draw_rows: DataFrame) -> DataFrame:
    """Each drawn observation once, with ``draws`` (the bag of each draw) and ``numbers`` (the draws' numbers)."""
    each = F.sort_array(F.collect_list(F.struct("bag", "draw")))
    return (
        draw_rows.groupBy("pollutant", "pos", "longitude", "latitude", "month_idx", "max_value", "mean_value")
        .agg(each.alias("_each"))
        .withColumns({"draws": F.col("_each.bag"), "numbers": F.col("_each.draw")})
        .drop("_each")
    )


def centroid_months(centroids: DataFrame, settings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Query points: each distinct block once per pollutant, with the ``months`` that the pollutant covers.

    Blocks are repartitioned first so that later steps run in parallel even when the centroid list is one
    small file. The settings table has one row per pollutant, so its broadcast is bounded.
    """
    spark = centroids.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = centroids.select("blk_id", "longitude", "latitude").distinct().repartition(n, "blk_id")
    s = settings.select("pollutant", "time_scale", "neighbors", "power", *[c for c in ("bags",) if c in settings.columns],
                        F.sequence(F.col("first_month").cast("int"), F.lit(LAST_MONTH)).alias("months"))
    return blocks.crossJoin(F.broadcast(s))


def centroid_month_grid(centroids: DataFrame, settings: DataFrame, partitions: int | None = None) -> DataFrame:
    """The query points of :func:`centroid_months`, one row per month."""
    months = centroid_months(centroids, settings, partitions)
    return months.withColumn("month_idx", F.explode("months")).withColumn("t", F.col("time_scale") * F.col("month_idx")).drop("months", "bags")


def bagged_search(spark: SparkSession, base_dir: str, result: str, settings: DataFrame | None = None,
                  monthly: DataFrame | None = None, places: DataFrame | None = None, pollutants: list[str] | None = None,
                  seed: int = sampling.DEFAULT_SEED, nearest_sites: int | None = None) -> DataFrame:
    """Search the bags around the centroid grid, or around other ``places``; see :func:`areas.search_places` for the results."""
    settings = settings if settings is not None else usable_settings(tables.model_settings(spark, base_dir), pollutants)
    monthly = monthly if monthly is not None else monthly_series(spark, base_dir)
    if places is None:
        places = centroid_months(tables.block_centroids(spark, base_dir), settings)
    return search_bags(spark, monthly, settings, places, result, seed, nearest_sites)


def search_bags(spark: SparkSession, monthly: DataFrame, settings: DataFrame, places: DataFrame, result: str = "estimates",
                seed: int = sampling.DEFAULT_SEED, nearest_sites: int | None = None) -> DataFrame:
    """Search bags drawn from a given monthly series around the places, which have ``months`` or one row per month (``month_idx``)."""
    if "months" not in places.columns:
        place = [c for c in places.columns if c not in ("month_idx", "t", "bags")]
        places = places.groupBy(*place).agg(F.collect_list("month_idx").alias("months")).join(settings.select("pollutant", "bags"), "pollutant")
    monthly = monthly.join(settings.select("pollutant"), "pollutant", "left_semi")
    positioned = knn.stored(positioned_observations(monthly, seed), "positioned")
    drawn = drawn_observations(bag_draws(spark, positioned, settings, seed))
    if result != "neighbors":
        drawn = drawn.drop("numbers")
    return areas.search_places(places, drawn, ["pollutant"], result, nearest_sites=nearest_sites)


def labelled(estimates: DataFrame) -> DataFrame:
    """Estimates with their calendar labels."""
    month = F.col("month_idx")
    return estimates.withColumns({"year": label_year(month), "month": label_month(month)}).select(*ESTIMATE_COLS)


def estimate_monthly(spark: SparkSession, monthly: DataFrame, settings: DataFrame, places: DataFrame,
                     seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Bagged estimates at the places from a given monthly series."""
    return labelled(search_bags(spark, monthly, settings, places, seed=seed))


def estimate_centroids(spark: SparkSession, base_dir: str, pollutants: list[str] | None = None,
                       seed: int = sampling.DEFAULT_SEED, settings: DataFrame | None = None,
                       monthly: DataFrame | None = None, places: DataFrame | None = None,
                       nearest_sites: int | None = None) -> DataFrame:
    """Bagged estimates at every centroid and month."""
    return labelled(bagged_search(spark, base_dir, "estimates", settings, monthly, places, pollutants, seed, nearest_sites))


def approx_knn_interpolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid estimates from approximate neighbours (only each block's nearest three sites are searched)."""
    return estimate_centroids(spark, base_dir, nearest_sites=3)


def interpolate_centroids(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimate max and mean at every centroid and month; write estimates partitioned by pollutant."""
    out = output_dir or scratch_path(spark, "interpolate_centroids")
    est = estimate_centroids(spark, base_dir)
    est.write.mode("overwrite").partitionBy("pollutant").parquet(f"{out}/estimates")
    return spark.read.parquet(f"{out}/estimates").select(*ESTIMATE_COLS)


def per_bag_estimates(spark: SparkSession, base_dir: str, as_lists: bool = False) -> DataFrame:
    """Each bag's estimate at every centroid and month, one row per bag or, ``as_lists``, all bags in one row."""
    if as_lists:
        return bagged_search(spark, base_dir, "bag lists").select("pollutant", "blk_id", "month_idx", "max_est", "mean_est")
    return bagged_search(spark, base_dir, "bags").select("pollutant", "blk_id", "month_idx", "bag", "max_est", "mean_est")


def bagged_neighbor_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The neighbours each bag used for each estimate, one row per neighbour place."""
    return bagged_search(spark, base_dir, "neighbors").select(
        "pollutant", "blk_id", "month_idx", "bag", "rank", "draw", "pos", "obs_longitude", "obs_latitude", "obs_month_idx", "distance", "weight")


def annual_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly exposure per block and pollutant from the monthly estimates."""
    return annual_rollup(estimate_centroids(spark, base_dir))


def legacy_labelled_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid estimates with the one-month-late labels of the old reports."""
    est = estimate_centroids(spark, base_dir)
    return est.select(
        "pollutant", "blk_id", "month_idx",
        legacy_year(F.col("month_idx")).alias("legacy_year"),
        legacy_month(F.col("month_idx")).alias("legacy_month"),
        "max_est", "mean_est",
    )


def centroid_month_grid_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The query points to estimate: block x month for each pollutant with settings."""
    settings = usable_settings(tables.model_settings(spark, base_dir))
    g = centroid_month_grid(tables.block_centroids(spark, base_dir), settings)
    return g.select("pollutant", "blk_id", "longitude", "latitude", F.col("month_idx").cast("int"), "t")


def bootstrap_bag_draws(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interpolation bags: every draw of every bag with the drawn observation."""
    settings = usable_settings(tables.model_settings(spark, base_dir))
    monthly = monthly_series(spark, base_dir).join(settings.select("pollutant"), "pollutant", "left_semi")
    return bag_draws(spark, positioned_observations(monthly), settings)


def shuffle_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly series with each pollutant's repeatable random position."""
    return positioned_observations(monthly_series(spark, base_dir)).select(
        "pollutant", "longitude", "latitude", "month_idx", "max_value", "mean_value", "pos"
    )
