"""Repeatable random order, folds, train/validation splits and bootstrap bags.

Randomness comes from :func:`exposcape.functions.hashing.seeded_hash`, so every
result depends only on the data and the seed, never on partitioning.

* ``shuffle_positions`` numbers each group's rows 0..n-1 in hash order. It
  avoids one window over a whole group by numbering inside hash buckets (the
  top bits of the hash, which is the primary sort key) and adding each
  bucket's running offset.
* ``assign_folds`` deals rows round-robin: fold = pos mod F.
* ``train_index`` / ``train_pos`` map between a position and its 0-based index
  among the training rows of fold f in closed form, so a split never copies
  the table F times or numbers it with a window.
* ``bootstrap_draws`` draws exactly floor(n * alpha) rows with replacement per
  bag: draw d of bag b takes index H(seed, group, fold, b, d) mod n. Draws are
  generated by a distributed ``spark.range``, not exploded from one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposcape.functions.hashing import HASH_BITS, coord_key, seeded_hash

DEFAULT_SEED = 42
NO_FOLD = -1


def position_hash(seed: int, pollutant: Column, longitude: Column, latitude: Column, month_idx: Column) -> Column:
    """Sort key of an observation in its pollutant's random order."""
    return seeded_hash(F.lit(seed), pollutant, coord_key(longitude), coord_key(latitude), month_idx)


def shuffle_positions(
    monthly: DataFrame,
    seed: int = DEFAULT_SEED,
    group: str = "pollutant",
    bucket_bits: int = 10,
) -> DataFrame:
    """Add ``pos``: a permutation of 0..n-1 per group in seeded-hash order.

    Order is by hash, then longitude, latitude and month_idx. Rows are numbered
    within 2**bucket_bits hash buckets; a bucket's offset is the number of rows
    in lower buckets of the same group (a table of at most groups x buckets
    rows, broadcast back).
    """
    h = position_hash(seed, F.col(group), F.col("longitude"), F.col("latitude"), F.col("month_idx"))
    keyed = monthly.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), HASH_BITS - bucket_bits))
    counts = keyed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(group, "_bucket", "_offset")
    w = Window.partitionBy(group, "_bucket").orderBy("_h", "longitude", "latitude", "month_idx")
    return (
        keyed.join(F.broadcast(offsets), [group, "_bucket"])
        .withColumn("pos", (F.col("_offset") + F.row_number().over(w) - F.lit(1)).cast("bigint"))
        .drop("_h", "_bucket", "_offset")
    )


def assign_folds(positioned: DataFrame, folds: int | Column = 10) -> DataFrame:
    """Add ``fold = pos mod folds``; sizes differ by at most one."""
    f = folds if isinstance(folds, Column) else F.lit(folds)
    return positioned.withColumn("fold", F.pmod(F.col("pos"), f).cast("int"))


def train_index(pos: Column, fold: Column, folds: Column) -> Column:
    """0-based index of ``pos`` among the training rows of ``fold`` (null for its own fold)."""
    q = F.floor(pos / folds)
    r = F.pmod(pos, folds)
    j = q * (folds - F.lit(1)) + F.when(r < fold, r).otherwise(r - F.lit(1))
    return F.when(r != fold, j.cast("bigint"))


def train_pos(j: Column, fold: Column, folds: Column) -> Column:
    """Position of the j-th training row of ``fold`` (inverse of :func:`train_index`)."""
    q = F.floor(j / (folds - F.lit(1)))
    r = F.pmod(j, folds - F.lit(1))
    return (q * folds + r + F.when(r >= fold, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def fold_size(n: Column, fold: Column, folds: Column) -> Column:
    """Number of positions 0..n-1 congruent to ``fold`` mod ``folds``."""
    return F.when(fold < n, F.floor((n - F.lit(1) - fold) / folds) + F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def place_fold(longitude: Column, latitude: Column, folds: int = 10, seed: int = DEFAULT_SEED) -> Column:
    """The fold of a place of a hundredth of a degree, so that all months of a site fall into one fold."""
    hundredths = [F.round(F.lit(100.0) * x).cast("bigint") for x in (longitude, latitude)]
    return F.pmod(seeded_hash(F.lit(seed), *hundredths), F.lit(folds)).cast("int")


def number_training_rows(positioned: DataFrame, folds: int = 10, group: str = "pollutant", block_bits: int = 16) -> DataFrame:
    """The training rows of every fold, numbered ``idx`` = 0..n-1 by ascending ``pos``, for folds of any kind.

    ``positioned`` has ``group``, ``pos`` and ``fold``; each row returns once for every fold but its own, with
    ``fold`` being the one it trains for. Rows are numbered within blocks of positions; a block's offset is the
    number of training rows in lower blocks, a table of one row per group, fold and block.
    """
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    rows = positioned.withColumn("fold", F.explode(others)).withColumn("_block", F.shiftright("pos", block_bits))
    below = Window.partitionBy(group, "fold").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "fold", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "fold", "_block", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "fold", "_block").orderBy("pos")
    return rows.join(offsets, [group, "fold", "_block"]).withColumn(
        "idx", (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")).drop("_block", "_offset")


def bootstrap_draws(
    spark: SparkSession,
    plan: DataFrame,
    seed: int = DEFAULT_SEED,
    group: str = "pollutant",
    carry: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Draw indexes for every (group, fold, bag).

    ``plan`` has one row per group and fold with columns ``group``, ``fold``
    (``-1`` when not cross-validating), ``n`` (population size), ``bags`` and
    ``alpha`` (plus ``carry`` columns passed through). Returns
    ``group, fold, bag, draw, idx`` and ``carry`` with
    ``idx = H(seed, group, fold, bag, draw) mod n`` for draw in 0..floor(n*alpha)-1.
    The plan is tiny (groups x folds rows); the draws come from a distributed
    range whose length is the largest bag size.
    """
    bags = (
        plan.withColumn("n_draws", F.floor(F.col("n") * F.col("alpha")).cast("bigint"))
        .withColumn("bag", F.explode(F.sequence(F.lit(0), F.col("bags") - F.lit(1))))
        .select(group, "fold", "bag", "n", "n_draws", *carry)
    )
    max_draws = bags.agg(F.max("n_draws")).first()[0] or 0
    draws = spark.range(0, int(max_draws)).withColumnRenamed("id", "draw")
    return (
        draws.join(F.broadcast(bags), F.col("draw") < F.col("n_draws"))
        .withColumn(
            "idx",
            F.pmod(seeded_hash(F.lit(seed), F.col(group), F.col("fold"), F.col("bag"), F.col("draw")), F.col("n")),
        )
        .select(
            group, F.col("fold").cast("int").alias("fold"), F.col("bag").cast("int").alias("bag"), "draw", "idx", *carry
        )
    )
