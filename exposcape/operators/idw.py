"""Inverse-distance weighting over neighbour rows (Shepard 1968).

A neighbour at distance d weighs d^-power; weights are normalised to sum to 1.
When any neighbour lies at distance 0 the estimate is the plain average of the
zero-distance neighbours (they share the weight equally, the others get 0);
this is tested explicitly because pow(0, -p) is infinite.

Neighbour rows carry ``take``: how many neighbour places the row fills (an
observation drawn twice into a bag fills two).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _raw_weight(distance, power):
    return F.when(distance > F.lit(0.0), F.pow(distance, -power))


def idw_estimate(neighbors: DataFrame, keys: list[str], value_cols: dict[str, str], power: str = "power") -> DataFrame:
    """One estimate per ``keys`` group for each value column.

    ``value_cols`` maps output name -> value column. ``neighbors`` needs
    ``distance``, ``take`` and the ``power`` column (constant within a group).
    Max and mean share one search and one set of weights.
    """
    d = F.col("distance")
    take = F.col("take").cast("double")
    zero = d == F.lit(0.0)
    w = _raw_weight(d, F.col(power))
    aggs = [
        F.sum(F.when(zero, take)).alias("_n0"),
        F.sum(F.when(~zero, take * w)).alias("_sw"),
    ]
    for out, v in value_cols.items():
        aggs.append(F.sum(F.when(zero, take * F.col(v))).alias(f"_s0_{out}"))
        aggs.append(F.sum(F.when(~zero, take * w * F.col(v))).alias(f"_sw_{out}"))
    g = neighbors.groupBy(*keys).agg(*aggs)
    outs = [
        F.when(F.col("_n0") > 0, F.col(f"_s0_{out}") / F.col("_n0"))
        .otherwise(F.col(f"_sw_{out}") / F.col("_sw"))
        .alias(out)
        for out in value_cols
    ]
    return g.select(*keys, *outs)


def idw_weights(neighbors: DataFrame, keys: list[str], power: str = "power", per: str = "take") -> DataFrame:
    """Add ``weight``: each row's normalised share for one neighbour place.

    ``per`` is the column counting the places a row fills (use a literal-1
    column for one row per place). Weights of a group's places sum to 1.
    """
    from pyspark.sql import Window

    d = F.col("distance")
    n = F.col(per).cast("double")
    zero = d == F.lit(0.0)
    wg = Window.partitionBy(*keys)
    n0 = F.sum(F.when(zero, n)).over(wg)
    sw = F.sum(F.when(~zero, n * _raw_weight(d, F.col(power)))).over(wg)
    return (
        neighbors.withColumn("_n0", F.coalesce(n0, F.lit(0.0)))
        .withColumn("_sw", sw)
        .withColumn(
            "weight",
            F.when(F.col("_n0") > 0, F.when(zero, F.lit(1.0) / F.col("_n0")).otherwise(F.lit(0.0))).otherwise(
                _raw_weight(d, F.col(power)) / F.col("_sw")
            ),
        )
        .drop("_n0", "_sw")
    )


def bag_average(per_bag: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Plain mean of the per-bag estimates."""
    return per_bag.groupBy(*keys).agg(*[F.avg(v).alias(v) for v in value_cols])


def place_weights(squares: np.ndarray, power: float) -> np.ndarray:
    """Weights of neighbour places from squared distances, shape (queries, bags, places); 0 where the distance is infinite."""
    distances = np.sqrt(squares)
    at_zero = distances == 0
    apart = np.isfinite(distances) & ~at_zero
    return np.where(at_zero.any(axis=2, keepdims=True), at_zero, np.where(apart, np.where(apart, distances, 1) ** -power, 0))


def weighted_means(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Means of each value over a bag's places, shape (queries, bags, values); NaN for a bag without any."""
    total = weights.sum(axis=2)
    means = np.stack([(weights * np.where(weights > 0, values[..., i], 0)).sum(axis=2) for i in range(values.shape[3])], axis=2)
    return means / np.where(total > 0, total, np.nan)[..., None]


def mean_of_bags(per_bag: np.ndarray) -> np.ndarray:
    """Plain mean over the bags that have an estimate, NaN if none has."""
    there = ~np.isnan(per_bag)
    counted = there.sum(axis=1)
    return np.where(there, per_bag, 0).sum(axis=1) / np.where(counted > 0, counted, np.nan)
