"""Exact k-nearest-neighbour joins.

Two joins are provided.

``knn_site_time`` finds, for query points (longitude, latitude, month) and
observations at fixed sites with a monthly time axis, the k observations with
the smallest distance sqrt(dlon^2 + dlat^2 + (c * dmonth)^2), nearest first,
ties broken by a caller-given ``tie`` column. It is exact and never compares
every query with every observation:

1. Every observation at one site shares (longitude, latitude), so for a query
   month only that site's k observations nearest in time can be neighbours.
   Those candidates are computed once per site and query month with two
   lag/lead windows and a bounded ``sequence`` explode; they do not depend on
   the time scale c, so a grid over many time scales reuses them.
2. Query locations are joined to sites through a 2-D grid of cell size h
   (each location probes its 3 x 3 cells). Any candidate closer than h is
   found this way, so a query whose k-th candidate is closer than h is final.
3. Unfinished queries retry with 2h; once h exceeds the extent of the data
   every site is probed and the remaining queries are finished exactly.

Rows carry a multiplicity ``mult`` so that an observation drawn several times
into a bootstrap bag fills several neighbour places without being repeated.

``knn_planar`` is the plain 2-D version (points without a time axis) used for
site-to-site and block-to-site searches.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exposcape.session import scratch_path

# Safety margin on the "closer than h" test, far above floating-point error.
_MARGIN = 1.0 - 1e-9


def _scalar_stats(sites: DataFrame, locs: DataFrame, group_cols: list[str]) -> tuple[float, float]:
    """Initial cell size (mean site spacing) and extent diameter of the data."""
    s = sites.agg(
        F.min("e_lon").alias("a"), F.max("e_lon").alias("b"),
        F.min("e_lat").alias("c"), F.max("e_lat").alias("d"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    q = locs.agg(
        F.min("q_lon").alias("a"), F.max("q_lon").alias("b"),
        F.min("q_lat").alias("c"), F.max("q_lat").alias("d"),
    ).first()
    n_groups = sites.select(*group_cols).distinct().count() if group_cols else 1
    if s["n"] == 0 or q["a"] is None:
        return 1.0, 0.0
    lon_lo, lon_hi = min(s["a"], q["a"]), max(s["b"], q["b"])
    lat_lo, lat_hi = min(s["c"], q["c"]), max(s["d"], q["d"])
    diameter = math.hypot(lon_hi - lon_lo, lat_hi - lat_lo)
    per_group = max(s["n"] / max(n_groups, 1), 1.0)
    area = max((s["b"] - s["a"]) * (s["d"] - s["c"]), 1e-12)
    spacing = math.sqrt(area / per_group)
    h0 = max(spacing, diameter / 4096.0, 1e-6)
    return h0, diameter


def _cell_pairs(locs: DataFrame, sites: DataFrame, group_cols: list[str], h: float, final: bool) -> DataFrame:
    """(location, site) pairs closer than h (all pairs within the 3x3 cells if ``final``)."""
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    loc_cells = (
        locs.withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_cx", F.floor(F.col("q_lon") / F.lit(h)) + F.col("_dx"))
        .withColumn("_cy", F.floor(F.col("q_lat") / F.lit(h)) + F.col("_dy"))
        .drop("_dx", "_dy")
    )
    site_cells = sites.withColumn("_cx", F.floor(F.col("e_lon") / F.lit(h))).withColumn(
        "_cy", F.floor(F.col("e_lat") / F.lit(h))
    )
    pairs = (
        loc_cells.join(site_cells, [*group_cols, "_cx", "_cy"])
        .drop("_cx", "_cy")
        .withColumn(
            "_ds2",
            (F.col("q_lon") - F.col("e_lon")) * (F.col("q_lon") - F.col("e_lon"))
            + (F.col("q_lat") - F.col("e_lat")) * (F.col("q_lat") - F.col("e_lat")),
        )
    )
    if not final:
        pairs = pairs.where(F.col("_ds2") < F.lit(h * h * _MARGIN))
    return pairs


def time_nearest_candidates(entries: DataFrame, keys: list[str], k_max: int, month_bounds: DataFrame) -> DataFrame:
    """For each site and query month, the entries of that site nearest in time.

    ``entries`` has ``keys`` (group and bag columns), ``e_lon, e_lat, e_month,
    tie, mult`` and payload columns; one entry per site and month. ``month_bounds``
    has a subset of ``keys`` plus ``q_min, q_max``: the query months to cover.
    Returns the entries repeated per query month ``q_month`` in which they are
    among the site's ``k_max`` nearest draws in time (ties by ``tie``), with
    ``gaps``: the month gaps of the site's first ``k_max`` draws in that order
    (one per draw, so an entry drawn twice appears twice), and
    ``nearest_first`` marking the first entry of each site and month.

    An entry can only be among the k nearest for query months strictly between
    the months of the entries k places before and after it, so each entry is
    expanded over that bounded range only.
    """
    site = [*keys, "e_lon", "e_lat"]
    w = Window.partitionBy(*site).orderBy("e_month")
    bound_keys = [c for c in month_bounds.columns if c not in ("q_min", "q_max")]
    e = (
        entries.withColumn("_lo", F.lag("e_month", k_max).over(w))
        .withColumn("_hi", F.lead("e_month", k_max).over(w))
        .join(F.broadcast(month_bounds), bound_keys)
    )
    start = F.greatest(F.coalesce(F.col("_lo") + F.lit(1), F.col("q_min")), F.col("q_min"))
    stop = F.least(F.coalesce(F.col("_hi") - F.lit(1), F.col("q_max")), F.col("q_max"))
    e = e.withColumn(
        "q_month", F.explode(F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<int>")))
    ).drop("_lo", "_hi", "q_min", "q_max")
    gap = F.abs(F.col("q_month") - F.col("e_month"))
    wq = Window.partitionBy(*site, "q_month").orderBy(gap, "tie")
    cum = F.sum("mult").over(wq.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    everything = wq.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gaps = F.slice(F.flatten(F.collect_list(F.array_repeat(gap.cast("int"), F.col("mult").cast("int"))).over(everything)), 1, k_max)
    return (
        e.withColumn("_cum", cum)
        .where(F.col("_cum") - F.col("mult") < F.lit(k_max))
        .withColumn("gaps", gaps)
        .withColumn("nearest_first", F.col("_cum") == F.col("mult"))
        .drop("_cum")
    )


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to the shared checkpoint folder and count it.

    The checkpoint cuts the lineage, so later plans stay short and a lost
    executor does not recompute the steps behind it.
    """
    df = df.checkpoint(eager=True)
    return df, df.count()


def _plus_time(ds2):
    """Element function: squared space-time distance of a draw ``gap`` months away."""

    def add(gap):
        dt = F.col("c") * gap.cast("double")
        return ds2 + dt * dt

    return add


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that Spark plans joins by its true size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _window_of(month: Column, window_months: int) -> Column:
    return F.floor((month - F.lit(1)) / F.lit(window_months)).cast("int")


def sites_reporting_near(queries: DataFrame, entries: DataFrame, group_cols: list[str], k: int, window_months: int) -> DataFrame:
    """The ``k`` nearest sites with data in each window of months, per query location and window ``_w``.

    The nearest site of all may have closed years before the query month.
    """
    site = ["e_lon", "e_lat"]
    active = stored(entries.select(*group_cols, *site, _window_of(F.col("e_month"), window_months).alias("_w")).distinct(), "active-sites")
    places = queries.select(*group_cols, "q_lon", "q_lat", _window_of(F.col("q_month"), window_months).alias("_w")).distinct()
    return knn_planar(places, active, group_cols=[*group_cols, "_w"], query_cols=[], k=k, tie_cols=site)


def _bound_by_more_sites(open_queries: DataFrame, gaps: DataFrame, sites: DataFrame, group_cols: list[str], keys: list[str],
                         qkey: list[str], n_sites: int) -> DataFrame:
    """Bound queries whose nearest sites hold fewer than k draws, looking at four times as many sites in each round.

    Every bag here holds k draws or more, so each query has its bound once all sites were looked at. Few queries
    get beyond the first round: those of bags with few draws near them.
    """
    site = ["e_lon", "e_lat"]
    dx, dy = F.col("q_lon") - F.col("e_lon"), F.col("q_lat") - F.col("e_lat")
    in_order = F.array_sort(F.flatten(F.collect_list("_near")))
    carried = [c for c in open_queries.columns if c not in qkey]
    done = []
    while not open_queries.isEmpty():
        places = open_queries.select(*group_cols, "q_lon", "q_lat").distinct()
        near = knn_planar(places, sites, group_cols=group_cols, query_cols=[], k=n_sites, tie_cols=site).select(*group_cols, "q_lon", "q_lat", *site)
        looked = open_queries.join(near, [*group_cols, "q_lon", "q_lat"], "left").join(gaps, [*keys, *site, "q_month"], "left")
        looked = looked.withColumn("_near", F.transform("gaps", _plus_time(dx * dx + dy * dy)))
        draws = looked.groupBy(*qkey).agg(*[F.first(c).alias(c) for c in carried], in_order.alias("_draws"))
        bound = F.when(F.size("_draws") >= F.col("k"), F.element_at("_draws", F.col("k").cast("int")))
        tried = stored(draws.withColumn("_u2", bound).drop("_draws"), "wider-bounds")
        done.append(tried.where(F.col("_u2").isNotNull()))
        open_queries = tried.where(F.col("_u2").isNull()).drop("_u2")
        n_sites *= 4
    return reduce(DataFrame.unionByName, done)


def knn_site_time(
    queries: DataFrame,
    entries: DataFrame,
    *,
    group_cols: list[str],
    bag_cols: list[str],
    query_cols: list[str],
    k_max: int,
    anchors: int = 3,
    window_months: int = 12,
    shared_probes: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Exact kNN of query points among site-month entries, per group and bag.

    ``queries``: ``group_cols + query_cols`` plus ``q_lon, q_lat, q_month`` (int),
    ``c`` (time scale, double, > 0) and ``k`` (int, at most ``k_max``); one row
    per query; any other columns are carried along.
    ``entries``: ``group_cols + bag_cols`` plus ``e_lon, e_lat, e_month`` (int),
    ``tie`` (orderable, unique per group and bag), ``mult`` (int >= 1) and any
    payload columns; at most one entry per site and month within a bag.

    Two passes, both exact:

    1. Bound: each (query, bag) looks only at the time-nearest draws of its
       ``anchors`` nearest sites with data in the query's window of
       ``window_months`` months; the k-th smallest of
       their squared distances, ``U2``, bounds the true k-th distance from
       above. It is a lookup of stored tables and array functions, with no
       aggregation. Where they hold fewer than k draws, four times as many
       sites are looked at, and so on.
    2. Search: each (query, bag) probes the 3 x 3 cells of the grid level
       whose cell size exceeds sqrt(U2), which holds every site within that
       distance, and keeps the candidates with d2 <= U2; the k nearest of
       those (ties by ``tie``) are the answer. A bag with fewer than k draws
       is the answer itself and is not searched.

    With ``shared_probes`` (many queries at one point, such as a grid of time
    scales), the bound's lookups run once per distinct (point, month, bag)
    and are joined back.

    Intermediate tables are written to the shared checkpoint folder, and Spark joins them by their
    size: small location tables are sent to every task, larger ones are shuffled. Observations are
    always shuffled, on site and month, and adaptive execution splits the busiest sites.

    Returns one row per (query, bag, neighbour entry) with the query columns,
    entry columns, ``d2`` (squared distance), ``distance``, ``before`` (draws of
    nearer entries) and ``take`` (how many of this entry's ``mult`` draws fill
    neighbour places). Ranks ``before + 1 .. before + take`` belong to it.
    """
    spark = queries.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *bag_cols]
    qkey = [*group_cols, *query_cols, *bag_cols]
    site = ["e_lon", "e_lat"]

    bounds = queries.groupBy(*group_cols).agg(F.min("q_month").alias("q_min"), F.max("q_month").alias("q_max"))
    # Observations are always joined by shuffle: their table grows with the data and never passes through the driver.
    cands = stored(time_nearest_candidates(entries, keys, k_max, bounds), "candidates")
    gaps = stored(cands.where(F.col("nearest_first")).select(*keys, *site, "q_month", "gaps"), "month-gaps")
    cands = cands.hint("merge")

    sites, _ = materialize(entries.select(*group_cols, *site).distinct())
    locs = queries.select(*group_cols, "q_lon", "q_lat").distinct()
    spacing, diameter = _scalar_stats(sites, locs, group_cols)
    h0 = spacing / 4.0
    top = max(0, math.ceil(math.log2(max(2.0 * diameter + 1.0, h0) / h0))) + 1

    # Anchor sites, one row per location and window of months: the nearest
    # few sites with data in that window (the nearest site overall may have
    # stopped reporting years before and would give a useless bound).
    def pivot(rows: DataFrame, by: list[str], prefix: str) -> DataFrame:
        cols = []
        for a in range(1, anchors + 1):
            cols += [
                F.max(F.when(F.col("rank") == a, F.col("e_lon"))).alias(f"{prefix}{a}_lon"),
                F.max(F.when(F.col("rank") == a, F.col("e_lat"))).alias(f"{prefix}{a}_lat"),
            ]
        return rows.groupBy(*by, "q_lon", "q_lat").agg(*cols)

    near_now = sites_reporting_near(queries, entries, group_cols, anchors, window_months)
    anchor_now = stored(pivot(near_now, [*group_cols, "_w"], "_n"), "anchors")

    # One row per group and bag: bounded by the number of groups times the number of bags.
    bag_keys = F.broadcast(entries.select(*keys).distinct())
    base = queries.repartition(n_parts, *group_cols, *query_cols)
    todo = base.join(bag_keys, group_cols) if group_cols else base.crossJoin(bag_keys)

    def dist2(df: DataFrame) -> DataFrame:
        dt = F.col("c") * (F.col("q_month") - F.col("e_month")).cast("double")
        dx = F.col("q_lon") - F.col("e_lon")
        dy = F.col("q_lat") - F.col("e_lat")
        return df.withColumn("_ds2", dx * dx + dy * dy).withColumn("d2", F.col("_ds2") + dt * dt)

    # Pass 1: the anchors' time-nearest draws are real candidates, so the k-th
    # smallest of their distances bounds the k-th neighbour distance.
    # The lookups depend on the probe point (location, month, bag), not on the
    # time scale or k, so queries that share a probe point share them.
    probe_keys = [*keys, "q_lon", "q_lat", "q_month"]
    probes = todo.select(*probe_keys).distinct() if shared_probes else todo
    probes = probes.withColumn("_w", _window_of(F.col("q_month"), window_months)).join(anchor_now, [*group_cols, "q_lon", "q_lat", "_w"], "left")
    helper = []
    for a in range(1, anchors + 1):
        lon, lat, gcol = f"_n{a}_lon", f"_n{a}_lat", f"_n{a}_g"
        g = gaps.select(*keys, F.col("e_lon").alias(lon), F.col("e_lat").alias(lat), "q_month", F.col("gaps").alias(gcol))
        dx = F.col("q_lon") - F.col(lon)
        dy = F.col("q_lat") - F.col(lat)
        probes = probes.join(g, [*keys, lon, lat, "q_month"], "left").withColumn(f"_n{a}_ds2", dx * dx + dy * dy)
        helper += [lon, lat]
    probes = probes.drop(*helper, "_w")
    if shared_probes:
        probes = stored(probes, "probes")
        bounded = todo.join(probes, probe_keys, "left")
    else:
        bounded = probes
    anchor_d2 = [
        F.transform(F.coalesce(F.col(f"_n{a}_g"), F.array().cast("array<int>")), _plus_time(F.col(f"_n{a}_ds2")))
        for a in range(1, anchors + 1)
    ]
    pooled = F.array_sort(F.concat(*anchor_d2))
    bounded = bounded.withColumn(
        "_u2", F.when(F.size(pooled) >= F.col("k"), F.element_at(pooled, F.col("k").cast("int")))
    ).drop(*[c for a in range(1, anchors + 1) for c in (f"_n{a}_g", f"_n{a}_ds2")])

    # The bound table feeds both the pair list and the search: write it once.
    bounded = stored(bounded, "bounded-queries")

    unbounded = bounded.where(F.col("_u2").isNull())
    small_bags = None
    if not unbounded.isEmpty():
        # One row per group and bag.
        bag_sizes = F.broadcast(entries.groupBy(*keys).agg(F.sum("mult").alias("_size")))
        unbounded = stored(unbounded.drop("_u2").join(bag_sizes, keys), "unbounded-queries")
        small_bags = unbounded.where(F.col("_size") < F.col("k")).drop("_size")
        bounded = bounded.where(F.col("_u2").isNotNull())
        searchable = unbounded.where(F.col("_size") >= F.col("k")).drop("_size")
        if not searchable.isEmpty():
            bounded = bounded.unionByName(_bound_by_more_sites(searchable, gaps, sites, group_cols, keys, qkey, 4 * anchors))

    # Pass 2: probe the grid level whose cell is larger than the bound.
    u = F.sqrt(F.col("_u2")) * F.lit(1.0 + 1e-9)
    level = F.least(F.lit(top), F.greatest(F.lit(0), (F.floor(F.log2(u / F.lit(h0))) + F.lit(1)).cast("int")))
    bounded = bounded.withColumn("_level", level.cast("int"))
    loc_levels = bounded.select(*group_cols, "q_lon", "q_lat", "_level").distinct()
    cell = F.pow(F.lit(2.0), F.col("_level")) * F.lit(h0)
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    loc_cells = (
        loc_levels.withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_cx", F.floor(F.col("q_lon") / cell) + F.col("_dx"))
        .withColumn("_cy", F.floor(F.col("q_lat") / cell) + F.col("_dy"))
        .drop("_dx", "_dy")
    )
    site_levels = (
        sites.crossJoin(F.broadcast(spark.range(0, top + 1).select(F.col("id").cast("int").alias("_level"))))
        .withColumn("_cx", F.floor(F.col("e_lon") / cell))
        .withColumn("_cy", F.floor(F.col("e_lat") / cell))
    )
    pairs = loc_cells.join(site_levels, [*group_cols, "_level", "_cx", "_cy"]).drop("_cx", "_cy")
    pairs = stored(pairs, "location-sites")

    near = bounded.join(pairs, [*group_cols, "q_lon", "q_lat", "_level"])
    dx = F.col("q_lon") - F.col("e_lon")
    dy = F.col("q_lat") - F.col("e_lat")
    near = near.where(dx * dx + dy * dy <= F.col("_u2"))
    found = dist2(near.join(cands, [*keys, *site, "q_month"])).where(F.col("d2") <= F.col("_u2")).drop("_u2", "_level")
    if small_bags is not None:
        found = found.unionByName(dist2(small_bags.join(cands, [*keys, "q_month"])))
    w_ord = Window.partitionBy(*qkey).orderBy("d2", "tie")
    before = F.coalesce(F.sum("mult").over(w_ord.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int")
    return (
        found.withColumn("before", before)
        .where(F.col("before") < F.col("k"))
        .withColumn("take", F.least(F.col("mult"), F.col("k") - F.col("before")).cast("int"))
        .withColumn("distance", F.sqrt("d2"))
        .drop("_ds2", "gaps", "nearest_first")
    )


def knn_planar(
    queries: DataFrame,
    points: DataFrame,
    *,
    group_cols: list[str],
    query_cols: list[str],
    k: int,
    tie_cols: list[str],
    exclude_same: bool = False,
    max_rounds: int = 16,
) -> DataFrame:
    """Exact kNN in the plane (raw degrees), per group.

    ``queries``: ``group_cols + query_cols + q_lon, q_lat``; ``points``:
    ``group_cols + e_lon, e_lat`` + ``tie_cols`` + payload. Ties go to smaller
    ``tie_cols``. With ``exclude_same`` a point at exactly the query location
    is skipped (a site is not its own neighbour). Returns one row per
    (query, neighbour) with ``rank`` from 1 and ``distance``.
    """
    qkey = [*group_cols, *query_cols, *[c for c in ("q_lon", "q_lat") if c not in query_cols]]
    sites = points
    todo = queries
    h_init, diameter = _scalar_stats(points.select(*group_cols, "e_lon", "e_lat"), queries, group_cols)
    # Cells wide enough for about k points, also where many are asked for.
    h = h_init * max(1.0, math.sqrt(k / 3.0))
    outputs = []
    for round_no in range(max_rounds):
        final = h > diameter * (1.0 + 1e-9) or round_no == max_rounds - 1
        pairs = _cell_pairs(todo, sites, group_cols, h if not final else max(h, diameter * 2.0 + 1.0), final)
        if exclude_same:
            pairs = pairs.where(~((F.col("q_lon") == F.col("e_lon")) & (F.col("q_lat") == F.col("e_lat"))))
        w_all = Window.partitionBy(*qkey)
        w_ord = Window.partitionBy(*qkey).orderBy("_ds2", *tie_cols)
        ranked = stored(
            pairs.withColumn("_total", F.count(F.lit(1)).over(w_all))
            .withColumn("rank", F.row_number().over(w_ord))
            .withColumn("_settled", F.lit(final) | (F.col("_total") >= F.lit(k)))
            .where(F.col("rank") <= F.lit(k)),
            "nearest-points",
        )
        outputs.append(
            ranked.where(F.col("_settled") & (F.col("rank") <= F.lit(k)))
            .withColumn("distance", F.sqrt("_ds2"))
            .drop("_total", "_settled", "_ds2")
        )
        if final:
            break
        settled = ranked.where(F.col("_settled")).select(*qkey).distinct()
        todo = todo.join(settled, qkey, "left_anti").checkpoint(eager=True)
        if todo.isEmpty():
            break
        h *= 2.0
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result
