"""Exact space-time neighbours of many places, searched area by area.

Places near each other share their nearest sites. So the map is cut into square areas, and the monthly
series of the sites around an area go to the task that holds its places:

1. A search from the area's centre tells in which months the sites around it surely hold the neighbours of each place.
   The other months are searched in areas twice as wide, with four times as many sites, so a search widens only where
   and when few sites report.
2. At one site only the k draws nearest in time can be neighbours of a month. From these, the distances to
   the area's centre leave a short list per month and bag that holds the neighbours of every place in the area.
3. Each place and month takes its k nearest draws from that list.

Areas side by side form a block. It travels as a whole, as its areas share most of their sites. What the search finds is
not stored: it goes straight to whoever reads the result. Few places with small results, such as the monitor sites themselves, are
better served ``at_once``: one pass finds the neighbours and tells which months need a wider search, and its result is stored. No observation passes through the driver, and no task
holds more than one block at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from exposcape.operators import idw
from exposcape.operators.knn import knn_planar, stored

#: Months of places in one area.
QUERIES_PER_AREA = 30_000
#: Blocks wanted at least; with more areas than that, blocks grow up to so many areas along each side, fewer where a month has many rows.
#: Blocks with more places than their areas should have are dealt to several tasks.
BLOCKS = 100
AREAS_ACROSS = {"estimates": 5, "bag lists": 4, "bags": 3, "neighbors": 2}
#: Distance beyond an area's edge, in mean distances between sites, up to which sites are searched first.
MARGIN = 3.5
#: Months of places compared at once, and entries of the tables behind them.
BATCH = 4096
MAX_TASKS = 400
TABLE_ENTRIES = 1_000_000
NOTHING = np.iinfo(np.int64).max
#: Settings of the model, the same for all places of an area.
MODEL = ["time_scale", "neighbors", "power", "bags"]
VALUES = {"max_est": "max_value", "mean_est": "mean_value"}
#: What a search returns for each place and month: estimates, one row per bag, one row with the bags' estimates as lists, or one row per neighbour.
COLUMNS = {
    "estimates": "max_est double, mean_est double",
    "bags": "bag int, max_est double, mean_est double",
    "bag lists": "max_est array<double>, mean_est array<double>",
    "neighbors": "bag int, rank int, draw long, pos long, obs_longitude double, obs_latitude double, obs_month_idx int, distance double, weight double",
}


class Draws(NamedTuple):
    """The draws around an area, in the order that settles ties."""

    slot: np.ndarray
    site: np.ndarray
    month: np.ndarray
    row: np.ndarray
    number: np.ndarray


class Found(NamedTuple):
    """Neighbours of some months of places: squared distances (infinite where none is left) and draws, by month, bag and rank."""

    query: np.ndarray
    squares: np.ndarray
    draws: np.ndarray


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()


def read_draws(sites: pa.Table, series: pa.StructArray, ties: list[str]) -> Draws:
    """Every draw of the sites' observations, ordered by ``ties`` and then by number."""
    site = np.repeat(np.arange(len(sites)), _numbers(sites.column("series").combine_chunks().value_lengths()))
    field = {name: series.field(name) for name in series.type.names}
    slots = field["draws"]
    row = np.repeat(np.arange(len(series)), _numbers(slots.value_lengths()))
    number = _numbers(field["numbers"].flatten()) if "numbers" in field else np.zeros(len(row), dtype=np.int64)
    order_by = [_numbers(field[t]) if t in field else _numbers(sites.column(t))[site] for t in ties]
    order = np.lexsort([number, *(values[row] for values in reversed(order_by))])
    month = _numbers(field["month_idx"]).astype(np.int64)
    row = row[order]
    return Draws(_numbers(slots.flatten()).astype(np.int64)[order], site[row], month[row], row, number[order])


def nearest_in_time(draws: Draws, chosen: np.ndarray, bag: np.ndarray, n_sites: int, bags: int, months: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` draws of each site and bag nearest in time, shape (months, bags, sites, k), padded with ``NOTHING``.

    They are among the k draws before and the k draws from that month on.
    """
    low = min(months.min(), draws.month.min(initial=months.min()))
    span = max(months.max(), draws.month.max(initial=low)) - low + 1
    codes = (bag * n_sites + draws.site[chosen]) * span + draws.month[chosen] - low
    order = np.argsort(codes, kind="stable")
    # Looking back, the draws of one month come last first, so that a cut between them keeps the right ones.
    backwards = chosen[np.lexsort([-chosen, codes])]
    codes, chosen = codes[order], chosen[order]
    series = np.arange(bags * n_sites)
    around = np.searchsorted(codes, series * span + (months - low)[:, None])[..., None] + np.arange(-k, k)
    inside = np.clip(around, 0, len(codes) - 1)
    own = (around == inside) & (codes[inside] // span == series[:, None])
    found = np.where(np.arange(-k, k) < 0, backwards[inside], chosen[inside])
    gaps = np.abs(draws.month[found] - months[:, None, None])
    keys = np.sort(np.where(own, gaps * len(draws.slot) + found, NOTHING), axis=2)[:, :, :k]
    return np.where(keys == NOTHING, NOTHING, keys % len(draws.slot)).reshape(len(months), bags, n_sites, k)


def months_apart(draws: Draws, table: np.ndarray, months: np.ndarray, time_scale: float) -> np.ndarray:
    """Squared distance in time of each draw in the table, infinite for missing ones."""
    there = table != NOTHING
    apart = time_scale * (months.reshape(-1, *[1] * (table.ndim - 1)) - draws.month[np.where(there, table, 0)]).astype(np.float64)
    return np.where(there, apart * apart, np.inf)


def short_list(draws: Draws, table: np.ndarray, apart: np.ndarray, centre: np.ndarray, radius: float, k: int) -> np.ndarray:
    """Draws that can be among the ``k`` nearest of any place within ``radius`` of the centre, per month and bag."""
    table, apart = (a.reshape(*a.shape[:2], -1) for a in (table, apart))
    distance = np.repeat(centre, table.shape[2] // len(centre))
    if table.shape[2] > k:
        limit = np.partition((distance + radius) ** 2 + apart, k - 1, axis=2)[:, :, k - 1 : k]
        table = np.where(np.maximum(distance - radius, 0) ** 2 + apart <= limit * (1 + 1e-9), table, NOTHING)
    width = max(int((table != NOTHING).sum(axis=2).max(initial=0)), k)
    table = np.sort(table, axis=2)[:, :, :width]
    return np.pad(table, ((0, 0), (0, 0), (0, width - table.shape[2])), constant_values=NOTHING)


def nearest(squares: np.ndarray, listed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and draws of the ``k`` nearest, ties to the draw listed first."""
    distances, draws = [], []
    for _ in range(k):
        place = squares.argmin(axis=2)[..., None]
        distances.append(np.take_along_axis(squares, place, axis=2))
        draws.append(np.take_along_axis(listed, place, axis=2))
        np.put_along_axis(squares, place, np.inf, axis=2)
    return np.concatenate(distances, axis=2), np.concatenate(draws, axis=2)


def reporting_sites(planar: np.ndarray, reports: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest sites of each place that report in each year, shape (places, years, n), -1 where there are fewer."""
    order = np.argsort(planar, axis=1, kind="stable")
    rows = reports.T[:, order].transpose(1, 0, 2)
    first = np.argsort(~rows, axis=2, kind="stable")[:, :, :n]
    sites = np.where(np.take_along_axis(rows, first, axis=2), np.take_along_axis(order[:, None, :], first, axis=2), -1)
    return np.pad(sites, ((0, 0), (0, 0), (0, n - sites.shape[2])), constant_values=-1)


def search_area(draws: Draws, planar: np.ndarray, centre: np.ndarray, radius: float, place: np.ndarray, month: np.ndarray, fold: np.ndarray,
                time_scale: float, k: int, bags: int, nearest_sites: int | None) -> Iterator[tuple[Found, np.ndarray]]:
    """Neighbours of each asked place and month, with the squared distance up to which all sites must be known."""
    step = max(1, TABLE_ENTRIES // (len(centre) * bags * 2 * k))
    if nearest_sites:
        first_year = min(month.min(), draws.month.min()) - 1
        year = lambda m: (m - 1) // 12 - first_year // 12
        reports = np.zeros((len(centre), max(year(month.max()), year(draws.month.max())) + 1), dtype=bool)
        reports[draws.site, year(draws.month)] = True
        near_sites = reporting_sites(planar, reports, nearest_sites)
    for f in np.unique(fold):
        chosen = np.flatnonzero(draws.slot // bags == f)
        asked = np.flatnonzero(fold == f)
        if not len(chosen):
            yield Found(asked, np.full((len(asked), bags, k), np.inf), np.zeros((len(asked), bags, k), dtype=np.int64)), np.full(len(asked), np.inf)
            continue
        every = np.unique(month[asked])
        for start in range(0, len(every), step):
            months = every[start : start + step]
            here = asked[(month[asked] >= months[0]) & (month[asked] <= months[-1])]
            table = nearest_in_time(draws, chosen, draws.slot[chosen] % bags, len(centre), bags, months, k)
            if not nearest_sites:
                listed = short_list(draws, table, months_apart(draws, table, months, time_scale), centre, radius, k)
                apart = months_apart(draws, listed, months, time_scale)
                sites = draws.site[np.where(listed == NOTHING, 0, listed)]
            for begin in range(0, len(here), BATCH):
                query = here[begin : begin + BATCH]
                at, who = np.searchsorted(months, month[query]), place[query]
                if nearest_sites:
                    around = near_sites[who, year(month[query])]
                    own = np.where(around[..., None, None] < 0, NOTHING, table[at[:, None], :, around])
                    own = np.sort(own.transpose(0, 2, 1, 3).reshape(len(query), bags, -1), axis=2)
                    squares = planar[who[:, None, None], draws.site[np.where(own == NOTHING, 0, own)]] + months_apart(draws, own, month[query], time_scale)
                    needed = np.where(around[:, -1] < 0, np.inf, planar[who, around[:, -1]])
                    yield Found(query, *nearest(squares, own, k)), needed
                else:
                    found = Found(query, *nearest(planar[who[:, None, None], sites[at]] + apart[at], listed[at], k))
                    yield found, found.squares[:, :, -1].max(axis=1)


def describe(found: Found, draws: Draws, values: np.ndarray, power: float, result: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Result columns, and which month of a place each row belongs to."""
    held = np.isfinite(found.squares)
    pick = np.where(held, found.draws, 0)
    weights = idw.place_weights(found.squares, power)
    if result == "neighbors":
        query, bag, rank = np.nonzero(held)
        draw, distance = pick[held], np.sqrt(found.squares[held])
        shares = (weights / np.where(held.any(axis=2, keepdims=True), weights.sum(axis=2, keepdims=True), 1))[held]
        return found.query[query], {"bag": bag, "rank": rank + 1, "draw": draws.number[draw], "_draw": draw, "distance": distance, "weight": shares}
    per_bag = idw.weighted_means(weights, values[draws.row[pick]])
    if result == "bags":
        query, bag = np.nonzero(held.any(axis=2))
        return found.query[query], {"bag": bag, **{name: per_bag[query, bag, i] for i, name in enumerate(VALUES)}}
    some = held.any(axis=(1, 2))
    if result == "bag lists":
        there = held.any(axis=2)[some]
        ends = pa.array(np.append(0, there.sum(axis=1).cumsum()), pa.int32())
        return found.query[some], {name: pa.ListArray.from_arrays(ends, per_bag[some][..., i][there]) for i, name in enumerate(VALUES)}
    means = idw.mean_of_bags(per_bag[some])
    return found.query[some], {name: means[:, i] for i, name in enumerate(VALUES)}


class Area(NamedTuple):
    """Places of one area with the sites nearest to its centre, and their distances from it. All sites within ``reach`` are there."""

    places: pa.Table
    sites: pa.Table
    off_centre: np.ndarray
    centre: np.ndarray
    reach: float


def split_block(places: pa.Table, sites: pa.Table, middle: tuple[float, float], side: float, area_sites: int, block_sites: int) -> Iterator[Area]:
    """The areas of a block around ``middle``, each with its ``area_sites`` nearest of the ``block_sites`` that were looked for."""
    sites = sites.sort_by([("e_lon", "ascending"), ("e_lat", "ascending")])
    lon, lat, e_lon, e_lat = (_numbers(t.column(c)) for t, c in ((places, "longitude"), (places, "latitude"), (sites, "e_lon"), (sites, "e_lat")))
    known = np.inf if len(sites) < block_sites else np.hypot(e_lon - middle[0], e_lat - middle[1]).max()
    cells, member = np.unique(np.stack([_numbers(places.column("_x")), _numbers(places.column("_y"))], axis=1), axis=0, return_inverse=True)
    for i, (x, y) in enumerate((cells + 0.5) * side):
        here = np.flatnonzero(member.ravel() == i)
        centre = np.hypot(e_lon - x, e_lat - y)
        chosen = np.sort(np.argsort(centre, kind="stable")[:area_sites])
        reach = min(known - np.hypot(x - middle[0], y - middle[1]), np.inf if len(chosen) == len(sites) else centre[chosen].max())
        yield Area(places.take(pa.array(here)), sites.take(pa.array(chosen)), np.hypot(lon[here] - x, lat[here] - y), centre[chosen], reach)


def block_searcher(n_keys: int, area_sites: int, block_sites: int, side: float, width: float, ties: list[str], carried: list[str], schema: pa.Schema,
                   result: str | None, nearest_sites: int | None, at_once: bool = False) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """The search of one block: its places and the series of the sites around it.

    Without a ``result`` it returns the places with the months that these sites settle, and again with those that need a
    ``wider`` search.
    """

    def search(key: tuple, places: pa.Table, sites: pa.Table) -> pa.Table:
        if not len(places) or not len(sites):
            return schema.empty_table()
        model = [scalar.as_py() for scalar in key[n_keys : n_keys + len(MODEL)]]
        middle = tuple((scalar.as_py() + 0.5) * width for scalar in key[n_keys + len(MODEL) : n_keys + len(MODEL) + 2])
        parts = []
        for area in split_block(places, sites, middle, side, area_sites, block_sites):
            series = area.sites.column("series").combine_chunks().flatten()
            draws = read_draws(area.sites, series, ties)
            asked = area.places.column("months").combine_chunks()
            place, month = np.repeat(np.arange(len(area.places)), _numbers(asked.value_lengths())), _numbers(asked.flatten()).astype(np.int64)
            fold = _numbers(area.places.column("folds").combine_chunks().flatten()).astype(np.int64)
            if result:
                parts += find_neighbors(area, series, draws, place, month, fold, model, carried, schema, result, nearest_sites, at_once)
            else:
                parts += judge_months(area, draws, place, month, fold, model, carried, schema, nearest_sites)
        return pa.concat_tables(parts) if parts else schema.empty_table()

    return search


def find_neighbors(area: Area, series: pa.StructArray, draws: Draws, place: np.ndarray, month: np.ndarray, fold: np.ndarray, model: list,
                   carried: list[str], schema: pa.Schema, result: str, nearest_sites: int | None, at_once: bool) -> Iterator[pa.Table]:
    """What the search finds for the places of an area; ``at_once`` also the months that need a ``wider`` search, without a result."""
    time_scale, k, power, bags = model
    lon, lat, e_lon, e_lat = (_numbers(t.column(c)) for t, c in (
        (area.places, "longitude"), (area.places, "latitude"), (area.sites, "e_lon"), (area.sites, "e_lat")))
    dx, dy = lon[:, None] - e_lon, lat[:, None] - e_lat
    values = np.stack([_numbers(series.field(v)) for v in VALUES.values()], axis=1)
    radius = np.fmax.reduce(area.off_centre, initial=0)
    for found, needed in search_area(draws, dx * dx + dy * dy, area.centre, radius, place, month, fold, time_scale, k, bags, nearest_sites):
        if at_once and np.isfinite(area.reach):
            settled = np.sqrt(needed) + area.off_centre[place[found.query]] < area.reach * (1 - 1e-9)
            rows, found = found.query[~settled], Found(*(part[settled] for part in found))
            if len(rows):
                yield _result_rows(area, place, month, fold, rows, {"wider": np.full(len(rows), True)}, carried, schema)
        rows, columns = describe(found, draws, values, power, result)
        if "_draw" in columns:
            draw = columns.pop("_draw")
            at = draws.site[draw]
            columns |= {"pos": _numbers(series.field("pos"))[draws.row[draw]], "obs_longitude": e_lon[at], "obs_latitude": e_lat[at], "obs_month_idx": draws.month[draw]}
        if len(rows):
            yield _result_rows(area, place, month, fold, rows, columns | {"wider": np.full(len(rows), False)}, carried, schema)


def _result_rows(area: Area, place: np.ndarray, month: np.ndarray, fold: np.ndarray, rows: np.ndarray, columns: dict, carried: list[str],
                 schema: pa.Schema) -> pa.Table:
    """Result columns beside their places and months; columns that are not given are null."""
    fixed = {c: area.places.column(c).take(pa.array(place[rows])) for c in carried} | {"month_idx": month[rows], "fold": fold[rows]} | columns
    return pa.table([_typed(fixed[f.name], f.type) if f.name in fixed else pa.nulls(len(rows), f.type) for f in schema], schema=schema)


def judge_months(area: Area, draws: Draws, place: np.ndarray, month: np.ndarray, fold: np.ndarray, model: list, carried: list[str],
                 schema: pa.Schema, nearest_sites: int | None) -> Iterator[pa.Table]:
    """The places with their settled months, and with the others.

    A place's neighbours are at most as much farther than the centre's as the place is from the centre.
    """
    time_scale, k, _, bags = model
    pairs, at = np.unique(np.stack([month, fold], axis=1), axis=0, return_inverse=True)
    farthest = np.full(len(pairs), np.inf)
    if np.isfinite(area.reach) and len(pairs):
        centre = np.zeros(len(pairs), dtype=np.int64)
        for found, needed in search_area(draws, area.centre[None, :] ** 2, area.centre, 0.0, centre, pairs[:, 0], pairs[:, 1], time_scale, k, bags, nearest_sites):
            farthest[found.query] = np.sqrt(needed)
    settled = np.isinf(area.reach) | (farthest[at.ravel()] + 2 * area.off_centre[place] < area.reach * (1 - 1e-9))
    for wider, rows in ((False, np.flatnonzero(settled)), (True, np.flatnonzero(~settled))):
        if len(rows):
            own, counts = np.unique(place[rows], return_counts=True)
            ends = pa.array(np.append(0, counts.cumsum()), pa.int32())
            lists = {"months": month[rows], "folds": fold[rows]}
            fixed = {c: area.places.column(c).take(pa.array(own)) for c in carried} | {"wider": np.full(len(own), wider)}
            fixed |= {name: pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for name, values in lists.items()}
            yield pa.table([_typed(fixed[f.name], f.type) for f in schema], schema=schema)


def _typed(values: np.ndarray | pa.Array | pa.ChunkedArray, kind: pa.DataType) -> pa.Array | pa.ChunkedArray:
    return values.cast(kind) if isinstance(values, pa.Array | pa.ChunkedArray) else pa.array(values).cast(kind)


def area_per_row(groups: GroupedData, rows: Column, lon: str, lat: str) -> float:
    """Square degrees of the largest group's extent for each of its rows."""
    width, height = (F.max(c) - F.min(c) for c in (lon, lat))
    found = groups.agg(F.sum(rows).alias("n"), (width * height).alias("area")).orderBy(F.desc("n")).first()
    return max(found["area"] / found["n"], 1e-6) if found and found["n"] else 1.0


def search_places(places: DataFrame, observations: DataFrame, group_cols: list[str], result: str = "estimates", ties: list[str] | None = None,
                  nearest_sites: int | None = None, at_once: bool = False) -> DataFrame:
    """The k nearest draws of each place and month, or the inverse-distance estimates from them.

    ``places``: ``group_cols``, the :data:`MODEL` columns, longitude, latitude, ``months`` (array), optionally
    ``folds`` (array, one for each month), and any columns that tell places apart.
    ``observations``: ``group_cols``, longitude, latitude, month_idx, pos, max_value, mean_value and ``draws``, one
    entry ``fold * bags + bag`` for each draw of the observation; optionally ``numbers``, the draws' own numbers. A bag
    holds at most one observation of a site and month. Equal distances go to the lower ``ties`` (default: pos).
    Returns the columns of the places, month_idx, fold and those of :data:`COLUMNS` for ``result``; a place without any
    draw gets no row. With ``nearest_sites`` the search is approximate: only the draws of so many sites count, the
    nearest that report in the same calendar year.

    The search itself runs when the result is read, and again each time it is read: store the result to use it twice.
    With ``at_once`` it runs right away, in one pass instead of two, and its result is stored.
    """
    site, block = ["e_lon", "e_lat"], ["_bx", "_by"]
    if "folds" not in places.columns:
        places = places.withColumn("folds", F.transform("months", lambda m: F.lit(0)))
    places = places.withColumns({"time_scale": F.col("time_scale").cast("double"), "neighbors": F.col("neighbors").cast("int"),
                                 "power": F.col("power").cast("double"), "bags": F.col("bags").cast("int")})
    held = [c for c in observations.columns if c not in (*group_cols, "longitude", "latitude")]
    series = stored(observations.where(F.size("draws") > 0).withColumnsRenamed({"longitude": "e_lon", "latitude": "e_lat"}).groupBy(*group_cols, *site).agg(
        F.collect_list(F.struct(*held)).alias("series")), "site-series")
    # Observations hold many draws under cross-validation, and each is sent to several blocks: as numbers of no more bytes than needed.
    top = series.agg(F.max(F.array_max(F.transform("series", lambda o: F.array_max(o["draws"]))))).first()[0] or 0
    slot = "tinyint" if top < 2**7 else "smallint" if top < 2**15 else "int"
    series = series.withColumn("series", F.transform("series", lambda o: o.withField("draws", o["draws"].cast(f"array<{slot}>"))))
    sites = series.select(*group_cols, *site)
    todo = stored(places, "places")
    own = [c for c in todo.columns if c not in ("months", "folds")]
    types = {f.name: f.dataType.simpleString() for f in todo.schema}
    carried = ", ".join(f"{c} {types[c]}" for c in own)
    judged_schema, schema = f"{carried}, months array<int>, folds array<int>, wider boolean", f"{carried}, month_idx int, fold int, {COLUMNS[result]}"

    spacing = math.sqrt(area_per_row(sites.groupBy(*group_cols), F.lit(1), *site))
    per_month = area_per_row(todo.groupBy(*group_cols), F.size("months"), "longitude", "latitude")
    side = min(4 * spacing, max(math.sqrt(per_month * QUERIES_PER_AREA / 2), spacing / 4))
    areas = todo.select(*group_cols, *MODEL, F.floor(F.col("longitude") / side), F.floor(F.col("latitude") / side)).distinct().count()
    across = max(1, min(AREAS_ACROSS[result], math.isqrt(areas // BLOCKS)))
    area_sites, block_sites = (math.ceil(math.pi * (width / spacing / math.sqrt(2) + MARGIN) ** 2) for width in (side, side * across))
    keys = [*group_cols, *MODEL, *block, "_part"]
    done = []
    while True:
        width = side * across
        in_block = {b: F.floor(F.col(c) / width) for b, c in zip(block, ("longitude", "latitude"), strict=True)}
        blocks = stored(todo.withColumns(in_block).groupBy(*group_cols, *MODEL, *block).agg(
            F.ceil(F.sum(F.size("months")) / (QUERIES_PER_AREA * across**2)).cast("int").alias("_parts")), "blocks")
        centres = blocks.select(*group_cols, *block).distinct().withColumns({"q_lon": (F.col("_bx") + 0.5) * width, "q_lat": (F.col("_by") + 0.5) * width})
        near = knn_planar(centres, sites, group_cols=group_cols, query_cols=block, k=block_sites, tie_cols=site).select(*group_cols, *block, *site)
        parts = blocks.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
        near = parts.join(near, [*group_cols, *block])
        # As many tasks as blocks allow: adaptive execution would join them, as their places take few bytes.
        tasks = max(1, min(blocks.agg(F.sum("_parts")).first()[0] or 1, MAX_TASKS))

        def search(rows: DataFrame, returned: str, what: str | None) -> DataFrame:
            cells = {"_x": F.floor(F.col("longitude") / side), "_y": F.floor(F.col("latitude") / side)}
            dealt = rows.withColumns(in_block | cells).join(blocks, [*group_cols, *MODEL, *block]).withColumn(
                "_part", F.pmod(F.xxhash64(*own), F.col("_parts")).cast("int"))
            arrow = to_arrow_schema(StructType.fromDDL(returned))
            # Distances need neither the observed values nor the order of ties.
            known = series if what else series.withColumn("series", F.transform("series", lambda o: F.struct(o["month_idx"].alias("month_idx"), o["draws"].alias("draws"))))
            around = near.join(known.hint("merge"), [*group_cols, *site])
            searcher = block_searcher(len(group_cols), area_sites, block_sites, side, width, (ties or ["pos"]) if what else [], own, arrow, what, nearest_sites, at_once)
            dealt, sent = (table.repartition(tasks, *keys) for table in (dealt, around))
            return dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(searcher, returned)

        if at_once:
            found = stored(search(todo, f"{schema}, wider boolean", result), "found-neighbors")
            done.append(found.where("NOT wider").drop("wider"))
            again = found.where("wider").groupBy(*own).agg(F.collect_list(F.struct("month_idx", "fold")).alias("_again"))
            todo = again.select(*own, F.col("_again.month_idx").alias("months"), F.col("_again.fold").alias("folds"))
        else:
            judged = stored(search(todo, judged_schema, None), "judged-places")
            done.append(search(judged.where("NOT wider").drop("wider"), schema, result))
            todo = judged.where("wider").drop("wider")
        if todo.isEmpty():
            break
        side, area_sites, block_sites = side * 2, area_sites * 4, block_sites * 4
    result_rows = done[0]
    for more in done[1:]:
        result_rows = result_rows.unionByName(more)
    return result_rows
