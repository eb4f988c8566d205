"""The search by areas against a search of every draw, on made-up series."""

from __future__ import annotations

import os

import numpy as np
import pytest

from exposcape.operators import areas
from exposcape.session import checkpoint_dir

PLACES = "g string, name string, longitude double, latitude double, months array<int>, folds array<int>, time_scale double, neighbors int, power double, bags int"
OBSERVED = "g string, longitude double, latitude double, month_idx int, pos long, max_value double, mean_value double, draws array<int>"


@pytest.mark.parametrize("at_once", [False, True])
@pytest.mark.parametrize("time_scale,per_area,blocks", [(0.01, 30_000, 100), (1.2, 40, 100), (1.2, 8, 1)])
def test_neighbors_equal_a_search_of_every_draw(spark, monkeypatch, at_once, time_scale, per_area, blocks):
    """A whole-number grid gives many ties; few sites report in the first months, so areas must widen."""
    monkeypatch.setattr(areas, "QUERIES_PER_AREA", per_area)
    monkeypatch.setattr(areas, "BLOCKS", blocks)
    rng = np.random.default_rng(5)
    sites = [(float(x), float(y)) for x in range(0, 24, 2) for y in range(0, 24, 2)] + [(90.0, 50.0)]
    observed = []
    for i, (lon, lat) in enumerate(sites):
        for month in range(1 if i % 40 == 0 else 30, 36, 2):
            observed.append(("p", lon, lat, month, len(observed), 1.0 + i, 2.0 + month, [int(s) for s in np.repeat(range(4), rng.integers(0, 3, 4))]))
    places = [("p", f"b{i}", float(rng.integers(-3, 26)), float(rng.integers(-3, 26)), [1, 20, 33], [0, 1, i % 2], time_scale, 3, 2.0, 2) for i in range(25)]
    found = areas.search_places(spark.createDataFrame(places, PLACES), spark.createDataFrame(observed, OBSERVED), ["g"], "neighbors", at_once=at_once)
    got = sorted((r["name"], r["month_idx"], r["bag"], r["rank"], r["pos"]) for r in found.collect())
    want = []
    for _, name, lon, lat, months, folds, c, k, _, bags in places:
        for month, fold in zip(months, folds):
            for bag in range(bags):
                draws = [((lon - o[1]) ** 2 + (lat - o[2]) ** 2 + (c * (month - o[3])) ** 2, o[4]) for o in observed for s in o[7] if s == fold * bags + bag]
                want += [(name, month, bag, rank + 1, pos) for rank, (_, pos) in enumerate(sorted(draws)[:k])]
    assert got == sorted(want)


def test_estimates_are_not_stored_before_they_are_read(spark, out_dir):
    """The search keeps less on disk than its result takes, as that has a row for each place and month."""
    def size(folder):
        return sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names)

    rng = np.random.default_rng(6)
    observed = [("p", float(x), float(y), month, (x * 8 + y) * 300 + month, float(rng.random()), float(rng.random()), [0, 1])
                for x in range(8) for y in range(8) for month in range(1, 301, 10)]
    places = [("p", f"b{i}", *(float(v) for v in rng.uniform(0, 8, 2)), list(range(1, 301)), [0] * 300, 0.1, 3, 2.0, 2) for i in range(500)]
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = size(folder)
    found = areas.search_places(spark.createDataFrame(places, PLACES), spark.createDataFrame(observed, OBSERVED), ["g"])
    found.write.parquet(f"{out_dir}/found")
    assert spark.read.parquet(f"{out_dir}/found").count() == 150_000
    assert size(folder) - before < size(f"{out_dir}/found") / 2
