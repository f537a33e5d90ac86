"""Temperature levels against a search over all ways to cut a series."""

from __future__ import annotations

import collections
import functools
import math
import os

import numpy as np
import pytest

from lodestar.operators.levels import cut_levels, level_shifts
from lodestar.plans import reading_jobs


def least_cost(values):
    """Cost of the best way to cut the series, with every level's squares taken afresh."""
    n = len(values)
    price = 3 * noise(values) * math.log(n)

    @functools.cache
    def best(end):
        if end == 0:
            return -price
        return min((best(a) + squares(values[a:end]) + price for a in range(end - 11) if a == 0 or a >= 12), default=math.inf)

    return best(n) if n >= 24 else squares(values)


def noise(values):
    return sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (len(values) - 1) / 2 if len(values) > 1 else 0


def squares(values):
    return float(((np.array(values) - np.mean(values)) ** 2).sum())


def cost(values, starts):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    assert len(parts) == 1 or min(map(len, parts)) >= 12
    return sum(map(squares, parts)) + 3 * noise(values) * math.log(len(values)) * (len(parts) - 1)


def test_cuts_are_the_best_ones():
    rng = np.random.default_rng(1)
    for n in (1, 2, 23, 24, 25, 60, 130):
        for jump in (0, 1, 5):
            values = [*(rng.normal(size=n) + jump * (np.arange(n) > n // 3) - jump * (np.arange(n) > n // 2)).round(6)]
            assert cost(values, cut_levels(np.array(values))) == pytest.approx(least_cost(values), rel=1e-9, abs=1e-9)
    assert cut_levels(np.array([0.0] * 30 + [8.0] * 12 + [1.0] * 30)) == [0, 30, 42]
    assert cut_levels(np.full(100, 0.1)) == [0]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_levels_of_the_readings(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    series, found = collections.defaultdict(dict), collections.defaultdict(list)
    for r in reading_jobs.station_temperature_anomalies(spark, tables).collect():
        if math.isfinite(r.anomaly):
            series[r.station_id][r.year, r.month] = round(r.anomaly, 6)
    for r in reading_jobs.station_level_shifts(spark, tables).collect():
        found[r.station_id].append(r)
    assert found.keys() == series.keys()
    for station, rows in found.items():
        months, before = sorted(series[station]), None
        values = [series[station][m] for m in months]
        rows.sort(key=lambda r: (r.year, r.month))
        starts = [months.index((r.year, r.month)) for r in rows]
        assert starts[0] == 0 and [r.months for r in rows] == [b - a for a, b in zip(starts, [*starts[1:], len(values)])]
        assert cost(values, starts) == pytest.approx(least_cost(values), rel=1e-6, abs=1e-6)
        for r, start in zip(rows, starts):
            assert r.level == pytest.approx(np.mean(values[start : start + r.months]), abs=1e-6)
            assert r.shift == (None if before is None else pytest.approx(r.level - before, abs=1e-6))
            before = r.level


def test_odd_stations(spark):
    rows = [(1, 2000, 1, float("nan")), (2, 2000, 1, float("inf")), (2, 2000, 2, 0.5), (3, 2000, 1, None)]
    table = spark.createDataFrame(rows, "station_id bigint, year int, month int, anomaly double")
    assert [tuple(r) for r in level_shifts(table).collect()] == [(2, 2000, 2, 1, 0.5, None)]
    assert level_shifts(table.limit(0)).count() == 0
