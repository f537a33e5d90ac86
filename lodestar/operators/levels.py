"""Lasting jumps in the temperatures of a station."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.runtime import ship_to_executors


def cut_levels(values: np.ndarray, shortest: int = 12, penalty: float = 3.0) -> list[int]:
    """Where the levels of a series start, the first at 0.

    The cuts minimise the squared distances from each level's mean, plus
    ``penalty * noise * ln(length)`` for each cut, with at least ``shortest`` values in a
    level.  The noise is half the mean squared difference of neighbouring values, which
    jumps hardly touch.  Of equally good choices one with the fewest cuts is taken.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    rounding = 1e-12 * squares[-1]
    # Best cost, number of levels and start of the last level, for the values before each place.
    cost, levels, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -price
    for end in range(shortest, n + 1):
        start = np.arange(end - shortest + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + np.maximum(spread, 0) + price
        good = np.flatnonzero(total <= total.min() + rounding)
        best = good[np.argmin(levels[good])]
        cost[end], levels[end], last[end] = total[best], levels[best] + 1, best
    starts = [last[n]]
    while starts[-1]:
        starts.append(last[starts[-1]])
    return [int(s) for s in reversed(starts)]


def level_shifts(anomalies: DataFrame, shortest: int = 12, penalty: float = 3.0) -> DataFrame:
    """``(station_id, year, month, months, level, shift)``: one row per lasting level of a station.

    ``anomalies`` has one row per (station_id, year, month).  Year and month are those
    of the level's first row, ``level`` is its mean anomaly and ``shift`` its distance
    from the level before (null for the first).  Anomalies that are not finite are left
    out.  A task holds one station's months at a time, twelve rows for each year.
    """
    ship_to_executors(anomalies.sparkSession)
    rounded = anomalies.select("station_id", "year", "month", F.round("anomaly", 6).alias("anomaly"))
    finite = rounded.where(~F.isnan("anomaly") & (F.abs("anomaly") < float("inf")))

    def levels_of(station: pd.DataFrame) -> pd.DataFrame:
        station = station.sort_values(["year", "month"], ignore_index=True)
        values = station["anomaly"].to_numpy()
        starts = cut_levels(values, shortest, penalty)
        found = station.loc[starts, ["station_id", "year", "month"]]
        found["months"] = np.diff([*starts, len(values)])
        found["level"] = [part.mean() for part in np.split(values, starts[1:])]
        return found

    schema = "station_id bigint, year int, month int, months bigint, level double"
    found = finite.groupBy("station_id").applyInPandas(levels_of, schema)
    before = F.lag("level").over(Window.partitionBy("station_id").orderBy("year", "month"))
    return found.withColumn("shift", F.col("level") - before)
