"""When the level of a pollutant at a station shifted for good.

A series of monthly means is cut into stretches so that the squared distances from each
stretch's own average, plus a penalty for every cut, are least.  Dynamic programming finds the best
cuts exactly.  Series are bounded by the calendar, so each fits into a task.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.staging import stage_air_frame
from starmart.sources.feeds import AIR_READINGS, POLLUTANTS, read_feed

# The functions below travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The price of a cut, in variances of the series times the logarithm of its length.
PENALTY = 3.0

COLUMNS = (
    "station string, pollutionType string, firstYear int, firstMonth int, lastYear int, lastMonth int, "
    "months long, level double"
)


def best_cuts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the stretches of a series start, 0 first.

    Of equally good ways to cut, the one with the fewest cuts is taken, and then the one with the
    earliest.  Costs within rounding of each other count as equal."""
    n, spread = len(values), values.var()
    size = np.abs(values).max()
    if spread <= (1e-12 * size) ** 2:
        return [0]
    price, equal = penalty * spread * math.log(n), 1e-9 * spread
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred**2))
    # For each number of months: the least cost, and the cuts that give it.
    least, cuts = np.array([-price]), [()]
    for end in range(1, n + 1):
        start = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        cost = least + price + np.maximum(within, 0)
        options = [(*cuts[s], s) for s in np.flatnonzero(cost <= cost.min() + equal)]
        chosen = min(options, key=lambda c: (len(c), c))
        least, cuts = np.append(least, cost[chosen[-1]]), [*cuts, chosen]
    return [int(s) for s in cuts[n]]


def level_shifts(readings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The stretches of constant level of each station and pollutant, from staged air readings.

    Only months with a mean count; NULL, NaN and infinite readings are ignored."""
    usable = lambda c: F.when(F.abs(c) < float("inf"), F.col(c))
    means = readings.where(F.col("year").isNotNull()).groupBy("station", "year", "month").agg(
        *[F.avg(usable(p)).alias(p) for p in POLLUTANTS])
    series = means.unpivot(["station", "year", "month"], POLLUTANTS, "pollutionType", "mean").where(F.col("mean").isNotNull())

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["year", "month"])
        starts = best_cuts(rows["mean"].to_numpy(), penalty)
        first, last = rows.iloc[starts], rows.iloc[[*(s - 1 for s in starts[1:]), len(rows) - 1]]
        return pd.DataFrame({
            "station": first["station"].to_numpy(), "pollutionType": first["pollutionType"].to_numpy(),
            "firstYear": first["year"].to_numpy(), "firstMonth": first["month"].to_numpy(),
            "lastYear": last["year"].to_numpy(), "lastMonth": last["month"].to_numpy(),
            "months": np.diff([*starts, len(rows)]),
            "level": [part.mean() for part in np.split(rows["mean"].to_numpy(), starts[1:])],
        })

    return series.groupBy("station", "pollutionType").applyInPandas(cut, COLUMNS)


def pollution_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of constant level of every pollutant at every station."""
    return level_shifts(stage_air_frame(read_feed(spark, data_dir, AIR_READINGS)))
