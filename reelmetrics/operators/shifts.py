"""Days on which a title's audience changed for good."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.periods import as_date, day


#: Series that are cut together.
SERIES_AT_ONCE = 64


def best_cuts(counts: np.ndarray, penalty: float) -> list[int]:
    """Where to cut one series of daily counts; see :func:`cuts_of_rows`."""
    return cuts_of_rows(counts[None], penalty)[0]


def cuts_of_rows(counts: np.ndarray, penalty: float) -> list[list[int]]:
    """Where to cut each row of daily ``counts`` so that its stretches are explained best.

    A stretch costs what its Poisson likelihood says, and each cut costs ``penalty``.  The cheapest
    split up to every place is found from those before it, for all rows at once.  Between two days
    with views the cost of a cut is concave, so it is least next to one of them: no other places are tried.
    """
    rows, days = counts.shape
    seen_any = np.pad(counts > 0, ((0, 0), (1, 1)))
    near = seen_any[:, 1:] | seen_any[:, :-1]
    near[:, [0, days]] = True
    sizes = near.sum(1)
    # Shorter rows go on with places after their end, which nothing refers to.
    places = days + 1 + np.tile(np.arange(sizes.max()), (rows, 1))
    filled = np.arange(sizes.max()) < sizes[:, None]
    places[filled] = np.nonzero(near)[1]
    views = np.take_along_axis(np.pad(np.cumsum(counts, 1), ((0, 0), (1, 0))), np.minimum(places, days), 1)
    cost = np.full(places.shape, -float(penalty))
    before = np.zeros(places.shape, np.int64)
    for end in range(1, places.shape[1]):
        seen = views[:, end, None] - views[:, :end]
        total = cost[:, :end] - 2 * seen * np.log(np.maximum(seen, 1) / (places[:, end, None] - places[:, :end]))
        before[:, end] = best = total.argmin(1)
        cost[:, end] = total[np.arange(rows), best] + penalty
    found = []
    for row, size in enumerate(sizes):
        cuts = []
        at = before[row, size - 1]
        while at:
            cuts.append(int(places[row, at]))
            at = before[row, at]
        found.append(cuts[::-1])
    return found


def audience_shifts(
    watch_history: DataFrame, first_day: dt.date | str, last_day: dt.date | str, penalty: float = 20.0
) -> DataFrame:
    """The days from ``first_day`` to ``last_day`` on which a title's daily viewing rose or fell for good.

    Returns ``content_id``, ``shift_date`` (the first day of the new level), and the mean daily views of
    the stretches around it, ``daily_before`` and ``daily_after``.  Views are counted per title and day
    first, so however popular a title is, its series has one number a day.
    """
    first, last = as_date(first_day), as_date(last_day)
    days = (last - first).days + 1
    counts = (
        watch_history.select("history_id", "content_id", day("last_watched").alias("day"))
        .where(F.col("day").between(F.lit(first), F.lit(last)))
        .groupBy("content_id", "day").agg(F.count_distinct("history_id").alias("views"))
        .groupBy("content_id").agg(F.collect_list(F.date_diff("day", F.lit(first))).alias("at"), F.collect_list("views").alias("views"))
    )

    @F.pandas_udf("array<struct<at:int,daily_before:double,daily_after:double>>")
    def shifts(at: pd.Series, views: pd.Series) -> pd.Series:
        found = []
        order = np.argsort(at.map(len), kind="stable")  # series with about as many days are cut together
        for start in range(0, len(order), SERIES_AT_ONCE):
            own = order[start:start + SERIES_AT_ONCE]
            series = np.zeros((len(own), days), np.int64)
            for row, i in enumerate(own):
                series[row, at.iloc[i]] = views.iloc[i]
            for row, cuts in zip(series, cuts_of_rows(series, penalty)):
                means = [float(part.mean()) for part in np.split(row, cuts)]
                found.append([*zip(cuts, means, means[1:])])
        found = [found[i] for i in np.argsort(order)]
        return pd.Series(found)

    return counts.select("content_id", F.inline(shifts("at", "views"))).select(
        "content_id", F.date_add(F.lit(first), F.col("at")).alias("shift_date"), "daily_before", "daily_after")
