"""Trending titles by decayed counts: a view counts half as much every few days.

Weights are taken relative to a fixed day, the landmark, and not to today.  They never change
afterwards, so sums over parts of the history can be stored, merged and used again: yesterday's
sums and today's views give today's ranking without reading the history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.periods import as_date, ntz_literal


def decayed_counts(watch_history: DataFrame, landmark: dt.date | str, half_life_days: float = 7.0) -> DataFrame:
    """``content_id`` and ``weight``, the views of each title, each doubled for every half-life after ``landmark``.

    Each ``history_id`` counts once; records without a time don't count.  A landmark within a few
    hundred half-lives of all views keeps the weights exact.
    """
    views = watch_history.where("last_watched is not null").select("history_id", "content_id", "last_watched").distinct()
    age = F.timestamp_diff("MICROSECOND", ntz_literal(as_date(landmark)), F.col("last_watched")) / 86.4e9
    return views.groupBy("content_id").agg(F.sum(F.pow(F.lit(2.0), age / half_life_days)).alias("weight"))


def merge_counts(*counts: DataFrame) -> DataFrame:
    """The decayed counts of several separate parts of the history, all with the same landmark and half-life."""
    return reduce(DataFrame.unionByName, counts).groupBy("content_id").agg(F.sum("weight").alias("weight"))


def trending_decayed(
    counts: DataFrame, landmark: dt.date | str, as_of: dt.date | str, k: int = 10, half_life_days: float = 7.0
) -> DataFrame:
    """The ``k`` titles with the highest decayed counts: ``content_id`` and ``score``, in views of the moment ``as_of`` begins."""
    halvings = (as_date(as_of) - as_date(landmark)).days / half_life_days
    return counts.select("content_id", (F.col("weight") * F.lit(2.0 ** -halvings)).alias("score")).orderBy(F.desc("score"), "content_id").limit(k)


TRENDING_DECAYED_SQL = """
SELECT content_id, SUM(pow(2, epoch(last_watched - TIMESTAMP '{as_of}') / 86400 / {half_life_days})) AS score
FROM (SELECT DISTINCT history_id, content_id, last_watched FROM watch_history WHERE last_watched < TIMESTAMP '{as_of}')
GROUP BY content_id ORDER BY score DESC, content_id LIMIT {k}
"""
