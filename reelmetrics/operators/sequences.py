"""What viewers watch next: orders of titles that many profiles share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import stored


def first_views(watch_history: DataFrame) -> DataFrame:
    """``profile_id``, ``content_id`` and ``first_watched``: when each profile first watched each title."""
    return (
        watch_history.where("last_watched is not null").groupBy("profile_id", "content_id")
        .agg(F.min("last_watched").alias("first_watched"))
    )


def watch_next(watch_history: DataFrame, percent: int = 1) -> DataFrame:
    """Sequences of titles that at least ``percent`` of all profiles first watched in that order.

    Sequences are mined by prefix projection: each frequent beginning is followed up only in the rest
    of the histories that have it.  A sequence can't be more frequent than its titles, so histories
    are reduced to frequent titles first; that shortens long ones without cutting any off.

    Returns ``watched`` (all titles but the last), ``next_content_id``, ``viewers`` and ``share``, the part
    of those who followed ``watched`` that went on to the next title.
    """
    views = stored(first_views(watch_history), "first-views")
    profiles = views.select("profile_id").distinct().count()
    viewers = views.groupBy("content_id").count().where(F.col("count") * 100 >= percent * profiles).select("content_id")
    # Titles first watched at the same moment have no order and share a step.
    steps = (
        views.join(viewers, "content_id", "left_semi").groupBy("profile_id", "first_watched")
        .agg(F.sort_array(F.collect_list("content_id")).alias("titles"))
        .groupBy("profile_id").agg(F.sort_array(F.collect_list(F.struct("first_watched", "titles"))).alias("steps"))
        .select(F.col("steps.titles").alias("sequence"))
    )
    histories = stored(steps, "histories")
    size = histories.count()
    if not size:
        return views.select(
            F.array("content_id").alias("watched"), F.col("content_id").alias("next_content_id"), F.lit(0).cast("long").alias("viewers"),
            F.lit(0.0).alias("share")).limit(0)
    # Half a profile less than the bound, so that rounding excludes nothing; the bound itself is checked below.
    least = max(0.5, percent * profiles / 100 - 0.5) / size
    found = PrefixSpan(minSupport=min(1.0, least), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(histories)
    patterns = stored(
        found.where(F.forall("sequence", lambda step: F.size(step) == 1) & (F.col("freq") * 100 >= percent * profiles))
        .select(F.flatten("sequence").alias("titles"), "freq"), "patterns")
    followers = patterns.select(F.col("titles").alias("watched"), F.col("freq").alias("followers"))
    return (
        patterns.where(F.size("titles") > 1)
        .select(F.slice("titles", F.lit(1), F.size("titles") - 1).alias("watched"), F.element_at("titles", -1).alias("next_content_id"),
                F.col("freq").alias("viewers"))
        .join(followers, "watched")
        .select("watched", "next_content_id", "viewers", (F.col("viewers") / F.col("followers")).alias("share"))
    )
