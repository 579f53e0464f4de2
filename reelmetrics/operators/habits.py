"""How viewers watch over time: audiences of rolling periods, and sittings.

A profile may have very many records, so no step gathers all of them.  What one profile
contributes to a later step is bounded by the days on which it watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.periods import day


def rolling_active_viewers(watch_history: DataFrame, short: int = 7, long: int = 28) -> DataFrame:
    """Distinct profiles of the last ``short`` and of the last ``long`` days, for every day with any.

    A day on which a profile watches keeps it active for the whole period, or until its next such
    day, which goes on from there.  Each of these stretches adds one where it begins and takes one
    where it ends, and running totals over the days are the exact counts; no record is repeated for
    the days it counts on.  Records without a time are ignored.
    """
    days = watch_history.select("profile_id", day("last_watched").alias("day")).where("day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy("profile_id").orderBy("day"))

    def change(at, in_short: int, in_long: int):
        return F.struct(at.alias("day"), F.lit(in_short).alias("in_short"), F.lit(in_long).alias("in_long"))

    changes = days.withColumn("next", following).select(F.inline(F.array(
        change(F.col("day"), 1, 1),
        change(F.least("next", F.date_add("day", short)), -1, 0),
        change(F.least("next", F.date_add("day", long)), 0, -1),
    ))).groupBy("day").agg(F.sum("in_short").alias("in_short"), F.sum("in_long").alias("in_long"))
    # One row a calendar day is left, however many records there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        "day", F.lead("day").over(Window.orderBy("day")).alias("next"),
        F.sum("in_short").over(so_far).alias(f"viewers_{short}d"), F.sum("in_long").over(so_far).alias(f"viewers_{long}d"),
    ).where(F.col(f"viewers_{long}d") > 0)
    # Days without any change have the counts of the day before.
    return totals.select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), f"viewers_{short}d", f"viewers_{long}d")


def viewing_sittings(watch_history: DataFrame, gap_minutes: int = 180) -> DataFrame:
    """Each profile's viewing records grouped into sittings, whose records lie at most ``gap_minutes`` apart.

    Returns ``profile_id``, ``started_at``, ``ended_at``, ``views`` and ``titles`` (distinct).  Every day
    of a profile is cut into parts on its own; only these parts are then compared across midnight,
    so a profile with very many records is still spread over its days.  Records without a time are
    ignored and repeated ones count once.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    records = (
        watch_history.where("last_watched is not null")
        .select("history_id", "profile_id", "content_id", "last_watched", day("last_watched").alias("day")).distinct()
    )

    def numbered(rows: DataFrame, begin: str, last, window, name: str) -> DataFrame:
        """Number the stretches of ``rows``; one begins where more than the gap has passed since ``last``."""
        new = F.coalesce(F.col(begin) > last.over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap, F.lit(False))
        return rows.withColumn("new", new.cast("int")).withColumn(
            name, F.sum("new").over(window.rowsBetween(Window.unboundedPreceding, 0))).drop("new")

    of_day = Window.partitionBy("profile_id", "day").orderBy("last_watched", "history_id")
    seen = numbered(records, "last_watched", F.max("last_watched"), of_day, "part").groupBy("profile_id", "day", "part", "content_id").agg(
        F.min("last_watched").alias("began"), F.max("last_watched").alias("ended"), F.count_distinct("history_id").alias("views"))
    parts = seen.groupBy("profile_id", "day", "part").agg(F.min("began").alias("began"), F.max("ended").alias("ended"))
    sittings = numbered(parts, "began", F.max("ended"), Window.partitionBy("profile_id").orderBy("began"), "sitting")
    return (
        seen.join(sittings.select("profile_id", "day", "part", "sitting"), ["profile_id", "day", "part"])
        .groupBy("profile_id", "sitting", "content_id")
        .agg(F.min("began").alias("began"), F.max("ended").alias("ended"), F.sum("views").alias("views"))
        .groupBy("profile_id", "sitting")
        .agg(F.min("began").alias("started_at"), F.max("ended").alias("ended_at"), F.sum("views").alias("views"), F.count("*").alias("titles"))
        .drop("sitting")
    )


ROLLING_ACTIVE_VIEWERS_SQL = """
WITH seen AS (SELECT DISTINCT profile_id, CAST(last_watched AS DATE) AS d FROM watch_history WHERE last_watched IS NOT NULL),
days AS (SELECT DISTINCT CAST(d + CAST(n AS INTEGER) AS DATE) AS day FROM seen CROSS JOIN range(28) AS r(n))
SELECT day, COUNT(DISTINCT profile_id) FILTER (WHERE d > day - 7) AS viewers_7d, COUNT(DISTINCT profile_id) AS viewers_28d
FROM days JOIN seen ON d <= day AND d > day - 28 GROUP BY day
"""

VIEWING_SITTINGS_SQL = """
WITH records AS (SELECT DISTINCT history_id, profile_id, content_id, last_watched FROM watch_history WHERE last_watched IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN last_watched > LAG(last_watched) OVER w + INTERVAL {gap_minutes} MINUTE THEN 1 ELSE 0 END AS new
  FROM records WINDOW w AS (PARTITION BY profile_id ORDER BY last_watched, history_id)),
numbered AS (SELECT *, SUM(new) OVER (PARTITION BY profile_id ORDER BY last_watched, history_id) AS sitting FROM marked)
SELECT profile_id, MIN(last_watched) AS started_at, MAX(last_watched) AS ended_at,
       COUNT(DISTINCT history_id) AS views, COUNT(DISTINCT content_id) AS titles
FROM numbered GROUP BY profile_id, sitting
"""
