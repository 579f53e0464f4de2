"""Active-viewer metrics: daily, weekly and monthly distinct profiles, and stickiness.

An active viewer is a profile with at least one viewing record in the period.  Every
record counts whatever its progress, date or references; repeated deliveries change
nothing because profiles are counted distinctly.  A record without a time falls in one
NULL period.

At scale each distinct count is planned by Spark as a partial aggregation on
(period, profile_id) followed by a count per period, so the only wide shuffle carries
distinct (period, profile) pairs spread by profile, never a whole period in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.periods import day, day_label, iso_week_label, month_label, year_week_label


def _active_by(watch_history: DataFrame, period, name: str) -> DataFrame:
    return (
        watch_history.select(period.alias(name), "profile_id")
        .groupBy(name)
        .agg(F.count_distinct("profile_id").alias("active_users"))
    )


def daily_active_viewers(watch_history: DataFrame) -> DataFrame:
    """Distinct profiles per calendar day as a date, newest first, the NULL day first."""
    return _active_by(watch_history, day("last_watched"), "watch_date").orderBy(
        F.col("watch_date").desc_nulls_first()
    )


def daily_active_viewers_text(watch_history: DataFrame) -> DataFrame:
    """Distinct profiles per 'yyyy-MM-dd' day label, unordered (the stored daily table)."""
    return _active_by(watch_history, day_label("last_watched"), "watch_date")


def weekly_active_viewers_iso(watch_history: DataFrame) -> DataFrame:
    """Distinct profiles per ISO week labelled like '2026-01', newest first, NULL first."""
    return _active_by(watch_history, iso_week_label("last_watched"), "week").orderBy(
        F.col("week").desc_nulls_first()
    )


def weekly_active_viewers_year_week(watch_history: DataFrame) -> DataFrame:
    """Distinct profiles per calendar year + unpadded ISO week label (the stored weekly table)."""
    return _active_by(watch_history, year_week_label("last_watched"), "week")


def monthly_active_viewers(watch_history: DataFrame, ordered: bool = True) -> DataFrame:
    """Distinct profiles per 'yyyy-MM' month, newest first with NULL first when ``ordered``."""
    out = _active_by(watch_history, month_label("last_watched"), "month")
    return out.orderBy(F.col("month").desc_nulls_first()) if ordered else out


def engagement_stickiness(watch_history: DataFrame) -> DataFrame:
    """Per viewing day: daily actives, actives of that calendar month and their ratio.

    Records without a time are left out.  The day and month counts come from the same
    distinct (day, profile) pairs; the month table is tiny, so the final join is cheap.
    """
    pairs = (
        watch_history.where(F.col("last_watched").isNotNull())
        .select(day("last_watched").alias("watch_date"), "profile_id")
        .distinct()
    )
    daily = pairs.groupBy("watch_date").agg(F.count("*").alias("daily_users"))
    monthly = (
        pairs.select(F.trunc("watch_date", "month").alias("month_start"), "profile_id")
        .groupBy("month_start")
        .agg(F.count_distinct("profile_id").alias("monthly_users"))
    )
    return (
        daily.join(monthly, F.trunc(daily.watch_date, "month") == monthly.month_start)
        .select(
            "watch_date",
            "daily_users",
            "monthly_users",
            (F.col("daily_users").cast("double") / F.col("monthly_users").cast("double")).alias("stickiness"),
        )
    )


# Reference SQL (DuckDB) over the tables registered as views under their own names.
DAILY_ACTIVE_VIEWERS_SQL = """
SELECT CAST(last_watched AS DATE) AS watch_date, COUNT(DISTINCT profile_id) AS active_users
FROM watch_history GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

DAILY_ACTIVE_VIEWERS_TEXT_SQL = """
SELECT strftime(last_watched, '%Y-%m-%d') AS watch_date, COUNT(DISTINCT profile_id) AS active_users
FROM watch_history GROUP BY 1
"""

WEEKLY_ACTIVE_VIEWERS_ISO_SQL = """
SELECT strftime(last_watched, '%G-%V') AS week, COUNT(DISTINCT profile_id) AS active_users
FROM watch_history GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

WEEKLY_ACTIVE_VIEWERS_YEAR_WEEK_SQL = """
SELECT CAST(year(last_watched) AS VARCHAR) || CAST(weekofyear(last_watched) AS VARCHAR) AS week,
       COUNT(DISTINCT profile_id) AS active_users
FROM watch_history GROUP BY 1
"""

MONTHLY_ACTIVE_VIEWERS_SQL = """
SELECT strftime(last_watched, '%Y-%m') AS month, COUNT(DISTINCT profile_id) AS active_users
FROM watch_history GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

ENGAGEMENT_STICKINESS_SQL = """
WITH pairs AS (
  SELECT DISTINCT CAST(last_watched AS DATE) AS watch_date, profile_id
  FROM watch_history WHERE last_watched IS NOT NULL
), daily AS (
  SELECT watch_date, COUNT(*) AS daily_users FROM pairs GROUP BY 1
), monthly AS (
  SELECT date_trunc('month', watch_date) AS m, COUNT(DISTINCT profile_id) AS monthly_users
  FROM pairs GROUP BY 1
)
SELECT d.watch_date, d.daily_users, m.monthly_users,
       CAST(d.daily_users AS DOUBLE) / CAST(m.monthly_users AS DOUBLE) AS stickiness
FROM daily d JOIN monthly m ON date_trunc('month', d.watch_date) = m.m
"""
