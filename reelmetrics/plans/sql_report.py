"""SQL over the tables by name: the eight analytic queries in their SQL form, and ad-hoc SQL.

Tables are registered as temporary views under their own names; queries take named
parameters (``:as_of``), so the texts stay constant and Spark binds typed literals that
the optimizer folds and pushes into the scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUNTIME = """runtime AS (
  SELECT content_id, CAST(SUM(duration) AS BIGINT) AS duration FROM (
    SELECT content_id, FIRST(duration) AS duration FROM movies_shows GROUP BY content_id
    UNION ALL SELECT content_id, duration FROM episodes) GROUP BY content_id)"""

# The eight analytic queries of the SQL form, in Spark SQL.
ANALYTIC_QUERIES: dict[str, str] = {
    "dau": """
        SELECT to_date(last_watched) AS watch_date, COUNT(DISTINCT profile_id) AS active_users
        FROM watch_history GROUP BY 1 ORDER BY watch_date DESC NULLS FIRST""",
    "wau_iso": """
        SELECT concat(CAST(extract(YEAROFWEEK FROM last_watched) AS STRING), '-',
                      lpad(CAST(weekofyear(last_watched) AS STRING), 2, '0')) AS week,
               COUNT(DISTINCT profile_id) AS active_users
        FROM watch_history GROUP BY 1 ORDER BY week DESC NULLS FIRST""",
    "mau": """
        SELECT date_format(last_watched, 'yyyy-MM') AS month, COUNT(DISTINCT profile_id) AS active_users
        FROM watch_history GROUP BY 1 ORDER BY month DESC NULLS FIRST""",
    "watch_time_completed": f"""
        WITH {_RUNTIME},
        pairs AS (
          SELECT profile_id, content_id, SUM(CAST(progress_percentage DIV 100 AS BIGINT)) AS units
          FROM (SELECT DISTINCT history_id, profile_id, content_id, progress_percentage FROM watch_history)
          GROUP BY profile_id, content_id)
        SELECT p.profile_id, SUM(r.duration * p.units) AS total_watch_time
        FROM pairs p JOIN runtime r ON p.content_id = r.content_id
        GROUP BY p.profile_id ORDER BY total_watch_time DESC NULLS FIRST, profile_id""",
    "top_content": """
        SELECT content_id, COUNT(DISTINCT history_id) AS watch_count FROM watch_history
        GROUP BY content_id ORDER BY watch_count DESC, content_id LIMIT 10""",
    "top_genres": """
        WITH c AS (SELECT content_id, COUNT(DISTINCT history_id) AS n FROM watch_history GROUP BY content_id),
             l AS (SELECT DISTINCT content_id, genre_id FROM content_genres)
        SELECT l.genre_id, CAST(SUM(c.n) AS BIGINT) AS watch_count FROM c JOIN l ON c.content_id = l.content_id
        GROUP BY l.genre_id ORDER BY watch_count DESC, genre_id LIMIT 5""",
    "churn_rate": """
        WITH a AS (SELECT user_id,
                          MAX(CASE WHEN end_date >= date_sub(:as_of, 30) AND end_date < :as_of
                                   THEN 1 ELSE 0 END) AS churned
                   FROM subscriptions GROUP BY user_id)
        SELECT try_divide(CAST(SUM(churned) AS DOUBLE) * 100.0D, CAST(COUNT(*) AS DOUBLE)) AS churn_rate
        FROM a""",
    "trending_top": """
        WITH c AS (SELECT content_id, COUNT(DISTINCT history_id) AS n FROM watch_history
                   WHERE last_watched >= CAST(date_sub(:as_of, 7) AS TIMESTAMP_NTZ) GROUP BY content_id),
             t AS (SELECT content_id, FIRST(title) AS title FROM movies_shows GROUP BY content_id)
        SELECT t.title, CAST(SUM(c.n) AS BIGINT) AS watch_count FROM c JOIN t ON c.content_id = t.content_id
        GROUP BY t.title ORDER BY watch_count DESC, title LIMIT 10""",
}

# Queries that take the :as_of parameter.
_DATED = {"churn_rate", "trending_top"}


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Make each table queryable in SQL under its own name (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_tables(spark: SparkSession, tables: Mapping[str, DataFrame], text: str, args: dict | None = None) -> DataFrame:
    """Run SQL text over the tables by name with named parameters such as ``:since``."""
    register_tables(tables)
    return spark.sql(text, args=args or None)


def sql_analytics_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], as_of: dt.date
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Evaluate the eight SQL-form analytic queries; return each result and their row counts."""
    register_tables(tables)
    results = {
        name: spark.sql(text, args={"as_of": as_of} if name in _DATED else None)
        for name, text in ANALYTIC_QUERIES.items()
    }
    counts = None
    for name, df in results.items():
        part = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("query_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return results, counts


# A query over several tables by name: accounts and their viewing records per plan name
# since a given day.  Distinct (plan, account) and (account, record) pairs are formed
# before joining, so accounts with many terms do not multiply their records.
PLAN_ENGAGEMENT_SQL = """
WITH plan_accounts AS (
  SELECT DISTINCT p.plan_name, s.user_id
  FROM subscriptions s JOIN subscription_plans p ON s.plan_id = p.plan_id),
account_records AS (
  SELECT pr.user_id, COUNT(DISTINCT w.history_id) AS records
  FROM watch_history w JOIN (SELECT DISTINCT profile_id, user_id FROM profiles) pr
    ON w.profile_id = pr.profile_id
  WHERE w.last_watched >= CAST(:since AS TIMESTAMP_NTZ)
  GROUP BY pr.user_id)
SELECT pa.plan_name, COUNT(*) AS accounts, CAST(COALESCE(SUM(ar.records), 0) AS BIGINT) AS viewing_records
FROM plan_accounts pa LEFT JOIN account_records ar ON pa.user_id = ar.user_id
GROUP BY pa.plan_name
"""
