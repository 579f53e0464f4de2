"""What subscriptions pay for: viewing under each plan, and the revenue of each title."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.periods import day
from reelmetrics.operators.content import _RUNTIME_CTE, content_runtime
from reelmetrics.operators.subscriptions import last_full_month, priced_at_month_ends


def _plan_periods(subscriptions: DataFrame) -> DataFrame:
    """When each account held each plan: its terms with overlapping and adjoining ones merged."""
    terms = subscriptions.select("user_id", "plan_id", "start_date", "end_date").where("start_date < end_date")
    order = Window.partitionBy("user_id", "plan_id").orderBy("start_date", "end_date")
    before = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        terms.withColumn("new", F.coalesce(F.col("start_date") > before, F.lit(False)).cast("int"))
        .withColumn("period", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "plan_id", "period").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
        .drop("period")
    )


def viewing_by_plan(
    watch_history: DataFrame, profiles: DataFrame, subscriptions: DataFrame, movies_shows: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Views, viewers and minutes per month and plan, by the plan that the account held on the day of viewing.

    Records are first added up per profile, title and day.  Periods are cut at month ends, so the join
    compares a day only with the few periods of its account in that month.  With several plans at
    once a record belongs to each of them, without any to a NULL plan.  Records without a time or
    with an unknown profile are left out.
    """
    records = watch_history.where("last_watched is not null").select(
        "history_id", "profile_id", "content_id", day("last_watched").alias("day"), "progress_percentage").distinct()
    watched = records.groupBy("profile_id", "content_id", "day").agg(
        F.count_distinct("history_id").alias("views"), F.sum(F.col("progress_percentage").cast("long")).alias("units"))
    accounts = profiles.select("profile_id", "user_id").distinct()
    months = F.sequence(F.trunc("start_date", "month"), F.trunc(F.date_sub("end_date", 1), "month"), F.expr("INTERVAL 1 MONTH"))
    held = _plan_periods(subscriptions).withColumn("month_start", F.explode(months))
    return (
        watched.join(accounts, "profile_id")
        .withColumn("month_start", F.trunc("day", "month"))
        .join(held, ["user_id", "month_start"], "left")
        # A left join keeps a day that meets periods but lies in none of them only by a condition of its own.
        .withColumn("holds", F.coalesce((F.col("start_date") <= F.col("day")) & (F.col("day") < F.col("end_date")), F.lit(False)))
        .groupBy("month_start", "profile_id", "content_id", "day", "views", "units")
        .agg(F.collect_set(F.when(F.col("holds"), F.col("plan_id"))).alias("plans"))
        .withColumn("plan_id", F.explode_outer("plans"))
        .join(content_runtime(movies_shows, episodes), "content_id", "left")
        .groupBy("month_start", "plan_id", "profile_id")
        .agg(F.sum("views").alias("views"), F.sum(F.col("duration") * F.col("units")).alias("minutes_x100"))
        .groupBy("month_start", "plan_id")
        .agg(F.sum("views").alias("views"), F.count("*").alias("viewers"), F.sum("minutes_x100").alias("minutes_x100"))
        .select(F.date_format("month_start", "yyyy-MM").alias("month"), "plan_id", "views", "viewers",
                (F.col("minutes_x100").cast("double") / 100).alias("watch_minutes"))
    )


def title_revenue(
    subscriptions: DataFrame, plans: DataFrame, profiles: DataFrame, watch_history: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """What each title earns per month: every account's payment, split evenly over what it watched in that month.

    A month's payment is the prices of the terms that run on its last day.  Payments of accounts
    that watched nothing go to a NULL title, so a month's rows add up to its recurring revenue.
    Returns ``month``, ``content_id``, ``accounts`` (that pay for the title) and ``revenue``.
    """
    last = last_full_month(as_of)
    paid = (
        priced_at_month_ends(subscriptions, plans, last)
        .groupBy("user_id", "month_start").agg(F.sum("price").alias("amount")).where("amount != 0")
    )
    records = watch_history.where("last_watched is not null").select(
        "history_id", "profile_id", "content_id", F.trunc("last_watched", "month").alias("month_start")).distinct()
    watched = (
        records.groupBy("profile_id", "content_id", "month_start").agg(F.count_distinct("history_id").alias("views"))
        .join(profiles.select("profile_id", "user_id").distinct(), "profile_id")
        .groupBy("user_id", "month_start", "content_id").agg(F.sum("views").alias("views"))
    )
    totals = watched.groupBy("user_id", "month_start").agg(F.sum("views").alias("all_views"))
    part = F.col("amount").cast("double") * F.coalesce(F.col("views") / F.col("all_views"), F.lit(1.0))
    return (
        paid.join(totals, ["user_id", "month_start"], "left").join(watched, ["user_id", "month_start"], "left")
        .groupBy("month_start", "content_id").agg(F.count("*").alias("accounts"), F.sum(part).alias("revenue"))
        .select(F.date_format("month_start", "yyyy-MM").alias("month"), "content_id", "accounts", "revenue")
    )


VIEWING_BY_PLAN_SQL = "WITH " + _RUNTIME_CTE + """,
records AS (
  SELECT DISTINCT history_id, profile_id, content_id, CAST(last_watched AS DATE) AS d, progress_percentage AS p
  FROM watch_history WHERE last_watched IS NOT NULL),
owned AS (SELECT r.*, a.user_id FROM records r JOIN (SELECT DISTINCT profile_id, user_id FROM profiles) a ON a.profile_id = r.profile_id),
planned AS (
  SELECT DISTINCT o.*, s.plan_id FROM owned o LEFT JOIN subscriptions s
  ON s.user_id = o.user_id AND s.start_date <= o.d AND o.d < s.end_date)
SELECT strftime(d, '%Y-%m') AS month, plan_id, COUNT(DISTINCT history_id) AS views, COUNT(DISTINCT profile_id) AS viewers,
       CAST(SUM(t.duration * p) AS DOUBLE) / 100 AS watch_minutes
FROM planned LEFT JOIN runtime t ON t.content_id = planned.content_id GROUP BY 1, 2
"""

TITLE_REVENUE_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', CAST(MIN(start_date) AS TIMESTAMP)),
                                     date_trunc('month', TIMESTAMP '{as_of}') - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS m
  FROM subscriptions),
paid AS (
  SELECT user_id, m, SUM(price) AS amount
  FROM (SELECT DISTINCT subscription_id, user_id, plan_id, start_date, end_date FROM subscriptions) s
  JOIN (SELECT DISTINCT plan_id, price FROM subscription_plans) p ON p.plan_id = s.plan_id
  JOIN months ON s.start_date <= last_day(m) AND last_day(m) < s.end_date GROUP BY user_id, m HAVING SUM(price) <> 0),
seen AS (
  SELECT DISTINCT history_id, content_id, user_id, CAST(date_trunc('month', last_watched) AS DATE) AS m
  FROM watch_history w JOIN (SELECT DISTINCT profile_id, user_id FROM profiles) a ON a.profile_id = w.profile_id
  WHERE last_watched IS NOT NULL),
parts AS (
  SELECT p.user_id, p.m, s.content_id, CAST(p.amount AS DOUBLE) / COUNT(*) OVER (PARTITION BY p.user_id, p.m) AS part
  FROM paid p LEFT JOIN seen s ON s.user_id = p.user_id AND s.m = p.m)
SELECT strftime(m, '%Y-%m') AS month, content_id, COUNT(DISTINCT user_id) AS accounts, SUM(part) AS revenue FROM parts GROUP BY 1, 2
"""
