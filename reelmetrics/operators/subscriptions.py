"""Subscription metrics: churn, recomputed status, recurring revenue and its changes, growth and retention.

Churn is account-level: an account is counted once however many terms it has.  Each
ratio is computed in one pass: terms are reduced to one row per account (a shuffle on
user_id with map-side combining), then a single global aggregate counts accounts, so no
cross join of two separate counts is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.periods import as_date, ended_on_or_after, ended_within


def _account_ratio(subscriptions: DataFrame, churned, scale: float) -> DataFrame:
    per_account = subscriptions.groupBy("user_id").agg(
        F.max(F.when(churned, 1).otherwise(0)).alias("churned")
    )
    totals = per_account.agg(
        F.count("*").alias("n"), F.sum("churned").alias("c")
    )
    ratio = F.try_divide(F.col("c").cast("double") * F.lit(scale), F.col("n").cast("double"))
    return totals.select(ratio.alias("churn_rate"))


def churn_rate(subscriptions: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Percent of ever-subscribed accounts with a term that ended in the ``days`` before ``as_of``.

    One row; NULL when there are no subscriptions.  Renewals, status and plan are ignored.
    """
    return _account_ratio(subscriptions, ended_within("end_date", as_of, days), 100.0)


def churn_ratio_open(subscriptions: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Fraction of accounts with a term ending ``days`` before ``as_of`` or at any later date.

    The open upper bound counts current subscribers as churned; this is the ratio the
    nightly job reports.
    """
    return _account_ratio(subscriptions, ended_on_or_after("end_date", as_of, days), 1.0)


def subscription_status(subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every term with status recomputed: 'active' if it ends after ``as_of``, else 'expired'."""
    d = as_date(as_of)
    status = F.when(F.col("end_date") > F.lit(d), "active").otherwise("expired")
    return subscriptions.select(
        "subscription_id", "user_id", "plan_id", "start_date", "end_date", status.alias("status")
    )


def _month_spine(first: F.Column, last: F.Column, bounds: DataFrame) -> DataFrame:
    """One row per month start from ``first`` to ``last`` (both month starts); none if ``last`` is earlier."""
    return bounds.where(first <= last).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )


def last_full_month(as_of: dt.date | str) -> dt.date:
    """First day of the last month that ended before ``as_of``."""
    return (as_date(as_of).replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def _at_month_ends(terms: DataFrame, last: dt.date) -> DataFrame:
    """Each term once for every month, up to that of ``last``, on whose last day it runs.

    A term runs on day E when start_date <= E < end_date.  Terms are expanded one by one, so the
    work is spread over them rather than gathered per month.
    """
    first = F.trunc("start_date", "month")
    final = F.least(F.trunc("end_date", "month"), F.lit(last.replace(day=1)))
    months = terms.where((F.col("start_date") < F.col("end_date")) & (first <= final)).select(
        "*", F.explode(F.sequence(first, final, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    month_end = F.last_day("month_start")
    return months.where((F.col("start_date") <= month_end) & (month_end < F.col("end_date")))


def priced_at_month_ends(subscriptions: DataFrame, plans: DataFrame, last: dt.date) -> DataFrame:
    """Terms at month ends with the price of their plan; unknown plans are left out."""
    terms = subscriptions.select("subscription_id", "user_id", "plan_id", "start_date", "end_date").dropDuplicates(
        ["subscription_id"])
    return _at_month_ends(terms, last).join(plans.select("plan_id", "price").dropDuplicates(["plan_id"]), "plan_id")


def monthly_recurring_revenue(
    subscriptions: DataFrame, plans: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Plan prices of terms running at each month's last day, from the first start to ``as_of``.

    Each subscription_id counts once and prices are taken as monthly.  Terms on unknown plans
    are left out.
    """
    d = as_date(as_of)
    priced = priced_at_month_ends(subscriptions, plans, d)
    per_month = priced.groupBy("month_start").agg(
        F.count("*").alias("active_terms"), F.sum("price").cast("decimal(20,2)").alias("mrr")
    )
    bounds = subscriptions.agg(F.trunc(F.min("start_date"), "month").alias("first"))
    spine = _month_spine(F.col("first"), F.trunc(F.lit(d), "month"), bounds.where(F.col("first").isNotNull()))
    return (
        spine.join(per_month, "month_start", "left")
        .select(
            F.date_format("month_start", "yyyy-MM").alias("month"),
            F.coalesce("active_terms", F.lit(0)).cast("long").alias("active_terms"),
            F.coalesce("mrr", F.lit(0).cast("decimal(20,2)")).alias("mrr"),
        )
    )


def subscriber_growth(subscriptions: DataFrame) -> DataFrame:
    """New subscribing accounts per month of first start, and growth against the month before.

    growth_rate is NULL for the first month and after a month with no new accounts.  The
    previous month is found with an equi-join on the month spine, not an unpartitioned
    window.
    """
    firsts = subscriptions.groupBy("user_id").agg(F.trunc(F.min("start_date"), "month").alias("month_start"))
    per_month = firsts.groupBy("month_start").agg(F.count("*").alias("new_subscribers"))
    bounds = firsts.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    spine = _month_spine(F.col("first"), F.col("last"), bounds.where(F.col("first").isNotNull()))
    filled = spine.join(per_month, "month_start", "left").select(
        "month_start", F.coalesce("new_subscribers", F.lit(0)).cast("long").alias("new_subscribers")
    )
    prev = filled.select(
        F.add_months("month_start", 1).alias("month_start"), F.col("new_subscribers").alias("prev")
    )
    growth = F.when(F.col("prev") > 0, (F.col("new_subscribers") - F.col("prev")).cast("double") / F.col("prev"))
    return filled.join(prev, "month_start", "left").select(
        F.date_format("month_start", "yyyy-MM").alias("month"), "new_subscribers", growth.alias("growth_rate")
    )


def mrr_movement(subscriptions: DataFrame, plans: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Each month's change in recurring revenue, by what the accounts did.

    An account's amount at a month end is compared with the one a month earlier: the change is
    new (its first amount), returning, lost, upgraded or downgraded revenue.  One row per month
    from the first start to the last month that ended before ``as_of``.
    """
    last = last_full_month(as_of)
    amounts = (
        priced_at_month_ends(subscriptions, plans, last)
        .groupBy("user_id", "month_start").agg(F.sum("price").alias("now")).where(F.col("now") != 0)
    )
    nothing = F.lit(0).cast("decimal(20,2)")
    # Every amount counts in its own month and, as the earlier one, in the month after.
    after = amounts.select("user_id", F.add_months("month_start", 1).alias("month_start"), nothing.alias("now"), F.col("now").alias("before"))
    steps = (
        amounts.withColumn("before", nothing).unionByName(after)
        .groupBy("user_id", "month_start").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumn("first_month", F.min("month_start").over(Window.partitionBy("user_id")))
    )
    kind = (
        F.when(F.col("month_start") == F.col("first_month"), "new").when(F.col("before") == 0, "returning")
        .when(F.col("now") == 0, "lost").when(F.col("now") > F.col("before"), "upgraded").otherwise("downgraded")
    )
    kinds = ("new", "returning", "upgraded", "downgraded", "lost")
    changes = steps.withColumn("kind", kind).groupBy("month_start").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("now") - F.col("before"))).alias(f"{k}_mrr") for k in kinds],
        F.sum("now").alias("mrr"),
    )
    bounds = subscriptions.agg(F.trunc(F.min("start_date"), "month").alias("first"))
    return _month_spine(F.col("first"), F.lit(last), bounds).join(changes, "month_start", "left").select(
        F.date_format("month_start", "yyyy-MM").alias("month"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c) for c in (*[f"{k}_mrr" for k in kinds], "mrr")],
    )


def subscriber_retention(subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The share of each month's new accounts still subscribed at the end of that and every later month.

    An account belongs to the month of its earliest start.  One that lapsed and came back counts
    again, so the rate can rise.  Months go up to the last one that ended before ``as_of``.
    """
    last = last_full_month(as_of)
    firsts = subscriptions.groupBy("user_id").agg(F.trunc(F.min("start_date"), "month").alias("cohort"))
    sizes = firsts.where(F.col("cohort") <= F.lit(last)).groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    months = sizes.select(
        "cohort", "cohort_size",
        F.explode(F.sequence("cohort", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    running = _at_month_ends(subscriptions.select("user_id", "start_date", "end_date"), last)
    # Ids and dates compress so well that millions of accounts look small enough to send to every executor.
    subscribers = (
        running.select("user_id", "month_start").distinct().join(firsts.hint("merge"), "user_id")
        .groupBy("cohort", "month_start").agg(F.count("*").alias("subscribers"))
    )
    n = F.coalesce("subscribers", F.lit(0)).cast("long")
    return months.join(subscribers, ["cohort", "month_start"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), F.date_format("month_start", "yyyy-MM").alias("month"),
        "cohort_size", n.alias("subscribers"), (n / F.col("cohort_size")).alias("retention_rate"),
    )


def subscriber_survival(subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The share of accounts still subscribed after any number of days, by the Kaplan-Meier estimate.

    An account's first unbroken subscription counts: from its earliest start to the first day that no
    term covers.  One that still runs on ``as_of`` hasn't lapsed; it counts among those at risk up to
    its present age.  Returns ``days``, ``at_risk``, ``lapsed`` and ``survival`` for every age at which
    an account lapsed.  Terms that start after ``as_of`` or don't end after their start are ignored.
    """
    d = F.lit(as_date(as_of))
    terms = subscriptions.select("user_id", "start_date", "end_date").where(
        (F.col("start_date") < F.col("end_date")) & (F.col("start_date") <= d))
    order = Window.partitionBy("user_id").orderBy("start_date", "end_date")
    before = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = (
        terms.withColumn("new", F.coalesce(F.col("start_date") > before, F.lit(False)).cast("int"))
        .withColumn("breaks", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).where("breaks = 0")
        .groupBy("user_id").agg(F.min("start_date").alias("start"), F.max("end_date").alias("end"))
    )
    ages = first.select(F.date_diff(F.least("end", d), "start").alias("days"), (F.col("end") <= d).cast("int").alias("lapsed"))
    # One row an age is left, however many accounts there are.
    per_age = ages.groupBy("days").agg(F.count("*").alias("accounts"), F.sum("lapsed").alias("lapsed"))
    older = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    younger = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_age.withColumn("at_risk", F.sum("accounts").over(older)).where("lapsed > 0")
        .select("days", "at_risk", "lapsed", F.product(1 - F.col("lapsed") / F.col("at_risk")).over(younger).alias("survival"))
    )


# Reference SQL (DuckDB) over the tables registered as views under their own names.

CHURN_RATE_SQL = """
WITH a AS (SELECT user_id,
                  MAX(CASE WHEN end_date >= DATE '{as_of}' - INTERVAL {days} DAY
                            AND end_date < DATE '{as_of}' THEN 1 ELSE 0 END) AS churned
           FROM subscriptions GROUP BY user_id)
SELECT CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE CAST(SUM(churned) AS DOUBLE) * 100.0 / CAST(COUNT(*) AS DOUBLE) END AS churn_rate
FROM a
"""

CHURN_RATIO_OPEN_SQL = """
WITH a AS (SELECT user_id,
                  MAX(CASE WHEN end_date >= DATE '{as_of}' - INTERVAL {days} DAY THEN 1 ELSE 0 END) AS churned
           FROM subscriptions GROUP BY user_id)
SELECT CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE CAST(SUM(churned) AS DOUBLE) * 1.0 / CAST(COUNT(*) AS DOUBLE) END AS churn_rate
FROM a
"""

SUBSCRIPTION_STATUS_SQL = """
SELECT subscription_id, user_id, plan_id, start_date, end_date,
       CASE WHEN end_date > DATE '{as_of}' THEN 'active' ELSE 'expired' END AS status
FROM subscriptions
"""

MONTHLY_RECURRING_REVENUE_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS month_start,
         CAST(date_trunc('month', CAST(m AS DATE)) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', MIN(start_date)) AS TIMESTAMP),
                                      CAST(date_trunc('month', DATE '{as_of}') AS TIMESTAMP),
                                      INTERVAL 1 MONTH)) AS m
        FROM subscriptions HAVING MIN(start_date) IS NOT NULL)),
terms AS (SELECT DISTINCT subscription_id, plan_id, start_date, end_date FROM subscriptions),
plans AS (SELECT DISTINCT plan_id, price FROM subscription_plans),
running AS (SELECT m.month_start, p.price FROM months m
            JOIN terms t ON t.start_date <= m.month_end AND m.month_end < t.end_date
            JOIN plans p ON t.plan_id = p.plan_id)
SELECT strftime(m.month_start, '%Y-%m') AS month,
       CAST(COUNT(r.price) AS BIGINT) AS active_terms,
       CAST(COALESCE(SUM(r.price), 0) AS DECIMAL(20, 2)) AS mrr
FROM months m LEFT JOIN running r ON m.month_start = r.month_start
GROUP BY m.month_start
"""

SUBSCRIBER_GROWTH_SQL = """
WITH firsts AS (SELECT user_id, date_trunc('month', MIN(start_date)) AS m FROM subscriptions GROUP BY user_id),
counts AS (SELECT m, COUNT(*) AS n FROM firsts GROUP BY m),
spine AS (SELECT unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS m FROM firsts
          HAVING MIN(m) IS NOT NULL),
filled AS (SELECT s.m, COALESCE(c.n, 0) AS n FROM spine s LEFT JOIN counts c ON s.m = c.m)
SELECT strftime(f.m, '%Y-%m') AS month, CAST(f.n AS BIGINT) AS new_subscribers,
       CASE WHEN p.n > 0 THEN CAST(f.n - p.n AS DOUBLE) / p.n END AS growth_rate
FROM filled f LEFT JOIN filled p ON p.m + INTERVAL 1 MONTH = f.m
"""

MRR_MOVEMENT_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', CAST(MIN(start_date) AS TIMESTAMP)),
                                     date_trunc('month', TIMESTAMP '{as_of}') - INTERVAL 1 MONTH,
                                     INTERVAL 1 MONTH)) AS DATE) AS m FROM subscriptions),
terms AS (SELECT DISTINCT subscription_id, user_id, plan_id, start_date, end_date FROM subscriptions),
plans AS (SELECT DISTINCT plan_id, price FROM subscription_plans),
accounts AS (SELECT DISTINCT user_id FROM terms),
amounts AS (
  SELECT a.user_id, m.m, COALESCE((SELECT SUM(p.price) FROM terms t JOIN plans p ON t.plan_id = p.plan_id
    WHERE t.user_id IS NOT DISTINCT FROM a.user_id AND t.start_date <= last_day(m.m) AND last_day(m.m) < t.end_date), 0) AS a
  FROM accounts a CROSS JOIN months m),
steps AS (
  SELECT m, a, COALESCE(LAG(a) OVER w, 0) AS b,
         COALESCE(SUM(a) OVER (PARTITION BY user_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM amounts WINDOW w AS (PARTITION BY user_id ORDER BY m)),
kinds AS (
  SELECT m, a, a - b AS change, CASE WHEN earlier = 0 THEN 'new' WHEN b = 0 THEN 'returning' WHEN a = 0 THEN 'lost'
                                     WHEN a > b THEN 'upgraded' ELSE 'downgraded' END AS kind FROM steps)
SELECT strftime(m, '%Y-%m') AS month,
       COALESCE(SUM(change) FILTER (WHERE kind = 'new'), 0) AS new_mrr,
       COALESCE(SUM(change) FILTER (WHERE kind = 'returning'), 0) AS returning_mrr,
       COALESCE(SUM(change) FILTER (WHERE kind = 'upgraded'), 0) AS upgraded_mrr,
       COALESCE(SUM(change) FILTER (WHERE kind = 'downgraded'), 0) AS downgraded_mrr,
       COALESCE(SUM(change) FILTER (WHERE kind = 'lost'), 0) AS lost_mrr, SUM(a) AS mrr
FROM kinds GROUP BY m
"""

SUBSCRIBER_RETENTION_SQL = """
WITH firsts AS (SELECT user_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort FROM subscriptions GROUP BY user_id),
cohorts AS (SELECT cohort, COUNT(*) AS n FROM firsts WHERE cohort IS NOT NULL GROUP BY cohort),
months AS (
  SELECT CAST(unnest(generate_series(CAST(MIN(cohort) AS TIMESTAMP), date_trunc('month', TIMESTAMP '{as_of}') - INTERVAL 1 MONTH,
                                     INTERVAL 1 MONTH)) AS DATE) AS m FROM cohorts),
running AS (
  SELECT f.cohort, m.m, COUNT(DISTINCT f.user_id) AS k FROM firsts f JOIN subscriptions s ON s.user_id = f.user_id
  JOIN months m ON s.start_date <= last_day(m.m) AND last_day(m.m) < s.end_date GROUP BY f.cohort, m.m)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, strftime(m.m, '%Y-%m') AS month, c.n AS cohort_size,
       COALESCE(r.k, 0) AS subscribers, COALESCE(r.k, 0) / CAST(c.n AS DOUBLE) AS retention_rate
FROM cohorts c JOIN months m ON m.m >= c.cohort LEFT JOIN running r ON r.cohort = c.cohort AND r.m = m.m
"""

SUBSCRIBER_SURVIVAL_SQL = """
WITH terms AS (SELECT DISTINCT user_id, start_date, end_date FROM subscriptions WHERE start_date < end_date AND start_date <= DATE '{as_of}'),
firsts AS (SELECT user_id, MIN(start_date) AS first FROM terms GROUP BY user_id),
lapses AS (
  SELECT f.user_id, f.first, MIN(t.end_date) AS lapse FROM firsts f JOIN terms t ON t.user_id = f.user_id
  WHERE NOT EXISTS (SELECT 1 FROM terms o WHERE o.user_id = t.user_id AND o.start_date <= t.end_date AND t.end_date < o.end_date)
  GROUP BY f.user_id, f.first),
ages AS (SELECT LEAST(lapse, DATE '{as_of}') - first AS days, lapse <= DATE '{as_of}' AS lapsed FROM lapses),
lapsed AS (SELECT days, COUNT(*) AS n FROM ages WHERE lapsed GROUP BY days),
risk AS (SELECT l.days, l.n, (SELECT COUNT(*) FROM ages a WHERE a.days >= l.days) AS at_risk FROM lapsed l)
SELECT days, at_risk, n AS lapsed, PRODUCT(1 - n / at_risk) OVER (ORDER BY days) AS survival FROM risk
"""
