"""Hand-built edge cases where the two metric forms differ, and period-label examples."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from reelmetrics.functions.periods import iso_week_label, year_week_label
from reelmetrics.operators import content, engagement, subscriptions
from reelmetrics.schema import TABLE_SCHEMAS

AS_OF = dt.date(2025, 1, 8)
T = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    wh = spark.createDataFrame([
        (1, 10, 1, T(2024, 1, 1, 10), 100),
        (2, 11, 1, T(2024, 12, 30, 10), 50),
        (3, 10, 2, T(2025, 1, 1, 0), 25),
        (4, 10, 3, T(2025, 1, 7, 9), 99),
        (5, 20, 1, T(2025, 1, 7, 21), 0),
        (6, 50, 4, T(2025, 1, 9, 8), 100),
        (7, 20, 2, None, None),
        (8, 10, 1, T(2025, 1, 7, 23), 100),
        (8, 10, 1, T(2025, 1, 7, 23), 100),  # a repeated delivery of record 8
    ], TABLE_SCHEMAS["watch_history"])
    titles = spark.createDataFrame([
        (1, "Alpha", "movie", 2000, "English", 100, None),
        (2, "Beta", "tv_show", 2001, "English", None, 1),
        (3, "Alpha", "movie", 2002, "English", 60, None),
        (4, "Gamma", "tv_show", 2003, "English", None, 1),
        (4, "Gamma", "tv_show", 2003, "English", None, 1),
    ], TABLE_SCHEMAS["movies_shows"])
    episodes = spark.createDataFrame([
        (21, 2, 1, 1, "Pilot", 40), (22, 2, 1, 2, "Second", 40),
    ], TABLE_SCHEMAS["episodes"])
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 3), (3, 3)], TABLE_SCHEMAS["content_genres"])
    genres = spark.createDataFrame([(1, "Action"), (2, "Comedy"), (3, "Drama")], TABLE_SCHEMAS["genres"])
    subs = spark.createDataFrame([
        (1, 1, 1, dt.date(2024, 11, 9), dt.date(2024, 12, 9), "expired"),
        (2, 1, 1, dt.date(2024, 12, 20), dt.date(2025, 2, 18), "active"),
        (3, 2, 1, dt.date(2024, 11, 8), dt.date(2024, 12, 8), "expired"),
        (4, 3, 1, dt.date(2024, 12, 9), dt.date(2025, 1, 8), "active"),
        (5, 4, 1, dt.date(2025, 1, 2), dt.date(2025, 2, 1), None),
    ], TABLE_SCHEMAS["subscriptions"])
    return dict(wh=wh, titles=titles, episodes=episodes, links=links, genres=genres, subs=subs)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_actives_newest_first_with_null_first(tables):
    out = rows(engagement.daily_active_viewers(tables["wh"]))
    assert out == [
        (None, 1), (dt.date(2025, 1, 9), 1), (dt.date(2025, 1, 7), 2), (dt.date(2025, 1, 1), 1),
        (dt.date(2024, 12, 30), 1), (dt.date(2024, 1, 1), 1),
    ]


def test_week_labels(tables):
    assert rows(engagement.weekly_active_viewers_iso(tables["wh"])) == [
        (None, 1), ("2025-02", 3), ("2025-01", 2), ("2024-01", 1)
    ]
    assert sorted(rows(engagement.weekly_active_viewers_year_week(tables["wh"])), key=str) == sorted(
        [(None, 1), ("20252", 3), ("20251", 1), ("20241", 2)], key=str
    )


@pytest.mark.parametrize("day, iso, year_week", [
    (dt.datetime(2025, 12, 29), "2026-01", "20251"),
    (dt.datetime(2027, 1, 1), "2026-53", "202753"),
    (dt.datetime(1970, 1, 1), "1970-01", "19701"),
    (dt.datetime(2024, 12, 30), "2025-01", "20241"),
    (dt.datetime(2025, 3, 3), "2025-10", "202510"),
    (dt.datetime(2026, 12, 31), "2026-53", "202653"),
])
def test_period_label_examples(spark, day, iso, year_week):
    df = spark.createDataFrame([(day,)], "ts timestamp_ntz")
    got = df.select(iso_week_label("ts"), year_week_label("ts")).first()
    assert tuple(got) == (iso, year_week)


def test_labels_do_not_shift_with_session_zone(spark, tables):
    before = sorted(rows(engagement.daily_active_viewers_text(tables["wh"])), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(rows(engagement.daily_active_viewers_text(tables["wh"])), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_runtime_keeps_equal_episodes(tables):
    assert sorted(rows(content.content_runtime(tables["titles"], tables["episodes"]))) == [
        (1, 100), (2, 80), (3, 60), (4, None)
    ]


def test_watch_time_prorates_and_completion_truncates(tables):
    wt = dict(rows(content.watch_time(tables["wh"], tables["titles"], tables["episodes"])))
    assert wt == {10: pytest.approx(279.4), 11: 50.0, 20: 0.0, 50: None}
    done = rows(content.watch_time_completed(tables["wh"], tables["titles"], tables["episodes"]))
    assert done == [(50, None), (10, 200), (11, 0), (20, 0)]


def test_counts_and_top_k_ties(tables):
    assert sorted(rows(content.content_watch_counts(tables["wh"]))) == [(1, 4), (2, 2), (3, 1), (4, 1)]
    assert rows(content.top_content(tables["wh"], k=3)) == [(1, 4), (2, 2), (3, 1)]


def test_genre_counts(tables):
    named = dict(rows(content.genre_watch_counts(tables["wh"], tables["links"], tables["genres"])))
    assert named == {"Comedy": 6, "Action": 4, "Drama": 1}
    assert rows(content.top_genres(tables["wh"], tables["links"])) == [(2, 6), (1, 4), (3, 1)]


def test_churn_forms(spark, tables):
    assert subscriptions.churn_rate(tables["subs"], AS_OF).first()[0] == 25.0
    assert subscriptions.churn_ratio_open(tables["subs"], AS_OF).first()[0] == 0.75
    empty = tables["subs"].limit(0)
    assert subscriptions.churn_rate(empty, AS_OF).first()[0] is None
    assert subscriptions.churn_ratio_open(empty, AS_OF).first()[0] is None


def test_trending_cutoff_forms(tables):
    top = rows(content.trending_titles(tables["wh"], tables["titles"], AS_OF, days=7, k=10))
    assert top == [("Alpha", 3), ("Beta", 1), ("Gamma", 1)]
    stored = dict(rows(content.trending_titles(tables["wh"], tables["titles"], AS_OF, days=7, k=None, inclusive=False)))
    assert stored == {"Alpha": 3, "Gamma": 1}


def test_trending_filter_reaches_the_scan(spark, data_root):
    from reelmetrics.sources.parquet import read_table

    wh = read_table(spark, f"{data_root}/sf0.001", "watch_history")
    titles = read_table(spark, f"{data_root}/sf0.001", "movies_shows")
    plan = content.trending_titles(wh, titles, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(last_watched), GreaterThanOrEqual(last_watched" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_status_recomputed(tables):
    got = dict((r[0], r[5]) for r in rows(subscriptions.subscription_status(tables["subs"], AS_OF)))
    assert got == {1: "expired", 2: "active", 3: "expired", 4: "expired", 5: "active"}


def test_continue_watching_latest_record_decides(spark):
    wh = spark.createDataFrame([
        (1, 1, 5, T(2025, 1, 1), 40),
        (2, 1, 5, T(2025, 1, 2), 100),   # later and finished: the pair is dropped
        (3, 1, 6, T(2025, 1, 3), 30),
        (4, 1, 6, T(2025, 1, 3), 60),    # same time, higher id wins
        (5, 2, 6, None, 50),             # undated: ignored
        (6, 2, 7, T(2025, 1, 1), 0),
    ], TABLE_SCHEMAS["watch_history"])
    assert rows(content.continue_watching(wh)) == [(1, 6, 4, T(2025, 1, 3), 60)]


def test_revenue_before_the_first_term_is_no_rows(spark):
    terms = spark.createDataFrame([(1, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 3, 1), "active")], TABLE_SCHEMAS["subscriptions"])
    plans = spark.createDataFrame([(1, "Basic", Decimal("5.00"), 1)], TABLE_SCHEMAS["subscription_plans"])
    assert subscriptions.monthly_recurring_revenue(terms, plans, "2024-06-01").count() == 0
    found = subscriptions.monthly_recurring_revenue(terms, plans, "2025-03-31").collect()
    assert sorted((r["month"], r["active_terms"]) for r in found) == [("2025-01", 1), ("2025-02", 1), ("2025-03", 0)]


def test_retention_and_revenue_changes(spark):
    day = dt.date
    terms = spark.createDataFrame([
        (1, 1, 1, day(2025, 1, 5), day(2025, 2, 20), None),   # gone at the end of February,
        (2, 1, 2, day(2025, 3, 10), day(2025, 5, 30), None),  # back in March on the dearer plan
        (3, 2, 2, day(2025, 1, 9), day(2025, 3, 1), None),    # there until February,
        (4, 2, 1, day(2025, 3, 1), day(2025, 6, 1), None),    # then on the cheaper plan
        (4, 2, 1, day(2025, 3, 1), day(2025, 6, 1), None),
        (5, 3, 1, day(2025, 3, 2), day(2025, 3, 9), None),    # never there at a month's end
    ], TABLE_SCHEMAS["subscriptions"])
    plans = spark.createDataFrame([(1, "Basic", Decimal("5.00"), 1), (2, "More", Decimal("8.00"), 2)], TABLE_SCHEMAS["subscription_plans"])
    kept = subscriptions.subscriber_retention(terms, "2025-05-31")
    assert sorted(rows(kept)) == [
        ("2025-01", "2025-01", 2, 2, 1.0), ("2025-01", "2025-02", 2, 1, 0.5), ("2025-01", "2025-03", 2, 2, 1.0),
        ("2025-01", "2025-04", 2, 2, 1.0), ("2025-03", "2025-03", 1, 0, 0.0), ("2025-03", "2025-04", 1, 0, 0.0)]
    moved = subscriptions.mrr_movement(terms, plans, "2025-05-31")
    assert [tuple(map(float, r[1:])) for r in sorted(rows(moved))] == [
        (13, 0, 0, 0, 0, 13), (0, 0, 0, 0, -5, 8), (0, 8, 0, -3, 0, 13), (0, 0, 0, 0, 0, 13)]


def test_scorecard(spark):
    titles = spark.createDataFrame(
        [(c, f"t{c}", kind, None, None, None, None) for c, kind in ((1, "movie"), (2, "movie"), (3, "tv_show"), (4, "Movie"))],
        TABLE_SCHEMAS["movies_shows"])
    views = spark.createDataFrame(
        [(1, 1, 1, None, 100), (2, 1, 1, None, 5), (3, 2, 1, None, 99), (4, 2, 3, None, None)], TABLE_SCHEMAS["watch_history"])
    stars = {1: [3, 3], 2: [5, 4], 3: [1, 1], 4: [5, 5]}
    ratings = spark.createDataFrame(
        [(10 * c + i, i, c, s, None) for c, given in stars.items() for i, s in enumerate(given)], TABLE_SCHEMAS["ratings"])
    found = content.title_scorecard(titles, views, ratings, min_ratings=2)
    assert sorted((r[0], *r[3:]) for r in rows(found)) == [
        (1, 2, 1, 0.5, 2, 3.0, 2), (2, 0, 0, None, 2, 4.5, 1), (3, 1, 0, 0.0, 2, 1.0, 1), (4, 0, 0, None, 2, 5.0, None)]


def test_retention_sends_no_list_of_accounts_to_every_executor(spark):
    terms = spark.createDataFrame([(1, 1, dt.date(2025, 1, 5), dt.date(2025, 3, 5))], "subscription_id long, user_id long, start_date date, end_date date")
    plan = subscriptions.subscriber_retention(terms, "2025-05-31")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [user_id" in plan and "BroadcastHashJoin [user_id" not in plan
