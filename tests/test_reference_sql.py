"""Each job against its reference SQL in DuckDB, on the small tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

import pytest

from reelmetrics import jobs
from reelmetrics.operators import accounts, content, earnings, engagement, habits, maintenance, quality, similar, subscriptions, trending
from tests.conftest import duck_for, normalise

AS_OF = "2027-01-01"

CASES = {
    "dau": engagement.DAILY_ACTIVE_VIEWERS_SQL,
    "dau_text": engagement.DAILY_ACTIVE_VIEWERS_TEXT_SQL,
    "wau_iso": engagement.WEEKLY_ACTIVE_VIEWERS_ISO_SQL,
    "wau_year_week": engagement.WEEKLY_ACTIVE_VIEWERS_YEAR_WEEK_SQL,
    "mau": engagement.MONTHLY_ACTIVE_VIEWERS_SQL,
    "engagement_stickiness": engagement.ENGAGEMENT_STICKINESS_SQL,
    "content_runtime": content.CONTENT_RUNTIME_SQL,
    "content_watch_counts": content.CONTENT_WATCH_COUNTS_SQL,
    "top_content": content.TOP_CONTENT_SQL.format(k=10),
    "top_content_by_type": content.TOP_CONTENT_BY_TYPE_SQL.format(k=10),
    "genre_watch_counts": content.GENRE_WATCH_COUNTS_SQL,
    "top_genres": content.TOP_GENRES_SQL.format(k=5),
    "trending_top": content.trending_sql(AS_OF, days=7, k=10, inclusive=True),
    "trending_counts": content.trending_sql(AS_OF, days=7, k=None, inclusive=False),
    "trending_30d": content.trending_sql(AS_OF, days=30, k=10, inclusive=True),
    "top_rated": content.TOP_RATED_SQL.format(k=10, min_ratings=5),
    "title_scorecard": content.TITLE_SCORECARD_SQL.format(min_ratings=5),
    "genre_preferences": content.GENRE_PREFERENCES_SQL,
    "continue_watching": content.CONTINUE_WATCHING_SQL,
    "watch_time": content.WATCH_TIME_SQL,
    "watch_time_completed": content.WATCH_TIME_COMPLETED_SQL,
    "watch_time_by_genre": content.WATCH_TIME_BY_GENRE_SQL,
    "churn_rate": subscriptions.CHURN_RATE_SQL.format(as_of=AS_OF, days=30),
    "churn_ratio_open": subscriptions.CHURN_RATIO_OPEN_SQL.format(as_of=AS_OF, days=30),
    "subscription_status": subscriptions.SUBSCRIPTION_STATUS_SQL.format(as_of=AS_OF),
    "mrr": subscriptions.MONTHLY_RECURRING_REVENUE_SQL.format(as_of=AS_OF),
    "subscriber_growth": subscriptions.SUBSCRIBER_GROWTH_SQL,
    "mrr_movement": subscriptions.MRR_MOVEMENT_SQL.format(as_of=AS_OF),
    "subscriber_retention": subscriptions.SUBSCRIBER_RETENTION_SQL.format(as_of=AS_OF),
    "subscriber_survival": subscriptions.SUBSCRIBER_SURVIVAL_SQL.format(as_of=AS_OF),
    "rolling_active_viewers": habits.ROLLING_ACTIVE_VIEWERS_SQL,
    "viewing_sittings": habits.VIEWING_SITTINGS_SQL.format(gap_minutes=180),
    "viewing_by_plan": earnings.VIEWING_BY_PLAN_SQL,
    "title_revenue": earnings.TITLE_REVENUE_SQL.format(as_of=AS_OF),
    "duplicate_accounts": accounts.DUPLICATE_ACCOUNTS_SQL,
    "similar_titles": similar.SIMILAR_TITLES_SQL.format(k=10, min_common=2),
    "trending_decayed": trending.TRENDING_DECAYED_SQL.format(as_of=AS_OF, half_life_days=7, k=10),
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_domain": quality.CHECK_DOMAIN_SQL,
    "check_length": quality.CHECK_LENGTH_SQL,
    "check_foreign_keys": quality.CHECK_FOREIGN_KEYS_SQL,
    "integrity_report": quality.INTEGRITY_REPORT_SQL,
    "quarantine_invalid_rows": quality.QUARANTINE_INVALID_ROWS_SQL,
    "dedupe_watch_history": maintenance.DEDUPE_WATCH_HISTORY_SQL,
    "write_watch_history_by_day": maintenance.WATCH_HISTORY_BY_DAY_SQL,
}

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, source).collect()
    expected = duck_for(source).execute(CASES[name]).fetchall()
    assert normalise(got) == normalise(expected)


@pytest.mark.parametrize("name", ["dau", "wau_iso", "mau", "watch_time_completed", "top_content", "top_genres",
                                  "trending_top", "top_rated"])
def test_row_order_matches_reference_sql(spark, data_root, name):
    source = f"{data_root}/odd"
    got = [tuple(r) for r in getattr(jobs, name)(spark, source).collect()]
    expected = [tuple(r) for r in duck_for(source).execute(CASES[name]).fetchall()]
    assert [r[0] for r in got] == [r[0] for r in expected]
