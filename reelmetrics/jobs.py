"""Runnable jobs: each takes a SparkSession and a folder of source tables and returns a DataFrame.

These are the entry points a scheduler calls.  Each reads the declared tables it needs
from the folder (one Parquet file or folder per table), runs one operator or pipeline
and returns the result lazily unless the job's purpose is to write tables, in which case
it writes under the session's shared checkpoint folder and returns a summary read back.

Lookback metrics need a reference day: the session setting ``reelmetrics.asOf``, else the
environment variable ``REELMETRICS_AS_OF``, else today.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.periods import ntz_literal
from reelmetrics.operators import (
    accounts, approx, content, earnings, engagement, generate, habits, learn, maintenance, quality, recommend, sequences, shifts,
    similar, subscriptions, trending,
)
from reelmetrics.plans import etl, load, sql_report
from reelmetrics.schema import TABLE_NAMES
from reelmetrics.session import work_path
from reelmetrics.sources import parquet
from reelmetrics.sources.parquet import ParquetSource, read_table, read_tables
from reelmetrics.streaming import viewing

def as_of_day(spark: SparkSession) -> dt.date:
    """The reference day of lookback metrics for this session."""
    configured = spark.conf.get("reelmetrics.asOf", None) or os.environ.get("REELMETRICS_AS_OF")
    return dt.date.fromisoformat(configured) if configured else dt.date.today()


def _t(spark: SparkSession, source: str, name: str) -> DataFrame:
    return read_table(spark, source, name)


# --- engagement -----------------------------------------------------------------------

def dau(spark: SparkSession, source: str) -> DataFrame:
    return engagement.daily_active_viewers(_t(spark, source, "watch_history"))


def dau_text(spark: SparkSession, source: str) -> DataFrame:
    return engagement.daily_active_viewers_text(_t(spark, source, "watch_history"))


def wau_iso(spark: SparkSession, source: str) -> DataFrame:
    return engagement.weekly_active_viewers_iso(_t(spark, source, "watch_history"))


def wau_year_week(spark: SparkSession, source: str) -> DataFrame:
    return engagement.weekly_active_viewers_year_week(_t(spark, source, "watch_history"))


def mau(spark: SparkSession, source: str) -> DataFrame:
    return engagement.monthly_active_viewers(_t(spark, source, "watch_history"))


def engagement_stickiness(spark: SparkSession, source: str) -> DataFrame:
    return engagement.engagement_stickiness(_t(spark, source, "watch_history"))


def rolling_active_viewers(spark: SparkSession, source: str) -> DataFrame:
    return habits.rolling_active_viewers(_t(spark, source, "watch_history"))


def viewing_sittings(spark: SparkSession, source: str) -> DataFrame:
    return habits.viewing_sittings(_t(spark, source, "watch_history"))


# --- content --------------------------------------------------------------------------

def content_runtime(spark: SparkSession, source: str) -> DataFrame:
    return content.content_runtime(_t(spark, source, "movies_shows"), _t(spark, source, "episodes"))


def content_watch_counts(spark: SparkSession, source: str) -> DataFrame:
    return content.content_watch_counts(_t(spark, source, "watch_history"))


def top_content(spark: SparkSession, source: str) -> DataFrame:
    return content.top_content(_t(spark, source, "watch_history"), k=10)


def top_content_by_type(spark: SparkSession, source: str) -> DataFrame:
    return content.top_content_by_type(_t(spark, source, "watch_history"), _t(spark, source, "movies_shows"), k=10)


def genre_watch_counts(spark: SparkSession, source: str) -> DataFrame:
    return content.genre_watch_counts(
        _t(spark, source, "watch_history"), _t(spark, source, "content_genres"), _t(spark, source, "genres")
    )


def top_genres(spark: SparkSession, source: str) -> DataFrame:
    return content.top_genres(_t(spark, source, "watch_history"), _t(spark, source, "content_genres"), k=5)


def trending_top(spark: SparkSession, source: str) -> DataFrame:
    return content.trending_titles(
        _t(spark, source, "watch_history"), _t(spark, source, "movies_shows"), as_of_day(spark), days=7, k=10
    )


def trending_counts(spark: SparkSession, source: str) -> DataFrame:
    return content.trending_titles(
        _t(spark, source, "watch_history"), _t(spark, source, "movies_shows"), as_of_day(spark),
        days=7, k=None, inclusive=False,
    )


def trending_30d(spark: SparkSession, source: str) -> DataFrame:
    return content.trending_titles(
        _t(spark, source, "watch_history"), _t(spark, source, "movies_shows"), as_of_day(spark), days=30, k=10
    )


def top_rated(spark: SparkSession, source: str) -> DataFrame:
    return content.top_rated(_t(spark, source, "ratings"), k=10, min_ratings=5)


def title_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return content.title_scorecard(
        _t(spark, source, "movies_shows"), _t(spark, source, "watch_history"), _t(spark, source, "ratings")
    )


def genre_preferences(spark: SparkSession, source: str) -> DataFrame:
    return content.genre_preferences(_t(spark, source, "watch_history"), _t(spark, source, "content_genres"))


def continue_watching(spark: SparkSession, source: str) -> DataFrame:
    return content.continue_watching(_t(spark, source, "watch_history"))


def watch_time(spark: SparkSession, source: str) -> DataFrame:
    return content.watch_time(
        _t(spark, source, "watch_history"), _t(spark, source, "movies_shows"), _t(spark, source, "episodes")
    )


def watch_time_completed(spark: SparkSession, source: str) -> DataFrame:
    return content.watch_time_completed(
        _t(spark, source, "watch_history"), _t(spark, source, "movies_shows"), _t(spark, source, "episodes")
    )


def watch_time_by_genre(spark: SparkSession, source: str) -> DataFrame:
    return content.watch_time_by_genre(
        _t(spark, source, "watch_history"), _t(spark, source, "movies_shows"), _t(spark, source, "episodes"),
        _t(spark, source, "content_genres"), _t(spark, source, "genres"),
    )


def similar_titles(spark: SparkSession, source: str) -> DataFrame:
    return similar.similar_titles(_t(spark, source, "ratings"))


def trending_decayed(spark: SparkSession, source: str) -> DataFrame:
    """Titles by views that halve in weight every week, up to the reference day."""
    as_of = as_of_day(spark)
    landmark = as_of.replace(month=1, day=1)
    past = _t(spark, source, "watch_history").where(F.col("last_watched") < ntz_literal(as_of))
    return trending.trending_decayed(trending.decayed_counts(past, landmark), landmark, as_of)


def watch_next(spark: SparkSession, source: str) -> DataFrame:
    return sequences.watch_next(_t(spark, source, "watch_history"))


def audience_shifts(spark: SparkSession, source: str) -> DataFrame:
    """Shifts in the two years before the reference day."""
    last = as_of_day(spark) - dt.timedelta(days=1)
    first = last - dt.timedelta(days=2 * 365 - 1)
    return shifts.audience_shifts(_t(spark, source, "watch_history"), first, last)


# --- subscriptions --------------------------------------------------------------------

def churn_rate(spark: SparkSession, source: str) -> DataFrame:
    return subscriptions.churn_rate(_t(spark, source, "subscriptions"), as_of_day(spark), days=30)


def churn_ratio_open(spark: SparkSession, source: str) -> DataFrame:
    return subscriptions.churn_ratio_open(_t(spark, source, "subscriptions"), as_of_day(spark), days=30)


def subscription_status(spark: SparkSession, source: str) -> DataFrame:
    return subscriptions.subscription_status(_t(spark, source, "subscriptions"), as_of_day(spark))


def mrr(spark: SparkSession, source: str) -> DataFrame:
    return subscriptions.monthly_recurring_revenue(
        _t(spark, source, "subscriptions"), _t(spark, source, "subscription_plans"), as_of_day(spark)
    )


def subscriber_growth(spark: SparkSession, source: str) -> DataFrame:
    return subscriptions.subscriber_growth(_t(spark, source, "subscriptions"))


def mrr_movement(spark: SparkSession, source: str) -> DataFrame:
    return subscriptions.mrr_movement(
        _t(spark, source, "subscriptions"), _t(spark, source, "subscription_plans"), as_of_day(spark)
    )


def subscriber_retention(spark: SparkSession, source: str) -> DataFrame:
    return subscriptions.subscriber_retention(_t(spark, source, "subscriptions"), as_of_day(spark))


def subscriber_survival(spark: SparkSession, source: str) -> DataFrame:
    return subscriptions.subscriber_survival(_t(spark, source, "subscriptions"), as_of_day(spark))


def viewing_by_plan(spark: SparkSession, source: str) -> DataFrame:
    names = ("watch_history", "profiles", "subscriptions", "movies_shows", "episodes")
    return earnings.viewing_by_plan(*(_t(spark, source, name) for name in names))


def title_revenue(spark: SparkSession, source: str) -> DataFrame:
    names = ("subscriptions", "subscription_plans", "profiles", "watch_history")
    return earnings.title_revenue(*(_t(spark, source, name) for name in names), as_of_day(spark))


def duplicate_accounts(spark: SparkSession, source: str) -> DataFrame:
    return accounts.duplicate_accounts(_t(spark, source, "users"))


# --- integrity ------------------------------------------------------------------------

def _all(spark: SparkSession, source: str):
    return read_tables(spark, source, TABLE_NAMES)


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_not_null(_all(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_unique(_all(spark, source))


def check_domain(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_domain(_all(spark, source))


def check_length(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_length(_all(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_foreign_keys(_all(spark, source))


def integrity_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.integrity_report(_all(spark, source))


# --- maintenance and pipelines --------------------------------------------------------

def dedupe_watch_history(spark: SparkSession, source: str) -> DataFrame:
    return maintenance.dedupe_watch_history(_t(spark, source, "watch_history"))


def conform_schema(spark: SparkSession, source: str) -> DataFrame:
    raw = spark.read.parquet(ParquetSource(source).path("watch_history"))
    return parquet.conform_schema(raw, "watch_history")


def quarantine_invalid_rows(spark: SparkSession, source: str) -> DataFrame:
    """Write every viewing record once, split into clean records and those rejected for each reason."""
    records = _t(spark, source, "watch_history")
    tagged = quality.quarantine_invalid_rows(records, _t(spark, source, "profiles"), _t(spark, source, "movies_shows"))
    out = work_path(spark, "quarantine")
    tagged.write.partitionBy("reason").parquet(out)
    return spark.read.schema(tagged.schema).parquet(out)


def load_clean_tables(spark: SparkSession, source: str) -> DataFrame:
    return load.load_clean_tables(spark, source, work_path(spark, "clean-tables"))


def write_watch_history_by_day(spark: SparkSession, source: str) -> DataFrame:
    path = work_path(spark, "watch_history_by_day")
    maintenance.write_watch_history_by_day(_t(spark, source, "watch_history"), path)
    return maintenance.partition_row_counts(spark, path)


def extract_tables(spark: SparkSession, source: str) -> DataFrame:
    return etl.table_row_counts(etl.extract_tables(spark, source))


def nightly_etl(spark: SparkSession, source: str) -> DataFrame:
    counts, _ = etl.nightly_etl(spark, source, work_path(spark, "nightly_etl"), as_of_day(spark))
    return counts


def conform_raw_tables(spark: SparkSession, source: str) -> DataFrame:
    return etl.conform_raw_tables(spark, source, work_path(spark, "typed_tables"))


def sql_analytics_report(spark: SparkSession, source: str) -> DataFrame:
    tables = read_tables(spark, source, ("watch_history", "movies_shows", "episodes", "content_genres", "subscriptions"))
    _, counts = sql_report.sql_analytics_report(spark, tables, as_of_day(spark))
    return counts


def sql_over_tables(spark: SparkSession, source: str) -> DataFrame:
    since = as_of_day(spark) - dt.timedelta(days=90)
    return sql_report.sql_over_tables(
        spark, _all(spark, source), sql_report.PLAN_ENGAGEMENT_SQL, {"since": since}
    )


# --- approximate ----------------------------------------------------------------------

def active_viewers_approx(spark: SparkSession, source: str) -> DataFrame:
    return approx.active_viewers_approx(_t(spark, source, "watch_history"))


def top_content_approx(spark: SparkSession, source: str) -> DataFrame:
    return approx.top_content_approx(_t(spark, source, "watch_history"))


def watch_time_percentiles_approx(spark: SparkSession, source: str) -> DataFrame:
    return approx.watch_time_percentiles_approx(watch_time(spark, source))


# --- streaming ------------------------------------------------------------------------

def _stream_source(spark: SparkSession, source: str) -> DataFrame:
    # A pattern finds the table both as one file and as a folder of files; a plain path must be a folder.
    stored_as = spark.read.parquet(ParquetSource(source).path("watch_history")).schema
    return viewing.watch_history_stream(spark, ParquetSource(source).path("{watch_history}"), stored_as=stored_as)


def dau_stream(spark: SparkSession, source: str) -> DataFrame:
    out = work_path(spark, "dau_stream")
    q = viewing.start_dau_stream(_stream_source(spark, source), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return viewing.read_dau_table(spark, f"{out}/table")


def content_watch_counts_stream(spark: SparkSession, source: str) -> DataFrame:
    out = work_path(spark, "content_watch_counts_stream")
    q = viewing.start_content_watch_counts_stream(_stream_source(spark, source), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return viewing.read_content_watch_counts_table(spark, f"{out}/table")


def continue_watching_stream(spark: SparkSession, source: str) -> DataFrame:
    out = work_path(spark, "continue_watching_stream")
    q = viewing.start_continue_watching_stream(_stream_source(spark, source), f"{out}/state", f"{out}/checkpoint")
    q.awaitTermination()
    return viewing.read_continue_watching_table(spark, f"{out}/state")


# --- generation -----------------------------------------------------------------------

GENERATOR_SEED = 20250101


def _midnight(spark: SparkSession) -> dt.datetime:
    return dt.datetime.combine(as_of_day(spark), dt.time())


def _distinct(spark: SparkSession, source: str, table: str, key: str) -> int:
    return _t(spark, source, table).agg(F.count_distinct(key)).first()[0]


def gen_users(spark: SparkSession, source: str) -> DataFrame:
    """As many generated accounts as the source has."""
    return generate.gen_users(spark, _distinct(spark, source, "users", "user_id"), GENERATOR_SEED, _midnight(spark))


def gen_titles(spark: SparkSession, source: str) -> DataFrame:
    """As many generated titles as the source has."""
    return generate.gen_titles(spark, _distinct(spark, source, "movies_shows", "content_id"), GENERATOR_SEED)


def load_generated_dataset(spark: SparkSession, source: str) -> DataFrame:
    """A generated dataset with as many accounts and titles as the source."""
    return load.load_generated_dataset(
        spark, _distinct(spark, source, "users", "user_id"), _distinct(spark, source, "movies_shows", "content_id"),
        GENERATOR_SEED, as_of_day(spark), _midnight(spark), work_path(spark, "generated-dataset"),
    )


def gen_profiles(spark: SparkSession, source: str) -> DataFrame:
    return generate.gen_profiles(_t(spark, source, "users"), GENERATOR_SEED)


def gen_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    return generate.gen_subscriptions(
        _t(spark, source, "users"), _t(spark, source, "subscription_plans"), GENERATOR_SEED, as_of_day(spark)
    )


def gen_content_genres(spark: SparkSession, source: str) -> DataFrame:
    return generate.gen_content_genres(_t(spark, source, "movies_shows"), _t(spark, source, "genres"), GENERATOR_SEED)


def gen_episodes(spark: SparkSession, source: str) -> DataFrame:
    return generate.gen_episodes(_t(spark, source, "movies_shows"), GENERATOR_SEED)


def gen_watch_history(spark: SparkSession, source: str) -> DataFrame:
    return generate.gen_watch_history(
        _t(spark, source, "profiles"), _t(spark, source, "movies_shows"), GENERATOR_SEED, _midnight(spark)
    )


def gen_ratings(spark: SparkSession, source: str) -> DataFrame:
    return generate.gen_ratings(_t(spark, source, "watch_history"), GENERATOR_SEED)


# --- learning -------------------------------------------------------------------------

def predict_rating(spark: SparkSession, source: str) -> DataFrame:
    return learn.predict_rating(_t(spark, source, "ratings"))


def predict_churn(spark: SparkSession, source: str) -> DataFrame:
    return learn.predict_churn(
        _t(spark, source, "subscriptions"), _t(spark, source, "watch_history"), _t(spark, source, "profiles"),
        as_of_day(spark),
    )


def recommend_titles(spark: SparkSession, source: str) -> DataFrame:
    return recommend.recommend_titles(
        _t(spark, source, "watch_history"), _t(spark, source, "ratings"), _t(spark, source, "content_genres"), k=10
    )
