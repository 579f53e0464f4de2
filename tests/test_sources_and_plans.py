"""Conforming, JDBC round trips, table sets and the nightly job."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from reelmetrics.operators import content, engagement, quality
from reelmetrics.plans import etl, load, sql_report
from reelmetrics.schema import TABLE_NAMES, TABLE_SCHEMAS
from reelmetrics.sources.parquet import MissingColumnError, MissingTableError, conform_schema, read_table

AS_OF = dt.date(2027, 1, 1)


def test_conform_schema_orders_casts_and_rejects(spark):
    raw = spark.createDataFrame([(5, "x", 1, 2, "2025-01-01 10:00:00", 7)],
                                "progress_percentage long, extra string, profile_id int, content_id int, "
                                "last_watched string, history_id int")
    out = conform_schema(raw, "watch_history")
    assert out.schema == TABLE_SCHEMAS["watch_history"]
    assert out.first()["last_watched"] == dt.datetime(2025, 1, 1, 10)
    with pytest.raises(MissingColumnError):
        conform_schema(raw.drop("content_id"), "watch_history")


def test_zoned_timestamps_keep_their_utc_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        raw = spark.sql("SELECT 1L history_id, 1L profile_id, 1L content_id, "
                        "TIMESTAMP_LTZ'2025-01-01 10:00:00Z' last_watched, "
                        "1 progress_percentage")
        assert conform_schema(raw, "watch_history").first()["last_watched"] == dt.datetime(2025, 1, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_table_is_named(spark, scratch):
    with pytest.raises(MissingTableError, match="watch_history"):
        etl.extract_tables(spark, scratch)


def test_nightly_job_writes_the_etl_forms(spark, data_root, scratch):
    src = f"{data_root}/odd"
    counts, ratio = etl.nightly_etl(spark, src, f"{scratch}/out", AS_OF)
    got = dict(map(tuple, counts.collect()))
    assert set(got) == set(etl.RESULT_TABLES)
    wh = read_table(spark, src, "watch_history")
    stored = spark.read.parquet(f"{scratch}/out/dau_table")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(
        map(tuple, engagement.daily_active_viewers_text(wh).collect()), key=str)
    trending = spark.read.parquet(f"{scratch}/out/trending_content_table")
    expected = content.trending_titles(wh, read_table(spark, src, "movies_shows"), AS_OF, k=None, inclusive=False)
    assert sorted(map(tuple, trending.collect())) == sorted(map(tuple, expected.collect()))
    assert 0 <= ratio <= 1
    again, _ = etl.nightly_etl(spark, src, f"{scratch}/out", AS_OF)
    assert dict(map(tuple, again.collect())) == got


def test_clean_tables_meet_every_rule(spark, data_root, scratch):
    src = f"{data_root}/odd"
    counts = load.load_clean_tables(spark, src, f"{scratch}/clean").toPandas()
    raw = {t: read_table(spark, src, t).count() for t in TABLE_NAMES}
    assert counts.groupby("table_name").row_count.sum().to_dict() == {t: n for t, n in raw.items() if n}
    clean = {t: load.read_clean_table(spark, f"{scratch}/clean", t) for t in TABLE_NAMES}
    assert quality.integrity_report(clean).where("violations > 0").count() == 0
    for name, df in clean.items():
        df.write.parquet(f"{scratch}/again/{name}.parquet")
    again = load.load_clean_tables(spark, f"{scratch}/again", f"{scratch}/cleaner")
    assert again.where("outcome != 'kept'").count() == 0


def test_rejected_rows_name_the_first_rule_they_break(spark, scratch):
    rows = {
        # Addresses made up for the test.
        "users": [(1, "a@example.com", "h", None), (2, None, "h", None), (3, "c" * 256, "h", None),
                  (4, "a@example.com", "h", None), (5, "e@example.com", "h", None), (5, "e@example.com", "h", None)],
        "profiles": [(1, 1, "x", 5), (2, 1, "x", -1), (3, 2, "x", 5), (4, 9, "x", 5), (5, 4, "x", 5)],
    }
    for name in TABLE_NAMES:
        spark.createDataFrame(rows.get(name, []), TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/raw/{name}.parquet")
    found = load.load_clean_tables(spark, f"{scratch}/raw", f"{scratch}/clean")
    assert {(r.table_name, r.outcome): r.row_count for r in found.collect()} == {
        ("users", "kept"): 2, ("users", "not_null"): 1, ("users", "length"): 1, ("users", "unique"): 1, ("users", "repeat"): 1,
        ("profiles", "kept"): 1, ("profiles", "domain"): 1, ("profiles", "missing_parent"): 3}


def test_nightly_job_without_subscriptions(spark, data_root, scratch):
    src = f"{scratch}/src"
    for name in ("watch_history", "movies_shows", "episodes", "content_genres", "genres"):
        read_table(spark, f"{data_root}/sf0.001", name).write.parquet(f"{src}/{name}.parquet")
    read_table(spark, f"{data_root}/sf0.001", "subscriptions").limit(0).write.parquet(f"{src}/subscriptions.parquet")
    counts, ratio = etl.nightly_etl(spark, src, f"{scratch}/out", AS_OF)
    assert ratio is None and counts.count() == 7


def test_sql_report_matches_operators(spark, data_root):
    src = f"{data_root}/odd"
    names = ("watch_history", "movies_shows", "episodes", "content_genres", "subscriptions")
    tables = {n: read_table(spark, src, n) for n in names}
    results, counts = sql_report.sql_analytics_report(spark, tables, AS_OF)
    assert [tuple(r) for r in results["trending_top"].collect()] == [
        tuple(r) for r in content.trending_titles(tables["watch_history"], tables["movies_shows"], AS_OF).collect()]
    assert [tuple(r) for r in results["watch_time_completed"].collect()] == [
        tuple(r) for r in content.watch_time_completed(
            tables["watch_history"], tables["movies_shows"], tables["episodes"]).collect()]
    got = dict(map(tuple, counts.collect()))
    assert got["churn_rate"] == 1 and got["top_content"] <= 10 and got["top_genres"] <= 5


def test_sql_over_tables_counts_each_account_and_record_once(spark, data_root):
    """Accounts with repeated rows and several terms on plans of one name don't multiply their records."""
    source = f"{data_root}/odd"
    since = AS_OF - dt.timedelta(days=400)
    tables = {t: read_table(spark, source, t) for t in TABLE_NAMES}
    found = sql_report.sql_over_tables(spark, tables, sql_report.PLAN_ENGAGEMENT_SQL, {"since": since}).collect()
    rows = {t: tables[t].collect() for t in ("subscriptions", "subscription_plans", "profiles", "watch_history")}
    names = {(p.plan_id, p.plan_name) for p in rows["subscription_plans"]}
    accounts = {(name, s.user_id) for s in rows["subscriptions"] for plan, name in names if s.plan_id == plan}
    owners = {(p.profile_id, p.user_id) for p in rows["profiles"]}
    recent = {(w.history_id, w.profile_id) for w in rows["watch_history"] if w.last_watched and w.last_watched.date() >= since}
    records = {(user, record) for record, profile in recent for own, user in owners if own == profile}
    expected = {
        (name, len({u for n, u in accounts if n == name}), sum((name, user) in accounts for user, _ in records)) for name, _ in accounts}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_raw_tables_are_written_with_their_declared_types(spark, data_root, scratch):
    source = f"{data_root}/odd"
    raw = f"{scratch}/raw"
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        df.select(*(df[c].cast("string") if kind in ("int", "bigint") else df[c] for c, kind in df.dtypes), F.lit(1).alias("extra")).write.parquet(f"{raw}/{name}.parquet")
    found = {r.table_name: (r.rows_read, r.rows_written) for r in etl.conform_raw_tables(spark, raw, f"{scratch}/typed").collect()}
    for name in TABLE_NAMES:
        typed = spark.read.parquet(f"{scratch}/typed/{name}")
        expected = read_table(spark, source, name)
        assert typed.dtypes == expected.dtypes and found[name] == (expected.count(),) * 2
        assert typed.exceptAll(expected).isEmpty()
