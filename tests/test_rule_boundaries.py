"""Injected faults on hand-built rows: each rule flags exactly the rows that break it."""

import datetime as dt

from reelmetrics.operators import quality
from reelmetrics.schema import TABLE_SCHEMAS


def _report(spark, **rows):
    tables = {name: spark.createDataFrame(data, TABLE_SCHEMAS[name]) for name, data in rows.items()}
    return {(r.table_name, r.rule_kind, r.rule_columns): r.violations
            for r in quality.integrity_report(tables).collect()}


def test_value_and_length_boundaries(spark):
    T = dt.datetime(2025, 1, 1)
    report = _report(
        spark,
        watch_history=[(1, 1, 1, T, -1), (2, 1, 1, T, 0), (3, 1, 1, T, 100), (4, 1, 1, T, 101), (5, 1, 1, T, None)],
        movies_shows=[
            (1, "a" * 255, "movie", 1900, "English", 0, None),
            (2, "b" * 256, "tv_show", 1901, None, None, 0),
            (3, "c" * 255 + "   ", "TV Show", None, None, None, None),   # trailing blanks do not count
            (4, " " + "d" * 255, "movie ", 2000, "x" * 51, 10, None),      # a leading blank does
            (5, None, None, 2001, None, None, None),                       # a title made NULL
        ],
        episodes=[(1, 1, 1, 1, "Pilot", 0), (2, 1, 1, 2, "Next", 1)],
        subscriptions=[
            (1, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 2, 1), "paused"),
            (2, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 2, 1), "active"),
            (3, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 2, 1), "Active"),
            (4, 1, 1, dt.date(2025, 1, 1), dt.date(2025, 2, 1), None),
        ],
    )
    assert report[("watch_history", "domain", "progress_percentage")] == 2
    assert report[("movies_shows", "domain", "release_year")] == 1
    assert report[("movies_shows", "domain", "duration")] == 0
    assert report[("movies_shows", "domain", "total_seasons")] == 0
    assert report[("movies_shows", "domain", "content_type")] == 2
    assert report[("episodes", "domain", "duration")] == 1
    assert report[("subscriptions", "domain", "status")] == 2
    assert report[("movies_shows", "length", "title")] == 2
    assert report[("movies_shows", "length", "language")] == 1
    assert report[("movies_shows", "not_null", "title")] == 1


def test_keys_and_references(spark):
    # Made-up accounts: the addresses and hashes are placeholders, not real credentials.
    report = _report(
        spark,
        users=[(1, "a@x.org", "h", None), (1, "a@x.org", "h", None), (2, "A@x.org", "h", None)],
        content_genres=[(1, 1), (1, 1), (4, 99)],
        genres=[(1, "Action")],
        movies_shows=[(1, "t", "movie", 2000, None, 90, None)],
        watch_history=[(1, 5, 99, None, 10), (2, 5, 1, None, 10)],
        profiles=[(5, 1, "Ana", 30), (6, 3, "Bo", 40)],
    )
    assert report[("users", "unique", "user_id")] == 1
    assert report[("users", "unique", "email")] == 1          # case tells addresses apart
    assert report[("content_genres", "unique", "content_id,genre_id")] == 1
    assert report[("content_genres", "foreign_key", "genre_id")] == 1
    assert report[("content_genres", "foreign_key", "content_id")] == 1
    assert report[("watch_history", "foreign_key", "content_id")] == 1
    assert report[("profiles", "foreign_key", "user_id")] == 1


def test_values_of_keys_are_grouped_without_the_names_of_their_keys(spark):
    users = spark.createDataFrame([(1, "a@example.com"), (1, "b@example.com"), (2, "b@example.com")], "user_id long, email string")
    found = quality.check_unique({"users": users})
    assert {(r.rule_columns, r.violations) for r in found.collect()} == {("user_id", 1), ("email", 1)}
    # A name in each of the grouped rows would take much of a task's memory.
    assert "users.user_id" not in found._jdf.queryExecution().optimizedPlan().toString()
