"""Learned models return their whole population and beat a constant guess."""

import datetime as dt

from pyspark.sql import functions as F

from reelmetrics.operators import learn
from reelmetrics.schema import TABLE_SCHEMAS
from reelmetrics.sources.parquet import read_table


def test_every_subscribed_account_gets_a_useful_lapse_probability(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.01", t) for t in ("subscriptions", "watch_history", "profiles")]
    as_of = dt.date(2026, 11, 1)
    outcome = learn.churn_examples(*tables, as_of).select("user_id", "label", "days_since_last_view")
    found = learn.predict_churn(*tables, as_of).join(outcome, "user_id", "full").toPandas()
    assert len(found) == outcome.count() and found.notna().all().all()
    constant = found.label.mean()
    assert ((found.lapse_probability - found.label) ** 2).mean() < 0.8 * constant * (1 - constant)


def test_an_account_that_never_watched_differs_from_one_that_watched_today(spark):
    day = dt.date(2025, 3, 1)
    subscriptions = spark.createDataFrame(
        [(u, u, 1, day - dt.timedelta(9), day + dt.timedelta(9), "active") for u in (1, 2)], TABLE_SCHEMAS["subscriptions"])
    profiles = spark.createDataFrame([(1, 1, "a", 9), (2, 2, "b", 9)], TABLE_SCHEMAS["profiles"])
    views = spark.createDataFrame([(1, 1, 1, dt.datetime(2025, 2, 28, 9), 50)], TABLE_SCHEMAS["watch_history"])
    found = learn.churn_examples(subscriptions, views, profiles, day)
    assert dict(map(tuple, found.select("user_id", "days_since_last_view").collect())) == {1: 1, 2: learn.NEVER_VIEWED}


def test_every_held_out_rating_is_predicted_also_for_large_ids(spark):
    # Even profiles like even titles: a signal that no single mean has.
    pairs = spark.range(60 * 40).select((F.col("id") % 60).alias("p"), F.floor(F.col("id") / 60).alias("c"), "id")
    ratings = pairs.select(
        F.col("id").alias("rating_id"), (F.col("p") + 2**40).alias("profile_id"), (F.col("c") + 2**41).alias("content_id"),
        F.when(F.col("p") % 2 == F.col("c") % 2, 5).otherwise(1).alias("rating"),
    )
    strangers = spark.range(100).select(
        (F.col("id") + 10**6).alias("rating_id"), (F.col("id") + 7).alias("profile_id"), (F.col("id") + 9).alias("content_id"), F.lit(3).alias("rating"))
    found = learn.predict_rating(ratings.union(strangers)).toPandas()
    held = learn.rating_training_set(ratings.union(strangers)).where(learn._holdout(F.col("rating_id"), 7, 20))
    assert len(found) == held.count() and found.prediction.between(1, 5).all()
    known = found[found.rating_id < 10**6]
    assert ((known.prediction - known.rating) ** 2).mean() < 1 < known.rating.var()


def test_nothing_to_learn_from(spark):
    tables = [spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ("subscriptions", "watch_history", "profiles")]
    assert learn.predict_churn(*tables, "2026-11-01").collect() == []
    day = dt.date(2026, 11, 1)
    terms = spark.createDataFrame([(1, 1, 1, day - dt.timedelta(90), day + dt.timedelta(90), "active")], TABLE_SCHEMAS["subscriptions"])
    assert [tuple(r) for r in learn.predict_churn(terms, *tables[1:], day).collect()] == [(1, 0.0, 0)]
    ratings = spark.createDataFrame([], TABLE_SCHEMAS["ratings"])
    assert learn.predict_rating(ratings).collect() == []
    one = spark.createDataFrame([(1, 1, 1, 5, None)], TABLE_SCHEMAS["ratings"])
    assert [r.prediction for r in learn.predict_rating(one, test_percent=100).collect()] == [3.0]
