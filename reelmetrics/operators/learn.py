"""Learned models: star-rating prediction and subscription-lapse prediction, with Spark ML.

Training data are built with DataFrame aggregations; models are Spark ML estimators
that train across the cluster.  Train/test splits are by a hash of the row key, so they
are reproducible and independent of partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.periods import as_date, ntz_literal
from reelmetrics.operators.keys import dense_ids
from reelmetrics.session import reliable_checkpoint


def _holdout(key: Column, seed: int, percent: int) -> Column:
    """True for about ``percent``% of keys, chosen by hash."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(100)) < F.lit(percent)


def rating_training_set(ratings: DataFrame) -> DataFrame:
    """Valid ratings, each rating_id once."""
    return (
        ratings.where(F.col("rating").between(1, 5))
        .select("rating_id", "profile_id", "content_id", "rating")
        .dropDuplicates(["rating_id"])
    )


def predict_rating(ratings: DataFrame, seed: int = 7, test_percent: int = 20, rank: int = 8) -> DataFrame:
    """Fit matrix factorisation (ALS) on most ratings; predict the held-out ones.

    Returns every held-out rating: rating_id, profile_id, content_id, rating and prediction
    (clipped to 1-5).  For a profile without ratings in training the prediction is the mean
    rating of the title, and for a new title too the mean of all ratings.  Without any rating to
    learn from it is the middle of the scale.
    """
    data = rating_training_set(ratings)
    test_mask = _holdout(F.col("rating_id"), seed, test_percent)
    train, test = data.where(~test_mask), data.where(test_mask)
    if train.isEmpty():
        return test.withColumn("prediction", F.lit(3.0))
    # The model takes 32-bit numbers; ids are larger, so both sides are numbered anew.
    numbered = {
        name: dense_ids(train.select(f"{name}_id").distinct(), [F.col(f"{name}_id")], name, 0)
        for name in ("profile", "content")
    }

    def with_numbers(rows: DataFrame) -> DataFrame:
        for name, numbers in numbered.items():
            rows = rows.join(numbers, f"{name}_id", "left").withColumn(name, F.coalesce(name, F.lit(-1)).cast("int"))
        return rows

    als = ALS(
        userCol="profile", itemCol="content", ratingCol="rating", rank=rank, maxIter=10,
        regParam=0.1, coldStartStrategy="nan", seed=seed, nonnegative=True,
    )
    model = als.fit(with_numbers(train).withColumn("rating", F.col("rating").cast("float")))
    title_means = train.groupBy("content_id").agg(F.avg("rating").alias("title_mean"))
    overall = train.agg(F.avg("rating")).first()[0]
    fallback = F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(None)), "title_mean", F.lit(overall))
    return model.transform(with_numbers(test)).join(title_means, "content_id", "left").select(
        "rating_id", "profile_id", "content_id", "rating",
        F.least(F.greatest(fallback, F.lit(1.0)), F.lit(5.0)).alias("prediction"),
    )


CHURN_FEATURES = (
    "terms", "tenure_days", "current_term_days", "days_left", "profiles",
    "records_30d", "titles_30d", "mean_progress_30d", "days_since_last_view",
)

#: Days since the last view of accounts that have none, and the most that any account gets.
NEVER_VIEWED = 366


def churn_examples(
    subscriptions: DataFrame, watch_history: DataFrame, profiles: DataFrame, cutoff: dt.date | str,
    horizon_days: int = 30,
) -> DataFrame:
    """One row per account subscribed on ``cutoff``: features known then, and the label.

    label = 1 when no term of the account runs ``horizon_days`` later (it lapsed).
    Features use only terms started by the cutoff and viewing before it.
    """
    c = as_date(cutoff)
    later = c + dt.timedelta(days=horizon_days)
    terms = subscriptions.select("subscription_id", "user_id", "start_date", "end_date").dropDuplicates(
        ["subscription_id"]
    )
    known = terms.where(F.col("start_date") <= F.lit(c))
    running = (F.col("start_date") <= F.lit(c)) & (F.col("end_date") > F.lit(c))
    accounts = known.groupBy("user_id").agg(
        F.count("*").alias("terms"),
        F.datediff(F.lit(c), F.min("start_date")).alias("tenure_days"),
        F.max(F.when(running, F.datediff("end_date", "start_date"))).alias("current_term_days"),
        F.max(F.when(running, F.datediff("end_date", F.lit(c)))).alias("days_left"),
    ).where(F.col("days_left").isNotNull())
    still = (
        terms.where((F.col("start_date") <= F.lit(later)) & (F.col("end_date") > F.lit(later)))
        .select("user_id").distinct().withColumn("_stays", F.lit(1))
    )
    owners = profiles.select("profile_id", "user_id").dropDuplicates(["profile_id"])
    n_profiles = owners.groupBy("user_id").agg(F.count("*").alias("profiles"))
    start = ntz_literal(c - dt.timedelta(days=30))
    end = ntz_literal(c)
    last_views = watch_history.where(F.col("last_watched") < end).groupBy("profile_id").agg(
        F.max("last_watched").alias("last_view"))
    recent = (
        watch_history.where((F.col("last_watched") >= start) & (F.col("last_watched") < end))
        .select("history_id", "profile_id", "content_id", "progress_percentage").dropDuplicates(["history_id"])
        .groupBy("profile_id").agg(
            F.count(F.lit(1)).alias("records_30d"),
            F.count_distinct("content_id").alias("titles_30d"),
            F.sum("progress_percentage").alias("progress_sum"),
            F.count("progress_percentage").alias("progress_n"),
        )
    )
    per_profile = last_views.join(recent, "profile_id", "left")
    per_account = per_profile.join(owners, "profile_id").groupBy("user_id").agg(
        F.sum("records_30d").alias("records_30d"),
        F.sum("titles_30d").alias("titles_30d"),
        F.try_divide(F.sum("progress_sum"), F.sum("progress_n")).alias("mean_progress_30d"),
        F.least(F.datediff(F.lit(c), F.to_date(F.max("last_view"))), F.lit(NEVER_VIEWED)).alias("days_since_last_view"),
    )
    out = (
        accounts.join(n_profiles, "user_id", "left")
        .join(per_account, "user_id", "left")
        .join(still, "user_id", "left")
        .withColumn("label", F.when(F.col("_stays").isNull(), 1.0).otherwise(0.0))
        .drop("_stays")
    )
    return out.fillna({"days_since_last_view": NEVER_VIEWED}).fillna(0, subset=list(CHURN_FEATURES))


def predict_churn(
    subscriptions: DataFrame, watch_history: DataFrame, profiles: DataFrame, as_of: dt.date | str,
    horizon_days: int = 30,
) -> DataFrame:
    """The probability that each account subscribed on ``as_of`` lapses within ``horizon_days``.

    The classifier learns from the accounts subscribed ``horizon_days`` earlier, whose outcome is
    known by ``as_of``.  Returns user_id, lapse_probability and predicted_lapse.  If all those accounts
    lapsed, or none did, there is nothing to tell accounts apart by, and all get the same probability.
    """
    now = as_date(as_of)

    def features(cutoff: dt.date) -> DataFrame:
        examples = churn_examples(subscriptions, watch_history, profiles, cutoff, horizon_days)
        return VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw").transform(
            examples.select("user_id", "label", *[F.col(c).cast("double") for c in CHURN_FEATURES])
        ).select("user_id", "label", "raw")

    # One small row per account: stored, as scaling and fitting read it many times.
    train = reliable_checkpoint(features(now - dt.timedelta(days=horizon_days)))
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return features(now).select("user_id", F.lit(rate).alias("lapse_probability"), F.lit(int(rate)).alias("predicted_lapse"))
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(train)
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label").fit(scaler.transform(train))
    return model.transform(scaler.transform(features(now))).select(
        "user_id",
        vector_to_array("probability")[1].alias("lapse_probability"),
        F.col("prediction").cast("int").alias("predicted_lapse"),
    )
