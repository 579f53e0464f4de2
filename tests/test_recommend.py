"""Recommendations equal a brute-force ranking over every (profile, title) pair."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmetrics.operators import recommend
from reelmetrics.operators.content import genre_preferences
from reelmetrics.schema import TABLE_SCHEMAS
from reelmetrics.sources.parquet import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force(spark, data_root, folder):
    tables = [read_table(spark, f"{data_root}/{folder}", t) for t in ("watch_history", "ratings", "content_genres")]
    views, ratings, links = tables
    got = sorted(map(tuple, recommend.recommend_titles(*tables, k=5).collect()))

    seen = views.select("profile_id", "content_id").union(ratings.select("profile_id", "content_id")).dropna().distinct()
    share = genre_preferences(views, links).join(links.distinct(), "genre_id").groupBy("profile_id", "content_id").agg(
        F.max("share").alias("share"))
    scored = (
        seen.select("profile_id").distinct().crossJoin(recommend.title_worth(*tables))
        .join(seen, ["profile_id", "content_id"], "left_anti").join(share, ["profile_id", "content_id"], "left")
        .withColumn("score", F.greatest("share", F.lit(recommend.ANY_SHARE)) * F.col("worth"))
    )
    rank = F.row_number().over(Window.partitionBy("profile_id").orderBy(F.desc("score"), "content_id"))
    expected = scored.withColumn("rank", rank).where("rank <= 5").select("profile_id", "rank", "content_id", "score")
    assert got == sorted(map(tuple, expected.collect()))


def test_stars_change_the_ranking_and_untagged_profiles_get_titles(spark):
    views = spark.createDataFrame(
        [(i, i % 7, c, None, 50) for i, c in enumerate([1, 2] * 7)] + [(99, 50, 3, None, 9)], TABLE_SCHEMAS["watch_history"])
    links = spark.createDataFrame([(1, 1), (2, 1)], TABLE_SCHEMAS["content_genres"])

    def best(stars):
        rows = [(10 * c + i, 100 + i, c, s, None) for c, s in stars.items() for i in range(9)]
        found = recommend.recommend_titles(views, spark.createDataFrame(rows, TABLE_SCHEMAS["ratings"]), links)
        return [r.content_id for r in found.where("profile_id = 50").orderBy("rank").collect()]

    assert best({1: 5, 2: 1}) == [1, 2] and best({1: 1, 2: 5}) == [2, 1]


def test_only_the_best_candidates_are_shuffled(spark):
    views = spark.createDataFrame([(i, i % 7, i % 4, None, 50) for i in range(40)], TABLE_SCHEMAS["watch_history"])
    ratings = spark.createDataFrame([(1, 1, 1, 5, None)], TABLE_SCHEMAS["ratings"])
    links = spark.createDataFrame([(c, c % 2) for c in range(9)], TABLE_SCHEMAS["content_genres"])
    plan = recommend.recommend_titles(views, ratings, links)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Generate explode")[0].rsplit("Exchange hashpartitioning", 1)[-1]
    assert re.search(r"Filter \(.*place#\d+.* <= most#", before_shuffle)
