"""Approximate metrics stay within their stated error against exact counts."""

import math

from pyspark.sql import functions as F

from reelmetrics.functions.periods import day_label, iso_week_label, month_label
from reelmetrics.operators import approx, content
from reelmetrics.sources.parquet import read_table


def test_active_viewers_within_error(spark, data_root):
    wh = read_table(spark, f"{data_root}/sf0.01", "watch_history")
    got = {(r[0], r[1]): r[2] for r in approx.active_viewers_approx(wh).collect()}
    exact = {}
    for kind, label in (("day", day_label), ("week", iso_week_label), ("month", month_label)):
        for r in wh.groupBy(label("last_watched").alias("p")).agg(F.count_distinct("profile_id")).collect():
            exact[(kind, r[0])] = r[1]
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(0.05 * n, 2), key


def test_heavy_titles(spark, data_root):
    wh = read_table(spark, f"{data_root}/sf0.01", "watch_history")
    n = wh.select("history_id").distinct().count()
    exact = dict(map(tuple, content.content_watch_counts(wh).collect()))
    got = dict(map(tuple, approx.top_content_approx(wh).collect()))
    assert {c for c, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(v - exact[c]) <= 0.005 * n for c, v in got.items())


def test_heavy_titles_are_counted_within_the_bound_whatever_their_ids(spark):
    n = 40_000
    for shift in range(0, 10**9, 25 * 10**7):
        records = spark.range(n).select(
            (F.col("id") * 7 + shift).alias("history_id"),
            F.when(F.col("id") % 10 < 3, 1).when(F.col("id") % 10 < 4, 2).otherwise(F.col("id")).alias("content_id"),
        )
        got = dict(map(tuple, approx.top_content_approx(records.union(records)).collect()))
        assert set(got) == {1, 2}
        assert abs(got[1] - 0.3 * n) <= 0.005 * n and abs(got[2] - 0.1 * n) <= 0.005 * n


def test_percentile_ranks(spark, data_root):
    src = f"{data_root}/sf0.01"
    wt = content.watch_time(*(read_table(spark, src, t) for t in ("watch_history", "movies_shows", "episodes")))
    values = sorted(r[0] for r in wt.where(F.col("total_watch_time").isNotNull()).select("total_watch_time").collect())
    n = len(values)
    for p, v in approx.watch_time_percentiles_approx(wt).collect():
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)
