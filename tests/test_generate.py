"""Generated tables: value ranges, gap-free ids, partition independence, no broken rule."""

import datetime as dt

from pyspark.sql import functions as F

from reelmetrics.operators import generate, quality
from reelmetrics.plans.load import load_generated_dataset
from reelmetrics.schema import TABLE_NAMES

NOW = dt.datetime(2027, 1, 1)
AS_OF = dt.date(2027, 1, 1)


def test_generated_dataset_breaks_no_rule(spark):
    tables = generate.generate_dataset(spark, n_users=60, n_titles=25, seed=3, as_of=AS_OF, now=NOW)
    report = quality.integrity_report(tables).where(F.col("violations") != 0).collect()
    assert report == []


def test_generators_ignore_partitioning(spark):
    users = generate.gen_users(spark, 80, 5, NOW)
    titles = generate.gen_titles(spark, 30, 5)
    a = generate.gen_watch_history(generate.gen_profiles(users, 5), titles, 5, NOW)
    b = generate.gen_watch_history(generate.gen_profiles(users.repartition(5), 5), titles.repartition(3), 5, NOW)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_value_ranges_and_ids(spark):
    users = generate.gen_users(spark, 100, 9, NOW)
    profiles = generate.gen_profiles(users, 9)
    per_user = profiles.groupBy("user_id").count().agg(F.min("count"), F.max("count")).first()
    assert 1 <= per_user[0] and per_user[1] <= 3
    ages = profiles.agg(F.min("age"), F.max("age"), F.count(F.when(F.col("age").isNull(), 1))).first()
    assert ages[0] >= 5 and ages[1] <= 70 and ages[2] == 0
    ids = [r[0] for r in profiles.select("profile_id").orderBy("profile_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    plans, genres = generate.seed_dimensions(spark)
    subs = generate.gen_subscriptions(users, plans, 9, AS_OF)
    s = subs.agg(F.count("*"), F.min("start_date"), F.max("start_date"),
                 F.max(F.datediff("end_date", "start_date")), F.min(F.datediff("end_date", "start_date"))).first()
    assert s[0] == 100 and s[1] >= dt.date(2026, 1, 1) and s[2] <= AS_OF and s[3] <= 360 and s[4] >= 30
    titles = generate.gen_titles(spark, 40, 9)
    eps = generate.gen_episodes(titles, 9)
    per_season = eps.groupBy("content_id", "season_number").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_season) == (4, 14)
    wh = generate.gen_watch_history(profiles, titles, 9, NOW)
    per_profile = wh.groupBy("profile_id").agg(F.count("*").alias("n"), F.count_distinct("content_id").alias("d"))
    assert per_profile.where((F.col("n") != F.col("d")) | (F.col("n") < 3) | (F.col("n") > 10)).count() == 0
    times = wh.agg(F.min("last_watched"), F.max("last_watched")).first()
    assert times[0] >= dt.datetime(2026, 1, 1) and times[1] <= NOW
    ratings = generate.gen_ratings(wh, 9)
    assert ratings.groupBy("profile_id", "content_id").count().where("count > 1").count() == 0
    assert ratings.where(F.length("review") > 200).count() == 0


def test_sample_is_capped_by_a_small_catalogue(spark):
    users = generate.gen_users(spark, 20, 1, NOW)
    titles = generate.gen_titles(spark, 2, 1)
    wh = generate.gen_watch_history(generate.gen_profiles(users, 1), titles, 1, NOW)
    assert wh.groupBy("profile_id").count().agg(F.max("count")).first()[0] <= 2


def test_generated_tables_are_written_and_checked(spark, scratch):
    found = load_generated_dataset(spark, 40, 15, 3, AS_OF, NOW, scratch).collect()
    counts = {r.table_name: r.row_count for r in found}
    assert set(counts) == set(TABLE_NAMES) and {r.violations for r in found} == {0}
    assert (counts["users"], counts["subscriptions"], counts["movies_shows"]) == (40, 40, 15)


def test_half_of_the_viewed_titles_are_rated(spark):
    views = generate.gen_watch_history(generate.gen_profiles(generate.gen_users(spark, 900, 2, NOW), 2), generate.gen_titles(spark, 200, 2), 2, NOW)
    rated = generate.gen_ratings(views, 2)
    n = rated.count()
    assert 0.46 < n / views.count() < 0.54 and 0.26 < rated.where("review is not null").count() / n < 0.34


def test_one_to_three_genres_are_drawn_evenly(spark):
    """With replacement, a title keeps 1, 2 or 3 genres with known chances."""
    genres = generate.seed_dimensions(spark)[1]
    n, links = genres.count(), generate.gen_content_genres(generate.gen_titles(spark, 9000, 4), genres, 4)
    sizes = {r["size"]: r["count"] / 9000 for r in links.groupBy("content_id").agg(F.count("*").alias("size")).groupBy("size").count().collect()}
    two, three = 1 - 1 / n, (1 - 1 / n) * (1 - 2 / n)
    expected = {3: three / 3, 2: two / 3 + (3 / n * (1 - 1 / n)) / 3}
    assert all(abs(sizes[size] - share) < 0.02 for size, share in expected.items()) and set(sizes) == {1, 2, 3}
    counts = [r["count"] for r in links.groupBy("genre_id").count().collect()]
    assert len(counts) == n and max(counts) < 1.15 * min(counts)
