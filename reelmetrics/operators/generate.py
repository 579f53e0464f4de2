"""Generate a referentially consistent video-service dataset of any size, as Spark jobs.

Each random draw is ``xxhash64(seed, row key, field name)`` reduced to a range, so a row's
values depend only on the seed and its key: the output is identical under any
partitioning, and any part of it can be regenerated alone.  Gap-free ids come from
:func:`reelmetrics.operators.keys.dense_ids`, never from a single-partition window.
Small dimension tables (plans, genres) are numbered and joined by a drawn index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.periods import as_date, ntz_literal
from reelmetrics.operators.keys import LARGEST_BROADCAST, dense_ids

# Invented first names for generated profiles.
FIRST_NAMES = (
    "Ada", "Ben", "Cleo", "Dev", "Elif", "Finn", "Gia", "Hugo", "Ines", "Jon", "Kira", "Leo",
    "Mila", "Nico", "Omar", "Pia", "Quinn", "Rosa", "Sami", "Tara", "Uma", "Vik", "Wren", "Yara", "Zeno",
)
# Words that generated titles and reviews are made of.
TITLE_WORDS = (
    "river", "night", "signal", "harbor", "summer", "paper", "storm", "garden", "echo", "lantern",
    "winter", "orchard", "frontier", "glass", "shadow", "crown", "island", "circuit", "meadow", "comet",
    "detective", "voyage", "letter", "mirror", "canyon", "secret", "tide", "ember", "atlas", "harvest",
)
REVIEW_WORDS = (
    "great", "slow", "start", "but", "the", "ending", "was", "worth", "it", "loved", "cast",
    "boring", "plot", "twist", "music", "again", "would", "watch", "not", "my", "kind", "of", "story",
)
LANGUAGES = ("English", "Spanish", "French", "German", "Japanese", "Korean", "Hindi", "Turkish")
# The plans and genres a fresh catalogue starts with: (name, monthly price, devices) and names.
SEED_PLANS = (("Basic", "9.99", 1), ("Standard", "15.99", 2), ("Premium", "19.99", 4))
SEED_GENRES = ("Action", "Comedy", "Drama", "Horror", "Sci-Fi", "Thriller", "Romance", "Documentary", "Adventure")


def _h(seed: int, field: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(seed), F.lit(field), *cols)


def _uniform(seed: int, field: str, lo: int, hi: int, *keys) -> Column:
    """An integer drawn uniformly from lo..hi inclusive."""
    return (F.lit(lo) + F.pmod(_h(seed, field, *keys), F.lit(hi - lo + 1))).cast("int")


def _word(words: tuple[str, ...], seed: int, field: str, *keys) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, _uniform(seed, field, 1, len(words), *keys))


def _words(words: tuple[str, ...], n: int, seed: int, field: str, *keys) -> Column:
    return F.concat_ws(" ", *[_word(words, seed, f"{field}{i}", *keys) for i in range(n)])


def _numbered(df: DataFrame, key: str, idx: str) -> tuple[DataFrame, int]:
    """Distinct ``key`` values numbered 1..n, and n; broadcast in joins while n is small."""
    keys = df.select(key).distinct()
    numbered = dense_ids(keys, [F.col(key)], idx, 1)
    n = numbered.count()
    return (F.broadcast(numbered) if n <= LARGEST_BROADCAST else numbered), n


def seed_dimensions(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The starting plans and genres with ids 1..n in listed order."""
    plans = spark.createDataFrame(
        [(i + 1, name, price, devices) for i, (name, price, devices) in enumerate(SEED_PLANS)],
        "plan_id long, plan_name string, price string, max_devices int",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    genres = spark.createDataFrame([(i + 1, g) for i, g in enumerate(SEED_GENRES)], "genre_id long, genre_name string")
    return plans, genres


def gen_users(spark: SparkSession, n_users: int, seed: int, now: dt.datetime) -> DataFrame:
    """Accounts 1..n with a unique address and a SHA-256 hex string."""
    ids = spark.range(1, n_users + 1).withColumnRenamed("id", "user_id")
    return ids.select(
        "user_id",
        F.concat(F.lit("viewer"), F.col("user_id").cast("string"), F.lit("@example.com")).alias("email"),
        F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string")), 256).alias("password_hash"),
        ntz_literal(now).alias("created_at"),
    )


def gen_profiles(users: DataFrame, seed: int) -> DataFrame:
    """One to three profiles per account, aged 5-70, ids 1..n by account then slot."""
    accounts = users.select("user_id").distinct()
    slots = accounts.select(
        "user_id", F.explode(F.sequence(F.lit(1), _uniform(seed, "profiles", 1, 3, "user_id"))).alias("slot")
    )
    rows = slots.select(
        "user_id", "slot",
        _word(FIRST_NAMES, seed, "name", "user_id", "slot").alias("name"),
        _uniform(seed, "age", 5, 70, "user_id", "slot").alias("age"),
    )
    return dense_ids(rows, [F.col("user_id"), F.col("slot")], "profile_id").select(
        "profile_id", "user_id", "name", "age"
    )


def gen_subscriptions(users: DataFrame, plans: DataFrame, seed: int, as_of: dt.date | str) -> DataFrame:
    """One term per account on a uniformly drawn plan, starting in the year up to ``as_of``,
    lasting 1-12 periods of 30 days; status is 'active' if it ends after ``as_of``."""
    d = as_date(as_of)
    numbered, n_plans = _numbered(plans, "plan_id", "plan_idx")
    first_day = F.add_months(F.lit(d), -12)
    n_days = F.datediff(F.lit(d), first_day) + 1
    accounts = users.select("user_id").distinct()
    drawn = accounts.select(
        "user_id",
        (F.lit(1) + F.pmod(_h(seed, "plan", "user_id"), F.lit(max(n_plans, 1)))).alias("plan_idx"),
        F.date_add(first_day, F.pmod(_h(seed, "start", "user_id"), n_days).cast("int")).alias("start_date"),
        _uniform(seed, "terms", 1, 12, "user_id").alias("terms"),
    )
    rows = drawn.join(numbered, "plan_idx").select(
        "user_id", "plan_id", "start_date",
        F.date_add("start_date", F.col("terms") * 30).alias("end_date"),
    ).withColumn("status", F.when(F.col("end_date") > F.lit(d), "active").otherwise("expired"))
    return dense_ids(rows, [F.col("user_id")], "subscription_id").select(
        "subscription_id", "user_id", "plan_id", "start_date", "end_date", "status"
    )


def gen_titles(spark: SparkSession, n_titles: int, seed: int) -> DataFrame:
    """Titles 1..n: even odds of a movie (60-180 min) or a show (1-10 seasons)."""
    ids = spark.range(1, n_titles + 1).withColumnRenamed("id", "content_id")
    is_movie = F.pmod(_h(seed, "type", "content_id"), F.lit(2)) == 0
    return ids.select(
        "content_id",
        F.initcap(_words(TITLE_WORDS, 3, seed, "title", "content_id")).alias("title"),
        F.when(is_movie, "movie").otherwise("tv_show").alias("content_type"),
        _uniform(seed, "year", 1950, 2024, "content_id").alias("release_year"),
        _word(LANGUAGES, seed, "language", "content_id").alias("language"),
        F.when(is_movie, _uniform(seed, "duration", 60, 180, "content_id")).alias("duration"),
        F.when(~is_movie, _uniform(seed, "seasons", 1, 10, "content_id")).alias("total_seasons"),
    )


def gen_content_genres(titles: DataFrame, genres: DataFrame, seed: int) -> DataFrame:
    """1-3 genre draws per title with replacement; repeated pairs dropped."""
    numbered, n_genres = _numbered(genres, "genre_id", "genre_idx")
    ids = titles.select("content_id").distinct()
    draws = ids.select(
        "content_id", F.explode(F.sequence(F.lit(1), _uniform(seed, "draws", 1, 3, "content_id"))).alias("draw")
    ).select(
        "content_id",
        (F.lit(1) + F.pmod(_h(seed, "genre", "content_id", "draw"), F.lit(max(n_genres, 1)))).alias("genre_idx"),
    )
    return draws.join(numbered, "genre_idx").select("content_id", "genre_id").distinct()


def gen_episodes(titles: DataFrame, seed: int) -> DataFrame:
    """For every 'tv_show', seasons 1..total_seasons of 4-14 episodes of 20-60 minutes."""
    shows = (
        titles.where((F.col("content_type") == "tv_show") & (F.col("total_seasons") >= 1))
        .select("content_id", "total_seasons")
        .dropDuplicates(["content_id"])
    )
    seasons = shows.select("content_id", F.explode(F.sequence(F.lit(1), F.col("total_seasons"))).alias("season_number"))
    episodes = seasons.select(
        "content_id", "season_number",
        F.explode(F.sequence(F.lit(1), _uniform(seed, "episodes", 4, 14, "content_id", "season_number"))).alias(
            "episode_number"
        ),
    )
    rows = episodes.select(
        "content_id", "season_number", "episode_number",
        F.initcap(_words(TITLE_WORDS, 4, seed, "ep_title", "content_id", "season_number", "episode_number")).alias("title"),
        _uniform(seed, "ep_duration", 20, 60, "content_id", "season_number", "episode_number").alias("duration"),
    )
    order = [F.col("content_id"), F.col("season_number"), F.col("episode_number")]
    return dense_ids(rows, order, "episode_id").select(
        "episode_id", "content_id", "season_number", "episode_number", "title", "duration"
    )


def gen_watch_history(profiles: DataFrame, titles: DataFrame, seed: int, now: dt.datetime) -> DataFrame:
    """3-10 distinct titles per profile (at most the catalogue), watched within the year to ``now``.

    Titles are sampled without replacement by Floyd's algorithm inside one array
    aggregation per profile (Bentley and Floyd, "A Sample of Brilliance", CACM 1987): for
    j from T-m to T-1 draw t in 0..j and take j if t is already taken, else t.  No
    profile-by-title product is ever formed.
    """
    numbered, n_titles = _numbered(titles, "content_id", "title_idx")
    span = int((now - now.replace(year=now.year - 1) if not (now.month == 2 and now.day == 29)
                else now - now.replace(year=now.year - 1, day=28)).total_seconds())
    people = profiles.select("profile_id").distinct()
    m = F.least(_uniform(seed, "count", 3, 10, "profile_id"), F.lit(n_titles))
    pick = F.expr(
        f"""aggregate(sequence({n_titles} - m, {n_titles} - 1), cast(array() as array<bigint>),
              (acc, j) -> concat(acc, array(
                 if(array_contains(acc, pmod(xxhash64({seed}L, 'pick', profile_id, j), j + 1)),
                    j, pmod(xxhash64({seed}L, 'pick', profile_id, j), j + 1)))))"""
    )
    sampled = people.withColumn("m", m).where(F.col("m") > 0).select(
        "profile_id", F.posexplode(pick).alias("pos", "title_pos")
    )
    rows = sampled.join(numbered, F.col("title_pos") + 1 == F.col("title_idx")).select(
        "profile_id", "content_id",
        F.expr(f"timestampadd(SECOND, -pmod(xxhash64({seed}L, 'when', profile_id, content_id), {span + 1}), "
               f"CAST('{now.strftime('%Y-%m-%d %H:%M:%S')}' AS TIMESTAMP_NTZ))").alias("last_watched"),
        _uniform(seed, "progress", 0, 100, "profile_id", "content_id").alias("progress_percentage"),
    )
    return dense_ids(rows, [F.col("profile_id"), F.col("content_id")], "history_id").select(
        "history_id", "profile_id", "content_id", "last_watched", "progress_percentage"
    )


def gen_ratings(watch_history: DataFrame, seed: int) -> DataFrame:
    """Rate about half of the viewed (profile, title) pairs 1-5; about 30% carry a short review.

    Draws are keyed by the pair, so a pair is rated at most once even when it was watched
    several times.
    """
    pairs = watch_history.select("profile_id", "content_id").distinct()
    rated = pairs.where(F.pmod(_h(seed, "rated", "profile_id", "content_id"), F.lit(2)) == 0)
    n_words = _uniform(seed, "review_len", 3, 20, "profile_id", "content_id")
    words = F.slice(
        F.array(*[_word(REVIEW_WORDS, seed, f"w{i}", "profile_id", "content_id") for i in range(20)]), 1, n_words
    )
    review = F.when(
        F.pmod(_h(seed, "has_review", "profile_id", "content_id"), F.lit(10)) < 3,
        F.substring(F.array_join(words, " "), 1, 200),
    )
    rows = rated.select(
        "profile_id", "content_id",
        _uniform(seed, "stars", 1, 5, "profile_id", "content_id").alias("rating"),
        review.alias("review"),
    )
    return dense_ids(rows, [F.col("profile_id"), F.col("content_id")], "rating_id").select(
        "rating_id", "profile_id", "content_id", "rating", "review"
    )


def generate_dataset(
    spark: SparkSession, n_users: int, n_titles: int, seed: int, as_of: dt.date | str, now: dt.datetime
) -> dict[str, DataFrame]:
    """All ten tables, sized by an account count and a title count, with no broken rule."""
    plans, genres = seed_dimensions(spark)
    users = gen_users(spark, n_users, seed, now)
    profiles = gen_profiles(users, seed)
    titles = gen_titles(spark, n_titles, seed)
    watch = gen_watch_history(profiles, titles, seed, now)
    return {
        "users": users,
        "profiles": profiles,
        "subscription_plans": plans,
        "subscriptions": gen_subscriptions(users, plans, seed, as_of),
        "movies_shows": titles,
        "episodes": gen_episodes(titles, seed),
        "genres": genres,
        "content_genres": gen_content_genres(titles, genres, seed),
        "watch_history": watch,
        "ratings": gen_ratings(watch, seed),
    }
