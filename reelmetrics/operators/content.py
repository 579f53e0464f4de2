"""Content metrics: runtimes, watch counts, top titles and genres, trending titles,
ratings, watch time and the resume list.

Counting rules shared by every metric here: a viewing record is one ``history_id``
(repeated deliveries are exact copies and count once; rewatches under other ids count
again); a title is one ``content_id`` (a repeated catalog row counts once).

Plans aggregate before they join.  Watch counts are reduced to one row per title before
meeting the genre links or the catalog, so a title holding a tenth of all records (or a
third) is a single row by the time it reaches a join; the wide shuffles carry
(key, history_id) pairs that spread evenly.  Joins to the catalog are left to Spark,
which broadcasts a side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.periods import lookback_start, since_midnight
from reelmetrics.operators.keys import ranks_within


# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------

def distinct_titles(movies_shows: DataFrame, *cols: str) -> DataFrame:
    """One catalog row per content_id (repeated rows are exact copies)."""
    return movies_shows.select("content_id", *cols).dropDuplicates(["content_id"])


def distinct_links(content_genres: DataFrame) -> DataFrame:
    """Title-genre links with repeated links once."""
    return content_genres.select("content_id", "genre_id").distinct()


def content_runtime(movies_shows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Minutes per title: its own duration (once per content_id) plus every episode's.

    Every episode row counts, including equal-length episodes and episodes attached to a
    movie; NULL durations are skipped and an all-NULL title gets NULL.
    """
    own = distinct_titles(movies_shows, "duration")
    parts = own.unionByName(episodes.select("content_id", "duration"))
    return parts.groupBy("content_id").agg(F.sum("duration").cast("long").alias("duration"))


def content_watch_counts(watch_history: DataFrame) -> DataFrame:
    """Distinct viewing records per watched content_id, catalog or not."""
    return watch_history.groupBy("content_id").agg(F.count_distinct("history_id").alias("watch_count"))


def top_content(watch_history: DataFrame, k: int = 10) -> DataFrame:
    """The k most-watched titles; ties go to the lower content_id.

    Sort-with-limit plans as a distributed top-k (each task keeps k rows).
    """
    return content_watch_counts(watch_history).orderBy(F.desc("watch_count"), F.asc("content_id")).limit(k)


def top_content_by_type(watch_history: DataFrame, movies_shows: DataFrame, k: int = 10) -> DataFrame:
    """The k most-watched movies and, separately, TV shows, ranked 1..k.

    Only the exact types 'movie' and 'tv_show' form groups.  Each group is a distributed
    top-k of its own, so no task ever holds a whole group of titles; only the 2k winners
    are ranked.
    """
    counted = content_watch_counts(watch_history).join(
        distinct_titles(movies_shows, "title", "content_type"), "content_id"
    )
    tops = None
    for kind in ("movie", "tv_show"):
        top = (
            counted.where(F.col("content_type") == kind)
            .orderBy(F.desc("watch_count"), F.asc("content_id"))
            .limit(k)
        )
        tops = top if tops is None else tops.unionByName(top)
    rank = F.row_number().over(
        Window.partitionBy("content_type").orderBy(F.desc("watch_count"), F.asc("content_id"))
    )
    return tops.select(
        "content_type", rank.cast("int").alias("rank"), "content_id", "title", "watch_count"
    )


def _genre_pairs(per_title: DataFrame, content_genres: DataFrame) -> DataFrame:
    """Record-link pair counts per genre_id, from the counts of titles."""
    return (
        per_title.join(distinct_links(content_genres), "content_id")
        .groupBy("genre_id")
        .agg(F.sum("watch_count").cast("long").alias("watch_count"))
    )


def genre_counts_of_titles(per_title: DataFrame, content_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre_watch_counts`` from the watch counts of titles."""
    return (
        _genre_pairs(per_title, content_genres)
        .join(genres.select("genre_id", "genre_name"), "genre_id")
        .groupBy("genre_name")
        .agg(F.sum("watch_count").cast("long").alias("watch_count"))
    )


def genre_watch_counts(watch_history: DataFrame, content_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Viewing records per named genre; a record counts once in each genre of its title."""
    return genre_counts_of_titles(content_watch_counts(watch_history), content_genres, genres)


def top_genres(watch_history: DataFrame, content_genres: DataFrame, k: int = 5) -> DataFrame:
    """The k most-watched genre ids, without a name lookup; ties go to the lower id."""
    return _genre_pairs(content_watch_counts(watch_history), content_genres).orderBy(
        F.desc("watch_count"), F.asc("genre_id")
    ).limit(k)


def trending_titles(
    watch_history: DataFrame,
    movies_shows: DataFrame,
    as_of: dt.date | str,
    days: int = 7,
    k: int | None = 10,
    inclusive: bool = True,
) -> DataFrame:
    """Viewing records per title text since midnight ``days`` days before ``as_of``.

    There is no upper bound, so future-dated records count.  With ``inclusive`` a record
    exactly at midnight counts (the analytic form); without, only later ones do (the
    stored table).  Titles with one name merge.  With ``k`` the top k by count, ties to
    the lower title; without, all titles unordered.
    """
    recent = watch_history.where(since_midnight("last_watched", as_of, days, inclusive))
    per_title = content_watch_counts(recent)
    out = (
        per_title.join(distinct_titles(movies_shows, "title"), "content_id")
        .groupBy("title")
        .agg(F.sum("watch_count").cast("long").alias("watch_count"))
    )
    if k is None:
        return out
    return out.orderBy(F.desc("watch_count"), F.asc("title")).limit(k)


def title_ratings(ratings: DataFrame) -> DataFrame:
    """Mean and number of ratings per rated title.

    Each rating_id counts once; NULL and out-of-range ratings are ignored.
    """
    valid = (
        ratings.where(F.col("rating").between(1, 5))
        .select("rating_id", "content_id", "rating")
        .distinct()
    )
    return valid.groupBy("content_id").agg(F.avg("rating").alias("avg_rating"), F.count("*").alias("rating_count"))


def top_rated(ratings: DataFrame, k: int = 10, min_ratings: int = 5) -> DataFrame:
    """The k titles with the highest mean rating among those with ``min_ratings`` or more.

    Ties go to the higher rating count, then the lower content_id.
    """
    return (
        title_ratings(ratings)
        .where(F.col("rating_count") >= min_ratings)
        .orderBy(F.desc("avg_rating"), F.desc("rating_count"), F.asc("content_id"))
        .limit(k)
    )


def title_scorecard(
    movies_shows: DataFrame, watch_history: DataFrame, ratings: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """How every catalogue title performs: viewers, completion rate, ratings and rating rank.

    A viewer completed a title with at least one record at 100%.  Movies and, separately, TV
    shows with ``min_ratings`` or more ratings are ranked in the order of :func:`top_rated`.
    Viewers are reduced to one row per title and profile first, so a popular title is spread out.
    """
    titles = distinct_titles(movies_shows, "title", "content_type")
    watched = (
        watch_history.where(F.col("profile_id").isNotNull()).groupBy("content_id", "profile_id")
        .agg(F.max(F.when(F.col("progress_percentage") == 100, 1).otherwise(0)).alias("completed"))
        .groupBy("content_id").agg(F.count("*").alias("viewers"), F.sum("completed").alias("completed_viewers"))
    )
    rated = title_ratings(ratings)
    ranked = ranks_within(
        rated.where(F.col("rating_count") >= min_ratings)
        .join(titles.where(F.col("content_type").isin("movie", "tv_show")), "content_id"),
        "content_type", [F.desc("avg_rating"), F.desc("rating_count"), F.asc("content_id")], "rating_rank",
    ).select("content_id", F.col("rating_rank").cast("int"))
    return (
        titles.join(watched, "content_id", "left").join(rated, "content_id", "left").join(ranked, "content_id", "left")
        .select(
            "content_id", "title", "content_type",
            F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
            F.coalesce("completed_viewers", F.lit(0)).cast("long").alias("completed_viewers"),
            (F.col("completed_viewers") / F.col("viewers")).alias("completion_rate"),
            F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"), "avg_rating", "rating_rank",
        )
    )


def genre_preferences(watch_history: DataFrame, content_genres: DataFrame) -> DataFrame:
    """Each genre's share of a profile's genre-tagged viewing records.

    Records are counted per (profile, title) before meeting the links; the share divides
    by the profile's total over its at most one row per genre.
    """
    per_pair = watch_history.groupBy("profile_id", "content_id").agg(
        F.count_distinct("history_id").alias("n")
    )
    views = (
        per_pair.join(distinct_links(content_genres), "content_id")
        .groupBy("profile_id", "genre_id")
        .agg(F.sum("n").cast("long").alias("views"))
    )
    total = F.sum("views").over(Window.partitionBy("profile_id"))
    return views.select(
        "profile_id", "genre_id", "views",
        (F.col("views").cast("double") / total.cast("double")).alias("share"),
    )


def latest_per_title(watch_history: DataFrame) -> DataFrame:
    """Each profile's latest record per title by time, then higher history_id.

    Undated records are ignored.  The choice is an aggregation of ``max(struct)``, so it
    is computed partially before the shuffle and is order-independent and idempotent.
    """
    latest = (
        watch_history.where(F.col("last_watched").isNotNull())
        .groupBy("profile_id", "content_id")
        .agg(F.max(F.struct("last_watched", "history_id", "progress_percentage")).alias("r"))
    )
    return latest.select(
        "profile_id", "content_id",
        F.col("r.history_id").alias("history_id"),
        F.col("r.last_watched").alias("last_watched"),
        F.col("r.progress_percentage").alias("progress_percentage"),
    )


def unfinished(latest: DataFrame) -> DataFrame:
    """Keep pairs whose chosen record stopped between 1% and 99%."""
    return latest.where(F.col("progress_percentage").between(1, 99))


def continue_watching(watch_history: DataFrame) -> DataFrame:
    """Titles each profile left unfinished: its latest record per title at 1-99% progress."""
    return unfinished(latest_per_title(watch_history))


def _progress_per_pair(watch_history: DataFrame, value) -> DataFrame:
    """Sum of a per-record value over distinct records per (profile, title)."""
    records = watch_history.select("history_id", "profile_id", "content_id", "progress_percentage").distinct()
    return records.groupBy("profile_id", "content_id").agg(F.sum(value).alias("units"))


def watch_time(watch_history: DataFrame, movies_shows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Minutes per profile, each record prorated by progress over the title's runtime.

    runtime x progress / 100 is summed as integers runtime x sum(progress) per
    (profile, title) and divided once, so the result does not depend on row order.
    """
    runtime = content_runtime(movies_shows, episodes)
    pairs = _progress_per_pair(watch_history, F.col("progress_percentage").cast("long"))
    return (
        pairs.join(runtime, "content_id")
        .groupBy("profile_id")
        .agg(F.sum(F.col("duration") * F.col("units")).alias("minutes_x100"))
        .select("profile_id", (F.col("minutes_x100").cast("double") / 100).alias("total_watch_time"))
    )


def watch_time_completed(watch_history: DataFrame, movies_shows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Minutes per profile from whole completions: runtime x (progress div 100).

    Integer division truncates toward zero.  Ordered by total descending with NULL first,
    then profile_id.
    """
    runtime = content_runtime(movies_shows, episodes)
    pairs = _progress_per_pair(watch_history, F.expr("CAST(progress_percentage DIV 100 AS BIGINT)"))
    return (
        pairs.join(runtime, "content_id")
        .groupBy("profile_id")
        .agg(F.sum(F.col("duration") * F.col("units")).alias("total_watch_time"))
        .orderBy(F.col("total_watch_time").desc_nulls_first(), F.asc("profile_id"))
    )


def watch_time_by_genre(
    watch_history: DataFrame,
    movies_shows: DataFrame,
    episodes: DataFrame,
    content_genres: DataFrame,
    genres: DataFrame,
) -> DataFrame:
    """Prorated minutes per genre_id; a record counts once in each genre of its title.

    Minutes are summed per title first (one row per title), then spread over the title's
    links.  Genre ids missing from ``genres`` keep a NULL name.
    """
    runtime = content_runtime(movies_shows, episodes)
    records = watch_history.select("history_id", "content_id", "progress_percentage").distinct()
    per_title = records.groupBy("content_id").agg(
        F.sum(F.col("progress_percentage").cast("long")).alias("units")
    )
    minutes = per_title.join(runtime, "content_id").select(
        "content_id", (F.col("duration") * F.col("units")).alias("minutes_x100")
    )
    return (
        minutes.join(distinct_links(content_genres), "content_id")
        .groupBy("genre_id")
        .agg(F.sum("minutes_x100").alias("minutes_x100"))
        .join(genres.select("genre_id", "genre_name").dropDuplicates(["genre_id"]), "genre_id", "left")
        .select(
            "genre_id", "genre_name",
            (F.col("minutes_x100").cast("double") / 100).alias("total_watch_time"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the tables registered as views under their own names.
# Parameterised texts take ``str.format`` fields.
# ---------------------------------------------------------------------------

_RUNTIME_CTE = """
runtime AS (
  SELECT content_id, CAST(SUM(duration) AS BIGINT) AS duration FROM (
    SELECT content_id, duration FROM (SELECT DISTINCT content_id, duration FROM movies_shows)
    UNION ALL SELECT content_id, duration FROM episodes) u
  GROUP BY content_id)
"""

CONTENT_RUNTIME_SQL = "WITH " + _RUNTIME_CTE + "SELECT content_id, duration FROM runtime"

CONTENT_WATCH_COUNTS_SQL = """
SELECT content_id, COUNT(DISTINCT history_id) AS watch_count FROM watch_history GROUP BY content_id
"""

TOP_CONTENT_SQL = """
SELECT content_id, COUNT(DISTINCT history_id) AS watch_count FROM watch_history
GROUP BY content_id ORDER BY watch_count DESC, content_id LIMIT {k}
"""

TOP_CONTENT_BY_TYPE_SQL = """
WITH c AS (SELECT content_id, COUNT(DISTINCT history_id) AS watch_count FROM watch_history GROUP BY 1),
t AS (SELECT DISTINCT content_id, title, content_type FROM movies_shows),
r AS (SELECT t.content_type, c.content_id, t.title, c.watch_count,
             ROW_NUMBER() OVER (PARTITION BY t.content_type ORDER BY c.watch_count DESC, c.content_id) AS rn
      FROM c JOIN t ON c.content_id = t.content_id WHERE t.content_type IN ('movie', 'tv_show'))
SELECT content_type, CAST(rn AS INTEGER) AS rank, content_id, title, watch_count FROM r WHERE rn <= {k}
"""

_GENRE_PAIRS_CTE = """
c AS (SELECT content_id, COUNT(DISTINCT history_id) AS watch_count FROM watch_history GROUP BY 1),
l AS (SELECT DISTINCT content_id, genre_id FROM content_genres),
p AS (SELECT l.genre_id, CAST(SUM(c.watch_count) AS BIGINT) AS watch_count
      FROM c JOIN l ON c.content_id = l.content_id GROUP BY l.genre_id)
"""

GENRE_WATCH_COUNTS_SQL = "WITH " + _GENRE_PAIRS_CTE + """
SELECT g.genre_name, CAST(SUM(p.watch_count) AS BIGINT) AS watch_count
FROM p JOIN genres g ON p.genre_id = g.genre_id GROUP BY g.genre_name
"""

TOP_GENRES_SQL = "WITH " + _GENRE_PAIRS_CTE + """
SELECT genre_id, watch_count FROM p ORDER BY watch_count DESC, genre_id LIMIT {k}
"""

TRENDING_TOP_SQL = """
WITH c AS (SELECT content_id, COUNT(DISTINCT history_id) AS n FROM watch_history
           WHERE last_watched {op} TIMESTAMP '{cutoff}' GROUP BY 1),
t AS (SELECT DISTINCT content_id, title FROM movies_shows)
SELECT t.title, CAST(SUM(c.n) AS BIGINT) AS watch_count FROM c JOIN t ON c.content_id = t.content_id
GROUP BY t.title ORDER BY watch_count DESC, t.title LIMIT {k}
"""

TRENDING_COUNTS_SQL = """
WITH c AS (SELECT content_id, COUNT(DISTINCT history_id) AS n FROM watch_history
           WHERE last_watched {op} TIMESTAMP '{cutoff}' GROUP BY 1),
t AS (SELECT DISTINCT content_id, title FROM movies_shows)
SELECT t.title, CAST(SUM(c.n) AS BIGINT) AS watch_count FROM c JOIN t ON c.content_id = t.content_id
GROUP BY t.title
"""

TOP_RATED_SQL = """
WITH r AS (SELECT DISTINCT rating_id, content_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5)
SELECT content_id, AVG(rating) AS avg_rating, COUNT(*) AS rating_count FROM r GROUP BY content_id
HAVING COUNT(*) >= {min_ratings} ORDER BY avg_rating DESC, rating_count DESC, content_id LIMIT {k}
"""

TITLE_SCORECARD_SQL = """
WITH t AS (SELECT DISTINCT content_id, title, content_type FROM movies_shows),
v AS (SELECT content_id, COUNT(DISTINCT profile_id) AS viewers,
             COUNT(DISTINCT profile_id) FILTER (WHERE progress_percentage = 100) AS completed
      FROM watch_history GROUP BY content_id),
r AS (SELECT content_id, AVG(rating) AS mean, COUNT(*) AS n
      FROM (SELECT DISTINCT rating_id, content_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5) x GROUP BY content_id),
k AS (SELECT t.content_id, ROW_NUMBER() OVER (PARTITION BY t.content_type ORDER BY r.mean DESC, r.n DESC, t.content_id) AS place
      FROM t JOIN r ON t.content_id = r.content_id WHERE r.n >= {min_ratings} AND t.content_type IN ('movie', 'tv_show'))
SELECT t.content_id, t.title, t.content_type, COALESCE(v.viewers, 0) AS viewers, COALESCE(v.completed, 0) AS completed_viewers,
       CASE WHEN v.viewers > 0 THEN v.completed / CAST(v.viewers AS DOUBLE) END AS completion_rate,
       COALESCE(r.n, 0) AS rating_count, r.mean AS avg_rating, CAST(k.place AS INTEGER) AS rating_rank
FROM t LEFT JOIN v ON t.content_id = v.content_id LEFT JOIN r ON t.content_id = r.content_id
       LEFT JOIN k ON t.content_id = k.content_id
"""

GENRE_PREFERENCES_SQL = """
WITH rec AS (SELECT DISTINCT history_id, profile_id, content_id FROM watch_history),
l AS (SELECT DISTINCT content_id, genre_id FROM content_genres),
p AS (SELECT r.profile_id, l.genre_id, COUNT(*) AS views FROM rec r JOIN l ON r.content_id = l.content_id
      GROUP BY 1, 2)
SELECT profile_id, genre_id, views,
       CAST(views AS DOUBLE) / CAST(SUM(views) OVER (PARTITION BY profile_id) AS DOUBLE) AS share FROM p
"""

CONTINUE_WATCHING_SQL = """
SELECT profile_id, content_id, history_id, last_watched, progress_percentage FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY profile_id, content_id
                               ORDER BY last_watched DESC, history_id DESC) AS rn
  FROM watch_history WHERE last_watched IS NOT NULL) x
WHERE rn = 1 AND progress_percentage BETWEEN 1 AND 99
"""

WATCH_TIME_SQL = "WITH " + _RUNTIME_CTE + """,
rec AS (SELECT DISTINCT history_id, profile_id, content_id, progress_percentage FROM watch_history)
SELECT r.profile_id, CAST(SUM(rt.duration * r.progress_percentage) AS DOUBLE) / 100 AS total_watch_time
FROM rec r JOIN runtime rt ON r.content_id = rt.content_id GROUP BY r.profile_id
"""

WATCH_TIME_COMPLETED_SQL = "WITH " + _RUNTIME_CTE + """,
rec AS (SELECT DISTINCT history_id, profile_id, content_id, progress_percentage FROM watch_history)
SELECT r.profile_id, CAST(SUM(rt.duration * (r.progress_percentage // 100)) AS BIGINT) AS total_watch_time
FROM rec r JOIN runtime rt ON r.content_id = rt.content_id GROUP BY r.profile_id
ORDER BY total_watch_time DESC NULLS FIRST, r.profile_id
"""

WATCH_TIME_BY_GENRE_SQL = "WITH " + _RUNTIME_CTE + """,
rec AS (SELECT DISTINCT history_id, profile_id, content_id, progress_percentage FROM watch_history),
l AS (SELECT DISTINCT content_id, genre_id FROM content_genres),
v AS (SELECT l.genre_id, rt.duration * r.progress_percentage AS m
      FROM rec r JOIN runtime rt ON r.content_id = rt.content_id JOIN l ON r.content_id = l.content_id)
SELECT v.genre_id, g.genre_name, CAST(SUM(v.m) AS DOUBLE) / 100 AS total_watch_time
FROM v LEFT JOIN genres g ON v.genre_id = g.genre_id GROUP BY v.genre_id, g.genre_name
"""


def trending_sql(as_of: dt.date | str, days: int = 7, k: int | None = 10, inclusive: bool = True) -> str:
    """Reference SQL of :func:`trending_titles` for the given parameters."""
    cutoff = lookback_start(as_of, days).strftime("%Y-%m-%d %H:%M:%S")
    op = ">=" if inclusive else ">"
    if k is None:
        return TRENDING_COUNTS_SQL.format(op=op, cutoff=cutoff)
    return TRENDING_TOP_SQL.format(op=op, cutoff=cutoff, k=k)
