"""Title recommendations from genre preferences, star ratings and popularity.

A title's worth is its mean rating, drawn towards the mean of all ratings while it has few,
times the logarithm of its viewing records.  To a profile a title is worth that times the share
of the profile's viewing that falls into the title's genre (the best one, if it has several).
Titles of other genres count with a small share, so a profile without tagged viewing gets
generally liked titles.

No profile-by-title product is formed.  Of a genre's ranked titles a profile can have seen at
most w, w being the titles it watched or rated there, so the first k + w hold its k best unseen
ones, and the k best over all genres are among those.  Each profile asks for exactly these places
of the lists, by an equality join: its work is bounded by its own history, not by the busiest
profile's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.operators.content import content_watch_counts, distinct_links, genre_preferences, title_ratings
from reelmetrics.operators.keys import ranks_within
from reelmetrics.session import stored

#: Stands for the list of all titles, and the share that this list has in every profile's taste.
ANY_GENRE, ANY_SHARE = -1, 0.05
#: Ratings at the overall mean that every title is taken to have besides its own.
PRIOR_RATINGS = 5


def title_worth(watch_history: DataFrame, ratings: DataFrame, content_genres: DataFrame) -> DataFrame:
    """``content_id`` and ``worth`` of every title that was watched, rated or given a genre."""
    rated = title_ratings(ratings)
    total = rated.agg(F.sum(F.col("avg_rating") * F.col("rating_count")) / F.sum("rating_count")).first()[0]
    prior = F.lit(total if total is not None else 3.0)
    n = F.coalesce("rating_count", F.lit(0))
    stars = (F.coalesce("avg_rating", F.lit(0)) * n + prior * PRIOR_RATINGS) / (n + PRIOR_RATINGS)
    return (
        content_watch_counts(watch_history).join(rated, "content_id", "full")
        .join(content_genres.select("content_id").distinct(), "content_id", "full")
        .where(F.col("content_id").isNotNull())
        .select("content_id", (stars * F.log1p(F.coalesce("watch_count", F.lit(0)))).alias("worth"))
    )


def recommend_titles(
    watch_history: DataFrame, ratings: DataFrame, content_genres: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` best titles that each profile has neither watched nor rated.

    Returns profile_id, rank 1..k, content_id and score, for every profile with a viewing record
    or a rating; ties go to the lower content_id.  A profile gets fewer only if fewer are unseen.
    """
    worth = stored(title_worth(watch_history, ratings, content_genres), "title-worth")
    any_genre = F.lit(ANY_GENRE).cast("long").alias("genre_id")
    links = distinct_links(content_genres).unionByName(worth.select("content_id", any_genre))
    seen = (
        watch_history.select("profile_id", "content_id")
        .unionByName(ratings.select("profile_id", "content_id"))
        .where("profile_id is not null and content_id is not null").distinct()
    )
    seen_there = seen.join(links, "content_id").groupBy("profile_id", "genre_id").agg(F.count("*").alias("w"))
    tastes = genre_preferences(watch_history, content_genres).select("profile_id", "genre_id", "share").unionByName(
        seen.select("profile_id", any_genre, F.lit(ANY_SHARE).alias("share")).distinct())
    asked = stored(
        tastes.join(seen_there, ["profile_id", "genre_id"], "left")
        .select("profile_id", "genre_id", "share", (F.coalesce("w", F.lit(0)) + k).alias("places")), "title-wishes")
    # Nobody asks for later places, so the lists are mostly short enough to be sent to every task.
    last = asked.agg(F.max("places")).first()[0] or 0
    places = stored(
        ranks_within(worth.join(links, "content_id"), "genre_id", [F.desc("worth"), F.asc("content_id")], "place")
        .where(F.col("place") <= last), "title-places")
    # Wishes meet by profile before they become many rows.  Of these only as many go on as the profile
    # has seen and k more, which hold its k best unseen titles.
    best = Window.partitionBy("profile_id").orderBy(F.desc("score"), F.asc("content_id"))
    wanted = asked.withColumn("most", F.max("places").over(Window.partitionBy("profile_id"))).select(
        "profile_id", "genre_id", "share", "most", F.explode(F.sequence(F.lit(1).cast("long"), "places")).alias("place"))
    candidates = (
        wanted.join(places, ["genre_id", "place"])
        .groupBy("profile_id", "content_id").agg(F.max(F.col("share") * F.col("worth")).alias("score"), F.max("most").alias("most"))
        .withColumn("place", F.row_number().over(best)).where("place <= most")
        .join(seen, ["profile_id", "content_id"], "left_anti")
    )
    return (
        candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("profile_id", F.col("rank").cast("int"), "content_id", "score")
    )
