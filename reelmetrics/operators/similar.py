"""Titles that the same profiles like, from star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Titles in a block of a profile's liked titles; a tile pairs two blocks.
BLOCK = 300


def liked_titles(ratings: DataFrame, least: int = 4) -> DataFrame:
    """Distinct ``profile_id`` and ``content_id`` whose latest valid rating is ``least`` stars or more."""
    return (
        ratings.where("rating between 1 and 5").groupBy("profile_id", "content_id")
        .agg(F.max_by("rating", "rating_id").alias("rating")).where(F.col("rating") >= least)
        .select("profile_id", "content_id")
    )


def _pairs_in_common(likes: DataFrame, block: int) -> DataFrame:
    """How many profiles like both of two titles: ``low``, ``high`` (ids) and ``common``.

    A profile's titles are cut into blocks, and every pair of its blocks is a tile, a row of its own.
    Tiles are dealt out evenly before their pairs are formed, so a profile that likes very many
    titles keeps many tasks busy.  Pairs are counted before they are shuffled.
    """
    sizes = likes.groupBy("profile_id").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("titles"))
    blocks = (
        likes.join(sizes.where("titles > 1"), "profile_id")
        .groupBy("profile_id", "blocks", F.pmod(F.xxhash64("content_id"), F.col("blocks")).alias("own"))
        .agg(F.collect_list("content_id").alias("titles"))
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = (
        blocks.select("profile_id", "own", "titles", other.alias("other"))
        .groupBy("profile_id", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("titles").alias("sides"))
        .where((F.col("a") == F.col("b")) | (F.size("sides") == 2))
    )
    return (
        tiles.select("a", "b", F.explode(F.element_at("sides", 1)).alias("x"), F.element_at("sides", -1).alias("others"))
        .select("a", "b", "x", F.explode("others").alias("y"))
        .where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
        .groupBy(F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high")).agg(F.count("*").alias("common"))
    )


def similar_titles(ratings: DataFrame, k: int = 10, min_common: int = 2, block: int = BLOCK) -> DataFrame:
    """The ``k`` titles most similar to each title, by the profiles that like both.

    A profile likes a title if its latest valid rating is 4 or 5.  ``similarity`` is the share of the
    profiles liking at least one of two titles that like both; ties go to more common profiles, then
    the lower id.  Titles that fewer than ``min_common`` profiles like can't be in any pair and are
    left out before pairs are formed.
    """
    likes = liked_titles(ratings)
    counts = likes.groupBy("content_id").agg(F.count("*").alias("likes")).where(F.col("likes") >= min_common)
    pairs = _pairs_in_common(likes.join(counts.select("content_id"), "content_id", "left_semi"), block).where(F.col("common") >= min_common)
    scored = (
        pairs.join(counts.toDF("low", "low_likes"), "low").join(counts.toDF("high", "high_likes"), "high")
        .withColumn("similarity", F.col("common") / (F.col("low_likes") + F.col("high_likes") - F.col("common")))
    )
    sides = F.array(*(F.struct(F.col(a).alias("content_id"), F.col(b).alias("similar_content_id")) for a, b in (("low", "high"), ("high", "low"))))
    best = Window.partitionBy("content_id").orderBy(F.desc("similarity"), F.desc("common"), "similar_content_id")
    return (
        scored.select(F.explode(sides).alias("pair"), "common", "similarity").select("pair.*", "common", "similarity")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("content_id", "rank", "similar_content_id", F.col("common").alias("common_profiles"), "similarity")
    )


SIMILAR_TITLES_SQL = """
WITH latest AS (
  SELECT profile_id, content_id, arg_max(rating, rating_id) AS rating FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1, 2),
likes AS (SELECT profile_id, content_id FROM latest WHERE rating >= 4),
n AS (SELECT content_id, COUNT(*) AS n FROM likes GROUP BY 1),
pairs AS (
  SELECT a.content_id AS x, b.content_id AS y, COUNT(*) AS common FROM likes a JOIN likes b
  ON a.profile_id = b.profile_id AND a.content_id <> b.content_id GROUP BY 1, 2 HAVING COUNT(*) >= {min_common}),
scored AS (
  SELECT x, y, common, common / CAST(nx.n + ny.n - common AS DOUBLE) AS similarity
  FROM pairs JOIN n nx ON nx.content_id = x JOIN n ny ON ny.content_id = y)
SELECT x AS content_id, ROW_NUMBER() OVER (PARTITION BY x ORDER BY similarity DESC, common DESC, y) AS rank,
       y AS similar_content_id, common AS common_profiles, similarity
FROM scored QUALIFY rank <= {k}
"""
