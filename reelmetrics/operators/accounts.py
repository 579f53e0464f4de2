"""Accounts that probably belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.components import connected_components
from reelmetrics.operators.keys import LARGEST_BROADCAST
from reelmetrics.session import stored

ADDRESSES_A_TASK = 50_000


def _near_addresses(addresses: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``addresses`` (``address``, ``user_id``) one edit apart.

    Every address is filed under itself and under all its forms with one character deleted.  Those that
    lose the same form by deleting the same place differ there alone; one that becomes another's
    whole address has one character more.  Each file links its members to its first one, so a file of
    any size gives no more links than it has members, and no two addresses are compared.
    """
    places = F.sequence(F.lit(1), F.length("address"))
    shorter = lambda at: F.concat(F.substring("address", F.lit(1), at - 1), F.substring(F.col("address"), at + 1, F.length("address")))
    # Place 0 collects an address and those that are longer by one character.
    forms = F.concat(
        F.array(F.struct(F.col("address").alias("form"), F.lit(0).alias("place"), F.lit(True).alias("whole"))),
        F.transform(places, lambda at: F.struct(shorter(at).alias("form"), at.alias("place"), F.lit(False).alias("whole"))),
        F.transform(places, lambda at: F.struct(shorter(at).alias("form"), F.lit(0).alias("place"), F.lit(False).alias("whole"))),
    )
    # A form is filed once, also if deleting either of two equal characters gives it.
    filed = addresses.select("user_id", F.inline(F.array_distinct(forms))).withColumn("hash", F.xxhash64("form", "place"))
    # Most files have one member or link nothing.  Numbers find the others, so that only those are moved as text.
    links = F.max(F.col("whole") | (F.col("place") > 0))
    shared = stored(
        filed.groupBy("hash").agg(F.count("*").alias("n"), links.alias("links")).where("n > 1 and links").select("hash"), "shared-forms")
    way = "broadcast" if shared.count() <= LARGEST_BROADCAST else "merge"
    filed = stored(filed.join(shared.hint(way), "hash", "left_semi").drop("hash"), "filed-addresses")
    files = (
        filed.groupBy("form", "place").agg(
            F.count("*").alias("members"), F.min("user_id").alias("first"), F.min(F.when(F.col("whole"), F.col("user_id"))).alias("owner"))
        .where("members > 1 and (place > 0 or owner is not null)")
        .select("form", "place", F.coalesce("owner", "first").alias("b"))
    )
    return filed.join(files, ["form", "place"]).select(F.col("user_id").alias("a"), "b").where("a != b")


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Groups of accounts whose addresses are equal or differ by one character, directly or through others.

    Addresses are compared without surrounding spaces and in lower case; an empty one matches none.
    Returns ``user_id``, ``group_id`` (the lowest id of the group) and ``group_size``, for groups of two or more.
    """
    accounts = users.select("user_id", F.lower(F.trim("email")).alias("address")).where("address != ''").distinct()
    accounts = stored(accounts, "addresses")
    addresses = accounts.groupBy("address").agg(F.min("user_id").alias("user_id"))
    # An address has some fifty forms, so a task gets fewer of them than their own size suggests.
    spread = addresses.repartition(accounts.count() // ADDRESSES_A_TASK + 1, "address")
    same = accounts.join(addresses.withColumnRenamed("user_id", "b"), "address").select(F.col("user_id").alias("a"), "b").where("a != b")
    members = connected_components(same.union(_near_addresses(spread)))
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    return members.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size")


DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE accounts AS (SELECT DISTINCT user_id, lower(trim(email, ' ')) AS address FROM users WHERE trim(email, ' ') <> ''),
links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM accounts a JOIN accounts b
  ON abs(length(a.address) - length(b.address)) <= 1 AND a.user_id <> b.user_id
  AND (a.address = b.address
       -- What lies between the common beginning and end is at most one character.
       OR EXISTS (SELECT 1 FROM range(1, CAST(greatest(length(a.address), length(b.address)) + 1 AS BIGINT)) AS r(i)
                  WHERE substr(a.address, 1, i - 1) = substr(b.address, 1, i - 1)
                  AND (substr(a.address, i + 1) = substr(b.address, i + 1) OR substr(a.address, i + 1) = substr(b.address, i)
                       OR substr(a.address, i) = substr(b.address, i + 1))))),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS user_id, least(a, MIN(b)) AS group_id FROM reached GROUP BY a)
SELECT user_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
