"""Table maintenance on immutable Parquet tables: dedupe, defaults, keys, loads, deletes, merges.

Parquet has no DELETE, MERGE, identity column or default, so each operation returns new
DataFrames and writes them to a new location (or replaces whole partitions); nothing is
written over a path that the same plan still reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.periods import day, ntz_literal
from reelmetrics.operators.content import latest_per_title, unfinished
from reelmetrics.operators.keys import LARGEST_BROADCAST, dense_ids
from reelmetrics.schema import PRIMARY_KEYS, TABLE_SCHEMAS, cascades_from, restrictions_on
from reelmetrics.session import is_written, stored

WATCH_COLUMNS = [f.name for f in TABLE_SCHEMAS["watch_history"].fields]


def dedupe_watch_history(watch_history: DataFrame) -> DataFrame:
    """One row per history_id; repeated deliveries are exact copies.  Idempotent."""
    return watch_history.dropDuplicates(["history_id"]).select(*WATCH_COLUMNS)


def apply_defaults(batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Fill an omitted last_watched column with the load time; an explicit NULL stays NULL."""
    if "last_watched" not in batch.columns:
        batch = batch.withColumn("last_watched", ntz_literal(now))
    cols = [c for c in WATCH_COLUMNS if c in batch.columns]
    return batch.select(*cols)


def assign_keys(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Give new viewing records ids m+1..m+n after the largest existing history_id m.

    Ids follow last_watched, profile_id, content_id, progress_percentage ascending with
    NULLs first, and do not depend on partitioning.
    """
    top = existing.agg(F.coalesce(F.max("history_id"), F.lit(0)).alias("_m"))
    m = top.first()["_m"]
    order = [F.col(c).asc_nulls_first() for c in ("last_watched", "profile_id", "content_id", "progress_percentage")]
    ids = dense_ids(batch.drop("history_id") if "history_id" in batch.columns else batch, order, "history_id", int(m) + 1)
    return ids.select(*WATCH_COLUMNS)


def incremental_watch_load(
    spark: SparkSession, target_path: str, batch: DataFrame, now: dt.datetime, load_id: str, staging: str
) -> DataFrame:
    """Append a batch of new viewing records to the stored table and return the new rows.

    Omitted times are filled with ``now`` and ids continue after the current maximum.  The rows
    are first written with their final ids to the folder ``load_id`` in ``staging``.  A load that
    stopped at any moment, also while its files were being published, is run again with the same
    ``load_id``: it takes the staged rows and adds those that the table lacks, so each is there
    once.  Loads of a table run one at a time, and one that stopped is finished before the next.
    """
    staged = f"{staging.rstrip('/')}/{load_id}"
    if not is_written(spark, staged):
        rows = assign_keys(spark.read.parquet(target_path), apply_defaults(batch, now))
        rows.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(TABLE_SCHEMAS["watch_history"]).parquet(staged)
    first, last = rows.agg(F.min("history_id"), F.max("history_id")).first()
    if first is not None:
        # Nothing but the new ids is read: the bounds skip all older files.
        published = spark.read.parquet(target_path).where(F.col("history_id").between(first, last)).select("history_id")
        rows.join(published, "history_id", "left_anti").select(*WATCH_COLUMNS).write.mode("append").parquet(target_path)
    return rows


def _key_frame(keys: DataFrame, name: str) -> DataFrame:
    return keys.select(F.col(keys.columns[0]).alias(name)).distinct()


def _with_keys(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among the keys, with the columns in their stored order."""
    return table.join(keys, column, "left_semi").select(*table.columns)


def _without_keys(table: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The other rows, with the columns in their stored order."""
    return table.join(keys, column, "left_anti").select(*table.columns)


def cascade_delete(
    tables: Mapping[str, DataFrame], root: str, keys: DataFrame
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Remove root rows with the given keys and every row reached along cascading references.

    Returns (remaining, removed): for every table on the root's cascade paths, the rows
    that stay and the rows that go.  Only rows that exist are followed, so a key without a
    root row removes nothing.  Every step is a semi or anti join against a distinct key
    set, never a row-by-row lookup.
    """
    key = PRIMARY_KEYS[root][0]
    root_keys = _key_frame(keys, key)
    removed = {root: _with_keys(tables[root], root_keys, key)}
    remaining = {root: _without_keys(tables[root], root_keys, key)}
    frontier = [root]
    while frontier:
        parent = frontier.pop(0)
        for ref in cascades_from(parent):
            if ref.child in removed:
                raise ValueError(f"{ref.child} is reached from {root} along more than one path")
            gone = removed[parent].select(F.col(ref.key).alias(ref.column)).distinct()
            removed[ref.child] = _with_keys(tables[ref.child], gone, ref.column)
            remaining[ref.child] = _without_keys(tables[ref.child], gone, ref.column)
            frontier.append(ref.child)
    return remaining, removed


def blocked_deletes(subscriptions: DataFrame, root: str, keys: DataFrame) -> DataFrame:
    """Subscription rows that forbid deleting the given accounts or plans, repeats kept."""
    refs = [r for r in restrictions_on(root) if r.child == "subscriptions"]
    if not refs:
        raise ValueError(f"no subscriptions reference restricts deletes from {root}")
    ref = refs[0]
    return _with_keys(subscriptions, _key_frame(keys, ref.column), ref.column)


def delete_accounts(
    tables: Mapping[str, DataFrame], account_ids: DataFrame
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete accounts with their profiles, viewing records and ratings.

    An account with any subscription is blocked and nothing of it changes; an id without
    an account row is absent.  Returns the per-id outcome with the number of rows removed
    across the four tables, and the four remaining tables.
    """
    users, profiles = tables["users"], tables["profiles"]
    wh, ratings, subs = tables["watch_history"], tables["ratings"], tables["subscriptions"]
    per_profile = wh.select("profile_id").unionByName(ratings.select("profile_id")).groupBy("profile_id").agg(F.count("*").alias("n"))
    records = per_profile.join(profiles.select("profile_id", "user_id").distinct().hint("merge"), "profile_id")

    def found(rows: DataFrame, what: str, n=F.lit(1)) -> DataFrame:
        return rows.where("user_id is not null").select("user_id", F.lit(what).alias("what"), n.cast("long").alias("n"))

    # All that is known of an account meets in one aggregation, which is combined map-side.
    requests = account_ids.select(F.col(account_ids.columns[0]).alias("user_id"), F.lit("request").alias("what"), F.lit(0).cast("long").alias("n"))
    facts = (
        requests.unionByName(found(subs, "subscription")).unionByName(found(users, "account"))
        .unionByName(found(profiles, "profile")).unionByName(found(records, "record", F.col("n")))
    )
    has = lambda what: F.max(F.col("what") == what)
    outcome = stored(
        facts.groupBy("user_id").agg(
            has("request").alias("requested"), has("subscription").alias("blocked"), has("account").alias("present"),
            F.sum(F.when(F.col("what") != "subscription", F.col("n"))).alias("n"))
        .where("requested")
        .select("user_id", F.when(F.col("blocked"), "blocked").when(F.col("present"), "deleted").otherwise("absent").alias("outcome"), "n")
        .select("user_id", "outcome", F.when(F.col("outcome") == "deleted", F.col("n")).otherwise(0).cast("long").alias("rows_removed")),
        "account-outcomes")

    deletable = outcome.where("outcome = 'deleted'").select("user_id")
    # Files of ids are small however many they hold, so the ids are counted.
    way = "broadcast" if deletable.count() <= LARGEST_BROADCAST else "merge"
    deletable = deletable.hint(way)
    gone_profiles = profiles.join(deletable, "user_id", "left_semi").select("profile_id").hint(way)
    remaining = {
        "users": _without_keys(users, deletable, "user_id"),
        "profiles": _without_keys(profiles, deletable, "user_id"),
        "watch_history": _without_keys(wh, gone_profiles, "profile_id"),
        "ratings": _without_keys(ratings, gone_profiles, "profile_id"),
    }
    return outcome, remaining


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The target unchanged plus, for each key new to it, the batch's first row with that key.

    The first row per key is a ``min_by`` aggregation (combined map-side), so a key
    repeated across much of the batch never lands whole in one task.
    """
    cols = target.columns
    firsts = batch.groupBy(*keys).agg(
        F.min_by(F.struct(*[c for c in cols if c not in keys]), F.col(order_col)).alias("_r")
    ) if len(cols) > len(keys) else batch.groupBy(*keys).agg(F.min(order_col).alias("_o"))
    if "_r" in firsts.columns:
        firsts = firsts.select(*keys, "_r.*")
    firsts = firsts.select(*cols)
    new = firsts.join(target.select(*keys).distinct(), keys, "left_anti")
    return target.unionByName(new)


def append_rows(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Add a batch to a stored table, keeping its rows and every batch row (repeats too)."""
    batch.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write each table to ``folder/<name>``, replacing it."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")


# ---------------------------------------------------------------------------
# Resume table kept by merge
# ---------------------------------------------------------------------------

def merge_resume_state(state_path: str, batch: DataFrame) -> None:
    """Merge a batch of viewing records into the stored resume state.

    The state is a table of changes: each batch appends its own latest record of every
    (profile, title), and reading takes the latest of all.  That is the same for batches in any
    order and for a batch merged twice, and nothing stored is ever replaced.  Writing costs as
    much as the batch; :func:`compact_resume_state` keeps reading cheap.
    """
    latest_per_title(batch).select(*WATCH_COLUMNS).write.mode("append").parquet(state_path)


def compact_resume_state(spark: SparkSession, state_path: str, new_path: str) -> None:
    """Write the state without superseded records to a new folder."""
    latest_per_title(spark.read.parquet(state_path)).select(*WATCH_COLUMNS).write.parquet(new_path)


def read_resume_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The resume list: pairs whose latest record stopped between 1% and 99%."""
    state = latest_per_title(spark.read.parquet(state_path))
    return unfinished(state).select("profile_id", "content_id", "history_id", "last_watched", "progress_percentage")


# ---------------------------------------------------------------------------
# Day-partitioned viewing table
# ---------------------------------------------------------------------------

def write_watch_history_by_day(watch_history: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write viewing records partitioned by calendar day, replacing the table.

    Rows are rebalanced by day first: Spark splits a busy day over several tasks and joins
    quiet ones, so a day gets few files however many tasks read the input.
    """
    (
        watch_history.withColumn("watch_date", day("last_watched"))
        .hint("rebalance", "watch_date")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("watch_date")
        .parquet(path)
    )


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per day partition of a table written by :func:`write_watch_history_by_day`."""
    return spark.read.parquet(path).groupBy("watch_date").agg(F.count("*").alias("row_count"))


# Reference SQL (DuckDB) over the tables registered as views under their own names.

DEDUPE_WATCH_HISTORY_SQL = "SELECT DISTINCT history_id, profile_id, content_id, last_watched, progress_percentage FROM watch_history"

WATCH_HISTORY_BY_DAY_SQL = """
SELECT CAST(last_watched AS DATE) AS watch_date, COUNT(*) AS row_count FROM watch_history GROUP BY 1
"""
