"""Streaming versions of the viewing metrics.

Viewing records arrive as Parquet files in a folder.  Records can be days late and
repeated deliveries can follow thousands of rows later, so none of these queries sets a
watermark: no late record is ever dropped, and state is kept for every key seen.  That
state (distinct (day, profile) pairs, distinct history ids) grows with the data, so it is kept
in RocksDB, on the executors' local disks and in the checkpoint folder instead of their heaps.

Results are kept as tables of changes: a micro-batch only appends the rows it updates, and
reading a table takes the latest row of each key.  No file is ever replaced, so a stop at any
moment loses nothing, and a micro-batch that is replayed after a failure, even one that had
written part of its rows, repeats changes that say the same.

Every ``BATCHES_A_FOLDER`` batches the counts go on in a new folder, which begins with the latest
row of each key.  Reading looks at the last whole folder only, so it costs as much after a year of
batches as after a day.  Earlier folders are never read again and can be left to expire.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelmetrics.functions.periods import day
from reelmetrics.operators.maintenance import merge_resume_state, read_resume_table
from reelmetrics.schema import TABLE_SCHEMAS
from reelmetrics.session import written_folders
from reelmetrics.sources.parquet import conform_schema

#: Batches whose changes share a folder.  A table that is being kept must go on with the same number.
BATCHES_A_FOLDER = 100

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def watch_history_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None,
    stored_as: StructType | None = None,
) -> DataFrame:
    """Viewing records read as a stream from Parquet files in ``folder`` matching ``file_glob``.

    ``stored_as`` is the schema of the files, if their columns have other types than declared.
    """
    reader = spark.readStream.schema(stored_as or TABLE_SCHEMAS["watch_history"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform_schema(reader.parquet(folder), "watch_history")


def _append_changes(table_path: str, key: str, value: str):
    """A foreachBatch function that adds the updated rows, marked with the number of their batch."""

    def append(updates: DataFrame, batch_id: int) -> None:
        folder, place = divmod(batch_id, BATCHES_A_FOLDER)
        changes = updates.select(key, value, F.lit(batch_id).alias("batch"))
        if folder and not place:
            earlier = updates.sparkSession.read.parquet(f"{table_path}/{folder - 1}")
            changes = changes.unionAll(
                earlier.groupBy(key).agg(F.max_by(value, "batch").alias(value), F.max("batch").alias("batch")))
        changes.write.mode("append").parquet(f"{table_path}/{folder}")

    return append


def _latest(spark: SparkSession, table_path: str, key: str, value: str) -> DataFrame:
    """The value of each key after the last batch that changed it."""
    last = max(map(int, written_folders(spark, table_path)), default=0)
    return spark.read.parquet(f"{table_path}/{last}").groupBy(key).agg(F.max_by(value, "batch").alias(value))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session names another store.

    A stream that goes on from a checkpoint keeps the store it began with.
    """
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_dau_stream(
    records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep daily active viewers current in the table at ``table_path``.

    Distinct (day, profile) pairs are kept in state; each micro-batch emits the new count
    of every day it touched.
    """
    counts = (
        records.select(day("last_watched").alias("watch_date"), "profile_id")
        .dropDuplicates(["watch_date", "profile_id"])
        .groupBy("watch_date")
        .agg(F.count("*").alias("active_users"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_changes(table_path, "watch_date", "active_users"))
    with _state_on_disk(records.sparkSession):
        return _run(writer, checkpoint, available_now)


def start_content_watch_counts_stream(
    records: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-title viewing counts current; a repeated delivery of a history_id counts once."""
    counts = (
        records.select("history_id", "content_id")
        .dropDuplicates(["history_id"])
        .groupBy("content_id")
        .agg(F.count("*").alias("watch_count"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_append_changes(table_path, "content_id", "watch_count"))
    with _state_on_disk(records.sparkSession):
        return _run(writer, checkpoint, available_now)


def start_continue_watching_stream(
    records: DataFrame, state_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the resume table from the record stream.

    A pair's latest record by time and id counts, whatever batch it came in; a late record
    therefore never replaces newer progress, and a replayed micro-batch changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_resume_state(state_path, batch)

    writer = records.writeStream.foreachBatch(merge)
    return _run(writer, checkpoint, available_now)


def read_dau_table(spark: SparkSession, table_path: str) -> DataFrame:
    return _latest(spark, table_path, "watch_date", "active_users")


def read_content_watch_counts_table(spark: SparkSession, table_path: str) -> DataFrame:
    return _latest(spark, table_path, "content_id", "watch_count")


def read_continue_watching_table(spark: SparkSession, state_path: str) -> DataFrame:
    return read_resume_table(spark, state_path)
