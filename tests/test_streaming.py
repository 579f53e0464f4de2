"""Streaming jobs fed file by file, stopped and restarted, equal the batch metrics."""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelmetrics import jobs
from reelmetrics.operators import content, engagement
from reelmetrics.schema import TABLE_SCHEMAS
from reelmetrics.sources.parquet import read_table
from reelmetrics.streaming import viewing


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_restart_matches_batch(spark, data_root, scratch):
    wh = read_table(spark, f"{data_root}/odd", "watch_history")
    rows = wh.withColumn("_b", F.pmod(F.xxhash64("history_id", "last_watched"), F.lit(3)))
    src = f"{scratch}/src"
    # First two files arrive, the streams stop, the third file arrives, the streams restart.
    for b in (0, 1):
        rows.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{src}/f{b}")
    jobs = {
        "dau": (viewing.start_dau_stream, viewing.read_dau_table),
        "counts": (viewing.start_content_watch_counts_stream, viewing.read_content_watch_counts_table),
        "resume": (viewing.start_continue_watching_stream, viewing.read_continue_watching_table),
    }

    def run_all():
        for name, (start, _) in jobs.items():
            stream = spark.readStream.schema(wh.schema).option("recursiveFileLookup", "true").option(
                "maxFilesPerTrigger", "1").parquet(src)
            start(stream, f"{scratch}/{name}/table", f"{scratch}/{name}/ck").awaitTermination()

    run_all()
    rows.where(F.col("_b") == 2).drop("_b").coalesce(1).write.parquet(f"{src}/f2")
    run_all()
    run_all()
    assert _sorted(viewing.read_dau_table(spark, f"{scratch}/dau/table")) == _sorted(
        engagement.daily_active_viewers(wh))
    assert _sorted(viewing.read_content_watch_counts_table(spark, f"{scratch}/counts/table")) == _sorted(
        content.content_watch_counts(wh))
    assert _sorted(viewing.read_continue_watching_table(spark, f"{scratch}/resume/table")) == _sorted(
        content.continue_watching(wh))


def test_a_write_that_fails_half_way_loses_and_doubles_nothing(spark, data_root, scratch, monkeypatch):
    wh = read_table(spark, f"{data_root}/odd", "watch_history")
    rows = wh.withColumn("_b", F.pmod(F.xxhash64("history_id"), F.lit(3)))
    for b in range(3):
        rows.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{scratch}/src/f{b}")
    jobs = (
        (viewing.start_dau_stream, viewing.read_dau_table, engagement.daily_active_viewers),
        (viewing.start_content_watch_counts_stream, viewing.read_content_watch_counts_table, content.content_watch_counts),
        (viewing.start_continue_watching_stream, viewing.read_continue_watching_table, content.continue_watching),
    )
    write = DataFrameWriter.parquet
    for i, (start, read, batch_result) in enumerate(jobs):
        writes = []

        def half_of_the_second(writer, path, *args, **kwargs):
            writes.append(path)
            if len(writes) == 2:
                write(writer._df.sample(0.5, seed=1).write.mode("append"), path)
                raise OSError("the disk is gone")
            return write(writer, path, *args, **kwargs)

        def run():
            stream = spark.readStream.schema(wh.schema).option("recursiveFileLookup", "true").option(
                "maxFilesPerTrigger", "1").parquet(f"{scratch}/src")
            start(stream, f"{scratch}/{i}/table", f"{scratch}/{i}/ck").awaitTermination()

        monkeypatch.setattr(DataFrameWriter, "parquet", half_of_the_second)
        with pytest.raises(StreamingQueryException):
            run()
        monkeypatch.undo()
        run()
        assert _sorted(read(spark, f"{scratch}/{i}/table")) == _sorted(batch_result(wh))


def test_reading_stays_cheap_after_many_batches(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(viewing, "BATCHES_A_FOLDER", 3)
    wh = read_table(spark, f"{data_root}/odd", "watch_history")
    wh.repartition(8, "history_id", "last_watched").write.parquet(f"{scratch}/src")
    files = len(spark.read.parquet(f"{scratch}/src").inputFiles())
    jobs = (
        (viewing.start_dau_stream, viewing.read_dau_table, engagement.daily_active_viewers),
        (viewing.start_content_watch_counts_stream, viewing.read_content_watch_counts_table, content.content_watch_counts),
    )
    for i, (start, read, batch_result) in enumerate(jobs):
        table = f"{scratch}/{i}/table"
        start(viewing.watch_history_stream(spark, f"{scratch}/src", max_files_per_trigger=1), table, f"{scratch}/{i}/ck").awaitTermination()
        assert _sorted(read(spark, table)) == _sorted(batch_result(wh))
        last = (files - 1) // 3
        assert last >= 2 and {f.split("/")[-2] for f in read(spark, table).inputFiles()} == {str(last)}
        # A folder whose first batch has not been finished isn't looked at.
        spark.read.parquet(f"{table}/{last}").limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/{last + 1}")
        assert _sorted(read(spark, table)) == _sorted(batch_result(wh))


def test_stream_jobs_read_a_table_of_several_files(spark, data_root, scratch):
    wh = read_table(spark, f"{data_root}/odd", "watch_history")
    wh.repartition(3).write.parquet(f"{scratch}/watch_history.parquet")
    for source in (scratch, f"{data_root}/odd"):
        assert _sorted(jobs.dau_stream(spark, source)) == _sorted(engagement.daily_active_viewers(wh))
        assert _sorted(jobs.content_watch_counts_stream(spark, source)) == _sorted(content.content_watch_counts(wh))
        assert _sorted(jobs.continue_watching_stream(spark, source)) == _sorted(content.continue_watching(wh))


def _few_records(spark):
    day = dt.datetime(2026, 5, 1)
    return spark.createDataFrame(
        [(i, i % 5, i % 3, day + dt.timedelta(hours=7 * i), i % 101) for i in range(60)], TABLE_SCHEMAS["watch_history"])


def test_resume_stream_reads_columns_stored_in_other_types(spark, scratch):
    wh = _few_records(spark)
    wh.withColumns({c: F.col(c).cast("string") for c in ("last_watched", "progress_percentage")}).write.parquet(f"{scratch}/watch_history.parquet")
    assert _sorted(jobs.continue_watching_stream(spark, scratch)) == _sorted(content.continue_watching(wh))


def test_daily_stream_reads_columns_stored_in_other_types(spark, scratch):
    wh = _few_records(spark)
    wh.withColumns({"last_watched": F.col("last_watched").cast("string"), "profile_id": F.col("profile_id").cast("decimal(20,0)")}).write.parquet(
        f"{scratch}/watch_history.parquet")
    assert _sorted(jobs.dau_stream(spark, scratch)) == _sorted(engagement.daily_active_viewers(wh))


def test_counts_keep_their_state_on_disk_unless_told_otherwise(spark, scratch):
    wh = _few_records(spark)
    wh.write.parquet(f"{scratch}/src")

    def store_of(start, name):
        query = start(viewing.watch_history_stream(spark, f"{scratch}/src"), f"{scratch}/{name}/table", f"{scratch}/{name}/ck")
        query.awaitTermination()
        with open(f"{scratch}/{name}/ck/offsets/0") as offsets:
            return json.loads(offsets.read().splitlines()[1])["conf"][viewing.STATE_STORE]

    assert spark.conf.get(viewing.STATE_STORE, None) is None
    assert store_of(viewing.start_dau_stream, "dau") == viewing.ROCKSDB
    assert store_of(viewing.start_content_watch_counts_stream, "counts") == viewing.ROCKSDB
    assert spark.conf.get(viewing.STATE_STORE, None) is None
    assert _sorted(viewing.read_dau_table(spark, f"{scratch}/dau/table")) == _sorted(engagement.daily_active_viewers(wh))
    own = viewing.ROCKSDB.replace("RocksDB", "HDFSBacked")
    spark.conf.set(viewing.STATE_STORE, own)
    try:
        assert store_of(viewing.start_dau_stream, "own") == own == spark.conf.get(viewing.STATE_STORE)
    finally:
        spark.conf.unset(viewing.STATE_STORE)
