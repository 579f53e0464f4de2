"""The nightly ETL job and the table-set readers it is built from.

The job reads the six metric inputs, computes the seven stored metrics in their ETL form and
replaces seven result tables, then reports the open-ended churn ratio.  Parquet files don't change
once written, so each metric scans only the columns and row groups it needs.  A database does
change: its tables are copied once to the shared folder, and all results come from the copies.
Genres are counted from the stored counts of titles.  The writes run as concurrent Spark jobs.
A rerun after a stop rewrites all seven tables, so they end complete and consistent.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.periods import day
from reelmetrics.operators import content, engagement, subscriptions
from reelmetrics.schema import METRIC_INPUTS, TABLE_NAMES
from reelmetrics.session import stored
from reelmetrics.sources.parquet import ParquetSink, ParquetSource, conform_schema

log = logging.getLogger(__name__)

# Stored result tables in write order.
RESULT_TABLES = (
    "dau_table", "wau_table", "mau_table", "watch_time_table",
    "most_watched_movies_table", "most_watched_genres_table", "trending_content_table",
)


def _source(source):
    return ParquetSource(source) if isinstance(source, str) else source


def _sink(sink):
    return ParquetSink(sink) if isinstance(sink, str) else sink


def extract_tables(spark: SparkSession, source, names=METRIC_INPUTS) -> dict[str, DataFrame]:
    """Read the named tables, conformed to their declared types; a missing one raises with its name."""
    src = _source(source)
    return {name: src.read(spark, name) for name in names}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, as a lazy union of counts."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def etl_metrics(tables: dict[str, DataFrame], as_of: dt.date | str) -> dict[str, DataFrame]:
    """The stored metrics that come from viewing records, in their ETL form, by result table name.

    The viewers of days, weeks and months all come from one stored table of who watched on which day.
    """
    wh = tables["watch_history"]
    days = stored(wh.select(day("last_watched").alias("last_watched"), "profile_id").distinct(), "viewing-days")
    return {
        "most_watched_movies_table": content.content_watch_counts(wh),
        "dau_table": engagement.daily_active_viewers_text(days),
        "wau_table": engagement.weekly_active_viewers_year_week(days),
        "mau_table": engagement.monthly_active_viewers(days, ordered=False),
        "watch_time_table": content.watch_time(wh, tables["movies_shows"], tables["episodes"]),
        "trending_content_table": content.trending_titles(
            wh, tables["movies_shows"], as_of, days=7, k=None, inclusive=False
        ),
    }


def extract_fixed(spark: SparkSession, source, names=METRIC_INPUTS) -> dict[str, DataFrame]:
    """The named tables as they are now: unless they are files, each is read once and copied to the shared folder."""
    tables = extract_tables(spark, source, names)
    if isinstance(_source(source), ParquetSource):
        return tables
    return {name: stored(df, f"snapshot-{name}") for name, df in tables.items()}


def nightly_etl(spark: SparkSession, source, sink, as_of: dt.date | str) -> tuple[DataFrame, float | None]:
    """Read six tables, overwrite seven metric tables and report the open-ended churn ratio.

    ``source`` is a Parquet folder or any table source (such as a JDBC source); ``sink`` a
    Parquet folder or any sink with ``overwrite`` and ``read``.  Returns the row count of
    every written table (read back from the sink) and the churn ratio, which is logged and
    not stored.
    """
    tables = extract_fixed(spark, source)
    out = _sink(sink)
    metrics = etl_metrics(tables, as_of)

    def count_genres(titles_written) -> None:
        titles_written.result()
        per_title = out.read(spark, "most_watched_movies_table")
        out.overwrite(content.genre_counts_of_titles(per_title, tables["content_genres"], tables["genres"]),
                      "most_watched_genres_table")

    with ThreadPoolExecutor(max_workers=len(RESULT_TABLES) + 1) as pool:
        ratio_job = pool.submit(lambda: subscriptions.churn_ratio_open(tables["subscriptions"], as_of).first())
        writes = {name: pool.submit(out.overwrite, df, name) for name, df in metrics.items()}
        genres = pool.submit(count_genres, writes["most_watched_movies_table"])
        for job in (*writes.values(), genres):
            job.result()
        ratio = ratio_job.result()["churn_rate"]
    log.info("open-ended churn ratio as of %s: %s", as_of, "n/a" if ratio is None else f"{ratio:.2%}")
    return table_row_counts({name: out.read(spark, name) for name in RESULT_TABLES}), ratio


def conform_raw_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Give all ten raw tables their declared columns and types and write them as typed tables.

    Every table is conformed before anything is written, so a missing column fails the job
    with nothing changed.  Rows pass through unchanged apart from their types.  Returns
    table_name, rows_read and rows_written (counted from the written tables).
    """
    raw = {name: spark.read.parquet(ParquetSource(source).path(name)) for name in TABLE_NAMES}
    typed = {name: conform_schema(df, name) for name, df in raw.items()}
    sink = ParquetSink(target)
    for name, df in typed.items():
        sink.overwrite(df, name)
    read = table_row_counts(raw).withColumnRenamed("row_count", "rows_read")
    written = table_row_counts({n: sink.read(spark, n) for n in TABLE_NAMES}).withColumnRenamed(
        "row_count", "rows_written"
    )
    return read.join(written, "table_name")
