"""The nightly metric tables, kept current from each night's added and deleted viewing records.

A night reads what the night before stored and writes a folder of its own: the changes to the
held records, the changes to what is counted from them, and the seven result tables.  Sums and
counts take changes as they are.  Distinct viewers need to know how many records tie a profile to
a period, so these numbers are stored as well, and a profile counts while its number is above zero.

As a night never changes an earlier folder, one that stopped half-way can be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.periods import as_date, day, day_label, lookback_start, month_label
from reelmetrics.operators.content import content_runtime, distinct_titles, genre_counts_of_titles
from reelmetrics.plans.etl import RESULT_TABLES
from reelmetrics.sources.parquet import ParquetSink

_RECORD = ("profile_id", "content_id", "last_watched", "progress_percentage")
#: Result table, name of its period, the period's number by day, and its label by that number.  Ties are kept
#: by number, as there are some for every record; labels are written for the few periods only.
_AUDIENCES = (
    ("dau_table", "watch_date", F.unix_date, lambda n: day_label(F.date_from_unix_date(n))),
    ("wau_table", "week", lambda d: F.year(d) * 100 + F.weekofyear(d),
     lambda n: F.concat(F.floor(n / 100).cast("string"), (n % 100).cast("string"))),
    ("mau_table", "month", lambda d: F.year(d) * 100 + F.month(d), lambda n: month_label(F.make_date(F.floor(n / 100).cast("int"), n % 100, F.lit(1)))),
)
#: The number of the period of records without a time.
_UNDATED = -(2 ** 31)


class MetricStore:
    """Result tables and their supporting counts in ``folder``, one folder a night, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def night(self, number: int) -> ParquetSink:
        return ParquetSink(f"{self.folder}/night-{number}")

    def _changes(self, table: str, night: int) -> DataFrame:
        """What all nights before ``night`` have changed in a supporting table."""
        return self.spark.read.parquet(*(self.night(n).path(table) for n in range(1, night)))

    def update(
        self, night: int, as_of: dt.date | str, added: DataFrame, deleted: DataFrame,
        movies_shows: DataFrame, episodes: DataFrame, content_genres: DataFrame, genres: DataFrame,
    ) -> dict[str, DataFrame]:
        """Delete the held records whose ``history_id`` is in ``deleted``, then add those of ``added`` that aren't held.

        Returns the seven result tables of this night; they equal those of a full run over all records held.
        """
        out = self.night(night)

        def write(df: DataFrame, table: str) -> DataFrame:
            out.overwrite(df, table)
            return out.read(self.spark, table)

        records = write(self._record_changes(night, added, deleted), "records")
        self._update_audiences(night, records, write)
        titles = self._summed(night, "most_watched_movies_table", records.select("content_id", F.col("change").alias("watch_count")), "content_id")
        titles = write(titles.where("watch_count > 0"), "most_watched_movies_table")
        write(genre_counts_of_titles(titles, content_genres, genres), "most_watched_genres_table")
        self._update_watch_time(night, records, content_runtime(movies_shows, episodes), write)
        self._update_trending(night, records, movies_shows, as_of, write)
        return {name: out.read(self.spark, name) for name in RESULT_TABLES}

    def _record_changes(self, night: int, added: DataFrame, deleted: DataFrame) -> DataFrame:
        """The records that this night really adds (``change`` 1) and deletes (-1)."""
        record = F.struct(*_RECORD)
        new = added.groupBy("history_id").agg(F.min(record).alias("record"))
        if night == 1:
            return new.select("history_id", "record.*", F.lit(1).alias("change"), F.lit(night).alias("night"))
        gone = deleted.select("history_id").distinct().withColumn("gone", F.lit(True))
        touched = new.select("history_id").union(gone.select("history_id")).distinct()
        held = (
            self._changes("records", night).join(touched, "history_id", "left_semi").groupBy("history_id")
            .agg(F.sum("change").alias("held"), F.max_by(record, F.struct("night", "change")).alias("record"))
            .where("held > 0").join(gone, "history_id", "left")
        )
        new = new.join(held.where("gone is null"), "history_id", "left_anti")
        return held.where("gone").select("history_id", "record.*", F.lit(-1).alias("change"), F.lit(night).alias("night")).union(
            new.select("history_id", "record.*", F.lit(1), F.lit(night)))

    def _summed(self, night: int, table: str, changes: DataFrame, key: str) -> DataFrame:
        """A table of totals by ``key`` after ``changes``; a total may be zero."""
        if night > 1:
            changes = self.night(night - 1).read(self.spark, table).unionByName(changes)
        return changes.groupBy(key).agg(*(F.sum(c).cast("long").alias(c) for c in changes.columns if c != key))

    def _update_audiences(self, night: int, records: DataFrame, write) -> None:
        periods = F.array(*(
            F.struct(F.lit(place).alias("audience"), F.coalesce(number(F.col("day")), F.lit(_UNDATED)).alias("period"))
            for place, (_, _, number, _) in enumerate(_AUDIENCES)))
        ties = ["audience", "period", "profile_id"]
        changes = write(
            records.select("profile_id", "change", day("last_watched").alias("day")).select("profile_id", "change", F.inline(periods))
            .groupBy(*ties).agg(F.sum("change").alias("change")).where("change != 0"),
            "viewer_records")
        if night > 1:
            before = self._changes("viewer_records", night).join(changes.select(ties), ties, "left_semi").groupBy(*ties).agg(F.sum("change").alias("before"))
            changes = changes.join(before, ties, "left")
        else:
            changes = changes.withColumn("before", F.lit(0))
        before = F.coalesce("before", F.lit(0))
        viewers = (before + F.col("change") > 0).cast("long") - (before > 0).cast("long")
        # Stored, as all three tables are made from it.
        moved = write(changes.groupBy("audience", "period").agg(F.sum(viewers).alias("active_users")), "viewer_changes")
        for place, (table, name, _, label) in enumerate(_AUDIENCES):
            period = F.when(F.col("period") != _UNDATED, label(F.col("period")))
            own = moved.where(F.col("audience") == place).select(period.alias(name), "active_users")
            write(self._summed(night, table, own, name).where("active_users > 0"), table)

    def _update_watch_time(self, night: int, records: DataFrame, runtime: DataFrame, write) -> None:
        minutes = F.col("duration") * F.col("progress_percentage")
        changes = records.join(runtime, "content_id").select(
            "profile_id", F.col("change").alias("records"),
            F.when(minutes.isNotNull(), F.col("change")).otherwise(0).alias("timed"), F.coalesce(minutes * F.col("change"), F.lit(0)).alias("minutes_x100"))
        totals = write(self._summed(night, "viewer_minutes", changes, "profile_id").where("records > 0"), "viewer_minutes")
        write(totals.select("profile_id", F.when(F.col("timed") > 0, F.col("minutes_x100").cast("double") / 100).alias("total_watch_time")), "watch_time_table")

    def _update_trending(self, night: int, records: DataFrame, movies_shows: DataFrame, as_of: dt.date | str, write) -> None:
        # Only records after midnight count on the first day, so those of midnight are kept apart.
        at_midnight: Column = F.col("last_watched") == F.date_trunc("day", "last_watched").cast("timestamp_ntz")
        write(
            records.where("last_watched is not null").groupBy("content_id", day("last_watched").alias("day"), at_midnight.alias("at_midnight"))
            .agg(F.sum("change").alias("change")), "title_days")
        first = F.lit(as_date(lookback_start(as_of, 7)))
        recent = self._changes("title_days", night + 1).where((F.col("day") > first) | (F.col("day") == first) & ~F.col("at_midnight"))
        write(
            recent.groupBy("content_id").agg(F.sum("change").alias("watch_count")).where("watch_count > 0")
            .join(distinct_titles(movies_shows, "title"), "content_id")
            .groupBy("title").agg(F.sum("watch_count").cast("long").alias("watch_count")), "trending_content_table")


def summarise(results: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count`` and ``total`` (of the measure) of every result table."""
    parts = [
        df.agg(F.count("*").alias("row_count"), F.sum(df.columns[-1]).cast("double").alias("total")).select(F.lit(name).alias("table_name"), "row_count", "total")
        for name, df in results.items()
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found
