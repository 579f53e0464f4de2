"""Loading all ten tables into a store that meets every rule of the schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.operators.generate import generate_dataset
from reelmetrics.operators.quality import integrity_report, tag_rows
from reelmetrics.plans.etl import extract_fixed, table_row_counts
from reelmetrics.schema import TABLE_NAMES, TABLE_SCHEMAS
from reelmetrics.sources.parquet import ParquetSink

KEPT = "kept"


def _read_outcomes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = T.StructType([*TABLE_SCHEMAS[table].fields, T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{table}")


def read_clean_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows of a table that :func:`load_clean_tables` kept."""
    return _read_outcomes(spark, folder, table).where(F.col("outcome") == KEPT).drop("outcome")


def load_clean_tables(spark: SparkSession, source, target: str) -> DataFrame:
    """Write every raw row to ``target/<table>``, split by outcome: kept, or the first rule it breaks.

    Parents are loaded before their children, so a rejected row takes its dependents along.
    Each row is written once; a rerun replaces all tables.  Returns table_name, outcome and row_count.
    """
    counts = None
    # The schema lists every table after the tables it refers to.
    for name, rows in extract_fixed(spark, source, TABLE_NAMES).items():
        parents = {table: read_clean_table(spark, target, table) for table in TABLE_NAMES[:TABLE_NAMES.index(name)]}
        tag_rows(rows, name, parents).withColumn("outcome", F.coalesce("reason", F.lit(KEPT))).drop("reason").write.mode(
            "overwrite").partitionBy("outcome").parquet(f"{target.rstrip('/')}/{name}")
        found = _read_outcomes(spark, target, name).groupBy("outcome").agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "outcome", "row_count")
        counts = found if counts is None else counts.unionByName(found)
    return counts


def load_generated_dataset(
    spark: SparkSession, n_users: int, n_titles: int, seed: int, as_of: dt.date | str, now: dt.datetime, target: str
) -> DataFrame:
    """Generate all ten tables, write them and check them: table_name, row_count and violations."""
    sink = ParquetSink(target)
    for name, df in generate_dataset(spark, n_users, n_titles, seed, as_of, now).items():
        sink.overwrite(df, name)
    written = {name: sink.read(spark, name) for name in TABLE_NAMES}
    broken = integrity_report(written).groupBy("table_name").agg(F.sum("violations").alias("violations"))
    return table_row_counts(written).join(broken, "table_name")
