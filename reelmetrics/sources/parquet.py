"""Parquet sources and sinks, and conforming a raw table to its declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.schema import TABLE_SCHEMAS


class MissingTableError(LookupError):
    """A requested table does not exist in the source."""


class MissingColumnError(ValueError):
    """A declared column is absent from a raw table."""


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Give ``df`` the declared columns of ``table``, in declared order and types.

    Extra columns are dropped and a missing declared column raises.  Rows are neither
    filtered nor deduplicated.  A zoned timestamp is converted to its UTC wall-clock value;
    a ``timestamp_ntz`` passes through unchanged, so no time-zone shift happens.  Casts to
    the type a column already has are removed by the optimizer, keeping filter pushdown.
    """
    schema = TABLE_SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"table {table} lacks declared columns: {', '.join(missing)}")
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType) and isinstance(present[field.name], T.TimestampType):
            c = F.convert_timezone(F.lit(tz), F.lit("UTC"), c.cast(T.TimestampNTZType()))
        elif present[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class ParquetSource:
    """A folder holding one Parquet file or folder per table, named ``<table><suffix>``."""

    folder: str
    suffix: str = ".parquet"

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}{self.suffix}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        try:
            raw = spark.read.parquet(self.path(table))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                raise MissingTableError(f"table {table} not found at {self.path(table)}") from exc
            raise
        return conform_schema(raw, table)


@dataclass(frozen=True)
class ParquetSink:
    """A folder receiving one Parquet folder per table; writes replace the whole table."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}"

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one declared table from a Parquet folder, conformed to its schema."""
    return ParquetSource(folder).read(spark, table)


def read_tables(spark: SparkSession, source, tables) -> dict[str, DataFrame]:
    """Read several tables from a source (a folder path or any object with ``read``)."""
    src = ParquetSource(source) if isinstance(source, str) else source
    return {name: src.read(spark, name) for name in tables}
