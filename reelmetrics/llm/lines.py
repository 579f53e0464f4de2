"""Incremental, reversible deduplication of lines that many documents share.

An index counts, exactly, which documents hold each long line.  Lines that enough documents
hold are also kept in cuckoo filters, one per shard of the key space, which can forget a line
again.  Reading a document asks the filters first, so only lines that are probably repeated
meet the exact table.  Deleting documents takes back precisely what inserting them did.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.llm.shared import Shared
from reelmetrics.session import is_written

#: Filters are sent to all executors while together they stay below this size; above it, keys are sent to their filter.
LARGEST_FILTERS = 256 << 20
#: A filter holds about so many keys at most: the number of shards grows with the index.
KEYS_PER_SHARD = 1 << 17
#: Copies of each filter that share the keys sent to it, as one line may be in very many documents.
COPIES = 16
_SPACE = b" \t\n\x0b\x0c\r"


class CuckooFilter:
    """A set of 128-bit keys that answers "surely not" or "probably", and supports removal."""

    PLACES, KICKS = 4, 500

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(4, (keys * 4 // 3 // cls.PLACES)).bit_length(), cls.PLACES), np.uint16))

    @classmethod
    def read(cls, table: bytes) -> CuckooFilter:
        return cls(np.frombuffer(table, np.uint16).reshape(-1, cls.PLACES))

    def _places(self, key: bytes) -> tuple[int, int, int]:
        """The key's mark and its two buckets; each bucket follows from the other and the mark."""
        mark = int.from_bytes(key[:2], "little") or 1
        first = int.from_bytes(key[2:8], "little") & len(self.table) - 1
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ mark * 0x5BD1E995) & len(self.table) - 1

    def __contains__(self, key: bytes) -> bool:
        mark, first, second = self._places(key)
        return mark in self.table[first] or mark in self.table[second]

    def _put(self, bucket: int, mark: int) -> bool:
        free = np.flatnonzero(self.table[bucket] == 0)
        if len(free):
            self.table[bucket, free[0]] = mark
        return len(free) > 0

    def add(self, key: bytes) -> bool:
        """Whether there was room; without, the filter has to be rebuilt larger."""
        mark, first, second = self._places(key)
        if self._put(first, mark) or self._put(second, mark):
            return True
        bucket = second
        for kick in range(self.KICKS):
            place = (kick + mark) % self.PLACES
            mark, self.table[bucket, place] = int(self.table[bucket, place]), mark
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark):
                return True
        return False

    def remove(self, key: bytes) -> None:
        """Forget a key that was added before."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return


def shard_of(key: bytes, shards: int) -> int:
    return int.from_bytes(key[12:], "big") % shards


def _shard_column(shards: int) -> Column:
    """``shard_of`` of the column ``key``."""
    return F.pmod(F.conv(F.hex(F.substring("key", 13, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def _probable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that their shard's filter doesn't rule out.  Each filter comes in a row of its own before the keys sent to it."""
    held = None
    for batch in batches:
        stays = np.zeros(batch.num_rows, bool)
        for i, (key, table) in enumerate(zip(batch["key"], batch["filter"])):
            if table.is_valid:
                held = CuckooFilter.read(table.as_buffer())
            else:
                stays[i] = key.as_py() in held
        yield batch.select(["doc_id", "key"]).filter(pa.array(stays))


def _updated(old: bytes | None, keys: list[bytes], was: list[bool], now: list[bool]) -> bytes:
    """A shard's filter after its keys changed from ``was`` to ``now``; rebuilt if it has no room left."""
    if old:
        found = CuckooFilter(CuckooFilter.read(old).table.copy())
        for key in compress(keys, (a and not b for a, b in zip(was, now))):
            found.remove(key)
        if all(found.add(key) for key in compress(keys, (b and not a for a, b in zip(was, now)))):
            return found.table.tobytes()
    size = sum(now)
    while True:
        found = CuckooFilter.sized_for(size)
        if all(found.add(key) for key in compress(keys, now)):
            return found.table.tobytes()
        size *= 2


def split_lines(text: bytes, min_chars: int) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text, and the key of each that has ``min_chars`` characters or more.

    Lines are equal if they are after A-Z are lower-cased and white space at both ends is cut.
    """
    keys: list[bytes | None] = []
    for line in text.lower().split(b"\n"):
        line = line.strip(_SPACE)
        long = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return text.split(b"\n"), keys


def _bytes(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


class LineIndex:
    """The index of one corpus, kept in ``folder`` on shared storage.

    Each load writes new files and leaves earlier ones alone: the changes it makes to the
    references (``references``), the lines repeated after it (``repeated``) and their filters
    (``filters``).  A load that stops half-way leaves the index as it was, and an index that exists
    already goes on after its last whole load.

    Rows with the same ``doc_id`` are one document; those without an id are one document that
    keeps its lines.  A null text is one empty line.
    """

    def __init__(self, spark: SparkSession, folder: str, min_chars: int = 40, min_docs: int = 5, shards: int = 64):
        self.spark, self.folder = spark, folder
        self.min_chars, self.min_docs, self.shards = min_chars, min_docs, shards
        self.loads = 0
        while is_written(spark, f"{folder}/filters/{self.loads + 1}"):
            self.loads += 1

    def _read(self, table: str, load: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}/{load}")

    def _keys(self, filters: Shared | None = None):
        """A function from a text to the distinct keys of its long lines, without those that the filters rule out."""
        min_chars = self.min_chars

        @F.arrow_udf("array<binary>")
        def keys(texts: pa.Array) -> pa.Array:
            found = [{*split_lines(_bytes(t), min_chars)[1]} - {None} for t in texts]
            if filters:
                shards, held = filters.value
                found = [[k for k in own if (f := held.get(shard_of(k, shards))) and k in f] for own in found]
            return pa.array([sorted(own) for own in found], pa.list_(pa.binary()))

        return keys

    def insert(self, documents: DataFrame) -> None:
        """Count the lines of new documents."""
        self._change(documents, 1)

    def delete(self, documents: DataFrame) -> None:
        """Take back the lines of documents that were inserted before with the same texts."""
        self._change(documents, -1)

    def _change(self, documents: DataFrame, change: int) -> None:
        load = self.loads + 1
        (
            documents.select("doc_id", F.explode(self._keys()("text")).alias("key"))
            .withColumn("change", F.lit(change))
            .write.mode("overwrite").parquet(f"{self.folder}/references/{load}")
        )
        references = self.spark.read.parquet(*(f"{self.folder}/references/{i + 1}" for i in range(load)))
        kept = None
        if self.loads:
            touched = self._read("references", load).select("key").distinct()
            references = references.join(touched, "key", "left_semi")
            kept = self._read("repeated", self.loads).join(touched, "key", "left_anti")
        repeated = (
            references.groupBy("key", "doc_id").agg(F.sum("change").alias("times")).where("times > 0")
            .groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
            .where(F.col("n_docs") >= self.min_docs)
        )
        repeated = repeated.union(kept) if kept else repeated
        repeated.write.mode("overwrite").parquet(f"{self.folder}/repeated/{load}")
        self._update_filters(load)
        self.loads = load

    def _update_filters(self, load: int) -> None:
        now = self._read("repeated", load).select("key", F.lit(True).alias("now"))
        shards, size = self.shards, now.count()
        while size > shards * KEYS_PER_SHARD:
            shards *= 2
        if self.loads:
            was = self._read("repeated", self.loads).select("key", F.lit(True).alias("was"))
            # With another number of shards, all filters are built anew.
            filters = self._read("filters", self.loads).where(F.col("shards") == shards).drop("shards")
        else:
            was = now.limit(0).withColumnRenamed("now", "was")
            filters = self.spark.createDataFrame([], "shard int, filter binary")

        def update(old: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
            shard = int((old if len(old) else keys).shard.iloc[0])
            table = _updated(old["filter"].iloc[0] if len(old) else None, keys.key.tolist(), keys.was.tolist(), keys.now.tolist())
            return pd.DataFrame({"shard": [shard], "filter": [table]})

        states = now.join(was, "key", "full").select(
            _shard_column(shards).alias("shard"), "key",
            F.coalesce("was", F.lit(False)).alias("was"), F.coalesce("now", F.lit(False)).alias("now"))
        (
            filters.groupBy("shard").cogroup(states.groupBy("shard"))
            .applyInPandas(update, "shard int, filter binary")
            .withColumn("shards", F.lit(shards))
            .write.mode("overwrite").parquet(f"{self.folder}/filters/{load}")
        )

    def _repeated_keys(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``key`` of the long lines of ``documents`` that the filters don't rule out."""
        filters = self._read("filters", self.loads)
        size, shards = filters.agg(F.coalesce(F.sum(F.length("filter")), F.lit(0)), F.coalesce(F.max("shards"), F.lit(1))).first()
        if size <= LARGEST_FILTERS:
            held = {row["shard"]: CuckooFilter.read(row["filter"]) for row in filters.collect()}
            return documents.select("doc_id", F.explode(self._keys(Shared(self.spark, (shards, held)))("text")).alias("key"))
        keys = documents.select("doc_id", F.explode(self._keys()("text")).alias("key"))
        asked = keys.select("doc_id", "key", _shard_column(shards).alias("shard"),
                            F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).cast("int").alias("copy"), F.lit(None).cast("binary").alias("filter"))
        # Every shard gets a row, so that none is taken for the one before it; one without keys has an empty filter.
        empty = F.lit(CuckooFilter.sized_for(0).table.tobytes())
        tables = self.spark.range(shards).select(F.col("id").cast("int").alias("shard")).join(filters, "shard", "left").select(
            F.lit(None).cast(keys.schema["doc_id"].dataType).alias("doc_id"), F.lit(None).cast("binary").alias("key"), "shard",
            F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"), F.coalesce("filter", empty).alias("filter"))
        return (
            asked.unionByName(tables).repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.isnull("filter"))
            .select("doc_id", "key", "filter").mapInArrow(_probable, keys.schema)
        )

    def dedupe(self, documents: DataFrame) -> DataFrame:
        """Texts without repeated lines: ``doc_id``, ``text``, ``n_lines`` and ``n_dropped``.

        A long line that at least ``min_docs`` indexed documents hold stays only in the one with the
        largest ``doc_id``, there as often as it occurs.  An empty table gives no rows.
        """
        min_chars = self.min_chars

        @F.arrow_udf("text string, n_lines long, n_dropped long")
        def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
            rows = []
            for text, keys in zip(texts, dropped):
                text, keys = _bytes(text), set(keys.as_py() or ())
                if not keys:
                    rows.append((text, text.count(b"\n") + 1, 0))
                    continue
                lines, own = split_lines(text, min_chars)
                left = [line for line, key in zip(lines, own) if key not in keys]
                rows.append((b"\n".join(left), len(lines), len(lines) - len(left)))
            columns = zip(*rows) if rows else ((), (), ())
            return pa.StructArray.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["text", "n_lines", "n_dropped"],
            ).cast(pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

        dropped = (
            self._repeated_keys(documents)
            .join(self._read("repeated", self.loads), "key")
            .where("doc_id != last_doc")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
        )
        return (
            documents.select("doc_id", "text").join(dropped, "doc_id", "left")
            .select("doc_id", without("text", "keys").alias("found")).select("doc_id", "found.*")
        )


def report_line_dedup(documents: DataFrame, folder: str) -> DataFrame:
    """Index all documents in ``folder`` and report what is left of each."""
    index = LineIndex(documents.sparkSession, folder)
    index.insert(documents)
    return index.dedupe(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
