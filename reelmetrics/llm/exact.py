"""Exact deduplication by sorting contents, with DataFrame operations only.

Documents are range-partitioned by content with sampled splitters and sorted externally, so
equal texts become neighbours and are compared in full.  The sort key starts with a short
prefix and a hash of the text: samples stay small and most comparisons end early.

Equal texts land in one task, so those that more than ``HOT_ROWS`` rows share are found first.
Their groups are counted by partial aggregation instead, and their rows are spread over the
sort by a salt.  What is known of them is stored, and sent to all tasks only if it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.session import stored

#: A group of more rows is spread over ``SALTS`` places of the sort, whatever the size of the table.
HOT_ROWS, SALTS = 1000, 256
_PREFIX = 32


def _hot_hashes(rows: DataFrame, text: Column) -> DataFrame:
    """Hashes (``hot``) of the texts that more than ``HOT_ROWS`` rows share."""
    counts = rows.groupBy(F.xxhash64(text).alias("hot")).count()
    return stored(counts.where(F.col("count") > HOT_ROWS).select("hot"), "hot-texts")


def group_copies(documents: DataFrame) -> DataFrame:
    """Every document with its group of identical texts.

    Returns ``row`` (a struct of all the columns of ``documents``, whatever their names),
    ``keep_id`` (the largest ``doc_id`` of the group), ``group_size``, ``kept`` and
    ``text_sha256``.  Exactly one row of a group is kept, also if rows repeat with the same
    ``doc_id``.  A null text counts as empty; a null ``doc_id`` is smaller than any other.  An
    empty table gives no rows.
    """
    text = F.col("content")
    content = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.struct(F.col("text").isNull().alias("no_text"), *(F.col(c) for c in documents.columns if c != "text")).alias("rest"),
        F.col("doc_id").alias("id"),
        content.alias("content"),
    )
    hot = _hot_hashes(documents, content)
    any_hot = not hot.isEmpty()
    keys = {"start": F.substring(text, 1, _PREFIX), "hash": F.xxhash64(text)}
    if any_hot:
        keys["salt"] = F.when(F.col("hot").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(SALTS))).otherwise(0)
        spread = stored(
            rows.join(hot, F.xxhash64(text) == F.col("hot"), "left_semi").groupBy("content")
            .agg(F.max("id").alias("hot_id"), F.count(F.lit(1)).alias("hot_size"))
            .select(F.sha2(text, 256).alias("text_sha256"), "hot_id", "hot_size"), "hot-groups")
        rows = rows.join(hot, F.xxhash64(text) == F.col("hot"), "left")
    group = Window.partitionBy(*keys, "content").orderBy(F.desc_nulls_last("id"))
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The window needs equal texts in one partition, which the range partitioning already gives.
    marked = (
        rows.withColumns(keys)
        .repartitionByRange(*keys)
        .select(
            "rest", "id", "content",
            F.first("id").over(whole).alias("keep_id"),
            F.count(F.lit(1)).over(whole).alias("group_size"),
            F.row_number().over(group).alias("place"),
        )
        .withColumn("text_sha256", F.sha2(text, 256))
    )
    if any_hot:
        marked = (
            marked.join(spread, "text_sha256", "left")
            .withColumns({"keep_id": F.coalesce("hot_id", "keep_id"), "group_size": F.coalesce("hot_size", "group_size")})
        )
    original = F.when(~F.col("rest.no_text"), text)
    return marked.select(
        F.struct(*((original if c == "text" else F.col("rest").getField(c)).alias(c) for c in documents.columns)).alias("row"),
        "keep_id", "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def report_copies(documents: DataFrame) -> DataFrame:
    """One row per document, dropped ones too: which document of its group stays."""
    found = group_copies(documents.select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row left of each group of identical texts."""
    return group_copies(documents).where("kept").select("row.*")
