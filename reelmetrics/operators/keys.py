"""Dense, gap-free row numbering without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead rows are range-sorted
across partitions, each row gets its position inside its partition, and per-partition
row counts (one small row per partition) are turned into starting offsets.  The sorted
rows are checkpointed first, so the positions used for the counts and for the ids are
the same even if executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.session import reliable_checkpoint

#: Rows up to which a list of keys is sent to every executor.
LARGEST_BROADCAST = 100_000
_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def dense_ids(df: DataFrame, order: list[Column | str], id_col: str, start: int | Column = 1) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``.

    Rows equal in every ``order`` column take consecutive ids in an unspecified order;
    otherwise the ids do not depend on how the input is partitioned.  ``start`` may be a
    literal or a column holding the same value on every row.
    """
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(ordered)
    part = F.shiftrightunsigned(F.col("_mid"), _PARTITION_SHIFT)
    with_part = ordered.withColumn("_part", part).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    )
    counts = with_part.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna({"_off": 0})
    base = start if isinstance(start, Column) else F.lit(start)
    # One offset row per partition: the broadcast is bounded by the partition count.
    numbered = with_part.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, (base + F.col("_off") + F.col("_pos")).cast("long")).drop(
        "_mid", "_part", "_pos", "_off"
    )


def ranks_within(df: DataFrame, group: str, order: list[Column | str], rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... following ``order`` within each value of ``group``.

    Meant for few groups of any size, which a window would sort in one task each.
    """
    numbered = dense_ids(df, [F.col(group), *order], rank_col)
    firsts = numbered.groupBy(F.col(group).alias("_g")).agg(F.min(rank_col).alias("_first"))
    return (
        numbered.join(firsts, F.col(group).eqNullSafe(F.col("_g")))
        .withColumn(rank_col, F.col(rank_col) - F.col("_first") + 1).drop("_g", "_first")
    )
