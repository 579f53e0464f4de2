"""Approximate metrics for dashboards over very large histories.

These avoid the exact distinct-count shuffle: each task folds its rows into small
sketches per group (HyperLogLog++ registers, quantile summaries), and only the
sketches cross the network.  Error bounds are fixed by the sketch parameters, not by
the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.periods import day, day_label, iso_week_label, month_label

# 2^14 registers give the active-viewer sketches a relative standard deviation below 1%, so a 5% error is 5 sigma.
ACTIVE_VIEWERS_LG_REGISTERS = 14
# Per-title sketches only need to separate 1% from 0.5% of all records.
HEAVY_TITLE_RSD = 0.05


def active_viewers_approx(watch_history: DataFrame, lg_registers: int = ACTIVE_VIEWERS_LG_REGISTERS) -> DataFrame:
    """Approximate distinct profiles per day, ISO week and month in one scan.

    Records are only added to the sketch of their day; the sketches of the days then unite to
    those of weeks and months.
    """
    days = watch_history.groupBy(day("last_watched").alias("day")).agg(F.hll_sketch_agg("profile_id", lg_registers).alias("viewers"))
    periods = F.array(*[
        F.struct(F.lit(kind).alias("period_kind"), label("day").alias("period"))
        for kind, label in (("day", day_label), ("week", iso_week_label), ("month", month_label))
    ])
    return (
        days.select(F.explode(periods).alias("p"), "viewers").groupBy("p.period_kind", "p.period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("active_users"))
    )


def top_content_approx(
    watch_history: DataFrame, share: float = 0.01, rsd: float = HEAVY_TITLE_RSD
) -> DataFrame:
    """Titles holding about ``share`` or more of all viewing records, with their counts.

    Sketches of history ids (repeated deliveries do not inflate them) find the candidates: a
    title is one when its estimate reaches three quarters of the share, halfway between the
    share and half of it, which the sketch error cannot cross.  There are at most a few hundred,
    and only their records are then counted exactly, so the error of a count does not grow
    with the title.
    """
    total = watch_history.agg(F.approx_count_distinct("history_id", 0.01).alias("n")).first()["n"]
    candidates = (
        watch_history.groupBy("content_id").agg(F.approx_count_distinct("history_id", rsd).alias("estimate"))
        .where(F.col("estimate") >= F.lit(0.75 * share * total)).select("content_id")
    )
    return (
        watch_history.join(F.broadcast(candidates), "content_id", "left_semi")
        .groupBy("content_id").agg(F.count_distinct("history_id").alias("watch_count"))
    )


def watch_time_percentiles_approx(
    per_profile_watch_time: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles of per-profile watch time (rank error at most n / accuracy)."""
    values = per_profile_watch_time.where(F.col("total_watch_time").isNotNull())
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    summary = values.agg(
        F.percentile_approx("total_watch_time", probs, accuracy).alias("v")
    ).where(F.col("v").isNotNull())
    return summary.select(
        F.posexplode("v").alias("i", "total_watch_time")
    ).select(
        F.element_at(probs, F.col("i") + 1).alias("percentile"), F.col("total_watch_time").cast("double")
    )
