"""Ordered scans within a group (position, previous value, running total) that stay
balanced when one group holds a large share of all rows.

A plain window partitioned by the group sends each group to a single task. Here every row
also belongs to a segment, a value computed from the row itself that rises with the order
(such as the month of a timestamp). Each segment is scanned on its own, a small table of
per-segment summaries is scanned per group to get each segment's offsets (rows, running
total and last value before it), and the offsets are joined back. The summary table has one
row per group and segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_over(df: DataFrame, group: str, order: list[str], segment: Column, previous: str | None = None,
                 total: str | None = None) -> DataFrame:
    """Add ``position`` (1-based), ``previous_<previous>`` and ``running_<total>``.

    Rows are ordered by ``order`` within ``group``; ``order`` must be unique within a group for
    the result to be deterministic. ``segment`` must never fall as the order rises. Every row
    comes back, null groups and segments included.
    """
    keyed = df.withColumn("_segment", segment)
    local = Window.partitionBy(group, "_segment").orderBy(*order)
    scanned = keyed.withColumn("_pos", F.row_number().over(local))
    if previous:
        scanned = scanned.withColumn("_prev", F.lag(previous).over(local))
    if total:
        scanned = scanned.withColumn(
            "_run", F.sum(total).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary_cols = [F.count(F.lit(1)).alias("_n")]
    if previous:
        # In a struct, so that a null in the last row is not passed over.
        summary_cols.append(F.max_by(F.struct(previous), F.struct(*order)).alias("_last"))
    if total:
        summary_cols.append(F.sum(total).alias("_segment_total"))
    segments = keyed.groupBy(F.col(group).alias("_group"), F.col("_segment").alias("_of")).agg(*summary_cols)
    in_order = Window.partitionBy("_group").orderBy("_of")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        "_group", "_of",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_pos_offset"),
        *([F.lag("_last").over(in_order)[previous].alias("_carry")] if previous else []),
        *([F.sum("_segment_total").over(earlier).alias("_run_offset")] if total else []),
    )
    out = scanned.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & F.col("_segment").eqNullSafe(F.col("_of")))
    out = out.withColumn("position", F.col("_pos") + F.col("_pos_offset"))
    if previous:
        out = out.withColumn(f"previous_{previous}",
                             F.when(F.col("_pos") > 1, F.col("_prev")).otherwise(F.col("_carry")))
    if total:
        out = out.withColumn(f"running_{total}", F.when(F.col("_run_offset").isNull(), F.col("_run")).otherwise(
            F.coalesce("_run", F.lit(0)) + F.col("_run_offset")))
    return out.drop("_segment", "_group", "_of", "_pos", "_prev", "_run", "_pos_offset", "_carry", "_run_offset")
