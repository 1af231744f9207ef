"""Data-quality reports: duplicates, null counts, per-load audits and broken references.

Each report is one aggregate pass over its input; reports over several tables are
unions of per-table single-pass aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.columns import utc_date
from terrace.operators.cleaning import INGESTION_COLUMN, drop_duplicates, null_count_columns, quoted


def duplicate_report(df: DataFrame) -> DataFrame:
    """total_rows, distinct_rows and duplicate_rows (surplus copies) of ``df``.

    The grouping by every column treats nulls as equal (unlike COUNT(DISTINCT ...)), and
    the partial aggregation before the shuffle collapses copies early. An empty input
    gives zeros.
    """
    groups = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    summary = groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return summary.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def null_report(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, including columns without nulls.

    One aggregate computes every count; the single result row is then turned into one
    row per column.
    """
    counts = df.agg(*null_count_columns(df))
    pairs = [F.struct(F.lit(c).alias("column_name"), quoted(c).cast("bigint").alias("null_count"))
             for c in df.columns]
    return counts.select(F.inline(F.array(*pairs)))


def null_counts_after_dedup(df: DataFrame) -> DataFrame:
    """Null counts as the silver job reports them: over distinct rows, before filling."""
    return null_report(drop_duplicates(df))


def null_trend(df: DataFrame, stamp: str = INGESTION_COLUMN) -> DataFrame:
    """Null counts of every column per UTC load day, over distinct rows, beside the share of
    nulls on the load day before (null on the first)."""
    distinct = drop_duplicates(df)
    per_day = distinct.groupBy(utc_date(quoted(stamp)).alias("_load_day")).agg(
        F.count(F.lit(1)).alias("_row_count"), *null_count_columns(distinct))
    pairs = [F.struct(F.lit(c).alias("column_name"), quoted(c).cast("bigint").alias("null_count"))
             for c in df.columns]
    counts = per_day.select(F.col("_load_day").alias("load_day"), F.col("_row_count").alias("row_count"),
                            F.inline(F.array(*pairs)))
    days = Window.partitionBy("column_name").orderBy("load_day")
    return counts.select("load_day", "column_name", "row_count", "null_count",
                         (F.col("null_count") / F.col("row_count")).alias("null_share")).withColumn(
        "previous_share", F.lag("null_share").over(days))


def load_audit(df: DataFrame, stamp: str = INGESTION_COLUMN) -> DataFrame:
    """Per load stamp: rows with that stamp and distinct rows among them."""
    groups = df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return groups.groupBy(quoted(stamp).alias(stamp)).agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )


def per_table(reports: dict[str, DataFrame]) -> DataFrame:
    """Union per-table reports, each prefixed with its ``table_name``."""
    tagged = [r.select(F.lit(name).alias("table_name"), "*") for name, r in reports.items()]
    return reduce(DataFrame.unionByName, tagged)


def missing_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null keys of ``child`` absent from ``parent`` (a left anti join)."""
    keys = child.select(quoted(child_key).alias("key")).where(F.col("key").isNotNull()).distinct()
    parents = parent.select(quoted(parent_key).alias("key")).distinct()
    return keys.join(parents, "key", "left_anti")
