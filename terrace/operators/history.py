"""Versions over load history: current state, as-of state, change audits and
validity intervals.

Every operator here partitions by the business key (order_id, customer_id), which is
near-unique per row, so windows stay small and spread evenly over tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.columns import whole_days
from terrace.operators.cleaning import INGESTION_COLUMN, quoted
from terrace.operators.current import latest_rows


def same_values(columns: list[str], left: str, right: str) -> Column:
    """Null-safe equality of ``columns`` between two prefixes (``left_c <=> right_c``)."""
    checks = [F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}")) for c in columns]
    result = checks[0]
    for check in checks[1:]:
        result = result & check
    return result


def earliest_rows(df: DataFrame, keys: list[str], stamp: str = INGESTION_COLUMN) -> DataFrame:
    """One row per key: the one with the smallest ``stamp``."""
    window = Window.partitionBy(*[quoted(k) for k in keys]).orderBy(quoted(stamp).asc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def as_of(df: DataFrame, keys: list[str], moment: datetime, stamp: str = INGESTION_COLUMN) -> DataFrame:
    """State of every key as the history knew it at ``moment``: its latest row loaded at
    or before that moment. Keys first loaded later are absent. The stamp filter is pushed
    into the Parquet scan."""
    return latest_rows(df.where(quoted(stamp) <= F.lit(moment).cast("timestamp")), keys, stamp)


def merge_current(current: DataFrame | None, loads: DataFrame, keys: list[str],
                  stamp: str = INGESTION_COLUMN) -> DataFrame:
    """Upsert ``loads`` into a current-state table: the latest row per key over both.

    Applying a load twice changes nothing, and the result does not depend on how loads
    are grouped into merges.
    """
    combined = loads if current is None else current.unionByName(loads)
    return latest_rows(combined, keys, stamp)


def merge_audit(loads: DataFrame, key: str = "order_id", stamp: str = INGESTION_COLUMN) -> DataFrame:
    """Per load: rows inserted, updated and re-sent unchanged when merged in stamp order.

    Copies within a load count once. A row is compared with its key's row from the most
    recent earlier load (a lag over the key's distinct loads), over every column except
    the stamp, nulls equal.
    """
    content = [c for c in loads.columns if c != stamp]
    distinct = loads.dropDuplicates()
    window = Window.partitionBy(quoted(key)).orderBy(quoted(stamp))
    previous = distinct.select(
        quoted(stamp).alias(stamp),
        *[quoted(c).alias(f"n_{c}") for c in content],
        *[F.lag(quoted(c)).over(window).alias(f"p_{c}") for c in content],
        F.lag(quoted(stamp)).over(window).alias("p_stamp"),
    )
    kind = (F.when(F.col("p_stamp").isNull(), "inserted")
            .when(same_values(content, "n_", "p_"), "unchanged")
            .otherwise("updated"))
    counted = previous.groupBy(stamp).agg(
        F.count_if(kind == "inserted").cast("bigint").alias("inserted"),
        F.count_if(kind == "updated").cast("bigint").alias("updated"),
        F.count_if(kind == "unchanged").cast("bigint").alias("unchanged"),
    )
    return counted


def conflicting_versions(loads: DataFrame, key: str = "order_id", stamp: str = INGESTION_COLUMN) -> DataFrame:
    """Keys whose rows disagree in content (every column but the stamp, nulls equal).

    Two aggregations: distinct contents per key (partially aggregated before the
    shuffle), then the count of contents and the first and last stamp per key.
    """
    content = [c for c in loads.columns if c != stamp]
    per_content = loads.groupBy(*[quoted(c) for c in content]).agg(
        F.min(quoted(stamp)).alias("first_seen"), F.max(quoted(stamp)).alias("last_seen"))
    per_key = per_content.groupBy(quoted(key).alias(key)).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_key.where("versions > 1")


def late_first_loads(loads: DataFrame, days: int = 30, key: str = "order_id",
                     event: str = "order_purchase_timestamp", stamp: str = INGESTION_COLUMN) -> DataFrame:
    """Keys whose first load came more than ``days`` whole days after the event."""
    first = earliest_rows(loads.select(key, event, stamp), [key], stamp)
    lagged = first.select(
        key, event, F.col(stamp).alias("first_loaded_at"),
        whole_days(event, stamp).alias("lag_days"))
    return lagged.where(F.col("lag_days") > days)


def validity_intervals(loads: DataFrame, key: str, tracked: list[str], carried: list[str],
                       stamp: str = INGESTION_COLUMN) -> DataFrame:
    """Type-2 history: a new version whenever ``tracked`` differs from the previous row.

    Rows of one key are ordered by stamp; re-sent identical rows do not start versions.
    Each version carries ``carried`` and ``tracked`` from its first row, valid_from (its
    stamp), valid_to (the next version's valid_from, null for the last) and is_current.
    """
    ordered = Window.partitionBy(quoted(key)).orderBy(quoted(stamp))
    cols = [key, *carried, *tracked, stamp]
    marked = loads.select(*[quoted(c) for c in cols], *[
        F.lag(quoted(c)).over(ordered).alias(f"p_{c}") for c in tracked
    ], F.lag(quoted(stamp)).over(ordered).alias("p_stamp"))
    changed = F.col("p_stamp").isNull() | ~same_values(tracked, "", "p_")
    starts = marked.where(changed).select(*[quoted(c) for c in [key, *carried, *tracked]],
                                          F.col(stamp).alias("valid_from"))
    # A key re-sending an unchanged row at the same stamp gives one start row, because the
    # copy's lag is the identical first copy.
    starts = starts.dropDuplicates([key, "valid_from"])
    following = Window.partitionBy(quoted(key)).orderBy("valid_from")
    return starts.withColumn("valid_to", F.lead("valid_from").over(following)).withColumn(
        "is_current", F.col("valid_to").isNull())
