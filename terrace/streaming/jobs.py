"""Streaming jobs: windowed counts, key deduplication, running totals, a stream-stream
join, status-change events and late-arrival alerts.

Every job takes ``out`` and ``checkpoint``. Called again with the same two, it goes on where it
stopped and returns the result over all files so far; without them each call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import normalized_status, whole_days
from terrace.session import new_workspace
from terrace.streaming.runner import money, run_append_stream, run_update_stream, stream_table

STAMP = "row_ingestion_timestamp"


def hourly_line_counts(spark: SparkSession, source_dir: str, max_files: int | None = None,
                 out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Lines and value per one-hour window of ingestion time.

    No watermark: a row is never dropped as late, however far behind it arrives; the
    state holds one small row per hour that has data.
    """
    lines = stream_table(spark, source_dir, "order_item_loads", max_files)
    counts = lines.groupBy(F.window(STAMP, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("value"))
    final = run_update_stream(counts.select(F.col("w.start").alias("window_start"),
                                            F.col("w.end").alias("window_end"), "lines", "value"),
                              ["window_start"], out, checkpoint)
    return final.select("window_start", "window_end", F.col("lines").cast("bigint"), money("value").alias("value"))


def dedup_order_lines(spark: SparkSession, source_dir: str, max_files: int | None = None,
                      out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Each (order_id, order_item_id) once, with its first load stamp and number of loads.

    One stream appends every key to ``<out>/keys`` when it is first seen and never again. A key's
    loads can arrive later and in any order, so a second stream keeps their smallest stamp and
    their number apart, under ``<out>/loads``.
    """
    keys = ["order_id", "order_item_id"]
    out, checkpoint = out or new_workspace(spark, "stream-out"), checkpoint or new_workspace(spark, "stream-checkpoint")
    lines = stream_table(spark, source_dir, "order_item_loads", max_files).select(*keys, STAMP)
    emitted = run_append_stream(lines.select(*keys).dropDuplicates(keys), f"{out}/keys", f"{checkpoint}/keys")
    loads = lines.groupBy(*keys).agg(F.min(STAMP).alias("first_loaded_at"), F.size(F.collect_set(STAMP)).alias("loads"))
    counted = run_update_stream(loads, keys, f"{out}/loads", f"{checkpoint}/loads")
    return emitted.join(counted, keys).select(*keys, "first_loaded_at", F.col("loads").cast("bigint"))


def seller_running_totals(spark: SparkSession, source_dir: str, max_files: int | None = None,
                 out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Per seller: lines, revenue and last load stamp, updated with every micro-batch.

    The streaming aggregate combines rows map-side before the shuffle, so a seller with a
    large share of all lines is one partial row per task.
    """
    lines = stream_table(spark, source_dir, "order_item_loads", max_files)
    totals = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"), F.max(STAMP).alias("last_loaded_at"))
    final = run_update_stream(totals, ["seller_id"], out, checkpoint)
    return final.select("seller_id", F.col("lines").cast("bigint"), money("revenue").alias("revenue"),
                        "last_loaded_at")


def order_line_join(spark: SparkSession, source_dir: str, window_days: int = 3, lateness: str = "30 days",
                    max_files: int | None = None,
                 out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Pairs of order rows and line rows with equal order_id loaded within ``window_days``
    of each other.

    Both sides carry a watermark on their load stamp; with the time-range condition Spark
    evicts join state older than the window plus the allowed lateness on each side.
    """
    orders = stream_table(spark, source_dir, "order_loads", max_files).select(
        "order_id", "order_status", F.col(STAMP).alias("order_loaded_at")).withWatermark("order_loaded_at", lateness)
    lines = stream_table(spark, source_dir, "order_item_loads", max_files).select(
        F.col("order_id").alias("line_order_id"), "order_item_id", "product_id", "price",
        F.col(STAMP).alias("line_loaded_at")).withWatermark("line_loaded_at", lateness)
    span = F.expr(f"INTERVAL {int(window_days)} DAYS")
    joined = orders.join(lines, (F.col("order_id") == F.col("line_order_id"))
                         & (F.col("line_loaded_at") >= F.col("order_loaded_at") - span)
                         & (F.col("line_loaded_at") <= F.col("order_loaded_at") + span))
    return run_append_stream(joined.select("order_id", "order_status", "order_loaded_at", "order_item_id",
                                           "product_id", "price", "line_loaded_at"), out, checkpoint)


def _status_events(loads: DataFrame) -> DataFrame:
    """``order_id`` and ``loads`` (stamp, status; any order) -> ``order_id`` and its ``events``."""
    at = lambda column, i: F.get(F.col(column), i)
    # One status per stamp, should copies of a load disagree.
    ordered = loads.select("order_id", F.sort_array("loads").alias("sorted")).select("order_id", F.filter(
        "sorted", lambda x, i: (i == F.size("sorted") - 1) | ~x["stamp"].eqNullSafe(at("sorted", i + 1)["stamp"])).alias("loads"))
    events = F.transform("loads", lambda x, i: F.struct(
        x["stamp"].alias(STAMP), at("loads", i - 1)["status"].alias("old_status"), x["status"].alias("new_status")))
    return ordered.select("order_id", F.slice(events, 2, F.greatest(F.size("loads") - 1, F.lit(0))).alias("events")).select(
        "order_id", F.filter("events", lambda e: ~e["old_status"].eqNullSafe(e["new_status"])).alias("events"))


def order_status_changes(spark: SparkSession, source_dir: str, max_files: int | None = None,
                         out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """An event whenever an order's normalized status differs from its previous load's.

    The stream's state holds the loads of each order, so they may arrive in any order and in any
    batches. Every new load emits all events of its order anew, which corrects or withdraws those
    that an earlier batch got from fewer loads. Returns the events that hold in the end.
    """
    orders = stream_table(spark, source_dir, "order_loads", max_files)
    loads = orders.groupBy("order_id").agg(F.collect_set(F.struct(
        F.col(STAMP).alias("stamp"), normalized_status("order_status").alias("status"))).alias("loads"))
    # An order with a single load has no events, and had none before.
    events = _status_events(loads.where(F.size("loads") > 1))
    return run_update_stream(events, ["order_id"], out, checkpoint).select("order_id", F.inline("events"))


def late_order_alerts(spark: SparkSession, source_dir: str, days: int = 30,
                      max_files: int | None = None,
                 out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """One alert per (order_id, load stamp) loaded more than ``days`` days after purchase.

    The filter runs before deduplication, so the dedup state holds late rows only.
    """
    orders = stream_table(spark, source_dir, "order_loads", max_files)
    late = orders.select("order_id", STAMP, "order_purchase_timestamp",
                         whole_days("order_purchase_timestamp", STAMP).alias("lag_days")).where(
        F.col(STAMP) > F.timestamp_add("HOUR", F.lit(24 * days), "order_purchase_timestamp"))
    return run_append_stream(late.dropDuplicates(["order_id", STAMP]), out, checkpoint)
