"""Person-level reports: a person is a customer_unique_id, reached from a current order
through the latest row of its customer_id. Orders whose customer is unknown are dropped.

Aggregations per person use partial aggregation, so a person with very many orders is
reduced map-side before the shuffle. The two ordered reports (gaps between orders and
running spend) need each person's orders in sequence; they use
``terrace.operators.sequence.running_over``, which splits a person by month of purchase
so even a person holding a large share of all orders is split over many tasks.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import day_fraction, utc_month, utc_wallclock, whole_days
from terrace.operators.current import orders_with_person
from terrace.operators.joins import per_order_lines
from terrace.operators.sequence import running_over
from terrace.plans.commerce import Current

RFM_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def person_orders(cur: Current) -> DataFrame:
    """Current orders with their person."""
    return orders_with_person(cur.orders, cur.customers)


def _valued_orders(cur: Current) -> DataFrame:
    """Person orders with line count and summed price (0.0 / 0 without lines)."""
    return person_orders(cur).join(per_order_lines(cur.lines), "order_id", "left").withColumn(
        "order_value", F.coalesce("price_sum", F.lit(0.0))).withColumn(
        "line_count", F.coalesce("lines", F.lit(0)).cast("bigint"))


def rfm_table(cur: Current, as_of: datetime = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    per_person = _valued_orders(cur).groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("order_value").alias("monetary"),
    )
    return per_person.select(
        "customer_unique_id", "last_purchase",
        whole_days(F.col("last_purchase"), F.lit(as_of).cast("timestamp")).alias("recency_days"),
        "frequency", "monetary")


def customer_rfm(spark: SparkSession, source_dir: str, as_of: datetime = RFM_AS_OF) -> DataFrame:
    """Recency (whole days to ``as_of``), frequency and monetary value per person."""
    return rfm_table(Current(spark, source_dir), as_of)


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with at least two current orders."""
    orders = person_orders(Current(spark, source_dir))
    stats = orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("customer_id").cast("bigint").alias("customer_ids"),
    )
    return stats.where(F.col("orders") >= 2)


def _month_index(ts) -> F.Column:
    wall = utc_wallclock(ts)
    return F.year(wall) * 12 + F.month(wall) - 1


def _month_label(index) -> F.Column:
    return F.format_string("%04d-%02d", (index / 12).cast("int"), (index % 12 + 1).cast("int"))


def _person_months(cur: Current) -> DataFrame:
    """Distinct (person, month index) pairs with the person's first month.

    The distinct pairs are few per person (one per active month), so the per-person
    first month is a small aggregate joined back.
    """
    months = person_orders(cur).select(
        "customer_unique_id", _month_index("order_purchase_timestamp").alias("m")).distinct()
    first = months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort_m"))
    return months.join(first, "customer_unique_id")


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active persons of each first-purchase cohort by months since the cohort month."""
    pm = _person_months(Current(spark, source_dir))
    active = pm.groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).alias("months_since")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active"))
    sizes = pm.where(F.col("m") == F.col("cohort_m")).groupBy("cohort_m").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    return active.join(sizes, "cohort_m").select(
        _month_label(F.col("cohort_m")).alias("cohort"), F.col("months_since").cast("int"),
        "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("retention"))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: buyers, new buyers (first current order that month), returning buyers
    and orders."""
    cur = Current(spark, source_dir)
    pm = _person_months(cur)
    buyers = pm.groupBy("m").agg(
        F.count(F.lit(1)).cast("bigint").alias("buyers"),
        F.count_if(F.col("m") == F.col("cohort_m")).cast("bigint").alias("new_buyers"))
    orders = person_orders(cur).groupBy(_month_index("order_purchase_timestamp").alias("m")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"))
    return buyers.join(orders, "m").select(
        _month_label(F.col("m")).alias("month"), "buyers", "new_buyers",
        (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"), "orders")


def first_order_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's first current order (earliest purchase, then smallest order_id),
    with its line count and value. ``min`` over a (time, order) struct is a partial
    aggregate, so no person's orders are gathered in one place."""
    cur = Current(spark, source_dir)
    first = person_orders(cur).groupBy("customer_unique_id").agg(
        F.min(F.struct("order_purchase_timestamp", "order_id")).alias("first"))
    firsts = first.select("customer_unique_id", "first.order_id", "first.order_purchase_timestamp")
    lines = per_order_lines(cur.lines)
    return firsts.join(lines, "order_id", "left").select(
        "customer_unique_id", "order_id", "order_purchase_timestamp",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("price_sum", F.lit(0.0)).alias("first_value"))


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time between each person's consecutive orders (by purchase time, then order_id)."""
    orders = person_orders(Current(spark, source_dir)).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp")
    ranked = running_over(orders, "customer_unique_id", ["order_purchase_timestamp", "order_id"],
                          F.date_trunc("month", "order_purchase_timestamp"), previous="order_purchase_timestamp")
    return ranked.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp",
        F.col("previous_order_purchase_timestamp").alias("previous_purchase"),
        day_fraction("previous_order_purchase_timestamp", "order_purchase_timestamp").alias("gap_days"))


def running_customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's orders in sequence with their value, number and cumulative value."""
    orders = _valued_orders(Current(spark, source_dir)).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "order_value")
    ranked = running_over(orders, "customer_unique_id", ["order_purchase_timestamp", "order_id"],
                          F.date_trunc("month", "order_purchase_timestamp"), total="order_value")
    return ranked.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", "order_value",
        F.col("position").cast("int").alias("order_number"),
        F.col("running_order_value").alias("cumulative_value"))


def approx_monthly_buyers(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Orders (exact) and distinct buyers (HyperLogLog++ sketch) per purchase month.

    The sketches are built per partition and merged, so no month's buyer set is ever
    materialised.
    """
    orders = person_orders(Current(spark, source_dir))
    return orders.groupBy(utc_month("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("buyers_approx"))
