"""Current state of each business key: the row of its latest load.

The bronze exports hold one row per key version per load. Reports work on the latest
version of every key. Rows that share a key and a load stamp are copies, so "latest" is
well defined by the stamp alone. Ordering by nothing else lets Catalyst prune every
column a report does not use out of the Parquet scan.

Selection is a window ranked within each key. Spark plans a partial group limit before
the shuffle (copies and older versions are dropped map-side) and the final pick after
it, and the output stays hash-partitioned by the key for the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.columns import normalized_status
from terrace.operators.cleaning import INGESTION_COLUMN, quoted


def latest_rows(df: DataFrame, keys: list[str], stamp: str = INGESTION_COLUMN,
                cluster_by: list[str] | None = None) -> DataFrame:
    """One row per key: the one with the greatest ``stamp``.

    ``cluster_by`` (a subset of ``keys``) hash-partitions the input by fewer columns
    first, so a later join on those columns reuses this shuffle.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    window = Window.partitionBy(*[quoted(k) for k in keys]).orderBy(quoted(stamp).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def current_orders(order_loads: DataFrame) -> DataFrame:
    """Latest row per order_id, with ``status`` = order_status trimmed and lower-cased."""
    return latest_rows(order_loads, ["order_id"]).withColumn("status", normalized_status("order_status"))


def current_lines(order_item_loads: DataFrame) -> DataFrame:
    """Latest row per (order_id, order_item_id), clustered by order_id."""
    return latest_rows(order_item_loads, ["order_id", "order_item_id"], cluster_by=["order_id"])


def current_customers(customer_loads: DataFrame) -> DataFrame:
    """Latest row per customer_id."""
    return latest_rows(customer_loads, ["customer_id"])


def current_payments(payment_loads: DataFrame) -> DataFrame:
    """Latest row per (order_id, payment_sequential), clustered by order_id."""
    return latest_rows(payment_loads, ["order_id", "payment_sequential"], cluster_by=["order_id"])


def current_reviews(review_loads: DataFrame) -> DataFrame:
    """Latest row per (review_id, order_id)."""
    return latest_rows(review_loads, ["review_id", "order_id"])


def current_products(product_loads: DataFrame) -> DataFrame:
    """Latest row per product_id."""
    return latest_rows(product_loads, ["product_id"])


def current_sellers(seller_loads: DataFrame) -> DataFrame:
    """Latest row per seller_id."""
    return latest_rows(seller_loads, ["seller_id"])


def orders_with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders with the person (customer_unique_id) of their customer; orders
    whose customer is unknown are dropped."""
    people = customers.select("customer_id", "customer_unique_id")
    return orders.join(people, "customer_id", "inner")
