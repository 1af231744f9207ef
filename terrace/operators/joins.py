"""Join helpers: size-checked broadcast and the order-fact joins the reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads no more than ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unmarked and the planner (with adaptive execution) chooses the join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lines_on_orders(lines: DataFrame, orders: DataFrame, order_columns: list[str]) -> DataFrame:
    """Current lines whose order is current, with the given order columns attached.

    Both inputs are hash-partitioned by order_id (see ``terrace.operators.current``), so
    the join adds no exchange of the line table.
    """
    return lines.join(orders.select("order_id", *order_columns), "order_id", "inner")


def order_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders with their customer's person and state (orders without a current
    customer are dropped). Joining orders to customers before lines means only the
    order table moves for the customer_id join, never the larger line table."""
    people = customers.select("customer_id", "customer_unique_id", "customer_state")
    return orders.join(people, "customer_id", "inner")


def per_order_lines(lines: DataFrame) -> DataFrame:
    """Per order: line count, summed price and summed freight (nulls ignored).

    Runs on lines clustered by order_id, so the aggregation needs no shuffle.
    """
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
    )
