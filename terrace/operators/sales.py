"""The sales model: orders joined to their distinct order lines.

Grain: one row per pair of order row and distinct line, where a line is identified by
(order_id, product_id, seller_id, shipping_limit_date, price, freight_value,
row_ingestion_timestamp). The line number is left out before the DISTINCT, so identical
units of one product in one order collapse into one row; summing ``price`` over the
model therefore counts such a product once per order. The lines' load stamp takes part
in the DISTINCT but is not output: with m loads of an order and n loads of its line the
model holds m x n rows. Orders without lines and lines without orders are absent; keys
are compared with plain equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "row_ingestion_timestamp",
]
LINE_COLUMNS = ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
DISTINCT_LINE_COLUMNS = ["order_id", *LINE_COLUMNS, "row_ingestion_timestamp"]


def distinct_items(items: DataFrame, clustered: bool = False) -> DataFrame:
    """Order lines projected to the sales grain (no line number) and deduplicated.

    The lines are hash-partitioned by order_id before the DISTINCT: that partitioning
    already satisfies the DISTINCT's grouping (order_id is one of its keys) and the
    join's, so the line table crosses the network once for both. Lines that come
    ``clustered``, from a table bucketed by order_id, need not cross it at all.
    """
    lines = items.select(*DISTINCT_LINE_COLUMNS)
    return (lines if clustered else lines.repartition("order_id")).distinct()


def sales_lines(orders: DataFrame, items: DataFrame, order_id: str | None = None, clustered: bool = False) -> DataFrame:
    """Inner equi-join of orders to ``distinct_items(items)`` on order_id: 14 columns.

    ``order_id`` restricts the model to one order; the predicate is pushed into both
    scans.
    """
    if order_id is not None:
        orders = orders.where(F.col("order_id") == order_id)
        items = items.where(F.col("order_id") == order_id)
    lines = distinct_items(items, clustered).drop("row_ingestion_timestamp")
    joined = orders.select(*ORDER_COLUMNS).join(lines, "order_id", "inner")
    return joined.select(*ORDER_COLUMNS, *LINE_COLUMNS)
