"""Orders as nested records, for a search index or a support application."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.current import latest_rows
from terrace.plans.commerce import Current
from terrace.session import new_workspace

_STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_PARTS = {
    "lines": ["order_item_id", "product_id", "product_category_name", "seller_id", "price", "freight_value"],
    "payments": ["payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "reviews": ["review_id", "review_score", "review_comment_title", "review_comment_message", "review_answer_timestamp"],
}


def nested_orders(current: Current) -> DataFrame:
    """One record per current order with its customer, lines, payments and reviews.

    Lists are ordered by their entries' first field and empty where an order has none.
    """
    products = current.products.select("product_id", "product_category_name")
    parts = {"lines": current.lines.join(products, "product_id", "left"), "payments": current.payments, "reviews": current.reviews}
    customer = F.struct("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    orders = latest_rows(current.t.order_loads, ["order_id"]).select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    record = orders.join(current.customers.select("customer_id", customer.alias("customer")), "customer_id", "left")
    for name, fields in _PARTS.items():
        entries = parts[name].groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))
        record = record.join(entries, "order_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return record.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "customer", *_PARTS)


def order_documents(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the nested orders as JSON, one record per line, and return them read back."""
    path = path or new_workspace(spark, "order-documents")
    records = nested_orders(Current(spark, source_dir))
    records.write.option("timestampFormat", _STAMP_FORMAT).json(path)
    return spark.read.schema(records.schema).option("timestampFormat", _STAMP_FORMAT).json(path)
