"""Product attributes through time: their history, and what was known at each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.layout import SourceTables
from terrace.operators.cleaning import INGESTION_COLUMN
from terrace.operators.history import validity_intervals
from terrace.plans.commerce import Current

ATTRIBUTES = ["product_category_name", "product_name_length", "product_description_length", "product_photos_qty",
              "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def product_records(tables: SourceTables) -> DataFrame:
    """One row per product and load stamp, from the catalogue and its updates.

    Where both hold a product with the same stamp, the update counts.
    """
    columns = ["product_id", *ATTRIBUTES, INGESTION_COLUMN]
    loads = tables.read("product_loads").select(*columns, F.lit(1).alias("source"))
    updates = tables.read("product_update_loads").select(*columns, F.lit(0).alias("source"))
    # Partitioned by product alone, so the steps that follow reuse this shuffle.
    records = loads.unionByName(updates).repartition("product_id")
    same_load = Window.partitionBy("product_id", INGESTION_COLUMN).orderBy("source")
    return records.withColumn("place", F.row_number().over(same_load)).where("place = 1").select(*columns)


def product_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of every product's attributes across catalogue loads."""
    return validity_intervals(product_records(SourceTables(spark, source_dir)), "product_id", ATTRIBUTES, [])


def product_facts_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current order line with the product attributes known when the order was placed.

    A product's record holds from its stamp to the next one, the first record also before
    its stamp, so each line meets exactly one. Lines of unknown products stay, with nulls.
    The records are dealt out anew before the join, so that adaptive execution can split the
    lines of a best-selling product.
    """
    current = Current(spark, source_dir)
    orders = current.orders.select("order_id", "order_purchase_timestamp")
    lines = current.lines.select("order_id", "order_item_id", "product_id", "price").join(orders, "order_id")
    loads = Window.partitionBy("product_id").orderBy(INGESTION_COLUMN)
    records = product_records(current.t).select(
        F.col("product_id").alias("known_id"), *ATTRIBUTES, F.col(INGESTION_COLUMN).alias("product_loaded_at"),
        F.lag(INGESTION_COLUMN).over(loads).isNull().alias("is_first"),
        F.lead(INGESTION_COLUMN).over(loads).alias("replaced_at")).hint("rebalance")
    sold_at = F.col("order_purchase_timestamp")
    known = ((F.col("product_id") == F.col("known_id"))
             & (F.col("is_first") | (F.col("product_loaded_at") <= sold_at))
             & (F.col("replaced_at").isNull() | (sold_at < F.col("replaced_at"))))
    return lines.join(records, known, "left").select(
        "order_id", "order_item_id", "order_purchase_timestamp", "product_id", "price", "product_loaded_at",
        *ATTRIBUTES)
