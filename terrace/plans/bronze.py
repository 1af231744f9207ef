"""Reports and history jobs over the bronze exports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import utc_month
from terrace.layout import BRONZE_TABLES, SourceTables
from terrace.operators import history, profiling
from terrace.operators.cleaning import null_rows, silver_form
from terrace.operators.sales import distinct_items, sales_lines
from terrace.plans.layers import silver_table
from terrace.session import new_workspace
from terrace.sinks.versions import VersionedTables
from terrace.sinks.writers import write_partitioned

ORDERS_AS_OF_DEFAULT = datetime(2024, 7, 1, tzinfo=timezone.utc)


def unapproved_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze order rows with no approval time, repeated rows kept."""
    return null_rows(SourceTables(spark, source_dir).order_loads, "order_approved_at")


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """total_rows, distinct_rows and duplicate_rows of every bronze table."""
    tables = SourceTables(spark, source_dir)
    return profiling.per_table({t: profiling.duplicate_report(tables.read(t)) for t in BRONZE_TABLES})


def null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count per column of every bronze table, over its distinct rows."""
    tables = SourceTables(spark, source_dir)
    return profiling.per_table({t: profiling.null_counts_after_dedup(tables.read(t)) for t in BRONZE_TABLES})


def silver_null_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts per column and load day of every bronze table, to spot feeds that start
    sending blanks."""
    tables = SourceTables(spark, source_dir)
    return profiling.per_table({t: profiling.null_trend(tables.read(t)) for t in BRONZE_TABLES})


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct rows per load stamp of every bronze table."""
    tables = SourceTables(spark, source_dir)
    return profiling.per_table({t: profiling.load_audit(tables.read(t)) for t in BRONZE_TABLES})


def distinct_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines at the sales grain (no line number), deduplicated."""
    return distinct_items(SourceTables(spark, source_dir).order_item_loads)


def sales_for_one_order(spark: SparkSession, source_dir: str, order_id: str | None = None) -> DataFrame:
    """Sales rows of one order. Without ``order_id`` the first order id in string order
    that has lines is used, so the check always looks at a real order."""
    tables = SourceTables(spark, source_dir)
    if order_id is None:
        order_id = (tables.order_item_loads.join(tables.order_loads.select("order_id"), "order_id", "left_semi")
                    .agg(F.min("order_id")).first()[0])
    return sales_lines(tables.order_loads, tables.order_item_loads, order_id=order_id)


def late_arriving_orders(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Orders first loaded more than ``days`` days after purchase."""
    return history.late_first_loads(SourceTables(spark, source_dir).order_loads, days)


def conflicting_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose bronze rows disagree in content across loads."""
    return history.conflicting_versions(SourceTables(spark, source_dir).order_loads)


def order_merge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order load: inserted, updated and unchanged orders."""
    return history.merge_audit(SourceTables(spark, source_dir).order_loads)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of every customer's address."""
    return history.validity_intervals(
        SourceTables(spark, source_dir).customer_loads, "customer_id",
        ["customer_zip_code_prefix", "customer_city", "customer_state"], ["customer_unique_id"])


def orders_as_of(spark: SparkSession, source_dir: str, moment: datetime = ORDERS_AS_OF_DEFAULT) -> DataFrame:
    """Every order as the bronze history knew it at ``moment``."""
    return history.as_of(SourceTables(spark, source_dir).order_loads, ["order_id"], moment)


def upsert_current_orders(spark: SparkSession, source_dir: str, state_path: str | None = None) -> DataFrame:
    """Merge the bronze order loads into the current-state table at ``state_path``.

    The table remembers how many rows of each load it has merged. Loads may arrive in any order
    and in parts; one that has grown since is merged again, which changes nothing for the rows
    merged before, and a run without new rows changes nothing at all. Readers see the former
    version until the merged one is complete.
    """
    store = VersionedTables(spark, state_path or new_workspace(spark, "current-orders"))
    loads = SourceTables(spark, source_dir).order_loads
    seen = loads.groupBy("row_ingestion_timestamp").agg(F.count(F.lit(1)).alias("rows"))
    current = None
    if store.current() is not None:
        current = store.read("orders")
        grown = seen.join(store.read("loads"), ["row_ingestion_timestamp", "rows"], "left_anti")
        if grown.isEmpty():
            return current
        loads = loads.join(grown, "row_ingestion_timestamp", "left_semi").select(*loads.columns)
    store.commit(replace={"loads": seen, "orders": history.merge_current(current, loads, ["order_id"])})
    return store.read("orders")


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct broken references between the bronze tables, one row per check."""
    t = SourceTables(spark, source_dir)
    products = t.product_loads
    checks = {
        "lines_without_order": profiling.missing_keys(t.order_item_loads, "order_id", t.order_loads, "order_id"),
        "orders_without_lines": profiling.missing_keys(t.order_loads, "order_id", t.order_item_loads, "order_id"),
        "payments_without_order": profiling.missing_keys(t.payment_loads, "order_id", t.order_loads, "order_id"),
        "reviews_without_order": profiling.missing_keys(t.review_loads, "order_id", t.order_loads, "order_id"),
        "orders_without_customer": profiling.missing_keys(t.order_loads, "customer_id", t.customer_loads,
                                                          "customer_id"),
        "lines_unknown_product": profiling.missing_keys(t.order_item_loads, "product_id", products, "product_id"),
        "lines_unknown_seller": profiling.missing_keys(t.order_item_loads, "seller_id", t.seller_loads,
                                                       "seller_id"),
        "untranslated_categories": profiling.missing_keys(products, "product_category_name",
                                                          t.category_translation, "product_category_name"),
    }
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations") for name, df in checks.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def partitioned_silver_orders(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Silver orders written partitioned by purchase month (UTC, 'yyyy-MM').

    The write uses dynamic partition overwrite, so rewriting the rows of some months
    replaces those months' folders and leaves the others untouched.
    """
    path = path or new_workspace(spark, "orders-by-month")
    silver = silver_form(SourceTables(spark, source_dir).order_loads)
    with_month = silver.withColumn("purchase_month", utc_month("order_purchase_timestamp"))
    # One shuffle by month so each task writes whole month folders (few, large files).
    write_partitioned(with_month.hint("rebalance", "purchase_month"), path, "purchase_month")
    return spark.read.parquet(path)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze to silver for order_loads; returns the published table."""
    return silver_table(spark, source_dir, "order_loads")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze to silver for order_item_loads; returns the published table."""
    return silver_table(spark, source_dir, "order_item_loads")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze to silver for customer_loads; returns the published table."""
    return silver_table(spark, source_dir, "customer_loads")


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze to silver for payment_loads; returns the published table."""
    return silver_table(spark, source_dir, "payment_loads")


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze to silver for review_loads; returns the published table."""
    return silver_table(spark, source_dir, "review_loads")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze to silver for product_loads; returns the published table."""
    return silver_table(spark, source_dir, "product_loads")


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze to silver for seller_loads; returns the published table."""
    return silver_table(spark, source_dir, "seller_loads")


def convert_products_format(spark: SparkSession, source_dir: str, fmt: str = "orc",
                            mode: str = "overwrite", dest: str | None = None) -> DataFrame:
    """Rewrite the product export (Parquet) in another table format at a new path and
    return the rows read back from there."""
    from terrace.sinks.writers import convert_dataset

    dest = dest or new_workspace(spark, f"products-{fmt}")
    convert_dataset(spark, SourceTables(spark, source_dir).path("product_loads"), dest, fmt, mode)
    return spark.read.format(fmt).load(dest)
