"""A sales table that is kept up to date instead of being rebuilt.

One ``VersionedTables`` store holds what the sales rows are made of and the rows themselves:
``orders`` (distinct bronze rows), ``lines`` (distinct silver lines with their load stamp),
``sales`` (with the line's stamp as ``line_loaded_at``) and ``files`` (raw files loaded so far). A
run publishes all four in one switch, so a stopped run leaves nothing behind and no file is
loaded twice.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.operators.cleaning import INGESTION_COLUMN, drop_duplicates, fill_nulls, stamp_ingestion
from terrace.operators.sales import DISTINCT_LINE_COLUMNS, LINE_COLUMNS, ORDER_COLUMNS, distinct_items
from terrace.sinks.versions import VersionedTables
from terrace.sinks.writers import stored
from terrace.sources.files import list_files, read_raw_dataset

LINE_STAMP = "line_loaded_at"
RAW_DATASETS = ("orders", "order_items")


def silver_lines(items: DataFrame) -> DataFrame:
    """Distinct silver lines of bronze order lines, at the grain of the sales table."""
    return distinct_items(fill_nulls(drop_duplicates(items)))


def paired(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales rows of distinct bronze orders and silver lines, each with its line's stamp."""
    lines = lines.select("order_id", *LINE_COLUMNS, F.col(INGESTION_COLUMN).alias(LINE_STAMP))
    return fill_nulls(orders.select(*ORDER_COLUMNS)).join(lines, "order_id").select(*ORDER_COLUMNS, *LINE_COLUMNS, LINE_STAMP)


def sales_of(store: VersionedTables, version: int | None = None) -> DataFrame:
    """The sales table of the current or a given version."""
    return store.read("sales", version).select(*ORDER_COLUMNS, *LINE_COLUMNS)


def publish_sales_version(store: VersionedTables, orders: DataFrame, items: DataFrame) -> int:
    """Build the sales table from bronze orders and lines and publish it as a new version.

    Readers keep the version before until the new one is complete. Returns its number;
    ``store.make_current`` goes back to an earlier one.
    """
    orders, lines = stored(drop_duplicates(orders.select(*ORDER_COLUMNS)), "sales-orders"), stored(silver_lines(items), "sales-lines")
    files = store.spark.createDataFrame([], "dataset STRING, path STRING")
    return store.commit(replace={"orders": orders, "lines": lines, "sales": paired(orders, lines), "files": files})


def refresh_sales(store: VersionedTables, raw_root: str, at: datetime | None = None) -> int | None:
    """Load raw order and line files not loaded before and add the sales rows that they bring.

    Files lie at ``<raw_root>/orders`` and ``<raw_root>/order_items``; their rows get the stamp
    ``at``. New orders are paired with all lines and earlier orders with new lines; earlier sales
    rows are not rewritten. The table then equals one rebuilt from all rows, however files are
    split over runs. Returns the new version, or None if there are no new files.
    """
    at = at or datetime.now(timezone.utc)
    listed = list_files(store.spark, raw_root).select(
        F.split_part("path", F.lit("/"), F.lit(1)).alias("dataset"), "path").where(F.col("dataset").isin(*RAW_DATASETS))
    files = [tuple(r) for r in listed.join(store.read("files"), ["dataset", "path"], "left_anti").collect()]
    if not files:
        return None
    orders, items = (_raw_rows(store, raw_root, dataset, files, at) for dataset in RAW_DATASETS)
    earlier_orders, earlier_lines = store.read("orders"), store.read("lines")
    # Rows can only equal earlier ones that carry the same stamp.
    same_load = F.col(INGESTION_COLUMN) == F.lit(at).cast("timestamp")
    orders = stored(orders.select(*ORDER_COLUMNS).subtract(earlier_orders.where(same_load)), "new-orders")
    lines = stored(silver_lines(items).subtract(earlier_lines.where(same_load).select(*DISTINCT_LINE_COLUMNS)), "new-lines")
    sales = paired(orders, earlier_lines.select(*DISTINCT_LINE_COLUMNS).union(lines)).union(paired(earlier_orders, lines))
    return store.commit(add={"orders": orders, "lines": lines, "sales": sales,
                             "files": store.spark.createDataFrame(files, "dataset STRING, path STRING")})


def _raw_rows(store: VersionedTables, raw_root: str, dataset: str, files: list[tuple[str, str]], at: datetime) -> DataFrame:
    paths = [f"{raw_root}/{path}" for kind, path in files if kind == dataset]
    if not paths:
        like = store.read("orders") if dataset == "orders" else store.read("lines").withColumn("order_item_id", F.lit(0))
        return like.limit(0)
    return stamp_ingestion(read_raw_dataset(store.spark, paths, dataset), at)
