"""The layered pipeline: raw to bronze, bronze to silver, silver to sales.

Each job runs the fewest actions its outputs need: raw to bronze is one write (plus
schema inference only when no schema is declared); bronze to silver is one table write
that also carries the null report (an ``observe`` on the same pass) and one Parquet
write fed from that table; the sales publication is one Parquet write and one path-table
write fed from those files, so both sinks hold exactly the same rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from terrace.layout import BRONZE_TABLES, SILVER_NAMES, Lake, SourceTables
from terrace.operators.cleaning import drop_duplicates, fill_nulls, null_count_columns, stamp_ingestion
from terrace.operators.sales import sales_lines
from terrace.session import new_workspace
from terrace.sinks.writers import ensure_database, replace_table, table_buckets, write_parquet, write_path_table
from terrace.sources.files import RAW_SCHEMAS, read_raw, read_raw_dataset

# Raw dataset folder -> bronze table it feeds.
RAW_TO_BRONZE = {"orders": "order_loads", "customers": "customer_loads", "order_reviews": "review_loads"}


# Silver tables that the sales model joins by order_id.
SALES_INPUTS = ("orders", "order_items")
BUCKET_BYTES = 256 << 20


def new_lake(spark: SparkSession, label: str = "lake", table_format: str = "parquet", buckets: int = 0) -> Lake:
    """A lake in a fresh folder under the shared working folder, with its own database."""
    root = new_workspace(spark, label)
    return Lake(root=root, database=f"shop_{uuid.uuid4().hex[:10]}", table_format=table_format, buckets=buckets)


def buckets_for(spark: SparkSession, path: str) -> int:
    """How many buckets the dataset at ``path`` fills, with work for every core of the session."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getLength()
    return max(spark.sparkContext.defaultParallelism, -(-size // BUCKET_BYTES))


def raw_to_bronze(spark: SparkSession, lake: Lake, name: str, fmt: str = "csv", mode: str = "overwrite",
                  at: datetime | None = None, bronze_name: str | None = None, **options) -> str:
    """Read the raw files of dataset ``name``, stamp them with one load time, write bronze.

    Known datasets are read in their declared schema and CSV dialect; others with the
    generic reader (header and inferred types for CSV). Returns the bronze path.
    """
    source = lake.raw(name)
    if fmt == "csv" and name in RAW_SCHEMAS:
        df = read_raw_dataset(spark, source, name, **options)
    else:
        df = read_raw(spark, source, fmt, **options)
    target = lake.bronze(bronze_name or name)
    write_parquet(stamp_ingestion(df, at), target, mode)
    return target


@dataclass
class SilverReport:
    """What a bronze-to-silver run published and what it found."""

    table: str
    path: str
    rows: int
    null_counts: dict = field(default_factory=dict)


def bronze_to_silver(spark: SparkSession, bronze: str | list[str] | DataFrame, lake: Lake, target: str,
                     mode: str = "overwrite", all_numeric: bool = False, exclude=()) -> SilverReport:
    """Deduplicate whole rows, count nulls, fill them by type, publish files and a table.

    Order matters and is kept: deduplication first, null counts over the distinct rows,
    filling last. The catalog table always holds this run's rows; the silver Parquet
    folder obeys ``mode``. The table write runs the plan once and also yields the null
    counts; the Parquet write reads the table instead of recomputing the plan.
    """
    if isinstance(bronze, DataFrame):
        df = bronze
    else:
        df = spark.read.parquet(*([bronze] if isinstance(bronze, str) else bronze))
    buckets = ("order_id", lake.buckets) if lake.buckets and target in SALES_INPUTS else None
    # Equal rows share their order_id, so one shuffle by it serves deduplication and buckets.
    deduped = drop_duplicates(df.repartition(lake.buckets, "order_id") if buckets else df)
    observation = Observation(f"silver_{target}")
    observed = deduped.observe(observation, F.count(F.lit(1)).alias("__rows"), *null_count_columns(deduped))
    ensure_database(spark, lake.database, lake.warehouse())
    name = replace_table(fill_nulls(observed, all_numeric=all_numeric, exclude=exclude),
                         lake.table(target), lake.table_format, buckets)
    metrics = dict(observation.get)
    rows = int(metrics.pop("__rows", 0))
    write_parquet(spark.table(name), lake.silver(target), mode)
    return SilverReport(table=name, path=lake.silver(target), rows=rows,
                        null_counts={k: int(v) for k, v in metrics.items()})


def publish_sales(spark: SparkSession, lake: Lake, orders_table: str, items_table: str) -> str:
    """Build the sales model from the silver catalog tables and overwrite both sinks.

    Tables bucketed alike by order_id are joined bucket by bucket, without a shuffle. Returns
    the path of the sales table.
    """
    buckets = table_buckets(spark, items_table)
    clustered = buckets is not None and buckets == table_buckets(spark, orders_table)
    sales = sales_lines(spark.table(orders_table), spark.table(items_table), clustered=clustered)
    files = lake.silver("sales")
    write_parquet(sales, files, "overwrite")
    table_path = lake.table_path("sales")
    write_path_table(spark.read.parquet(files), table_path, lake.table_format, "overwrite")
    return table_path


# ---------------------------------------------------------------------------------------
# Entry points over a folder of bronze tables.


def publish_sales_from_bronze(spark: SparkSession, source_dir: str, table_format: str = "parquet") -> DataFrame:
    """Silver orders and order lines from the bronze exports, then the sales model.

    Returns the rows of the published sales table.
    """
    tables = SourceTables(spark, source_dir)
    lake = new_lake(spark, "sales", table_format, buckets_for(spark, tables.path("order_item_loads")))
    orders = bronze_to_silver(spark, tables.path("order_loads"), lake, SILVER_NAMES["order_loads"])
    items = bronze_to_silver(spark, tables.path("order_item_loads"), lake, SILVER_NAMES["order_item_loads"])
    path = publish_sales(spark, lake, orders.table, items.table)
    return spark.read.format(table_format).load(path)


def silver_table(spark: SparkSession, source_dir: str, bronze_table: str, mode: str = "overwrite") -> DataFrame:
    """Run bronze to silver for one bronze export and return the published table."""
    lake = new_lake(spark, "silver")
    report = bronze_to_silver(spark, SourceTables(spark, source_dir).path(bronze_table), lake,
                              SILVER_NAMES[bronze_table], mode)
    return spark.table(report.table)


def daily_refresh(spark: SparkSession, lake: Lake, history_dir: str | None = None,
                  at: datetime | None = None) -> DataFrame:
    """One day's run of the whole pipeline, in order.

    1. Every raw dataset present in the lake's raw zone is appended to its bronze table
       with one load stamp ``at``.
    2. Every bronze table (earlier loads from ``history_dir`` plus the lake's bronze
       folder) goes to silver.
    3. The sales model is published from the silver orders and order lines.

    Returns one row per step: layer, table, rows (rows written to the silver tables and
    the sales table; null for bronze appends, which are not counted to save a pass).
    """
    at = at or datetime.now(timezone.utc)
    steps = []
    appended = set()
    for raw_name, bronze_name in RAW_TO_BRONZE.items():
        if _exists(spark, lake.raw(raw_name)):
            raw_to_bronze(spark, lake, raw_name, mode="append", at=at, bronze_name=bronze_name)
            appended.add(bronze_name)
            steps.append(("bronze", bronze_name, None))
    history = SourceTables(spark, history_dir) if history_dir else None
    silver = {}
    for bronze_name in BRONZE_TABLES:
        parts = []
        if history is not None and _exists(spark, history.path(bronze_name)):
            parts.append(history.read(bronze_name))
        if bronze_name in appended:
            parts.append(spark.read.parquet(lake.bronze(bronze_name)))
        if not parts:
            continue
        bronze = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        report = bronze_to_silver(spark, bronze, lake, SILVER_NAMES[bronze_name])
        silver[bronze_name] = report
        steps.append(("silver", report.table, report.rows))
    if "order_loads" in silver and "order_item_loads" in silver:
        path = publish_sales(spark, lake, silver["order_loads"].table, silver["order_item_loads"].table)
        steps.append(("sales", path, None))
    return spark.createDataFrame(steps, "layer STRING, target STRING, rows BIGINT")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
