"""File and catalog readers.

Raw drops arrive as comma-separated text with a header. Reading them with an explicit
schema costs one pass; inference (the default of ``read_csv`` without a schema) costs an
extra pass over the data and loses information (``01310`` becomes ``1310``), so the
bronze jobs pass the declared raw schemas below.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared types of the raw CSV datasets, in file column order.
RAW_SCHEMAS = {
    "orders": (
        "order_id STRING, customer_id STRING, order_status STRING, "
        "order_purchase_timestamp TIMESTAMP, order_approved_at TIMESTAMP, "
        "order_delivered_carrier_date TIMESTAMP, order_delivered_customer_date TIMESTAMP, "
        "order_estimated_delivery_date TIMESTAMP"
    ),
    "customers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix STRING, "
        "customer_city STRING, customer_state STRING"
    ),
    "order_reviews": (
        "review_id STRING, order_id STRING, review_score INT, review_comment_title STRING, "
        "review_comment_message STRING, review_creation_date TIMESTAMP, "
        "review_answer_timestamp TIMESTAMP"
    ),
    "order_items": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "shipping_limit_date TIMESTAMP, price DOUBLE, freight_value DOUBLE"
    ),
}

# How raw timestamps are written, and the zone they are written in.
RAW_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
RAW_TIME_ZONE = "UTC"

# Options of the raw CSV dialect: quoted fields may hold commas, line breaks and doubled
# quotes; text is kept as written; unparseable values become null and the record stays.
RAW_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "timestampFormat": RAW_TIMESTAMP_FORMAT,
    "timeZone": RAW_TIME_ZONE,
}

# Datasets whose quoted fields may span lines. Multi-line parsing reads each file in one
# task, so it is used only where records can contain line breaks.
MULTILINE_DATASETS = {"order_reviews"}


def read_raw(spark: SparkSession, path: str | list[str], fmt: str = "csv", schema=None, **options) -> DataFrame:
    """Read raw files of any format Spark knows; ``fmt`` names both the files and the reader.

    CSV gets a header and, without ``schema``, inferred types.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_csv(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """Comma-separated text with a header; types inferred unless ``schema`` is given."""
    return read_raw(spark, path, "csv", schema, **options)


def read_raw_dataset(spark: SparkSession, path: str | list[str], dataset: str, **options) -> DataFrame:
    """Read one raw dataset in its declared schema and dialect."""
    merged = dict(RAW_CSV_OPTIONS)
    if dataset in MULTILINE_DATASETS:
        merged["multiLine"] = "true"
    merged.update(options)
    return read_raw(spark, path, "csv", RAW_SCHEMAS[dataset], **merged)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a layer's Parquet folder."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by (qualified) name."""
    return spark.table(name)


def qualified_path(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark's file sources report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def list_files(spark: SparkSession, root: str, glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """One row per data file under ``root``: path relative to the root, size and mtime.

    Listing runs through the ``binaryFile`` source with the content column pruned, so
    only file metadata is read; directories are not rows.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    prefix = qualified_path(spark, root) + "/"
    listed = reader.load(root).select("path", "length", "modificationTime")
    relative = F.regexp_extract(F.col("path"), "^" + re.escape(prefix) + "(.*)$", 1)
    return listed.select(
        relative.alias("path"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modification_time"),
    )
