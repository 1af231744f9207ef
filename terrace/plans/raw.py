"""Raw-zone checks: record validation with a quarantine, and per-file schema drift.

Both read the raw files as Spark text or CSV and do all of their work in Spark
expressions: a record's field count is taken after blanking its quoted sections, its
values are parsed with ``from_csv`` in the raw dialect, and types are classified with
the same timestamp pattern the bronze reader uses.
"""

from __future__ import annotations

import re
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.operators.cleaning import stamp_ingestion
from terrace.sinks.writers import write_parquet
from terrace.sources.files import MULTILINE_DATASETS, RAW_CSV_OPTIONS, RAW_SCHEMAS, RAW_TIMESTAMP_FORMAT, qualified_path
from terrace.layout import Lake
from terrace.session import new_workspace

QUOTED_FIELD = r'"(?:[^"]|"")*"'


def _relative(spark: SparkSession, path_col, root: str | None):
    if not root:
        return path_col
    prefix = qualified_path(spark, root) + "/"
    return F.regexp_extract(path_col, "^" + re.escape(prefix) + "(.*)$", 1)


def _numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path``, ``record_number`` (0 for the header) and ``line`` of every line under ``folder``.

    Files are read in splits, so a large file is spread over tasks. Lines are numbered within
    their split while they are stored once; the splits before it then give each its offset.
    """
    place = new_workspace(spark, "raw-lines")
    spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).write.parquet(place)
    lines = spark.read.parquet(place)
    splits = lines.groupBy("path", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row per split: even a terabyte file has only thousands.
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
                            .alias("offset"))
    return lines.join(offsets, ["path", "split"]).select(
        "path", (F.col("at") + F.col("offset")).alias("record_number"), "line")


def validate_records(spark: SparkSession, folder: str, dataset: str = "orders",
                     root: str | None = None) -> DataFrame:
    """One row per data record of the CSV files under ``folder``.

    Columns: path (relative to ``root`` when given), record_number (1 for the first
    record after the header), the record's fields parsed as text (``f0``...), is_valid
    and reason: 'field_count' when the record does not have exactly the dataset's number
    of fields, else 'bad_timestamp' when a non-empty timestamp field does not match
    ``yyyy-MM-dd HH:mm:ss``, else null. Records are split on line breaks, so this check is
    for datasets whose fields never contain line breaks.
    """
    if dataset in MULTILINE_DATASETS:
        raise ValueError(f"{dataset} records may span lines; validate them after parsing")
    fields = [f.strip().split(" ") for f in RAW_SCHEMAS[dataset].split(",")]
    names = [n for n, _ in fields]
    stamp_slots = [i for i, (_, t) in enumerate(fields) if t.upper() == "TIMESTAMP"]
    lines = _numbered_lines(spark, folder)
    records = lines.where(F.col("record_number") > 0).select(
        _relative(spark, F.col("path"), root).alias("path"), "record_number", "line").select(
        "path", F.col("record_number").cast("int"), F.regexp_replace("line", "\r$", "").alias("line")).where(
        F.col("line") != "")
    text_schema = ", ".join(f"f{i} STRING" for i in range(len(names)))
    options = {k: v for k, v in RAW_CSV_OPTIONS.items() if k in ("sep", "quote", "escape", "mode")}
    parsed = records.select(
        "path", "record_number", "line",
        F.size(F.split(F.regexp_replace("line", QUOTED_FIELD, "Q"), ",", -1)).alias("field_count"),
        F.from_csv("line", text_schema, options).alias("f"))
    bad_stamp = F.lit(False)
    for i in stamp_slots:
        value = F.col(f"f.f{i}")
        bad_stamp = bad_stamp | (value.isNotNull() & (value != "")
                                 & F.try_to_timestamp(value, F.lit(RAW_TIMESTAMP_FORMAT)).isNull())
    reason = (F.when(F.col("field_count") != len(names), "field_count")
              .when(bad_stamp, "bad_timestamp"))
    return parsed.select("path", "record_number", "line", "f.*", reason.alias("reason")).withColumn(
        "is_valid", F.col("reason").isNull())


def quarantine_raw(spark: SparkSession, lake: Lake, dataset: str = "orders", bronze_name: str | None = None,
                   at: datetime | None = None, mode: str = "append") -> DataFrame:
    """Validate a raw dataset, load valid records into bronze and route the others, with
    their reason, to ``<root>/quarantine/<dataset>``.

    The checked records are written once and both destinations are fed from that copy.
    Returns the checked records: path, record_number, first field, is_valid, reason.
    """
    checked_path = f"{lake.root}/checked/{lake.dataset}/{dataset}"
    checked = validate_records(spark, lake.raw(dataset), dataset, root=lake.root)
    checked.write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    fields = [f.strip().split(" ") for f in RAW_SCHEMAS[dataset].split(",")]
    typed = []
    for i, (name, kind) in enumerate(fields):
        value = F.col(f"f{i}")
        if kind.upper() == "TIMESTAMP":
            # Parsed in the session zone, then moved so the written wall clock reads as UTC.
            parsed = F.try_to_timestamp(value, F.lit(RAW_TIMESTAMP_FORMAT))
            value = F.from_utc_timestamp(parsed, F.current_timezone())
        else:
            value = value.cast(kind.lower())
        typed.append(value.alias(name))
    valid = checked.where("is_valid").select(*typed)
    write_parquet(stamp_ingestion(valid, at), lake.bronze(bronze_name or dataset), mode)
    invalid = checked.where(~F.col("is_valid")).select("path", "record_number", "line", "reason")
    write_parquet(stamp_ingestion(invalid, at), f"{lake.root}/quarantine/{lake.dataset}/{dataset}", mode)
    return checked.select("path", "record_number", F.col("f0").alias(fields[0][0]), "is_valid", "reason")


def _value_type() -> F.Column:
    v = F.col("value")
    integral = v.rlike(r"^[+-]?[0-9]+$")
    as_long = F.try_cast(v, "bigint") if hasattr(F, "try_cast") else v.try_cast("bigint")
    numeric = v.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return (F.when(integral & as_long.between(-(2 ** 31), 2 ** 31 - 1), "int")
            .when(integral & as_long.isNotNull(), "bigint")
            .when(numeric, "double")
            .when(F.lower(v).isin("true", "false"), "boolean")
            .when(F.try_to_timestamp(v).isNotNull(), "timestamp")
            .otherwise("string"))


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``names``, the column names in the first line of every file under ``folder``."""
    first = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"), "value").where(
        F.col("_metadata.file_block_start") == 0).groupBy("path").agg(F.min_by("value", "at").alias("header"))
    cells = F.regexp_extract_all(F.concat(F.lit(","), "header"), F.lit(f",({QUOTED_FIELD}|[^,]*)"), F.lit(1))
    return first.select("path", F.transform(cells, lambda cell, i: F.when(cell == "", F.format_string("_c%d", i))
                                            .otherwise(F.regexp_replace(F.regexp_replace(cell, '^"|"$', ""), '""', '"')))
                        .alias("names"))


def schema_drift(spark: SparkSession, raw_root: str, datasets: list[str], root: str | None = None) -> DataFrame:
    """Per raw file and column, the type CSV inference would give that file alone, and
    whether files of the same dataset disagree on it.

    Every value is classified once (int, bigint, double, boolean, timestamp, string);
    a file's column type is the widest class among its non-empty values (numeric classes
    widen to double, any other mix is string, no values is string). Each file is read by its
    own header: columns may stand in another order, or be absent, from file to file.
    """
    parts, named = [], []
    for dataset in datasets:
        reader = spark.read.option("header", "true").option("quote", '"').option("escape", '"')
        if dataset in MULTILINE_DATASETS:
            reader = reader.option("multiLine", "true")
        folder = f"{raw_root.rstrip('/')}/{dataset}"
        headers = _headers(spark, folder)
        width = headers.agg(F.max(F.size("names"))).first()[0] or 1
        rows = reader.schema(", ".join(f"c{i} STRING" for i in range(width))).csv(folder).select(
            F.col("_metadata.file_path").alias("path"), F.array(*[f"c{i}" for i in range(width)]).alias("cells"))
        place = _relative(spark, F.col("path"), root).alias("path")
        parts.append(rows.join(headers, "path").select(
            F.lit(dataset).alias("dataset"), place,
            F.inline(F.arrays_zip(F.col("names").alias("column_name"), F.col("cells").alias("value")))
            .alias("column_name", "value")).where(F.col("column_name").isNotNull()))
        named.append(headers.select(F.lit(dataset).alias("dataset"), place, F.explode("names").alias("column_name")))
    values = reduce(DataFrame.unionByName, parts)
    classified = values.where(F.col("value").isNotNull() & (F.col("value") != "")).withColumn("kind", _value_type())
    seen = classified.groupBy("dataset", "path", "column_name").agg(F.collect_set("kind").alias("kinds"))
    columns = reduce(DataFrame.unionByName, named).distinct()
    kinds = F.coalesce(F.col("kinds"), F.array().cast("array<string>"))

    def only(*allowed):
        return F.forall(kinds, lambda k: k.isin(*allowed))

    inferred = (F.when(F.size(kinds) == 0, "string")
                .when(only("int"), "int")
                .when(only("int", "bigint"), "bigint")
                .when(only("int", "bigint", "double"), "double")
                .when(only("boolean"), "boolean")
                .when(only("timestamp"), "timestamp")
                .otherwise("string"))
    typed = columns.join(seen, ["dataset", "path", "column_name"], "left").select(
        "dataset", "path", "column_name", inferred.alias("inferred_type"))
    # One row per file and column: the window's groups are as small as the file count.
    per_column = Window.partitionBy("dataset", "column_name")
    return typed.withColumn("drifted", F.size(F.collect_set("inferred_type").over(per_column)) > 1)
