"""Incremental raw ingestion: load each newly landed raw file into bronze exactly once.

The raw folder is read as a file stream. The stream's checkpoint remembers which files
were loaded, so every run (``availableNow``: all files landed so far, then stop) loads
only new files, a run with no new files adds nothing, and a run stopped midway resumes
where it left off. Each file's rows carry its path and the time of the micro-batch that
loaded it.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from terrace.sources.files import MULTILINE_DATASETS, RAW_CSV_OPTIONS, RAW_SCHEMAS, qualified_path
from terrace.streaming.runner import OLDEST_FILE


def ingest_new_files(spark: SparkSession, folder: str, bronze_path: str, checkpoint: str,
                     dataset: str = "orders", max_files: int | None = None) -> None:
    """Append the records of raw files not loaded before to the bronze Parquet folder."""
    reader = spark.readStream.schema(RAW_SCHEMAS[dataset]).options(**RAW_CSV_OPTIONS).option(
        "maxFileAge", OLDEST_FILE)
    if dataset in MULTILINE_DATASETS:
        reader = reader.option("multiLine", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    prefix = qualified_path(spark, folder) + "/"
    rows = reader.csv(folder).select(
        "*",
        F.regexp_extract(F.col("_metadata.file_path"), "^" + re.escape(prefix) + "(.*)$", 1).alias("source_path"),
        F.current_timestamp().alias("row_ingestion_timestamp"))
    query = (rows.writeStream.format("parquet").option("path", bronze_path)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
