"""Stream sources and sinks with exactly-once results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.current import latest_rows
from terrace.session import new_workspace
from terrace.sinks.versions import VersionedTables


# A file counts as too old to load when it is this much older than the newest one seen. Late
# loads are normal, so the limit lies far beyond any real delay.
OLDEST_FILE = "36500d"


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` of a source folder as a file stream.

    A table stored as a folder of Parquet files is streamed file by file; a table stored
    as one file is streamed from its folder with a file-name filter.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", OLDEST_FILE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isdir(path.removeprefix("file:")) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def run_update_stream(df: DataFrame, keys: list[str], out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Run a stream in update mode until all available input is consumed.

    The result is kept below ``out`` as a snapshot with the latest row of every key. The changed
    rows of a micro-batch are put beside it, and once these hold as much as the snapshot, they are
    merged into it. So reading looks at no more than twice the final rows, however many batches
    there were, and small batches don't rewrite a large snapshot. A batch replayed after a
    failure is recognised by its number and changes nothing. Returns the row of each key.
    """
    spark = df.sparkSession
    store = VersionedTables(spark, out or new_workspace(spark, "stream-out"))
    checkpoint = checkpoint or new_workspace(spark, "stream-checkpoint")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes().get("batch", -1):
            return
        store.commit(add={"rows": batch.withColumn("_batch", F.lit(batch_id))}, notes={"batch": batch_id})
        snapshot, *changes = [sum(store.file_sizes(folder)) for folder in store.folders("rows")]
        if changes and sum(changes) >= snapshot:
            store.commit(replace={"rows": latest_rows(store.read("rows"), keys, stamp="_batch")})

    query = (df.writeStream.outputMode("update").foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_rows(store.read("rows"), keys, stamp="_batch").drop("_batch")


def run_append_stream(df: DataFrame, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run an append-mode stream into a Parquet sink (exactly-once through the sink's
    commit log) until all available input is consumed; return the sink's rows."""
    spark = df.sparkSession
    out = out or new_workspace(spark, "stream-out")
    checkpoint = checkpoint or new_workspace(spark, "stream-checkpoint")
    query = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


def money(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0.0))
