"""Find documents with equal texts by merging sorted runs of digests in rounds.

Every task sorts the digests of its documents into a run and keeps, for each text, the best
document it has seen and the number of copies. Runs are then exchanged in rounds: in each, a
partition sends every share of its run to one of a few neighbours, which merges the runs it
receives in sorted order. After the last round each partition holds one merged run for its own
part of the digests. Copies melt together from the first run on, so a text that a third of
all documents hold is one entry per run, and no partition ever sees more than its share.

An entry is keyed by the SHA-256 digest together with the length of the normalised text and a
second, unrelated hash, so an entry only ever absorbs one that agrees in all three.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.session import new_workspace, ship_package

MOST_RUNS = 64  # merged at once
_KEY = ["digest", "size", "check"]


def keep_one_of_equal_texts(docs: DataFrame) -> DataFrame:
    """The document that stays for every document, among those with equal texts.

    ``docs`` needs ``doc_id`` (whole number) and ``text``. Texts are equal when they are the
    same after deleting ASCII white space; null counts as empty. The longest original text
    stays (in code points), and of equally long ones the smallest ``doc_id``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows in the group),
    ``kept`` and ``text_sha256`` (lower-case hex digest of the normalised text). A row without a
    ``doc_id`` is counted in its group, and stays only where no other row does; all rows that
    share the ``doc_id`` that stays are marked ``kept``.
    """
    spark = docs.sparkSession
    bare = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), " \t\n\x0b\x0c\r", "")
    place = new_workspace(spark, "text-digests")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(F.coalesce("text", F.lit(""))).alias("length"),
                 bare.alias("bare"))
     .select("doc_id", "length", F.unhex(F.sha2("bare", 256)).alias("digest"),
             F.octet_length("bare").alias("size"), F.xxhash64("bare").alias("check")).write.parquet(place))
    digests = spark.read.parquet(place)
    groups = merge_runs(digests).where("copies > 1")
    # Only texts with copies are looked up; a text with very many is split as a skewed join.
    return digests.join(groups, _KEY, "left").select(
        "doc_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.when(F.col("copies").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("best.doc_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def merge_runs(digests: DataFrame) -> DataFrame:
    """One entry per distinct text: its key, ``copies`` and ``best`` (the document that stays)."""
    ship_package(digests.sparkSession)
    parts = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = 2
    while MOST_RUNS ** rounds < parts:
        rounds += 1
    fan_in = math.ceil(round(parts ** (1 / rounds), 6))
    # Larger length first, then the smaller doc_id; a missing doc_id comes last.
    rank = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id")
    runs = digests.select(*_KEY, rank.alias("best"), F.lit(1).cast("long").alias("copies"))
    runs = runs.sortWithinPartitions(*_KEY, "best").mapInArrow(_melt, runs.schema)
    # A digest's own partition is reached one digit per round; the other digits keep the sender's.
    home = F.pmod("check", F.lit(fan_in ** rounds))
    for done in range(rounds):
        step = fan_in ** (rounds - done - 1)
        place = (home - F.pmod(home, F.lit(step)) + F.pmod(F.spark_partition_id(), F.lit(step))).cast("int")
        runs = (runs.withColumn("place", place).repartitionById(fan_in ** rounds, "place").drop("place")
                .sortWithinPartitions(*_KEY, "best").mapInArrow(_melt, runs.schema))
    return runs


def _melt(batches):
    """Join neighbours with equal keys in a sorted run: the first is the best, copies add up."""
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        run = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks().to_batches()[0]
        key = np.column_stack([
            np.frombuffer(b"".join(run["digest"].to_pylist()), np.int64).reshape(-1, 4),
            run["size"].to_numpy(), run["check"].to_numpy()])
        heads = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
        copies = pa.array(np.add.reduceat(run["copies"].to_numpy(), heads))
        first = run.take(pa.array(heads))
        melted = pa.RecordBatch.from_arrays(
            [copies if name == "copies" else first[name] for name in run.schema.names], schema=run.schema)
        held = melted.slice(melted.num_rows - 1)
        if melted.num_rows > 1:
            yield melted.slice(0, melted.num_rows - 1)
    if held:
        yield held


def equal_texts(spark, source_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which one of the group stays."""
    return keep_one_of_equal_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
