"""Delete lines, or runs of lines, that occurred earlier in the corpus, with built-in functions only.

Winnowing picks fingerprints: in every window of consecutive lines, the smallest line hash.
The choice depends on the window's own lines alone, so two equal windows always share a
fingerprint, wherever they stand. Fingerprints found at only one place rule out their
windows at once. The others are extended to the windows on both sides of them, and of equal
windows only the first one, by ``doc_id`` and position, keeps its lines.

Equal windows meet in aggregates that keep one smallest position, so a line that a third of
all documents hold never brings its copies together as pairs. What the aggregates find is dealt
out anew or stored before the windows look it up, so that adaptive execution can split the copies
of such a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.rows import packed, restored
from terrace.session import new_workspace

_FILLED = "trim(LEADING ' \\t\\r\\f\\u000B' FROM {}) <> ''"  # holds more than white space


def remove_repeated_lines(docs: DataFrame, run: int = 1, spare_blank: bool = False) -> DataFrame:
    """Cut every line that belongs to a run of at least ``run`` lines found earlier.

    ``docs`` needs ``doc_id`` (whole number) and ``text``; lines end at line feeds and are
    compared exactly. A line goes when any ``run`` consecutive lines around it also start
    earlier, in a document with a smaller ``doc_id`` or further up in the same one. Runs are
    judged on the given texts, not on what is left of them. With ``spare_blank``, lines that
    are empty or hold only white space stay, so paragraphs remain apart.

    Returns one row per input row with ``doc_id``, ``text`` as it was, ``rest`` (a struct of
    the other columns), ``kept_text``, ``n_lines`` and ``n_removed``. Null texts stay null
    and have no lines. Rows without a ``doc_id``, and texts of fewer lines than ``run``, stay
    whole. Rows that share a ``doc_id`` do not count as earlier than each other.
    """
    spark = docs.sparkSession
    docs = packed(docs)
    starts = f"sequence(0, size(hashes) - {run})"
    if spare_blank:
        starts = f"filter({starts}, i -> exists(slice(filled, i + 1, {run}), x -> x))"
    place = new_workspace(spark, "line-windows")
    (docs.where("doc_id is not null")
     .select("doc_id", F.expr("split(text, '\\n', -1)").alias("lines"))
     .select("doc_id", F.expr("transform(lines, x -> xxhash64(x))").alias("hashes"),
             F.expr(f"transform(lines, x -> {_FILLED.format('x')})").alias("filled"))
     .where(F.size("hashes") >= run)
     .select("doc_id", F.explode(F.expr(
         f"transform({starts}, i -> named_struct('start', i, 'lines', slice(hashes, i + 1, {run})))")).alias("w"))
     .select("doc_id", "w.start", F.array_min("w.lines").alias("fingerprint"),
             F.expr("w.start + array_position(w.lines, array_min(w.lines)) - 1").alias("at"),
             F.xxhash64("w.lines").alias("window"), F.xxhash64(F.lit(run), "w.lines").alias("check"))
     .write.parquet(place))
    windows = spark.read.parquet(place)

    spots = F.struct("doc_id", "at")
    repeated = (windows.groupBy("fingerprint").agg(F.min(spots).alias("low"), F.max(spots).alias("high"))
                .where("low < high").select("fingerprint").hint("rebalance"))
    extended = windows.join(repeated, "fingerprint")
    spot = F.struct("doc_id", "start")
    first = (extended.groupBy("window", "check").agg(F.min(spot).alias("first"), F.max(spot).alias("last"))
             .where("first < last").select("window", "check", "first"))
    place = new_workspace(spark, "first-lines")
    first.write.parquet(place)
    first = spark.read.parquet(place)
    later = (windows.join(first, ["window", "check"]).where(spot > F.col("first"))
             .groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
             .select("doc_id", F.expr(
                 f"array_distinct(flatten(transform(starts, i -> sequence(i, i + {run} - 1))))").alias("gone")))

    lines = F.expr("split(text, '\\n', -1)")
    gone = F.expr(f"filter(gone, i -> {_FILLED.format('lines[i]')})") if spare_blank else F.col("gone")
    kept = "array_except(sequence(0, size(lines) - 1), gone)"
    return (docs.join(later, "doc_id", "left").withColumn("lines", lines).withColumn("gone", gone)
            .select("doc_id", "text", "rest",
                    F.expr(f"if(gone is null, text, array_join(transform({kept}, i -> lines[i]), '\\n'))").alias("kept_text"),
                    F.expr("if(text is null, 0L, cast(size(lines) as long))").alias("n_lines"),
                    F.expr("cast(coalesce(size(gone), 0) as long)").alias("n_removed")))


def without_repeated_lines(docs: DataFrame, run: int = 1) -> DataFrame:
    """The same columns, each text without its repeated lines. Blank lines stay, but documents
    that lose lines and keep no other than blank ones are gone."""
    cut = remove_repeated_lines(docs, run, spare_blank=True).where("n_removed = 0 or kept_text rlike '\\\\S'")
    return restored(cut, docs.columns, F.col("kept_text"))


def repeated_lines(spark, source_dir: str) -> DataFrame:
    """How many lines of every document repeat earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs, spare_blank=True).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256"))
