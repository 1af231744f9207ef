"""Sinks with explicit save modes.

Overwriting a folder that the same plan reads would delete the input before it is read,
so every path writer first compares the destination with the paths the plan reads and
refuses an overlap. A table format that is not installed fails with Spark's own error;
there is no silent fallback to another format.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from terrace.session import new_workspace
from terrace.sources.files import qualified_path

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def _check_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return mode


def _normalized(uri: str) -> str:
    """One spelling per location: ``file:///x`` and ``file:/x`` are the same folder."""
    return re.sub(r"^file:/+", "file:/", uri).rstrip("/")


def _inside(child: str, parent: str) -> bool:
    child, parent = _normalized(child), _normalized(parent)
    return child == parent or child.startswith(parent + "/")


def _source_roots(df: DataFrame) -> list[str]:
    """The folders and files that the plan's readers were given: few, however many files they hold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation" and hasattr(leaf.relation(), "location"):
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(i).toString() for i in range(paths.size())]
    return roots


def check_not_reading(df: DataFrame, path: str) -> None:
    """Refuse to write ``df`` to ``path`` when the plan reads files under that path."""
    dest = qualified_path(df.sparkSession, path)
    for source in _source_roots(df):
        if _inside(source, dest) or _inside(dest, source):
            raise ValueError(f"destination {path} overlaps an input of the plan: {source}")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write unpartitioned Parquet in the given save mode."""
    _check_mode(mode)
    check_not_reading(df, path)
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | str,
                      mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write Parquet partitioned by columns.

    With ``dynamic`` an overwrite replaces only the partitions present in ``df`` and
    leaves every other partition as it was.
    """
    _check_mode(mode)
    check_not_reading(df, path)
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    writer = df.write.mode(mode).partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_path_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a table addressed by its location, in a table format such as parquet or delta."""
    _check_mode(mode)
    check_not_reading(df, path)
    df.write.format(fmt).mode(mode).save(path)


def convert_dataset(spark: SparkSession, src: str, dest: str, fmt: str,
                    mode: str = "overwrite") -> None:
    """Rewrite the Parquet dataset at ``src`` in format ``fmt`` at ``dest``.

    ``dest`` must differ from (and not contain or lie inside) ``src``; ``src`` is never
    touched. Overwrite leaves exactly the source rows, append adds them again, ignore keeps
    an existing destination.
    """
    _check_mode(mode)
    src_q, dest_q = qualified_path(spark, src), qualified_path(spark, dest)
    if _inside(src_q, dest_q) or _inside(dest_q, src_q):
        raise ValueError(f"destination {dest} overlaps source {src}")
    write_path_table(spark.read.parquet(src), dest, fmt, mode)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist, optionally at a given location."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
    if location:
        statement += " LOCATION '" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(statement)


def table_buckets(spark: SparkSession, name: str) -> tuple[str, int] | None:
    """Column and number of buckets of a catalog table; None if it has none."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return (facts["Bucket Columns"].strip("[]`"), int(facts["Num Buckets"])) if "Num Buckets" in facts else None


def replace_table(df: DataFrame, name: str, fmt: str = "parquet", bucket_by: tuple[str, int] | None = None) -> str:
    """Replace a table's rows and schema with ``df``; returns the table name.

    The rows go to a new folder beside the old ones, and the table is pointed at it once they
    are complete. A run that fails midway leaves the old rows in place, readers that have
    started keep theirs, and ``df`` may read the table itself. Former folders stay on storage.
    ``bucket_by`` names a column and a number of buckets; the rows should already be partitioned
    that way, so that each bucket becomes one file.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex[:12]
    database, _, table = name.rpartition(".")
    place = f"{spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri}/{table}-{run}"
    writer = df.write.format(fmt).option("path", place)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[1], bucket_by[0])
    fresh = f"{name}_{run}"
    writer.saveAsTable(fresh)
    if spark.catalog.tableExists(name) and _same_shape(spark, name, fresh):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
        # The entry made above; the rows are not its own and stay.
        spark.sql(f"DROP TABLE {fresh}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {name}")
    return name


def _same_shape(spark: SparkSession, name: str, other: str) -> bool:
    """Whether two tables have the same schema, format and buckets, and neither owns its rows."""
    kinds = []
    for table in (name, other):
        facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        kinds.append((spark.table(table).schema, facts["Type"], facts["Provider"].lower(), table_buckets(spark, table)))
    return kinds[0] == kinds[1]


def create_table_if_absent(spark: SparkSession, src: str, name: str, fmt: str = "parquet") -> bool:
    """Publish the Parquet dataset at ``src`` as table ``name`` unless the name is taken.

    Names are resolved as the catalog resolves them (case-insensitively by default).
    Returns whether the table was created.
    """
    if spark.catalog.tableExists(name):
        return False
    spark.read.parquet(src).write.format(fmt).mode("ignore").saveAsTable(name)
    return True


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result into a fresh shared folder and return it read back.

    This cuts the lineage, so a lost executor costs one read. It also forgets how the rows
    were partitioned: a later join gets a shuffle on both sides, which adaptive execution can
    split where one key holds very many rows.
    """
    place = new_workspace(df.sparkSession, label)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
