"""Bronze stamping and the silver clean-up: whole-row deduplication and null filling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.defaults import default_for

INGESTION_COLUMN = "row_ingestion_timestamp"


def quoted(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def stamp_ingestion(df: DataFrame, at: datetime | None = None,
                    column: str = INGESTION_COLUMN) -> DataFrame:
    """Add (or replace) the load timestamp: one value for every row of the load.

    Without ``at`` the query's current time is used; Catalyst folds it once per query,
    so all rows of one write carry the same stamp.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(quoted(column).isNull())


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of each fully identical row (nulls equal nulls, stamp included).

    Planned as a partial aggregate before the shuffle and a final one after it.
    """
    return df.dropDuplicates()


def fill_nulls(df: DataFrame, all_numeric: bool = False, defaults: dict | None = None,
               exclude=()) -> DataFrame:
    """Replace nulls with a default chosen by the column's type, in one projection.

    Integer 0, string 'Não informado', date 1900-01-01, timestamp 1900-01-01 00:00:00,
    boolean false. Long, double and decimal nulls stay unless ``all_numeric``; NaN is
    never replaced. ``defaults`` overrides the value per column name and ``exclude``
    protects columns (join keys, for example). Column order, names and types are kept.
    """
    defaults = defaults or {}
    excluded = set(exclude)
    projected = []
    for field in df.schema.fields:
        column = quoted(field.name)
        if field.name in excluded:
            projected.append(column)
            continue
        if field.name in defaults:
            fill = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            fill = default_for(field.dataType, all_numeric)
        if fill is None:
            projected.append(column)
        else:
            projected.append(F.coalesce(column, fill).cast(field.dataType).alias(field.name))
    return df.select(*projected)


def null_count_columns(df: DataFrame) -> list[Column]:
    """One ``null_count`` aggregate per column, named after the column."""
    return [F.count_if(quoted(name).isNull()).alias(name) for name in df.columns]


def silver_form(df: DataFrame, all_numeric: bool = False, exclude=()) -> DataFrame:
    """Bronze to silver rows: deduplicate first, then fill (so rows made equal by the
    fill both stay)."""
    return fill_nulls(drop_duplicates(df), all_numeric=all_numeric, exclude=exclude)
