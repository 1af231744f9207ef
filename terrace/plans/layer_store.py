"""All layers in one versioned store, from which a faulty load can be taken out again."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.operators.cleaning import INGESTION_COLUMN, drop_duplicates, silver_form
from terrace.plans.sales_store import LINE_STAMP, paired, silver_lines
from terrace.sinks.versions import VersionedTables


def publish_layers(store: VersionedTables, bronze: dict[str, DataFrame]) -> int:
    """Publish bronze tables, their silver forms and the sales table as one version.

    ``bronze`` maps names to tables and must hold ``order_loads`` and ``order_item_loads``. The
    store names them ``bronze_<name>``, ``silver_<name>`` and ``sales``.
    """
    silver = {f"silver_{name}": silver_form(df) for name, df in bronze.items()}
    sales = paired(drop_duplicates(bronze["order_loads"]), silver_lines(bronze["order_item_loads"]))
    return store.commit(replace={f"bronze_{name}": df for name, df in bronze.items()} | silver | {"sales": sales})


def withdraw_load(store: VersionedTables, day: date, names: list[str]) -> DataFrame:
    """Take the rows loaded on a UTC day, and all that was made from them, out of every layer.

    A silver row carries its load stamp, and a sales row those of its order and its line, so each
    layer is filtered and none is built anew; the result equals one built from the remaining rows.
    All tables switch at once: a stopped run leaves them as they were, and a second one finds
    nothing to remove. Returns ``layer``, ``table_name``, ``rows_before``, ``rows_removed`` and
    ``rows_after`` for the tables ``names`` and the sales table.
    """
    start = datetime.combine(day, time(), timezone.utc)
    within: dict[str, Column] = {stamp: (F.col(stamp) >= F.lit(start)) & (F.col(stamp) < F.lit(start + timedelta(days=1)))
                                 for stamp in (INGESTION_COLUMN, LINE_STAMP)}
    faulty = {(layer, name): within[INGESTION_COLUMN] for layer in ("bronze", "silver") for name in names}
    faulty["sales", "sales"] = within[INGESTION_COLUMN] | within[LINE_STAMP]
    stored_as = {key: "sales" if key[0] == "sales" else "_".join(key) for key in faulty}
    counts = reduce(DataFrame.union, [
        store.read(stored_as[key]).agg(F.lit(key[0]).alias("layer"), F.lit(key[1]).alias("table_name"),
                                       F.count(F.lit(1)).alias("rows_before"), F.count_if(gone).alias("rows_removed"))
        for key, gone in faulty.items()]).collect()
    hit = {stored_as[r.layer, r.table_name]: store.read(stored_as[r.layer, r.table_name]).where(
        ~F.coalesce(faulty[r.layer, r.table_name], F.lit(False))) for r in counts if r.rows_removed}
    if hit:
        store.commit(replace=hit)
    return store.spark.createDataFrame([(*r, r.rows_before - r.rows_removed) for r in counts],
                                       "layer STRING, table_name STRING, rows_before BIGINT, rows_removed BIGINT, rows_after BIGINT")
