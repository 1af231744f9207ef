"""Compaction, withdrawn loads and erased persons, also after a stop."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from terrace.layout import BRONZE_TABLES, SourceTables
from terrace.plans import erasure
from terrace.plans.erasure import PERSONAL_TABLES, erase_persons
from terrace.plans.layer_store import publish_layers, withdraw_load
from terrace.session import new_workspace
from terrace.sinks.compaction import compact
from terrace.sinks.versions import VersionedTables


def bag(df):
    return sorted(map(repr, df.collect()))


def test_compaction_keeps_rows_and_large_files(spark):
    store = VersionedTables(spark, new_workspace(spark, "lines"))
    rows = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    store.commit(replace={"lines": rows.where("id < 15000").coalesce(1)})
    for first in range(15_000, 20_000, 500):
        store.commit(add={"lines": rows.where((F.col("id") >= first) & (F.col("id") < first + 500)).coalesce(2)})
    large, target = store.folders("lines")[0], 200_000
    assert compact(store, "lines", target)
    sizes = [size for folder in store.folders("lines") for size in store.file_sizes(folder)]
    assert len(sizes) <= 1 + 2 * sum(sizes) / target and large in store.folders("lines")
    assert store.read("lines").count() == 20_000 and store.read("lines").subtract(rows).isEmpty()
    assert compact(store, "lines", target) is None


def test_withdrawn_load_leaves_what_the_other_rows_give(spark, odd):
    tables = SourceTables(spark, odd)
    bronze = {name: tables.read(name) for name in BRONZE_TABLES}
    stamp = F.col("row_ingestion_timestamp")
    day = bronze["order_item_loads"].groupBy(F.to_date(stamp).alias("d")).count().orderBy(F.desc("count"), "d").first().d
    store, wanted = (VersionedTables(spark, new_workspace(spark, "layers")) for _ in range(2))
    publish_layers(store, bronze)
    publish_layers(wanted, {name: df.where(F.to_date(stamp) != F.lit(day)) for name, df in bronze.items()})
    report = withdraw_load(store, day, list(BRONZE_TABLES)).collect()
    assert len(report) == 15 and sum(r.rows_removed for r in report if r.layer == "sales") > 0
    for name in [f"{layer}_{t}" for layer in ("bronze", "silver") for t in BRONZE_TABLES] + ["sales"]:
        assert bag(store.read(name)) == bag(wanted.read(name)), name
    version = store.current()
    assert not any(r.rows_removed for r in withdraw_load(store, day, list(BRONZE_TABLES)).collect())
    assert store.current() == version
    assert isinstance(day, date)


def personal_tables(spark, source):
    place = new_workspace(spark, "bronze")
    for name in PERSONAL_TABLES:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(3).write.parquet(f"{place}/{name}")
    return {name: f"{place}/{name}" for name in PERSONAL_TABLES}


@pytest.mark.parametrize("stop_at", [None, "ids", "customer_loads-copied", "order_loads-overwritten", "payment_loads-copied"])
def test_erasure_is_complete_after_any_stop(spark, odd, monkeypatch, stop_at):
    tables, journal = personal_tables(spark, odd), new_workspace(spark, "journal")
    before = {name: spark.read.parquet(path).cache() for name, path in tables.items()}
    persons = before["customer_loads"].where("customer_unique_id like '%0'").select("customer_unique_id")
    customers = {r[0] for r in before["customer_loads"].join(persons, "customer_unique_id", "left_semi").select("customer_id").collect()}
    orders = {r[0] for r in before["order_loads"].where(F.col("customer_id").isin(customers)).select("order_id").collect()}
    persons = spark.createDataFrame(persons.distinct().collect(), persons.schema)
    wanted = {name: bag(df.where(~F.coalesce(F.col(key).isin(customers if key == "customer_id" else orders), F.lit(False))))
              for (name, key), df in zip(PERSONAL_TABLES.items(), before.values())}
    if stop_at:
        mark = erasure._Journal.mark

        def stop(self, name):
            mark(self, name)
            if name == stop_at:
                raise KeyboardInterrupt
        with monkeypatch.context() as patch:
            patch.setattr(erasure._Journal, "mark", stop)
            with pytest.raises(KeyboardInterrupt):
                erase_persons(spark, tables, persons, journal)
    report = erase_persons(spark, tables, persons, journal).collect()
    assert {name: bag(spark.read.parquet(path)) for name, path in tables.items()} == wanted
    assert [r.table_name for r in report] == list(PERSONAL_TABLES)
    assert all(r.rows_after == len(wanted[r.table_name]) for r in report)
    assert sum(r.rows_erased for r in report) > 0 or stop_at
    assert not any(r.rows_erased for r in erase_persons(spark, tables, persons, journal).collect())
