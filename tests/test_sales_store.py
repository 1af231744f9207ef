"""Versioned tables, and the sales table that is refreshed from new raw files."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from terrace.operators.sales import ORDER_COLUMNS
from terrace.plans import layers
from terrace.plans.sales_store import publish_sales_version, refresh_sales, sales_of
from terrace.session import new_workspace
from terrace.sinks.versions import VersionedTables
from terrace.sinks.writers import replace_table, table_buckets

AT = datetime(2025, 2, 16, 6, tzinfo=timezone.utc)


def bag(df):
    return sorted(map(repr, df.collect()))


def store_at(spark):
    return VersionedTables(spark, new_workspace(spark, "store"))


def failing(spark):
    """Rows whose plan breaks after some of them have been written."""
    return spark.range(0, 2000, 1, 4).select(F.when(F.col("id") > 1900, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))


def test_a_stopped_version_is_never_seen(spark):
    store = store_at(spark)
    assert store.current() is None
    first = store.commit(replace={"a": spark.range(3), "b": spark.range(1)})
    second = store.commit(add={"a": spark.range(3, 5)}, notes={"n": 1})
    with pytest.raises(Exception, match="stopped"):
        store.commit(replace={"b": spark.range(9), "a": failing(spark)})
    assert store.current() == second and store.versions() == [first, second]
    assert bag(store.read("a")) == bag(spark.range(5)) and bag(store.read("a", first)) == bag(spark.range(3))
    store.make_current(first)
    assert bag(store.read("a")) == bag(spark.range(3)) and store.notes(second) == {"n": 1}
    third = store.commit(replace={"b": store.read("b").union(store.read("b"))})
    assert bag(store.read("a", third)) == bag(spark.range(3)) and store.read("b").count() == 2
    assert len(store.superseded("a")) == 2
    with pytest.raises(ValueError):
        store.make_current(99)


def test_a_failed_overwrite_leaves_the_table(spark):
    name = f"{layers.new_lake(spark).database}.t"
    spark.sql(f"CREATE DATABASE {name[:-2]} LOCATION '{new_workspace(spark, 'db')}'")
    replace_table(spark.range(4), name)
    with pytest.raises(Exception, match="stopped"):
        replace_table(failing(spark), name)
    assert bag(spark.table(name)) == bag(spark.range(4))
    replace_table(spark.table(name).where("id > 1"), name)
    assert bag(spark.table(name)) == bag(spark.range(2, 4))
    replace_table(spark.range(2).withColumn("x", F.lit("new column")), name, "orc", ("id", 2))
    assert spark.table(name).columns == ["id", "x"] and table_buckets(spark, name) == ("id", 2)


def test_bucketed_silver_tables_are_joined_without_a_shuffle(spark, odd):
    lake = layers.new_lake(spark, buckets=4)
    orders, items = (layers.bronze_to_silver(spark, os.path.join(odd, f"{t}.parquet"), lake, n).table
                     for t, n in (("order_loads", "orders"), ("order_item_loads", "order_items")))
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(broadcast, -1)
    try:
        joined = layers.sales_lines(spark.table(orders), spark.table(items), clustered=True)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert bag(joined) == bag(layers.sales_lines(spark.table(orders), spark.table(items)))
    finally:
        spark.conf.unset(broadcast)


def raw_file(spark, folder, name, header, rows):
    text = "\n".join([header, *rows]) + "\n"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.option("lineSep", "\u0001").mode("append").text(f"{folder}/{name}")


ORDER_HEADER = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,"
                "order_delivered_customer_date,order_estimated_delivery_date")
LINE_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"


def test_refresh_equals_a_rebuild_for_any_split(spark):
    """Made-up records: new orders for old lines, new lines for old orders, copies over files, missing ids."""
    old_orders = spark.createDataFrame([("o1", "c1", "created"), ("o2", "c2", None), ("o2", "c2", None)], "order_id string, customer_id string, order_status string")
    for name in ORDER_COLUMNS[3:-1]:
        old_orders = old_orders.withColumn(name, F.lit(None).cast("timestamp"))
    stamp = F.lit(datetime(2024, 1, 1, tzinfo=timezone.utc))
    old_orders = old_orders.withColumn("row_ingestion_timestamp", stamp)
    old_lines = spark.createDataFrame(
        [("o1", 1, "p1", "s1", None, 5.0, 1.0), ("o1", 2, "p1", "s1", None, 5.0, 1.0), ("o3", 1, "p2", "s1", None, None, 0.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp, price double, freight_value double",
    ).withColumn("row_ingestion_timestamp", stamp)
    orders = ["o3,c3,shipped,2024-05-01 10:00:00,,,,", "o4,c4,created,bad,,,,", ",c5,created,,,,,"]
    lines = ["o2,1,p9,s2,2024-05-09 00:00:00,3.5,0.5", "o4,1,p1,s1,,7.0,", ",1,p3,s1,,1.0,1.0"]
    results = []
    for waves in ([[(orders, lines)]], [[(orders[:1], None)], [(None, lines[:2])], [(orders, None), (orders[2:], lines)]]):
        store, raw = store_at(spark), new_workspace(spark, "raw")
        publish_sales_version(store, old_orders, old_lines)
        for wave in waves:
            for some_orders, some_lines in wave:
                if some_orders:
                    raw_file(spark, raw, "orders", ORDER_HEADER, some_orders)
                if some_lines:
                    raw_file(spark, raw, "order_items", LINE_HEADER, some_lines)
            before = store.folders("sales")
            assert refresh_sales(store, raw, AT)
            assert store.folders("sales")[:-1] == before
            assert refresh_sales(store, raw, AT) is None
        results.append(bag(sales_of(store)))
    assert results[0] == results[1] and len(results[0]) == 5
    assert sum("Não informado" in row.split("customer_id")[0] for row in results[0]) == 1
