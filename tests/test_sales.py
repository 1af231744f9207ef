"""The sales model's grain and join rules, on made-up orders and lines."""

import datetime as dt

from terrace.operators.cleaning import fill_nulls
from terrace.operators.sales import distinct_items, sales_lines

ORDER = ("order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp TIMESTAMP, "
         "order_approved_at TIMESTAMP, order_delivered_carrier_date TIMESTAMP, "
         "order_delivered_customer_date TIMESTAMP, order_estimated_delivery_date TIMESTAMP, "
         "row_ingestion_timestamp TIMESTAMP")
ITEM = ("order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, shipping_limit_date TIMESTAMP, "
        "price DOUBLE, freight_value DOUBLE, row_ingestion_timestamp TIMESTAMP")
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


def order(oid, stamp=T1):
    return (oid, "c", "delivered", T1, None, None, None, None, stamp)


def item(oid, n=1, stamp=T1, product="p"):
    return (oid, n, product, "s", T1, 10.0, 1.0, stamp)


def test_units_of_one_product_collapse(spark):
    items = spark.createDataFrame([item("o1", 1), item("o1", 2)], ITEM)
    orders = spark.createDataFrame([order("o1")], ORDER)
    assert distinct_items(items).count() == 1
    assert sales_lines(orders, items).count() == 1


def test_m_order_loads_times_n_line_loads(spark):
    orders = spark.createDataFrame([order("o1", T1), order("o1", T2)], ORDER)
    items = spark.createDataFrame([item("o1", 1, T1), item("o1", 1, T2), item("o1", 1, T3)], ITEM)
    out = sales_lines(orders, items)
    assert out.count() == 6
    assert len(out.columns) == 14


def test_unmatched_sides_vanish_and_null_keys_join_after_filling(spark):
    orders = spark.createDataFrame([order("o1"), order(None), order(None, T2)], ORDER)
    items = spark.createDataFrame([item("o2"), item(None, 1), item(None, 2, product="q"), item(None, 3, product="r")],
                                  ITEM)
    assert sales_lines(orders, items).count() == 0
    assert sales_lines(fill_nulls(orders), fill_nulls(items)).count() == 6
    assert sales_lines(fill_nulls(orders, exclude=["order_id"]), fill_nulls(items, exclude=["order_id"])).count() == 0


def test_single_order_filter(spark):
    orders = spark.createDataFrame([order("o1"), order("o2")], ORDER)
    items = spark.createDataFrame([item("o1"), item("o2")], ITEM)
    assert [r.order_id for r in sales_lines(orders, items, order_id="o2").collect()] == ["o2"]
