"""Deduplication, null filling and the reports of the silver step, on small made-up rows."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace.functions.defaults import STRING_DEFAULT
from terrace.operators.cleaning import drop_duplicates, fill_nulls, silver_form, stamp_ingestion
from terrace.operators.profiling import duplicate_report, load_audit, null_report

SENTINEL_TS = dt.datetime(1900, 1, 1)


def test_duplicate_report_counts_surplus_copies(spark):
    df = spark.createDataFrame([(7, "oak"), (7, "oak"), (7, "elm"), (8, None), (8, None), (8, None)],
                               "plot INT, tree STRING")
    report = duplicate_report(df).first()
    assert (report.total_rows, report.distinct_rows, report.duplicate_rows) == (6, 3, 3)
    assert drop_duplicates(df).count() == 3


@pytest.mark.parametrize("kind, value, default", [
    ("INT", 5, 0),
    ("STRING", "", STRING_DEFAULT),
    ("BOOLEAN", True, False),
    ("DATE", dt.date(2024, 2, 29), dt.date(1900, 1, 1)),
    ("TIMESTAMP", dt.datetime(2024, 2, 29, 1), SENTINEL_TS),
])
def test_each_type_has_its_default(spark, kind, value, default):
    df = spark.createDataFrame([(value,), (None,)], f"v {kind}")
    assert null_report(df).collect() == [("v", 1)]
    filled = fill_nulls(df)
    assert [r.v for r in filled.collect()] == [value, default] and filled.schema["v"].dataType == df.schema["v"].dataType


def test_other_numerics_keep_nulls_and_nan(spark):
    df = spark.createDataFrame([(None, None, None, float("nan"))], "a BIGINT, b DOUBLE, c DECIMAL(10,2), d DOUBLE")
    kept = fill_nulls(df).first()
    assert kept.a is None and kept.b is None and kept.c is None and math.isnan(kept.d)
    widened = fill_nulls(df, all_numeric=True).first()
    assert widened.a == 0 and widened.b == 0.0 and float(widened.c) == 0.0 and math.isnan(widened.d)


def test_boolean_empty_string_and_dotted_name(spark):
    df = spark.createDataFrame([(None, "", None)], "flag BOOLEAN, s STRING, `a.b` INT")
    row = fill_nulls(df).first()
    assert row.flag is False and row.s == "" and row["a.b"] == 0


def test_exclude_protects_keys(spark):
    df = spark.createDataFrame([(None, None)], "k STRING, v STRING")
    row = fill_nulls(df, exclude=["k"]).first()
    assert row.k is None and row.v == STRING_DEFAULT


def test_dedup_before_fill_keeps_rows_made_equal(spark):
    df = spark.createDataFrame([(1, None), (1, 0)], "a INT, b INT")
    assert sorted(silver_form(df).collect()) == [(1, 0), (1, 0)]
    assert {r.column_name: r.null_count for r in null_report(drop_duplicates(
        spark.createDataFrame([(1, None), (1, None)], "a INT, b INT"))).collect()}["b"] == 1


def test_copies_within_a_load_collapse_across_loads_survive(spark):
    at1, at2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    base = spark.createDataFrame([("x",), ("x",)], "v STRING")
    one = stamp_ingestion(base, at1)
    assert drop_duplicates(one).count() == 1
    assert drop_duplicates(one.unionByName(stamp_ingestion(base.limit(1), at2))).count() == 2


def test_empty_table_reports_zeros(spark):
    df = spark.createDataFrame([], "a INT, b STRING")
    report = duplicate_report(df).first()
    assert (report.total_rows, report.distinct_rows, report.duplicate_rows) == (0, 0, 0)
    assert {r.null_count for r in null_report(df).collect()} == {0}


def test_load_audit_counts_per_stamp(spark):
    at1, at2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([("a", at1), ("a", at1), ("b", at1), ("a", at2)], "v STRING, row_ingestion_timestamp TIMESTAMP")
    got = {r.row_ingestion_timestamp: (r.row_count, r.distinct_rows) for r in load_audit(df).collect()}
    assert got == {at1: (3, 2), at2: (1, 1)}


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from(["a", "b", " a"]))),
                max_size=12)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_properties(spark, data):
    df = spark.createDataFrame(data, "a INT, b STRING")
    report = duplicate_report(df).first()
    assert report.total_rows == report.distinct_rows + report.duplicate_rows == len(data)
    once = drop_duplicates(df)
    assert sorted(drop_duplicates(once).collect(), key=repr) == sorted(once.collect(), key=repr)
    filled = fill_nulls(df)
    assert filled.count() == len(data)
    assert sorted(fill_nulls(filled).collect(), key=repr) == sorted(filled.collect(), key=repr)
    assert filled.where(F.col("a").isNull() | F.col("b").isNull()).count() == 0
