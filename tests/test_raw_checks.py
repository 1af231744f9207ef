"""Raw-file checks on small files made up for the tests."""

import os

from terrace.plans.raw import schema_drift, validate_records
from terrace.session import new_workspace


def _write(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
        out.write(content)


def test_each_file_is_read_by_its_own_header(spark):
    root = new_workspace(spark, "drift").removeprefix("file:")
    _write(f"{root}/shapes", "a.csv", "x,y\n1,red\n2,blue\n")
    _write(f"{root}/shapes", "b.csv", 'y,"x",z\ngreen,3.5,true\n')
    _write(f"{root}/shapes", "c.csv", "x,y\n")
    got = {(r.path[-5:], r.column_name): (r.inferred_type, r.drifted)
           for r in schema_drift(spark, root, ["shapes"]).collect()}
    assert got == {("a.csv", "x"): ("int", True), ("a.csv", "y"): ("string", False),
                   ("b.csv", "x"): ("double", True), ("b.csv", "y"): ("string", False),
                   ("b.csv", "z"): ("boolean", False),
                   ("c.csv", "x"): ("string", True), ("c.csv", "y"): ("string", False)}


def test_record_numbers_hold_across_splits(spark):
    folder = new_workspace(spark, "orders").removeprefix("file:")
    stamp = "2024-01-01 00:00:00"
    lines = [f"o{i},c{i},sent,{stamp},,,,{stamp}" for i in range(1, 5001)]
    _write(folder, "large.csv", "header\r\n" + "\r\n".join(lines) + "\r\n")
    _write(folder, "small.csv", "header\no1,only two\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = validate_records(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    large = {r.record_number: r for r in rows if r.path.endswith("large.csv")}
    assert len(rows) == 5001 and all(large[i].f0 == f"o{i}" and large[i].is_valid for i in range(1, 5001))
    assert [(r.record_number, r.reason) for r in rows if r.path.endswith("small.csv")] == [(1, "field_count")]
