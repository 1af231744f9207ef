"""Readers and writers: CSV dialect, generic formats, save modes, overlap refusal,
catalog publication and archive landing. Inputs are small made-up files."""

import os
import zipfile

import pytest

from terrace.session import new_workspace
from terrace.sinks.writers import (
    convert_dataset,
    create_table_if_absent,
    ensure_database,
    replace_table,
    write_parquet,
    write_partitioned,
)
from terrace.sources.files import list_files, read_csv, read_raw, read_raw_dataset
from terrace.sources.landing import land_archives, land_files, walk_files, write_files


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _write(path, text):
    os.makedirs(os.path.dirname(_local(path)), exist_ok=True)
    with open(_local(path), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_csv_quoted_newline_needs_multiline(spark):
    folder = new_workspace(spark, "csv")
    _write(f"{folder}/a.csv", 'id,msg\n1,"two\nlines"\n')
    assert read_csv(spark, folder).count() == 2
    assert read_csv(spark, folder, multiLine="true").count() == 1


def test_inference_drops_leading_zeros_schema_keeps_them(spark):
    folder = new_workspace(spark, "csv")
    _write(f"{folder}/a.csv", "zip\n00420\n")
    assert read_csv(spark, folder).first().zip == 420
    assert read_csv(spark, folder, schema="zip STRING").first().zip == "00420"


def test_raw_dialect_pads_drops_and_nulls(spark):
    folder = new_workspace(spark, "raw")
    _write(f"{folder}/orders.csv",
           "order_id,customer_id,order_status,a,b,c,d,e\n"
           'o1,c1," delivered ",2024-01-01 10:00:00,,,,2024-01-05 00:00:00\n'
           "o2,c2,created,2024-01-01 10:00:00\n"
           "o3,c3,created,2024-01-01 10:00:00,,,,2024-01-05 00:00:00,extra\n"
           "o4,c4,created,2024-01-01 10:00:00,,,,2024-01-05 00:00:0x\n")
    rows = {r.order_id: r for r in read_raw_dataset(spark, folder, "orders").collect()}
    assert rows["o1"].order_status == " delivered "
    assert rows["o2"].order_estimated_delivery_date is None
    assert rows["o3"].order_estimated_delivery_date is not None
    assert rows["o4"].order_estimated_delivery_date is None and rows["o4"].customer_id == "c4"


def test_missing_path_raises(spark):
    with pytest.raises(Exception):
        read_raw(spark, new_workspace(spark, "missing"), "csv").collect()


def test_generic_formats_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k INT, v STRING")
    for fmt in ("json", "orc", "parquet"):
        path = new_workspace(spark, fmt)
        df.write.format(fmt).save(path)
        back = read_raw(spark, path, fmt, schema="k INT, v STRING")
        assert sorted(back.collect(), key=lambda r: r.k) == sorted(df.collect(), key=lambda r: r.k)


def test_save_modes_and_overlap(spark):
    path = new_workspace(spark, "modes")
    a = spark.createDataFrame([(1,)], "x INT")
    b = spark.createDataFrame([(2,)], "x INT")
    write_parquet(a, path, "overwrite")
    write_parquet(b, path, "append")
    write_parquet(a, path, "ignore")
    with pytest.raises(Exception):
        write_parquet(a, path, "error")
    with pytest.raises(ValueError):
        write_parquet(spark.read.parquet(path), path, "overwrite")
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 2]


def test_convert_refuses_same_path_and_unknown_format(spark):
    src = new_workspace(spark, "src")
    spark.createDataFrame([(1,), (1,)], "x INT").write.parquet(src)
    with pytest.raises(ValueError):
        convert_dataset(spark, src, src, "orc")
    with pytest.raises(Exception):
        convert_dataset(spark, src, new_workspace(spark, "dest"), "no_such_format")
    dest = new_workspace(spark, "dest")
    convert_dataset(spark, src, dest, "orc")
    convert_dataset(spark, src, dest, "orc", "append")
    convert_dataset(spark, src, dest, "orc", "ignore")
    assert spark.read.orc(dest).count() == 4
    assert spark.read.parquet(src).count() == 2


def test_catalog_replace_and_create_once(spark):
    root = new_workspace(spark, "catalog")
    ensure_database(spark, "Terrace_Test", f"{root}/warehouse")
    replace_table(spark.createDataFrame([(1,)], "x INT"), "Terrace_Test.t")
    replace_table(spark.createDataFrame([("b", 2)], "y STRING, x INT"), "terrace_test.t")
    assert spark.table("terrace_test.t").columns == ["y", "x"]
    first, second = new_workspace(spark, "a"), new_workspace(spark, "b")
    spark.createDataFrame([(1,)], "x INT").write.parquet(first)
    spark.createDataFrame([(2,), (3,)], "x INT").write.parquet(second)
    assert create_table_if_absent(spark, first, "Terrace_Test.Once")
    assert not create_table_if_absent(spark, second, "terrace_test.once")
    assert [r.x for r in spark.table("terrace_test.once").collect()] == [1]


def test_dynamic_partition_overwrite(spark):
    path = new_workspace(spark, "parts")
    df = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "m STRING, v INT")
    write_partitioned(df, path, "m")
    write_partitioned(spark.createDataFrame([("2024-02", 9)], "m STRING, v INT"), path, "m")
    assert sorted((r.m, r.v) for r in spark.read.parquet(path).collect()) == [("2024-01", 1), ("2024-02", 9)]


def test_listing_and_landing(spark):
    staged = new_workspace(spark, "staged")
    _write(f"{staged}/orders/a.csv", "x\n1\n")
    _write(f"{staged}/customers/b.csv", "y\n22\n")
    listed = {r.path: r.length for r in list_files(spark, staged).collect()}
    assert listed == {"orders/a.csv": 4, "customers/b.csv": 5}
    dest = new_workspace(spark, "landed")
    manifest = {r.path: (r.dataset, r.length) for r in land_files(spark, staged, dest).collect()}
    assert manifest == {"orders/a.csv": ("orders", 4), "customers/b.csv": ("customers", 5)}
    again = {r.path: (r.dataset, r.length) for r in land_files(spark, staged, dest).collect()}
    assert again == manifest


def test_archives_land_and_escaping_member_is_refused(spark):
    archives = new_workspace(spark, "zips")
    os.makedirs(_local(archives) + "/orders")
    with zipfile.ZipFile(_local(archives) + "/orders/part-0.zip", "w") as z:
        z.writestr("o1.csv", "id\n1\n")
        z.writestr("o2.csv", "id\n2\n")
    raw = new_workspace(spark, "raw")
    manifest = sorted((r.path, r.dataset, r.length) for r in land_archives(spark, archives, raw).collect())
    assert manifest == [("orders/o1.csv", "orders", 5), ("orders/o2.csv", "orders", 5)]
    with open(_local(raw) + "/orders/o2.csv", encoding="utf-8") as landed:
        assert landed.read() == "id\n2\n"
    bad = new_workspace(spark, "bad-zips")
    os.makedirs(_local(bad))
    with zipfile.ZipFile(_local(bad) + "/evil.zip", "w") as z:
        z.writestr("../x.csv", "id\n1\n")
    target = new_workspace(spark, "raw")
    with pytest.raises(ValueError):
        land_archives(spark, bad, target)
    assert not os.path.exists(_local(target))


def _tree(root):
    return {os.path.relpath(os.path.join(folder, name), _local(root)): open(os.path.join(folder, name), "rb").read()
            for folder, _, names in os.walk(_local(root)) for name in names}


def test_moving_leaves_each_file_in_one_place_and_finishes_a_stopped_move(spark):
    files = {"a.csv": "x", "orders/deep/b.csv": "y" * 5000, "orders/_hidden.csv": "z", "empty.csv": "", "moved.csv": "m"}
    staged, raw = new_workspace(spark, "staged"), new_workspace(spark, "raw")
    write_files(spark.createDataFrame(list(files.items()), "path STRING, content STRING"), staged)
    write_files(spark.createDataFrame([("a.csv", "other")], "path STRING, content STRING"), raw)
    with pytest.raises(ValueError, match="a.csv"):
        land_files(spark, staged, raw, move=True)
    assert len(_tree(staged)) == 5
    # A move that was stopped after one file; another one was copied by hand already.
    raw = new_workspace(spark, "raw")
    write_files(spark.createDataFrame([("a.csv", "x"), ("moved.csv", "m")], "path STRING, content STRING"), raw)
    os.rename(f"{_local(staged)}/moved.csv", f"{_local(raw)}/moved.csv")
    manifest = {r.path: r.length for r in land_files(spark, staged, raw, move=True).collect()}
    assert manifest == {name: len(text) for name, text in files.items() if name != "moved.csv"}
    assert _tree(staged) == {} and _tree(raw) == {name: text.encode() for name, text in files.items()}
    assert land_files(spark, staged, raw, move=True).isEmpty()
    assert {r.path: r.length for r in walk_files(spark, raw).collect()} == {name: len(text) for name, text in files.items()}
    with pytest.raises(ValueError, match="overlap"):
        land_files(spark, raw, f"{raw}/below", move=True)
