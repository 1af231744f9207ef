"""Streaming jobs over several micro-batches and across a restart give the batch answer."""

import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F

from terrace.plans.bronze import upsert_current_orders
from terrace.session import new_workspace
from terrace.sinks.versions import VersionedTables
from terrace.streaming import jobs
from terrace.streaming.ingest import ingest_new_files
from terrace.streaming.runner import run_update_stream


def _split_tables(spark, source, names, parts=4):
    """Copy tables into a folder where each is several Parquet files landing in load order
    (one write per range of load stamps, so file times follow the stamps)."""
    folder = new_workspace(spark, "split")
    for name in names:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        stamps = sorted(r[0] for r in df.select("row_ingestion_timestamp").distinct().collect())
        cuts = [stamps[len(stamps) * i // parts] for i in range(1, parts)]
        bounds = [None, *cuts, None]
        for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            part = df
            if lo is not None:
                part = part.where(F.col("row_ingestion_timestamp") >= lo)
            if hi is not None:
                part = part.where(F.col("row_ingestion_timestamp") < hi)
            part.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
            time.sleep(0.05)
    return folder


def test_windowed_counts_over_many_batches(spark, odd):
    folder = _split_tables(spark, odd, ["order_item_loads"])
    got = {r.window_start: (r.lines, round(r.value, 6)) for r in jobs.hourly_line_counts(spark, folder, 1).collect()}
    batch = spark.read.parquet(os.path.join(odd, "order_item_loads.parquet")).groupBy(
        F.window("row_ingestion_timestamp", "1 hour").start.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("v"))
    assert got == {r.w: (r.n, round(r.v, 6)) for r in batch.collect()}


def test_status_changes_and_dedup_over_many_batches(spark, odd):
    folder = _split_tables(spark, odd, ["order_loads", "order_item_loads"])
    one = {(r.order_id, r.row_ingestion_timestamp): (r.old_status, r.new_status)
           for r in jobs.order_status_changes(spark, odd).collect()}
    many = {(r.order_id, r.row_ingestion_timestamp): (r.old_status, r.new_status)
            for r in jobs.order_status_changes(spark, folder, 1).collect()}
    assert one == many and one
    keys = jobs.dedup_order_lines(spark, folder, 1)
    assert keys.count() == keys.select("order_id", "order_item_id").distinct().count()


def test_restart_resumes_without_double_counting(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "order_item_loads.parquet"))
    folder = new_workspace(spark, "landing")
    stamps = sorted(r[0] for r in lines.select("row_ingestion_timestamp").distinct().collect())
    cut = stamps[len(stamps) // 2]
    lines.where(F.col("row_ingestion_timestamp") <= cut).write.parquet(f"{folder}/part=1")
    out, checkpoint = new_workspace(spark, "out"), new_workspace(spark, "ckpt")

    def totals():
        stream = spark.readStream.schema(lines.schema).parquet(f"{folder}/*")
        agg = stream.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
        return run_update_stream(agg, ["seller_id"], out, checkpoint)

    totals()
    lines.where(F.col("row_ingestion_timestamp") > cut).write.parquet(f"{folder}/part=2")
    final = {r.seller_id: r.n for r in totals().collect()}
    final_again = {r.seller_id: r.n for r in totals().collect()}
    expected = {r.seller_id: r["count"] for r in lines.groupBy("seller_id").count().collect()}
    assert final == expected == final_again


def test_jobs_go_on_where_they_stopped(spark, odd):
    names = ["order_loads", "order_item_loads"]
    tables = {n: spark.read.parquet(os.path.join(odd, f"{n}.parquet")) for n in names}
    middle = tables["order_loads"].selectExpr("percentile_approx(row_ingestion_timestamp, 0.5) as m").first().m
    folder, late = new_workspace(spark, "landing"), F.col("row_ingestion_timestamp") > F.lit(middle)
    runs = {job: (new_workspace(spark, "out"), new_workspace(spark, "ckpt")) for job in (
        jobs.hourly_line_counts, jobs.seller_running_totals, jobs.dedup_order_lines, jobs.late_order_alerts,
        jobs.order_status_changes, jobs.order_line_join)}
    for part in (~late, late):
        for name, table in tables.items():
            table.where(part).write.mode("append").parquet(f"{folder}/{name}.parquet")
        results = {job: job(spark, folder, out=out, checkpoint=checkpoint) for job, (out, checkpoint) in runs.items()}
    rounded = lambda df: sorted(str([round(v, 4) if isinstance(v, float) else v for v in r]) for r in df.collect())
    for job, result in results.items():
        assert rounded(result) == rounded(job(spark, odd)), job.__name__


def test_merging_loads_in_any_order_gives_one_state(spark, odd):
    loads = spark.read.parquet(os.path.join(odd, "order_loads.parquet"))
    middle = loads.selectExpr("percentile_approx(row_ingestion_timestamp, 0.5) as m").first().m
    source, state = new_workspace(spark, "source"), new_workspace(spark, "state")
    newer = F.col("row_ingestion_timestamp") > F.lit(middle)
    for part in (newer, ~newer):
        loads.where(part).write.mode("append").parquet(f"{source}/order_loads.parquet")
        merged = upsert_current_orders(spark, source, state)
    again = upsert_current_orders(spark, source, state)
    assert again.inputFiles() == merged.inputFiles()
    assert sorted(map(str, merged.collect())) == sorted(map(str, upsert_current_orders(spark, odd).collect()))


def test_incremental_ingest_loads_each_file_once(spark):
    raw = new_workspace(spark, "incoming")
    local = raw[len("file:"):] if raw.startswith("file:") else raw
    os.makedirs(local)
    header = ("order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
              "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n")
    with open(f"{local}/a.csv", "w") as f:
        f.write(header + "o1,c1,created,2025-02-16 10:00:00,,,,2025-03-01 00:00:00\n")
    bronze, ckpt = new_workspace(spark, "bronze"), new_workspace(spark, "ckpt")
    ingest_new_files(spark, raw, bronze, ckpt)
    with open(f"{local}/b.csv", "w") as f:
        f.write(header + "o2,c2,created,2025-02-16 11:00:00,,,,2025-03-01 00:00:00\n"
                         "o3,c3,created,2025-02-16 12:00:00,,,,\n")
    os.utime(f"{local}/b.csv", (1_000_000_000, 1_000_000_000))  # landed with a very old file time
    ingest_new_files(spark, raw, bronze, ckpt)
    ingest_new_files(spark, raw, bronze, ckpt)
    rows = spark.read.parquet(bronze).collect()
    assert sorted((r.order_id, r.source_path) for r in rows) == [("o1", "a.csv"), ("o2", "b.csv"), ("o3", "b.csv")]
    stamps = {}
    for r in rows:
        stamps.setdefault(r.source_path, set()).add(r.row_ingestion_timestamp)
    assert all(len(s) == 1 for s in stamps.values())


def _in_shuffled_parts(spark, source, name, parts=4):
    """A table as several files whose rows were dealt at random, so loads arrive in parts and out of order."""
    folder = new_workspace(spark, "shuffled")
    deal = F.pmod(F.xxhash64("order_id", "row_ingestion_timestamp"), F.lit(parts))
    rows = spark.read.parquet(os.path.join(source, f"{name}.parquet")).withColumn("part", deal)
    for part in range(parts):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_late_loads_correct_earlier_status_changes(spark, odd):
    """The events equal those of all loads in order, whatever order they arrive in."""
    wanted = {}
    loads = spark.read.parquet(os.path.join(odd, "order_loads.parquet")).select("order_id", "row_ingestion_timestamp", "order_status").distinct().collect()
    before = {}
    for order, stamp, status in sorted(loads, key=lambda r: (r[0], r[1])):
        status = status and status.strip().lower()
        if order in before and before[order] != status:
            wanted[order, stamp] = (before[order], status)
        before[order] = status
    found = jobs.order_status_changes(spark, _in_shuffled_parts(spark, odd, "order_loads"), 1).collect()
    assert {(r.order_id, r.row_ingestion_timestamp): (r.old_status, r.new_status) for r in found} == wanted
    assert len(found) == len(wanted) > 0


def test_an_event_is_withdrawn_when_the_change_proves_older(spark):
    """Made-up loads of one order: the one of day 2 arrives last."""
    source, out, checkpoint = (new_workspace(spark, name) for name in ("source", "out", "ckpt"))
    seen = []
    for day, status in ((1, "created"), (3, " Shipped"), (2, "shipped")):
        spark.createDataFrame([("o", status, datetime(2024, 1, day, tzinfo=timezone.utc))],
                              "order_id STRING, order_status STRING, row_ingestion_timestamp TIMESTAMP"
                              ).write.mode("append").parquet(f"{source}/order_loads.parquet")
        found = jobs.order_status_changes(spark, source, 1, out, checkpoint).selectExpr("day(row_ingestion_timestamp)", "old_status", "new_status")
        seen.append([tuple(r) for r in found.collect()])
    assert seen == [[], [(3, "created", "shipped")], [(2, "created", "shipped")]]


def test_status_changes_need_no_python_call_per_order(spark, monkeypatch):
    """Made-up loads: one order changes, one is sent again, one has a single load."""
    source, plans = new_workspace(spark, "source"), []
    rows = [("a", None, 1), ("a", "Sent ", 2), ("b", "sent", 1), ("b", " SENT", 2), ("b", "sent", 2), ("c", "sent", 1)]
    spark.createDataFrame([(o, s, datetime(2024, 1, d, tzinfo=timezone.utc)) for o, s, d in rows],
                          "order_id STRING, order_status STRING, row_ingestion_timestamp TIMESTAMP").write.parquet(f"{source}/order_loads.parquet")
    run = jobs.run_update_stream
    monkeypatch.setattr(jobs, "run_update_stream", lambda df, *rest: plans.append(df._jdf.queryExecution().analyzed().toString()) or run(df, *rest))
    found = jobs.order_status_changes(spark, source).selectExpr("order_id", "day(row_ingestion_timestamp)", "old_status", "new_status")
    assert [tuple(r) for r in found.collect()] == [("a", 2, None, "sent")]
    assert "Pandas" not in plans[0]


def test_keys_are_emitted_once_though_loads_keep_coming(spark, odd):
    folder, out, checkpoint = _in_shuffled_parts(spark, odd, "order_item_loads"), new_workspace(spark, "out"), new_workspace(spark, "ckpt")
    keys = ["order_id", "order_item_id"]
    result = jobs.dedup_order_lines(spark, folder, 1, out, checkpoint)
    lines = spark.read.parquet(os.path.join(odd, "order_item_loads.parquet"))
    wanted = lines.groupBy(*keys).agg(F.min("row_ingestion_timestamp"), F.countDistinct("row_ingestion_timestamp"))
    assert sorted(map(str, map(tuple, result.collect()))) == sorted(map(str, map(tuple, wanted.collect())))
    lines.limit(50).write.mode("append").parquet(f"{folder}/order_item_loads.parquet")
    jobs.dedup_order_lines(spark, folder, 1, out, checkpoint)
    emitted = spark.read.parquet(f"{out}/keys")
    assert emitted.count() == emitted.distinct().count() == wanted.count()


def test_a_load_that_lands_in_two_parts_is_merged_whole(spark, odd):
    loads = spark.read.parquet(os.path.join(odd, "order_loads.parquet"))
    source, state = new_workspace(spark, "source"), new_workspace(spark, "state")
    half = F.xxhash64("order_id") % 2 == 0
    for part in (half, ~half):
        loads.where(part).write.mode("append").parquet(f"{source}/order_loads.parquet")
        merged = upsert_current_orders(spark, source, state)
    assert sorted(map(str, merged.collect())) == sorted(map(str, upsert_current_orders(spark, odd).collect()))


def test_snapshot_does_not_keep_every_batch(spark, odd):
    folder, out = _in_shuffled_parts(spark, odd, "order_item_loads", 8), new_workspace(spark, "out")
    totals = jobs.seller_running_totals(spark, folder, 1, out).collect()
    store = VersionedTables(spark, out)
    assert store.notes() == {"batch": 7}
    assert store.read("rows").count() <= 3 * len(totals) < spark.read.parquet(f"{out}/data/rows/*").count()
