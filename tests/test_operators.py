"""History, ordered scans, approximate summaries and graph components, each checked
against a brute-force Python answer on small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from terrace.operators.approx import bernoulli_sample, heavy_hitters
from terrace.operators.graph import connected_components
from terrace.operators.history import merge_audit, merge_current, validity_intervals
from terrace.operators.sequence import running_over


def test_running_over_splits_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", i, float(rng.randint(0, 9))) for i in range(400)]
    rows += [(f"g{k}", i, float(rng.randint(0, 9))) for k in range(40) for i in range(rng.randint(1, 4))]
    df = spark.createDataFrame(rows, "g STRING, t INT, v DOUBLE").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        got = {(r.g, r.t): (r.position, r.previous_t, r.running_v)
               for r in running_over(df, "g", ["t"], F.floor(F.col("t") / 50), previous="t", total="v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    by_group = defaultdict(list)
    for g, t, v in rows:
        by_group[g].append((t, v))
    for g, items in by_group.items():
        total, prev = 0.0, None
        for pos, (t, v) in enumerate(sorted(items), start=1):
            total += v
            expected[(g, t)] = (pos, prev, total)
            prev = t
    assert got == expected


def test_merge_is_idempotent_and_grouping_free(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    loads = spark.createDataFrame([("a", "x", t[0]), ("a", "y", t[1]), ("b", "z", t[0]), ("b", "z", t[2])],
                                  "k STRING, v STRING, row_ingestion_timestamp TIMESTAMP")
    all_at_once = merge_current(None, loads, ["k"])
    stepwise = merge_current(merge_current(None, loads.where(F.col("row_ingestion_timestamp") <= t[1]), ["k"]),
                             loads.where(F.col("row_ingestion_timestamp") > t[1]), ["k"])
    again = merge_current(all_at_once, loads, ["k"])
    assert sorted(all_at_once.collect()) == sorted(stepwise.collect()) == sorted(again.collect())


def test_merge_audit_and_intervals(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    loads = spark.createDataFrame([("a", "x", t[0]), ("a", "x", t[0]), ("a", "x", t[1]), ("a", None, t[2]),
                                   ("b", None, t[1])], "k STRING, v STRING, row_ingestion_timestamp TIMESTAMP")
    audit = {r.row_ingestion_timestamp: (r.inserted, r.updated, r.unchanged) for r in merge_audit(loads, "k").collect()}
    assert audit == {t[0]: (1, 0, 0), t[1]: (1, 0, 1), t[2]: (0, 1, 0)}
    versions = {(r.k, r.valid_from): (r.v, r.valid_to, r.is_current)
                for r in validity_intervals(loads, "k", ["v"], []).collect()}
    assert versions == {("a", t[0]): ("x", t[2], False), ("a", t[2]): (None, None, True),
                        ("b", t[1]): (None, None, True)}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    values = ["h1"] * 300 + ["h2"] * 80 + [f"v{rng.randint(0, 4000)}" for _ in range(9620)]
    df = spark.createDataFrame([(v,) for v in values], "p STRING").repartition(6)
    exact = Counter(values)
    found = {r.p: r.count_approx for r in heavy_hitters(df, "p", 0.005, 0.0005).collect()}
    n = len(values)
    for value, count in exact.items():
        if count >= 0.005 * n:
            assert value in found
        if count < 0.004 * n:
            assert value not in found
    for value, approx in found.items():
        assert abs(approx - exact[value]) <= 0.0005 * n


def test_sample_is_reproducible_and_near_fraction(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("s"))
    first = bernoulli_sample(df, 0.1, 7, ["k"])
    second = bernoulli_sample(df.repartition(5), 0.1, 7, ["k"])
    assert sorted(first.collect()) == sorted(second.collect())
    for row in first.groupBy("s").count().collect():
        n = 20000 / 3
        assert abs(row["count"] - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1


def test_running_over_keeps_every_row_without_shared_exchanges(spark):
    df = spark.range(400_000).selectExpr("id % 3 as g", "id as t", "1 as v", "uuid() as extra")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        out = running_over(df, "g", ["t"], F.floor(F.col("t") / 1000), total="v")
        assert out.where("running_v = position and position = t div 3 + 1").count() == 400_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_components_of_a_long_descending_path(spark):
    edges = spark.range(1, 600).selectExpr("600 - id + 1 as src", "600 - id as dst")
    assert connected_components(edges).where("component = 1").count() == 600


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randint(0, 60)}", f"n{rng.randint(0, 60)}") for _ in range(45)]
    edges += [("hub", f"n{i}") for i in range(70, 90)]
    nodes = [f"n{i}" for i in range(95)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in set(nodes) | {x for e in edges for x in e}:
        members[find(n)].append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "src STRING, dst STRING"),
        spark.createDataFrame([(n,) for n in nodes], "node STRING")).collect()}
    assert got == expected
