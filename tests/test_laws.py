"""Queries without a fixed answer, checked against exact brute-force answers within their
stated error bounds, and the held-out quality of the review model."""

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from oracle_support import duckdb_result
from terrace.layout import SourceTables
from terrace.plans import graphs, learning, people, quality

CUR = """
WITH cur_orders AS (SELECT * FROM order_loads QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_ingestion_timestamp DESC) = 1),
cur_customers AS (SELECT * FROM customer_loads QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_ingestion_timestamp DESC) = 1)
"""


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_monthly_buyers(spark, sf):
    exact = duckdb_result(sf, CUR + """SELECT strftime(o.order_purchase_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month,
        count(DISTINCT c.customer_unique_id) AS buyers FROM cur_orders o JOIN cur_customers c USING (customer_id) GROUP BY 1""")
    truth = dict(zip(exact.month, exact.buyers))
    got = {r.month: r.buyers_approx for r in people.approx_monthly_buyers(spark, sf).collect()}
    assert set(got) == set(truth)
    for month, value in got.items():
        assert abs(value - truth[month]) <= max(0.03 * truth[month], 2)


def test_approx_delivery_quantiles(spark, sf):
    rows = duckdb_result(sf, CUR + """SELECT c.customer_state AS s,
        (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS d
        FROM cur_orders o JOIN cur_customers c USING (customer_id)
        WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL""")
    values = defaultdict(list)
    for s, d in zip(rows.s, rows.d):
        values[s].append(d)
    for r in quality.approx_delivery_quantiles(spark, sf).collect():
        data = sorted(values[r.customer_state])
        n = len(data)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(data) if math.isclose(v, got, rel_tol=1e-9, abs_tol=1e-9)]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitter_products(spark, sf):
    exact = duckdb_result(sf, "SELECT product_id, count(*) AS n, (SELECT count(*) FROM order_item_loads) AS total "
                              "FROM order_item_loads GROUP BY 1")
    total = int(exact.total.iloc[0])
    counts = dict(zip(exact.product_id, exact.n))
    got = {r.product_id: r.lines_approx for r in quality.approx_heavy_hitter_products(spark, sf).collect()}
    for product, n in counts.items():
        if n >= 0.005 * total:
            assert product in got
        if n < 0.004 * total:
            assert product not in got
    for product, approx in got.items():
        assert abs(approx - counts[product]) <= 0.0005 * total


def test_stratified_sample(spark, sf):
    strata = duckdb_result(sf, """SELECT review_score, count(*) AS n FROM (SELECT * FROM review_loads
        QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY row_ingestion_timestamp DESC) = 1) GROUP BY 1""")
    sizes = {(None if pd.isna(s) else int(s)): int(n) for s, n in zip(strata.review_score, strata.n)}
    sample = quality.stratified_review_sample(spark, sf)
    kept = defaultdict(int)
    for r in sample.collect():
        kept[r.review_score] += 1
    for score, n in sizes.items():
        assert abs(kept[score] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, quality.stratified_review_sample(spark, sf).collect()))


def test_identity_components_match_union_find(spark, sf):
    cust = duckdb_result(sf, "SELECT customer_id, customer_unique_id FROM customer_loads")
    orders = duckdb_result(sf, "SELECT order_id, customer_id FROM order_loads")
    reviews = duckdb_result(sf, "SELECT review_id, order_id FROM review_loads")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for c, u in zip(cust.customer_id, cust.customer_unique_id):
        union("c:" + c, "p:" + u)
    for o, c in zip(orders.order_id, orders.customer_id):
        union("c:" + c, "o:" + o)
    for r, o in zip(reviews.review_id, reviews.order_id):
        union("o:" + o, "r:" + r)
    customers = set(cust.customer_id) | set(orders.customer_id)
    groups = defaultdict(list)
    for c in customers:
        groups[find("c:" + c)].append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.customer_id: (r.component_id, r.component_size)
           for r in graphs.customer_identity_components(spark, sf).collect()}
    assert got == expected


def test_only_shared_persons_orders_and_reviews_link_customers(spark, tmp_path):
    """Made-up loads: a and b are one person, c and d share a review, e to h stand alone."""
    tables = {
        "customer_loads": ("customer_id string, customer_unique_id string", [(c, "ab" if c in "ab" else c) for c in "abcdefgh"] * 2),
        "order_loads": ("order_id string, customer_id string", [(f"o{c}", c) for c in "abcdefgh"]),
        "review_loads": ("review_id string, order_id string", [("r", "oc"), ("r", "od"), ("s", "oe"), ("s", "oe")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    links = graphs.customer_links(SourceTables(spark, str(tmp_path))).distinct().collect()
    assert {frozenset(r) for r in links} == {frozenset(p) for p in (("c:a", "c:b"), ("o:oc", "o:od"), ("c:c", "o:oc"), ("c:d", "o:od"))}
    got = {tuple(r) for r in graphs.customer_identity_components(spark, str(tmp_path)).collect()}
    assert got == {("a", "a", 2), ("b", "a", 2), ("c", "c", 2), ("d", "c", 2)} | {(c, c, 1) for c in "efgh"}


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_low_score_model_held_out_auc(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    scored = learning.low_review_score_model(spark, source).collect()
    truth = duckdb_result(source, """SELECT review_id, order_id, review_score <= 2 AS low FROM review_loads
        QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY row_ingestion_timestamp DESC) = 1""")
    labels = {(r, o): bool(y) for r, o, y in zip(truth.review_id, truth.order_id, truth.low) if not pd.isna(y)}
    assert all(r.review_id.endswith("f") and 0.0 <= r.p_low <= 1.0 for r in scored)
    assert len(scored) >= 1000
    assert _auc([labels[(r.review_id, r.order_id)] for r in scored], [r.p_low for r in scored]) >= 0.6


def test_segments_and_regression_are_well_formed(spark, sf):
    segments = learning.customer_segments_kmeans(spark, sf)
    assert segments.select("segment").distinct().count() <= 4
    assert segments.count() == people.customer_rfm(spark, sf).count()
    report = {(r.kind, r.term): r.value for r in learning.delivery_days_regression(spark, sf).collect()}
    assert ("coefficient", "intercept") in report and ("coefficient", "freight_sum") in report
    assert report[("metric", "rmse")] > 0 and report[("metric", "test_rows")] > 0
