"""Forecasts, recommendations and nested orders against the tables they come from."""

import os
from collections import Counter, defaultdict

import pytest

from oracle_support import duckdb_result
from terrace.plans.documents import order_documents
from terrace.plans.planning import category_demand_forecast, product_recommendations

LATEST = "(SELECT * FROM {0} QUALIFY row_number() OVER (PARTITION BY {1} ORDER BY row_ingestion_timestamp DESC) = 1)"
ORDERS, CUSTOMERS, PRODUCTS = (LATEST.format(t, k) for t, k in (
    ("order_loads", "order_id"), ("customer_loads", "customer_id"), ("product_loads", "product_id")))
LINES = LATEST.format("order_item_loads", "order_id, order_item_id")


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.1")


def test_forecast_beats_the_plain_mean(spark, sf):
    sold = duckdb_result(sf, f"""
        SELECT coalesce(lower(trim(product_category_name)), 'unknown') c, floor(date_diff('day', DATE '2024-09-30', (order_purchase_timestamp AT TIME ZONE 'UTC')::DATE) / 7)::INT w, count(*) n
        FROM {LINES} JOIN {ORDERS} USING (order_id) LEFT JOIN {PRODUCTS} USING (product_id) GROUP BY 1, 2""")
    lines = {(c, w): n for c, w, n in zip(sold.c, sold.w, sold.n)}
    rows = category_demand_forecast(spark, sf).collect()
    known = {c for c, w in lines if w < 0}
    assert Counter(r.category for r in rows) == {c: 13 for c in known} and all(r.lines_forecast >= 0 for r in rows)
    assert {str(r.week_start) for r in rows} >= {"2024-09-30", "2024-12-23"}
    error = plain = 0
    for row in rows:
        week = (row.week_start.toordinal() - 739_159) // 7
        real = lines.get((row.category, week), 0)
        error += abs(row.lines_forecast - real)
        plain += abs(sum(lines.get((row.category, w), 0) for w in range(-13, 0)) / 13 - real)
    assert error < plain


def test_recommendations_are_new_varied_and_hit(spark, sf):
    bought = duckdb_result(sf, f"""SELECT DISTINCT customer_unique_id u, product_id p, order_purchase_timestamp < TIMESTAMPTZ '2024-10-01 00:00:00+00' old
        FROM {LINES} l JOIN {ORDERS} o USING (order_id) JOIN {CUSTOMERS} c USING (customer_id)""")
    before, after = ({(u, p) for u, p, old in zip(bought.u, bought.p, bought.old) if bool(old) is when} for when in (True, False))
    rows = product_recommendations(spark, sf).collect()
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        lists[r.customer_unique_id].append((r["rank"], r.product_id, r.score))
    assert lists.keys() == {u for u, _ in before}
    products = {p for _, p in before}
    for person, items in lists.items():
        assert [i[0] for i in items] == list(range(1, 11)) and len({i[1] for i in items}) == 10
        assert all(a[2] >= b[2] for a, b in zip(items, items[1:]))
        assert all((person, p) not in before and p in products for _, p, _ in items)
    assert max(Counter(frozenset(i[1] for i in items) for items in lists.values()).values()) <= len(lists) / 5
    wanted = {(u, p) for u, p in after - before if u in lists}
    hits = sum((r.customer_unique_id, r.product_id) in wanted for r in rows)
    assert hits >= 5 * 10 / len(products) * len(wanted)


def test_candidate_products_are_not_moved_one_by_one(spark, odd):
    """Each person has more candidates than purchases, so these stay in one row per person."""
    plan = product_recommendations(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(person" not in plan


def test_nested_orders_hold_every_current_row_once(spark, odd):
    rows = {r.order_id: r for r in order_documents(spark, odd).collect()}
    orders = duckdb_result(odd, f"SELECT order_id, customer_id, order_status FROM {ORDERS}")
    assert {(r.order_id, r.customer_id, r.order_status) for r in rows.values()} == {
        tuple(None if v != v else v for v in r) for r in orders.itertuples(index=False)} and len(rows) == len(orders)
    for part, table, keys in (("lines", "order_item_loads", "order_id, order_item_id"), ("payments", "payment_loads", "order_id, payment_sequential"),
                              ("reviews", "review_loads", "review_id, order_id")):
        field = {"lines": "order_item_id", "payments": "payment_sequential", "reviews": "review_id"}[part]
        wanted = duckdb_result(odd, f"SELECT order_id o, {field} f FROM {LATEST.format(table, keys)} WHERE order_id IN (SELECT order_id FROM order_loads) ORDER BY o, f")
        found = [(o, entry[0]) for o in sorted(rows) for entry in rows[o][part]]
        assert found == list(zip(wanted.o, wanted.f))
    messages = duckdb_result(odd, f"SELECT review_comment_message m FROM {LATEST.format('review_loads', 'review_id, order_id')} WHERE order_id IN (SELECT order_id FROM order_loads)")
    assert Counter(e.review_comment_message for r in rows.values() for e in r.reviews) == Counter(None if m != m else m for m in messages.m)
