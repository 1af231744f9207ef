"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from terrace.plans import bronze, commerce, layers, people, products, quality
from terrace.plans.oracles import oracle_queries
from terrace.streaming import jobs as streams

TABLES = ["order_loads", "order_item_loads", "customer_loads", "payment_loads", "review_loads",
          "product_loads", "product_update_loads", "seller_loads", "category_translation", "raw_files"]

# Report name -> library function of (spark, source_dir), for every report with SQL.
LIBRARY = {
    "publish_sales": layers.publish_sales_from_bronze,
    "bronze_to_silver_orders": bronze.silver_orders,
    "bronze_to_silver_order_items": bronze.silver_order_items,
    "bronze_to_silver_customers": bronze.silver_customers,
    "bronze_to_silver_payments": bronze.silver_payments,
    "bronze_to_silver_reviews": bronze.silver_reviews,
    "bronze_to_silver_products": bronze.silver_products,
    "bronze_to_silver_sellers": bronze.silver_sellers,
    "unapproved_orders": bronze.unapproved_orders,
    "duplicate_report": bronze.duplicate_report,
    "null_report": bronze.null_report,
    "load_audit": bronze.load_audit,
    "silver_null_trend": bronze.silver_null_trend,
    "seller_delivery_sla": commerce.seller_delivery_sla,
    "product_dimension_history": products.product_dimension_history,
    "product_facts_at_sale": products.product_facts_at_sale,
    "distinct_order_lines": bronze.distinct_order_lines,
    "late_arriving_orders": bronze.late_arriving_orders,
    "conflicting_order_versions": bronze.conflicting_order_versions,
    "order_merge_audit": bronze.order_merge_audit,
    "customer_address_history": bronze.customer_address_history,
    "orders_as_of": bronze.orders_as_of,
    "upsert_current_orders": bronze.upsert_current_orders,
    "partitioned_silver_orders": bronze.partitioned_silver_orders,
    "referential_integrity_report": bronze.referential_integrity_report,
    "order_status_counts": commerce.order_status_counts,
    "daily_orders_rolling": commerce.daily_orders_rolling,
    "seller_monthly_revenue": commerce.seller_monthly_revenue,
    "category_revenue": commerce.category_revenue,
    "top_sellers_per_state": commerce.top_sellers_per_state,
    "top_products_per_category": commerce.top_products_per_category,
    "delivery_performance_by_state": commerce.delivery_performance_by_state,
    "late_deliveries": commerce.late_deliveries,
    "review_score_by_seller": commerce.review_score_by_seller,
    "review_response_time": commerce.review_response_time,
    "payment_type_mix": commerce.payment_type_mix,
    "installment_profile": commerce.installment_profile,
    "freight_share_by_state": commerce.freight_share_by_state,
    "seller_customer_state_flow": commerce.seller_customer_state_flow,
    "seller_scorecard": commerce.seller_scorecard,
    "order_lifecycle_durations": commerce.order_lifecycle_durations,
    "monthly_sales_summary": commerce.monthly_sales_summary,
    "payment_reconciliation": commerce.payment_reconciliation,
    "basket_product_pairs": commerce.basket_product_pairs,
    "customer_rfm": people.customer_rfm,
    "repeat_buyers": people.repeat_buyers,
    "monthly_cohort_retention": people.monthly_cohort_retention,
    "customer_order_gaps": people.customer_order_gaps,
    "running_customer_spend": people.running_customer_spend,
    "new_vs_returning_monthly": people.new_vs_returning_monthly,
    "first_order_per_person": people.first_order_per_person,
    "review_word_counts": quality.review_word_counts,
    "city_name_variants": quality.city_name_variants,
    "stream_hourly_line_counts": streams.hourly_line_counts,
    "stream_dedup_order_lines": streams.dedup_order_lines,
    "stream_seller_running_totals": streams.seller_running_totals,
    "stream_order_line_join": streams.order_line_join,
    "stream_late_order_alerts": streams.late_order_alerts,
    "stream_order_status_changes": streams.order_status_changes,
}


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(source_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return ("0null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("0null",)
        return ("1num", round(value, 6))
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        value = value.to_pydatetime()
    if hasattr(value, "isoformat"):
        # Dates and midnight timestamps compare equal: DuckDB hands dates over as timestamps.
        text = value.isoformat().split("+")[0]
        return ("2ts", text[:10] if text[10:] in ("", "T00:00:00") else text)
    if isinstance(value, (bool,)) or type(value).__name__ == "bool_":
        return ("3bool", bool(value))
    if isinstance(value, int) or type(value).__name__.startswith("int"):
        return ("1num", round(float(value), 6))
    return ("4str", str(value))


def normalized_rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    rows = []
    for record in frame.itertuples(index=False, name=None):
        rows.append(tuple(_cell(v) for v in record))
    return sorted(rows)


def compare(spark_df, source_dir: str, sql: str, rel_tol: float = 1e-6) -> list[str]:
    """Differences between a Spark frame and the SQL result (empty when they agree)."""
    expected = duckdb_result(source_dir, sql)
    actual = spark_df.toPandas()
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
        return problems
    a, e = normalized_rows(actual, list(expected.columns)), normalized_rows(expected, list(expected.columns))
    if len(a) != len(e):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(e)}")
    for left, right in zip(a, e):
        if not _same_row(left, right, rel_tol):
            problems.append(f"first differing row:\n  spark {left}\n  sql   {right}")
            break
    return problems


def _same_row(left, right, rel_tol) -> bool:
    if len(left) != len(right):
        return False
    for x, y in zip(left, right):
        if x[0] != y[0]:
            return False
        if x[0] == "1num":
            if not math.isclose(x[1], y[1], rel_tol=rel_tol, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def all_oracles() -> dict[str, str]:
    return oracle_queries()
