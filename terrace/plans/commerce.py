"""Order, seller, product, payment and review reports over the current state.

"Current" rows are the latest version per key (``terrace.operators.current``). Revenue
is the sum of line prices with nulls ignored and 0.0 when every price is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.columns import day_fraction, hour_fraction, utc_date, utc_month
from terrace.layout import SourceTables
from terrace.operators.current import (
    current_customers,
    current_lines,
    current_orders,
    current_payments,
    current_products,
    current_reviews,
    current_sellers,
)
from terrace.operators.joins import broadcast_if_small, lines_on_orders, order_facts, per_order_lines
from terrace.session import new_workspace


def _money(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


class Current:
    """Lazily built current-state frames of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.t = SourceTables(spark, source_dir)

    @property
    def orders(self) -> DataFrame:
        return current_orders(self.t.order_loads)

    @property
    def lines(self) -> DataFrame:
        return current_lines(self.t.order_item_loads)

    @property
    def customers(self) -> DataFrame:
        return current_customers(self.t.customer_loads)

    @property
    def payments(self) -> DataFrame:
        return current_payments(self.t.payment_loads)

    @property
    def reviews(self) -> DataFrame:
        return current_reviews(self.t.review_loads)

    @property
    def products(self) -> DataFrame:
        return current_products(self.t.product_loads)

    @property
    def sellers(self) -> DataFrame:
        return current_sellers(self.t.seller_loads)


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders per normalized status (null status is its own row)."""
    return (Current(spark, source_dir).orders.groupBy(F.col("status").alias("order_status"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))


def daily_orders_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders per purchase date (UTC), every date in range, with a 7-day total.

    The trailing total is computed without a global window: each day's count is spread to
    the seven dates it contributes to and summed per date, so no step funnels all days
    through one task.
    """
    daily = (Current(spark, source_dir).orders
             .groupBy(utc_date("order_purchase_timestamp").alias("purchase_date"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))
    spine = daily.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("purchase_date"))
    spread = daily.select(
        F.explode(F.sequence("purchase_date", F.date_add("purchase_date", 6))).alias("purchase_date"), "orders")
    rolling = spread.groupBy("purchase_date").agg(F.sum("orders").cast("bigint").alias("orders_7d"))
    return (spine.join(daily, "purchase_date", "left").join(rolling, "purchase_date", "left")
            .select("purchase_date",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("orders_7d", F.lit(0)).cast("bigint").alias("orders_7d")))


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, revenue and freight per seller and purchase month (every status counts)."""
    cur = Current(spark, source_dir)
    lines = lines_on_orders(cur.lines, cur.orders, ["order_purchase_timestamp"])
    return lines.groupBy("seller_id", utc_month("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        _money("price").alias("revenue"),
        _money("freight_value").alias("freight"),
    )


def _product_categories(cur: Current) -> DataFrame:
    return cur.products.select("product_id", F.lower(F.trim("product_category_name")).alias("category_pt"))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per category under its English name.

    Lines are aggregated per product before the product and translation joins, so a hot
    product is one row by the time it meets the dimension tables.
    """
    cur = Current(spark, source_dir)
    per_product = cur.lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    translation = broadcast_if_small(cur.t.category_translation, 10_000)
    named = (per_product.join(_product_categories(cur), "product_id", "left")
             .join(translation, F.col("category_pt") == translation.product_category_name, "left"))
    category = F.coalesce("product_category_name_english", "category_pt", F.lit("unknown"))
    return named.groupBy(category.alias("category")).agg(
        F.sum("lines").cast("bigint").alias("lines"), _money("revenue").alias("revenue"))


def top_sellers_per_state(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` sellers by revenue among customers of each state (ties by seller_id)."""
    cur = Current(spark, source_dir)
    facts = order_facts(cur.orders, cur.customers)
    lines = lines_on_orders(cur.lines, facts, ["customer_state"])
    revenue = lines.groupBy("customer_state", "seller_id").agg(_money("price").alias("revenue"))
    ranked = revenue.withColumn("rank", F.row_number().over(
        Window.partitionBy("customer_state").orderBy(F.desc("revenue"), F.asc("seller_id"))))
    return ranked.where(F.col("rank") <= top).select("customer_state", F.col("rank").cast("int"), "seller_id",
                                                     "revenue")


def top_products_per_category(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` products of each category by units, ties kept (rank with gaps)."""
    cur = Current(spark, source_dir)
    units = cur.lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("units"))
    categorized = units.join(_product_categories(cur), "product_id", "left").withColumn(
        "category", F.coalesce("category_pt", F.lit("unknown")))
    ranked = categorized.withColumn("rank", F.rank().over(
        Window.partitionBy("category").orderBy(F.desc("units"))))
    return ranked.where(F.col("rank") <= top).select("category", "product_id", "units", F.col("rank").cast("int"))


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("status") == "delivered")
                        & F.col("order_delivered_customer_date").isNotNull()
                        & F.col("order_estimated_delivery_date").isNotNull())


def _is_late() -> F.Column:
    return utc_date("order_delivered_customer_date") > utc_date("order_estimated_delivery_date")


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, mean delivery days and lateness of delivered orders per customer state."""
    cur = Current(spark, source_dir)
    delivered = order_facts(_delivered(cur.orders), cur.customers)
    stats = delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg(day_fraction("order_purchase_timestamp", "order_delivered_customer_date")).alias("avg_delivery_days"),
        F.count_if(_is_late()).cast("bigint").alias("late_orders"),
    )
    return stats.withColumn("late_rate", F.col("late_orders") / F.col("orders"))


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders that arrived on a later UTC date than promised."""
    late = _delivered(Current(spark, source_dir).orders).where(_is_late())
    return late.select(
        "order_id", "customer_id", "order_estimated_delivery_date", "order_delivered_customer_date",
        F.datediff(utc_date("order_delivered_customer_date"),
                   utc_date("order_estimated_delivery_date")).cast("int").alias("days_late"))


def review_score_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, mean score and share of scores <= 2 per seller; a review counts once per
    distinct seller of its order."""
    cur = Current(spark, source_dir)
    sellers = cur.lines.select("order_id", "seller_id").distinct()
    scored = cur.reviews.where(F.col("review_score").isNotNull()).select("review_id", "order_id", "review_score")
    joined = scored.join(sellers, "order_id", "inner")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).alias("low_share"),
    )


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of the review request: reviews and the spread of hours to answer."""
    reviews = Current(spark, source_dir).reviews.select(
        utc_month("review_creation_date").alias("month"),
        hour_fraction("review_creation_date", "review_answer_timestamp").alias("hours"))
    return reviews.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
        F.count_if(F.col("hours") <= 24).cast("bigint").alias("answered_within_1d"),
    )


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, value, value share and mean installments per payment type.

    The share's denominator is a window over the per-type aggregate, whose size is the
    number of payment types, not the number of payments.
    """
    per_type = Current(spark, source_dir).payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        _money("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    grand = F.sum("total_value").over(Window.partitionBy(F.lit(1)))
    return per_type.select("payment_type", "payments", "total_value",
                           F.try_divide(F.col("total_value"), grand).alias("value_share"), "avg_installments")


def installment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-card payments per number of installments."""
    cards = Current(spark, source_dir).payments.where(F.col("payment_type") == "credit_card")
    return cards.groupBy("payment_installments").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        _money("payment_value").alias("total_value"),
        F.avg("payment_value").alias("avg_value"),
    )


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of freight in what each state's customers pay for their lines."""
    cur = Current(spark, source_dir)
    lines = lines_on_orders(cur.lines.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()),
                            order_facts(cur.orders, cur.customers), ["customer_state"])
    stats = lines.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )
    # try_divide: a state whose lines all cost 0.0 gets a null share, not an error.
    return stats.withColumn("freight_share",
                            F.try_divide(F.col("freight_total"), F.col("price_total") + F.col("freight_total")))


def seller_customer_state_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue from each seller state to each customer state.

    Lines are aggregated per (seller, customer state) before the seller join, so a seller
    holding a large share of all lines arrives at that join as a handful of rows.
    """
    cur = Current(spark, source_dir)
    lines = lines_on_orders(cur.lines, order_facts(cur.orders, cur.customers), ["customer_state"])
    per_seller = lines.groupBy("seller_id", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    flows = per_seller.join(cur.sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    return flows.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").cast("bigint").alias("lines"), _money("revenue").alias("revenue")).withColumn(
        "same_state", F.col("seller_state") == F.col("customer_state"))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: orders, revenue, delivered and late orders, late rate, mean score."""
    cur = Current(spark, source_dir)
    orders = cur.orders.select(
        "order_id",
        ((F.col("status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
         & F.col("order_estimated_delivery_date").isNotNull()).alias("is_delivered"),
        _is_late().alias("is_late"))
    seller_orders = lines_on_orders(cur.lines, orders, ["is_delivered", "is_late"]).groupBy(
        "seller_id", "order_id", "is_delivered", "is_late").agg(F.sum("price").alias("revenue"))
    scores = cur.reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n"))
    joined = seller_orders.join(scores, "order_id", "left")
    card = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        _money("revenue").alias("revenue"),
        F.count_if("is_delivered").cast("bigint").alias("delivered"),
        F.count_if(F.col("is_delivered") & F.col("is_late")).cast("bigint").alias("late"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
    )
    return card.select(
        "seller_id", "orders", "revenue", "delivered", "late",
        F.when(F.col("delivered") > 0, F.col("late") / F.col("delivered")).alias("late_rate"),
        F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n")).alias("avg_score"),
    )


def order_lifecycle_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hours between order milestones per purchase month."""
    orders = Current(spark, source_dir).orders
    return orders.groupBy(utc_month("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg(hour_fraction("order_purchase_timestamp", "order_approved_at")).alias("avg_approve_hours"),
        F.avg(hour_fraction("order_approved_at", "order_delivered_carrier_date")).alias("avg_carrier_hours"),
        F.avg(hour_fraction("order_delivered_carrier_date", "order_delivered_customer_date")).alias(
            "avg_customer_hours"),
    )


def monthly_sales_summary(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Monthly orders, orders with lines, lines, revenue, freight and average ticket.

    The summary is written (overwriting) to ``path`` and returned from there.
    """
    cur = Current(spark, source_dir)
    per_order = cur.orders.select("order_id", utc_month("order_purchase_timestamp").alias("month")).join(
        per_order_lines(cur.lines), "order_id", "left")
    summary = per_order.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("lines").cast("bigint").alias("orders_with_lines"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        _money("price_sum").alias("revenue"),
        _money("freight_sum").alias("freight"),
    ).withColumn("avg_ticket", F.when(F.col("orders_with_lines") > 0,
                                      (F.col("revenue") + F.col("freight")) / F.col("orders_with_lines")))
    path = path or new_workspace(spark, "monthly-sales")
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payment_reconciliation(spark: SparkSession, source_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Current orders whose payments differ from their lines' price plus freight.

    All three inputs are clustered by order_id, so both joins reuse one partitioning.
    """
    cur = Current(spark, source_dir)
    items = cur.lines.groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))).alias("items_total"))
    paid = cur.payments.groupBy("order_id").agg(
        F.sum(F.coalesce("payment_value", F.lit(0.0))).alias("payments_total"))
    joined = (cur.orders.select("order_id").join(items, "order_id", "left").join(paid, "order_id", "left")
              .withColumn("difference", F.round(F.col("payments_total") - F.col("items_total"), 2)))
    return joined.where(F.col("difference").isNull() | (F.abs("difference") > tolerance)).select(
        "order_id", "items_total", "payments_total", "difference")


def basket_product_pairs(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of distinct products bought in the same order, with support.

    Baskets are the distinct products of each current order. Pairs are formed within an
    order (a self-join on order_id with product_a < product_b), so the work is spread by
    order and bounded by the basket size; pair counts are aggregated with a partial
    aggregate before the shuffle. A product in fewer than ``min_orders`` baskets can be in no
    reported pair, so it is left out before pairing.
    """
    cur = Current(spark, source_dir)
    baskets = lines_on_orders(cur.lines, cur.orders, []).select("order_id", "product_id").distinct()
    common = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    paired = baskets.join(common, "product_id", "left_semi")
    a = paired.select("order_id", F.col("product_id").alias("product_a"))
    b = paired.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    baskets_total = baskets.select(F.count_distinct("order_id")).scalar()
    return counted.where(F.col("orders") >= min_orders).withColumn("support", F.col("orders") / baskets_total)


def seller_delivery_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each seller's lines handed to the carrier after their shipping limit, per
    purchase month. Lines without a limit or not yet handed over are left out."""
    cur = Current(spark, source_dir)
    orders = cur.orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date", utc_month("order_purchase_timestamp").alias("month"))
    lines = cur.lines.where(F.col("shipping_limit_date").isNotNull()).select(
        "order_id", "seller_id", "shipping_limit_date")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return lines.join(orders, "order_id").groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines")).withColumn(
        "late_share", F.col("late_lines") / F.col("lines"))
