"""Approximate reports, samples and text profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import day_fraction, normalized_text, words
from terrace.layout import SourceTables
from terrace.operators.approx import bernoulli_sample, heavy_hitters
from terrace.operators.joins import order_facts
from terrace.plans.commerce import Current
from terrace.session import ship_package


def approx_delivery_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Orders and approximate median, 90th and 99th percentile of delivery days per state.

    ``percentile_approx`` merges per-partition quantile sketches; with ``accuracy`` A
    the rank error is at most n / A.
    """
    cur = Current(spark, source_dir)
    orders = cur.orders.where(F.col("order_purchase_timestamp").isNotNull()
                              & F.col("order_delivered_customer_date").isNotNull())
    facts = order_facts(orders, cur.customers).select(
        "customer_state",
        day_fraction("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return facts.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("q")).select(
        "customer_state", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str, min_share: float = 0.005,
                                 error: float = 0.0005) -> DataFrame:
    """Products holding at least ``min_share`` of all order lines, in one bounded pass."""
    lines = SourceTables(spark, source_dir).order_item_loads
    return heavy_hitters(lines, "product_id", min_share, error).withColumnRenamed("count_approx", "lines_approx")


def stratified_review_sample(spark: SparkSession, source_dir: str, fraction: float = 0.1,
                             seed: int = 7) -> DataFrame:
    """A reproducible ``fraction`` sample of current reviews within every score."""
    return bernoulli_sample(Current(spark, source_dir).reviews, fraction, seed, ["review_id", "order_id"])


def review_word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each word in review titles and messages, and reviews containing it,
    per review score.

    A current review is one row, so its words are counted inside the row: sorted, they form
    one run per distinct word, and only the runs are grouped.
    """
    none = F.array().cast("array<string>")
    reviews = Current(spark, source_dir).reviews.select("review_score", F.array_sort(F.concat(
        F.coalesce(words("review_comment_title"), none), F.coalesce(words("review_comment_message"), none)))
        .alias("words")).where(F.size("words") > 0)
    starts = reviews.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1))))
    per_review = starts.select("review_score", F.inline(F.transform("starts", lambda start, i: F.struct(
        F.get("words", start).alias("word"),
        (F.coalesce(F.get("starts", i + 1), F.size("words")) - start).alias("n")))))
    return per_review.groupBy("review_score", "word").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("reviews"))


def city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """City names spelled several ways once case, spacing and accents are ignored.

    Raw spellings are first reduced to distinct (state, spelling) pairs with row counts,
    so the accent-stripping function runs once per spelling, not once per row.
    """
    ship_package(spark)
    customers = SourceTables(spark, source_dir).customer_loads.where(F.col("customer_city").isNotNull())
    spellings = customers.groupBy("customer_state", "customer_city").agg(F.count(F.lit(1)).alias("rows"))
    normalized = spellings.withColumn("normalized", normalized_text("customer_city"))
    grouped = normalized.groupBy("customer_state", "normalized").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("rows").cast("bigint").alias("rows"))
    return grouped.where(F.col("spellings") > 1)
