"""What to restock and what to recommend, learned from past sales."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.columns import utc_wallclock
from terrace.plans.commerce import Current
from terrace.sinks.writers import stored

FORECAST_FROM = datetime(2024, 9, 30, tzinfo=timezone.utc)
RECOMMEND_FROM = datetime(2024, 10, 1, tzinfo=timezone.utc)
WEEKS = 13
POPULAR = 10_000


def _weeks_before(sold_at: str, as_of: datetime) -> Column:
    """1 for the week that ends at ``as_of``, 2 for the one before it, and so on."""
    week = 7 * 86_400_000_000
    return F.ceil((F.unix_micros(F.lit(as_of)) - F.unix_micros(sold_at)) / F.lit(week)).cast("int")


def category_demand_forecast(spark: SparkSession, source_dir: str, as_of: datetime = FORECAST_FROM) -> DataFrame:
    """Expected order lines per product category in each of the 13 weeks from ``as_of`` on.

    A category's level is its weekly mean over the last 13 weeks. It is carried on at the pace at
    which all sales have grown: the median week of those 13 against that of the 13 before, so that
    a single sales day does not pass for growth. Single categories are too small to tell their own.
    """
    current = Current(spark, source_dir)
    orders = current.orders.where(F.col("order_purchase_timestamp") < F.lit(as_of)).select("order_id", "order_purchase_timestamp")
    products = current.products.select("product_id", F.lower(F.trim("product_category_name")).alias("category"))
    sold = current.lines.select("order_id", "product_id").join(orders, "order_id").join(products, "product_id", "left")
    weekly = stored(sold.groupBy(F.coalesce("category", F.lit("unknown")).alias("category"),
                                 _weeks_before("order_purchase_timestamp", as_of).alias("week")).agg(F.count(F.lit(1)).alias("lines")),
                    "weekly-lines")
    recent = F.col("week") <= WEEKS
    typical = (weekly.where(F.col("week") <= 2 * WEEKS).groupBy("week").agg(F.sum("lines").alias("lines"))
               .agg(F.median(F.when(recent, F.col("lines"))), F.median(F.when(~recent, F.col("lines")))).first())
    growth = min(max(typical[0] / typical[1], 0.5), 2.0) if all(typical) else 1.0
    level = weekly.groupBy("category").agg((F.coalesce(F.sum(F.when(recent, F.col("lines"))), F.lit(0)) / WEEKS).alias("level"))
    # From the middle of the last 13 weeks to the middle of week k are k + 7 weeks.
    return level.select("category", "level", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))).alias("k")).select(
        "category", F.date_add(F.to_date(utc_wallclock(F.lit(as_of))), F.col("k") * 7).alias("week_start"),
        (F.col("level") * F.pow(F.lit(growth), (F.col("k") + 7) / WEEKS)).alias("lines_forecast"))


def product_recommendations(spark: SparkSession, source_dir: str, as_of: datetime = RECOMMEND_FROM,
                            size: int = 10, from_sellers: int = 3) -> DataFrame:
    """``size`` products for each person who bought anything before ``as_of``, none bought before.

    Most places go to the products with the most buyers, ``from_sellers`` of them to the best
    ones of sellers that the person bought from. Where those have no more, others take their
    place. ``score`` is the share of all persons who bought the product.
    """
    current = Current(spark, source_dir)
    orders = current.orders.where(F.col("order_purchase_timestamp") < F.lit(as_of)).select("order_id", "customer_id")
    people = orders.join(current.customers.select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id")
    bought = stored(current.lines.select("order_id", "product_id", "seller_id").join(people, "order_id")
                    .select("person", "product_id", "seller_id").distinct(), "purchases")
    buyers = stored(bought.select("person", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")),
                    "product-buyers")
    overall = stored(_ranked_in_parts(buyers, [F.desc("buyers"), "product_id"]), "product-places")
    # From here on a product is its place among all, so that lists of products stay small.
    placed = stored(bought.join(overall.select("product_id", "place"), "product_id").select("person", "seller_id", "place"),
                    "placed-purchases")
    offers = placed.groupBy("seller_id").agg(F.sort_array(F.collect_set("place")).alias("offers"))
    # Who has bought n products finds enough new ones among the best size + n.
    baskets = (placed.groupBy("person", "seller_id").agg(F.collect_set("place").alias("had")).join(offers, "seller_id")
               .select("person", "had", F.slice("offers", 1, F.size("had") + size).alias("near"))
               .groupBy("person").agg(F.array_distinct(F.flatten(F.collect_list("had"))).alias("had"),
                                      F.flatten(F.collect_list("near")).alias("near")))
    best = F.sequence(F.lit(1), F.least(F.size("had") + size, F.lit(buyers.count())))
    fresh = baskets.select("person", F.slice(F.array_except(best, "had"), 1, size).alias("best"),
                           F.slice(F.sort_array(F.array_except("near", "had")), 1, size).alias("known"))
    first = size - from_sellers
    # Places 1 to 7 go to the best overall, 8 to 10 to the sellers', and what is left follows.
    slots = F.sort_array(F.concat(
        F.transform("best", lambda p, i: F.struct(F.when(i < first, i).otherwise(2 * size + 2 * i).alias("slot"), p.alias("place"))),
        F.transform("known", lambda p, i: F.struct(F.when(i < from_sellers, first + i).otherwise(2 * size + 2 * i + 1).alias("slot"), p.alias("place")))))
    chosen = stored(fresh.select("person", F.sort_array(F.slice(F.array_distinct(slots["place"]), 1, size)).alias("places")), "chosen-products")
    items = chosen.select("person", F.posexplode("places").alias("at", "place"))
    # Most lists hold the same few products. Only the others need a shuffle to be named.
    popular = F.col("place") <= POPULAR
    named = items.where(popular).join(F.broadcast(overall.where(popular)), "place").unionByName(
        items.where(~popular).join(overall.where(~popular), "place"))
    persons = chosen.count()
    return named.select(F.col("person").alias("customer_unique_id"), (F.col("at") + 1).alias("rank"), "product_id",
                        (F.col("buyers") / persons).alias("score"))


def _ranked_in_parts(buyers: DataFrame, order: list) -> DataFrame:
    """``buyers`` with each product's ``place`` overall, numbered within sorted ranges."""
    ranged = stored(buyers.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranked-products")
    sizes = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row per range.
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranged.join(sizes.select("part", before.alias("before")), "part").select(
        "product_id", "buyers", (F.col("before") + within).cast("int").alias("place"))
