"""Review messages that were posted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import composed
from terrace.layout import SourceTables
from terrace.operators.similar import similar_pairs
from terrace.session import ship_package
from terrace.sinks.writers import stored


def posted_texts(messages: DataFrame) -> DataFrame:
    """Distinct texts of messages (``order_id``, ``message``), with their number of orders.

    A text is the message in lower case, in composed Unicode, cut into words (runs of letters,
    combining marks and digits) that single spaces join. Messages without words have none.
    """
    words = F.regexp_extract_all(composed(F.lower("message")), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    posted = messages.where("message is not null").select("order_id", F.array_join(words, " ").alias("text")).where("text <> ''")
    # One row per text and order first: a text may stand at very many orders.
    return posted.distinct().groupBy("text").agg(F.count("order_id").alias("orders"), F.min("order_id").alias("order")).select(
        F.monotonically_increasing_id().alias("id"), "text", "orders", "order")


def review_text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages posted for several orders, as they were or with few words changed.

    A text that stands at several orders is a row with itself. Two texts with at least 80 % of
    their words in common are a row if they belong to more than one order.
    """
    ship_package(spark)
    tables = SourceTables(spark, source_dir)
    messages = tables.review_loads.select("order_id", F.col("review_comment_message").alias("message")).union(
        tables.survey_review_loads.select("order_id", "review_comment_message"))
    texts = stored(posted_texts(messages), "posted-texts")
    same = texts.where("orders > 1").select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(1.0).alias("similarity"),
                                            F.col("orders").alias("orders_a"), F.col("orders").alias("orders_b"))
    pairs = similar_pairs(texts).where("orders_a > 1 or orders_b > 1 or order_a <> order_b")
    swapped = F.col("text_a") > F.col("text_b")
    side = lambda name, other: F.when(swapped, F.col(other)).otherwise(F.col(name)).alias(name)
    return same.union(pairs.select(side("text_a", "text_b"), side("text_b", "text_a"), "similarity",
                                   side("orders_a", "orders_b"), side("orders_b", "orders_a")))
