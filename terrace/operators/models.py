"""Feature tables and Spark ML pipelines for the review, delivery and segment models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.columns import day_fraction, hour_fraction, utc_date, utc_wallclock

ORDER_FEATURES = [
    "is_delivered", "is_canceled", "delivery_days", "late_days", "promised_days", "approve_hours",
    "carrier_days", "lines", "sellers", "price_sum", "freight_sum", "freight_ratio",
]


def order_features(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per current order with numeric facts known once it is delivered.

    Missing durations are 0 with an indicator (``is_delivered``), so every row can be
    scored.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").alias("price_sum"), F.sum("freight_value").alias("freight_sum"))
    states = customers.select("customer_id", "customer_state")
    base = orders.join(per_order, "order_id", "left").join(states, "customer_id", "left")
    delivered = F.col("order_delivered_customer_date").isNotNull()
    return base.select(
        "order_id",
        F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"),
        F.month(utc_wallclock("order_purchase_timestamp")).cast("double").alias("purchase_month"),
        delivered.cast("double").alias("is_delivered"),
        F.coalesce(F.col("status").isin("canceled", "unavailable"), F.lit(False)).cast("double").alias("is_canceled"),
        F.coalesce(day_fraction("order_purchase_timestamp", "order_delivered_customer_date"), F.lit(0.0))
        .alias("delivery_days"),
        F.coalesce(F.datediff(utc_date("order_delivered_customer_date"), utc_date("order_estimated_delivery_date"))
                   .cast("double"), F.lit(0.0)).alias("late_days"),
        F.coalesce(day_fraction("order_purchase_timestamp", "order_estimated_delivery_date"), F.lit(0.0))
        .alias("promised_days"),
        F.coalesce(hour_fraction("order_purchase_timestamp", "order_approved_at"), F.lit(0.0)).alias("approve_hours"),
        F.coalesce(day_fraction("order_delivered_carrier_date", "order_delivered_customer_date"), F.lit(0.0))
        .alias("carrier_days"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("sellers", F.lit(0)).cast("double").alias("sellers"),
        F.coalesce("price_sum", F.lit(0.0)).alias("price_sum"),
        F.coalesce("freight_sum", F.lit(0.0)).alias("freight_sum"),
        F.coalesce(F.col("freight_sum") / F.when(F.col("price_sum") > 0, F.col("price_sum")), F.lit(0.0))
        .alias("freight_ratio"),
    )


def _state_encoding(prefix: str) -> list:
    return [
        StringIndexer(inputCol="customer_state", outputCol=f"{prefix}_state_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{prefix}_state_idx"], outputCols=[f"{prefix}_state_vec"], handleInvalid="keep"),
    ]


def low_score_pipeline() -> Pipeline:
    """Logistic regression of ``label`` on scaled order facts and the customer state."""
    assembler = VectorAssembler(inputCols=[*ORDER_FEATURES, "lr_state_vec"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[*_state_encoding("lr"), assembler, scaler, model])


def delivery_pipeline() -> Pipeline:
    """Linear regression of delivery days on state, freight, price and purchase month."""
    month = OneHotEncoder(inputCols=["purchase_month"], outputCols=["month_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["dr_state_vec", "freight_sum", "price_sum", "month_vec"],
                                outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0)
    return Pipeline(stages=[*_state_encoding("dr"), month, assembler, model])


def kmeans_pipeline(k: int, seed: int) -> Pipeline:
    """K-means over standardised log-scaled recency, frequency and monetary value."""
    assembler = VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, KMeans(k=k, seed=seed, featuresCol="features",
                                                      predictionCol="segment")])
