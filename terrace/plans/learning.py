"""Model jobs: spending segments, the low-review-score classifier and the delivery-time
regression. Training and scoring run in Spark ML over the full tables; fitted models are
saved under the shared working folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.columns import day_fraction
from terrace.operators.models import delivery_pipeline, kmeans_pipeline, low_score_pipeline, order_features
from terrace.plans.commerce import Current
from terrace.plans.people import rfm_table
from terrace.session import new_workspace

# Reviews whose id ends in this hex digit are held out of training.
HELD_OUT_DIGIT = "f"


def _stored(features: DataFrame, label: str) -> DataFrame:
    """Features written once: every fitting stage and iteration reads them from there."""
    place = new_workspace(features.sparkSession, label)
    features.write.parquet(place)
    return features.sparkSession.read.parquet(place)


def customer_segments_kmeans(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 11) -> DataFrame:
    """Spending segments of persons by k-means over recency, frequency and monetary value.

    Features are log-scaled (frequency and money are heavy-tailed) and standardised.
    Returns one row per person with its RFM values and ``segment``.
    """
    rfm = _stored(rfm_table(Current(spark, source_dir)).select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("f_recency"),
        F.log1p("frequency").alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("f_monetary"),
    ), "segment-features")
    model = kmeans_pipeline(k, seed).fit(rfm)
    model.write().overwrite().save(new_workspace(spark, "kmeans-model"))
    return model.transform(rfm).select("customer_unique_id", "recency_days", "frequency", "monetary",
                                       F.col("segment").cast("int"))


def low_review_score_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on reviews not held out, save the model, score the held-out reviews.

    The label is review_score <= 2; features come only from the review's current order,
    its lines and its customer. Returns review_id, order_id and p_low for held-out
    reviews with a score.
    """
    cur = Current(spark, source_dir)
    features = order_features(cur.orders, cur.lines, cur.customers)
    reviews = cur.reviews.where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
    data = _stored(reviews.join(features, "order_id", "inner"), "review-features")
    held_out = F.substring("review_id", -1, 1) == HELD_OUT_DIGIT
    model = low_score_pipeline().fit(data.where(~held_out))
    model_path = model_path or new_workspace(spark, "low-score-model")
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(data.where(held_out))
    # Stored, so that the result carries no fitted model in its plan.
    return _stored(scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("p_low")),
                   "low-score-reviews")


def delivery_days_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear regression of delivery days on customer state, freight, price and month.

    Delivered current orders are split by a hash of order_id (80% train, 20% test).
    Returns rows of (kind, term, value): every coefficient and the intercept, then the
    test RMSE, MAE and R² and the train and test row counts.
    """
    cur = Current(spark, source_dir)
    features = order_features(cur.orders.where(F.col("order_delivered_customer_date").isNotNull()),
                              cur.lines, cur.customers)
    delivered = cur.orders.select(
        "order_id", day_fraction("order_purchase_timestamp", "order_delivered_customer_date").alias("label"))
    data = _stored(features.join(delivered, "order_id").where(F.col("label").isNotNull()), "delivery-features")
    in_test = (F.abs(F.xxhash64("order_id")) % 5) == 0
    train, test = data.where(~in_test), data.where(in_test)
    model = delivery_pipeline().fit(train)
    model.write().overwrite().save(new_workspace(spark, "delivery-model"))
    regression = model.stages[-1]
    names = _feature_names(model.transform(train.limit(1)).schema["features"].metadata,
                           len(regression.coefficients))
    predictions = model.transform(test)
    error = F.col("label") - F.col("prediction")
    metrics = predictions.agg(
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
        (1 - F.avg(error * error) / F.nullif(F.var_pop("label"), F.lit(0.0))).alias("r2"),
        F.count(F.lit(1)).cast("double").alias("test_rows")).first().asDict()
    rows = [("coefficient", name, float(v)) for name, v in zip(names, regression.coefficients)]
    rows.append(("coefficient", "intercept", float(regression.intercept)))
    rows += [("metric", name, v) for name, v in metrics.items()]
    rows.append(("metric", "train_rows", float(regression.summary.numInstances)))
    return spark.createDataFrame(rows, "kind STRING, term STRING, value DOUBLE")


def _feature_names(metadata: dict, size: int) -> list[str]:
    attrs = metadata.get("ml_attr", {}).get("attrs", {})
    names = [""] * size
    for group in attrs.values():
        for attr in group:
            if attr["idx"] < size:
                names[attr["idx"]] = attr["name"]
    return [n or f"f{i}" for i, n in enumerate(names)]
