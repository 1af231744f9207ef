"""Joins on a key that holds a third of all rows are split over tasks."""

import pytest
from pyspark.sql import functions as F

from terrace.operators.graph import _to_larger, _to_smaller

SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def splitting(spark):
    before = {key: spark.conf.get(key, None) for key in SPLITTING}
    for key, value in SPLITTING.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def split(df):
    df.collect()
    return "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()


def test_links_of_a_hub(spark, splitting):
    hub = spark.range(1, 60_000, 1, 8).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") - 1).alias("low"), F.col("id").alias("high"))
    assert split(_to_larger(hub))
    other = hub.select(F.col("low").alias("x"), F.when(F.col("low") == 0, F.lit(99_999)).otherwise(F.col("high")).alias("high"), F.col("high").alias("low"))
    assert split(_to_smaller(other.select("high", "low")))
