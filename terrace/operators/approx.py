"""Bounded-error summaries: heavy hitters, quantiles and reproducible samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.session import new_workspace, ship_package


def heavy_hitters(df: DataFrame, column: str, min_share: float, error: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with estimated counts.

    One pass of a Misra-Gries summary: every partition keeps at most ``k = ceil(1/error)``
    counters (its counts minus its (k+1)-th largest count), so partition summaries are
    bounded whatever the data size. Merged summaries undercount each value by at most
    ``error`` x rows. Values whose estimate reaches ``min_share - error`` are reported,
    so every value at or above ``min_share`` is found and none below ``min_share - 2 x
    error`` is. Returns ``column`` and ``count_approx``.
    """
    ship_package(df.sparkSession)
    k = int(np.ceil(1.0 / error))

    def summarize(batches):
        counts: dict = {}
        rows = 0
        for batch in batches:
            values = batch[column]
            rows += len(values)
            for value, n in values.value_counts(dropna=False).items():
                counts[value] = counts.get(value, 0) + int(n)
            if len(counts) > 4 * k:
                counts = _prune(counts, k)
        counts = _prune(counts, k)
        out = pd.DataFrame({"value": list(counts.keys()), "n": list(counts.values()), "rows": 0})
        yield pd.concat([out, pd.DataFrame({"value": [None], "n": [0], "rows": [rows]})], ignore_index=True)

    schema = f"value {df.schema[column].dataType.simpleString()}, n BIGINT, rows BIGINT"
    # Stored, so that the total and the counts come from one pass over the rows.
    place = new_workspace(df.sparkSession, "heavy-hitters")
    df.select(column).mapInPandas(summarize, schema).write.parquet(place)
    summaries = df.sparkSession.read.parquet(place)
    merged = summaries.groupBy("value").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"))
    total = summaries.agg(F.sum("rows")).scalar()
    found = merged.where(F.col("n") > 0).where(F.col("n") >= (min_share - error) * total)
    return found.select(F.col("value").alias(column), F.col("n").cast("bigint").alias("count_approx"))


def _prune(counts: dict, k: int) -> dict:
    """Misra-Gries reduction to at most k counters."""
    if len(counts) <= k:
        return counts
    ordered = sorted(counts.values(), reverse=True)
    cut = ordered[k]
    return {v: n - cut for v, n in counts.items() if n > cut}


def hash_uniform(seed: int, *cols: str) -> Column:
    """A uniform value in [0, 1) derived from the row's key and a seed.

    It depends only on the key, not on partitioning or task order, so a sample drawn
    with it is the same on every run and every cluster.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.abs(h % F.lit(1 << 53)) / F.lit(float(1 << 53)))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly by key.

    Because every row uses the same probability, the sample is also a ``fraction``
    sample within any stratum (score, state, ...).
    """
    return df.where(hash_uniform(seed, *key) < fraction)
