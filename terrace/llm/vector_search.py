"""Exact nearest vectors by inner product, as matrix products of query and candidate tiles.

Vectors are packed into tiles, a few thousand per row. Every query tile meets every candidate
tile in one matrix product, which keeps only the best candidates of each query; those short
lists are merged in a tree. Tiles are copied to a grid of query bands and candidate groups, so
both sides are spread over the cluster and neither is broadcast. A band has few query tiles, so
a task never holds all queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.session import new_workspace, ship_package

TILE = 4096
MERGE = 16
BAND = 32
_TILES = "dimension int, tile long, ids binary, vectors binary"
_LISTS = "query_id long, part long, vec_id long, score long"


def _tile_rows(batches):
    """Pack rows of (vec_id, vector) into tiles of one dimension each."""
    from pyspark import TaskContext

    tile = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(sizes).tolist():
            same = batch.filter(pa.array(sizes == dimension))
            for first in range(0, same.num_rows, TILE):
                part = same.slice(first, TILE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dimension], pa.int32()), pa.array([tile], pa.int64()),
                     pa.array([part["vec_id"].to_numpy().tobytes()], pa.binary()),
                     pa.array([part["vector"].flatten().to_numpy().tobytes()], pa.binary())],
                    names=["dimension", "tile", "ids", "vectors"])
                tile += 1


def _products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact integer products. Doubles hold them up to 2 ** 53, 64-bit integers beyond."""
    bound = float(np.abs(queries).max()) * float(np.abs(shard).max()) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries.astype(np.float64) @ shard.astype(np.float64).T).astype(np.int64)
    if bound >= 2 ** 63:
        raise OverflowError("inner products of these vectors do not fit in 64 bits")
    return queries @ shard.T


def _best_of_tiles(k: int):
    """For each (query tile, candidate tile) row, every query's best ``k`` candidates."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                shard = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                order = np.argsort(ids, kind="stable")
                ids, shard = ids[order], shard[order]
                scores = _products(queries, shard) if queries.shape[1] else np.zeros((len(query_ids), len(ids)), np.int64)
                found = []
                for line, query in zip(scores, query_ids):
                    at = np.flatnonzero(ids != query)
                    if len(at) > k:
                        # Everything above the k-th score, then the smallest ids that tie with it.
                        least = np.partition(line[at], len(at) - k)[len(at) - k]
                        above = at[line[at] > least]
                        at = np.append(above, at[line[at] == least][:k - len(above)])
                    found.append(at)
                sizes, at = [len(f) for f in found], np.concatenate(found)
                asked = np.repeat(np.arange(len(query_ids)), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[asked]), pa.array(np.full(len(at), row["tile"])),
                     pa.array(ids[at]), pa.array(scores[asked, at])], names=["query_id", "part", "vec_id", "score"])
    return run


def search_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    Both inputs hold ``vec_id`` (whole number) and ``vector`` (array of whole numbers). A query
    never finds its own id. Vectors compare with those of equal dimension only. Rows with a null
    id, a null vector or a null component take no part. Rows that share an id are separate
    candidates, and one query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def tiles(frame: DataFrame, label: str) -> DataFrame:
        usable = frame.select(F.col("vec_id").cast("long").alias("vec_id"),
                              F.col("vector").cast("array<bigint>").alias("vector")).where(
            "vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
        place = new_workspace(spark, label)
        usable.mapInArrow(_tile_rows, _TILES).write.parquet(place)
        return spark.read.schema(_TILES).parquet(place)

    shards = tiles(vectors, "vector-tiles")
    asked = tiles(queries.dropDuplicates(["vec_id"]), "query-tiles")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bands = 1 + (asked.agg(F.sum(F.length("ids"))).first()[0] or 0) // (8 * TILE * BAND)
    dealt = lambda parts: F.pmod(F.xxhash64("tile"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    grid = asked.select("dimension", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                        dealt(bands).alias("band"), every(groups).alias("group"))
    # The files of query tiles are small, but not their copies: a broadcast would gather all of them in one place.
    lists = (shards.select("*", dealt(groups).alias("group"), every(bands).alias("band"))
             .join(grid.hint("merge"), ["dimension", "group", "band"]).select("query_ids", "queries", "tile", "ids", "vectors")
             .mapInArrow(_best_of_tiles(k), _LISTS))
    count = shards.count()
    lists = lists.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(max(1, count))))
    while count > 1:
        count = -(-count // MERGE)
        lists = _best(lists.withColumn("part", F.pmod("part", F.lit(count))), ["query_id", "part"], k).drop("rank")
    return _best(lists, ["query_id"], k).select("query_id", "rank", "vec_id", "score")


def _best(lists: DataFrame, group: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_embeddings(spark, source_dir: str) -> DataFrame:
    """Ten nearest embeddings for every hundredth one, on components in steps of 1/1024."""
    usable = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").where(usable).select(
        "vec_id", F.expr("transform(embedding, x -> floor(1024 * double(x)))").alias("vector"))
    return search_nearest(vectors, vectors.where("vec_id % 100 = 0"))
