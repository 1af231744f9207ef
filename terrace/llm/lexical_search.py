"""Rank all documents for each query text by the terms they share.

A document is a sparse vector of impacts over the terms of all queries, a query the set of
its terms, and a score their inner product. Each task orders its vectors by length and cuts
them into buckets. Three bounds save work, and none of them loses a result:

1. By Cauchy-Schwarz no vector of a bucket scores above the bucket's greatest length times the
   query's. Once that falls below the query's 50th best score so far, the rest is skipped.
2. Inside a bucket every coordinate has a greatest value. Coordinates whose greatest values sum
   up to less than that score cannot lift a document on their own, so a candidate needs one of
   the others, and its sum over those plus the remaining bounds has to reach the score.
3. What is left is scored exactly, in integers.

No document is shuffled. Tasks hand over their best lists, which one ranking merges.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.arrays import text_bytes
from terrace.session import ship_package
from terrace.sinks.writers import stored

CHUNK = 1 << 22
BUCKET = 1024
TERMS_AT_ONCE = 1 << 18

# Letters and digits of ASCII and all bytes of other characters make terms; A-Z become a-z.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def split_terms(text: bytes, chunk: int = CHUNK) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists that each cover a bounded part of it."""
    at, size = 0, chunk
    while at < len(text):
        part, end = text[at:at + size].translate(_TERM_BYTES), at + size
        if end < len(text):
            cut = part.rfind(b" ")
            if cut < 0:
                size *= 2
                continue
            part, end = part[:cut], at + cut + 1
        yield part.split()
        at, size = end, chunk


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` (whole number) and ``text``, ``items`` needs ``item_id`` and
    ``text``. With N documents that have terms, L terms in them all, n in one of them, a term's
    df and tf, and m = 50 + 50 n N div L, a term that the item holds adds
    floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 20 m)).

    Only scores above 0 are listed; equal ones rank by ascending ``doc_id``. Null and empty
    texts have no terms: such documents count nowhere, such items get no rows. Rows that share
    an ``item_id`` are one item with the terms of all; items without an id are left out.
    Documents without an id count in the statistics and are never listed. Repeated ids rank as
    separate documents.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [_rank(docs, block, top) for block in _blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def _blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each item, for as many items at once as a task can keep in memory."""
    block: dict[int, set[bytes]] = {}
    known = items.where("item_id is not null and text is not null")
    for row in known.select(F.col("item_id").cast("long"), F.col("text").cast("string")).orderBy("item_id").toLocalIterator():
        if row.item_id not in block and sum(map(len, block.values())) > TERMS_AT_ONCE:
            yield block
            block = {}
        for terms in split_terms(row.text.encode()):
            block.setdefault(row.item_id, set()).update(terms)
    if block:
        yield block


def _rank(docs: DataFrame, items: dict[int, set[bytes]], top: int) -> DataFrame:
    places = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    vectors = stored(docs.mapInArrow(_count_terms(places), "doc_id long, n_terms long, terms array<int>, counts array<int>"),
                     "term-counts")
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    df = np.zeros(len(places), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    queries = {item: np.array(sorted(places[t] for t in terms)) for item, terms in items.items()}
    best = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(
        _best(queries, weights, n_docs, n_terms, top), "item_id long, doc_id long, score long")
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def _count_terms(places: dict[bytes, int]):
    """Length of each document in terms, and how often it holds each term that a query has."""
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids, lengths, terms, counts, edges = [], [], [], [], [0]
            for doc_id, start, end in zip(batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:]):
                seen: Counter[bytes] = Counter()
                for part in split_terms(data[start:end].tobytes()):
                    seen.update(part)
                if seen:
                    shared = places.keys() & seen.keys()
                    ids.append(doc_id)
                    lengths.append(seen.total())
                    terms += [places[t] for t in shared]
                    counts += [seen[t] for t in shared]
                    edges.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists],
                                             names=["doc_id", "n_terms", "terms", "counts"])
    return run


class _Top:
    """The best documents of one query so far, and the score that a new one has to reach."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.least = int(self.scores[-1])


def _best(queries: dict[int, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, top: int):
    """The best documents of one task for every query."""
    def run(batches):
        lists = {item: _Top(top) for item in queries}
        for batch in batches:
            for bucket in _buckets(batch, weights, n_docs, n_terms):
                for item, terms in queries.items():
                    if math.sqrt(len(terms)) * bucket.length * (1 + 1e-9) >= lists[item].least:
                        bucket.search(terms, lists[item])
        for item, found in lists.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), item)), pa.array(found.ids), pa.array(found.scores)],
                                             names=["item_id", "doc_id", "score"])
    return run


def _buckets(batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[_Bucket]:
    """Impact vectors of a batch in buckets of falling length."""
    sizes = np.diff(batch["terms"].offsets.to_numpy())
    term = batch["terms"].flatten().to_numpy()
    tf = batch["counts"].flatten().to_numpy().astype(np.int64)
    share = np.array([50 + 50 * n * n_docs // n_terms for n in batch["n_terms"].to_pylist()], np.int64)
    impact = weights[term] * (10**9 * tf // (1000 * tf + 20 * np.repeat(share, sizes)))
    length = np.sqrt(np.add.reduceat(impact.astype(np.float64) ** 2, np.cumsum(sizes) - sizes))
    order = np.argsort(-length, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    row = np.repeat(rank, sizes)
    by_bucket = np.lexsort((term, row // BUCKET))
    row, term, impact = row[by_bucket], term[by_bucket], impact[by_bucket]
    ids = batch["doc_id"].to_numpy()[order]
    cuts = np.searchsorted(row // BUCKET, np.arange(-(-len(ids) // BUCKET) + 1))
    for i, (first, last) in enumerate(zip(cuts[:-1], cuts[1:])):
        own = slice(first, last)
        yield _Bucket(length[order[i * BUCKET]], ids[i * BUCKET:(i + 1) * BUCKET], row[own] - i * BUCKET, term[own],
                      impact[own], len(weights))


class _Bucket:
    """Vectors of similar length, held by coordinate."""

    def __init__(self, length: float, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, width: int):
        self.length, self.ids, self.rows, self.impacts = length, ids, rows, impacts
        self.edges = np.searchsorted(terms, np.arange(width + 1))
        self.peaks = np.zeros(width, np.int64)
        held = np.flatnonzero(np.diff(self.edges))
        self.peaks[held] = np.maximum.reduceat(impacts, self.edges[held])

    def _add(self, scores: np.ndarray, terms: np.ndarray) -> None:
        for term in terms:
            own = slice(self.edges[term], self.edges[term + 1])
            scores[self.rows[own]] += self.impacts[own]

    def search(self, terms: np.ndarray, best: _Top) -> None:
        peaks = self.peaks[terms]
        order = np.argsort(peaks)
        bounds = np.cumsum(peaks[order])
        weak = int(np.searchsorted(bounds, best.least))
        if weak == len(terms):
            return
        scores = np.zeros(len(self.ids), np.int64)
        self._add(scores, terms[order[weak:]])
        left = bounds[weak - 1] if weak else 0
        alive = np.flatnonzero((scores > 0) & (scores + left >= best.least))
        if len(alive):
            self._add(scores, terms[order[:weak]])
            alive = alive[scores[alive] >= best.least]
            best.add(scores[alive], self.ids[alive])


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank_documents(*(spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "benchmark")))
