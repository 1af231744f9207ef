"""Judge document quality by the labels of similar documents.

Texts become points in a latent semantic space: counts of hashed words and character patterns, weighted
by rarity and projected on the strongest singular vectors of a labelled sample. The sample's
vectors are broadcast, every document is compared with all of them in blocks of exact cosine
products, and the labels of its nearest neighbours vote, weighted by similarity.

The patterns are runs of character classes (lower case, capitals, digits, line ends, each
punctuation mark on its own), so they describe how a text is written in any language, and
junk of one kind lies close together whatever its words are. One more pattern stands for a
word that repeats the word before it. Words tell apart texts that are written alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.llm.arrays import Words, mix, text_bytes, text_slices
from terrace.llm.rows import packed, restored
from terrace.session import ship_package

PATTERNS = 2048
WORDS = 2048
FEATURES = PATTERNS + WORDS
PATTERN = 4
BLOCK = 256
REPEAT_WEIGHT = 100

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[ord("a"):ord("z") + 1] = ord("a")
_CLASS[ord("A"):ord("Z") + 1] = ord("A")
_CLASS[ord("0"):ord("9") + 1] = ord("0")
_CLASS[128:] = ord("a")


class QualityModel(NamedTuple):
    rarity: np.ndarray
    projection: np.ndarray
    neighbours: np.ndarray
    labels: np.ndarray


def pattern_counts(column: pa.Array) -> np.ndarray:
    """Per text, how often each hashed run of four character classes occurs; cell 0 counts
    words equal to the word before them. Hashed words follow, for texts that hold a pattern."""
    data, offsets = text_bytes(column)
    kinds = _CLASS[data].astype(np.uint64)
    n = len(column)
    if len(kinds) < PATTERN:
        return np.zeros((n, FEATURES), np.float32)
    code = kinds[:1 - PATTERN]
    for i in range(1, PATTERN):
        code = (code << np.uint64(8)) | kinds[i:len(kinds) - PATTERN + 1 + i]
    cell = (mix(code) >> np.uint64(53)).astype(np.int64)
    row = np.repeat(np.arange(n), np.diff(offsets))[:len(cell)]
    inside = np.arange(len(cell)) + PATTERN <= offsets[1:][row]
    counts = np.bincount(row[inside] * FEATURES + cell[inside], minlength=n * FEATURES)
    counts = counts.reshape(n, FEATURES).astype(np.float32)
    words = Words(column)
    owners = words.owners()
    some = np.diff(offsets)[owners] >= PATTERN
    cell = PATTERNS + (words.hashes[some] >> np.uint64(53)).astype(np.int64)
    counts += np.bincount(owners[some] * FEATURES + cell, minlength=n * FEATURES).reshape(n, FEATURES)
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.left()[:-1] > 1)
    counts[:, 0] = REPEAT_WEIGHT * np.bincount(owners[1:][again], minlength=n)
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * rarity)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4096, dimensions: int = 48) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of their ``doc_id``.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1). The bound keeps both the fit on the
    driver and the broadcast neighbours at a fixed size; scoring covers every document.
    """
    ship_package(docs.sparkSession)
    drawn = (labels.where("doc_id is not null and quality is not null")
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def counts(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = pattern_counts(part["text"]).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["quality"], pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["doc_id", "quality", "counts"])

    # The sample has at most `sample` rows, so it is safe to broadcast.
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
             .join(F.broadcast(drawn), "doc_id").mapInArrow(counts, "doc_id long, quality int, counts binary")
             .toArrow().sort_by("doc_id"))
    raw = np.frombuffer(b"".join(found["counts"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    quality = found["quality"].to_numpy().astype(np.float32)
    raw = np.minimum(raw, 60000)
    rarity = np.log((len(raw) + 1) / (np.count_nonzero(raw, axis=0) + 1)).astype(np.float32) + 1
    terms = _weighted(raw, rarity)
    rng = np.random.default_rng(0)
    basis = terms.T @ rng.standard_normal((len(terms), dimensions + 16), dtype=np.float32)
    for _ in range(4):
        basis = terms.T @ (terms @ np.linalg.qr(basis)[0])
    basis = np.linalg.qr(basis)[0]
    strongest = np.linalg.svd(terms @ basis, full_matrices=False)[2][:dimensions]
    projection = (basis @ strongest.T).astype(np.float32)
    return QualityModel(rarity, projection, _unit(terms @ projection), quality)


def vote(column: pa.Array, model: QualityModel, nearest: int) -> np.ndarray:
    """Similarity-weighted share of label 1 among each text's nearest labelled neighbours."""
    counts = np.minimum(pattern_counts(column), 60000)
    points = _unit(_weighted(counts, model.rarity) @ model.projection)
    usual = float(model.labels.mean()) if len(model.labels) else 0.5
    out = np.full(len(points), usual)
    k = min(nearest, len(model.labels))
    if k == 0:
        return out
    for a in range(0, len(points), BLOCK):
        close = points[a:a + BLOCK] @ model.neighbours.T
        best = np.argpartition(close, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(close, best, 1), 0).astype(np.float64) ** 8
        total = weight.sum(1)
        some = total > 0
        out[a:a + BLOCK][some] = (weight * model.labels[best]).sum(1)[some] / total[some]
    out[counts.sum(1) == 0] = usual
    return np.clip(out, 0, 1)


def score_quality(docs: DataFrame, model: QualityModel, nearest: int = 15) -> DataFrame:
    """Add ``score`` (0 to 1, higher means better) to every document.

    Returns ``doc_id``, ``text``, ``rest`` (a struct of the other columns) and ``score``, one
    row per input row. Texts too short to hold a pattern, null and empty ones included, score
    the share of good documents in the sample; without any labelled document all score 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = packed(docs)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text"], part["rest"], pa.array(vote(part["text"], shared.value, nearest))],
                    names=["doc_id", "text", "rest", "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *StructType.fromDDL("score double").fields]))


def held_out(folds: int = 5) -> Column:
    """True for the documents that stay out of training: one in ``folds``, by ``doc_id``."""
    return F.expr(f"crc32(cast(cast(doc_id as string) as binary)) % {folds} = 0")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    model = fit_quality(docs, labels.where(~held_out()))
    return restored(score_quality(docs, model).where(F.col("score") >= least), docs.columns, F.col("text"))


def quality_scores(spark, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality")
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
