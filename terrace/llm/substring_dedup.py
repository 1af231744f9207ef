"""Remove passages that repeat across documents, by windows of doubling length.

A passage of ``window`` words can only repeat when the shorter windows inside it repeat.
So windows of half the length are compared first, over all documents; only where those
repeat are windows of the full length built and compared. Of the half-length windows, each
full window names one by rule (the smallest hash inside it), which keeps the first level to
a few rows per hundred words and still loses no repeated window.

The second level moves packed arrays: every task sorts its window hashes, keeps for each
hash only the smallest document it has seen, and sends the arrays to the hash's bucket.
A passage held by a third of all documents is thus one entry per task, not one per copy.

Result per document: see ``remove_repeated_substrings``. Rows without a ``doc_id`` keep all
their words and take none from others; null and empty texts have no words; documents
shorter than the window never change; rows that share a ``doc_id`` count as one document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.llm.arrays import (Words, bucket_of, from_planes, sliding_minimum, text_bytes,
                                text_slices, to_planes, window_hashes)
from terrace.llm.rows import packed, restored
from terrace.session import new_workspace, ship_package

BUCKET_SEEDS = 1 << 18

_SEEDS = "seed long, doc_id long"
_CLAIMS = "bucket int, hashes binary, docs binary, starts binary"
_SETTLED = "part int, docs binary, starts binary"
_SPANS = "doc_id long, starts binary"
_KEPT = "kept_text string, n_words long, n_removed long"
_WORD = re.compile(rb"[^ \t\n\r\x0b\x0c]+")


def remove_repeated_substrings(docs: DataFrame, window: int = 50, keep_layout: bool = False) -> DataFrame:
    """Cut every word covered by a window that also starts in an earlier document.

    ``docs`` needs ``doc_id`` (whole number) and ``text``. Words are runs of characters
    other than ASCII white space. A word goes when any ``window`` consecutive words around
    it also occur in a document with a smaller ``doc_id``; windows are judged on the given
    texts, not on what is left of them.

    Returns one row per input row: ``doc_id``, ``text`` as it was, ``rest`` (a struct of the
    other columns), ``kept_text`` (kept words joined by one space), ``n_words``, ``n_removed``.
    With ``keep_layout``, ``kept_text`` is the given text without the removed passages: all
    white space stays but that inside them. It is empty when no word is left.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = packed(docs)

    place = new_workspace(spark, "window-seeds")
    docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_seed_rows(window), _SEEDS).write.parquet(place)
    seeds = spark.read.parquet(place)
    # A bucket is held in memory as a whole, so their number follows the size of the corpus.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), seeds.count() // BUCKET_SEEDS)
    repeated = (seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select("seed").hint("rebalance"))
    marks = (seeds.join(repeated, "seed").groupBy("doc_id")
             .agg(F.collect_set("seed").alias("seeds")))

    # Both joins below deal the texts by doc_id in the same way, so they share one exchange.
    claims = docs.join(marks, "doc_id", "left").mapInArrow(_claim_rows(window, buckets), _CLAIMS)
    spans = (claims.groupBy("bucket").applyInArrow(_settle(buckets), _SETTLED)
             .groupBy("part").applyInArrow(_by_document, _SPANS))
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(_KEPT).fields])
    return docs.join(spans, "doc_id", "left").mapInArrow(_cut_rows(window, keep_layout), schema)


def _seeds_of(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every full window inside one text, and the smallest half window hash in it."""
    half = window // 2
    least = sliding_minimum(window_hashes(words.hashes, half), window - half + 1)
    starts = np.flatnonzero(words.left()[:len(least)] >= window)
    return starts, least[starts]


def _seed_rows(window: int):
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part["text"])
                starts, seeds = _seeds_of(words, window)
                if len(starts) == 0:
                    continue
                ids = part["doc_id"].to_numpy()[words.owners()[starts]]
                new = np.ones(len(seeds), bool)
                new[1:] = (seeds[1:] != seeds[:-1]) | (ids[1:] != ids[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(seeds[new].view(np.int64)), pa.array(ids[new])],
                                                 names=["seed", "doc_id"])
    return run


def _claim_rows(window: int, buckets: int):
    """Full windows worth comparing: one entry per hash for the smallest document of the
    slice that holds it. Windows that a smaller document of the same slice holds too are
    settled at once and travel without hashes."""
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                marks = part["seeds"]
                known = np.unique(marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)
                if len(known) == 0:
                    continue
                words = Words(part["text"])
                starts, seeds = _seeds_of(words, window)
                starts = starts[np.isin(seeds, known)]
                row = words.owners()[starts]
                ids = part["doc_id"].fill_null(-1).to_numpy()[row]
                given = part["doc_id"].is_valid().to_numpy(zero_copy_only=False)[row]
                starts, row, ids = starts[given], row[given], ids[given]
                if len(starts) == 0:
                    continue
                hashes = window_hashes(words.hashes, window)[starts]
                starts = (starts - words.first[row]).astype(np.uint32)
                order = np.lexsort((ids, hashes))
                hashes, ids, starts = hashes[order], ids[order], starts[order]
                head = np.ones(len(hashes), bool)
                head[1:] = hashes[1:] != hashes[:-1]
                lowest = ids[np.flatnonzero(head)][np.cumsum(head) - 1]
                later = ids > lowest
                if later.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(ids[0]) % buckets], pa.int32()), pa.nulls(1, pa.binary()),
                         pa.array([to_planes(ids[later])]), pa.array([to_planes(starts[later])])],
                        names=["bucket", "hashes", "docs", "starts"])
                hashes, ids, starts = hashes[~later], ids[~later], starts[~later]
                yield _dealt("bucket", bucket_of(hashes, buckets), buckets, hashes=hashes, docs=ids, starts=starts)
    return run


def _dealt(name: str, bucket: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with its share of every column; ``bucket`` is sorted."""
    edges = np.searchsorted(bucket, np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(edges))
    packed = [pa.array([to_planes(values[edges[b]:edges[b + 1]]) for b in full], pa.binary())
              for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *packed], names=[name, *columns])


def _unpacked(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(from_planes(x.as_py(), kind) for x in column)])


def _settle(buckets: int):
    """Within one bucket: the windows that a smaller document holds as well."""
    def run(table: pa.Table) -> pa.Table:
        known, open_ = table.filter(table["hashes"].is_null()), table.filter(table["hashes"].is_valid())
        hashes, ids = _unpacked(open_["hashes"], np.uint64), _unpacked(open_["docs"], np.int64)
        starts = _unpacked(open_["starts"], np.uint32)
        order = np.argsort(hashes, kind="stable")
        hashes, ids, starts = hashes[order], ids[order], starts[order]
        if len(ids):
            heads = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            later = ids > np.repeat(np.minimum.reduceat(ids, heads), np.diff(np.append(heads, len(ids))))
            ids, starts = ids[later], starts[later]
        ids = np.append(ids, _unpacked(known["docs"], np.int64))
        starts = np.append(starts, _unpacked(known["starts"], np.uint32))
        part = ids % buckets
        order = np.argsort(part, kind="stable")
        return pa.Table.from_batches([_dealt("part", part[order], buckets, docs=ids[order], starts=starts[order])])
    return run


def _by_document(table: pa.Table) -> pa.Table:
    """Starts of all settled windows, one row per document."""
    ids, starts = _unpacked(table["docs"], np.int64), _unpacked(table["starts"], np.uint32)
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    heads = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    packed = [to_planes(part) for part in np.split(starts, heads[1:])]
    return pa.table({"doc_id": pa.array(ids[heads]), "starts": pa.array(packed, pa.binary())})


def _without(text: bytes, stay: np.ndarray) -> bytes:
    """The text without the words that don't stay and the white space between them."""
    if not stay.any():
        return b""
    spans = [word.span() for word in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.r_[True, stay, True]))  # first word of a passage, first one after it
    parts, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        parts.append(text[at:spans[first][0]])
        at = spans[after - 1][1]
    return b"".join([*parts, text[at:]])


def _cut_rows(window: int, keep_layout: bool):
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part["text"])
                data = data.tobytes()
                kept, total, gone = [], [], []
                for i, packed in enumerate(part["starts"].to_pylist()):
                    whole = data[offsets[i]:offsets[i + 1]]
                    words = whole.split()
                    total.append(len(words))
                    if packed:
                        edge = np.zeros(len(words) + 1, np.int64)
                        starts = np.unique(from_planes(packed, np.uint32)).astype(np.int64)
                        edge[starts] += 1
                        edge[starts + window] -= 1
                        stay = np.cumsum(edge[:-1]) == 0
                        words = [words[j] for j in np.flatnonzero(stay)]
                    gone.append(total[-1] - len(words))
                    if not keep_layout:
                        kept.append(b" ".join(words))
                    else:
                        kept.append(_without(whole, stay) if packed else whole)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text"], part["rest"], pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                    names=["doc_id", "text", "rest", "kept_text", "n_words", "n_removed"])
    return run


def without_repeated_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """The same documents and columns, each text without its repeated passages.

    What stays keeps its line breaks and indentation. Documents whose words all lie in repeated
    passages are gone.
    """
    cut = remove_repeated_substrings(docs, window, keep_layout=True).where("n_removed = 0 or n_removed < n_words")
    return restored(cut, docs.columns, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))


def repeated_passages(spark, source_dir: str) -> DataFrame:
    """What 50-word passage removal leaves of every document, as a digest of the kept words."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_substrings(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
