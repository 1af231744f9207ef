"""Byte-level BPE encoding and decoding with a rank queue on hierarchical bitmaps.

Merging always takes the lowest-ranked pair of neighbours, leftmost first. Here every rank
has a bucket of positions in a linked list of tokens, and a two-level bitmap marks the ranks
whose buckets hold something, so finding the next rank is two find-first-set steps whatever
the length of the pre-token. Entries that a merge has made stale are skipped when they come
up. A pre-token of a million bytes takes time in proportion, not squared.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import text_slices
from terrace.session import ship_package

# The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BITS = 8
LEAF_MASK = (1 << LEAF_BITS) - 1
KEPT_PIECES = 600_000
LONGEST_KEPT = 64


class PieceIds(dict):
    """``pre-token -> ids``, merged once per Python worker: natural text repeats most of them."""

    def __init__(self, merge: Callable[[bytes], list[int]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.merge(piece.encode())).tobytes()
        if len(self) >= KEPT_PIECES:
            self.clear()
        if len(piece) <= LONGEST_KEPT:
            self[piece] = ids
        return ids


class BytePairs:
    """A vocabulary that encodes texts to little-endian unsigned 32-bit ids and back."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.pieces = PieceIds(self.merge)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def merge(self, piece: bytes) -> list[int]:
        ranks = self.ranks
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        # The rank of each token joined with the next one, or -1.
        joined = [ranks.get(piece[at:at + 2], -1) for at in range(n - 1)]
        joined.append(-1)
        buckets: dict[int, list[int]] = {}
        leaves: dict[int, int] = {}
        roots = 0
        for at, rank in enumerate(joined):
            if rank in buckets:
                buckets[rank].append(at)
            elif rank >= 0:
                buckets[rank] = [at]
                high = rank >> LEAF_BITS
                leaves[high] = leaves.get(high, 0) | 1 << (rank & LEAF_MASK)
                roots |= 1 << high
        while roots:
            high = (roots & -roots).bit_length() - 1
            leaf = leaves[high]
            rank = high << LEAF_BITS | (leaf & -leaf).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[high] = leaf = leaf & (leaf - 1)
                if not leaf:
                    roots &= roots - 1
            if joined[at] != rank:
                continue
            gone = after[at]
            after[at] = following = after[gone]
            joined[gone] = -1
            if following < n:
                before[following] = at
            # Queue the pairs that the new token forms with its neighbours.
            for start in (at, before[at]):
                if start < 0:
                    continue
                middle = after[start]
                joined[start] = rank = ranks.get(piece[start:after[middle]], -1) if middle < n else -1
                if rank in buckets:
                    heappush(buckets[rank], start)
                elif rank >= 0:
                    buckets[rank] = [start]
                    high = rank >> LEAF_BITS
                    leaves[high] = leaves.get(high, 0) | 1 << (rank & LEAF_MASK)
                    roots |= 1 << high
        out, at = [], 0
        while at < n:
            out.append(ranks[piece[at:after[at]]])
            at = after[at]
        return out


@lru_cache(maxsize=2)
def _loaded(rank_file: bytes) -> BytePairs:
    """One encoder per Python worker and vocabulary; its pieces serve all of the worker's tasks."""
    return BytePairs(rank_file)


def _shared_ranks(frame: DataFrame, rank_path: str):
    """The rank file, read once on the driver: executors need no copy of their own."""
    ship_package(frame.sparkSession)
    with open(rank_path, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of each text as little-endian unsigned 32-bit integers.

    ``docs`` needs ``doc_id`` and ``text``; ``rank_path`` names a file with one base64 token
    and its rank per line. Special tokens are ordinary text. Null and empty texts have no ids.
    One row per input row, whatever ids repeat or are null.
    """
    ranks = _shared_ranks(docs, rank_path)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches):
        encode = _loaded(ranks.value).encode
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [encode(text) if text else b"" for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the result of ``encode_texts``."""
    ranks = _shared_ranks(encoded, rank_path)

    def run(batches):
        decode = _loaded(ranks.value).decode
        for batch in batches:
            for part in text_slices(batch, "ids"):
                texts = [decode(ids) if ids else b"" for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encoded_documents(spark, source_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to.

    ``rank_path`` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR names.
    """
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return decode_ids(encode_texts(docs, rank_path), rank_path).select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
