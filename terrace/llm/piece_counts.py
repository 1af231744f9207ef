"""Count word pieces with a linear longest-match automaton, without building the pieces.

Greedy tokenisation takes the longest piece of the vocabulary at every step. The automaton is
a trie of the vocabulary. Where a text leaves the trie, a failure link leads to the node that
greedy matching would be at after closing the pieces it can close, and the number of those is
stored with the link. Every byte is read once, whatever the pieces' lengths.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import text_bytes, text_slices
from terrace.session import ship_package

KEPT_WORDS = 1_000_000


class PieceCounter(dict):
    """``word -> number of pieces``. A word's first piece starts with a space, as in the
    vocabulary; a word that no pieces cover counts as one unknown piece."""

    def __init__(self, pieces: list[bytes]):
        super().__init__()
        # Node 0 is where a word starts, node 1 where it goes on after a closed piece.
        self.next: list[dict[int, int]] = [{}, {}]
        ends = [False, False]
        for piece in pieces:
            node = 0 if piece.startswith(b" ") else 1
            for byte in piece:
                node = self._step(node, byte, ends)
            ends[node] = True
        # Pieces without a space may also follow a space piece, so only node 1 holds them.
        self.fail, self.popped = [-1] * len(ends), [0] * len(ends)
        level = [(parent, byte, node) for parent in (0, 1) for byte, node in self.next[parent].items()]
        while level:
            below = []
            for parent, byte, node in level:
                if ends[node]:
                    self.fail[node], self.popped[node] = 1, 1
                else:
                    at, count = self.fail[parent], self.popped[parent]
                    while at >= 0 and byte not in self.next[at]:
                        at, count = self.fail[at], count + self.popped[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.next[at][byte], count
                below += [(node, following, child) for following, child in self.next[node].items()]
            level = below

    def _step(self, node: int, byte: int, ends: list[bool]) -> int:
        found = self.next[node].get(byte)
        if found is None:
            found = self.next[node][byte] = len(ends)
            ends.append(False)
            self.next.append({})
        return found

    def __missing__(self, word: bytes) -> int:
        count = self.count(b" " + word)
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = count
        return count

    def count(self, word: bytes) -> int:
        node, count = 0, 0
        for byte in word:
            while (following := self.next[node].get(byte)) is None:
                count += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = following
        while node != 1:
            count += self.popped[node]
            node = self.fail[node]
            if node < 0:
                return 1
        return count


@lru_cache(maxsize=2)
def _counter(rank_file: bytes) -> PieceCounter:
    return PieceCounter([base64.b64decode(line.split()[0]) for line in rank_file.splitlines() if line])


def count_pieces(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of every text, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; ``vocabulary_path`` names a file with one base64
    piece at the start of each line. Words are runs of characters other than ASCII white space.
    Null, empty and blank texts count zero.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches):
        counter = _counter(vocabulary.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part["text"])
                data, edges = data.tobytes(), offsets.tolist()
                words = [data[a:b].split() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(w) for w in words], pa.int64()),
                     pa.array([sum(map(counter.__getitem__, w)) for w in words], pa.int64())],
                    names=["doc_id", "n_words", "n_pieces"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Greedy word-piece counts of every document.

    ``vocabulary_path`` defaults to the multilingual one in the folder TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
