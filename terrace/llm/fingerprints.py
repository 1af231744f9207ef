"""Link documents whose SimHash fingerprints differ in few bits.

1. Each text gets a 64-bit fingerprint of its word shingles. Equal fingerprints are one row from
   here on, so a group of copies costs as much as one text.
2. Fingerprints are cut into more blocks of bits than may differ, so two that link agree on
   several whole blocks. They meet under each choice of such blocks, and nowhere else.
3. Where fingerprints meet, a table of their distances to many reference fingerprints is
   computed first. Distances to one reference differ by no more than the fingerprints do, so a
   pair with a greater difference anywhere in the table is discarded. Survivors are verified.
4. References come from the data. Fingerprints close to the same reference link through it, so
   a large group of near copies needs no comparison of all its pairs.

Keys that very many fingerprints share are cut into squares of bounded size, and a task hands
over links that join its classes, not all pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from terrace.llm.arrays import IS_SPACE, text_bytes
from terrace.operators.graph import connected_components
from terrace.session import ship_package
from terrace.sinks.writers import stored

CHUNK = 1 << 22
SEED = 42
REFERENCES = 48
SIDE = 4096
TASK_ROWS = 1 << 17

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LINKS = "src long, dst long"


def text_fingerprint(text: bytes, shingle: int = 4, chunk: int = CHUNK) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle`` words joined by one space, A-Z lower-cased, repeats
    included. A text of fewer words is one shingle; one without words has fingerprint 0. Long
    texts are hashed in parts, so memory does not grow with them.
    """
    ones, total, words, at, size = np.zeros(64, np.int64), 0, [], 0, chunk
    while at < len(text):
        part = text[at:at + size].translate(_LOWER)
        if at + size < len(text):
            spaces = np.flatnonzero(IS_SPACE[np.frombuffer(part, np.uint8)])
            if len(spaces) == 0:
                size *= 2
                continue
            part = part[:spaces[-1] + 1]
        at, size = at + len(part), chunk
        words += part.split()
        if len(words) >= shingle:
            hashes = _shingle_hashes(words, shingle)
            ones += np.unpackbits(hashes.byteswap().view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            total += len(hashes)
            words = words[len(words) - shingle + 1:]
    if total == 0:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _shingle_hashes(words: list[bytes], shingle: int) -> np.ndarray:
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = [line[a:b] for a, b in zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())]
    return np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(runs))


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed whole number with the fingerprint's bits."""
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            found = [text_fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))],
                                             names=["doc_id", "fingerprint"])
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def group_by_fingerprint(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Class of each document under links of at most ``distance`` differing fingerprint bits.

    ``docs`` needs ``doc_id`` (whole number) and ``text``. Returns one row per input row:
    ``doc_id``, ``fingerprint`` as 16 lower-case hex digits and ``component_id``, the smallest
    ``doc_id`` that links lead to. Null, empty and blank texts have fingerprint 0 and link like
    any other. Rows without a ``doc_id`` get a fingerprint and a null class and link with
    nothing. Rows that share a ``doc_id`` may get different classes.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                      "distinct-fingerprints")
    classes = connected_components(stored(_links(distinct, distance), "fingerprint-links"))
    joined = stored(distinct.join(classes, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("class")),
                    "fingerprint-classes")
    return marked.join(joined, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("class")).alias("component_id"))


def _links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (src, dst) that join all fingerprints (fingerprint, node) within ``distance`` bits."""
    chosen = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(REFERENCES).collect()
    references = np.array([r.fingerprint for r in chosen], np.int64).view(np.uint64)
    masks = _masks(distinct.count(), distance)
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]
    met = distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "node")
    return _met_links(met, references, distance).union(
        distinct.mapInArrow(_to_references(references, [r.node for r in chosen], distance), _LINKS))


def _masks(fingerprints: int, distance: int) -> list[int]:
    """Masks of which at least one selects equal bits in any two fingerprints that link.

    Of n blocks at most ``distance`` differ, so two or more agree. More blocks select more bits
    but take more masks; their number follows the number of fingerprints, so that few unrelated
    ones meet.
    """
    blocks = distance + 2
    while fingerprints >> (4 + 64 * (blocks - distance) // blocks) and blocks < 2 * distance + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:])]
    return [int(np.array(sum(kept), np.uint64).view(np.int64)) for kept in combinations(parts, blocks - distance)]


def _met_links(met: DataFrame, references: np.ndarray, distance: int) -> DataFrame:
    """Links between the fingerprints that meet under a ``key``.

    A key with more than ``SIDE`` fingerprints becomes a square of cells: its fingerprints are
    dealt to blocks, and every two blocks meet in a cell of their own.
    """
    large = stored(met.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SIDE).select(
        "key", F.expr(f"cast(ceil(n / {SIDE}) as int)").alias("blocks"), "n"), "large-keys")
    extra = large.agg(F.expr("sum(n * blocks)")).first()[0] or 0
    groups = 1 + (met.count() + extra) // TASK_ROWS
    own = "pmod(xxhash64(fingerprint), blocks)"
    seats = met.join(large, "key", "left").select(
        "key", "fingerprint", "node", F.expr(f"coalesce({own}, 0)").alias("own"),
        F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)")).alias("other"))
    cells = seats.select(F.expr("xxhash64(key, least(own, other), greatest(own, other))").alias("cell"), "fingerprint", "node")
    return cells.groupBy(F.expr(f"pmod(cell, {groups})").alias("group")).applyInArrow(_compare(references, distance), _LINKS)


def _distances(fingerprints: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ references[None, :]).astype(np.int8)


def _to_references(references: np.ndarray, nodes: list[int], distance: int):
    """Links of fingerprints to the references next to them."""
    def run(batches):
        for batch in batches:
            row, near = np.nonzero(_distances(batch["fingerprint"].to_numpy().view(np.uint64), references) <= distance)
            yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(row)), pa.array(np.array(nodes, np.int64)[near])],
                                             names=["src", "dst"])
    return run


def _compare(references: np.ndarray, distance: int):
    """Links that join what belongs together in each cell."""
    def run(table: pa.Table) -> pa.Table:
        cell, marks = table["cell"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        far = _distances(marks, references)
        order = np.lexsort((far[:, 0], cell))
        cell, marks, far = cell[order], marks[order], far[order]
        heads = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        run_of = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(cell))))
        classes = _Classes(run_of, far, distance)
        left, right, step = [], [], 0
        at = np.arange(len(cell))
        while True:
            step += 1
            at = at[at + step < len(cell)]
            # Rows of a cell lie in order of their first distance: once too far apart, always so.
            at = at[(run_of[at] == run_of[at + step]) & (far[at + step, 0] - far[at, 0] <= distance)]
            at = at[~classes.settled(heads)[run_of[at]]]
            if len(at) == 0:
                break
            pairs = at[classes.root[at] != classes.root[at + step]]
            for some in (slice(1, 8), slice(8, None)):
                apart = np.abs(far[pairs, some] - far[pairs + step, some])
                pairs = pairs[apart.max(axis=1, initial=0) <= distance]
            pairs = pairs[np.bitwise_count(marks[pairs] ^ marks[pairs + step]) <= distance]
            joined = classes.join(pairs, pairs + step)
            left.append(joined)
            right.append(joined + step)
        nodes = table["node"].to_numpy()[order]
        ends = [pa.array(nodes[np.concatenate([np.zeros(0, np.int64), *side])]) for side in (left, right)]
        return pa.table(ends, names=["src", "dst"])
    return run


class _Classes:
    """What is known to belong together among the rows of a task."""

    def __init__(self, run_of: np.ndarray, far: np.ndarray, distance: int):
        near = far <= distance
        reference = np.where(near.any(axis=1), near.argmax(axis=1), -1)
        self.root = np.arange(len(run_of))
        # Rows next to one reference are linked through it already.
        linked = np.flatnonzero(reference >= 0)
        if len(linked):
            both = run_of[linked] * far.shape[1] + reference[linked]
            _, first, group = np.unique(both, return_index=True, return_inverse=True)
            self.root[linked] = linked[first][group]
        self.done = None

    def settled(self, heads: np.ndarray) -> np.ndarray:
        """Whether all rows of a cell are one class."""
        if self.done is None:
            self.done = np.minimum.reduceat(self.root, heads) == np.maximum.reduceat(self.root, heads)
        return self.done

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Join the pairs; returns the left rows of those that were still apart."""
        root, kept = self.root, []
        for a, b in zip(left.tolist(), right.tolist()):
            x, y = a, b
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                kept.append(a)
        if kept:
            self.done = None
            while not np.array_equal(root, root[root]):
                root = root[root]
            self.root = root
        return np.array(kept, np.int64)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and class of near copies for every document."""
    return group_by_fingerprint(spark.read.parquet(f"{source_dir}/documents.parquet"))
