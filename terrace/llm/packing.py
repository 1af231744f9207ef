"""Cut documents into token pieces and pack the pieces into few training sequences.

Packing starts from a best fit of the longest pieces first and then improves it by local search:
the emptiest sequence trades with other underfull ones, one piece for one, two for one, or moves a
piece over without return. Every trade makes the sum of squared fills larger, so the search ends, and sequences
that run empty are gone.

Pieces are packed in blocks of bounded size, so no task holds more than one block, and a
block wastes less than one sequence over what its pieces allow.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrace.llm.arrays import text_slices
from terrace.llm.byte_pairs import PATTERN
from terrace.llm.pretokens import WordCache
from terrace.session import ship_package

BLOCK_PIECES = 1 << 15


@lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> WordCache:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    coder = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return WordCache(lambda text: array("I", coder.encode_ordinary(text)).tobytes())


def token_pieces(docs: DataFrame, rank_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokens of each document, closed by ``end_id`` and cut into pieces that fit a sequence.

    ``docs`` needs ``doc_id`` and ``text``; ``rank_path`` names a file with one base64 token
    and its rank per line. Special tokens are ordinary text. All pieces of a document hold ``capacity`` tokens
    except the first, which takes the remainder. Null and empty texts are one piece of one
    token. Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """
    ship_package(docs.sparkSession)
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches):
        encode = _coder(ranks.value).encode
        for batch in batches:
            for part in text_slices(batch, "text"):
                owners, numbers, starts, pieces = [], [], [], []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = (encode(text) if text else b"") + end
                    total = len(ids) // 4
                    edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    owners += [row] * (len(edges) - 1)
                    numbers += range(len(edges) - 1)
                    starts += edges[:-1]
                    pieces += [ids[4 * a:4 * b] for a, b in zip(edges, edges[1:])]
                lengths = [len(ids) // 4 for ids in pieces]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(owners)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` a place: ``sequence_id`` and ``offset``.

    ``pieces`` needs ``length`` (1 to ``capacity``) and ``doc_id``, by which rows are dealt to
    tasks. The pieces of a sequence lie without gaps from offset 0. Other columns stay, but for
    earlier ones named ``sequence_id`` or ``offset``. Rows that share a ``doc_id``, or have none,
    are packed like any other.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def run(batches):
        from pyspark import TaskContext

        following = TaskContext.get().partitionId() << 33
        held, rows = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_PIECES):
                held.append(batch.slice(first, BLOCK_PIECES))
                rows += held[-1].num_rows
                if rows >= BLOCK_PIECES:
                    placed, following = _place(pa.Table.from_batches(held), capacity, following)
                    yield from placed
                    held, rows = [], 0
        if rows:
            yield from _place(pa.Table.from_batches(held), capacity, following)[0]

    return pieces.repartition("doc_id").mapInArrow(run, schema)


def _place(block: pa.Table, capacity: int, first_id: int) -> tuple[list[pa.RecordBatch], int]:
    lengths = block["length"].to_numpy()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins = fill_bins(lengths.tolist(), capacity)
    for number, members in enumerate(bins):
        at = 0
        for item in members:
            sequence[item], offset[item] = first_id + number, at
            at += int(lengths[item])
    block = block.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
    return block.to_batches(), first_id + len(bins)


def fill_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per bin, for as few bins as the search finds.

    Items first go, longest first, into the bin with the least room that suffices. What that
    leaves to gain is left to trades between the bins.
    """
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return _Trades(bins, lengths, capacity).run()


class _Trades:
    """Bins that give their items to each other until the fewest possible are left.

    The emptiest bin is the giver. It hands one or two items to another bin, for a shorter one or
    for nothing, which makes the sum of squared fills larger. A trade that fills the other bin to
    the brim comes first. Such trades are found by length: ``offers[room][length]`` holds the bins
    with so much room that have an item of that length (0 for none). Entries of bins that have
    changed since are skipped when they turn up.
    """

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.capacity, self.least = capacity, -(-sum(lengths) // capacity)
        self.held = []  # for every bin, its items by length
        for members in bins:
            by_length: dict[int, list[int]] = {}
            for item in members:
                by_length.setdefault(lengths[item], []).append(item)
            self.held.append(by_length)
        self.rooms = [capacity - sum(lengths[i] for i in members) for members in bins]
        self.version = [0] * len(bins)
        self.offers: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(capacity + 1)]
        for at in range(len(bins)):
            self._offer(at)

    def run(self) -> list[list[int]]:
        left = len(self.held)
        # The emptiest bin gives next; one that finds no trade is tried again once it has changed.
        self.queue = [(-room, at, 0) for at, room in enumerate(self.rooms) if room]
        heapify(self.queue)
        while self.queue and left > self.least:
            _, giver, version = heappop(self.queue)
            if version != self.version[giver] or not self.held[giver]:
                continue
            self.version[giver] += 1  # it takes no part as a receiver
            while self.held[giver] and (self._fill(giver) or self._improve(giver)):
                pass
            left -= not self.held[giver]
            if self.held[giver]:
                self._offer(giver)
        return [[item for items in held.values() for item in items] for held in self.held if held]

    def _offer(self, at: int) -> None:
        room = self.rooms[at]
        if room:
            entry, offers = (at, self.version[at]), self.offers[room]
            for length in (0, *self.held[at]):
                offers.setdefault(length, []).append(entry)

    def _receiver(self, room: int, length: int) -> int | None:
        """A bin with exactly this room and an item of this length."""
        entries = self.offers[room].get(length)
        while entries:
            at, version = entries[-1]
            if self.version[at] == version:
                return at
            entries.pop()
        if entries is not None:
            del self.offers[room][length]
        return None

    def _hands(self, giver: int) -> list[tuple[int, ...]]:
        """Lengths that the giver can hand over at once: one item, or two."""
        held = sorted(self.held[giver], reverse=True)
        pairs = [(a, b) for i, a in enumerate(held) for b in held[i:] if a != b or len(self.held[giver][a]) > 1]
        return [(a,) for a in held] + pairs

    def _fill(self, giver: int) -> bool:
        """Fill another bin to the brim, with as much as possible."""
        offers = self.offers
        for hand in self._hands(giver):
            given = sum(hand)
            for room in range(min(given, self.capacity), 0, -1):
                if given - room in offers[room]:
                    other = self._receiver(room, given - room)
                    if other is not None:
                        self._trade(giver, hand, other, given - room)
                        return True
        return False

    def _improve(self, giver: int) -> bool:
        """Let another bin, fuller than the giver, gain as much as possible without becoming full."""
        best, fill = None, self.capacity - self.rooms[giver]
        for hand in self._hands(giver):
            given = sum(hand)
            for room in range(self.capacity, 0, -1):
                for length in list(self.offers[room]):
                    gain = given - length
                    if (best is None or gain > best[0]) and 0 < gain < room and self.capacity - room + gain > fill:
                        other = self._receiver(room, length)
                        if other is not None:
                            best = (gain, hand, other, length)
        if best:
            self._trade(giver, *best[1:])
        return best is not None

    def _trade(self, giver: int, hand: tuple[int, ...], other: int, length: int) -> None:
        back = self._take(other, length) if length else None
        for given in hand:
            self.held[other].setdefault(given, []).append(self._take(giver, given))
        if length:
            self.held[giver].setdefault(length, []).append(back)
        gain = sum(hand) - length
        self.rooms[giver] += gain
        self.rooms[other] -= gain
        self.version[other] += 1
        if self.rooms[other]:
            self._offer(other)
            heappush(self.queue, (-self.rooms[other], other, self.version[other]))

    def _take(self, at: int, length: int) -> int:
        items = self.held[at][length]
        item = items.pop()
        if not items:
            del self.held[at][length]
        return item


def _default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The token ids of every piece of every document, and where they lie in sequences of 1024.

    ``rank_path`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR names.
    """
    return pack_pieces(token_pieces(docs, rank_path or _default_ranks()))


def packed_sequences(spark, source_dir: str) -> DataFrame:
    """The documents table packed into training sequences, with a checksum of each piece's ids."""
    pieces = token_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), _default_ranks())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
