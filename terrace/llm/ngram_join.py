"""Link documents with nearly the same word n-grams and group them into classes.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Sort every set by one global order of all shingles: two sets that similar must share a token
among the first few of each, the prefix. Prefixes here are a little longer, so that such sets
share at least four tokens in them. That holds under every order, so a pair must meet in the
prefixes of several orders, and only what passes all of them is compared.

1. Shingle frequencies are counted over the whole corpus in a table of fixed size. All
   orders start with rare shingles and differ in how they break ties, so passages that many
   documents share stay out of the prefixes.
2. Prefix tokens go to buckets as packed arrays. A bucket keeps the documents that share a
   token with another one of fitting size.
3. First each document is compared with one pivot, the one it shares most tokens with. That
   joins large groups of copies with one comparison per member instead of one per pair.
4. Documents already joined need no further comparison with each other. The class pairs that
   still meet in the prefixes of every order are then compared in full, so no link between
   different classes is lost.

Comparisons take place in rooms, where every guest meets every host. Large rooms are cut into
blocks of bounded size, so no task ever holds a whole group of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.arrays import ROW_BITS, bucket_of, from_planes, mix, shingle_sets, text_slices, to_planes, with_row
from terrace.operators.graph import connected_components
from terrace.session import new_workspace, ship_package

CELL_BITS = 20
BLOCK = 1 << 14
BUCKET_SHINGLES = 1 << 22
ROOM_ROWS = 1000
BUSY = 16  # classes that hold a token, from which on they may form a crowd
CROWDED = 16  # a crowd's pairs of classes share at least one busy token in 16 cases, on average
SHARED = 4
LEVEL_BITS = 6

_COUNTS = "doc_id long, n_shingles long, block int, counts binary"
_PREFIXES = "bucket int, tokens binary, docs binary, sizes binary"
_MEETINGS = "token long, doc_id long, size int, pivot long, pivot_size int"

_RANK = f"shiftrightunsigned(token, {64 - ROW_BITS - LEVEL_BITS})"  # a token's order


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, orders: int = 2) -> DataFrame:
    """Class of each document under links of at least ``percent`` per cent Jaccard similarity.

    ``docs`` needs ``doc_id`` (whole number) and ``text``. A document's set holds its distinct
    runs of ``shingle`` lower-cased words (A-Z only; words are runs of characters other than
    ASCII white space); a shorter text is one shingle as a whole.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that
    links lead to, one row per input row. Null, empty and blank texts have no shingles and
    link with nothing. Rows without a ``doc_id`` get a null class and link with nothing. Rows
    that share a ``doc_id`` share its class.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    counts = _stored(docs.mapInArrow(_count_rows(shingle), _COUNTS), "shingle-counts")
    levels = spark.sparkContext.broadcast(_levels(counts))
    # A bucket is held in memory as a whole, so their number follows the size of the corpus.
    shingles = counts.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingles // BUCKET_SHINGLES)
    meetings = _stored(
        known.mapInArrow(_prefix_rows(shingle, percent, orders, levels, buckets), _PREFIXES)
        .groupBy("bucket").applyInArrow(_meet(percent, buckets), _MEETINGS), "prefix-meetings")
    candidates = (meetings.groupBy("doc_id", F.expr(_RANK).alias("rank")).agg(F.count(F.lit(1)).alias("shared"), F.min("size").alias("size"))
                  .where(f"shared >= {_needed('size', percent)}")
                  .groupBy("doc_id").agg(F.count(F.lit(1)).alias("ranks")).where(F.col("ranks") == orders))
    texts = _stored(known.join(candidates.select("doc_id").hint("merge"), "doc_id"), "candidate-texts")

    # Any choice of pivots is right; pairs that share a fourth of both prefixes are worth a try.
    pivots = (meetings.where(f"doc_id <> pivot and {_sizes_fit('size', 'pivot_size', percent)}")
              .groupBy("doc_id", "pivot").agg(F.count(F.lit(1)).alias("shared"), F.max("size").alias("size"))
              .where(f"shared * 400 >= size * {orders * (100 - percent)}")
              .groupBy("doc_id").agg(F.max_by("pivot", F.struct("shared", -F.col("pivot"))).alias("room")))
    pivots = _stored(pivots, "pivots")
    classes = connected_components(_compare(
        pivots.select("room", F.col("room").alias("doc_id"), F.col("room").alias("class")).distinct(),
        pivots.select("room", "doc_id", F.col("doc_id").alias("class")), texts, shingle, percent)).checkpoint()

    members = texts.select("doc_id").distinct().join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"))
    late = _compare(*_rooms(*_open_classes(meetings, members, percent, orders), members), texts, shingle, percent)
    edges = _stored(classes.select(F.col("node").alias("src"), F.col("component").alias("dst")).union(
        late.select("src", "dst")), "links")
    final = connected_components(edges)
    return (counts.where("block is null").select("doc_id", "n_shingles")
            .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _stored(frame: DataFrame, label: str) -> DataFrame:
    place = new_workspace(frame.sparkSession, label)
    frame.write.parquet(place)
    return frame.sparkSession.read.schema(frame.schema).parquet(place)


def _sizes_fit(a: str, b: str, percent: int) -> str:
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _needed(size: str, percent: int) -> str:
    """How many prefix tokens a set shares at least with any set it links to."""
    return f"least({SHARED}, ({percent} * {size} + 99) div 100)"


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _count_rows(shingle: int):
    """Set size of each document and, per task, how often each frequency cell occurs."""
    def run(batches):
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, hashes = shingle_sets(part["text"], shingle)
                cells += np.bincount(_cells(hashes), minlength=len(cells)).astype(np.uint32)
                sizes = np.bincount(rows, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.nulls(len(sizes), pa.int32()),
                     pa.nulls(len(sizes), pa.binary())], names=["doc_id", "n_shingles", "block", "counts"])
        if cells.any():
            blocks = cells.reshape(-1, BLOCK)
            none = pa.nulls(len(blocks), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, pa.array(np.arange(len(blocks), dtype=np.int32)),
                 pa.array([to_planes(b) for b in blocks], pa.binary())],
                names=["doc_id", "n_shingles", "block", "counts"])
    return run


def _levels(counts: DataFrame) -> np.ndarray:
    """Corpus frequency of every cell in steps of half a power of two: one byte per cell."""
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.float64)
        for part in table["counts"]:
            total += from_planes(part.as_py(), np.uint32)
        return pa.table({"block": table["block"][:1], "levels": pa.array(
            [np.minimum(2 * np.log2(total + 1), 63).astype(np.uint8).tobytes()], pa.binary())})

    out = np.zeros(1 << CELL_BITS, np.uint8)
    summed = counts.where("block is not null").select("block", "counts").groupBy("block").applyInArrow(
        add, "block int, levels binary")
    for row in summed.collect():
        out[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.levels, np.uint8)
    return out


def _prefix_rows(shingle: int, percent: int, orders: int, levels, buckets: int):
    """Each document's prefix under every order, packed by order and token bucket."""
    def run(batches):
        level = levels.value.astype(np.uint64) << np.uint64(64 - LEVEL_BITS)
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows, hashes = shingle_sets(part["text"], shingle)
                if len(rows) == 0:
                    continue
                sizes = np.bincount(rows, minlength=part.num_rows)
                length = np.minimum(sizes - (percent * sizes + 99) // 100 + SHARED, sizes)
                first = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < length[rows]
                owner, frequency = rows[first], level[_cells(hashes)]
                for rank in range(orders):
                    token = mix(hashes ^ np.uint64(rank * 0x9E3779B97F4A7C15 % (1 << 64)))
                    # Rarity before token, so the first of each row are its prefix.
                    token = np.sort(with_row(rows, frequency | token >> np.uint64(LEVEL_BITS)))[first]
                    token <<= np.uint64(ROW_BITS + LEVEL_BITS)
                    at = np.argsort(token)
                    yield _packed(token[at], part["doc_id"].to_numpy()[owner[at]], sizes[owner[at]], rank, buckets)
    return run


def _packed(token: np.ndarray, ids: np.ndarray, sizes: np.ndarray, rank: int, buckets: int) -> pa.RecordBatch:
    edges = np.searchsorted(bucket_of(token, buckets), np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(edges))
    columns = [pa.array([to_planes(values[edges[b]:edges[b + 1]]) for b in full], pa.binary())
               for values in (token >> np.uint64(ROW_BITS + LEVEL_BITS), ids, sizes.astype(np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array((full + rank * buckets).astype(np.int32)), *columns],
                                      names=["bucket", "tokens", "docs", "sizes"])


def _meet(percent: int, buckets: int):
    """Documents of one bucket that share a token with another document of fitting size."""
    def run(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.concatenate([from_planes(x.as_py(), kind) for x in table[name]])
        token, ids, sizes = join("tokens", np.uint64), join("docs", np.int64), join("sizes", np.uint32).astype(np.int64)
        order = np.lexsort((sizes, token))
        token, ids, sizes = token[order], ids[order], sizes[order]
        near = (token[1:] == token[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
        keep = np.r_[False, near] | np.r_[near, False]
        token, ids, sizes = token[keep], ids[keep], sizes[keep]
        by_id = np.lexsort((ids, token))
        heads = np.flatnonzero(np.r_[True, token[1:] != token[:-1]][:len(token)])
        pivot = np.repeat(by_id[heads], np.diff(np.append(heads, len(token))))
        # Tokens have 48 bits; the order they belong to goes above them.
        token |= np.uint64(table["bucket"][0].as_py() // buckets) << np.uint64(64 - ROW_BITS - LEVEL_BITS)
        return pa.table({"token": pa.array(token.view(np.int64)), "doc_id": pa.array(ids),
                         "size": pa.array(sizes.astype(np.int32)), "pivot": pa.array(ids[pivot]),
                         "pivot_size": pa.array(sizes[pivot].astype(np.int32))})
    return run


def _open_classes(meetings: DataFrame, members: DataFrame, percent: int, orders: int) -> tuple[DataFrame, DataFrame]:
    """Classes that may still link: pairs (low, high), and crowds (class, group) in which all may.

    A token that many classes hold, as variants of one template do, would pair each with every
    other. Such classes are gathered by token, before any pairs are made, with a row per class.
    Two classes that share a token of a crowd are both in it. All others share only tokens that
    are left, so they meet in the prefixes of every order.
    """
    held = _stored(meetings.select("token", "doc_id", "size").join(members.hint("merge"), "doc_id")
                   .groupBy("token", F.col("component").alias("class"))
                   .agg(F.min("size").alias("small"), F.max("size").alias("large")), "class-tokens")
    crowds, taken = _crowds(held)
    held = held.join(taken, "token", "left_anti")
    fits = f"100 * a.large >= {percent} * b.small and 100 * b.large >= {percent} * a.small"
    same = "a.token = b.token and a.class < b.class"
    return (held.alias("a").join(held.alias("b"), F.expr(f"{same} and {fits}"))
            .select("a.*", F.col("a.class").alias("low"), F.col("b.class").alias("high"),
                    F.least("a.small", "b.small").alias("least"))
            .groupBy(F.expr(_RANK).alias("rank"), "low", "high").agg(F.count(F.lit(1)).alias("shared"), F.min("least").alias("size"))
            .where(f"shared >= {_needed('size', percent)}")
            .groupBy("low", "high").agg(F.count(F.lit(1)).alias("met")).where(F.col("met") == orders)
            .select("low", "high")), crowds


def _crowds(held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Crowds (class, group) of classes that share busy tokens, and the tokens (token) they share.

    Only tokens about equally busy connect classes, so a few classes in two templates don't hide
    a crowd in a long chain. A chain with few meetings for its length is no crowd.
    """
    busy = (held.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("first"))
            .where(F.col("n") >= BUSY).withColumn("level", F.expr("cast(log(8, n) as int)")))
    seats = _stored(held.select("token", "class").join(busy.hint("rebalance"), "token").select(
        "token", "class", "n", F.xxhash64("level", "class").alias("node"), F.xxhash64("level", "first").alias("hub")), "busy-tokens")
    groups = connected_components(seats.select(F.col("node").alias("src"), F.col("hub").alias("dst"))).select(
        "node", F.col("component").alias("group")).checkpoint()
    placed = seats.join(groups, "node")
    dense = (placed.groupBy("group").agg(F.sum("n").alias("meetings"))
             .join(groups.groupBy("group").agg(F.count(F.lit(1)).alias("classes")), "group")
             .where(f"meetings * {CROWDED} >= classes * classes").select("group").hint("rebalance"))
    placed = _stored(placed.join(dense, "group").select("token", "class", "group"), "crowds")
    return placed.select("class", "group").distinct(), placed.select("token").distinct()


def _rooms(class_pairs: DataFrame, crowds: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Guests and hosts: the larger class of a pair is host to the documents of the smaller.

    A crowd is one room in which all are guests and hosts.
    """
    crowd = crowds.join(members, F.col("class") == F.col("component")).select(
        F.xxhash64(F.lit("crowd"), "group").alias("room"), "doc_id", "class")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    low, high = (sizes.select(F.col("component").alias(side), F.col("n").alias(f"n_{side}")) for side in ("low", "high"))
    visits = _stored(class_pairs.join(low, "low").join(high, "high").select(
        F.expr("if(n_low > n_high, low, high)").alias("room"),
        F.expr("if(n_low > n_high, high, low)").alias("component")), "visits")
    guests = visits.join(members, "component").select("room", "doc_id", F.col("component").alias("class"))
    hosts = visits.select("room").distinct().join(members, F.col("room") == F.col("component")).select(
        "room", "doc_id", F.col("component").alias("class"))
    return guests.union(crowd), hosts.union(crowd)


def _compare(guests: DataFrame, hosts: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (src, dst) between guests and hosts (room, doc_id, class) of different classes in every room."""
    return (_seats(guests, hosts).hint("merge").join(texts, "doc_id")
            .groupBy("group").applyInArrow(_similar(shingle, percent), "src long, dst long"))


def _seats(guests: DataFrame, hosts: DataFrame) -> DataFrame:
    """Who meets whom: rows with the same ``block``, in a ``group`` of a few blocks.

    Rooms are cut into blocks of guests and blocks of hosts that all meet. Everyone takes a
    seat in each opposing block, and the number of groups follows the seats, so that a task
    holds a bounded number of texts whatever the size of a group of copies.
    """
    people = _stored(guests.withColumn("host", F.lit(False)).union(hosts.withColumn("host", F.lit(True))), "rooms")
    blocks = people.groupBy("room").agg(F.count_if(~F.col("host")).alias("guests"), F.count_if("host").alias("hosts")).select(
        "*", *[F.expr(f"cast(ceil({who} / {ROOM_ROWS}) as int)").alias(name)
               for who, name in (("guests", "guest_blocks"), ("hosts", "host_blocks"))])
    taken = blocks.agg(F.expr("sum(guests * host_blocks + hosts * guest_blocks)")).first()[0] or 0
    groups = max(1, taken // ROOM_ROWS)
    own = "cast(pmod(xxhash64(doc_id), if(host, host_blocks, guest_blocks)) as int)"
    return people.join(blocks.hint("rebalance"), "room").select(
        "room", "host", "doc_id", "class", F.expr(own).alias("own"),
        F.explode(F.expr("sequence(0, if(host, guest_blocks, host_blocks) - 1)")).alias("other")).selectExpr(
        "xxhash64(room, if(host, own, other), if(host, other, own)) as block", "host", "doc_id", "class").withColumn(
        "group", F.pmod("block", F.lit(groups)))


def _similar(shingle: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        rows, hashes, before = [], [], 0
        for batch in table.to_batches():
            for part in text_slices(batch, "text"):
                own, found = shingle_sets(part["text"], shingle)
                rows.append(own + before)
                hashes.append(found)
                before += part.num_rows
        hashes = np.concatenate(hashes)
        edges = np.searchsorted(np.concatenate(rows), np.arange(before + 1))
        sizes, ids, classes = np.diff(edges), table["doc_id"].to_numpy(), table["class"].to_numpy()
        host, block = table["host"].to_numpy(), table["block"].to_numpy()
        order = np.argsort(block, kind="stable")
        block = block[order]
        src, dst = [], []
        for at in np.split(order, np.flatnonzero(block[1:] != block[:-1]) + 1):
            hosts = at[host[at] & (sizes[at] > 0)]
            if len(hosts) == 0:
                continue
            pool = np.concatenate([hashes[edges[h]:edges[h + 1]] for h in hosts])
            heads = np.cumsum(sizes[hosts]) - sizes[hosts]
            for guest in at[~host[at] & (sizes[at] > 0)]:
                own = hashes[edges[guest]:edges[guest + 1]]
                spot = np.minimum(np.searchsorted(own, pool), len(own) - 1)
                common = np.add.reduceat((own[spot] == pool).astype(np.int64), heads)
                close = hosts[100 * common >= percent * (sizes[hosts] + len(own) - common)]
                close = close[classes[close] != classes[guest]]
                src.append(np.full(len(close), ids[guest]))
                dst.append(ids[close])
        join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
        return pa.table({"src": join(src), "dst": join(dst)})
    return run


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have the smallest ``doc_id`` of their class.

    Rows without a ``doc_id`` link with nothing and stay.
    """
    copies = group_near_duplicates(docs).where("doc_id <> component_id").select(
        F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, F.col("doc_id").cast("long") == F.col("copy_id"), "left_anti")


def near_duplicate_classes(spark, source_dir: str) -> DataFrame:
    """Class of near copies for every document, from 5-word shingles at 80 % similarity."""
    return group_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
