"""Merge conversations that begin alike into a tree of shared turns.

Every conversation is rebuilt from the first turns of a base conversation and the rest of its
own. Rebuilt texts are never formed. A run of turns has a fingerprint, and fingerprints of
neighbouring runs combine into that of both (they form a monoid), so the fingerprint of every
beginning of a rebuilt conversation follows from those of the base's head and of its own turns:

    F(t1 .. tn) = sum of ti * B^i  (mod P),  F(head, rest) = F(head) + B^shift * F(rest)

Turns enter the sum by number. That each number stands for one role and text is verified on the
stored turns, and that a group of equal fingerprints has one last turn and one parent is
verified for every group; by induction its members then begin with the same turns. A collision
is thus found, and the numbers are drawn anew.

Conversations may have any number of turns: they are numbered by a scan over sorted ranges whose
results are combined, so even one that holds most of the table is spread over tasks. Sums over
subtrees need no walk through the tree. Each node belongs to its smallest member, who owns it and
all below it on its path; what a subtree holds is then a sum over its members.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.session import ship_package
from terrace.sinks.writers import stored

P = (1 << 31) - 1
BASES = (1_220_703_125, 48_271, 69_621)
LANES = range(len(BASES))
GROUP = 20
HEADS = 4

_SCANNED = "conv_id long, part int, place long, words long, total long, " + ", ".join(
    f"turn{i} long, sum{i} long, power{i} long" for i in LANES)


def build_trie(conversations: DataFrame) -> DataFrame:
    """The tree of rebuilt conversations, one row per node.

    ``conversations`` needs ``conv_id`` (whole number), ``turn``, ``role`` and ``text``.
    Conversation c is rebuilt as the first h turns of conversation c - c % 20, all if it has
    fewer and none if it is absent, and then c's own turns after its first h, where h is the
    CRC-32 of c in decimal, modulo 4. Turns are ordered by ``turn``, null first, equal ones by
    role and text; repeated rows are turns of their own. A null role or text is an empty one.
    Rows without a ``conv_id`` are left out.

    A node is a distinct beginning of rebuilt conversations; ``depth`` is its number of turns, 0
    for the root. ``conv_id`` is its smallest member, ``parent_conv_id`` that of its parent,
    ``n_convs`` counts members, ``n_children`` child nodes, ``n_leaves`` childless nodes in its
    subtree. ``saved_tokens`` sums, over its subtree, the words of each node's last turn times
    the members beyond the first. ``ends_sha256`` is the SHA-256 of the ids of the members that
    end there, ascending, joined by commas. An empty table has no nodes.
    """
    ship_package(conversations.sparkSession)
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for seed in count():
        turns = _numbered(rows, seed)
        plans = stored(_plans(turns), "conversation-plans")
        members = stored(_members(turns, plans), "conversation-members")
        nodes = stored(_nodes(members), "conversation-nodes")
        if _distinct(rows, seed) and nodes.where("not one").isEmpty():
            return _described(members, nodes, plans)


def _turn_numbers(seed: int) -> list[Column]:
    """Two 64-bit numbers for a role and text."""
    return [F.xxhash64(F.lit(2 * seed + i), "role", "text").alias(f"k{i}") for i in (0, 1)]


def _distinct(rows: DataFrame, seed: int) -> bool:
    """Whether every pair of turn numbers stands for one role and text."""
    turn = F.struct("role", "text")
    return (rows.select(*_turn_numbers(seed), turn.alias("turn")).groupBy("k0", "k1")
            .agg(F.min("turn").alias("least"), F.max("turn").alias("most")).where("least <> most").isEmpty())


def _numbered(rows: DataFrame, seed: int) -> DataFrame:
    """Each turn with its place in its conversation and the fingerprint up to there."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    scanned = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .select("conv_id", F.spark_partition_id().alias("part"), words, *_turn_numbers(seed))
                     .mapInArrow(_scan, _SCANNED), "conversation-turns")
    carried = scanned.join(F.broadcast(_carried(scanned)), ["conv_id", "part"], "left")
    at = lambda name: F.coalesce(F.col(f"c_{name}"), F.lit(1 if name.startswith("power") else 0))
    lanes = [column for i in LANES for column in (
        (F.col(f"turn{i}") * at(f"power{i}") % P).alias(f"turn{i}"),
        ((F.col(f"sum{i}") * at(f"power{i}") + at(f"sum{i}")) % P).alias(f"sum{i}"))]
    return carried.select("conv_id", (F.col("place") + at("place")).alias("place"), "words",
                          (F.col("total") + at("total")).alias("total"), *lanes)


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 1 .. base ** size modulo P."""
    out = np.array([base], np.int64)
    while len(out) < size:
        out = np.concatenate([out, out * out[-1] % P])
    return out[:size]


def _scan(batches):
    """Number the turns of a sorted range and sum them up, each conversation from its first row here."""
    last, place, total, sums, powers = None, 0, 0, [0] * len(BASES), [1] * len(BASES)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        conv, words = batch["conv_id"].to_numpy(), batch["words"].to_numpy()
        heads = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
        sizes = np.diff(np.append(heads, len(conv)))
        goes_on = conv[0] == last
        local = np.arange(len(conv)) - np.repeat(heads, sizes)
        first = slice(0, sizes[0])

        def running(values: np.ndarray) -> np.ndarray:
            before = np.concatenate([[0], np.cumsum(values)])
            return before[1:] - np.repeat(before[heads], sizes)

        places, totals, columns = local + 1, running(words), []
        if goes_on:
            places[first] += place
            totals[first] += total
        keys = [batch[f"k{i}"].to_numpy().view(np.uint64) for i in (0, 1)]
        numbers = [(keys[0] >> np.uint64(33)), (keys[1] >> np.uint64(33)), (keys[0] ^ (keys[1] << np.uint64(7))) & np.uint64(P)]
        for i, base in enumerate(BASES):
            power = _powers(base, int(sizes.max()))[local]
            if goes_on:
                power[first] = power[first] * powers[i] % P
            turn = (numbers[i].astype(np.int64) % P) * power % P
            summed = running(turn)
            if goes_on:
                summed[first] += sums[i]
            summed %= P
            sums[i], powers[i] = int(summed[-1]), int(power[-1])
            columns += [turn, summed, power]
        last, place, total = conv[-1], int(places[-1]), int(totals[-1])
        names = [f"{name}{i}" for i in LANES for name in ("turn", "sum", "power")]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["part"], *map(pa.array, (places, words, totals, *columns))],
            names=["conv_id", "part", "place", "words", "total", *names])


def _carried(scanned: DataFrame) -> DataFrame:
    """What earlier ranges hold of a conversation that goes on in later ones.

    Only conversations at the border of two ranges have such rows, so there are fewer than
    twice as many as ranges.
    """
    names = ["place", "total", *(f"{name}{i}" for i in LANES for name in ("sum", "power"))]
    pieces = scanned.groupBy("conv_id", "part").agg(F.max_by(F.struct(*names), "place").alias("piece"))
    split = (pieces.groupBy("conv_id").agg(F.collect_list(F.struct("part", "piece")).alias("pieces"))
             .where("size(pieces) > 1").toLocalIterator())
    rows = []
    for conversation in split:
        state = {name: 1 if name.startswith("power") else 0 for name in names}
        for part, piece in sorted(conversation.pieces):
            rows.append((conversation.conv_id, part, *state.values()))
            for i in LANES:
                state[f"sum{i}"] = (state[f"sum{i}"] + state[f"power{i}"] * piece[f"sum{i}"]) % P
                state[f"power{i}"] = state[f"power{i}"] * piece[f"power{i}"] % P
            state["place"] += piece["place"]
            state["total"] += piece["total"]
    return scanned.sparkSession.createDataFrame(rows, "conv_id long, part int, " + ", ".join(f"c_{n} long" for n in names))


def _plans(turns: DataFrame) -> DataFrame:
    """How each conversation is rebuilt: its head as nodes, and what its own turns' sums need."""
    columns = ["words", "total", *(f"{name}{i}" for i in LANES for name in ("turn", "sum"))]
    none = F.struct(*[F.lit(0).cast("long").alias(c) for c in columns])
    starts = turns.groupBy("conv_id").agg(
        F.max("place").alias("n"), F.max("total").alias("all"),
        F.array(none, *[F.max(F.when(F.col("place") == i, F.struct(*columns))) for i in range(1, HEADS)]).alias("starts"))
    starts = stored(starts, "conversation-starts")
    bases = starts.select(F.col("conv_id").alias("base"), F.col("n").alias("base_n"), F.col("starts").alias("base_starts"))
    plan = (starts.withColumn("base", F.expr(f"conv_id - conv_id % {GROUP}"))
            .withColumn("h", F.expr(f"cast(crc32(cast(cast(conv_id as string) as binary)) % {HEADS} as int)"))
            .join(bases, "base", "left")
            .withColumn("taken", F.expr("cast(least(h, coalesce(base_n, 0)) as int)"))
            .withColumn("head", F.when(F.col("taken") > 0, F.col("base_starts")[F.col("taken")]).otherwise(none))
            .withColumn("left_out", F.col("starts")[F.expr("cast(least(h, n) as int)")]))
    shifts = {i: F.array(*[F.lit(pow(BASES[i], s, P)).cast("long") for s in range(1 - HEADS, 1)])[
        F.col("taken") - F.col("h") + HEADS - 1] for i in LANES}
    return plan.select(
        "conv_id", "h", (F.col("taken") - F.col("h")).alias("shift"),
        (F.col("taken") + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("length"),
        (F.col("head.total") + F.col("all") - F.col("left_out.total")).alias("all_words"),
        (F.col("head.total") - F.col("left_out.total")).alias("more_words"),
        F.when(F.col("taken") > 0, F.slice("base_starts", 1, F.col("taken") + 1)).otherwise(F.array(none)).alias("heads"),
        *[column for i in LANES for column in (
            shifts[i].alias(f"by{i}"),
            ((F.col(f"head.sum{i}") + P * P - shifts[i] * F.col(f"left_out.sum{i}")) % P).alias(f"plus{i}"))])


def _members(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's way through the tree: one row per node that it is a member of."""
    heads = plans.select("conv_id", "length", F.posexplode("heads").alias("depth", "t")).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "length", "t.words", "t.total",
        *[F.col(f"t.{name}{i}") for i in LANES for name in ("turn", "sum")])
    own = turns.join(plans, "conv_id").where("place > h").select(
        "conv_id", (F.col("place") + F.col("shift")).alias("depth"), "length", "words",
        (F.col("total") + F.col("more_words")).alias("total"),
        *[column for i in LANES for column in (
            (F.col(f"turn{i}") * F.col(f"by{i}") % P).alias(f"turn{i}"),
            ((F.col(f"sum{i}") * F.col(f"by{i}") + F.col(f"plus{i}")) % P).alias(f"sum{i}"))])
    before = {i: f"(sum{i} + {P} - turn{i}) % {P}" for i in LANES}
    pair = lambda a, b: f"shiftleft({a}, 31) | ({b})"
    return heads.union(own).selectExpr(
        "conv_id", "depth", "length", "words", "total - words as before",
        f"struct({pair('sum0', 'sum1')} as a, sum2 as b) as node",
        f"struct({pair(before[0], before[1])} as a, {before[2]} as b) as parent",
        f"struct({pair('turn0', 'turn1')} as a, turn2 as b) as turn")


def _nodes(members: DataFrame) -> DataFrame:
    """The distinct beginnings; ``one`` tells that all members have the same last turn and parent."""
    return members.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if(F.col("depth") == F.col("length")).alias("ends"),
        F.min("before").alias("before"), F.min("parent").alias("parent"),
        ((F.min("parent") == F.max("parent")) & (F.min("turn") == F.max("turn"))).alias("one"))


def _described(members: DataFrame, nodes: DataFrame, plans: DataFrame) -> DataFrame:
    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("owns_from"), F.min_by("before", "depth").alias("shared_words"),
        F.bool_or(F.col("ends") == F.col("n_convs")).alias("leaf"))
    owners = stored(plans.select("conv_id", "all_words").join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("owns_from", F.lit((1 << 63) - 1)).alias("owns_from"),
        F.coalesce("shared_words", "all_words").alias("shared_words"), F.coalesce("leaf", F.lit(False)).alias("leaf")),
        "conversation-owners")
    below = members.join(owners, "conv_id").groupBy("depth", "node").agg(
        F.count_if((F.col("depth") < F.col("length")) & (F.col("depth") >= F.col("owns_from") - 1)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared_words") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(stored(below, "conversation-subtrees"), ["depth", "node"]).join(_ends(members), ["depth", "node"], "left")
            .join(parents, ["depth", "parent"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def _ends(members: DataFrame) -> DataFrame:
    """Hash of the ids that end at each node.

    Ids are joined in blocks of 65,536 numbers first, by many tasks; the blocks of a node then
    pass through its hash one by one.
    """
    blocks = (members.where("depth = length").groupBy("depth", "node", F.expr("floor(conv_id / 65536)").alias("block"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")))
    return (blocks.select("depth", F.col("node.a").alias("a"), F.col("node.b").alias("b"), "block", "ids")
            .repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "block")
            .mapInArrow(_hash_blocks, "depth long, a long, b long, ends_sha256 string")
            .select("depth", F.struct("a", "b").alias("node"), "ends_sha256"))


def _hash_blocks(batches):
    names = ["depth", "a", "b"]
    node, digest = None, None
    for batch in batches:
        done = []
        for *own, ids in zip(*(batch[name].to_pylist() for name in (*names, "ids"))):
            if own == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield _hashed(done)
    if node:
        yield _hashed([(*node, digest.hexdigest())])


def _hashed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"depth": pa.int64(), "a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def conversation_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prefix tree of all conversations."""
    return build_trie(spark.read.parquet(f"{source_dir}/conversations.parquet"))
