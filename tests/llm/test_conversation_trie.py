import hashlib
import random
import re
import zlib
from collections import defaultdict

from terrace.llm.conversation_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, part int"


def brute_force(rows):
    """Rebuild every conversation in full and count over the tree."""
    told = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(turns)] for c, turns in told.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv in sorted(told):
        h = zlib.crc32(str(conv).encode()) % 4
        built = told.get(conv - conv % 20, [])[:h] + told[conv][h:]
        ends[tuple(built)].append(conv)
        for depth in range(len(built) + 1):
            members[tuple(built[:depth])].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * words
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children.get(node, 0), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
                  for node, convs in members.items())


def built(spark, rows, partitions=5):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(partitions)
    return sorted(map(tuple, build_trie(table).collect()))


def test_equals_rebuilt_conversations(spark):
    """Made-up turns, with one beginning that most conversations share."""
    rng = random.Random(8)
    texts = ["hello there", "Hello there", "", None, "a b\tc", "good day to you"]
    rows = []
    for conv in rng.sample(range(200_000), 40) + list(range(60, 160)):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], "hello there" if rng.random() < 0.6 else rng.choice(texts)))
    rows += [rows[3], rows[3], (65, None, None, "first"), (66, 1, "user", "tie b"), (66, 1, "user", "tie a"), (None, 1, "user", "lost")]
    assert built(spark, rows) == brute_force(rows)


def test_one_conversation_holds_most_turns(spark):
    """It is cut into ranges, whose fingerprints and word counts are combined."""
    rows = [(7, turn, "user", f"made-up turn {turn % 5}") for turn in range(900)] + [(c, 0, "user", "hi") for c in range(30)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        found = built(spark, rows)
    finally:
        spark.conf.unset(merging)
    assert found == brute_force(rows)


def test_turnless_conversations_end_at_the_root(spark):
    absent = [c for c in range(21, 40) if zlib.crc32(str(c).encode()) % 4 == 3]
    rows = [(c, 0, "user", "only turn") for c in absent]
    assert built(spark, rows) == brute_force(rows)
    assert len(brute_force(rows)) == 1


def test_empty_table(spark):
    assert built(spark, []) == []
