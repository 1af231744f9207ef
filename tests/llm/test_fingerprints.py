import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from terrace.llm import fingerprints
from terrace.llm.fingerprints import _links, group_by_fingerprint, text_fingerprint


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        text = text.replace(space, " ")
    words = [w for w in text.split(" ") if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(marks, distance=4):
    """Smallest id reachable, from all pairs; ``marks`` maps ids to fingerprints."""
    ids = sorted(marks)
    least = {i: i for i in ids}
    changed = True
    near = [(a, b) for a in ids for b in ids if a < b and (marks[a] ^ marks[b]).bit_count() <= distance]
    while changed:
        changed = False
        for a, b in near:
            low = min(least[a], least[b])
            if least[a] != low or least[b] != low:
                least[a] = least[b] = low
                changed = True
    return least


def test_equals_brute_force_on_copies_near_copies_and_odd_texts(spark, documents):
    rng = random.Random(3)
    words = [f"W{i}é" for i in range(300)]
    rows = []
    for base in range(25):
        text = rng.choices(words, k=300)
        for _ in range(6):
            changed = list(text)
            for _ in range(rng.choice([0, 1, 2, 9])):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            rows.append((len(rows) * 7 % 1000, rng.choice([" ", "\n", "  "]).join(changed)))
    rows += [(2000, None), (2001, ""), (2002, " \t\n"), (2003, "one"), (2004, "ONE"), (2005, "one two three")]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in group_by_fingerprint(documents(rows + [(None, "one")])).collect()}
    marks = {i: plain_fingerprint(t) for i, t in rows}
    least = components(marks)
    assert len(set(least.values())) < len(set(marks.values()))
    assert found == {None: (f"{plain_fingerprint('one'):016x}", None)} | {i: (f"{marks[i]:016x}", least[i]) for i in marks}


@pytest.mark.parametrize("side", [4096, 16])
def test_crowded_fingerprints_lose_no_link(spark, monkeypatch, side):
    """Random fingerprints in tight and loose clusters, also where keys are cut into cells."""
    monkeypatch.setattr(fingerprints, "SIDE", side)
    rng = random.Random(side)
    marks = {}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(50):
            mark = centre
            for bit in rng.sample(range(64), rng.choice([1, 3, 5, 8])):
                mark ^= 1 << bit
            marks.setdefault(len(marks), mark)
    marks = {i: m for m, i in {m: i for i, m in marks.items()}.items()}
    table = spark.createDataFrame([(int(np.array(m, np.uint64).view(np.int64)), i) for i, m in marks.items()],
                                  "fingerprint long, node long")
    links = [(r.src, r.dst) for r in _links(table, 4).collect()]
    assert all((marks[a] ^ marks[b]).bit_count() <= 4 for a, b in links)
    graph = {i: i for i in marks}

    def top(i):
        while graph[i] != i:
            i = graph[i]
        return i
    for a, b in links:
        graph[max(top(a), top(b))] = min(top(a), top(b))
    assert {i: top(i) for i in marks} == components(marks)


def test_long_texts_are_hashed_in_parts():
    text = " ".join(f"word{i % 91}" for i in range(4000)) + " " + "x" * 500 + " END"
    assert text_fingerprint(text.encode(), chunk=100) == plain_fingerprint(text)


def test_empty_table(documents):
    assert group_by_fingerprint(documents([])).collect() == []
