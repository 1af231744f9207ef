import random
import re

from terrace.llm import ngram_join
from terrace.llm.ngram_join import _open_classes, _rooms, group_near_duplicates


def brute_force(rows, size=5, percent=80):
    sets = {}
    for doc, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc] = grams
    label = {doc: doc for doc in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def made_up_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgÉé", k=rng.randint(1, 4)))
    common = [word() for _ in range(30)]
    rows, doc = [], 7
    for _ in range(12):
        base = [word() for _ in range(rng.randint(3, 90))] + (common if rng.random() < 0.5 else [])
        for _ in range(rng.choice([1, 2, 3, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            text = " ".join(copy)
            rows.append((doc, text.upper() if rng.random() < 0.2 and text.isascii() else text))
            doc += rng.randint(1, 9)
    rows += [(90001, None), (90002, ""), (90003, " \t"), (90004, "one two"), (90005, "ONE  two"), (90006, "one")]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(documents):
    for seed in (1, 2, 3):
        rows = made_up_texts(seed)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(documents(rows)).collect()}
        assert got == brute_force(rows)


def test_empty_table_and_missing_ids(documents):
    assert group_near_duplicates(documents([])).count() == 0
    rows = group_near_duplicates(documents([(None, "a b"), (4, "a b"), (2, "a b"), (2, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(2, 2), (2, 2), (4, 2)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


def test_groups_stay_small_when_two_large_classes_meet(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "ROOM_ROWS", 10)
    guests, hosts = (spark.range(first, first + 200).selectExpr("7L as room", "id as doc_id", f"{first}L as class") for first in (0, 1000))
    seats = ngram_join._seats(guests, hosts).toPandas()
    met = seats[~seats.host].merge(seats[seats.host], on=["group", "block"])
    assert len(met[["doc_id_x", "doc_id_y"]].drop_duplicates()) == 200 * 200
    assert seats.groupby("group").size().max() < 150  # a block has about 20


def test_variants_of_one_template_meet_in_one_room(spark, documents):
    """Many texts that all resemble each other, some enough to link: no row per pair, no link lost."""
    rng = random.Random(21)
    base = [f"t{i}" for i in range(60)]
    rows = []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(60), rng.choice([1, 2, 3])):
            words[at] = f"v{i}_{at}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(56)} for i, t in rows}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    meetings = spark.createDataFrame([(token, i, 56) for i in sets for token in range(8)], "token long, doc_id long, size int")
    members = spark.createDataFrame([(i, i) for i in sets], "doc_id long, component long")
    pairs, crowds = _open_classes(meetings, members, 80, 1)
    assert pairs.count() == 0
    guests, hosts = _rooms(pairs, crowds, members)
    assert guests.count() == hosts.count() == len(sets)
    found = {r.doc_id: r.component_id for r in group_near_duplicates(documents(rows)).collect()}
    assert found == least and 1 < len(set(least.values())) < len(sets)
