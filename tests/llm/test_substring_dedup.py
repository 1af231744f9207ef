import random
import re

from terrace.llm.substring_dedup import remove_repeated_substrings, without_repeated_substrings


def brute_force(rows, window):
    """Plain reading of the rule: every window of every text against all smaller documents."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for doc, w in words:
        for p in range(len(w) - window + 1):
            key = tuple(w[p:p + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, w in words:
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p:p + window])] < doc:
                gone.update(range(p, p + window))
        out[doc] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    return out


def made_up_texts(seed, count=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 3)))
    passages = [[word() for _ in range(rng.randint(6, 40))] for _ in range(6)]
    rows = []
    for i in range(count):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += p[a:a + rng.randint(1, 40)] if rng.random() < 0.7 else [word() for _ in range(9)]
        rows.append((i * 3, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "no break space " * 9), (1004, rows[5][1])]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(documents):
    for seed, window in ((1, 8), (2, 5), (3, 13)):
        rows = made_up_texts(seed)
        got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed)
               for r in remove_repeated_substrings(documents(rows), window).collect()}
        assert got == brute_force(rows, window)


def test_empty_table_and_missing_ids(documents):
    assert remove_repeated_substrings(documents([]), 5).count() == 0
    same = "a b c d e f g"
    rows = remove_repeated_substrings(documents([(None, same), (1, same), (2, same), (2, same)]), 5).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (2, 7), (2, 7)]


def test_kept_parts_keep_their_layout_and_emptied_documents_go(documents):
    passage = " ".join(f"w{i}" for i in range(8))
    rows = [(1, passage), (2, f"é:\n  - one\n\n{passage}\n\n\ttwo  three\n"), (3, f" {passage} "), (4, " a\n b ")]
    kept = {r.doc_id: r.text for r in without_repeated_substrings(documents(rows), 6).collect()}
    assert kept == {1: passage, 2: "é:\n  - one\n\n\n\n\ttwo  three\n", 4: " a\n b "}
