import random

from terrace.llm.line_dedup import remove_repeated_lines, without_repeated_lines


def brute_force(rows, run):
    first = {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        for p in range(len(lines) - run + 1):
            first.setdefault(tuple(lines[p:p + run]), (doc, p))
    out = {}
    for doc, text in rows:
        if text is None:
            out[doc] = (None, 0, 0)
            continue
        lines, gone = text.split("\n"), set()
        for p in range(len(lines) - run + 1):
            if first[tuple(lines[p:p + run])] < (doc, p):
                gone.update(range(p, p + run))
        out[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    line = lambda: " ".join(rng.choices("abcdefgh", k=rng.randint(0, 3)))
    blocks = [[line() for _ in range(rng.randint(1, 9))] for _ in range(8)]
    rows = [(i * 2, "\n".join(sum((rng.choice(blocks) for _ in range(rng.randint(1, 4))), []))) for i in range(40)]
    rows += [(900, None), (901, ""), (902, "\n\n\n\n"), (903, rows[3][1]), (904, "x")]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(documents):
    for seed, run in ((1, 1), (2, 2), (3, 4)):
        rows = made_up_texts(seed)
        got = {r.doc_id: (r.kept_text, r.n_lines, r.n_removed) for r in remove_repeated_lines(documents(rows), run).collect()}
        assert got == brute_force(rows, run)


def test_odd_rows_and_columns(documents):
    assert remove_repeated_lines(documents([])).count() == 0
    docs = documents([(None, "a\nb"), (1, "a\nb"), (2, "a\nb"), (2, "a\nb"), (3, "c\na\nb"), (4, None)])
    kept = without_repeated_lines(docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "a\nb"), (1, "a\nb"), (3, "c"), (4, "")]


def test_single_repeated_lines_go_and_blank_lines_stay(documents):
    docs = documents([(1, "one\n\nAll rights reserved\n \ntwo"), (2, "three\n\nAll rights reserved\n \nfour\n\t"),
                      (3, "All rights reserved\n\ntwo"), (4, "\n\n")])
    kept = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert kept == {1: "one\n\nAll rights reserved\n \ntwo", 2: "three\n\n \nfour\n\t", 4: "\n\n"}
