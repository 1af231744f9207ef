import math
import random
import re

from terrace.llm.lexical_search import rank_documents, split_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, top):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, length = sum(1 for _, t in held if t), sum(len(t) for _, t in held)
    out = []
    for item, text in items:
        scores = []
        for doc, words in held:
            m, score = 50 + (50 * len(words) * n_docs) // max(length, 1), 0
            for term in set(terms(text)):
                tf = words.count(term)
                df = sum(term in t for _, t in held)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def ranked(spark, documents, docs, items, top):
    asked = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, rank_documents(documents(docs), asked, top).collect()))


def test_equals_brute_force_with_ties_odd_texts_and_a_hot_word(spark, documents):
    rng = random.Random(5)
    words = ["the"] * 30 + [f"w{i}" for i in range(60)] + ["Straße", "été", "x_y", "3,5", "É", "KK"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(400)]
    docs += [(1000 + i, docs[i][1]) for i in range(40)]  # exact copies: equal scores
    docs += [(2000, None), (2001, ""), (2002, " .,!\n"), (None, "w1 w2 w3")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)] + [(90, ""), (91, None), (92, "unseen")]
    assert ranked(spark, documents, docs, items, 7) == brute_force(docs, items, 7)


def test_items_that_share_an_id_are_one(spark, documents):
    docs = [(1, "red fish"), (2, "blue bird"), (3, "grey stone"), (4, "grey sky")]
    assert ranked(spark, documents, docs, [(5, "red"), (5, "blue"), (None, "grey")], 9) == brute_force(docs, [(5, "red blue")], 9)


def test_empty_tables(spark, documents):
    assert ranked(spark, documents, [], [(1, "a")], 5) == []
    assert ranked(spark, documents, [(1, "a")], [], 5) == []


def test_long_texts_are_split_between_terms():
    text = ("ab-Cd  " * 50 + "x" * 40 + " é").encode()
    assert [t for part in split_terms(text, 16) for t in part] == [t.encode() for t in terms(text.decode())]
