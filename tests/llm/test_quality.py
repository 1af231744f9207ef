import random

from terrace.llm.quality import fit_quality, score_quality


def made_up_texts(seed, count):
    """Plain sentences (label 1) and shouted or symbol-ridden ones (label 0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 60))]
        good = rng.random() < 0.6
        text = " ".join(words).capitalize() + "." if good else " ".join(w.upper() + rng.choice(["!!", "$$$"]) for w in words)
        rows.append((i, text, int(good)))
    return rows


def test_unseen_documents_get_their_label(spark, documents):
    rows = made_up_texts(1, 400)
    labels = spark.createDataFrame([(i, q, None) for i, _, q in rows if i % 2], "doc_id long, quality int, toxic int")
    docs = documents([(i, text) for i, text, _ in rows] + [(900, None), (901, ""), (902, "ab"), (None, "Plain words.")])
    scored = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(scored) == 404 and all(0 <= s <= 1 for s in scored.values())
    right = [(scored[i] >= 0.5) == bool(q) for i, _, q in rows if i % 2 == 0]
    assert sum(right) >= 0.97 * len(right)


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents([(1, "some text"), (2, None)])
    assert [r.score for r in score_quality(docs, fit_quality(docs, none)).collect()] == [0.5, 0.5]
    assert score_quality(documents([]), fit_quality(documents([]), none)).count() == 0


def test_texts_written_alike_differ_by_their_words(spark, documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    vocabularies = [[word() for _ in range(40)] for _ in range(2)]
    rows = [(i, " ".join(rng.choices(vocabularies[i % 2], k=40))) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    docs = documents(rows)
    scored = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert sum((scored[i] >= 0.5) == bool(i % 2) for i in range(200, 300)) >= 97
