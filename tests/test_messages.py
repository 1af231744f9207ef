"""Repeated review messages against a comparison of all pairs."""

import os
import re
import unicodedata
from collections import defaultdict

from terrace.operators.similar import similar_pairs
from terrace.plans.messages import review_text_duplicates


def brute_force(messages):
    orders = defaultdict(set)
    for order, message in messages:
        if message is not None:
            text = unicodedata.normalize("NFC", message.lower())
            words = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text).split()
            if words:
                orders[" ".join(words)].add(order)
    found = {(t, t): (1.0, len(o), len(o)) for t, o in orders.items() if len(o) > 1}
    sets = {t: frozenset(t.split()) for t in orders}
    for a in orders:
        for b in orders:
            if a < b and len(orders[a] | orders[b]) > 1 and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                found[a, b] = (len(sets[a] & sets[b]) / len(sets[a] | sets[b]), len(orders[a]), len(orders[b]))
    return found


def test_equals_all_pairs_but_for_few(spark, odd):
    messages = [tuple(r) for name in ("review_loads", "survey_review_loads")
                for r in spark.read.parquet(os.path.join(odd, f"{name}.parquet")).select("order_id", "review_comment_message").collect()]
    wanted = brute_force(messages)
    found = {(r.text_a, r.text_b): tuple(r)[2:] for r in review_text_duplicates(spark, odd).collect()}
    assert found.items() <= wanted.items()
    missing = wanted.keys() - found.keys()
    pairs = [p for p in wanted if p[0] != p[1]]
    assert all(a != b for a, b in missing) and len(missing) <= 0.05 * len(pairs) and len(pairs) > 20
    assert re.search("[é-ü]", "".join(a for a, _ in found))


def test_compared_texts_travel_without_arrays_of_their_words(spark, odd):
    plan = review_text_duplicates(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "words" not in plan


def test_bit_patterns_rule_out_no_similar_text(spark):
    """Made-up texts of 40 numbers each; the one with k numbers changed has 40 - k of 40 + k in common with the first."""
    texts = [(k, " ".join(str(n + 1000 * (n < k)) for n in range(40))) for k in range(9)]
    found = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(spark.createDataFrame(texts, "id long, text string")).collect()}
    assert found == {(a, b): (40 - b + a) / (40 + b - a) for a in range(9) for b in range(a + 1, 9) if b - a <= 4}
