import hashlib
import random
import re

from terrace.llm.exact_dedup import keep_one_of_equal_texts


def test_matches_plain_grouping(spark, documents):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab é\n\t\x0b\xa0", k=rng.randint(0, 5))) for _ in range(300)] + [None, "", " "] * 3
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    expected = {}
    for bare, members in groups.items():
        keep = min(members)[1]
        for _, doc in members:
            expected[doc] = (keep, len(members), doc == keep, hashlib.sha256(bare.encode()).hexdigest())
    # Small batches, so that groups of copies reach across them.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
               for r in keep_one_of_equal_texts(documents(rows, 7)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected


def test_missing_and_repeated_ids(documents):
    assert keep_one_of_equal_texts(documents([])).count() == 0
    rows = keep_one_of_equal_texts(documents([(None, "a"), (5, "a"), (5, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True)]
