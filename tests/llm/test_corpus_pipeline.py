"""All stages in sequence on a small made-up corpus."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from terrace.session import new_workspace


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(12)
    words = ["harbour", "morning", "the", "of", "light", "carried", "letters", "and", "river", "stone", "quiet", "boats", "was", "near", "old"]
    line = lambda: " ".join(rng.choices(words, k=12)) + " " + str(rng.randrange(10**9)) + "."
    prose = {i: "\n".join(line() for _ in range(12)) for i in range(80)}
    junk = {200 + i: " ".join(rng.choices(["$$$", "@@", "xX9", "###", "!!!!"], k=60)) for i in range(40)}
    passage = " ".join(rng.choices(words, k=45)) + " " + " ".join(map(str, range(1000, 1030)))
    planted = {
        500: prose[3],                                     # an exact copy
        501: prose[4].replace("\n", " "),                  # the same words on one line
        502: "\n".join([*(line() for _ in range(6)), passage + " so it ends here", line()]),
        503: "\n".join([*(line() for _ in range(5)), "and " + passage + " it goes on for a while", line()]),
        504: passage,                                      # nothing but the passage
        505: None,
        506: "",
    }
    place = new_workspace(spark, "corpus")
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in (prose | junk | planted).items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{place}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 80)] + [(200 + i, 0, 0) for i in range(0, 40, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    return place, prose, passage


def test_pipeline_packs_what_its_stages_keep(spark, corpus):
    place, prose, passage = corpus
    packed = corpus_pipeline.run(spark, place).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, np.uint32).tolist())
    texts = {doc: tokenizer.decode(tokens[:-1]) for doc, tokens in ids.items()}
    assert all(tokens[-1] == 2 for tokens in ids.values())
    assert {doc: texts.get(doc) for doc in prose} == prose
    assert not any(200 <= doc < 240 for doc in texts)
    assert not {500, 504} & texts.keys()
    assert 501 not in texts
    assert sum(passage in text for text in texts.values()) == 1 and "goes on for a while" in texts[503]


def test_stages_keep_the_columns_of_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus[0]).columns == docs.columns, name
