import os

import pytest



@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text) rows, with columns that operators don't use."""
    def build(rows, partitions=3):
        schema = "doc_id long, text string, seed string, bucket int, starts string"
        return spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], schema).repartition(partitions)
    return build


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
