import os

import pytest

TEXT = "the quick brown fox jumps over the lazy dog and runs far away from the big old farm house near a river"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null ids and texts, repeated rows and ids, an empty and a long text, and columns named like results."""
    rows = [(1, TEXT, "a", "x"), (2, TEXT, "a", "x"), (2, TEXT, "a", "x"), (2, "another text", None, "x"),
            (3, None, "b", "x"), (4, "", "b", None), (None, TEXT + " again", "b", "x"), (None, None, None, None),
            (5, "word " * 30_000, "b", "x"), (6, "x" * 5000, "b", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")
