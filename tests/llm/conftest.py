import os

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table with a clashing extra column from (doc_id, text) rows."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    return make


@pytest.fixture(scope="session")
def tokenizer():
    from keyedlog.llm.packing import tokenizer_file
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file()
