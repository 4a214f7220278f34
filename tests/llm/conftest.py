"""Tables that the tests of the text operators build."""

import os

import pytest


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def documents(spark):
    """Make a documents table from texts, or (doc_id, text) pairs."""

    def build(texts, **more):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        names = list(more)
        rows = [(*row, *(more[n][i] for n in names)) for i, row in enumerate(rows)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *[f"{n} string" for n in names]]))

    return build
