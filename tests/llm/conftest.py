import os

import pytest


@pytest.fixture(scope="session")
def labelled(spark):
    """Documents and labels on which classifiers are trained and judged."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.fixture
def texts(spark):
    """Make a document table from texts, with columns whose names an operator might use itself."""
    def make(values, first=1):
        rows = [(first + i, t, 1.5, "x", None) for i, t in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, score double, key string, value string")
    return make
