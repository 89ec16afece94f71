import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) rows, with columns named like those the operators add."""

    def build(rows):
        rows = [(i, t, "x", 1, "y", "z") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, length int, bucket string, kept string")

    return build
