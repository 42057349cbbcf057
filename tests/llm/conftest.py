import pytest


@pytest.fixture()
def docs(spark):
    """Build documents from ``(doc_id, text, source)`` rows, with a column that operators must ignore."""

    def build(rows):
        return spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string, id string")

    return build
