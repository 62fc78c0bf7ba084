from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) rows."""

    def build(rows):
        return spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(3)

    return build
