"""Small helpers of the operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents_of(spark):
    """Build a documents table from ``(doc_id, text)`` rows, with an extra column that tests names."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(3)

    return build
