"""Small tables that the tests build."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Make a documents table from (doc_id, text) pairs, with further columns whose names clash with results."""
    def make(rows):
        table = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENT)
        from pyspark.sql import functions as F

        return table.withColumns({c: F.lit("x") for c in ("key", "size", "score", "spans", "shard", "copies", "fingerprint", "items")})

    return make
