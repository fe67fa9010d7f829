"""Bounded, repeatable samples for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """At most ``n`` of the rows, chosen by a hash of ``keys`` and so the same on every run.

    Only about as many rows as wanted pass the filter on the hash, however many there are,
    so what the final sort gathers does not grow with the table.
    """
    share = min(1.0, (1.2 * n + 100) / max(rows.count(), 1))
    drawn = F.shiftrightunsigned(F.xxhash64(*[F.col(k) for k in keys]), 11)
    return rows.where(drawn <= F.lit(int(share * (1 << 53)))).orderBy(drawn, *keys).limit(n)
