"""Relational database round trip over JDBC.

The order fact can be published to a relational database table (replacing its
contents) and read back in parallel: the read is split into ranges of a numeric
key, one task per range, with bounds taken from the data, so every row is read
exactly once whatever the number of ranges.

The caller supplies the JDBC URL, the table name and the connection properties
(user, password, driver); nothing here starts or embeds a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Replace the rows of ``table`` with ``df`` (truncate, keep the table definition)."""
    out = df.repartition(partitions) if partitions else df
    (out.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], key: str,
               ranges: int) -> DataFrame:
    """Read ``table`` back split into ``ranges`` ranges of the numeric column ``key``.

    The bounds come from one ``min``/``max`` query; Spark's partitioned reader
    turns them into ``ranges`` disjoint predicates (the first and last open-ended),
    so rows outside the bounds and rows with a null key are still read once.
    """
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=properties).first())
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, ranges), properties=properties)


def round_trip(df: DataFrame, url: str, table: str, properties: dict[str, str], key: str,
               ranges: int = 8) -> DataFrame:
    """Write ``df`` to the database table and return it read back in parallel ranges."""
    write_table(df, url, table, properties)
    back = read_table(df.sparkSession, url, table, properties, key, ranges)
    return back.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns])
