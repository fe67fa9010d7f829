"""Generated integer keys that are repeatable and need no single-partition step.

The warehouse numbers new members ``start, start + 1, ...`` in the order of their
natural key. A global ``row_number()`` would move every row into one task, so the
keys are assigned in three distributed steps:

1. range-partition and sort by the natural key, and tag each row with its
   partition and its position inside the partition;
2. materialize that (a Parquet table in the shared checkpoint folder): range
   bounds are sampled, so a recomputed plan could split rows differently and
   hand out other numbers;
3. count rows per partition (one small row per partition), turn the counts into
   running offsets, and add ``offset + position`` to each row by a broadcast join
   of the offsets, whose size is bounded by the number of partitions.

The result equals ``row_number() over (order by keys)`` plus ``start - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.sources.staging import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_keys(df: DataFrame, order_by: list[Column], key_name: str, start: Column | int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows of ``df`` from ``start`` in ``order_by`` order.

    ``order_by`` must be a total order for the numbering to be repeatable; rows
    tying on it get consecutive keys in an unspecified order. ``start`` may be a
    literal or a one-row aggregate column expression evaluated over nothing
    (pass an int for literal starts; see :func:`next_key`).
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.repartitionByRange(parts, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    ranked = materialize(ranked, "keys")
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = F.lit(start) if isinstance(start, int) else start
    keyed = ranked.join(F.broadcast(offsets), "_pid").withColumn(
        key_name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
    return keyed.drop("_pid", "_pos", "_offset")


def next_key(existing: DataFrame, key: str) -> int:
    """One past the greatest ``key`` in ``existing`` (1 when it is empty).

    A single aggregate returning one number; the dimension itself never reaches
    the driver.
    """
    top = existing.agg(F.max(key).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1
