"""Staging and snapshot sinks: Parquet folders replaced as a whole.

A staging table is written to a new folder and only then published, so a reader
never sees a half-written table: the folder of the previous run stays complete
until the new one is finished. The row count is observed during the write itself
(``DataFrame.observe``), so no second pass over the data is needed to report it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, *, count_rows: bool = True) -> int | None:
    """Write ``df`` to ``path`` (replacing it) and return the number of rows written."""
    if not count_rows:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return None
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return int(obs.get["rows"])


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor recomputes nothing before this point) and
    lets later readers prune columns and push filters into the scan. Zstandard takes
    about half the room of the default for keys written as hexadecimal text.
    """
    from partledger.session import new_work_dir

    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stage_table(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Replace the staging table at ``path`` with ``df``; return the table and its row count."""
    rows = write_parquet(df, path)
    return spark.read.parquet(path), rows


def bag_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One-row frame with ``equal`` true when both frames hold the same bag of rows.

    Columns must match by name and type; rows compare with nulls equal and repeats
    counted. Both sides are reduced to (row, multiplicity) by one aggregation each
    and then compared with a full outer join, so no side is collected.
    """
    if [(f.name, f.dataType) for f in left.schema.fields] != [(f.name, f.dataType) for f in right.schema.fields]:
        return left.sparkSession.range(1).select(F.lit(False).alias("equal"))
    cols = left.columns
    row = F.struct(*[F.col(c) for c in cols]).alias("row")
    lc = left.groupBy(row).agg(F.count(F.lit(1)).alias("n_left"))
    rc = right.groupBy(row).agg(F.count(F.lit(1)).alias("n_right"))
    joined = lc.join(rc, lc["row"].eqNullSafe(rc["row"]), "full_outer")
    mismatches = joined.where(~F.coalesce(F.col("n_left") == F.col("n_right"), F.lit(False)))
    return mismatches.agg((F.count(F.lit(1)) == 0).alias("equal"))
