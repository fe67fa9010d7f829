"""Reading the input tables, with their declared schemas checked before any row is read.

Each input is a Parquet table (a file or a folder of part files) named after the
table inside a data folder. ``read_table`` checks the footer schema against the
declared one, so a file of another shape is refused with an error that names the
column, and then reads only the declared columns; Catalyst prunes further columns
and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from partledger import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


DECLARED: dict[str, T.StructType] = {
    "status_log": schemas.STATUS_LOG,
    "order_messages": schemas.ORDER_MESSAGES,
    "known_components": schemas.COMPONENTS,
    "known_parts": schemas.KNOWN_PARTS,
    "known_users": schemas.USERS,
    "order_facts": schemas.ORDER_FACTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``name.parquet`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet" if not name.endswith(".parquet") else f"{data_dir}/{name}"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` naming the first declared column that is absent or mistyped."""
    by_name = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"{what}: column '{field.name}' is missing")
        if by_name[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{what}: column '{field.name}' has type {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def read_checked(spark: SparkSession, path: str, declared: T.StructType, what: str | None = None) -> DataFrame:
    """Read a Parquet table after checking its footer schema against ``declared``.

    Only footers are touched by the check; rows are read lazily by the returned
    plan, which selects the declared columns in declared order.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, what or os.path.basename(path.rstrip("/")))
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the named input tables from ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    declared = DECLARED.get(name)
    if declared is None:
        return spark.read.parquet(path)
    return read_checked(spark, path, declared, name)
