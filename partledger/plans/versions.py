"""The warehouse tables as versions, of which the record committed last names the current one.

A record lists the folders that each table consists of. Writers finish all folders first and then
add one record: readers of :func:`current_tables` see the tables before a load or after it, never a
mix. A table is replaced by naming a new folder, and extended by naming one more, so that new
dimension members are added without rewriting the others. The catalog's names follow the record,
and can be pointed at it again after a stop.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger import schemas
from partledger.sources.staging import read_if_present, write_parquet

TABLES = {"components": schemas.COMPONENTS, "parts": schemas.PARTS, "users": schemas.USERS, "orders": schemas.ORDERS}
LEGACY_VIEW = "legacy_data"
_LEGACY_SQL = """
    SELECT o.supplier_uuid AS order_uuid, c.component_name, c.system_name, CAST(p.manufacturer_id AS INT) AS manufacturer_id,
           CAST(p.part_no AS INT) AS part_no, CAST(o.serial_no AS INT) AS serial_no, o.status, o.status_date,
           u.user_name AS ordered_by, o.comp_priority
    FROM orders o JOIN components c ON o.component_id = c.component_id
    JOIN parts p ON o.part_id = p.part_id JOIN users u ON o.ordered_by = u.user_id"""


def new_version() -> str:
    """Name of a new version folder."""
    return uuid.uuid4().hex[:16]


def publish_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point catalog table ``name`` at the Parquet folder ``path`` (a metadata-only switch).

    The table is external: switching it never deletes the folder of the previous
    version, which stays readable until a retention job removes it. A table with other
    columns is registered anew.
    """
    exists = spark.catalog.tableExists(name)
    if exists and spark.table(name).dtypes != spark.read.parquet(path).dtypes:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} has other columns and is not an external table")
        spark.sql(f"DROP TABLE {name}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)


def publish_folders(spark: SparkSession, name: str, folders: list[str]) -> DataFrame:
    """Let the catalog's ``name`` show all rows in ``folders``, for this and later sessions of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS " + " UNION ALL ".join(f"SELECT * FROM parquet.`{f}`" for f in folders))
    return spark.table(name)


def legacy_view(spark: SparkSession) -> DataFrame:
    """The published view of each order with its component, part and requester.

    It is read by its full name, which no temporary view of a session can hide.
    """
    return spark.table(f"{spark.catalog.currentDatabase()}.{LEGACY_VIEW}")


def current_record(spark: SparkSession, warehouse_root: str) -> dict | None:
    """``number``, ``folders`` (per table) and ``load`` of the record committed last; None for a new warehouse."""
    commits = read_if_present(spark, f"{warehouse_root}/commits")
    row = commits and commits.orderBy(F.desc("number"), F.desc("committed_at")).first()
    return row.asDict() if row else None


def current_folders(spark: SparkSession, warehouse_root: str) -> dict[str, list[str]]:
    """The folders of each table as committed last."""
    record = current_record(spark, warehouse_root)
    return record["folders"] if record else {}


def commit(spark: SparkSession, warehouse_root: str, folders: dict[str, list[str]], load: str | None = None) -> None:
    """Make the tables in ``folders`` the current ones, and let the catalog follow.

    ``load`` names the load that wrote them. The record is a single file, so it is there as a
    whole or not at all. One load writes to a warehouse at a time.
    """
    number = (current_record(spark, warehouse_root) or {"number": 0})["number"] + 1
    record = spark.createDataFrame([(number, folders, load)], "number long, folders map<string, array<string>>, load string")
    (record.withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{warehouse_root}/commits"))
    publish_current(spark, warehouse_root)


def current_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The tables of one version, whatever is being loaded meanwhile; empty for a new warehouse."""
    return {name: spark.read.parquet(*folders) for name, folders in current_folders(spark, warehouse_root).items()}


def publish_current(spark: SparkSession, warehouse_root: str) -> None:
    """Let the catalog show the current version, as after a stop between commit and catalog."""
    folders = current_folders(spark, warehouse_root)
    for name in TABLES if folders else ():
        publish_folders(spark, name, folders[name])
    if folders:
        spark.sql(f"CREATE OR REPLACE VIEW {LEGACY_VIEW} AS {_LEGACY_SQL}")


def write_tables(warehouse_root: str, tables: dict[str, DataFrame]) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Write the tables to new folders, which no reader sees before a commit; return the folders and row counts."""
    root = f"{warehouse_root}/versions/{new_version()}"
    paths = {name: f"{root}/{re.sub(r'[^A-Za-z0-9_]+', '-', name)}" for name in tables}
    counts = {name: write_parquet(table, paths[name]) for name, table in tables.items()}
    return {name: [path] for name, path in paths.items()}, counts


def empty_tables(spark: SparkSession, warehouse_root: str) -> None:
    """Make four empty tables with their declared columns the current version; older versions stay on storage."""
    commit(spark, warehouse_root, write_tables(warehouse_root, {n: spark.createDataFrame([], s) for n, s in TABLES.items()})[0])


def ensure_tables(spark: SparkSession, warehouse_root: str) -> list[str]:
    """Create the four tables if the warehouse is new; return those that the catalog lists."""
    if current_record(spark, warehouse_root) is None:
        empty_tables(spark, warehouse_root)
    else:
        publish_current(spark, warehouse_root)
    return [name for name in TABLES if spark.catalog.tableExists(name)]
