"""Mending the dimensions: deleting unusable members, merging users entered twice, and restoring a backup.

All jobs work on the current tables of a warehouse, write the changed ones to new folders and
commit them together, so that no reader sees an order that refers to a member already gone.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators.components import component_roots
from partledger.operators.identity import token_signature
from partledger.operators.quality import USER_NAME_FORMAT
from partledger.plans.versions import commit, current_folders, current_tables, write_tables
from partledger.plans.warehouse import Inputs, WarehouseLoad
from partledger.session import new_work_dir
from partledger.sources.staging import materialize, read_if_present
from partledger.sources.tables import read_table, table_path

#: The table of a backup that holds each warehouse table, and its generated key.
BACKED_UP = {"components": ("known_components", "component_id"), "parts": ("known_parts", "part_id"),
             "users": ("known_users", "user_id"), "orders": ("order_facts", "order_id")}


class IncompleteBackup(RuntimeError):
    """A backup lacks a table or rows; the warehouse was left as it is."""


# -- which members are unusable ----------------------------------------------------------

def is_unusable_part() -> Column:
    """Parts that no order can name: without a manufacturer or a part number."""
    return F.col("manufacturer_id").isNull() | F.col("part_no").isNull()


def is_corrupt_user() -> Column:
    """Users whose name is not well formed."""
    return F.col("user_name").isNotNull() & ~F.col("user_name").rlike(USER_NAME_FORMAT)


# -- jobs on a warehouse -------------------------------------------------------------------

def _replace(spark: SparkSession, warehouse_root: str, tables: dict[str, DataFrame]) -> None:
    """Commit new contents of some tables; the others keep their folders."""
    before = current_folders(spark, warehouse_root)
    commit(spark, warehouse_root, {**before, **write_tables(warehouse_root, tables)[0]})


def _references(orders: DataFrame, column: str, member: str) -> DataFrame:
    """How many orders refer to each member by ``column``."""
    return orders.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(member)).agg(F.count(F.lit(1)).alias("orders"))


def purge_invalid_members(spark: SparkSession, warehouse_root: str, part_ids: DataFrame | None = None,
                          user_ids: DataFrame | None = None) -> DataFrame:
    """Delete parts and users; orders lose their reference to a deleted part, and keep their user.

    ``part_ids`` (part_id) and ``user_ids`` (user_id) name the members; unknown ids are ignored. By
    default they are the unusable parts and the users with corrupt names. A user of any order is
    refused. Returns one row per member: member_type, member_id, outcome ('deleted' or 'refused')
    and orders, the number of orders that referred to it.
    """
    tables = current_tables(spark, warehouse_root)
    parts, users, orders = tables["parts"], tables["users"], tables["orders"]
    bad_parts = parts.where(is_unusable_part()) if part_ids is None else parts.join(part_ids, "part_id", "left_semi")
    bad_users = users.where(is_corrupt_user()) if user_ids is None else users.join(user_ids, "user_id", "left_semi")
    n = F.coalesce("orders", F.lit(0)).alias("orders")
    judged = materialize(
        bad_parts.join(_references(orders, "part_id", "part_id"), "part_id", "left").select(
            F.lit("part").alias("member_type"), F.col("part_id").alias("member_id"), F.lit("deleted").alias("outcome"), n)
        .unionByName(bad_users.join(_references(orders, "ordered_by", "user_id"), "user_id", "left").select(
            F.lit("user").alias("member_type"), F.col("user_id").alias("member_id"),
            F.when(F.col("orders") > 0, F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome"), n)), "purged-members")

    def deleted(kind: str, key: str) -> DataFrame:
        gone = judged.where((F.col("member_type") == kind) & (F.col("outcome") == "deleted"))
        return gone.select(F.col("member_id").alias(key))

    lost = deleted("part", "part_id").withColumn("gone", F.lit(True))
    cleared = orders.join(lost, "part_id", "left").withColumn("part_id", F.when(F.col("gone").isNull(), F.col("part_id")))
    _replace(spark, warehouse_root, {
        "parts": parts.join(lost, "part_id", "left_anti").select(*parts.columns),
        "users": users.join(deleted("user", "user_id"), "user_id", "left_anti").select(*users.columns),
        "orders": cleared.select(*orders.columns)})
    return judged


def _same_person(users: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Links (src, dst) between users to merge: those of confirmed name pairs, or with the same words in their names."""
    if pairs is not None:
        first, second = pairs.columns[:2]
        left = users.select(F.col("user_name").alias(first), F.col("user_id").alias("src"))
        right = users.select(F.col("user_name").alias(second), F.col("user_id").alias("dst"))
        return pairs.join(left, first).join(right, second).select("src", "dst")
    signed = users.withColumn("words", token_signature("user_name")).where("words is not null")
    smallest = signed.groupBy("words").agg(F.min("user_id").alias("dst"))
    return signed.join(smallest, "words").select(F.col("user_id").alias("src"), "dst")


def merge_users(spark: SparkSession, warehouse_root: str, pairs: DataFrame | None = None) -> DataFrame:
    """Merge users entered under several spellings into the one with the smallest user_id.

    ``pairs`` holds confirmed pairs of user names in its first two columns; pairs with an unknown name
    are ignored. By default, users whose names consist of the same words are merged. Pairs join
    into groups. Orders of the other users move to the one that stays. Returns one row per
    deleted user: user_id, user_name, kept_id, kept_name, moved_orders. Merging again deletes nobody.
    """
    tables = current_tables(spark, warehouse_root)
    users, orders = tables["users"], tables["orders"]
    roots = component_roots(_same_person(users, pairs)).select(F.col("node").alias("user_id"), F.col("root").alias("kept_id"))
    kept = users.select(F.col("user_id").alias("kept_id"), F.col("user_name").alias("kept_name"))
    merged = materialize(
        users.join(roots, "user_id").join(kept, "kept_id").join(_references(orders, "ordered_by", "user_id"), "user_id", "left")
        .select("user_id", "user_name", "kept_id", "kept_name", F.coalesce("orders", F.lit(0)).alias("moved_orders")), "merged-users")
    moves = merged.select(F.col("user_id").alias("ordered_by"), "kept_id")
    moved = orders.join(moves, "ordered_by", "left").withColumn("ordered_by", F.coalesce("kept_id", "ordered_by"))
    _replace(spark, warehouse_root, {"users": users.join(merged, "user_id", "left_anti").select(*users.columns),
                                     "orders": moved.select(*orders.columns)})
    return merged


# -- restoring ---------------------------------------------------------------------------------

def read_backup(spark: SparkSession, backup_root: str) -> dict[str, DataFrame]:
    """The four tables of a backup; refused when one is missing, has another shape, or lacks rows.

    The row counts are those in the backup's ``manifest``, where it has one.
    """
    tables = {}
    for name, (source, _) in BACKED_UP.items():
        try:
            tables[name] = read_table(spark, backup_root, source)
        except AnalysisException as error:
            raise IncompleteBackup(f"backup without {source}: {error.getCondition()}") from error
    manifest = read_if_present(spark, f"{backup_root}/manifest")
    told = {r["table_name"]: r["row_count"] for r in manifest.collect()} if manifest else {}
    short = [source for name, (source, _) in BACKED_UP.items() if source in told and tables[name].count() != told[source]]
    if short:
        raise IncompleteBackup(f"backup with other row counts than it was written with: {', '.join(short)}")
    return tables


def restore_warehouse(spark: SparkSession, backup_root: str, warehouse_root: str) -> DataFrame:
    """Put a backup in the place of all four warehouse tables, which are created if missing.

    The backup is checked before anything is replaced, and the tables are replaced together. Rows keep
    their generated keys. Returns table_name, row_count and next_key, from which the next load numbers
    new rows.
    """
    folders, _ = write_tables(warehouse_root, read_backup(spark, backup_root))
    commit(spark, warehouse_root, folders)
    told = None
    for name, (_, key) in BACKED_UP.items():
        one = spark.read.parquet(*folders[name]).agg(
            F.count(F.lit(1)).alias("row_count"), (F.coalesce(F.max(key), F.lit(0)) + 1).alias("next_key"))
        one = one.select(F.lit(name).alias("table_name"), "row_count", "next_key")
        told = one if told is None else told.unionByName(one)
    return told


# -- (spark, data_dir) entry points ---------------------------------------------------------------

def _warehouse_of(spark: SparkSession, data_dir: str) -> str:
    """A new warehouse whose tables are those of the previous load, read where they lie."""
    root = new_work_dir(spark, "warehouse")
    commit(spark, root, {name: [table_path(data_dir, source)] for name, (source, _) in BACKED_UP.items()})
    return root


def purge_invalid_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purge_invalid_members(spark, _warehouse_of(spark, data_dir))


def merge_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge users after tonight's load, whose dimensions and fact are written first."""
    root = new_work_dir(spark, "warehouse")
    load = WarehouseLoad(Inputs.from_folder(spark, data_dir), materialize=True)
    commit(spark, root, write_tables(root, {"components": load.components.table, "parts": load.parts.table,
                                            "users": load.users.table, "orders": load.orders})[0])
    return merge_users(spark, root)


def restore_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restore_warehouse(spark, data_dir, new_work_dir(spark, "warehouse"))
