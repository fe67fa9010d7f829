"""Jobs that write: staging, the warehouse refresh and merge, snapshots, archives, deletes.

Write discipline, the same in every job:

* everything is written under a folder the caller names (by default a new
  folder under the session's ``spark.checkpoint.dir``, which on a cluster is
  shared storage), never to a machine-local path;
* new content goes to a new versioned folder; rules are checked on the new
  data *before* anything visible changes; only then is the new version committed
  (see ``versions``) and are the catalog tables pointed at it, so a stop midway
  leaves the previous version readable and complete;
* row counts are observed during the write, not by a second scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger import schemas
from partledger.operators import quality
from partledger.plans.members import is_corrupt_user, is_unusable_part
from partledger.plans.versions import commit, legacy_view, new_version, publish_folders, publish_table, write_tables
from partledger.plans.warehouse import Inputs, WarehouseLoad
from partledger.session import new_work_dir
from partledger.sources.message_file import parse_message_file
from partledger.sources.staging import bag_equal, materialize, read_if_present, write_parquet
from partledger.sources.tables import read_checked, table_path


class RuleViolation(RuntimeError):
    """New warehouse content breaks a rule; nothing was replaced."""


def _raise_if_any(violations: DataFrame, what: str) -> None:
    """Refuse when there are violations; all of them are stored, and the message names the first few."""
    stored = materialize(violations, "refused")
    n = stored.count()
    if n:
        detail = "; ".join(f"{r['rule']}: {r['detail']}" for r in stored.limit(5).collect())
        raise RuleViolation(f"{what} refused, nothing replaced: {n} violations, all in {stored.inputFiles()[0].rpartition('/')[0]}: {detail}")


# -- staging -------------------------------------------------------------------------

@dataclass
class StagedFeed:
    table: DataFrame
    rows: int
    path: str


def ingest_status_log(spark: SparkSession, log_path: str, staging_root: str) -> StagedFeed:
    """Read the status log with its declared schema and replace the ``raw_batch_data`` table.

    A file lacking a declared column, or holding one with another type, is
    refused before any row is read, so no partial table is written. Rows are
    staged unchanged; the number staged is observed during the write.
    """
    df = read_checked(spark, log_path, schemas.STATUS_LOG, "status_log")
    path = f"{staging_root}/raw_batch_data/{new_version()}"
    rows = write_parquet(df, path)
    return StagedFeed(publish_table(spark, "raw_batch_data", path), rows, path)


def ingest_order_messages(spark: SparkSession, messages_path: str, staging_root: str) -> tuple[StagedFeed, DataFrame]:
    """Parse queued messages and replace the ``raw_streaming_data`` table with the valid rows.

    Invalid messages go to the ``message_quarantine`` table with offset and reason.
    """
    load = WarehouseLoad(Inputs.first_load(
        spark.createDataFrame([], schemas.STATUS_LOG),
        read_checked(spark, messages_path, schemas.ORDER_MESSAGES, "order_messages")))
    version = new_version()
    staged_path = f"{staging_root}/raw_streaming_data/{version}"
    quarantine_path = f"{staging_root}/message_quarantine/{version}"
    rows = write_parquet(load.staged_messages, staged_path)
    write_parquet(load.invalid_messages, quarantine_path, count_rows=False)
    quarantine = publish_table(spark, "message_quarantine", quarantine_path)
    return StagedFeed(publish_table(spark, "raw_streaming_data", staged_path), rows, staged_path), quarantine


def ingest_message_file(spark: SparkSession, path: str, staging_root: str) -> tuple[StagedFeed, DataFrame]:
    """Read messages from a file with one JSON array and replace the ``raw_streaming_data`` table with the valid rows.

    A file that is not one complete array is refused, and nothing is staged. Invalid elements go to the
    ``message_quarantine`` table with position and reason.
    """
    staged, refused = parse_message_file(spark, path)
    version = new_version()
    staged_path = f"{staging_root}/raw_streaming_data/{version}"
    quarantine_path = f"{staging_root}/message_quarantine/{version}"
    rows = write_parquet(staged, staged_path)
    write_parquet(refused, quarantine_path, count_rows=False)
    quarantine = publish_table(spark, "message_quarantine", quarantine_path)
    return StagedFeed(publish_table(spark, "raw_streaming_data", staged_path), rows, staged_path), quarantine


# -- warehouse ---------------------------------------------------------------------------

@dataclass
class WarehouseRun:
    """Result of a refresh or merge: written tables, their counts, and what was held back."""

    root: str
    counts: DataFrame
    quarantine: DataFrame
    audits: DataFrame


def _quarantine(load: WarehouseLoad) -> DataFrame:
    msgs = load.invalid_messages.select(F.lit("message").alias("kind"), F.col("msg_offset").cast("string").alias("member"),
                                        "reason")
    dims = [b.quarantine.select(F.lit(k).alias("kind"), "member", "reason")
            for k, b in (("component", load.components), ("part", load.parts), ("user", load.users))]
    conflicts = load.conflicts.select(
        F.lit("order").alias("kind"),
        F.concat_ws(":", F.col("comp_priority").cast("string"), "order_uuid").alias("member"),
        F.when(F.col("in_both_feeds"), F.lit("in_both_feeds"))
        .when(F.col("attribute_tuples") > 1, F.lit("attribute_tuples"))
        .when(F.col("ordered_rows") > 1, F.lit("ordered_rows"))
        .when(F.col("requesters") > 1, F.lit("requesters"))
        .otherwise(F.lit("latest_rows")).alias("reason"))
    out = msgs
    for d in dims + [conflicts]:
        out = out.unionByName(d)
    return out


def refresh_warehouse(spark: SparkSession, status_log_path: str, messages_path: str,
                      warehouse_root: str) -> WarehouseRun:
    """Nightly full rebuild from both feeds, as if the warehouse were empty.

    Reads both feeds with explicit schemas, quarantines invalid messages,
    conflicting names and conflicting orders with a reason, validates the new
    dimensions and fact (unique, not-null, length and reference rules), and only
    then writes components, parts, users and orders, commits them as one version with its
    ``legacy_data`` view and keeps the four order audits. Keys are repeatable: a rerun on the same input writes identical tables.
    """
    inputs = Inputs.first_load(read_checked(spark, status_log_path, schemas.STATUS_LOG, "status_log"),
                               read_checked(spark, messages_path, schemas.ORDER_MESSAGES, "order_messages"))
    load = WarehouseLoad(inputs, materialize=True)
    components, parts, users = load.components.table, load.parts.table, load.users.table
    orders = load.orders
    _raise_if_any(quality.dimension_violations(components, parts, users, load.components.added, load.users.added)
                  .unionByName(quality.fact_violations(orders, components, parts, users)), "refresh")

    folders, rows = write_tables(warehouse_root, {"components": components, "parts": parts, "users": users, "orders": orders})
    commit(spark, warehouse_root, folders)
    version_root = folders["orders"][0].rpartition("/")[0]
    audits_path = f"{version_root}/audits"
    write_parquet(quality.audit_warehouse(spark.table("orders"), spark.table("components"),
                                          spark.table("parts"), spark.table("users")), audits_path, count_rows=False)
    quarantine_path = f"{version_root}/quarantine"
    write_parquet(_quarantine(load), quarantine_path, count_rows=False)
    counts = [*rows.items(), ("legacy_data", legacy_view(spark).count())]
    return WarehouseRun(version_root, spark.createDataFrame(counts, "table_name string, row_count bigint"),
                        spark.read.parquet(quarantine_path), spark.read.parquet(audits_path))


def merge_orders_fact(spark: SparkSession, data_dir: str, warehouse_root: str) -> DataFrame:
    """Upsert tonight's folded orders into the previous fact and switch to the new version.

    The three dimensions are extended first; the merged fact keeps existing order
    keys and numbers new orders after the greatest key. All rules are checked on
    the new version before the catalog is switched to it.
    """
    load = WarehouseLoad(Inputs.from_folder(spark, data_dir), materialize=True)
    components, parts, users = load.components.table, load.parts.table, load.users.table
    merged = load.merged_orders()
    folders, _ = write_tables(warehouse_root, {"components": components, "parts": parts, "users": users, "orders": merged})
    new = {name: spark.read.parquet(*paths) for name, paths in folders.items()}
    _raise_if_any(quality.dimension_violations(new["components"], new["parts"], new["users"],
                                               load.components.added, load.users.added)
                  .unionByName(quality.fact_violations(new["orders"], new["components"], new["parts"],
                                                       new["users"])), "merge")
    commit(spark, warehouse_root, folders)
    return spark.table("orders")


def publish_legacy_view(spark: SparkSession, data_dir: str, warehouse_root: str) -> DataFrame:
    """Write the tables of a load and publish the ``legacy_data`` view over them.

    The view shows each order with its component, part and requester; orders that lack one
    of these are not in it.
    """
    load = WarehouseLoad(Inputs.from_folder(spark, data_dir), materialize=True)
    commit(spark, warehouse_root, write_tables(warehouse_root, {
        "components": load.components.table, "parts": load.parts.table, "users": load.users.table, "orders": load.orders})[0])
    return legacy_view(spark)


# -- snapshots, archives, deletes -------------------------------------------------------------

WAREHOUSE_TABLES = ("known_components", "known_parts", "known_users", "order_facts")


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], backup_root: str) -> DataFrame:
    """Back up each table to its own Parquet folder and prove the backup reads back identical.

    Each readback is compared with its source as a bag of rows (columns, types,
    nulls, values and repeat counts). Raises if any backup differs. Row counts are kept in the
    backup's ``manifest``, which is written last.
    """
    results = []
    for name, df in tables.items():
        path = table_path(backup_root, name)
        rows = write_parquet(df, path)
        equal = bag_equal(df, spark.read.parquet(path)).first()["equal"]
        results.append((name, rows, bool(equal)))
    report = spark.createDataFrame(results, "table_name string, row_count bigint, readback_equal boolean")
    bad = [r[0] for r in results if not r[2]]
    if bad:
        raise RuntimeError(f"snapshot readback differs for: {', '.join(bad)}")
    report.write.mode("overwrite").parquet(f"{backup_root}/manifest")
    return report


def archive_old_orders(spark: SparkSession, facts: DataFrame, archive_root: str, live_root: str,
                       cutoff: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Move orders whose status is over a year older than ``cutoff`` to cold storage.

    ``cutoff`` defaults to the greatest status_date. The archive is written
    first; rows already archived are not written again, so a rerun
    archives nothing twice. Only then is the live fact rewritten without the
    archived rows, as a new version. Orders with a null status_date stay live.
    Returns (archived rows of this run's cutoff, live fact).
    """
    moment = F.lit(cutoff).cast("timestamp_ntz") if cutoff else facts.select(F.max("status_date")).scalar()
    is_old = F.coalesce(F.col("status_date") < moment - F.make_interval(years=F.lit(1)), F.lit(False))
    old = facts.where(is_old)
    archive_path = f"{archive_root}/orders"
    # A later order may reuse the order_id of an archived one, so the UUID decides as well.
    key = ["order_id", "supplier_uuid"]
    already = read_if_present(spark, archive_path)
    (old if already is None else old.join(already, key, "left_anti")).write.mode("append").parquet(archive_path)
    live_path = f"{live_root}/order_facts/{new_version()}"
    write_parquet(facts.where(~is_old), live_path, count_rows=False)
    live = publish_table(spark, "live_order_facts", live_path)
    return spark.read.parquet(archive_path).join(old, key, "left_semi"), live


def _drop_references(facts: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``facts`` with ``column`` null where it points to one of the ids in ``gone`` (gone_id)."""
    flagged = facts.join(gone.distinct(), F.col(column) == F.col("gone_id"), "left")
    return flagged.withColumn(column, F.when(F.col("gone_id").isNull(), F.col(column))).select(*facts.columns)


def _replace_tables(spark: SparkSession, out_root: str, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Write all tables as new versions before the catalog is switched to any of them."""
    version = new_version()
    paths = {name: f"{out_root}/{name}/{version}" for name in tables}
    for name, df in tables.items():
        write_parquet(df, paths[name], count_rows=False)
    return [publish_folders(spark, name, [path]) for name, path in paths.items()]


def delete_components(spark: SparkSession, components: DataFrame, facts: DataFrame, names: DataFrame,
                      out_root: str) -> tuple[DataFrame, DataFrame]:
    """Delete components by exact name and null the fact's references to them.

    ``names`` is a one-column frame of component names; names absent from the
    dimension are ignored. Returns (remaining components, updated fact).
    """
    chosen = names.select(F.col(names.columns[0]).alias("component_name"))
    gone = components.join(chosen, "component_name", "left_semi").select(F.col("component_id").alias("gone_id"))
    kept, updated = _replace_tables(spark, out_root, {
        "components": components.join(chosen, "component_name", "left_anti").select(*components.columns),
        "order_facts": _drop_references(facts, "component_id", gone)})
    return kept, updated


def delete_parts(spark: SparkSession, parts: DataFrame, facts: DataFrame, chosen: DataFrame,
                 out_root: str) -> tuple[DataFrame, DataFrame]:
    """Delete parts by (manufacturer_id, part_no) and null the fact's references to them.

    Pairs absent from the dimension are ignored; a null part number matches parts
    entered without one. Returns (remaining parts, updated fact).
    """
    pairs = chosen.select(F.col("manufacturer_id").alias("m"), F.col("part_no").alias("n"))
    same = F.col("manufacturer_id").eqNullSafe(F.col("m")) & F.col("part_no").eqNullSafe(F.col("n"))
    gone = parts.join(pairs, same, "left_semi").select(F.col("part_id").alias("gone_id"))
    kept, updated = _replace_tables(spark, out_root, {
        "parts": parts.join(pairs, same, "left_anti"), "order_facts": _drop_references(facts, "part_id", gone)})
    return kept, updated


def delete_users(spark: SparkSession, users: DataFrame, facts: DataFrame, names: DataFrame, out_root: str) -> DataFrame:
    """Delete users by exact name; refused as a whole when an order refers to one of them.

    ``names`` is a one-column frame of user names; names absent from the dimension are
    ignored. Returns the remaining users.
    """
    chosen = names.select(F.col(names.columns[0]).alias("user_name"))
    gone = users.join(chosen, "user_name", "left_semi")
    held = gone.join(facts.select(F.col("ordered_by").alias("user_id")), "user_id", "left_semi")
    _raise_if_any(held.select(F.lit("user of an order").alias("rule"), F.col("user_name").alias("detail")), "delete")
    return _replace_tables(spark, out_root, {"users": users.join(chosen, "user_name", "left_anti").select(*users.columns)})[0]


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row totals at each stage of a load: both inputs, the four tables and the view."""
    load = WarehouseLoad(Inputs.from_folder(spark, data_dir), materialize=True)
    stages = [
        ("status_log", load.inputs.status_log),
        ("order_messages", load.inputs.order_messages),
        ("components", load.components.table),
        ("parts", load.parts.table),
        ("users", load.users.table),
        ("orders", load.orders),
        ("legacy_data", load.legacy_view),
    ]
    out = None
    for stage, df in stages:
        counted = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


# -- (spark, data_dir) entry points for the writing jobs ---------------------------------------

def ingest_status_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_status_log(spark, table_path(data_dir, "status_log"), new_work_dir(spark, "staging")).table


def stage_order_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, _ = ingest_order_messages(spark, table_path(data_dir, "order_messages"), new_work_dir(spark, "staging"))
    return staged.table


def refresh_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = refresh_warehouse(spark, table_path(data_dir, "status_log"), table_path(data_dir, "order_messages"),
                            new_work_dir(spark, "warehouse"))
    return run.counts


def build_orders_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and write the order fact; return the written table."""
    load = WarehouseLoad(Inputs.from_folder(spark, data_dir), materialize=True)
    orders = load.orders
    _raise_if_any(quality.fact_violations(orders, load.components.table, load.parts.table, load.users.table),
                  "orders")
    path = f"{new_work_dir(spark, 'warehouse')}/orders"
    write_parquet(orders, path, count_rows=False)
    return spark.read.parquet(path)


def merge_orders_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_orders_fact(spark, data_dir, new_work_dir(spark, "warehouse"))


def publish_legacy_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_legacy_view(spark, data_dir, new_work_dir(spark, "warehouse"))


def export_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs.from_folder(spark, data_dir)
    tables = {"known_components": inputs.known_components, "known_parts": inputs.known_parts,
              "known_users": inputs.known_users, "order_facts": inputs.order_facts}
    return export_snapshot(spark, tables, new_work_dir(spark, "snapshot"))


def archive_old_orders_job(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    facts = Inputs.from_folder(spark, data_dir).order_facts
    root = new_work_dir(spark, "archive")
    archived, _ = archive_old_orders(spark, facts, f"{root}/cold", f"{root}/live", cutoff)
    return archived


def delete_components_job(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Delete the named components and return the updated fact; without names nothing changes."""
    inputs = Inputs.from_folder(spark, data_dir)
    chosen = spark.createDataFrame([(n,) for n in names or ()], "component_name string")
    _, facts = delete_components(spark, inputs.known_components, inputs.order_facts, chosen,
                                 new_work_dir(spark, "delete"))
    return facts


def delete_parts_job(spark: SparkSession, data_dir: str, parts: list[tuple[int, int | None]] | None = None) -> DataFrame:
    """Delete the given (manufacturer_id, part_no) pairs, by default the unusable ones, and return the updated fact."""
    inputs = Inputs.from_folder(spark, data_dir)
    chosen = (inputs.known_parts.where(is_unusable_part()) if parts is None
              else spark.createDataFrame(parts, "manufacturer_id long, part_no long"))
    return delete_parts(spark, inputs.known_parts, inputs.order_facts, chosen, new_work_dir(spark, "delete"))[1]


def delete_users_job(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Delete the named users, unless an order refers to one, and return those left.

    Without names, the users with corrupt names that no order refers to are deleted.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    users, facts = inputs.known_users, inputs.order_facts
    chosen = (users.where(is_corrupt_user()).join(facts, F.col("user_id") == F.col("ordered_by"), "left_anti").select("user_name")
              if names is None else spark.createDataFrame([(n,) for n in names], "user_name string"))
    return delete_users(spark, users, facts, chosen, new_work_dir(spark, "delete"))
