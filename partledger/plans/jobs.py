"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the tables it needs from ``data_dir`` (``status_log``,
``order_messages``, ``known_components``, ``known_parts``, ``known_users``,
``order_facts``; see :mod:`partledger.sources.tables`) and returns a DataFrame;
nothing is collected. Jobs that write (staging, snapshots, archives, the
warehouse refresh) live in :mod:`partledger.plans.maintenance`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.operators import analytics, approx, fold, history, identity, profiling, quality, recovery
from partledger.plans.warehouse import Inputs, WarehouseLoad
from partledger.sources.messages import valid_message_headers
from partledger.sources.staging import materialize
from partledger.sources.tables import read_table


def _load(spark: SparkSession, data_dir: str, materialize: bool = False) -> WarehouseLoad:
    return WarehouseLoad(Inputs.from_folder(spark, data_dir), materialize=materialize)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).events


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status updates of both feeds, written once: histories read them several times, and messages are costly to parse."""
    return materialize(_events(spark, data_dir).select(*fold.ORDER_KEYS, "status", "status_date"), "updates")


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.order_status_timeline(_updates(spark, data_dir))


# -- feeds and staging -------------------------------------------------------------

def conform_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds in one event schema, names cleaned, repeats kept."""
    return _events(spark, data_dir)


def ingest_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid queued messages flattened to one row per detail record."""
    return _load(spark, data_dir).staged_messages


def invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued messages that cannot be staged, with the first reason."""
    return _load(spark, data_dir).invalid_messages


# -- per-order history ---------------------------------------------------------------

def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.order_milestones(_events(spark, data_dir))


def order_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold.attribute_tuples(_events(spark, data_dir))


def order_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold.requester_names(_events(spark, data_dir))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_status(_events(spark, data_dir))


def last_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.last_event_time(_events(spark, data_dir))


def order_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _timeline(spark, data_dir)


def backward_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.backward_transitions(_timeline(spark, data_dir))


def status_as_of(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Status of every order at ``as_of`` (default: the latest time in the timeline)."""
    updates = history.dated_updates(_updates(spark, data_dir))
    moment = (F.lit(as_of).cast("timestamp_ntz") if as_of is not None
              else updates.select(F.max("valid_from")).scalar())
    return history.status_as_of(updates, moment)


def order_lookup(spark: SparkSession, data_dir: str, order_uuid: str | None = None) -> DataFrame:
    """Full conformed history of one order (default: the UUID with the most rows)."""
    events = _events(spark, data_dir)
    if order_uuid is None:
        busiest = (events.where(F.col("order_uuid").isNotNull()).groupBy("order_uuid")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.desc("n"), F.asc("order_uuid")).limit(1)
                   .select("order_uuid"))
        key = busiest.scalar()
    else:
        key = F.lit(order_uuid)
    return events.where(F.col("order_uuid") == key).select(
        "comp_priority", "status", "status_date", "component_name", "manufacturer_id", "part_no",
        "serial_no", "ordered_by")


# -- analytics ---------------------------------------------------------------------------

def order_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_cycle_times(_timeline(spark, data_dir))


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.status_dwell_times(history.order_moments(_updates(spark, data_dir)))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.status_transition_counts(history.order_moments(_updates(spark, data_dir)))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_open_backlog(_timeline(spark, data_dir))


def stuck_orders(spark: SparkSession, data_dir: str, days: int = 30, as_of: str | None = None) -> DataFrame:
    """Orders without news for ``days`` before ``as_of`` (default: the latest time in the timeline)."""
    moment = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else None
    return analytics.stuck_orders(_timeline(spark, data_dir), moment, days)


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.orders_per_month(history.order_milestones(_events(spark, data_dir)))


def requester_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.requester_order_counts(fold.requester_names(_events(spark, data_dir)))


def top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_components(fold.attribute_tuples(_events(spark, data_dir)))


def serial_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.serial_reuse(fold.attribute_tuples(_events(spark, data_dir)))


def manufacturer_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    cycles = analytics.order_cycle_times(history.order_status_timeline(events))
    return analytics.manufacturer_lead_times(cycles, fold.attribute_tuples(events))


# -- profiling ---------------------------------------------------------------------------

def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.hot_keys(read_table(spark, data_dir, "status_log"))


def duplicate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_updates(read_table(spark, data_dir, "status_log"))


def nil_uuid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.nil_uuid_profile(read_table(spark, data_dir, "status_log"))


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_feed(read_table(spark, data_dir, "status_log"))


def preview_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_feed(read_table(spark, data_dir, "status_log"))


def component_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    return profiling.component_name_map(load.inputs.status_log, load.staged_messages)


def requester_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    return profiling.requester_name_map(load.inputs.status_log, load.staged_messages)


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    return profiling.feed_overlap(load.inputs.status_log, load.staged_messages)


def late_arrivals(spark: SparkSession, data_dir: str, lag_hours: float = 24.0) -> DataFrame:
    headers = valid_message_headers(read_table(spark, data_dir, "order_messages"))
    return profiling.late_arrivals(headers, lag_hours)


def component_system_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.component_system_conflicts(_events(spark, data_dir))


def received_only_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.received_only_requesters(_events(spark, data_dir))


def split_person_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.split_person_suspects(_load(spark, data_dir).users.table)


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.user_identity_clusters(_events(spark, data_dir))


# -- warehouse builds --------------------------------------------------------------------

def build_component_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).components.table


def build_part_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).parts.table


def build_user_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir).users.table


def build_batch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, materialize=True).feed_fact_rows(priority=False)


def build_priority_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, materialize=True).feed_fact_rows(priority=True)


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, materialize=True).conflicts


def order_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts and changed orders of tonight's load against the previous fact."""
    load = _load(spark, data_dir, materialize=True)
    return changes_against(load.inputs.order_facts, load.fact_rows)


def changes_against(previous: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Change feed of ``new_rows`` against ``previous`` by supplier_uuid (null equals only null)."""
    compared = ["component_id", "part_id", "serial_no", "comp_priority", "order_date", "ordered_by",
                "status", "status_date"]
    old = previous.select("supplier_uuid", F.lit(True).alias("_old"),
                          *[F.col(c).alias(f"old_{c}") for c in compared])
    joined = new_rows.join(old, "supplier_uuid", "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).cast(previous.schema[c].dataType).eqNullSafe(F.col(f"old_{c}"))
    exists = F.col("_old").isNotNull()
    change = F.when(~exists, F.lit("insert")).when(~same, F.lit("update"))
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "supplier_uuid", "change",
        F.col("old_status"), F.col("old_status_date"),
        F.col("status").alias("new_status"), F.col("status_date").alias("new_status_date"))


# -- checks and audits ------------------------------------------------------------------

def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs.from_folder(spark, data_dir)
    return quality.check_unique_keys({
        "known_components": (t.known_components, [["component_id"], ["component_name"]]),
        "known_parts": (t.known_parts, [["part_id"], ["manufacturer_id", "part_no"]]),
        "known_users": (t.known_users, [["user_id"], ["user_name"]]),
        "order_facts": (t.order_facts, [["order_id"], ["supplier_uuid"]]),
    }).select("table_name", "key_columns", "key_value", "occurrences")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    return quality.check_not_null({False: load.inputs.status_log, True: load.staged_messages})


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_lengths(_events(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs.from_folder(spark, data_dir)
    return quality.check_foreign_keys(t.order_facts, t.known_components, t.known_parts, t.known_users)


def audit_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_order_dates(read_table(spark, data_dir, "order_facts"))


def audit_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs.from_folder(spark, data_dir)
    return quality.audit_reference(t.order_facts, t.known_parts, "part_id", "part_id")


def audit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs.from_folder(spark, data_dir)
    return quality.audit_reference(t.order_facts, t.known_components, "component_id", "component_id")


def audit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs.from_folder(spark, data_dir)
    return quality.audit_reference(t.order_facts, t.known_users, "ordered_by", "user_id")


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_domains(_events(spark, data_dir))


def audit_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir)
    return quality.audit_formats(load.users.table, load.components.table)


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir, materialize=True)
    return quality.audit_coverage(load.events, load.components.table, load.parts.table, load.users.table,
                                  load.orders)


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    load = _load(spark, data_dir, materialize=True)
    return quality.audit_warehouse(load.orders, load.components.table, load.parts.table, load.users.table)


# -- approximate reports -------------------------------------------------------------------

def approx_distinct_orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_orders_per_month(read_table(spark, data_dir, "status_log"))


def approx_cycle_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.cycle_time_quantiles(analytics.order_cycle_times(_timeline(spark, data_dir)))


def approx_top_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_requesters(_events(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A repeatable Bernoulli sample of the fact's orders (each row kept with ``fraction``)."""
    orders = _load(spark, data_dir, materialize=True).orders
    return approx.bernoulli_sample(orders, "supplier_uuid", fraction, seed)


# -- recovery --------------------------------------------------------------------------

def recover_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for every order in either feed, ambiguous and incomplete ones included."""
    return recovery.recover_orders(_events(spark, data_dir))


def relink_lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates without an order link, with the order that owns the part they name."""
    return recovery.relink_lost_updates(read_table(spark, data_dir, "status_log"), fold.attribute_tuples(_events(spark, data_dir)))


def requester_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of requester names to confirm before users are merged."""
    return recovery.requester_merge_candidates(_events(spark, data_dir))
