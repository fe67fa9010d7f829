"""Nightly loads that read only the newly arrived rows of both feeds.

Beside its four tables the warehouse keeps what later loads need of the older rows: the state of
every order, a digest of every message payload (the queue delivers some again), and the
systems under which the feeds have filed each component. A load sums up its new rows, merges them with the state,
and commits all tables together under its name, so that a load that is repeated changes nothing.
After any load the order fact equals one built from all rows that have arrived, late ones included.

Orders meet their news once: a single pass brings the state up to date, decides which orders are in the fact, and tells
what that changes, so that the fact and its changes are read off the new state without moving rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partledger import schemas
from partledger.operators import dimensions, fold
from partledger.operators.conform import conform_order_events
from partledger.operators.keys import assign_keys, next_key
from partledger.operators.order_state import STATE, combine_states, is_clear, with_news
from partledger.plans.versions import commit, current_folders, write_tables
from partledger.sources.messages import classify_messages, flatten_messages
from partledger.sources.staging import materialize

#: Folders of a dimension that are read as they are; with more, a load writes the table anew as one.
MAX_FOLDERS = 30
COMPARED = ["comp_priority", "order_date", "requester", "status", "status_date"]


def start_warehouse(spark: SparkSession, warehouse_root: str, components: DataFrame, parts: DataFrame, users: DataFrame) -> None:
    """Begin a warehouse with known dimension members and no orders."""
    folders, _ = write_tables(warehouse_root, {
        "components": components, "parts": parts.select("part_id", *[F.col(c).cast("int") for c in ("manufacturer_id", "part_no")]),
        "users": users, "orders": spark.createDataFrame([], schemas.ORDERS)})
    commit(spark, warehouse_root, {**folders, "known_components": folders["components"]})


class _Store:
    """The tables of the current version, and how a load changes them."""

    def __init__(self, spark: SparkSession, warehouse_root: str):
        self.spark = spark
        self.root = warehouse_root
        self.folders = current_folders(spark, warehouse_root)

    def read(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(*self.folders[name]) if name in self.folders else None

    def without_seen(self, rows: DataFrame, name: str) -> DataFrame:
        """Distinct ``rows`` that table ``name`` does not hold yet; nulls equal each other."""
        seen = self.read(name)
        if seen is None:
            return rows.distinct()
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in rows.columns]
        return rows.distinct().alias("new").join(seen.alias("seen"), same, "left_anti")

    def replace(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write new contents of tables; readers see them after the commit."""
        self.folders |= write_tables(self.root, tables)[0]
        return {name: self.read(name) for name in tables}

    def add(self, **tables: DataFrame) -> None:
        """Add rows to tables, in folders of their own."""
        for name, (folder,) in write_tables(self.root, tables)[0].items():
            self.folders[name] = [*self.folders.get(name, []), folder]
            if len(self.folders[name]) > MAX_FOLDERS:
                self.replace(**{name: self.read(name)})


def _extend_dimensions(store: _Store, events: DataFrame) -> DataFrame:
    """Add the new members that ``events`` name; return the components to which orders may refer."""
    store.add(component_systems=store.without_seen(
        events.where(F.col("component_name").isNotNull()).select("component_name", "system_name", "comp_priority"), "component_systems"))
    # A name that shows a second system later is held back from then on, as in a build from all rows.
    fit = dimensions.build_component_dim(store.read("component_systems"), store.read("known_components")).table
    components = store.read("components")
    unseen = fit.join(components, "component_name", "left_anti").select("component_name", "system_name")
    store.add(components=assign_keys(unseen, [F.col("component_name").asc()], "component_id", next_key(components, "component_id"))
              .select(*components.columns))

    # A part without a number equals no other, so each feed adds it once.
    unnumbered = F.col("manufacturer_id").isNotNull() & F.col("part_no").isNull()
    fresh = materialize(store.without_seen(events.where(unnumbered).select("manufacturer_id", "comp_priority"), "unnumbered_parts"), "unnumbered-parts")
    named = events.where(~unnumbered).select("manufacturer_id", "part_no", "comp_priority").unionByName(
        fresh.withColumn("part_no", F.lit(None).cast("long")))
    store.add(parts=dimensions.build_part_dim(named, store.read("parts")).added, unnumbered_parts=fresh)
    store.add(users=dimensions.build_user_dim(events, store.read("users")).added)
    return store.read("components").join(fit, "component_name", "left_semi")


def _new_events(store: _Store, status_log: DataFrame, order_messages: DataFrame) -> DataFrame:
    """The new rows of both feeds as events, without messages that an earlier load has read."""
    digest = F.unhex(F.sha2("payload", 256)).alias("payload_id")
    messages = order_messages.select("*", digest).dropDuplicates(["payload_id"])
    seen = store.read("payloads")
    new = messages if seen is None else messages.join(seen, "payload_id", "left_anti")
    events = conform_order_events(status_log, flatten_messages(classify_messages(new.drop("payload_id"))))
    store.add(payloads=order_messages.select(digest).distinct())
    return materialize(events.drop("raw_ordered_by"), "events")


def _told(requester: Column, **given: Column) -> Column:
    """The values of an order that changes are told of."""
    return F.struct(*[(requester if c == "requester" else given.get(c, F.col(c))).alias(c) for c in COMPARED])


def _told_by_state() -> Column:
    return _told(F.col("first_user.requester"), status=F.col("latest.status"), status_date=F.col("latest.status_date"))


def _known_states(store: _Store) -> DataFrame:
    """The state of all orders, with the ``order_id`` of those in the fact, and ``told`` where the state doesn't give it."""
    known = store.read("order_state")
    if known is not None and store.folders["orders"] == store.folders.get("loaded_orders"):
        return known.select(*fold.ORDER_KEYS, *STATE, "order_id", F.when(F.lit(False), _told_by_state()).alias("told"))
    # No load has written this fact: it is empty, or was changed since, as by merging users or restoring a backup.
    names = store.read("users").select(F.col("user_id").alias("ordered_by"), "user_name")
    fact = store.read("orders").join(names, "ordered_by", "left").select(
        "comp_priority", F.col("supplier_uuid").alias("order_uuid"), "order_id", _told(F.col("user_name")).alias("told"))
    return fact if known is None else fact.unionByName(known.select(*fold.ORDER_KEYS, *STATE), allowMissingColumns=True)


def _judged(states: DataFrame, first_key: int) -> DataFrame:
    """``states`` with the order_id of those in the fact, and the ``change`` that this makes to it.

    Orders keep the key that they have. New ones get greater keys, each task from a range of its own.
    """
    same_order = Window.partitionBy("order_uuid")
    clear = states.withColumn("clear", is_clear()).select(
        "*", F.count_if("clear").over(same_order).alias("n_clear"), F.max("told").over(same_order).alias("before"),
        F.max("order_id").over(same_order).alias("key"))
    loaded = F.col("clear") & (F.col("n_clear") == 1)  # an order that both feeds could load is in neither's rows
    change = (F.when(loaded & F.col("before").isNull(), "insert").when(loaded & (F.col("before") != _told_by_state()), "update")
              .when(F.col("told").isNotNull() & (F.col("n_clear") != 1), "delete"))
    key = F.when(loaded, F.coalesce("key", F.lit(first_key) + F.monotonically_increasing_id()))
    short = {"greatest": "least", "last_user": "first_user"}  # null for the same value again
    return clear.select(*fold.ORDER_KEYS, *[F.when(F.col(c) != F.col(short[c]), F.col(c)).alias(c) if c in short else c for c in STATE],
                        key.alias("order_id"), change.alias("change"))


def _fact(states: DataFrame, components: DataFrame, parts: DataFrame) -> DataFrame:
    """The order fact, read off the states of its orders."""
    rows = states.where(F.col("order_id").isNotNull()).select(
        *fold.ORDER_KEYS, "least.*", "order_date", "first_user.user_id", "latest.status", "latest.status_date", "order_id",
        F.lit(True).alias("loadable"), F.lit(False).alias("in_both_feeds"))
    return fold.resolve_fact_rows(rows, components, parts, "order_id").select(*schemas.ORDER_COLUMNS)


def _changes(states: DataFrame) -> DataFrame:
    """``supplier_uuid``, ``change`` and the new values of orders that the load changed, null for a delete."""
    now = F.when(F.col("change") != "delete", _told_by_state()).alias("now")
    return states.where(F.col("change").isNotNull()).select(F.col("order_uuid").alias("supplier_uuid"), "change", now).select(
        "supplier_uuid", "change", *[F.col(f"now.{c}").alias(c) for c in COMPARED])


def load_new_rows(spark: SparkSession, warehouse_root: str, load: str, status_log: DataFrame, order_messages: DataFrame) -> DataFrame:
    """Bring the warehouse up to date with newly arrived rows; return the orders that changed.

    ``load`` names the load: when it is already in the warehouse, nothing is read or written, and its changes
    are returned again. They are ``supplier_uuid``, ``change`` ('insert', 'update' or 'delete') and the new values.
    """
    store = _Store(spark, warehouse_root)
    changes = f"changes of {load}"
    if changes in store.folders:
        return store.read(changes)
    first_key = next_key(store.read("orders"), "order_id")
    known = _known_states(store)
    events = _new_events(store, status_log, order_messages)
    components = _extend_dimensions(store, events)
    dealt = with_news(known, events, store.read("users"))
    told = F.coalesce("told", F.when(F.col("order_id").isNotNull(), _told_by_state()))
    states = store.replace(order_state=_judged(combine_states(dealt.withColumn("told", told)), first_key))["order_state"]
    store.replace(orders=_fact(states, components, store.read("parts")))
    changed = store.replace(**{changes: _changes(states)})[changes]
    store.folders["loaded_orders"] = store.folders["orders"]
    commit(spark, warehouse_root, store.folders, load)
    return changed
