"""One warehouse load, composed from the operators, with each stage built on demand.

``WarehouseLoad`` holds the inputs of a load (both feeds and the previous
dimensions) and exposes every intermediate result as a lazily built property:

    staged messages ─┐
                     ├─ events ─┬─ components ─┐
    status log ──────┘          ├─ parts ──────┼─ folded ─ fact rows ─ orders ─ legacy view
                                └─ users ──────┘

A query that needs only the components never builds the fact. When
``materialize`` is set, the conformed events and the per-order fold are written
once as Parquet to the shared checkpoint folder, because the three dimension
builders, the fold, the conflicts and the fact all read them; without it each
consumer re-derives them from the scans (cheap for single queries).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger import schemas
from partledger.operators import dimensions, fold
from partledger.operators.conform import conform_order_events
from partledger.operators.keys import next_key
from partledger.sources.messages import classify_messages, dedupe_payloads, flatten_messages, invalid_messages
from partledger.sources.staging import materialize
from partledger.sources.tables import read_table


@dataclass
class Inputs:
    """The tables a load reads."""

    status_log: DataFrame
    order_messages: DataFrame
    known_components: DataFrame
    known_parts: DataFrame
    known_users: DataFrame
    order_facts: DataFrame

    @staticmethod
    def from_folder(spark: SparkSession, data_dir: str) -> "FolderInputs":
        """The input tables of one folder; each is opened, and its schema checked, on first use."""
        return FolderInputs(spark, data_dir)

    @classmethod
    def first_load(cls, status_log: DataFrame, order_messages: DataFrame) -> "Inputs":
        """The feeds of a load that starts from an empty warehouse."""
        spark = status_log.sparkSession
        return cls(status_log, order_messages, *(spark.createDataFrame([], s) for s in (
            schemas.COMPONENTS, schemas.KNOWN_PARTS, schemas.USERS, schemas.ORDER_FACTS)))


class FolderInputs:
    """The tables of :class:`Inputs`, read from a folder when they are asked for."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        # Called only for attributes that are not set yet.
        if name not in Inputs.__dataclass_fields__:
            raise AttributeError(name)
        table = read_table(self.spark, self.data_dir, name)
        setattr(self, name, table)
        return table


class WarehouseLoad:
    """Every stage of one load, built lazily from :class:`Inputs`."""

    def __init__(self, inputs: Inputs | FolderInputs, materialize: bool = False):
        self.inputs = inputs
        self.materialize = materialize

    # -- feeds ---------------------------------------------------------------
    @cached_property
    def classified_messages(self) -> DataFrame:
        return classify_messages(dedupe_payloads(self.inputs.order_messages))

    @cached_property
    def staged_messages(self) -> DataFrame:
        """Valid messages flattened to one row per detail record."""
        return flatten_messages(self.classified_messages)

    @cached_property
    def invalid_messages(self) -> DataFrame:
        return invalid_messages(self.classified_messages)

    @cached_property
    def events(self) -> DataFrame:
        """Both feeds conformed to one event schema."""
        events = conform_order_events(self.inputs.status_log, self.staged_messages)
        return materialize(events, "events") if self.materialize else events

    # -- dimensions ------------------------------------------------------------
    @cached_property
    def components(self) -> dimensions.DimensionBuild:
        return dimensions.build_component_dim(self.events, self.inputs.known_components)

    @cached_property
    def parts(self) -> dimensions.DimensionBuild:
        return dimensions.build_part_dim(self.events, self.inputs.known_parts)

    @cached_property
    def users(self) -> dimensions.DimensionBuild:
        return dimensions.build_user_dim(self.events, self.inputs.known_users)

    # -- fact -------------------------------------------------------------------
    @cached_property
    def folded(self) -> DataFrame:
        """Per (feed, order) fold with counts, values and ``in_both_feeds``."""
        folded = fold.fold_feeds(self.events, self.users.table)
        return materialize(folded, "folded") if self.materialize else folded

    @cached_property
    def conflicts(self) -> DataFrame:
        return fold.order_conflicts(self.folded)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Loadable orders of both feeds with dimension keys, not yet numbered."""
        return fold.resolve_fact_rows(self.folded, self.components.table, self.parts.table)

    def feed_fact_rows(self, priority: bool) -> DataFrame:
        """Fact rows of one feed, before cross-feed exclusion (a feed's own build)."""
        folded = fold.fold_feeds(self.events.where(F.col("comp_priority") == F.lit(priority)),
                                 self.users.table).withColumn("in_both_feeds", F.lit(False))
        return fold.resolve_fact_rows(folded, self.components.table, self.parts.table)

    @cached_property
    def orders(self) -> DataFrame:
        """The order fact numbered from 1 by supplier_uuid."""
        return fold.number_orders(self.fact_rows, 1)

    @cached_property
    def legacy_view(self) -> DataFrame:
        return legacy_view(self.orders, self.components.table, self.parts.table, self.users.table)

    def merged_orders(self) -> DataFrame:
        """Tonight's fact rows upserted into the previous fact (see :func:`merge_orders`)."""
        return merge_orders(self.inputs.order_facts, self.fact_rows)


def legacy_view(orders: DataFrame, components: DataFrame, parts: DataFrame, users: DataFrame) -> DataFrame:
    """Denormalized view: each order joined (inner) to its component, part and requester.

    An order lacking any of the three keys, or whose key is absent from its
    dimension, is not in the view.
    """
    comp = components.select("component_id", "component_name", "system_name")
    prt = parts.select("part_id", F.col("manufacturer_id").cast("int").alias("manufacturer_id"),
                       F.col("part_no").cast("int").alias("part_no"))
    usr = users.select(F.col("user_id").alias("ordered_by"), F.col("user_name"))
    joined = orders.join(comp, "component_id").join(prt, "part_id").join(usr, "ordered_by")
    return joined.select(
        F.col("supplier_uuid").alias("order_uuid"), "component_name", "system_name",
        "manufacturer_id", "part_no", F.col("serial_no").cast("int").alias("serial_no"),
        "status", "status_date", F.col("user_name").alias("ordered_by"), "comp_priority")


def merge_orders(previous: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Upsert fact rows into the previous fact, keeping existing order keys.

    A UUID in both takes its existing order_id and every other value from the new
    row; a UUID only in the previous fact keeps its row; new UUIDs are numbered
    from the greatest existing order_id plus one in code-point order. One full
    outer join on supplier_uuid; only the new UUIDs go through key assignment.
    """
    prev = previous.select(
        "order_id", "supplier_uuid", "component_id", "part_id",
        F.col("serial_no").cast("int").alias("serial_no"), "comp_priority", "order_date",
        "ordered_by", "status", "status_date")
    new = fact_rows
    updated = prev.select("order_id", "supplier_uuid").join(new, "supplier_uuid", "inner")
    kept = prev.join(new.select("supplier_uuid"), "supplier_uuid", "left_anti")
    inserted = new.join(prev.select("supplier_uuid"), "supplier_uuid", "left_anti")
    numbered = fold.number_orders(inserted, next_key(previous, "order_id"))
    cols = schemas.ORDER_COLUMNS
    return updated.select(*cols).unionByName(kept.select(*cols)).unionByName(numbered.select(*cols))
