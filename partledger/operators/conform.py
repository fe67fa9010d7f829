"""Conform both feeds to one event schema.

Every later operator (folds, history, audits) reads this one shape, so the two
feeds share one code path instead of two copies of each rule::

    comp_priority  false for the status log, true for priority messages
    order_uuid, status, status_date, component_name (cleaned), system_name,
    manufacturer_id, part_no, serial_no, ordered_by (cleaned), raw_ordered_by

Repeated rows are kept: the result is a bag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.cleaning import clean_component_name, clean_person_name

EVENT_COLUMNS = [
    "comp_priority", "order_uuid", "status", "status_date", "component_name", "system_name",
    "manufacturer_id", "part_no", "serial_no", "ordered_by", "raw_ordered_by",
]


def conform_status_log(status_log: DataFrame) -> DataFrame:
    """Status-log rows in the event schema (priority false)."""
    return status_log.select(
        F.lit(False).alias("comp_priority"),
        "order_uuid", "status", "status_date",
        clean_component_name("component_name").alias("component_name"),
        "system_name", "manufacturer_id", "part_no", "serial_no",
        clean_person_name("ordered_by").alias("ordered_by"),
        F.col("ordered_by").alias("raw_ordered_by"),
    )


def conform_messages(staged: DataFrame) -> DataFrame:
    """Staged message rows in the event schema (priority true)."""
    return staged.select(
        F.lit(True).alias("comp_priority"),
        "order_uuid", "status",
        F.col("status_time").alias("status_date"),
        clean_component_name("component_name").alias("component_name"),
        "system_name", "manufacturer_id",
        F.col("part_number").alias("part_no"),
        F.col("serial_number").alias("serial_no"),
        clean_person_name("ordered_by").alias("ordered_by"),
        F.col("ordered_by").alias("raw_ordered_by"),
    )


def conform_order_events(status_log: DataFrame, staged_messages: DataFrame) -> DataFrame:
    """Bag union of both feeds in the event schema."""
    return conform_status_log(status_log).unionByName(conform_messages(staged_messages))
