"""Declared schemas of the feeds, the staging tables and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

STATUS_LOG = T.StructType([
    T.StructField("order_uuid", T.StringType()),
    T.StructField("component_name", T.StringType()),
    T.StructField("system_name", T.StringType()),
    T.StructField("manufacturer_id", T.LongType()),
    T.StructField("part_no", T.LongType()),
    T.StructField("serial_no", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_date", T.TimestampNTZType()),
    T.StructField("ordered_by", T.StringType()),
])

ORDER_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# One staged row per detail record of a valid message.
STAGED_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("element", T.IntegerType()),
    T.StructField("order_uuid", T.StringType()),
    T.StructField("status_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("component_name", T.StringType()),
    T.StructField("system_name", T.StringType()),
    T.StructField("manufacturer_id", T.LongType()),
    T.StructField("part_number", T.LongType()),
    T.StructField("serial_number", T.LongType()),
    T.StructField("ordered_by", T.StringType()),
])

QUARANTINED_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("reason", T.StringType()),
])

COMPONENTS = T.StructType([
    T.StructField("component_id", T.LongType()),
    T.StructField("component_name", T.StringType()),
    T.StructField("system_name", T.StringType()),
])

PARTS = T.StructType([
    T.StructField("part_id", T.LongType()),
    T.StructField("manufacturer_id", T.IntegerType()),
    T.StructField("part_no", T.IntegerType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
])

# Previous-load snapshots as they are stored (integers widened to bigint).
KNOWN_PARTS = T.StructType([
    T.StructField("part_id", T.LongType()),
    T.StructField("manufacturer_id", T.LongType()),
    T.StructField("part_no", T.LongType()),
])

ORDER_FACTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("supplier_uuid", T.StringType()),
    T.StructField("component_id", T.LongType()),
    T.StructField("part_id", T.LongType()),
    T.StructField("serial_no", T.LongType()),
    T.StructField("comp_priority", T.BooleanType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("ordered_by", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_date", T.TimestampNTZType()),
])

# The order fact built by this package: serial numbers are 32-bit as in the warehouse DDL.
ORDERS = T.StructType([
    f if f.name != "serial_no" else T.StructField("serial_no", T.IntegerType())
    for f in ORDER_FACTS.fields
])

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
FACT_ROW_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]

CONFORMED_EVENTS = T.StructType([
    T.StructField("comp_priority", T.BooleanType()),
    T.StructField("order_uuid", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_date", T.TimestampNTZType()),
    T.StructField("component_name", T.StringType()),
    T.StructField("system_name", T.StringType()),
    T.StructField("manufacturer_id", T.LongType()),
    T.StructField("part_no", T.LongType()),
    T.StructField("serial_no", T.LongType()),
    T.StructField("ordered_by", T.StringType()),
    T.StructField("raw_ordered_by", T.StringType()),
])

# Column limits of the warehouse tables, in characters.
LENGTH_LIMITS = {
    "components.component_name": 64,
    "components.system_name": 64,
    "users.user_name": 32,
    "orders.supplier_uuid": 36,
    "orders.status": 16,
}

# Documented value lists (statuses in lifecycle order, then the four systems).
STATUSES = ["PENDING", "ORDERED", "SHIPPED", "RECEIVED"]
SYSTEMS = ["HYDRAULIC", "ELECTRICAL", "TRANSMISSION", "NAVIGATION"]

NIL_UUID = "00000000-0000-0000-0000-000000000000"
