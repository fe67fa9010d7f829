"""The end-to-end example: a few batch rows and messages through the whole load.

All rows and messages here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from partledger import schemas
from partledger.operators import quality
from partledger.plans.warehouse import Inputs, WarehouseLoad


def day(d):
    return dt.datetime(2025, 1, d)


BATCH = [
    ("b1", "Fuel Pump", "HYDRAULIC", 1, 10, 100, "PENDING", day(1), "Park, Ada"),
    ("b1", "FUEL_PUMP", "HYDRAULIC", 1, 10, 100, "ORDERED", day(2), None),
    ("b1", "fuel-pump", "HYDRAULIC", 1, 10, 100, "RECEIVED", day(5), "junk"),
    ("b2", "Relay", "NAVIGATION", 2, 10, 200, "PENDING", day(3), "Bo Lund"),
    ("b3", "Relay", "NAVIGATION", 2, 10, 300, "ORDERED", day(4), None),
    ("b4", "Gear Box", "TRANSMISSION", 3, 30, 400, "RECEIVED", day(6), None),
]

MESSAGES = [
    {"order_uuid": "s1", "datetime": "12-31-2024 00:00:00", "status": "ORDERED",
     "details": {"component_name": "RELAY", "system_name": "ELECTRICAL", "manufacturer_id": 2,
                 "part_number": 10, "serial_number": 500, "ordered_by": "Ada Park"}},
    {"order_uuid": "s1", "datetime": "01-02-2025 00:00:00", "status": "SHIPPED"},
    {"order_uuid": "s2", "datetime": "01-03-2025 00:00:00", "status": "SHIPPED"},
]


def build(spark, batch=BATCH, messages=MESSAGES):
    log = spark.createDataFrame(batch, schemas.STATUS_LOG)
    msgs = spark.createDataFrame([(i, day(7), json.dumps(m)) for i, m in enumerate(messages)], schemas.ORDER_MESSAGES)
    empty = [spark.createDataFrame([], s) for s in (schemas.COMPONENTS, schemas.KNOWN_PARTS, schemas.USERS,
                                                    schemas.ORDER_FACTS)]
    return WarehouseLoad(Inputs(log, msgs, *empty))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_dimensions(spark):
    load = build(spark)
    assert rows(load.components.table, "component_id", "component_name", "system_name") == [
        (1, "fuel_pump", "HYDRAULIC"), (2, "gear_box", "TRANSMISSION"), (3, "relay", "ELECTRICAL")]
    assert rows(load.parts.table, "part_id", "manufacturer_id", "part_no") == [(1, 1, 10), (2, 2, 10), (3, 3, 30)]
    assert rows(load.users.table, "user_id", "user_name") == [(1, "ada.park"), (2, "bo.lund"), (3, "junk")]


def test_fact_and_view(spark):
    load = build(spark)
    fact = rows(load.orders, "order_id", "supplier_uuid", "component_id", "part_id", "serial_no", "comp_priority",
                "order_date", "ordered_by", "status", "status_date")
    assert fact == [
        (1, "b1", 1, 1, 100, False, day(2), 1, "RECEIVED", day(5)),
        (2, "b2", 3, 2, 200, False, None, 2, "PENDING", day(3)),
        (3, "b3", 3, 2, 300, False, day(4), None, "ORDERED", day(4)),
        (4, "s1", 3, 2, 500, True, dt.datetime(2024, 12, 31), 1, "SHIPPED", day(2)),
    ]
    assert rows(load.legacy_view, "order_uuid") == [("b1",), ("b2",), ("s1",)]
    audits = rows(quality.audit_warehouse(load.orders, load.components.table, load.parts.table, load.users.table),
                  "audit", "supplier_uuid")
    assert audits == [("order_date", "b2"), ("user", "b3")]
    coverage = rows(quality.audit_coverage(load.events, load.components.table, load.parts.table,
                                           load.users.table, load.orders), "kind", "source_key")
    assert coverage == [("order", "b4"), ("order", "s2")]


def _conflict_counts(load):
    return {(r["comp_priority"], r["order_uuid"]): (r["attribute_tuples"], r["ordered_rows"], r["requesters"],
                                                    r["latest_rows"], r["in_both_feeds"])
            for r in load.conflicts.collect()}


@pytest.mark.parametrize("change, key, counts", [
    (lambda b: b + [("b3", "Relay", "NAVIGATION", 2, 10, 300, "SHIPPED", day(4), None)],
     (False, "b3"), (1, 1, 0, 2, False)),
    (lambda b: b + [BATCH[1]], (False, "b1"), (1, 2, 1, 1, False)),
    (lambda b: [BATCH[0], BATCH[1][:8] + ("Bo Lund",)] + b[2:], (False, "b1"), (1, 1, 2, 1, False)),
    (lambda b: [BATCH[0], BATCH[1][:5] + (None,) + BATCH[1][6:]] + b[2:], (False, "b1"), (2, 1, 1, 1, False)),
])
def test_ambiguous_histories_are_held_back(spark, change, key, counts):
    load = build(spark, batch=change(list(BATCH)))
    conflicts = _conflict_counts(load)
    assert conflicts[key] == counts
    assert key[1] not in {r["supplier_uuid"] for r in load.orders.collect()}


def test_order_in_both_feeds_is_left_out(spark):
    messages = [dict(MESSAGES[0], order_uuid="b1"), MESSAGES[1], MESSAGES[2]]
    load = build(spark, messages=messages)
    conflicts = _conflict_counts(load)
    assert conflicts[(False, "b1")][4] and conflicts[(True, "b1")][4]
    assert "b1" not in {r["supplier_uuid"] for r in load.orders.collect()}


def test_later_pending_wins_and_keeps_order_date(spark):
    load = build(spark, batch=BATCH + [("b3", "Relay", "NAVIGATION", 2, 10, 300, "PENDING", day(9), None)])
    b3 = [r for r in load.orders.collect() if r["supplier_uuid"] == "b3"][0]
    assert (b3["status"], b3["status_date"], b3["order_date"]) == ("PENDING", day(9), day(4))


def test_null_part_number_enters_parts_and_never_matches(spark):
    batch = [r if r[0] != "b2" else r[:4] + (None,) + r[5:] for r in BATCH]
    load = build(spark, batch=batch)
    assert (2, None) in rows(load.parts.table, "manufacturer_id", "part_no")
    b2 = [r for r in load.orders.collect() if r["supplier_uuid"] == "b2"][0]
    assert b2["part_id"] is None


def test_conflicting_component_system_is_quarantined(spark):
    batch = [r if not (r[0] == "b1" and r[6] == "PENDING") else r[:2] + ("ELECTRICAL",) + r[3:] for r in BATCH]
    load = build(spark, batch=batch)
    assert "fuel_pump" not in {r["component_name"] for r in load.components.table.collect()}
    assert [(r["member"], r["reason"]) for r in load.components.quarantine.collect()] == [
        ("fuel_pump", "system_conflict")]


def test_long_requester_is_quarantined(spark):
    batch = [r if r[0] != "b2" else r[:8] + ("Abcdefghijklmnopqrstuvwxyzabcdefg",) for r in BATCH]
    load = build(spark, batch=batch)
    assert [r["reason"] for r in load.users.quarantine.collect()] == ["too_long"]


def test_keys_are_repeatable(spark):
    first = rows(build(spark).orders, "order_id", "supplier_uuid")
    shuffled = build(spark, batch=list(reversed(BATCH)), messages=list(reversed(MESSAGES)))
    assert rows(shuffled.orders, "order_id", "supplier_uuid") == first


def test_order_whose_other_feed_has_an_unfit_serial_number_loads(spark):
    batch = BATCH + [("s1", "Relay", "NAVIGATION", 2, 10, 1 << 40, "PENDING", day(3), None)]
    load = build(spark, batch=batch)
    assert [r["comp_priority"] for r in load.orders.collect() if r["supplier_uuid"] == "s1"] == [True]
    assert (False, "s1") not in _conflict_counts(load)
