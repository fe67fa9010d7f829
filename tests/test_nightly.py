"""Incremental loads against builds from all rows, and the changes that they pass on."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from partledger import schemas
from partledger.plans import nightly, versions, view_changes
from partledger.plans.warehouse import Inputs, WarehouseLoad, legacy_view

DAY = dt.datetime(2025, 1, 1)


def _feeds(draw):
    """Made-up updates of few orders, so that many become ambiguous, or clear again never."""
    log = [(draw.choice(["a", "b", "c", "d", "e", "f", "g", "h", None]), draw.choice(["Pump", "pump", "valve"]), draw.choice(["NAVIGATION"] * 9 + [None]),
            1, draw.choice([5, 5, 5, None]), draw.choice([7] * 9 + [1 << 40]), draw.choice(["PENDING", "ORDERED", "SHIPPED", "RECEIVED", None]),
            DAY + dt.timedelta(hours=draw.randrange(200)), draw.choice([None, None, "Ada Park", "x" * 40])) for _ in range(7)]
    said = [{"order_uuid": draw.choice("ghijk"), "status": draw.choice(["ORDERED", "SHIPPED"]), "datetime": f"01-{draw.randint(1, 28):02} 10:00:00".replace(" ", "-2025 "),
             "details": {"component_name": draw.choice(["valve", "Pipe"]), "system_name": "HYDRAULIC", "manufacturer_id": 1, "part_number": 5,
                         "serial_number": 7, "ordered_by": "Bo Li"}} for _ in range(4)]
    return log, [json.dumps(m) for m in said]


def _fact(orders, components, parts, users):
    """Fact rows by order, with members in place of their keys."""
    told = (orders.join(components.select("component_id", "component_name"), "component_id", "left").join(parts, "part_id", "left")
            .join(users.select(F.col("user_id").alias("ordered_by"), "user_name"), "ordered_by", "left"))
    return {r["supplier_uuid"]: tuple(r) for r in told.select(
        "supplier_uuid", "comp_priority", "order_date", "user_name", "status", "status_date", "component_name", "manufacturer_id",
        "part_no", "serial_no").collect()}


def test_loads_of_new_rows_equal_builds_from_all_rows(spark, scratch_dir):
    draw = random.Random(8)
    known = [spark.createDataFrame(rows, schema) for rows, schema in (
        ([(4, "pump", "NAVIGATION")], schemas.COMPONENTS), ([(2, 1, None)], schemas.KNOWN_PARTS), ([(1, "ada.park"), (9, "x" * 40)], schemas.USERS))]
    nightly.start_warehouse(spark, scratch_dir, *known)
    log, messages, before, keys = [], [], {}, {}
    for night in range(3):
        new_log, payloads = _feeds(draw)
        again = [payload for _, _, payload in messages[:1]]  # the queue delivers an old message once more
        new_messages = [(len(messages) + i, DAY, p) for i, p in enumerate(payloads + again)]
        log, messages = log + new_log, messages + new_messages
        changes = nightly.load_new_rows(spark, scratch_dir, f"night {night}", spark.createDataFrame(new_log, schemas.STATUS_LOG),
                                        spark.createDataFrame(new_messages, schemas.ORDER_MESSAGES))
        tables = versions.current_tables(spark, scratch_dir)
        whole = WarehouseLoad(Inputs(spark.createDataFrame(log, schemas.STATUS_LOG), spark.createDataFrame(messages, schemas.ORDER_MESSAGES),
                                     *known, None), materialize=True)
        after = _fact(*[tables[n] for n in ("orders", "components", "parts", "users")])
        assert after == _fact(whole.orders, whole.components.table, whole.parts.table, whole.users.table)
        assert all(tables[n].count() == getattr(whole, n).table.count() for n in ("parts", "users"))
        differ = {u for u in before.keys() | after.keys() if before.get(u, ())[:6] != after.get(u, ())[:6]}
        assert {r["supplier_uuid"]: r["change"] for r in changes.collect()} == {
            u: "insert" if u not in before else "delete" if u not in after else "update" for u in differ}
        now = {r["supplier_uuid"]: r["order_id"] for r in tables["orders"].collect()}
        assert all(now[u] == keys[u] for u in now.keys() & keys.keys()) and len(set(now.values())) == len(now)
        before, keys = after, now
    record = versions.current_record(spark, scratch_dir)["number"]
    repeated = nightly.load_new_rows(spark, scratch_dir, "night 2", spark.createDataFrame([], schemas.STATUS_LOG),
                                     spark.createDataFrame([], schemas.ORDER_MESSAGES))
    assert repeated.count() == changes.count() and versions.current_record(spark, scratch_dir)["number"] == record


def test_view_changes_lead_from_the_old_view_to_the_new(spark, scratch_dir):
    def tables(users, orders):
        return {"components": spark.createDataFrame([(1, "pump", "NAVIGATION")], schemas.COMPONENTS),
                "parts": spark.createDataFrame([(1, 5, 6)], schemas.KNOWN_PARTS), "users": spark.createDataFrame(users, schemas.USERS),
                "orders": spark.createDataFrame([(i, u, 1, 1, 3, False, None, by, s, None) for i, u, by, s in orders], schemas.ORDER_FACTS)}

    old = tables([(1, "ada"), (2, "bo")], [(1, "a", 1, "PENDING"), (2, "b", 2, "PENDING"), (3, "c", 3, "PENDING"), (4, "d", 1, "PENDING"), (5, "d", 2, "LOST"), (6, "e", 1, None)])
    new = tables([(1, "ada"), (2, "bo.li"), (3, "cy")], [(1, "a", 1, "ORDERED"), (2, "b", 2, "PENDING"), (3, "c", 3, "PENDING"), (4, "d", 1, "PENDING"), (6, "e", None, None)])
    versions.commit(spark, scratch_dir, versions.write_tables(scratch_dir, old)[0])
    changes = view_changes.update_legacy_view(spark, scratch_dir, new)
    assert sorted((r["order_uuid"], r["change"], r["ordered_by"], r["status"]) for r in changes.collect()) == [
        ("a", "update", "ada", "ORDERED"), ("b", "update", "bo.li", "PENDING"), ("c", "insert", "cy", "PENDING"), ("e", "delete", "ada", None)]
    assert versions.legacy_view(spark).count() == legacy_view(new["orders"], new["components"], new["parts"], new["users"]).count() == 4
    assert view_changes.update_legacy_view(spark, scratch_dir, new).count() == 0
