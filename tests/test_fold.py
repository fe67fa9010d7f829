"""Orders are folded where their events lie, with the same result as by partial sums."""

from __future__ import annotations

import datetime as dt
import random

from partledger.operators import fold

EVENTS = ("comp_priority boolean, order_uuid string, status string, status_date timestamp_ntz, component_name string, "
          "manufacturer_id long, part_no long, serial_no long, ordered_by string")


def test_events_of_an_order_are_moved_once(spark):
    draw = random.Random(3)
    # Made-up events: half of them belong to one order, some to none.
    rows = [(draw.random() < 0.4, draw.choice(["nil", None, *[f"u{i}" for i in range(90)]] + ["nil"] * 90), draw.choice(["ORDERED", "SHIPPED", "RECEIVED", None]),
             draw.choice([None, dt.datetime(2025, 1, draw.randint(1, 28))]), "pump", 1, draw.choice([5, 5, 5, None]), 7, draw.choice([None, "ada.park"]))
            for _ in range(600)]
    events = spark.createDataFrame(rows, EVENTS)
    plain = fold.mark_cross_feed(fold.fold_orders(events, None))
    assert sorted(map(str, fold.fold_feeds(events, None).collect())) == sorted(map(str, plain.collect()))
    assert fold.fold_feeds(events.limit(0), None).count() == 0
    dealt = fold.mark_cross_feed(fold.fold_orders(events.repartition("order_uuid"), None))
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_uuid" in plan and "hashpartitioning(comp_priority" not in plan


def test_all_that_is_read_of_an_order_is_dealt_once(spark):
    draw = random.Random(5)
    names = ["ada.park", "bo.lind", "cy.moss", "no.user", None]
    # Made-up events of orders with several tuples, requesters and rows at one time.
    rows = [(draw.random() < 0.4, f"u{draw.randint(1, 120)}", draw.choice(["ORDERED", "SHIPPED", "RECEIVED", None]),
             draw.choice([None, dt.datetime(2025, 1, draw.randint(1, 4))]), draw.choice(["pump", None]), draw.choice([1, None]),
             draw.choice([5, 6, None]), 7, draw.choice(names)) for _ in range(500)]
    events = spark.createDataFrame(rows, EVENTS)
    # One name is shared by two users, one user has no key, and one has no name.
    users = spark.createDataFrame([(1, "ada.park"), (2, "ada.park"), (None, "bo.lind"), (4, "cy.moss"), (5, None)], "user_id long, user_name string")
    folded = fold.fold_feeds(events, users)
    assert folded._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    plain = fold.mark_cross_feed(fold.fold_orders(events, users))
    assert folded.schema == plain.schema
    assert sorted(map(str, folded.collect())) == sorted(map(str, plain.collect()))
