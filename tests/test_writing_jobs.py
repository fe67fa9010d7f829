"""Jobs that write: archiving, deleting, refusing, the fact history and the quarantine table; and messages out of order."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from partledger import schemas
from partledger.operators import recovery
from partledger.operators.components import component_roots
from partledger.operators.history import order_moments
from partledger.plans import maintenance, versions
from partledger.sources.messages import classify_messages
from partledger.streaming import alerts

DAY = dt.datetime(2025, 1, 1)


def _fact(order_id, uuid, status_date):
    return (order_id, uuid, None, None, 1, False, None, None, "SHIPPED", status_date)


def test_archived_orders_and_reused_ids_are_each_in_one_place(spark, scratch_dir):
    def archive(rows):
        facts = spark.createDataFrame(rows, schemas.ORDER_FACTS)
        _, live = maintenance.archive_old_orders(spark, facts, f"{scratch_dir}/cold", f"{scratch_dir}/live", "2025-01-01 00:00:00")
        cold = spark.read.parquet(f"{scratch_dir}/cold/orders")
        return sorted(r[0] for r in cold.select("supplier_uuid").collect()), sorted(r[0] for r in live.select("supplier_uuid").collect())

    old, new = DAY - dt.timedelta(days=800), DAY
    assert archive([_fact(1, "a", old), _fact(2, "b", new), _fact(3, "c", None)]) == (["a"], ["b", "c"])
    # Order d takes the number that a had.
    assert archive([_fact(1, "d", new), _fact(2, "b", new)]) == (["a"], ["b", "d"])
    assert archive([_fact(1, "d", old), _fact(1, "a", old), _fact(2, "b", new)]) == (["a", "d"], ["b"])


def test_deleting_nothing_changes_nothing(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/order_facts.parquet")
    assert maintenance.delete_components_job(spark, small_dir).exceptAll(before).count() == 0
    name = spark.read.parquet(f"{small_dir}/known_components.parquet").first()
    after = maintenance.delete_components_job(spark, small_dir, [name["component_name"], "no such part"])
    assert after.count() == before.count()
    assert after.where(F.col("component_id") == name["component_id"]).count() == 0


def test_deleted_parts_leave_orders_and_users_of_orders_stay(spark, small_dir):
    facts = spark.read.parquet(f"{small_dir}/order_facts.parquet")
    parts = spark.read.parquet(f"{small_dir}/known_parts.parquet")
    part = parts.join(facts, "part_id", "left_semi").where("part_no is not null").first()
    after = maintenance.delete_parts_job(spark, small_dir, [(part["manufacturer_id"], part["part_no"]), (-1, None)])
    assert after.count() == facts.count() and after.where(F.col("part_id") == part["part_id"]).count() == 0
    assert facts.exceptAll(after).where(F.col("part_id") != part["part_id"]).count() == 0

    users = spark.read.parquet(f"{small_dir}/known_users.parquet").withColumnRenamed("user_id", "ordered_by")
    busy = users.join(facts, "ordered_by", "left_semi").first()["user_name"]
    with pytest.raises(maintenance.RuleViolation, match=busy):
        maintenance.delete_users_job(spark, small_dir, [busy])
    assert maintenance.delete_users_job(spark, small_dir, []).count() == users.count()
    left = maintenance.delete_users_job(spark, small_dir).withColumnRenamed("user_id", "ordered_by")
    assert 0 < users.exceptAll(left.select(*users.columns)).where(F.col("user_name").rlike("[^a-z]")).count() == users.count() - left.count()
    idle = users.join(facts, "ordered_by", "left_anti").first()
    if idle:
        assert maintenance.delete_users_job(spark, small_dir, [idle["user_name"]]).count() == users.count() - 1


def test_readers_see_one_version_until_the_next_is_committed(spark, small_dir, scratch_dir):
    assert versions.current_tables(spark, scratch_dir) == {}
    assert versions.ensure_tables(spark, scratch_dir) == ["components", "parts", "users", "orders"]
    assert {n: (t.count(), t.schema) for n, t in versions.current_tables(spark, scratch_dir).items()} == {
        n: (0, s) for n, s in versions.TABLES.items()}
    feeds = [f"{small_dir}/{name}.parquet" for name in ("status_log", "order_messages")]
    counts = {r["table_name"]: r["row_count"] for r in maintenance.refresh_warehouse(spark, *feeds, scratch_dir).counts.collect()}
    loaded = versions.current_tables(spark, scratch_dir)
    assert all(t.count() == counts[n] == spark.table(n).count() > 0 for n, t in loaded.items())
    # A load that stops before its commit changes nothing for readers.
    spark.range(1).write.parquet(f"{scratch_dir}/versions/unfinished/components")
    assert versions.current_tables(spark, scratch_dir)["components"].count() == counts["components"]
    versions.empty_tables(spark, scratch_dir)
    assert all(spark.table(n).count() == 0 for n in counts) and loaded["orders"].count() == counts["orders"]


def test_a_refused_load_keeps_every_offender(spark):
    found = spark.range(50).select(F.lit("unique").alias("rule"), F.col("id").cast("string").alias("detail"))
    with pytest.raises(maintenance.RuleViolation, match="50 violations") as error:
        maintenance._raise_if_any(found, "test")
    folder = str(error.value).split("all in ")[1].split(": unique")[0]
    assert spark.read.parquet(folder).count() == 50


def test_long_chains_are_one_component(spark):
    links = spark.range(700).select(F.format_string("n%05d", (F.col("id") * 389) % 700).alias("src"),
                                    F.format_string("n%05d", ((F.col("id") + 1) * 389) % 700).alias("dst")).where("src <> dst").limit(699)
    found = component_roots(links)
    assert found.select("root").distinct().collect() == [("n00000",)] and found.count() == 699


def test_recovered_and_relinked_orders(spark):
    nil = schemas.NIL_UUID
    rows = [(False, "AB", "PENDING", DAY, "pump", "S", 1, 2, 3, "ada.park"), (True, "ab", "ORDERED", DAY, "pump", None, 1, 2, 4, "bo.li"),
            (False, "ab", "RECEIVED", DAY, "x", "x", 9, 9, 9, "x"), (False, nil, "ORDERED", DAY, "pump", "S", 1, 2, 3, None)]
    events = spark.createDataFrame(rows, "comp_priority boolean, order_uuid string, status string, status_date timestamp_ntz, component_name string, "
                                   "system_name string, manufacturer_id long, part_no long, serial_no long, ordered_by string")
    r = recovery.recover_orders(events).collect()
    assert [tuple(x) for x in r] == [("ab", "pump", "S", 1, 2, None, None, True, DAY, "RECEIVED", DAY, ["ordered_by", "serial_no"])]
    owned = events.where("status <> 'RECEIVED'")
    assert [tuple(x) for x in recovery.relink_lost_updates(events, owned).collect()] == [(1, 2, 3, "ORDERED", DAY, 1, "ab")]


def test_many_updates_in_one_hour_follow_each_other(spark):
    events = spark.range(5000).select(F.lit(False).alias("comp_priority"), F.lit("busy").alias("order_uuid"), F.lit("SHIPPED").alias("status"),
                                      (F.lit("2025-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id") / 4)).alias("status_date"))
    moments = order_moments(events)
    assert moments.where("valid_to is null").count() == 1
    assert moments.where("valid_to > valid_from").count() == 4999


def _payload(uuid, status="SHIPPED", when="01-02-2025 10:00:00", **details):
    return json.dumps({"order_uuid": uuid, "datetime": when, "status": status, **({"details": details} if details else {})})


def test_only_whole_and_exact_messages_are_valid(spark):
    good = _payload("u", "ORDERED", manufacturer_id=17.0, part_number=5)
    cases = {good: None, f" {good}\n": None, good + " junk": "not_json", good + good: "not_json", f"{good},{good}": "not_json", f"[{good}]": "not_json",
             "": "not_json", _payload("u", when="01-02-2025 10:00:60"): "bad_datetime", _payload("u", when="01-02-2025 10:00:00\n"): "bad_datetime",
             good.replace("17.0", "17.00000000001"): "bad_number", good.replace("17.0", "1.7e1"): None, good.replace("17.0", "17.5"): "bad_number"}
    table = spark.createDataFrame([(i, DAY, p) for i, p in enumerate(cases)], schemas.ORDER_MESSAGES)
    assert {r["payload"]: r["reason"] for r in classify_messages(table).collect()} == cases


def _feed(spark, folder, rounds):
    """One file per round, so that every round is a micro-batch of its own."""
    n = 0
    for i, payloads in enumerate(rounds):
        rows = [(offset, DAY, p) for offset, p in payloads]
        spark.createDataFrame(rows, schemas.ORDER_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
        n += len(rows)
        yield i


def test_a_late_receipt_clears_the_alert(spark, scratch_dir):
    folder, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    rounds = [[(1, _payload("a")), (2, _payload("b"))], [(3, _payload("c", when="06-01-2025 00:00:00"))], [(4, _payload("a", "RECEIVED", "01-05-2025 00:00:00"))]]
    found = []
    for _ in _feed(spark, folder, rounds):
        found.append(sorted(r["order_uuid"] for r in alerts.stream_stuck_alerts(spark, folder, out).collect()))
    assert found == [[], ["a", "b"], ["b"]]
