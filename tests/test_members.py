"""Restoring a backup, purging members and merging users, on small tables with repeats and nulls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partledger import schemas
from partledger.plans import maintenance, members, versions
from partledger.sources.staging import bag_equal


def _order(order_id, uuid, part=None, user=None):
    return (order_id, uuid, None, part, 1, False, None, user, "SHIPPED", None)


def _warehouse(spark, root, parts, users, orders):
    tables = {"components": ([], schemas.COMPONENTS), "parts": (parts, schemas.KNOWN_PARTS), "users": (users, schemas.USERS),
              "orders": (orders, schemas.ORDER_FACTS)}
    folders, _ = versions.write_tables(root, {n: spark.createDataFrame(r, s) for n, (r, s) in tables.items()})
    versions.commit(spark, root, folders)
    return root


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_restoring_twice_equals_restoring_once(spark, scratch_dir):
    backup, root = f"{scratch_dir}/backup", f"{scratch_dir}/warehouse"
    tables = {"known_components": spark.createDataFrame([(7, "pump", None), (7, "pump", None)], schemas.COMPONENTS),
              "known_parts": spark.createDataFrame([], schemas.KNOWN_PARTS),
              "known_users": spark.createDataFrame([(3, None)], schemas.USERS),
              "order_facts": spark.createDataFrame([_order(9, "a"), _order(4, "b", 1, 3)], schemas.ORDER_FACTS)}
    maintenance.export_snapshot(spark, tables, backup)
    versions.ensure_tables(spark, root)  # tables with other contents and column types
    for _ in range(2):
        assert _rows(members.restore_warehouse(spark, backup, root), "*") == [
            ("components", 2, 8), ("orders", 2, 10), ("parts", 0, 1), ("users", 1, 4)]
        for name, (source, _) in members.BACKED_UP.items():
            assert bag_equal(tables[source], versions.current_tables(spark, root)[name]).first()["equal"]
            assert spark.table(name).count() == tables[source].count()


def test_an_incomplete_backup_changes_nothing(spark, scratch_dir):
    root = _warehouse(spark, f"{scratch_dir}/warehouse", [], [(1, "ada.park")], [])
    backup = f"{scratch_dir}/backup"
    users = spark.createDataFrame([(1, "x"), (2, "y")], schemas.USERS)
    some = {"known_components": spark.createDataFrame([], schemas.COMPONENTS), "known_users": users,
            "known_parts": spark.createDataFrame([], schemas.KNOWN_PARTS)}
    maintenance.export_snapshot(spark, some, backup)
    with pytest.raises(members.IncompleteBackup, match="order_facts"):
        members.restore_warehouse(spark, backup, root)
    maintenance.export_snapshot(spark, {**some, "order_facts": spark.createDataFrame([], schemas.ORDER_FACTS)}, backup)
    users.limit(1).write.mode("overwrite").parquet(f"{backup}/known_users.parquet")
    with pytest.raises(members.IncompleteBackup, match="known_users"):
        members.restore_warehouse(spark, backup, root)
    assert _rows(versions.current_tables(spark, root)["users"], "user_name") == [("ada.park",)]


def test_purged_parts_leave_orders_and_users_of_orders_stay(spark, scratch_dir):
    root = _warehouse(spark, scratch_dir, [(1, 5, None), (2, None, 6), (3, 5, 6)], [(1, "#n/a"), (2, "??"), (3, "zoë.berg"), (4, None)],
                      [_order(1, "a", 1, 1), _order(2, "b", 1, 1), _order(3, "c", 3, 3), _order(4, "d")])
    assert _rows(members.purge_invalid_members(spark, root), "*") == [
        ("part", 1, "deleted", 2), ("part", 2, "deleted", 0), ("user", 1, "refused", 2), ("user", 2, "deleted", 0)]
    left = versions.current_tables(spark, root)
    assert _rows(left["parts"], "part_id") == [(3,)] and _rows(left["users"], "user_id") == [(1,), (3,), (4,)]
    assert _rows(left["orders"], "order_id", "part_id", "ordered_by") == [(1, None, 1), (2, None, 1), (3, 3, 3), (4, None, None)]
    chosen = spark.createDataFrame([(3,), (99,)], "part_id long"), spark.createDataFrame([(4,), (99,)], "user_id long")
    assert _rows(members.purge_invalid_members(spark, root, *chosen), "*") == [("part", 3, "deleted", 1), ("user", 4, "deleted", 0)]


def test_merged_users_hand_over_their_orders(spark, scratch_dir):
    users = [(1, "van dyke.mary"), (2, "mary.van.dyke"), (3, "ada.park"), (4, "a.park"), (5, "ada.parks"), (6, "??"), (7, "??"), (8, None)]
    root = _warehouse(spark, scratch_dir, [], users, [_order(1, "a", user=2), _order(2, "b", user=2), _order(3, "c", user=5), _order(4, "d")])
    assert _rows(members.merge_users(spark, root), "*") == [(2, "mary.van.dyke", 1, "van dyke.mary", 2)]
    assert members.merge_users(spark, root).count() == 0
    pairs = spark.createDataFrame([("ada.park", "a.park"), ("ada.parks", "a.park"), ("ada.park", "nobody")], "one string, other string")
    assert _rows(members.merge_users(spark, root, pairs), "user_id", "kept_id", "moved_orders") == [(4, 3, 0), (5, 3, 1)]
    left = versions.current_tables(spark, root)
    assert _rows(left["orders"], "order_id", "ordered_by") == [(1, 1), (2, 1), (3, 3), (4, None)]
    assert left["orders"].join(left["users"], F.col("ordered_by") == F.col("user_id"), "left_anti").count() == 1


def test_published_view_is_the_one_that_a_refresh_counts(spark, small_dir, medium_dir, scratch_dir):
    shown = maintenance.publish_legacy_view(spark, medium_dir, f"{scratch_dir}/a").count()
    run = maintenance.refresh_warehouse(spark, *[f"{small_dir}/{n}.parquet" for n in ("status_log", "order_messages")], f"{scratch_dir}/b")
    counted = {r["table_name"]: r["row_count"] for r in run.counts.collect()}["legacy_data"]
    assert spark.newSession().table("legacy_data").count() == spark.table("legacy_data").count() == counted != shown
