"""Properties: key numbering, partitioning and row-order invariance, repeatable loads."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from partledger.operators.keys import assign_keys
from partledger.plans.warehouse import Inputs, WarehouseLoad
from partledger.sources.tables import read_table


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_assign_keys_equals_row_number(spark):
    names = spark.range(0, 5000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"))
    keyed = assign_keys(names.repartition(7), [F.col("name").asc()], "key", start=11, num_partitions=5)
    expected = names.select("name", (F.row_number().over(Window.orderBy("name")) + 10).alias("key"))
    assert _rows(keyed, ["name", "key"]) == _rows(expected, ["name", "key"])


def test_fact_ignores_partitioning_and_row_order(spark, small_dir):
    inputs = Inputs.from_folder(spark, small_dir)
    base = WarehouseLoad(inputs).orders
    shuffled = Inputs(inputs.status_log.repartition(13).orderBy(F.rand(3)),
                      inputs.order_messages.repartition(5).orderBy(F.rand(5)),
                      inputs.known_components, inputs.known_parts, inputs.known_users, inputs.order_facts)
    again = WarehouseLoad(shuffled).orders
    cols = base.columns
    assert _rows(again, cols) == _rows(base, cols)


def test_loading_the_same_feeds_twice_adds_nothing(spark, small_dir):
    inputs = Inputs.from_folder(spark, small_dir)
    first = WarehouseLoad(inputs)
    components, parts, users = first.components.table, first.parts.table, first.users.table
    second = WarehouseLoad(Inputs(inputs.status_log, inputs.order_messages, components, parts, users,
                                  inputs.order_facts))
    assert second.components.added.count() == 0
    assert second.users.added.count() == 0
    # A part number that is null never equals anything, so only those pairs are added again.
    assert second.parts.added.where(F.col("part_no").isNotNull()).count() == 0
    assert _rows(second.components.table, ["component_id", "component_name"]) == _rows(
        components, ["component_id", "component_name"])


def test_existing_keys_never_change(spark, small_dir):
    load = WarehouseLoad(Inputs.from_folder(spark, small_dir))
    known = read_table(spark, small_dir, "known_users")
    built = load.users.table
    assert known.join(built, ["user_id", "user_name"], "left_anti").count() == 0
    top = known.agg(F.max("user_id")).first()[0]
    assert load.users.added.where(F.col("user_id") <= top).count() == 0


def test_refresh_twice_writes_identical_tables(spark, small_dir):
    tables = Inputs.from_folder(spark, small_dir)
    feeds = Inputs.first_load(tables.status_log, tables.order_messages)
    a = WarehouseLoad(feeds, materialize=True)
    b = WarehouseLoad(feeds, materialize=True)
    for pick in (lambda w: w.orders, lambda w: w.components.table, lambda w: w.users.table, lambda w: w.parts.table):
        assert _rows(pick(a), pick(a).columns) == _rows(pick(b), pick(b).columns)


def test_hot_order_key_does_not_change_the_timeline(spark, small_dir):
    """A sentinel key holding many rows gives the same intervals as a plain window would."""
    from partledger.operators.history import order_status_timeline

    events = WarehouseLoad(Inputs.from_folder(spark, small_dir)).events
    timeline = order_status_timeline(events)
    distinct = (events.where(F.col("order_uuid").isNotNull() & F.col("status").isNotNull()
                             & F.col("status_date").isNotNull())
                .select("comp_priority", "order_uuid", "status", F.col("status_date").alias("valid_from")).distinct())
    dates = distinct.select("comp_priority", "order_uuid", "valid_from").distinct().withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("comp_priority", "order_uuid").orderBy("valid_from")))
    expected = distinct.join(dates, ["comp_priority", "order_uuid", "valid_from"])
    cols = ["comp_priority", "order_uuid", "status", "valid_from", "valid_to"]
    assert _rows(timeline, cols) == _rows(expected, cols)
