"""Order analytics over the status timeline and the folded attributes.

All of these are aggregations (map-side partial, then shuffle by group) and
equi-joins whose keys include a time or a bucket; see :mod:`history` for how hot
order keys are kept out of single tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions.cleaning import days_between, hours_between, month_start
from partledger.operators.fold import ORDER_KEYS


def order_cycle_times(timeline: DataFrame) -> DataFrame:
    """Ordering-to-receipt time per order with one ORDERED time and at least one RECEIVED row."""
    per_order = timeline.groupBy(*ORDER_KEYS).agg(
        F.count_if(F.col("status") == "ORDERED").alias("ordered_times"),
        F.min(F.when(F.col("status") == "ORDERED", F.col("valid_from"))).alias("ordered_at"),
        F.min(F.when(F.col("status") == "RECEIVED", F.col("valid_from"))).alias("received_at"))
    done = per_order.where((F.col("ordered_times") == 1) & F.col("received_at").isNotNull())
    return done.select(*ORDER_KEYS, "ordered_at", "received_at",
                       days_between("received_at", "ordered_at").alias("cycle_days"))


def _per_status_pair(moments: DataFrame) -> DataFrame:
    """Closed intervals of orders that never have two statuses at one time, summed per order and status pair.

    Intervals are reduced to one row per order and pair before ambiguous orders are
    told apart, so an order with a large share of all updates moves only a few rows.
    """
    several = (F.size("statuses") > 1)
    pairs = moments.groupBy(*ORDER_KEYS, F.col("statuses")[0].alias("from_status"),
                            F.col("next_statuses")[0].alias("to_status")).agg(
        F.max(several).alias("several"), F.count("valid_to").alias("n"),
        F.sum(hours_between("valid_to", "valid_from")).alias("hours"))
    orders = pairs.groupBy(*ORDER_KEYS).agg(
        F.max("several").alias("several"), F.collect_list(F.struct("from_status", "to_status", "n", "hours")).alias("pairs"))
    return orders.where(~F.col("several")).select("comp_priority", F.inline("pairs")).where("n > 0")


def status_dwell_times(moments: DataFrame) -> DataFrame:
    """Mean hours spent in each status per feed, over unambiguous orders."""
    return _per_status_pair(moments).groupBy("comp_priority", F.col("from_status").alias("status")).agg(
        F.sum("n").alias("intervals"), (F.sum("hours") / F.sum("n")).alias("avg_dwell_hours"))


def status_transition_counts(moments: DataFrame) -> DataFrame:
    """How often each status follows each other status, per feed, over unambiguous orders."""
    return _per_status_pair(moments).groupBy("comp_priority", "from_status", "to_status").agg(
        F.sum("n").alias("transitions"))


def daily_open_backlog(timeline: DataFrame) -> DataFrame:
    """Orders open at the end of each day, per feed, every day of the timeline's span.

    An order's state only changes at its own times, so each order contributes a
    +1/-1 step on the days its end-of-day state flips; the per-day steps are
    summed and accumulated along the calendar. Per-order work is on one row per
    (order, day with updates), a number bounded by the calendar span.
    """
    at_time = timeline.groupBy(*ORDER_KEYS, "valid_from").agg(
        F.max((F.col("status") == "RECEIVED").cast("int")).alias("received"))
    per_day = at_time.groupBy(*ORDER_KEYS, F.to_date("valid_from").alias("day")).agg(
        F.max(F.struct("valid_from", "received")).alias("last"))
    state = per_day.select(*ORDER_KEYS, "day", (1 - F.col("last.received")).alias("open"))
    prev = F.lag("open", 1, 0).over(Window.partitionBy(*ORDER_KEYS).orderBy("day"))
    steps = state.withColumn("step", F.col("open") - prev).where(F.col("step") != 0)
    per_feed_day = steps.groupBy("comp_priority", "day").agg(F.sum("step").alias("step"))

    span = timeline.agg(F.to_date(F.min("valid_from")).alias("lo"), F.to_date(F.max("valid_from")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    calendar = days.select("day", F.explode(F.array(F.lit(False), F.lit(True))).alias("comp_priority"))
    filled = calendar.join(per_feed_day, ["comp_priority", "day"], "left").fillna(0, ["step"])
    running = Window.partitionBy("comp_priority").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("day", "comp_priority", F.sum("step").over(running).cast("bigint").alias("open_orders"))


def stuck_orders(timeline: DataFrame, as_of: Column | None = None, days: int = 30) -> DataFrame:
    """Orders whose last rows hold one status, not RECEIVED, older than ``as_of - days``.

    ``as_of`` defaults to the greatest valid_from of the timeline.
    """
    per_time = timeline.groupBy(*ORDER_KEYS, "valid_from").agg(
        F.count(F.lit(1)).alias("n"), F.min("status").alias("status"))
    last = per_time.groupBy(*ORDER_KEYS).agg(F.max(F.struct("valid_from", "n", "status")).alias("last"))
    if as_of is None:
        as_of = timeline.select(F.max("valid_from")).scalar()
    cutoff = as_of - F.make_interval(days=F.lit(days))
    stuck = last.where((F.col("last.n") == 1) & (F.col("last.status") != "RECEIVED")
                       & (F.col("last.valid_from") < cutoff))
    return stuck.select(*ORDER_KEYS, F.col("last.status").alias("status"),
                        F.col("last.valid_from").alias("status_date"))


def orders_per_month(milestones: DataFrame) -> DataFrame:
    """Orders placed per calendar month of their earliest ORDERED time, per feed."""
    first = (milestones.where(F.col("ordered_at").isNotNull())
             .groupBy(*ORDER_KEYS).agg(F.min("ordered_at").alias("ordered_at")))
    return first.groupBy("comp_priority", month_start("ordered_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"))


def requester_order_counts(requesters: DataFrame) -> DataFrame:
    """Orders per cleaned requester (an order naming two requesters counts for both)."""
    return requesters.groupBy("requester").agg(F.count(F.lit(1)).alias("orders"))


def top_components(attributes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cleaned component names held by the most orders; ties to the smaller name."""
    per_name = (attributes.where(F.col("component_name").isNotNull())
                .select("component_name", *ORDER_KEYS).distinct()
                .groupBy("component_name").agg(F.count(F.lit(1)).alias("orders")))
    top = per_name.orderBy(F.desc("orders"), F.asc("component_name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("orders"), F.asc("component_name")))
    return top.select(rank.cast("int").alias("rank"), "component_name", "orders")


def serial_reuse(attributes: DataFrame) -> DataFrame:
    """Physical parts (manufacturer, part number, serial) held by two or more orders."""
    triple = ["manufacturer_id", "part_no", "serial_no"]
    held = (attributes.where(F.col("manufacturer_id").isNotNull() & F.col("part_no").isNotNull()
                             & F.col("serial_no").isNotNull())
            .select(*triple, *ORDER_KEYS).distinct())
    counted = held.groupBy(*triple).agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= 2)


def single_tuple_orders(attributes: DataFrame) -> DataFrame:
    """Orders with exactly one attribute tuple, with that tuple."""
    fields = ["manufacturer_id", "part_no", "serial_no", "component_name"]
    per_order = attributes.groupBy(*ORDER_KEYS).agg(
        F.count(F.lit(1)).alias("tuples"), F.min(F.struct(*fields)).alias("t"))
    return per_order.where(F.col("tuples") == 1).select(*ORDER_KEYS, *[F.col(f"t.{f}").alias(f) for f in fields])


def manufacturer_lead_times(cycle_times: DataFrame, attributes: DataFrame) -> DataFrame:
    """Mean ordering-to-receipt days per manufacturer, over single-tuple orders."""
    orders = cycle_times.join(single_tuple_orders(attributes), ORDER_KEYS).where(
        F.col("manufacturer_id").isNotNull())
    return orders.groupBy("manufacturer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("cycle_days").alias("avg_cycle_days"))
