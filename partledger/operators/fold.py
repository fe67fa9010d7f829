"""Fold each order's status history into one fact row (accumulating snapshot).

For one order in one feed the fact row needs four things, each read from the
order's conformed events:

* **attributes**: the distinct (manufacturer_id, part_no, serial_no, cleaned
  component) tuples of trusted rows (status not null and not RECEIVED; message
  rows also need a part number);
* **order date**: the time of the ``ORDERED`` row, repeats counted;
* **requester**: the distinct cleaned names of trusted rows that exist in the
  user dimension;
* **latest status**: the rows at the greatest non-null time, any status.

An order with no attribute tuple is dropped. It loads when it has one tuple and at
most one ORDERED row, one requester and one latest row; otherwise the history is
ambiguous and the order is listed as a conflict, with the counts that decide it,
rather than picking a row by accident. An order loadable from both feeds is a
conflict too.

Plan shape. Every count is taken by aggregation, never by collecting an order's
rows. Most orders are folded where their events lie after these were dealt by order
once (:func:`fold_in_place`). An order that holds a large share of all rows, as a
sentinel UUID does, is folded by partial sums (:func:`fold_orders`): distinct tuples
and requesters are first reduced with ``distinct`` (whose shuffle key includes the
tuple, so such an order is spread over many tasks), the latest rows are counted per
(order, time) before taking the maximum per order, and the per-order results meet in
joins of order-level frames only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.functions.cleaning import fits_int32
from partledger.operators.keys import assign_keys

ORDER_KEYS = ["comp_priority", "order_uuid"]
TUPLE_FIELDS = ["manufacturer_id", "part_no", "serial_no", "component_name"]


def trusted(events: DataFrame) -> DataFrame:
    """Rows whose attributes and requester may be read: status not null and not RECEIVED."""
    return events.where(F.col("status").isNotNull() & (F.col("status") != "RECEIVED"))


def attribute_rows(events: DataFrame) -> DataFrame:
    """Trusted rows with a non-null order key; message rows also need a part number."""
    return trusted(events).where(
        F.col("order_uuid").isNotNull() & (~F.col("comp_priority") | F.col("part_no").isNotNull()))


def attribute_tuples(events: DataFrame) -> DataFrame:
    """Distinct attribute tuples per (feed, order); an all-null tuple is a tuple too."""
    return attribute_rows(events).select(*ORDER_KEYS, *TUPLE_FIELDS).distinct()


def requester_names(events: DataFrame) -> DataFrame:
    """Distinct cleaned requesters per (feed, order) from trusted rows."""
    return (trusted(events)
            .where(F.col("order_uuid").isNotNull() & F.col("ordered_by").isNotNull())
            .select(*ORDER_KEYS, F.col("ordered_by").alias("requester")).distinct())


def _join_orders(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join of order-level rows. Only order_uuid decides where rows go, so those dealt by it stay in place."""
    right = right.withColumnsRenamed({"comp_priority": "_feed", "order_uuid": "_order"})
    feed, other = F.col("comp_priority"), F.col("_feed")
    return left.join(right, (F.col("order_uuid") == F.col("_order")) & (feed | ~other) & (~feed | other), "left").drop("_feed", "_order")


def is_busy(events: DataFrame) -> Column:
    """Whether an order may hold a fiftieth of all ``events`` or more, as a sentinel UUID does."""
    linked = events.where(F.col("order_uuid").isNotNull())
    return F.col("order_uuid").isin(linked.stat.freqItems(["order_uuid"], 0.02).first()[0] or [])


def fold_feeds(events: DataFrame, users: DataFrame | None) -> DataFrame:
    """All orders as :func:`fold_orders` gives them, with ``in_both_feeds``.

    The events of an order are brought together once, and every later step finds them there. Orders
    that may hold a fiftieth of all events or more, such as a sentinel UUID, are folded by partial sums instead,
    so that none of them fills a task.
    """
    linked = events.where(F.col("order_uuid").isNotNull())
    busy = is_busy(events)
    quiet = mark_cross_feed(fold_in_place(linked.where(~busy), users))
    return quiet.unionByName(mark_cross_feed(fold_orders(linked.where(busy), users)))


def fold_in_place(events: DataFrame, users: DataFrame | None) -> DataFrame:
    """The same result as :func:`fold_orders`, from events that are dealt by order once, with all that is read of them.

    A tuple or requester counts where it differs from the one before it in the order's sorted rows, so
    no order's rows are held in memory, however many there are.
    """
    reads = F.coalesce(F.col("status") != "RECEIVED", F.lit(False))
    if users is not None:
        # A name that several users share counts once for each of them.
        ids = users.groupBy(F.col("user_name").alias("ordered_by")).agg(
            F.count(F.lit(1)).alias("people"), F.min(F.struct("user_id")).alias("least"))
        events = events.join(ids.select("ordered_by", "people", "least.user_id"), "ordered_by", "left")
    else:
        events = events.withColumns({"people": F.when(F.col("ordered_by").isNotNull(), F.lit(1).cast("bigint")),
                                     "user_id": F.lit(None).cast("bigint")})
    dealt = events.select(
        *ORDER_KEYS, "status", "status_date",
        F.when(reads & (~F.col("comp_priority") | F.col("part_no").isNotNull()), F.struct(*TUPLE_FIELDS)).alias("t"),
        F.when(reads & F.col("people").isNotNull(), F.struct(F.col("ordered_by").alias("requester"), "user_id", "people")).alias("r"),
    ).repartition("order_uuid")

    order = Window.partitionBy("order_uuid", "comp_priority")

    def is_new(column: str) -> Column:
        return F.col(column).isNotNull() & ~F.lag(column).over(order.orderBy(column)).eqNullSafe(F.col(column))

    whole = order.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = dealt.withColumn("new_r", is_new("r")).withColumns({"new_t": is_new("t"), "last": F.max("status_date").over(whole)})
    ordered, is_last = F.col("status") == "ORDERED", F.col("status_date") == F.col("last")
    folded = marked.groupBy("order_uuid", "comp_priority").agg(
        F.count_if("new_t").alias("attribute_tuples"), F.min("t").alias("t"),
        F.count_if(ordered).alias("ordered_rows"), F.min(F.when(ordered, F.col("status_date"))).alias("order_date"),
        F.coalesce(F.sum(F.when(F.col("new_r"), F.col("r.people"))), F.lit(0)).alias("requesters"), F.min("r").alias("r"),
        F.count_if(is_last).alias("latest_rows"), F.min(F.when(is_last, F.col("status"))).alias("status"),
        F.max("last").alias("status_date"))
    return _with_loadable(folded.where(F.col("attribute_tuples") > 0).select(
        *ORDER_KEYS, "attribute_tuples", *[F.col(f"t.{c}").alias(c) for c in TUPLE_FIELDS], "ordered_rows", "order_date",
        "requesters", "r.requester", "r.user_id", "latest_rows", "status", "status_date"))


def _with_loadable(folded: DataFrame) -> DataFrame:
    """Add ``loadable``: none of the four counts is ambiguous."""
    return folded.withColumn("loadable", (F.col("attribute_tuples") == 1) & (F.col("ordered_rows") <= 1)
                             & (F.col("requesters") <= 1) & (F.col("latest_rows") <= 1))


def fold_orders(events: DataFrame, users: DataFrame | None) -> DataFrame:
    """Per (comp_priority, order_uuid) with at least one attribute tuple: counts and values.

    ``users`` is the user dimension (user_id, user_name); requesters absent from it
    are not counted. With ``users=None`` every cleaned requester counts and
    ``user_id`` is null.

    Columns: comp_priority, order_uuid, attribute_tuples, manufacturer_id, part_no,
    serial_no, component_name, ordered_rows, order_date, requesters, requester,
    user_id, latest_rows, status, status_date, loadable.
    """
    tuples = attribute_tuples(events).groupBy(*ORDER_KEYS).agg(
        F.count(F.lit(1)).alias("attribute_tuples"),
        F.min(F.struct(*TUPLE_FIELDS)).alias("t"))

    names = requester_names(events)
    if users is not None:
        names = names.join(
            users.select(F.col("user_name").alias("requester"), "user_id"), "requester")
    else:
        names = names.withColumn("user_id", F.lit(None).cast("bigint"))
    requesters = names.groupBy(*ORDER_KEYS).agg(
        F.count(F.lit(1)).alias("requesters"),
        F.min(F.struct("requester", "user_id")).alias("r"))

    per_time = (events.where(F.col("order_uuid").isNotNull())
                .groupBy(*ORDER_KEYS, "status_date")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min("status").alias("s"),
                     F.count_if(F.col("status") == "ORDERED").alias("o")))
    times = per_time.groupBy(*ORDER_KEYS).agg(
        F.sum("o").alias("ordered_rows"),
        F.min(F.when(F.col("o") > 0, F.col("status_date"))).alias("order_date"),
        F.max(F.when(F.col("status_date").isNotNull(),
                     F.struct("status_date", "n", "s"))).alias("latest"))

    folded = _join_orders(_join_orders(tuples, times), requesters)
    latest_rows = F.coalesce(F.col("latest.n"), F.lit(0))
    out = folded.select(
        *ORDER_KEYS,
        "attribute_tuples",
        *[F.col(f"t.{c}").alias(c) for c in TUPLE_FIELDS],
        F.coalesce("ordered_rows", F.lit(0)).alias("ordered_rows"),
        "order_date",
        F.coalesce("requesters", F.lit(0)).alias("requesters"),
        F.col("r.requester").alias("requester"),
        F.col("r.user_id").alias("user_id"),
        latest_rows.alias("latest_rows"),
        F.col("latest.s").alias("status"),
        F.col("latest.status_date").alias("status_date"),
    )
    return _with_loadable(out)


def mark_cross_feed(folded: DataFrame) -> DataFrame:
    """Add ``in_both_feeds``: the order UUID loads from both feeds.

    An order whose serial number does not fit its column loads from neither.
    The window runs over order-level rows (at most one per feed and UUID), so no
    key can be hot here.
    """
    per_uuid = Window.partitionBy("order_uuid")
    loads = F.sum((F.col("loadable") & fits_int32("serial_no")).cast("int")).over(per_uuid)
    return folded.withColumn("in_both_feeds", loads >= 2)


def order_conflicts(folded_marked: DataFrame) -> DataFrame:
    """Orders the fact leaves out: ambiguous histories and UUIDs loadable from both feeds."""
    return folded_marked.where(~F.col("loadable") | F.col("in_both_feeds")).select(
        *ORDER_KEYS, "attribute_tuples", "ordered_rows", "requesters", "latest_rows", "in_both_feeds")


def resolve_fact_rows(folded_marked: DataFrame, components: DataFrame, parts: DataFrame, *further: str) -> DataFrame:
    """Fact rows of the loadable orders, with dimension keys looked up (null when absent), and ``further`` columns.

    Lookups are left equi-joins in which null never matches. The planner (with
    adaptive execution) decides between broadcast and shuffle joins from the
    measured size of each dimension; nothing here forces a broadcast of a
    dimension that grows with the data.
    """
    # An order whose serial number does not fit its column is held back, not the whole load.
    loadable = folded_marked.where(F.col("loadable") & ~F.col("in_both_feeds") & fits_int32("serial_no"))
    comp = components.select(F.col("component_name"), "component_id")
    prt = parts.select(F.col("manufacturer_id").cast("bigint").alias("manufacturer_id"),
                       F.col("part_no").cast("bigint").alias("part_no"), "part_id")
    joined = (loadable.join(comp, "component_name", "left")
              .join(prt, ["manufacturer_id", "part_no"], "left"))
    return joined.select(
        F.col("order_uuid").alias("supplier_uuid"),
        "component_id", "part_id",
        F.col("serial_no").cast("int").alias("serial_no"),
        "comp_priority", "order_date",
        F.col("user_id").alias("ordered_by"),
        "status", "status_date", *further,
    )


def number_orders(fact_rows: DataFrame, start: int = 1) -> DataFrame:
    """Number fact rows from ``start`` in ascending code-point order of supplier_uuid."""
    keyed = assign_keys(fact_rows, [F.col("supplier_uuid").asc()], "order_id", start)
    return keyed.select("order_id", *[c for c in fact_rows.columns])
