"""Order history: milestones, latest rows, and the status timeline with its analyses.

Skew. The status log carries sentinel order keys (the all-zero UUID of updates
whose order link was lost) that may hold a large share of all rows. A window
``partitionBy(order)`` would put such a key's whole history into one task, so
the order-wise sequence operations here split each order's rows into hour
buckets:

* within a bucket a window (partitioned by order *and* bucket) does the work;
* across buckets, the buckets are first reduced to one row each by aggregation,
  and a window over those rows carries values from earlier or later buckets.

The second window sees at most one row per hour that holds rows of the order, a
number bounded by the calendar span rather than by the data volume. Joins that
bring per-order values back to rows use keys that include the time, so a hot
order is spread over many tasks there as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partledger.operators.fold import ORDER_KEYS


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (a sortable long)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(c) if isinstance(c, str) else c)


def hour_bucket(c: Column | str) -> Column:
    return F.date_trunc("hour", F.col(c) if isinstance(c, str) else c)


# -- simple per-order reads ------------------------------------------------------

def order_milestones(events: DataFrame) -> DataFrame:
    """Every ORDERED row per feed and order (exact status text), repeats kept."""
    return events.where((F.col("status") == "ORDERED") & F.col("order_uuid").isNotNull()).select(
        *ORDER_KEYS, F.col("status_date").alias("ordered_at"))


def last_event_time(events: DataFrame) -> DataFrame:
    """Greatest non-null status time per feed and order (null when all are null)."""
    return (events.where(F.col("order_uuid").isNotNull())
            .groupBy(*ORDER_KEYS).agg(F.max("status_date").alias("last_time")))


def latest_status(events: DataFrame) -> DataFrame:
    """Every row at its order's greatest status time, repeats and ties kept (a bag).

    The per-order maximum is a partial aggregate; rows are matched back with an
    equi-join whose key includes the time, so a hot order spreads across tasks.
    """
    rows = events.where(F.col("order_uuid").isNotNull() & F.col("status_date").isNotNull()).select(
        *ORDER_KEYS, "status", "status_date")
    latest = rows.groupBy(*ORDER_KEYS).agg(F.max("status_date").alias("status_date"))
    return rows.join(latest, [*ORDER_KEYS, "status_date"], "left_semi").select(
        *ORDER_KEYS, "status", "status_date")


# -- timeline ------------------------------------------------------------------------

def dated_updates(events: DataFrame) -> DataFrame:
    """Feed, order, ``status`` and ``valid_from`` of the updates that have all of these."""
    return events.where(F.col("order_uuid").isNotNull() & F.col("status").isNotNull() & F.col("status_date").isNotNull()).select(
        *ORDER_KEYS, "status", F.col("status_date").alias("valid_from"))


def order_moments(events: DataFrame) -> DataFrame:
    """One row per feed, order and status time, with what holds then and next.

    ``statuses`` are the distinct statuses set at ``valid_from``; ``valid_to`` and
    ``next_statuses`` belong to the order's next greater time, null at its latest.
    Updates are dealt by order and hour once, which serves all steps within an hour.
    """
    dealt = dated_updates(events).withColumn("_bucket", hour_bucket("valid_from")).repartition(*ORDER_KEYS, "_bucket")
    moments = dealt.groupBy(*ORDER_KEYS, "_bucket", "valid_from").agg(F.sort_array(F.collect_set("status")).alias("statuses"))
    moment = F.struct("valid_from", "statuses")
    in_bucket = Window.partitionBy(*ORDER_KEYS, "_bucket").orderBy("valid_from")
    moments = moments.withColumn("_next", F.lead(moment).over(in_bucket))
    firsts = moments.groupBy(*ORDER_KEYS, "_bucket").agg(F.min(moment).alias("_first"))
    later = firsts.select(*ORDER_KEYS, "_bucket", F.lead("_first").over(
        Window.partitionBy(*ORDER_KEYS).orderBy("_bucket")).alias("_later"))
    joined = moments.join(later, [*ORDER_KEYS, "_bucket"]).withColumn("_next", F.coalesce("_next", "_later"))
    return joined.select(*ORDER_KEYS, "statuses", "valid_from", F.col("_next.valid_from").alias("valid_to"),
                         F.col("_next.statuses").alias("next_statuses"))


def order_status_timeline(events: DataFrame) -> DataFrame:
    """Each order's status history with validity intervals.

    One row per distinct (feed, order, status, time); ``valid_to`` is the order's
    next greater distinct time, null at its latest time. Two statuses at one time
    give two rows with equal intervals. Statuses are kept as written.
    """
    return order_moments(events).select(*ORDER_KEYS, F.explode("statuses").alias("status"), "valid_from", "valid_to")


LIFECYCLE_RANK = {"PENDING": 0, "ORDERED": 1, "SHIPPED": 2, "RECEIVED": 3}


def lifecycle_rank(c: Column | str) -> Column:
    """Rank of a status in the lifecycle (exact text); null for other statuses."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for status, rank in LIFECYCLE_RANK.items():
        expr = (F.when(col == status, F.lit(rank)) if expr is None
                else expr.when(col == status, F.lit(rank)))
    return expr


def _rank_to_status(c: Column) -> Column:
    expr = None
    for status, rank in LIFECYCLE_RANK.items():
        expr = F.when(c == rank, F.lit(status)) if expr is None else expr.when(c == rank, F.lit(status))
    return expr


def backward_transitions(timeline: DataFrame) -> DataFrame:
    """Timeline rows whose status ranks below the highest rank seen strictly earlier.

    The running maximum over earlier rows is taken within hour buckets and
    combined with the maximum of all earlier buckets (see the module notes).
    """
    ranked = (timeline.withColumn("_rank", lifecycle_rank("status"))
              .where(F.col("_rank").isNotNull())
              .withColumn("_bucket", hour_bucket("valid_from"))
              .withColumn("_us", epoch_micros("valid_from")))
    earlier_in_bucket = (Window.partitionBy(*ORDER_KEYS, "_bucket").orderBy("_us")
                         .rangeBetween(Window.unboundedPreceding, -1))
    ranked = ranked.withColumn("_prior_in_bucket", F.max("_rank").over(earlier_in_bucket))
    per_bucket = ranked.groupBy(*ORDER_KEYS, "_bucket").agg(F.max("_rank").alias("_bucket_max"))
    earlier_buckets = (Window.partitionBy(*ORDER_KEYS).orderBy("_bucket")
                       .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.withColumn("_prior_buckets", F.max("_bucket_max").over(earlier_buckets)).drop(
        "_bucket_max")
    joined = ranked.join(carried, [*ORDER_KEYS, "_bucket"], "left")
    prior = F.greatest("_prior_in_bucket", "_prior_buckets")
    return joined.where(F.col("_rank") < prior).select(
        *ORDER_KEYS, "status", F.col("valid_from").alias("status_date"),
        _rank_to_status(prior).alias("prior_status"))


def status_as_of(updates: DataFrame, as_of: Column) -> DataFrame:
    """Each order's distinct statuses at its greatest ``valid_from`` not after ``as_of``."""
    at_time = (updates.where(F.col("valid_from") <= as_of).groupBy(*ORDER_KEYS, "valid_from")
               .agg(F.sort_array(F.collect_set("status")).alias("statuses")))
    latest = at_time.groupBy(*ORDER_KEYS).agg(F.max(F.struct("valid_from", "statuses")).alias("last"))
    return latest.select(*ORDER_KEYS, F.explode("last.statuses").alias("status"), F.col("last.valid_from").alias("status_date"))
