"""Feed profiling and dirt detection: skew, repeats, sentinels, spellings, overlaps.

These reports tell an operator what is wrong with a feed before a load: which
order keys are hot, which rows were delivered twice, how raw spellings collapse
under cleaning, which names only come from corrupt rows, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partledger import schemas
from partledger.functions.cleaning import clean_component_name, clean_person_name, hours_between, month_start

STATUS_LOG_COLUMNS = [f.name for f in schemas.STATUS_LOG.fields]


def hot_keys(status_log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` order UUIDs with the most rows and their share of all rows (nulls in the total)."""
    total = status_log.select(F.count(F.lit(1))).scalar()
    per_key = (status_log.where(F.col("order_uuid").isNotNull())
               .groupBy("order_uuid").agg(F.count(F.lit(1)).alias("rows")))
    order = [F.desc("rows"), F.asc("order_uuid")]
    top = per_key.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "order_uuid", "rows", (F.col("rows") / total).alias("share"))


def duplicate_updates(status_log: DataFrame) -> DataFrame:
    """Distinct status-log rows occurring more than once (nulls equal), with their copies."""
    counted = status_log.groupBy(*STATUS_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def nil_uuid_profile(status_log: DataFrame) -> DataFrame:
    """Rows carrying the all-zero UUID, by status and month, with how many keep attributes."""
    nil = status_log.where(F.col("order_uuid") == schemas.NIL_UUID)
    with_attrs = (F.col("manufacturer_id").isNotNull() & F.col("part_no").isNotNull()
                  & F.col("serial_no").isNotNull())
    return nil.groupBy("status", month_start("status_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(with_attrs).alias("with_attributes"))


def profile_feed(df: DataFrame) -> DataFrame:
    """Per column, in file order: type as read, non-null count, and total rows.

    One pass computes every count; the result is unpivoted into one row per column.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn_{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.explode(rows).alias("x"), "_rows").select(
        "x.column_name", "x.data_type", "x.non_null", F.col("_rows").alias("rows"))


def preview_feed(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order: every column ascending, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def component_name_map(status_log: DataFrame, staged_messages: DataFrame) -> DataFrame:
    """Each raw component spelling, its cleaned name, and its row count per feed."""
    names = status_log.select(F.col("component_name").alias("raw_name"), F.lit(False).alias("p")).unionByName(
        staged_messages.select(F.col("component_name").alias("raw_name"), F.lit(True).alias("p")))
    counted = names.where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(
        F.count_if(~F.col("p")).alias("batch_rows"), F.count_if(F.col("p")).alias("message_rows"))
    return counted.select("raw_name", clean_component_name("raw_name").alias("clean_name"),
                          "batch_rows", "message_rows")


def requester_name_map(status_log: DataFrame, staged_messages: DataFrame) -> DataFrame:
    """Each raw requester text, its cleaned user name, its rows and its RECEIVED rows."""
    names = status_log.select(F.col("ordered_by").alias("raw_name"), "status").unionByName(
        staged_messages.select(F.col("ordered_by").alias("raw_name"), "status"))
    counted = names.where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == "RECEIVED").alias("received_rows"))
    return counted.select("raw_name", clean_person_name("raw_name").alias("clean_name"), "rows", "received_rows")


def feed_overlap(status_log: DataFrame, staged_messages: DataFrame) -> DataFrame:
    """Order UUIDs found in both feeds, with their row counts in each."""
    keys = status_log.select("order_uuid", F.lit(False).alias("p")).unionByName(
        staged_messages.select("order_uuid", F.lit(True).alias("p")))
    counted = keys.where(F.col("order_uuid").isNotNull()).groupBy("order_uuid").agg(
        F.count_if(~F.col("p")).alias("batch_rows"), F.count_if(F.col("p")).alias("message_rows"))
    return counted.where((F.col("batch_rows") > 0) & (F.col("message_rows") > 0))


def late_arrivals(headers: DataFrame, lag_hours: float = 24.0) -> DataFrame:
    """Valid messages received more than ``lag_hours`` after the status time they report."""
    delay = hours_between("received_at", "status_time")
    return (headers.where(F.col("status_time").isNotNull())
            .withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > F.lit(float(lag_hours)))
            .select("msg_offset", "order_uuid", "status", "status_time", "received_at", "delay_hours"))


def component_system_conflicts(events: DataFrame) -> DataFrame:
    """Cleaned component names filed under two or more systems, with the systems and rows."""
    rows = events.where(F.col("component_name").isNotNull() & F.col("system_name").isNotNull())
    per_pair = rows.groupBy("component_name", "system_name").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_pair.groupBy("component_name").agg(
        F.sort_array(F.collect_list("system_name")).alias("systems"), F.sum("n").alias("rows"))
    return per_name.where(F.size("systems") >= 2).select(
        "component_name", "systems", F.col("rows").cast("bigint").alias("rows"))


def received_only_requesters(events: DataFrame) -> DataFrame:
    """Cleaned requester names all of whose rows are RECEIVED rows."""
    named = events.where(F.col("ordered_by").isNotNull())
    per_name = named.groupBy(F.col("ordered_by").alias("name")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("status") == "RECEIVED", F.lit(False))).alias("received"))
    return per_name.where(F.col("rows") == F.col("received")).select("name", "rows")


def split_person_suspects(users: DataFrame) -> DataFrame:
    """User pairs likely split by the comma-without-space rule (``ada.park`` and ``da.park``)."""
    parts = F.split(F.col("user_name"), r"\.", -1)
    full = users.where((F.size(parts) == 2) & (F.char_length(parts.getItem(0)) >= 2)).select(
        F.col("user_name").alias("full_name"), F.col("user_id").alias("full_id"),
        F.concat(F.substr(parts.getItem(0), F.lit(2)), F.lit("."), parts.getItem(1)).alias("short_name"))
    short = users.select(F.col("user_name").alias("short_name"), F.col("user_id").alias("short_id"))
    return full.join(short, "short_name").select("full_name", "short_name", "full_id", "short_id")
