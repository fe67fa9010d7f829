"""Alerts for priority orders that stopped moving, kept current while messages stream in.

Each micro-batch stores the latest update of the orders it touched. An order is stuck
when its latest update over all batches is no receipt and lies ``days`` before the
latest time that the stream has told. Nothing is dropped for lateness: a receipt that
arrives a month late clears its order's alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.sources.messages import classify_messages, message_headers
from partledger.streaming.messages import message_stream, read_batches, run_deduplicated

UPDATES = "order_uuid string, last struct<status_time:timestamp_ntz,received:boolean,status:string>"


def latest_updates(messages: DataFrame) -> DataFrame:
    """The latest update per order; at equal times a receipt counts as the later one."""
    valid = message_headers(classify_messages(messages)).where("order_uuid is not null and status_time is not null")
    received = F.coalesce(F.col("status") == "RECEIVED", F.lit(False)).alias("received")
    return valid.groupBy("order_uuid").agg(F.max(F.struct("status_time", received, "status")).alias("last"))


def stuck_orders(updates: DataFrame, days: int) -> DataFrame:
    """Alerts as of the latest time in ``updates``, which may hold several rows per order."""
    clock = updates.select(F.max("last.status_time")).scalar()
    latest = updates.groupBy("order_uuid").agg(F.max("last").alias("last"))
    stuck = latest.where(~F.col("last.received") & (F.col("last.status_time") < clock - F.make_dt_interval(days=F.lit(days))))
    return stuck.select("order_uuid", F.col("last.status").alias("last_status"),
                        F.col("last.status_time").alias("last_update"), clock.alias("alerted_at"))


def stream_stuck_alerts(spark: SparkSession, folder: str, out_root: str, days: int = 30, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the queue and return the alerts that stand now."""
    run_deduplicated(message_stream(spark, folder, file_glob, max_files_per_trigger), out_root,
                     lambda batch: {"updates": latest_updates(batch)})
    return stuck_orders(read_batches(spark, f"{out_root}/updates", UPDATES), days)
