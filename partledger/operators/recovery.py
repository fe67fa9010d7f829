"""Recover what the dirty feeds lost: orders left out of the fact, and updates without their order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.operators.fold import ORDER_KEYS, requester_names
from partledger.operators.history import lifecycle_rank
from partledger.operators.identity import token_signature
from partledger.schemas import NIL_UUID

PART = ["manufacturer_id", "part_no", "serial_no"]
RECOVERED = ["component_name", "manufacturer_id", "ordered_by", "part_no", "serial_no", "system_name"]


def recover_orders(events: DataFrame) -> DataFrame:
    """One row per order UUID in either feed, ignoring its case, with whatever its rows agree on.

    A column is filled when the trusted rows hold a single value for it; ``disputed``
    names the columns with several. One aggregation over the events does it all, so a
    busy order is combined before it moves.
    """
    trusted = F.coalesce(F.col("status") != "RECEIVED", F.lit(False))
    asked = F.coalesce(F.when(F.col("comp_priority"), F.col("status") == "ORDERED")
                       .otherwise(F.col("status") == "PENDING"), F.lit(False))
    told = {c: F.when(asked if c == "ordered_by" else trusted, F.col(c)) for c in RECOVERED}
    ranked = F.struct("status_date", lifecycle_rank("status").alias("rank"), "status")
    known = F.col("status_date").isNotNull() & lifecycle_rank("status").isNotNull()
    orders = (events.where(F.lower("order_uuid") != NIL_UUID).groupBy(F.lower("order_uuid").alias("order_uuid"))
              .agg(*[F.min(v).alias(f"_least_{c}") for c, v in told.items()],
                   *[F.max(v).alias(f"_most_{c}") for c, v in told.items()],
                   F.max("comp_priority").alias("comp_priority"),
                   F.min(F.when(F.col("status") == "ORDERED", F.col("status_date"))).alias("order_date"),
                   F.max(F.when(known, ranked)).alias("_last")))
    several = {c: F.col(f"_least_{c}") != F.col(f"_most_{c}") for c in RECOVERED}
    value = {c: F.when(~several[c], F.col(f"_least_{c}")).alias(c) for c in RECOVERED}
    return orders.select(
        "order_uuid", *[value[c] for c in ("component_name", "system_name", *PART, "ordered_by")],
        "comp_priority", "order_date", F.col("_last.status").alias("status"), F.col("_last.status_date").alias("status_date"),
        F.array_compact(F.array(*[F.when(several[c], F.lit(c)) for c in RECOVERED])).alias("disputed"))


def relink_lost_updates(status_log: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every update that lost its order link, with the order that alone owns the part it names.

    ``attributes`` are the orders' attribute tuples. ``owners`` counts the orders that own
    the part; an update that fits several is not given to any of them.
    """
    owned = (attributes.where(F.lower("order_uuid") != NIL_UUID).dropna(subset=PART)
             .select(*PART, F.lower("order_uuid").alias("owner")).distinct()
             .groupBy(*PART).agg(F.count(F.lit(1)).alias("owners"), F.min("owner").alias("owner")))
    lost = status_log.where(F.col("order_uuid") == NIL_UUID).select(*PART, "status", "status_date")
    return lost.join(owned, PART, "left").select(
        *PART, "status", "status_date", F.coalesce("owners", F.lit(0)).cast("long").alias("owners"),
        F.when(F.col("owners") == 1, F.col("owner")).alias("order_uuid"))


def requester_merge_candidates(events: DataFrame) -> DataFrame:
    """Pairs of requester names that probably denote one person, with the evidence.

    Names pair when they have the same letter tokens, or when an order lists both as
    requesters. The all-zero UUID stands for unknown orders and is no evidence.
    """
    names = (events.where(F.col("ordered_by").isNotNull()).select(F.col("ordered_by").alias("name")).distinct()
             .withColumn("tokens", token_signature("name")))
    listed = requester_names(events).where(F.col("order_uuid") != NIL_UUID).withColumnRenamed("requester", "name")

    def pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
        other = rows.withColumnRenamed("name", "name_b")
        return rows.join(other, keys).where(F.col("name") < F.col("name_b")).select(F.col("name").alias("name_a"), "name_b")

    same = pairs(names, ["tokens"]).select("name_a", "name_b", F.lit(True).alias("same"), F.lit(0).alias("n"))
    shared = pairs(listed, ORDER_KEYS).select("name_a", "name_b", F.lit(False).alias("same"), F.lit(1).alias("n"))
    return same.unionByName(shared).groupBy("name_a", "name_b").agg(
        F.max("same").alias("same_tokens"), F.sum("n").cast("long").alias("shared_orders"))
