"""Approximate and sampled reports that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.cleaning import month_start

QUANTILES = [0.5, 0.9, 0.99]


def distinct_orders_per_month(status_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct order UUIDs updated in each month.

    Each task keeps one fixed-size sketch per month, so the shuffle carries
    sketches instead of UUIDs; ``rsd`` is the relative standard deviation.
    """
    rows = status_log.where(F.col("order_uuid").isNotNull() & F.col("status_date").isNotNull())
    return rows.groupBy(month_start("status_date").alias("month")).agg(
        F.approx_count_distinct("order_uuid", rsd).cast("double").alias("approx_orders"))


def cycle_time_quantiles(cycle_times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile cycle days per feed (rank error about 1/accuracy)."""
    q = cycle_times.groupBy("comp_priority").agg(
        F.percentile_approx("cycle_days", QUANTILES, accuracy).alias("values"))
    return q.select("comp_priority", F.posexplode("values").alias("i", "cycle_days")).select(
        "comp_priority", F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("cycle_days").cast("double").alias("cycle_days"))


def top_requesters(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Requesters on at least ``support`` of the requester-bearing rows, with their counts.

    The per-name counts are partial aggregates (one row per name and task before
    the shuffle), so the counts are exact at the cost of an ordinary group-by;
    the threshold is compared against the total of the same rows.
    """
    named = events.where(F.col("ordered_by").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    per_name = named.groupBy(F.col("ordered_by").alias("requester")).agg(
        F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return per_name.where(F.col("approx_rows") >= total * F.lit(support))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    The draw is a hash of the row's key and the seed, so the same seed and input
    give the same sample whatever the partitioning or row order.
    """
    draw = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.where(draw < F.lit(float(fraction)))
