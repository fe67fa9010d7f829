"""Queries whose result SQL cannot state exactly, checked against brute force or their error bounds."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from partledger.operators import analytics, history, learning
from partledger.plans import jobs, models
from partledger.plans.warehouse import Inputs, WarehouseLoad


def test_identity_clusters_match_union_find(spark, small_dir):
    events = WarehouseLoad(Inputs.from_folder(spark, small_dir)).events
    names = {r[0] for r in events.where(F.col("ordered_by").isNotNull()).select("ordered_by").distinct().collect()}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_tokens = {}
    for n in names:
        tokens = tuple(sorted(t for t in re.split(r"[^\w]|[\d_]", n.lower()) if t))
        if tokens:
            by_tokens.setdefault(tokens, []).append(n)
    for group in by_tokens.values():
        for n in group[1:]:
            union(group[0], n)
    per_order = {}
    trusted = events.where(F.col("order_uuid").isNotNull() & F.col("ordered_by").isNotNull()
                           & F.col("status").isNotNull() & (F.col("status") != "RECEIVED"))
    for r in trusted.select("comp_priority", "order_uuid", "ordered_by").distinct().collect():
        per_order.setdefault((r[0], r[1]), []).append(r[2])
    for group in per_order.values():
        for n in group[1:]:
            union(group[0], n)
    members = {}
    for n in names:
        members.setdefault(find(n), []).append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {r["name"]: r["cluster"] for r in jobs.user_identity_clusters(spark, small_dir).collect()}
    assert got == expected


def test_approx_distinct_orders_within_five_percent(spark, medium_dir):
    got = {r["month"]: r["approx_orders"] for r in jobs.approx_distinct_orders_per_month(spark, medium_dir).collect()}
    log = spark.read.parquet(f"{medium_dir}/status_log.parquet").where(
        F.col("order_uuid").isNotNull() & F.col("status_date").isNotNull())
    exact = {r[0]: r[1] for r in log.groupBy(F.trunc(F.to_date("status_date"), "month")).agg(
        F.countDistinct("order_uuid")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_cycle_time_quantiles_within_rank_bounds(spark, medium_dir):
    cycles = jobs.order_cycle_times(spark, medium_dir)
    values = {}
    for r in cycles.select("comp_priority", "cycle_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_cycle_time_quantiles(spark, medium_dir).collect():
        xs = sorted(values[r["comp_priority"]])
        n, q = len(xs), r["quantile"]
        lo = min(max(math.floor((q - 0.01) * n), 1), n)
        hi = min(max(math.ceil((q + 0.01) * n), 1), n)
        assert xs[lo - 1] <= r["cycle_days"] <= xs[hi - 1]


def test_top_requesters_hold_every_heavy_hitter(spark, medium_dir):
    events = WarehouseLoad(Inputs.from_folder(spark, medium_dir)).events.where(F.col("ordered_by").isNotNull())
    n = events.count()
    exact = {r[0]: r[1] for r in events.groupBy("ordered_by").count().collect()}
    got = {r["requester"]: r["approx_rows"] for r in jobs.approx_top_requesters(spark, medium_dir).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(v - exact[k]) <= 0.005 * n for k, v in got.items())


def test_review_sample_is_repeatable_and_sized(spark, medium_dir):
    a = jobs.review_sample(spark, medium_dir)
    b = jobs.review_sample(spark, medium_dir)
    rows_a = sorted(r["supplier_uuid"] for r in a.collect())
    assert rows_a == sorted(r["supplier_uuid"] for r in b.collect())
    fact = WarehouseLoad(Inputs.from_folder(spark, medium_dir)).orders
    for priority in (False, True):
        n = fact.where(F.col("comp_priority") == priority).count()
        k = a.where(F.col("comp_priority") == priority).count()
        f = 0.01
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_models_beat_their_baselines(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labelled = models._labelled(spark, folder)
    train, _ = learning.split(labelled)
    median = train.agg(F.percentile("cycle_days", 0.5)).first()[0]
    predictions = learning.delivery_time_predictions(labelled)
    errors = predictions.agg(F.avg(F.abs(F.col("actual_days") - F.col("predicted_days"))).alias("m"),
                             F.avg(F.abs(F.col("actual_days") - F.lit(median))).alias("b"),
                             F.count(F.lit(1)).alias("n")).first()
    assert errors["n"] >= 1000 and errors["m"] <= 0.92 * errors["b"]
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = learning.late_delivery_scores(labelled).withColumn("y", F.col("late").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(scores)
    assert auc >= 0.62


def test_corrupt_requesters_are_flagged(spark, medium_dir):
    scores = {r["raw_name"]: r for r in models.corrupt_requester_detector(spark, medium_dir).collect()}
    assert all(0.0 <= r["score"] <= 1.0 for r in scores.values())
    for raw in ("#N/A", "??"):
        if raw in scores:
            assert scores[raw]["flagged"]


def test_volume_forecast_covers_next_twelve_months(spark, medium_dir):
    forecast = models.order_volume_forecast(spark, medium_dir).collect()
    assert len(forecast) == 24
    assert all(r["forecast_orders"] >= 0 for r in forecast)
