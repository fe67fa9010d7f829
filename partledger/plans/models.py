"""Learning jobs over a data folder: delivery-time model, late-delivery scores,
corrupt-requester detection and the monthly volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partledger.operators import analytics, fold, history, learning
from partledger.operators.quality import USER_NAME_FORMAT
from partledger.plans.warehouse import Inputs, WarehouseLoad


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    events = WarehouseLoad(Inputs.from_folder(spark, data_dir), materialize=True).events
    cycles = analytics.order_cycle_times(history.order_status_timeline(events))
    return learning.labelled_orders(events, cycles, fold.attribute_tuples(events)).checkpoint(eager=True)


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted versus actual days from ordering to receipt for orders placed after the split date."""
    return learning.delivery_time_predictions(_labelled(spark, data_dir))


def late_delivery_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, at ordering time, how likely each test order is to take over fourteen days."""
    return learning.late_delivery_scores(_labelled(spark, data_dir))


def corrupt_requester_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw requester text with a corruption score and a flag."""
    events = WarehouseLoad(Inputs.from_folder(spark, data_dir)).events
    return learning.corrupt_requester_scores(events, USER_NAME_FORMAT)


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast orders per feed for each of the twelve months after the last observed one."""
    events = WarehouseLoad(Inputs.from_folder(spark, data_dir)).events
    per_month = analytics.orders_per_month(history.order_milestones(events))
    return learning.monthly_volume_forecast(per_month)
