"""Scalar cleaning and parsing functions on hand-picked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from partledger.functions.cleaning import (
    clean_component_name, clean_person_name, coerce_integer, parse_event_time)


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw, clean", [
    ("Fuel Pump", "fuel_pump"), ("FUEL-PUMP", "fuel_pump"), ("fuel_pump", "fuel_pump"),
    (" a  b", "_a__b"), ("", ""), (None, None), ("Pump\u00a0Seal", "pump\u00a0seal"),
])
def test_clean_component_name(spark, raw, clean):
    assert _one(spark, clean_component_name, raw) == clean


@pytest.mark.parametrize("raw, clean", [
    ("Ada Park", "ada.park"), ("Park, Ada", "ada.park"), ("ADA.PARK", "ada.park"),
    ("Park,Ada", "da.park"), ("Van Dyke, Mary Jo", "mary jo.van dyke"), ("Mary Jo Van Dyke", "mary.jo.van.dyke"),
    ("Park, Ada, Jr", "ada, jr.park"), ("Park,", ".park"), (" Ada Park", ".ada.park"), ("", ""), (None, None),
    ("Łukasz Öberg", "łukasz.öberg"), ("Berg, Zoë", "zoë.berg"),
])
def test_clean_person_name(spark, raw, clean):
    assert _one(spark, clean_person_name, raw) == clean


@pytest.mark.parametrize("raw, parsed", [
    ("03-04-2025 10:00:00", dt.datetime(2025, 3, 4, 10, 0, 0)),
    ("12-31-2024 23:59:59", dt.datetime(2024, 12, 31, 23, 59, 59)),
    ("13-04-2025 10:00:00", None), ("02-30-2025 10:00:00", None), ("2025-03-04T10:00:00", None),
    ("3-4-2025 10:00:00", None), ("03-04-2025 24:00:00", None), (None, None),
])
def test_parse_event_time(spark, raw, parsed):
    assert _one(spark, parse_event_time, raw) == parsed


def test_coerce_integer_rounds_half_to_even(spark):
    rows = spark.createDataFrame([(2.5,), (2.7,), (3.5,), (float("nan"),), (None,)], "x double")
    got = [r["y"] for r in rows.select(coerce_integer("x").alias("y")).collect()]
    assert got == [2, 3, 4, None, None]


def test_coerce_integer_refuses_overflow(spark):
    rows = spark.createDataFrame([(3_000_000_000.0,)], "x double")
    with pytest.raises(ArithmeticException):
        rows.select(coerce_integer("x")).collect()
