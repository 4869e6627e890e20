"""Conforming dropped files to the loading schema, with and without rescue."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from stationflow.operators.conform import conform_schema, conform_with_rescue

SCHEMA = T.StructType([
    T.StructField("STN", T.StringType()),
    T.StructField("WBAN", T.IntegerType()),
    T.StructField("TEMP", T.DoubleType()),
])


def test_missing_extra_and_bad_values(spark):
    # Rows made up for the test: TEMP arrives as text, one value does not parse, WBAN is
    # missing and an extra column rides along.
    df = spark.createDataFrame([("000010", "51.5", "x"), ("000020", "warm", None), ("000030", None, "y")],
                               "STN string, TEMP string, note string")
    plain = conform_schema(df, SCHEMA)
    assert plain.schema == SCHEMA
    assert [tuple(r) for r in plain.orderBy("STN").collect()] == [
        ("000010", None, 51.5), ("000020", None, None), ("000030", None, None)]
    rescued = {r["STN"]: r for r in conform_with_rescue(df, SCHEMA).collect()}
    assert json.loads(rescued["000010"]["_rescued_data"]) == {"note": "x"}
    assert json.loads(rescued["000020"]["_rescued_data"]) == {"TEMP": "warm"}
    assert json.loads(rescued["000030"]["_rescued_data"]) == {"note": "y"}


def test_nothing_to_rescue_is_null(spark):
    df = spark.createDataFrame([("000010", 1, 2.0)], SCHEMA)
    row = conform_with_rescue(df, SCHEMA).first()
    assert tuple(row) == ("000010", 1, 2.0, None)
