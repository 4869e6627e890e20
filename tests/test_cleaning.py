"""Parsing rules, the cleaning job and the year-partitioned silver store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from stationflow.operators.generations import latest_rows
from stationflow.plans import cleaning
from stationflow.plans.cleaning import clean_lines, cleaned_rows_sql
from stationflow.schema import LOADING_COLUMNS
from stationflow.sinks.parquet import read_year_partitions, write_year_partitions
from tests.oracle import assert_same_rows, duck

# Observation lines made up for the test: a header, clean and dirty rows, odd spacing.
LINES = [
    "STN WBAN YEARMODA TEMP DEWP SLP STP VISIB WDSP MXSPD GUST MAX MIN PRCP SNDP FRSHTT",
    "000010 99999 19290101 40.0 35.0 1010.0 1005.0 6.0 8.0 12.0 20.0 45.0 33.0 0.00 0.0 010000",
    "000010 99999 19290102   50.0 41.0 1012.0 1007.0 7.0 6.0 10.0 18.0 55.0* 44.0 0.10G 0.0 000000",
    "000020 11111 19290101 60.0 50.0 1015.0 1011.0 9.0 4.0 7.0 11.0 66.0 52.0 0.00 0.0 100000 extra",
    "000030 99999 19290101 30.0",
    "000030 99999 19290102 NaN",
    "000030 99999 19290103 bad",
    "000040 99999 19291399 10.0",
    "000099 99999 19290101 70.0",
    "000010 99999 nodate 80.0",
    " 000010 99999 19290103 90.0",
    "000050\t99999\t19290104\t1e1\t0.10D\t12,5\t-3\t+4.\t.5\t7F\tInfinity\t1.5e\r",
]

# Station list made up for the test; 000020 is listed twice.
STATIONS = [
    ("000010", "99999", "ALPHA, NORTH", "AA", "", "+10.000", "-020.000"),
    ("000020", "11111", "BRAVO", "AA", "XX", "+11.000", "-021.000"),
    ("000020", "22222", "BRAVO FIELD", "AA", "XX", "+11.100", "-021.100"),
    ("000030", "99999", "CHARLIE", "BB", "", "-30.000", "+040.000"),
    ("000040", "99999", "DRIFTING BUOY", None, None, None, None),
    ("000050", "99999", "ECHO", "CC", "", "+50.000", "+060.000"),
]
STATION_SCHEMA = "usaf string, wban string, station_name string, ctry string, state string, lat string, lon string"


@pytest.fixture(params=["false", "true"], ids=["ansi-off", "ansi-on"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def _clean(spark, created_at=None):
    lines = spark.createDataFrame([(1929, v) for v in LINES], "year int, value string")
    stations = spark.createDataFrame(STATIONS, STATION_SCHEMA)
    return clean_lines(lines, stations, created_at or dt.datetime(2024, 1, 1))


def test_hand_worked_rows_and_means(spark, ansi):
    rows = _clean(spark).collect()
    assert [c for c in rows[0].asDict()] == list(LOADING_COLUMNS)
    # 12 lines, 10 dated; 000099 is unknown, the leading blank shifts STN to '' and
    # 000020 matches two station records: 9 joined rows.
    assert len(rows) == 9
    by = {}
    for r in rows:
        by.setdefault((r["STN"], r["YEARMODA"], r["StationName"]), []).append(r)
    flagged = by[("000010", 19290102, "ALPHA, NORTH")][0]
    assert flagged["TEMP"] == 50.0 and flagged["MAX"] is None and flagged["PRCP"] is None
    assert flagged["MIN"] == 44.0 and flagged["FRSHTT"] == "000000"
    odd = by[("000050", 19290104, "ECHO")][0]
    assert odd["TEMP"] == 10.0 and odd["DEWP"] == 0.1 and odd["SLP"] is None
    assert odd["STP"] == -3.0 and odd["VISIB"] == 4.0 and odd["WDSP"] == 0.5 and odd["MXSPD"] == 7.0
    assert odd["GUST"] is None and odd["MAX"] is None and odd["MIN"] is None
    assert odd["FRSHTT"] is None
    short = by[("000030", 19290101, "CHARLIE")][0]
    assert short["TEMP"] == 30.0 and short["DEWP"] is None and short["FRSHTT"] is None
    assert len(by[("000020", 19290101, "BRAVO")]) == 1 and len(by[("000020", 19290101, "BRAVO FIELD")]) == 1
    assert ("000040", 19291399, "DRIFTING BUOY") in by
    means = {r["CTRY"]: r["m"] for r in _clean(spark).where(
        F.col("TEMP").isNotNull() & ~F.isnan("TEMP")).groupBy("CTRY").agg(F.avg("TEMP").alias("m")).collect()}
    assert means == {"AA": 52.5, "BB": 30.0, None: 10.0, "CC": 10.0}


def test_latest_rows_keeps_ties_and_null_keys(spark):
    rows = [("a", None, 1), ("a", None, 2), ("a", None, 2), ("a", 1, 1), ("b", 1, 5), ("b", 1, 5)]
    df = spark.createDataFrame(rows, "k string, w int, v int")
    got = sorted((tuple(r) for r in latest_rows(df, ["k", "w"], "v").collect()), key=repr)
    assert got == sorted([("a", None, 2), ("a", None, 2), ("a", 1, 1), ("b", 1, 5), ("b", 1, 5)], key=repr)


@pytest.mark.parametrize("exact", [False, True], ids=["usaf", "usaf-and-wban"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_years_matches_sql(spark, data_root, scale, exact):
    data_dir = os.path.join(data_root, scale)
    job = cleaning.clean_years_exact_station if exact else cleaning.clean_years
    got = job(spark, data_dir)
    assert got.columns == list(LOADING_COLUMNS)
    assert got.select("CREATED_AT").distinct().count() == 1
    cols, want = duck(data_dir, cleaned_rows_sql(exact))
    assert cols == [c for c in LOADING_COLUMNS if c != "CREATED_AT"]
    assert_same_rows([tuple(r) for r in got.drop("CREATED_AT").collect()], want)


def test_replace_year_partitions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = cleaning.replace_year_partitions(spark, data_dir)
    raw_years = {r[0] for r in spark.read.parquet(f"{data_dir}/raw_lines.parquet").select("year").distinct().collect()}
    silver = spark.read.parquet(f"{data_dir}/silver_obs.parquet").select(*LOADING_COLUMNS)
    kept = silver.where(~F.col("YEAR").isin(list(raw_years)))
    new = cleaning.clean_raw_layer(spark.read.parquet(f"{data_dir}/raw_lines.parquet"),
                                   spark.read.parquet(f"{data_dir}/stations.parquet"))
    assert got.where(~F.col("YEAR").isin(list(raw_years))).exceptAll(kept).count() == 0
    assert kept.exceptAll(got.where(~F.col("YEAR").isin(list(raw_years)))).count() == 0
    covered = got.where(F.col("YEAR").isin(list(raw_years)))
    assert covered.count() == new.count()
    assert covered.drop("CREATED_AT").exceptAll(new.drop("CREATED_AT")).count() == 0


def test_covered_year_without_rows_is_emptied(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/silver"
    base = _clean(spark, dt.datetime(2024, 1, 1))
    write_year_partitions(base.withColumn("YEAR", F.lit(1930)), path)
    write_year_partitions(base, path, [1929])
    assert read_year_partitions(spark, path).groupBy("YEAR").count().count() == 2
    write_year_partitions(base.where(F.lit(False)), path, [1930])
    years = {r[0] for r in read_year_partitions(spark, path).select("YEAR").distinct().collect()}
    assert years == {1929}
    assert read_year_partitions(spark, path).columns == list(LOADING_COLUMNS)
