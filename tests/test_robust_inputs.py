"""Inputs that arrive late, damaged or laid out differently."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from stationflow.functions.parsing import nth_token
from stationflow.operators.fetch import fetch_urls
from stationflow.operators.joins import checked_broadcast
from stationflow.plans.analysis import sample_geo_points
from stationflow.plans.stations import current_station_snapshot, snapshot_stations_to
from stationflow.streaming.merge import merge_latest


def test_missing_tokens_are_not_split_off_others(spark):
    lines = ["000010  19290101", "  000010  19290101", "a b", "a\t b \r19290101 c", "", "a  b  "]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    assert [r[0] for r in df.select(nth_token("value", 2)).collect()] == ["", "19290101", "", "19290101", "", ""]


def test_every_bad_url_is_a_row_and_tasks_share_the_urls(spark):
    urls = spark.createDataFrame([("http://host.invalid/a b",), (None,), *[(f"u{i}",) for i in range(40)]], "url string").coalesce(1)
    rows = fetch_urls(urls, timeout=1).collect()
    assert len(rows) == 42 and all(r["error"] and r["content"] is None for r in rows)
    stub = fetch_urls(urls, getter=lambda url, timeout: (200, b"", None))
    assert stub.select(F.spark_partition_id()).distinct().count() > 1


def test_a_sample_does_not_depend_on_partitions(spark, mid_dir):
    first = sample_geo_points(spark, mid_dir, fraction=0.05)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        second = sample_geo_points(spark, mid_dir, fraction=0.05)
        assert first.count() > 0 and first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_snapshot_keeps_its_own_columns(spark, tmp_path):
    old = spark.createDataFrame([("1", "US", "", "n", "1", "2")], "USAF string, CTRY string, STATE string, `STATION NAME` string, LAT string, LON string")
    assert snapshot_stations_to(old, str(tmp_path / "s"))
    assert snapshot_stations_to(old.withColumn("source", F.lit("x")), str(tmp_path / "s"))
    stored = current_station_snapshot(spark, str(tmp_path / "s"))
    assert {"station_name", "source"} <= set(stored.columns) and stored.count() == 1


def test_broadcast_is_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr("stationflow.operators.joins.MAX_BROADCAST_BYTES", 100)
    def plan(df):
        return df._jdf.queryExecution().toString()

    assert "broadcast" in plan(checked_broadcast(spark.range(5)))
    assert "broadcast" not in plan(checked_broadcast(spark.range(5).select(F.lit("x" * 50).alias("v"))))


def test_a_merge_replayed_after_a_crash_loses_nothing(spark, tmp_path):
    target, keep = str(tmp_path / "t"), lambda: {r["k"]: r["v"] for r in spark.read.parquet(f"{target}/rows").collect()}
    make = lambda rows: spark.createDataFrame(rows, "k string, v int")
    merge_latest(make([("a", 1), ("b", 1)]), None, target, str(tmp_path / "s0"), ["k"], "v", 0, 1)
    merge_latest(make([("c", 1)]), None, target, str(tmp_path / "s1"), ["k"], "v", 1, 1)
    # As after a crash while a bucket was being replaced.
    shutil.rmtree(next((tmp_path / "t" / "rows").glob("_bucket=*")))
    merge_latest(make([("c", 1)]), None, target, str(tmp_path / "s1"), ["k"], "v", 1, 1)
    assert keep() == {"a": 1, "b": 1, "c": 1}


@pytest.mark.parametrize("line", ["STN--- WBAN YEARMODA", "", "1 2", "1  2  3"])
def test_a_line_is_either_parsed_or_rejected(spark, line):
    from stationflow.functions.parsing import lenient_int, token_at, tokenize

    df = spark.createDataFrame([(line,)], "value string")
    row = df.select(lenient_int(nth_token("value", 2)), lenient_int(token_at(tokenize("value"), 2))).first()
    assert row[0] == row[1]
