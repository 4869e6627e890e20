"""Physical plans: pruned scans, pushed filters, checked broadcasts, no per-key windows on raw rows."""

from __future__ import annotations

import contextlib
import io
import os

from stationflow.operators.generations import latest_versions
from stationflow.plans import analysis, cleaning
from stationflow.schema import STATION_YEAR


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_country_mean_reads_two_columns_with_pushed_filter(spark, data_root):
    plan = _plan(analysis.country_mean_temp(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<TEMP:double,CTRY:string>" in plan
    assert "PushedFilters: [IsNotNull(TEMP)]" in plan
    assert "partial_avg" in plan


def test_current_rows_use_an_aggregate_not_a_window(spark, data_root):
    # The key table is stored once, so its plan is looked at on its own.
    silver = spark.read.parquet(os.path.join(data_root, "sf0.01", "silver_obs.parquet"))
    keys = _plan(latest_versions(silver, STATION_YEAR, "CREATED_AT"))
    assert "partial_max" in keys and "Window" not in keys
    assert "ReadSchema: struct<STN:string,WBAN:int,YEAR:int,CREATED_AT:timestamp>" in keys
    plan = _plan(analysis.current_country_mean_temp(spark, os.path.join(data_root, "sf0.01")))
    assert "Window" not in plan
    # The small key table is broadcast after its row count is checked, so the rows
    # themselves are never shuffled for the semi-join.
    assert "BroadcastHashJoin LeftSemi" in plan
    spark.conf.set("stationflow.latest.broadcastRows", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(analysis.current_country_mean_temp(spark, os.path.join(data_root, "sf0.01")))
        assert "SortMergeJoin LeftSemi" in plan
    finally:
        spark.conf.unset("stationflow.latest.broadcastRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_station_join_is_broadcast_after_the_size_check(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{data_dir}/raw_lines.parquet")
    stations = spark.read.parquet(f"{data_dir}/stations.parquet")
    # With size-based broadcasting off, only the checked hint can broadcast the stations.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin Inner" in _plan(cleaning.clean_raw_layer(lines, stations))
        spark.conf.set("stationflow.broadcast.maxRows", "1")
        plan = _plan(cleaning.clean_raw_layer(lines, stations))
        assert "BroadcastHashJoin Inner" not in plan and "SortMergeJoin Inner" in plan
    finally:
        spark.conf.unset("stationflow.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_days_rank_runs_on_aggregated_values(spark, data_root):
    plan = _plan(analysis.hottest_days_per_country(spark, os.path.join(data_root, "sf0.01")))
    window_at = plan.index("Window")
    # The window's input is the (country, TEMP) count aggregate, not the readings.
    assert "HashAggregate" in plan[window_at:]
