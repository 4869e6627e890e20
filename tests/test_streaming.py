"""Streaming jobs on small drops built by the tests: restarts, replays and merges."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from stationflow.schema import LOADING_COLUMNS, LOADING_SCHEMA
from stationflow.streaming.merge import merge_latest, read_merged

T0 = dt.datetime(2024, 1, 1)


def _rows(spark, specs):
    """Silver rows (STN, WBAN, YEAR, YEARMODA, TEMP, CREATED_AT, CTRY) in the loading schema."""
    data = []
    for stn, wban, year, day, temp, created, ctry in specs:
        row = {c: None for c in LOADING_COLUMNS}
        row.update(STN=stn, WBAN=wban, YEAR=year, YEARMODA=day, TEMP=temp, CREATED_AT=created, CTRY=ctry)
        data.append(tuple(row[c] for c in LOADING_COLUMNS))
    return spark.createDataFrame(data, LOADING_SCHEMA)


def _drop(df, path):
    df.coalesce(1).write.mode("overwrite").parquet(path)


def test_merge_latest_is_idempotent_and_ignores_older_writes(spark, tmp_path):
    keys = ["STN", "WBAN", "YEAR"]
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    first = _rows(spark, [("1", None, 1990, 19900101, 1.0, t1, "AA"), ("2", 2, 1990, 19900101, 2.0, t1, "AA")])
    newer = _rows(spark, [("1", None, 1990, 19900102, 3.0, t2, "AA"), ("1", None, 1990, 19900103, 3.0, t2, "AA")])
    older = _rows(spark, [("1", None, 1990, 19900101, 9.0, t1 - dt.timedelta(days=1), "AA")])
    equal = _rows(spark, [("2", 2, 1990, 19900102, 4.0, t1, "AA")])

    for with_versions in (True, False):
        target = str(tmp_path / f"target-{with_versions}")

        def merge(df, batch_id):
            versions = df.select(*keys, "CREATED_AT") if with_versions else None
            merge_latest(df, versions, target, str(tmp_path / f"s{batch_id}-{uuid.uuid4().hex}"),
                         keys, "CREATED_AT", batch_id, 4)

        merge(first, 0)
        merge(newer, 1)
        merge(newer, 1)  # a replayed batch changes nothing
        merge(older, 2)
        merge(equal, 3)
        got = sorted((r["STN"], r["YEARMODA"], r["TEMP"])
                     for r in read_merged(spark, target, LOADING_COLUMNS).collect())
        assert got == [("1", 19900102, 3.0), ("1", 19900103, 3.0), ("2", 19900101, 2.0), ("2", 19900102, 4.0)]


def test_merge_stages_no_file_for_each_task_and_bucket(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id AS k", "cast(id % 40 AS string) AS part", "1 AS v").repartition(8, "k")
    merge_latest(rows, None, str(tmp_path / "target"), str(tmp_path / "staging"), ["k"], "v", 0, 1, within=["part"])
    staged = [f for _, _, names in os.walk(tmp_path / "staging" / "rows") for f in names if f.endswith(".parquet")]
    assert len(staged) <= 8
    assert spark.read.parquet(str(tmp_path / "target" / "rows")).count() == 4000
