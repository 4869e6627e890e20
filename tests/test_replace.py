"""Replacing partitions survives a crash at any step."""

from __future__ import annotations

import datetime as dt

import pytest

from stationflow.plans.acquisition import RAW_FILE_SCHEMA, land_members
from stationflow.sinks import replace

TEXTS = "YEAR int, member_name string, archive_url string, raw_name string, text string"


def test_a_crash_while_landing_loses_no_member(spark, tmp_path, monkeypatch):
    root, put = str(tmp_path / "raw"), replace._put_in_place

    def texts(*rows):
        return spark.createDataFrame([(1990, name, "u", name, text) for name, text in rows], TEXTS)

    def landed():
        return {r["member_name"]: r["text"] for r in spark.read.schema(RAW_FILE_SCHEMA).parquet(root).collect()}

    land_members(texts(("a", "1"), ("b", "1")), root, dt.datetime(2024, 1, 1))

    def crash(spark, path, note):
        # As Spark does: the old files go first, then the run dies.
        spark.createDataFrame([], RAW_FILE_SCHEMA).drop("YEAR").write.mode("overwrite").parquet(f"{path}/YEAR=1990")
        raise RuntimeError("lost")

    monkeypatch.setattr(replace, "_put_in_place", crash)
    with pytest.raises(RuntimeError):
        land_members(texts(("b", "2"), ("c", "2")), root, dt.datetime(2024, 1, 2))
    assert landed() == {}
    monkeypatch.setattr(replace, "_put_in_place", put)
    land_members(texts(("c", "3")), root, dt.datetime(2024, 1, 3))
    assert landed() == {"a": "1", "b": "2", "c": "3"}
    assert replace.finish_replacements(spark, root) == 0


def test_covered_partitions_without_rows_are_emptied(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 1990), (2, 1991), (3, 1992)], "v int, YEAR int")
    replace.replace_partitions(rows, path)
    replace.replace_partitions(rows.where("v = 1").selectExpr("v + 10 AS v", "YEAR"), path, [1990, 1991])
    assert {tuple(r) for r in spark.read.parquet(path).select("v", "YEAR").collect()} == {(11, 1990), (3, 1992)}
