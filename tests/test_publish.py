"""Published CSV files are read back without loss, by Spark and by Python's own reader."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest

from stationflow.plans import analysis, publish
from stationflow.schema import LOADING_COLUMNS, LOADING_SCHEMA
from tests.oracle import assert_same, assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_rows_equal_the_current_ones(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same(publish.publish_silver_csv(spark, data_dir), data_dir, analysis.CURRENT_GENERATION_SQL)


# Names invented for the test, with everything that could break a CSV file.
ODD_NAMES = [None, "", " ", " a ", ",", '"', '""', 'say "x", ok', "a\nb", "a\r\nb", "\r", "a\rb", "\\", '\\"', "ÄÖ ", "null", "#x", "\t", "'", "a\\,b"]


def test_any_text_and_number_survives(spark, tmp_path):
    rows = []
    for i, name in enumerate(ODD_NAMES):
        row = dict.fromkeys(LOADING_COLUMNS)
        row.update(STN=name, StationName=name, LON=name, YEAR=1990 + i % 2, TEMP=[0.1 + 0.2, float("nan"), float("-inf"), 1e300, -0.0][i % 5], WBAN=-i,
                   CREATED_AT=dt.datetime(1969, 12, 31, 23, 59, 59, i, tzinfo=dt.timezone.utc))
        rows.append(tuple(row[c] for c in LOADING_COLUMNS))
    table = spark.createDataFrame(rows, LOADING_SCHEMA)
    path = str(tmp_path / "csv")
    publish.publish_csv(table, path)
    assert_same_rows(map(tuple, publish.read_published(spark, path).collect()), map(tuple, table.collect()))
    read = []
    for name in glob.glob(f"{path}/{publish.FOLDER}=*/part-*"):
        with open(name, newline="", encoding="utf-8") as file:
            read += [r[0] for r in csv.reader(file)]
    assert sorted(read) == sorted(n or "" for n in ODD_NAMES)
    # Publishing one year again leaves the other alone.
    publish.publish_csv(table.where("YEAR = 1991 AND WBAN = -1"), path)
    assert publish.read_published(spark, path).count() == len(ODD_NAMES) // 2 + 1
