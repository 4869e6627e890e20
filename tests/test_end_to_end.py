"""The end-to-end job: same answer on a rerun, and equal to a plain-Python computation."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from stationflow.plans.end_to_end import run_pipeline
from stationflow.session import table_name
from tests.test_acquisition import _expected_ingest

_INT = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN")


def _expected_means(data_dir):
    landed, _ = _expected_ingest(data_dir)
    stations = pq.read_table(os.path.join(data_dir, "stations.parquet")).to_pylist()
    by_usaf = {}
    for s in stations:
        by_usaf.setdefault(s["usaf"], []).append(s["ctry"])
    sums = {}
    for _, _, _, text in landed:
        body = re.sub(r"(\r\n|\r|\n)$", "", text)
        for line in re.split(r"\r\n|\r|\n", body):
            tokens = re.split(r"[ \t\r\n\f]+", line)
            if len(tokens) < 3 or not _INT.fullmatch(tokens[2]) or not -2**31 <= int(tokens[2]) < 2**31:
                continue
            if len(tokens) < 4 or not _DOUBLE.fullmatch(tokens[3]):
                continue
            temp = float(tokens[3].rstrip("dDfF"))
            if temp != temp:
                continue
            for ctry in by_usaf.get(tokens[0], []):
                total, n = sums.get(ctry, (0.0, 0))
                sums[ctry] = (total + temp, n + 1)
    return {c: t / n for c, (t, n) in sums.items()}, sum(n for _, n in sums.values())


def test_pipeline_reruns_to_the_same_means(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    listings = spark.read.parquet(f"{data_dir}/listings.parquet").withColumnRenamed("year", "YEAR")
    archives = spark.read.parquet(f"{data_dir}/archives.parquet").withColumnRenamed("year", "YEAR")
    stations = spark.read.parquet(f"{data_dir}/stations.parquet")
    root, name = str(tmp_path / "run"), table_name("weather_auto")
    first = run_pipeline(spark, listings, archives, stations, root, name)
    got1 = {r["CTRY"]: r["AVG_TEMP"] for r in first.averages.collect()}
    second = run_pipeline(spark, listings, archives, stations, root, name)
    got2 = {r["CTRY"]: r["AVG_TEMP"] for r in second.averages.collect()}
    want, n_points = _expected_means(data_dir)
    assert set(got1) == set(want) == set(got2)
    for c in want:
        assert abs(got1[c] - want[c]) < 1e-9 and abs(got2[c] - want[c]) < 1e-9
    # The append-only serving table holds both runs; each run's analysis sees its own.
    assert spark.table(name).select("CREATED_AT").distinct().count() == 2
    assert first.points.count() == n_points
