"""Approximate and sampled jobs against exact brute-force answers, plus rescued tokens."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stationflow.plans import analysis, rawlayer
from tests.oracle import duck

CURRENT_VALID = """
WITH cur AS (
  SELECT s.* FROM silver_obs s
  JOIN (SELECT STN, WBAN, YEAR, max(CREATED_AT) AS latest FROM silver_obs GROUP BY STN, WBAN, YEAR) k
    ON s.STN = k.STN AND s.WBAN IS NOT DISTINCT FROM k.WBAN AND s.YEAR = k.YEAR AND s.CREATED_AT = k.latest)
SELECT CTRY, TEMP FROM cur WHERE TEMP IS NOT NULL AND NOT isnan(TEMP) AND TEMP <> 9999.9
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_temp_quantiles_within_rank_error(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    _, rows = duck(data_dir, CURRENT_VALID)
    groups: dict = {}
    for ctry, temp in rows:
        groups.setdefault(ctry, []).append(temp)
    got = {r["CTRY"]: r for r in analysis.approx_temp_quantiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for ctry, temps in groups.items():
        temps.sort()
        n = len(temps)
        assert got[ctry]["n_obs"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[ctry][col]
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks, (ctry, col, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_stations_within_error(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    _, rows = duck(data_dir, "SELECT CTRY, YEAR, count(DISTINCT {'s': STN, 'w': WBAN}) FROM silver_obs GROUP BY ALL")
    exact = {(c, y): n for c, y, n in rows}
    got = {(r["CTRY"], r["YEAR"]): r["n_stations"] for r in analysis.approx_distinct_stations(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n)


def test_sample_geo_points_is_a_seeded_sub_bag(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    population = Counter(tuple(r) for r in analysis.temp_geo_points(spark, data_dir).collect())
    n = sum(population.values())
    first = [tuple(r) for r in analysis.sample_geo_points(spark, data_dir, seed=5).collect()]
    again = [tuple(r) for r in analysis.sample_geo_points(spark, data_dir, seed=5).collect()]
    assert Counter(first) == Counter(again)
    assert not Counter(first) - population
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_stations_are_exact_shares(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    parsed = rawlayer.parse_current_lines(spark, data_dir).groupBy("STN").count().collect()
    total = sum(r["count"] for r in parsed)
    got = {r["STN"]: r["share"] for r in rawlayer.approx_heavy_stations(spark, data_dir).collect()}
    for r in parsed:
        share = r["count"] / total
        if share >= 0.011:
            assert abs(got[r["STN"]] - share) <= 0.001
        if share < 0.009:
            assert r["STN"] not in got


_INT = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN")
_FIELDS = ["WBAN", "TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP", "MXSPD", "GUST", "MAX", "MIN", "PRCP", "SNDP"]


def _expected_rescue(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "raw_lines.parquet")).to_pylist()
    latest = {}
    for r in rows:
        latest[r["file_name"]] = max(latest.get(r["file_name"], r["landed_at"]), r["landed_at"])
    out = Counter()
    for r in rows:
        if r["landed_at"] != latest[r["file_name"]]:
            continue
        tokens = re.split(r"[ \t\r\n\f]+", r["value"])
        date = tokens[2] if len(tokens) > 2 else None
        if date is None or not _INT.fullmatch(date) or not -2**31 <= int(date) < 2**31:
            continue
        rescued = {}
        for i, name in enumerate(_FIELDS):
            pos = 1 if name == "WBAN" else i + 2
            if pos >= len(tokens):
                continue
            tok = tokens[pos]
            ok = (_INT.fullmatch(tok) and -2**31 <= int(tok) < 2**31) if name == "WBAN" else _DOUBLE.fullmatch(tok)
            if not ok:
                rescued[name] = tok
        if len(tokens) > 16:
            rescued["_extra"] = " ".join(tokens[16:])
        out[(r["file_name"], tokens[0], json.dumps(rescued, sort_keys=True) if rescued else None)] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rescue_bad_values_matches_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = Counter()
    for r in rawlayer.rescue_bad_values(spark, data_dir).collect():
        doc = json.dumps(json.loads(r["_rescued_data"]), sort_keys=True) if r["_rescued_data"] else None
        got[(r["file_name"], r["STN"], doc)] += 1
    assert got == _expected_rescue(data_dir)
