"""Station fields of stored observations follow the list, and only where they have to."""

from __future__ import annotations

import os
import re

import pytest

from stationflow.plans import analysis, station_list, upkeep
from stationflow.schema import LOADING_COLUMNS, LOADING_SCHEMA
from stationflow.sinks.parquet import read_year_partitions, write_year_partitions
from tests.oracle import assert_same_rows

FIELDS = {"CTRY": "ctry", "STATE": "state", "StationName": "station_name", "LAT": "lat", "LON": "lon"}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_update_matches_a_plain_walk(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    listed = {}
    for r in station_list.refresh_station_list(spark, data_dir).collect():
        if r["usaf"] is not None and re.fullmatch("[0-9]+", r["wban"] or ""):
            listed.setdefault((r["usaf"], int(r["wban"])), set()).add(tuple(r[c] for c in FIELDS.values()))
    wanted, changed = [], 0
    for r in analysis.current_generation(spark, data_dir).select(*LOADING_COLUMNS).collect():
        row, found = r.asDict(), listed.get((r["STN"], r["WBAN"]), ())
        if len(found) == 1:
            row |= dict(zip(FIELDS, next(iter(found))))
        changed += tuple(row.values()) != tuple(r)
        wanted.append(tuple(row.values()))
    assert len(wanted) > 0 and (changed or scale == "odd")
    assert_same_rows(map(tuple, upkeep.update_station_fields(spark, data_dir).collect()), wanted)


def test_only_years_with_changes_are_rewritten(spark, tmp_path):
    store = str(tmp_path / "silver")
    rows = [dict.fromkeys(LOADING_COLUMNS) | {"STN": stn, "WBAN": 7, "YEAR": year, "CTRY": "AA"} for stn, year in (("1", 1990), ("1", 1990), ("2", 1991))]
    write_year_partitions(spark.createDataFrame([tuple(r.values()) for r in rows], LOADING_SCHEMA), store)
    stations = spark.createDataFrame([("1", "00007", "BB", None, None, None, None), ("2", "7", "BB", None, None, None, None), ("2", "07", "CC", None, None, None, None)],
                                     "usaf string, wban string, ctry string, state string, station_name string, lat string, lon string")
    before = sorted(os.listdir(f"{store}/YEAR=1991"))
    assert upkeep.update_station_fields_in(spark, store, stations) == {1990: 2}
    assert sorted(os.listdir(f"{store}/YEAR=1991")) == before
    assert sorted((r["STN"], r["CTRY"]) for r in read_year_partitions(spark, store).collect()) == [("1", "BB"), ("1", "BB"), ("2", "AA")]
    assert upkeep.update_station_fields_in(spark, store, stations) == {}
