"""Station list files: reading, refreshing the stored list, and its history."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq
import pytest

from stationflow.plans import station_list

FETCHES = "url string, status int, content binary, fetched_at timestamp"
NAMES = ["USAF", "WBAN", "STATION NAME", "CTRY", "STATE", "ICAO", "LAT", "LON", "ELEV(M)", "BEGIN", "END"]


def _good_fetches(data_dir):
    """Per url, its good fetches in order, as ``(fetched_at, records)``."""
    out = {}
    for r in sorted(pq.read_table(os.path.join(data_dir, "station_fetches.parquet")).to_pylist(), key=lambda r: r["fetched_at"]):
        try:
            text = (r["content"] or b"").decode("utf-8")
        except UnicodeDecodeError:
            continue
        if r["status"] != 200 or not text:
            continue
        head, *rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row] or [[]]
        head = [h.upper() for h in head]
        if not rows or not {"USAF", "CTRY", "STATE", "STATION NAME", "LAT", "LON"} <= set(head):
            continue
        records = [tuple((dict(zip(head, row)).get(n) or None) for n in NAMES) for row in rows]
        out.setdefault(r["url"], []).append((r["fetched_at"].replace(tzinfo=None), records))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_refresh_and_history_match_a_plain_walk(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    good = _good_fetches(data_dir)
    want = sorted((repr((url, f[-1][0], *rec)) for url, f in good.items() for rec in f[-1][1]))
    # Times are compared as text in the session's time zone, UTC.
    stored = station_list.refresh_station_list(spark, data_dir).withColumn("fetched_at", station_list.F.col("fetched_at").cast("string"))
    got = sorted(repr((r[0], dt.datetime.fromisoformat(r[1]), *r[2:])) for r in stored.collect())
    assert got == want and got

    history = set()
    for url, fetches in good.items():
        for rec in {rec for _, recs in fetches for rec in recs}:
            start = None
            for at, recs in fetches:
                if rec in recs:
                    start = start or at
                elif start:
                    history.add((url, *rec, start, at))
                    start = None
            if start:
                history.add((url, *rec, start, None))
    rows = station_list.station_list_history(spark, data_dir)
    rows = rows.withColumns({c: station_list.F.col(c).cast("string") for c in ("valid_from", "valid_to")}).collect()
    found = [(*r[:-2], *[v and dt.datetime.fromisoformat(v) for v in r[-2:]]) for r in rows]
    assert len(found) == len(history) and set(found) == history


def test_a_bad_fetch_keeps_the_stored_records(spark, tmp_path):
    # Station files made up for the test.
    def fetch(day, status, body):
        return spark.createDataFrame([("u/a.csv", status, body, dt.datetime(2024, 1, day))], FETCHES)

    def refresh(fetches):
        stored = station_list.refresh_station_list_to(fetches, str(tmp_path / "list"), str(tmp_path / "failures"))
        return [(r["usaf"], r["station_name"], r["wban"]) for r in stored.collect()]

    head = b"lat,LON,Usaf,ctry,state,Station Name\r\n"
    assert refresh(fetch(1, 503, None)) == []
    assert refresh(fetch(2, 200, head + b'1,2,000010,AA,,"A, ""B""\nC"\r\n\r\n')) == [("000010", 'A, "B"\nC', None)]
    for status, body in [(404, head + b"1,2,3,4,5,6\n"), (200, b"<html></html>"), (200, head), (200, head + b"\xff,2,3,4,5,6\n"), (200, b"")]:
        assert refresh(fetch(3, status, body)) == [("000010", 'A, "B"\nC', None)]
    assert refresh(fetch(4, 200, head + b"1,2,000020,AA,,D\n")) == [("000020", "D", None)]
    assert refresh(fetch(1, 200, head + b"1,2,000030,AA,,E\n")) == [("000020", "D", None)]
    assert spark.read.parquet(str(tmp_path / "failures")).count() == 6
