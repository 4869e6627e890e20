"""Station identity groups against a union-find, and the snapshot check."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from stationflow.plans import stations


def _union_find_identities(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "stations.parquet"), columns=["usaf", "wban"]).to_pylist()
    nodes = sorted({(r["usaf"], r["wban"]) for r in rows}, key=repr)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_usaf, by_wban = {}, {}
    for n in nodes:
        u, w = n
        if u != "999999":
            by_usaf.setdefault(u, []).append(n)
        if w is not None and w != "99999":
            by_wban.setdefault(w, []).append(n)
    for group in list(by_usaf.values()) + list(by_wban.values()):
        for other in group[1:]:
            parent[find(other)] = find(group[0])
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        ident = min(f"{u}-{w or ''}" for u, w in members)
        for m in members:
            out[m] = (ident, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_identity_components_match_union_find(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = {(r["usaf"], r["wban"]): (r["identity"], r["n_pairs"])
           for r in stations.station_identity_components(spark, data_dir).collect()}
    assert got == _union_find_identities(data_dir)


def test_chain_needs_several_rounds(spark):
    from stationflow.operators.graph import membership_components

    # A path a-b-c-d-e linked through alternating groups.
    members = [("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("c", "g3"), ("d", "g3"), ("d", "g4"),
               ("e", "g4"), ("z", "g9")]
    m = spark.createDataFrame(members, "node string, group string")
    nodes = m.select("node").union(spark.createDataFrame([("lonely",)], "node string"))
    got = {r["node"]: r["label"] for r in membership_components(nodes, m).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "z": "z", "lonely": "lonely"}


def test_snapshot_rejects_bad_list_and_keeps_old(spark, tmp_path):
    root = str(tmp_path / "stations")
    good = spark.createDataFrame([("000010", "99999", "A", "AA", None, "+1", "+2")],
                                 "usaf string, wban string, station_name string, ctry string, state string, "
                                 "lat string, lon string")
    assert stations.snapshot_stations_to(good, root)
    assert not stations.snapshot_stations_to(good.drop("lat"), root)
    assert not stations.snapshot_stations_to(good.limit(0), root)
    assert [tuple(r) for r in stations.current_station_snapshot(spark, root).collect()] == [
        ("000010", "99999", "A", "AA", None, "+1", "+2")]
