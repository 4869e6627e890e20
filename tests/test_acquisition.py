"""Acquisition jobs against a plain-Python walk over the same fetched tables."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import io
import lzma
import os
import re
import tarfile

import pyarrow.parquet as pq
import pytest

from stationflow.operators.archives import ArchiveError, gunzip_text, read_tar_members
from stationflow.operators.fetch import fetch_urls
from stationflow.plans import acquisition


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _latest(rows):
    best = {}
    for r in rows:
        cur = best.get(r["url"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            best[r["url"]] = r
    return best


def _expected_ingest(data_dir):
    """Members landed by ingest, and failure keys, computed without Spark."""
    listings = _latest(_rows(data_dir, "listings"))
    archives = _latest(_rows(data_dir, "archives"))
    failures = set()
    wanted = set()
    for url, page in listings.items():
        if page["status"] != 200:
            failures.add(("listing", url))
            continue
        if page["html"] is None:
            continue
        for no, line in enumerate(page["html"].split("\n"), start=1):
            if ".tar" not in line:
                continue
            if '"' not in line:
                failures.add(("link", f"{url}#{no}"))
                continue
            wanted.add((page["year"], url.split("?", 1)[0] + line.split('"')[1]))
    texts = {}
    for year, aurl in wanted:
        a = archives.get(aurl)
        if a is None or a["status"] != 200 or a["content"] is None:
            failures.add(("archive", aurl))
            continue
        try:
            members = read_tar_members(a["content"])
        except ArchiveError:
            failures.add(("archive", aurl))
            continue
        for no, name, data in members:
            try:
                text = gunzip_text(data)
            except ValueError:
                failures.add(("member", f"{aurl}#{name}"))
                continue
            key = (year, name)
            rank = (a["fetched_at"], no)
            if key not in texts or rank > texts[key][0]:
                texts[key] = (rank, text)
    landed = {(y, n, f"{y}/{n.replace('.', '')}test.csv", t) for (y, n), (_, t) in texts.items()}
    return landed, failures


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_years_matches_plain_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    landed, failures = _expected_ingest(data_dir)
    got = {tuple(r) for r in acquisition.ingest_years(spark, data_dir).collect()}
    assert got == landed
    got_fail = {(r["stage"], r["item"]) for r in acquisition.archive_failures(spark, data_dir).collect()}
    assert got_fail == failures


def test_explode_and_gunzip_round_trip(spark, tmp_path):
    # Archives made up for the test: a good tar, a non-tar body and a truncated tar.
    first = gzip.compress(b"line 1\nline 2\n", mtime=0)
    good = io.BytesIO()
    with tarfile.open(fileobj=good, mode="w") as tf:
        for name, payload in [("a-1.op.gz", first),
                              ("readme.txt", b"skip me"),
                              ("broken.gz", b"not gzip at all"),
                              ("latin.gz", gzip.compress("café".encode("latin-1"))),
                              ("empty.gz", gzip.compress(b"")),
                              ("a-1.op.gz", gzip.compress(b"later copy\n"))]:
            info = tarfile.TarInfo(name)
            info.size = len(payload)
            tf.addfile(info, io.BytesIO(payload))
    good_bytes = good.getvalue()
    truncated = good_bytes[:700]
    rows = [(1929, "u/good.tar", good_bytes), (1929, "u/html.tar", b"<html>oops</html>"),
            (1929, "u/cut.tar", truncated), (1929, "u/none.tar", None)]
    df = spark.createDataFrame(rows, "YEAR int, url string, content binary")
    from stationflow.operators import archives as arc

    members = arc.explode_tar_members(df, ["YEAR", "url"]).collect()
    by_url = {}
    for r in members:
        by_url.setdefault(r["url"], []).append(r)
    good_rows = sorted(by_url["u/good.tar"], key=lambda r: r["member_no"])
    assert [(r["member_no"], r["member_name"]) for r in good_rows] == [
        (1, "a-1.op.gz"), (3, "broken.gz"), (4, "latin.gz"), (5, "empty.gz"), (6, "a-1.op.gz")]
    assert good_rows[0]["content"] == first
    for bad in ("u/html.tar", "u/cut.tar"):
        assert len(by_url[bad]) == 1 and by_url[bad][0]["member_name"] is None
        assert by_url[bad][0]["error"]
    assert "u/none.tar" not in by_url

    texts = arc.gunzip_members(arc.explode_tar_members(df, ["YEAR", "url"]).where("member_name IS NOT NULL"))
    decoded = {(r["member_no"]): (r["text"], r["error"] is not None) for r in texts.collect()
               if r["url"] == "u/good.tar"}
    assert decoded[1] == ("line 1\nline 2\n", False)
    assert decoded[3][0] is None and decoded[3][1]
    assert decoded[4][0] is None and decoded[4][1]
    assert decoded[5] == ("", False)
    assert decoded[6] == ("later copy\n", False)


def _tar(*members):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as tf:
        for name, payload in members:
            info = tarfile.TarInfo(name)
            info.size = len(payload)
            tf.addfile(info, io.BytesIO(payload))
    return out.getvalue()


def test_which_archives_are_readable():
    # An archive made up for the test: two members of two data blocks each.
    whole = _tar(("a.gz", b"x" * 700), ("b.txt", b"y" * 700))
    members_end = 2 * (512 + 1024)
    for good in (whole, gzip.compress(whole), bz2.compress(whole), lzma.compress(whole), whole[:members_end],
                 whole[:members_end] + b"no header" * 100):
        assert read_tar_members(good) == [(1, "a.gz", b"x" * 700)]
    assert read_tar_members(bytes(1024)) == []
    for name in ("BZh9.gz", "\x1f\x8b.gz", "\udcff.gz"):
        assert [m[0] for m in read_tar_members(_tar((name, b"x")))] == [1]
    for bad in (b"", b"<html></html>" * 100, whole[:members_end - 1], whole[:600], gzip.compress(whole)[:-9],
                bz2.compress(whole)[:-5], lzma.compress(whole)[:-5]):
        with pytest.raises(ArchiveError):
            read_tar_members(bad)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_archives_to_fetch_match_plain_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    tries = {}
    for r in _rows(data_dir, "archives"):
        good = False
        if r["status"] == 200 and r["content"] is not None:
            try:
                read_tar_members(r["content"])
                good = True
            except ArchiveError:
                pass
        tries.setdefault(r["url"], []).append(r["fetched_at"].replace(tzinfo=None) if good else None)
    linked = {}
    for url, page in _latest(_rows(data_dir, "listings")).items():
        for line in (page["html"] or "").split("\n") if page["status"] == 200 else []:
            if ".tar" in line and '"' in line:
                stamp = re.search(r"\d{4}-\d\d-\d\d \d\d:\d\d", line)
                try:
                    changed = stamp and dt.datetime.fromisoformat(stamp[0])
                except ValueError:
                    changed = None
                linked.setdefault((page["year"], url.split("?", 1)[0] + line.split('"')[1]), []).append(changed)
    want = set()
    for (year, url), changes in linked.items():
        changed = max((c for c in changes if c), default=None)
        last = max((t for t in tries.get(url, []) if t), default=None)
        reason = "new" if url not in tries else "failed" if last is None else "changed" if changed and changed > last else None
        if reason:
            want.add((year, url, reason, changed, last))
    rows = acquisition.archives_to_fetch(spark, data_dir).selectExpr(
        "YEAR", "archive_url", "reason", "string(modified)", "string(last_good_at)").collect()
    got = {(*r[:3], *[v and dt.datetime.fromisoformat(v) for v in r[3:]]) for r in rows}
    assert got == want and len(rows) == len(want) and want


def test_download_from_urls_keeps_going(spark, tmp_path):
    # Responses made up for the test, for two years, a broken member and an unquoted link.
    text = {n: gzip.compress(n.encode()) for n in ("one", "two", "three")}
    answers = {
        "b/1950/?page=1": b'<a href="x.tar">\n<td>y.tar\n<a href="gone.tar">',
        "b/1950/?page=2": b'caf\xe9\n<a href="z.tar">',
        "b/1950/x.tar": _tar(("a.op.gz", text["one"]), ("c.op.gz", text["two"])),
        "b/1950/z.tar": _tar(("a.op.gz", text["three"]), ("c.op.gz", b"not gzip")),
    }

    def fake(url, timeout):
        return (200, answers[url], None) if url in answers else (404, None, "HTTP 404")

    pages = spark.createDataFrame([(1950, "b/1950/?page=1", "b/1950/"), (1950, "b/1950/?page=2", "b/1950/"),
                                   (1951, "b/1951/", "b/1951/")], "YEAR int, url string, folder string")
    raw, failures = str(tmp_path / "raw"), str(tmp_path / "failures")
    for _ in range(2):
        acquisition.download(pages, raw, failures, lambda manifest: fetch_urls(manifest, getter=fake))
        landed = {(r["member_name"], r["text"], r["archive_url"]) for r in spark.read.parquet(raw).collect()}
        assert landed == {("a.op.gz", "three", "b/1950/z.tar"), ("c.op.gz", "two", "b/1950/x.tar")}
    assert not (tmp_path / "raw" / "YEAR=1951").exists()
    assert sorted({(r["stage"], r["item"], r["status"]) for r in spark.read.parquet(failures).collect()}, key=str) == [
        ("archive", "b/1950/gone.tar", 404), ("link", "b/1950/?page=1#2", None), ("listing", "b/1951/", 404),
        ("member", "b/1950/z.tar#c.op.gz", 200)]
