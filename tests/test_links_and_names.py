"""Link extraction on listing lines and raw-name collisions, on inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import tarfile

from stationflow.operators.links import extract_archive_links
from stationflow.plans import acquisition


def test_first_quoted_string_rule(spark):
    # Listing lines made up for the test.
    html = "\n".join([
        '<a href="obs_1929.tar">obs_1929.tar</a>',
        '<a href="notes.txt">notes</a>',
        '<td class="n"><a href="b.tar">b</a></td>',
        "see old.tar",
        '<a href="obs_1929.tar.md5">md5</a>',
        'x.tar " unterminated',
    ])
    pages = spark.createDataFrame([(1929, "https://host/pub/daily/1929/?page=1", html)], "YEAR int, url string, html string")
    got = [(r["line_no"], r["link"], r["archive_url"], r["error"] is not None)
           for r in extract_archive_links(pages).orderBy("line_no").collect()]
    assert got == [
        (1, "obs_1929.tar", "https://host/pub/daily/1929/obs_1929.tar", False),
        (3, "n", "https://host/pub/daily/1929/n", False),
        (4, None, None, True),
        (5, "obs_1929.tar.md5", "https://host/pub/daily/1929/obs_1929.tar.md5", False),
        (6, " unterminated", "https://host/pub/daily/1929/ unterminated", False),
    ]


def _tar(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tf:
        for name, payload in members:
            info = tarfile.TarInfo(name)
            info.size = len(payload)
            tf.addfile(info, io.BytesIO(payload))
    return buf.getvalue()


def test_names_that_collide_once_dots_are_removed(spark, tmp_path):
    body = gzip.compress(b"000010 99999 19290101 40.0\n")
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Archives made up for the test: two names that differ only by a dot, in two fetches.
    rows = [
        (1929, "u/a.tar", 200, _tar([("x.op.gz", body), ("y.op.gz", body)]), at),
        (1929, "u/b.tar", 200, _tar([("xop.gz", body), ("x.op.gz", body)]), at),
        (1930, "u/c.tar", 200, _tar([("xop.gz", body)]), at),
        (1930, "u/d.tar", 404, None, at),
    ]
    schema = "year int, url string, status int, content binary, fetched_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "archives.parquet"))
    got = [tuple(r) for r in acquisition.raw_name_collisions(spark, str(tmp_path)).collect()]
    assert got == [(1929, "1929/xopgztest.csv", ["x.op.gz", "xop.gz"], 2)]
