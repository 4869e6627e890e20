"""The fetcher over file:// urls and an injected client, with no network."""

from __future__ import annotations

from stationflow.operators.fetch import fetch_urls, year_manifest


def test_file_urls_and_folder_index(spark, tmp_path):
    (tmp_path / "1929").mkdir()
    (tmp_path / "1929" / "index.html").write_text('<a href="a.tar">a.tar</a>\n')
    (tmp_path / "1929" / "a.tar").write_bytes(b"\x00\x01")
    manifest = year_manifest(spark, f"file://{tmp_path}", 1929, 1930)
    got = {r["YEAR"]: r for r in fetch_urls(manifest, parallelism=2).collect()}
    assert got[1929]["status"] == 200 and got[1929]["content"].startswith(b"<a href")
    assert got[1929]["error"] is None and got[1929]["fetched_at"] is not None
    assert got[1930]["status"] is None and got[1930]["content"] is None and got[1930]["error"]
    direct = fetch_urls(spark.createDataFrame([(f"file://{tmp_path}/1929/a.tar",)], "url string")).first()
    assert direct["content"] == b"\x00\x01"


def test_injected_client_statuses(spark):
    def fake(url, timeout):
        # Responses made up for the test: one success, one server error, one network error.
        return {"u/ok": (200, b"body", None), "u/bad": (503, None, "HTTP 503")}.get(url, (None, None, "down"))

    df = spark.createDataFrame([("u/ok",), ("u/bad",), ("u/gone",), (None,)], "url string")
    got = {r["url"]: (r["status"], r["content"], r["error"] is not None) for r in fetch_urls(df, getter=fake).collect()}
    assert got == {"u/ok": (200, b"body", False), "u/bad": (503, None, True), "u/gone": (None, None, True),
                   None: (None, None, True)}
