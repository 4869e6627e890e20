"""Fetch urls on the executors, one response or error per row.

The manifest of urls is a DataFrame, repartitioned so several tasks fetch at once
while the number of partitions caps the load on the server. Each response becomes a
row ``(status, content, error, fetched_at)``; a failed fetch is a row too, never an
exception, so one bad url does not stop the others. A ``file://`` folder has no
listing, so a folder url is fetched as its ``index.html``.

Fetching inside a lazy plan runs again on every action and task retry: materialise
the result once (checkpoint or write it) before several consumers read it.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TASKS = 8

FETCH_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def http_get(url: str, timeout: float) -> tuple[int | None, bytes | None, str | None]:
    """``(status, body, error)`` of one GET; HTTP errors keep their status and drop the body."""
    target = url + "index.html" if url.startswith("file://") and url.endswith("/") else url
    try:
        with urllib.request.urlopen(target, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read(), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}: {exc.reason}"
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def year_manifest(spark, base_url: str, first_year: int, last_year: int) -> DataFrame:
    """One row ``(YEAR, url)`` per year, the url being ``<base>/<year>/``."""
    base = base_url.rstrip("/")
    return spark.range(first_year, last_year + 1).select(
        F.col("id").cast("int").alias("YEAR"),
        F.format_string(f"{base.replace('%', '%%')}/%d/", F.col("id").cast("int")).alias("url"),
    )


def fetch_urls(manifest: DataFrame, url_col: str = "url", timeout: float = 60.0,
               parallelism: int | None = None,
               getter: Callable[[str, float], tuple[int | None, bytes | None, str | None]] = http_get) -> DataFrame:
    """Add ``status``, ``content``, ``error`` and ``fetched_at`` to each manifest row.

    Only status 200 is a success; a non-200 status keeps its code with NULL content
    and a network error has NULL status. ``parallelism`` sets how many tasks fetch, at
    least ``DEFAULT_TASKS`` unless given; a task holds one response at a time. ``getter`` replaces the HTTP client (for tests or another protocol).
    """
    source = manifest.repartition(parallelism or max(DEFAULT_TASKS, manifest.sparkSession.sparkContext.defaultParallelism))
    out = T.StructType(list(source.schema.fields) + FETCH_FIELDS)
    names = source.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, url in enumerate(batch.column(url_col).to_pylist()):
                status, body, error = (None, None, "no url") if url is None else getter(url, timeout)
                cols = {n: batch.column(n).slice(row, 1) for n in names}
                cols["status"] = pa.array([status], pa.int32())
                cols["content"] = pa.array([body], pa.binary())
                cols["error"] = pa.array([error], pa.string())
                cols["fetched_at"] = pa.array([dt.datetime.now(dt.timezone.utc)], pa.timestamp("us", tz="UTC"))
                yield pa.RecordBatch.from_pydict(cols)

    return source.mapInArrow(run, out)


def as_text(fetched: DataFrame, content: str = "content", column: str = "html") -> DataFrame:
    """Decode fetched bytes as UTF-8 text into ``column`` (NULL when there is no body).

    Bytes that are not UTF-8 become replacement characters, so one odd page stops nothing.
    """
    return fetched.withColumn(column, F.make_valid_utf8(F.col(content).cast("string"))).drop(content)
