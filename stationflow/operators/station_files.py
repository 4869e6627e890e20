"""Read fetched station list files: CSV bytes to one row per station record."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.schema import REQUIRED_STATION_COLUMNS, STATION_HEADER

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_station_csv(content: bytes | None, header: dict[str, str], required: tuple[str, ...]) -> list[list[str | None]]:
    """Data rows of a station list file in the order of ``header`` (column to header name).

    Header names are found in any order and case; further columns are left out, and an
    absent column or empty field is None. Raises ValueError unless the file is UTF-8 CSV
    with the required columns and at least one data row.
    """
    if content is None:
        raise ValueError("no content")
    csv.field_size_limit(2**31 - 1)
    try:
        rows = [row for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="\n")) if row]
    except csv.Error as exc:
        raise ValueError(f"not CSV: {exc}") from exc
    names = [name.upper() for name in rows[0]] if rows else []
    missing = [header[c] for c in required if header[c] not in names]
    if missing:
        raise ValueError(f"header without {', '.join(missing)}")
    if len(rows) < 2:
        raise ValueError("no data rows")
    places = [names.index(name) if name in names else len(names) for name in header.values()]
    return [[row[i] or None if i < min(len(row), len(names)) else None for i in places] for row in rows[1:]]


def station_records(fetches: DataFrame) -> DataFrame:
    """Station records of every fetched file: ``url``, ``fetched_at``, the station columns, ``error``.

    ``fetches`` has ``url``, ``status``, ``content`` and ``fetched_at``. A fetch that failed
    or holds no usable list gives one row with an ``error`` and no record.
    """
    source = fetches.select("url", "fetched_at", "status", F.when(F.col("status") == 200, F.col("content")).alias("content"))
    header, required = STATION_HEADER, REQUIRED_STATION_COLUMNS
    text = [T.StructField(name, T.StringType()) for name in (*header, "error")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                status = batch.column("status")[i].as_py()
                try:
                    if status != 200:
                        raise ValueError(f"fetch returned status {status}")
                    rows = [[*row, None] for row in read_station_csv(batch.column("content")[i].as_py(), header, required)]
                except ValueError as exc:
                    rows = [[None] * len(header) + [str(exc)]]
                place = pa.array([i] * len(rows), pa.int64())
                columns = {key: batch.column(key).take(place) for key in ("url", "fetched_at")}
                columns.update((name, pa.array(values, pa.string())) for name, values in zip((*header, "error"), zip(*rows)))
                yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(run, T.StructType([source.schema["url"], source.schema["fetched_at"], *text]))
