"""Readers for the project's tables and raw inputs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The year of a stored file: the name of its folder.
YEAR_FOLDER = r"/(?:year=)?([0-9]{4})/[^/]+$"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None, **options: str) -> DataFrame:
    """CSV files read as text columns, named by the header or, for files without one, by ``columns`` in order.

    Fields may hold line ends, and quotes inside a quoted field are doubled. An empty field is
    NULL and a pair of quotes is empty text. ``options`` go to Spark's reader.
    """
    # Any text would do that no field holds: Spark reads it, not the empty text, as NULL.
    exact = {"multiLine": "true", "escape": '"', "nullValue": uuid.uuid4().hex, "emptyValue": ""}
    reader = spark.read.options(**exact | options)
    if columns is None:
        return reader.csv(path, header=True)
    return reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(path)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns to lower case with spaces as underscores (``STATION NAME`` to ``station_name``)."""
    return df.select([F.col(f"`{c}`").alias(c.strip().lower().replace(" ", "_")) for c in df.columns])


def scan_year_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw text files under ``<root>/<year>/`` or ``<root>/year=<year>/`` as ``(year, file_name, value)`` lines.

    A line ends at ``\\n``, ``\\r\\n`` or ``\\r``. The year is taken from the folder of each file, so one job reads every year;
    ``file_name`` is the path below ``root``.
    """
    lines = spark.read.text(f"{root.rstrip('/')}/*/*").select("value", F.col("_metadata.file_path").alias("_path"))
    return lines.select(
        F.regexp_extract("_path", YEAR_FOLDER, 1).cast("int").alias("year"),
        F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("file_name"),
        "value",
    )


def stored_years(spark: SparkSession, root: str) -> list[int]:
    """Years that have raw text files under ``root``, from the file names alone."""
    files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*")
    years = files.select(F.regexp_extract("path", YEAR_FOLDER, 1).try_cast("int").alias("year")).distinct()
    return sorted(r[0] for r in years.collect() if r[0] is not None)
