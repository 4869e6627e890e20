"""Writers for the silver store and other Parquet outputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stationflow.schema import LOADING_COLUMNS, LOADING_SCHEMA


def write_year_partitions(df: DataFrame, path: str, covered_years: Iterable[object] | None = None,
                          partition_col: str = "YEAR", written: Iterable[object] | None = None) -> None:
    """Replace the ``YEAR=`` folders of ``path`` that this run covers, leaving the others.

    Rows are rebalanced by year before writing so a large year is split over many tasks
    and a small one is not spread thin. With dynamic partition overwrite a year that
    produced no rows would keep its old files; the years actually written are observed
    during the same write (or given as ``written``), and each covered year without rows
    is then overwritten with an empty frame, so it ends up empty.
    """
    seen = Observation(f"written_{uuid.uuid4().hex}")
    observed = df if written is not None else df.observe(seen, F.collect_set(F.col(partition_col)).alias("values"))
    (
        observed.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    if covered_years is None:
        return
    if written is None:
        written = seen.get.get("values") or []
    empty = df.drop(partition_col).limit(0)
    for value in sorted({str(y) for y in covered_years} - {str(w) for w in written}):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")


def read_year_partitions(spark, path: str, columns: Iterable[str] = LOADING_COLUMNS) -> DataFrame:
    """Read a ``YEAR=``-partitioned store back in the given column order."""
    return spark.read.schema(LOADING_SCHEMA).parquet(path).select(*columns)


def ensure_table(like: DataFrame, path: str, partition_col: str | None = None) -> DataFrame:
    """Create ``path`` as an empty Parquet table shaped like ``like`` unless it has data, and read it.

    Appending an empty frame leaves existing files untouched and makes the folder exist,
    so a first run reads an empty table instead of failing on a missing path.
    """
    writer = like.limit(0).write.mode("append")
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)
    return like.sparkSession.read.schema(like.schema).parquet(path)
