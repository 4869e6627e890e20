"""Replace partitions of a stored table so that a crash loses nothing.

Spark removes a partition's old files before the new ones are in place, so a run that
dies in between leaves it damaged. Here the new rows are first stored in full beside the
table and noted in a log; only then do they take their place. Whoever works on the table
next calls :func:`finish_replacements`, which repeats what was noted but not finished. The
notes and the stored copies stay in ``<table>-replacements``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.sinks.parquet import write_year_partitions

LOG_SCHEMA = "id string, partition_col string, covered array<string>, row_schema string, finished boolean, noted_at timestamp"


def _notes(path: str) -> str:
    return f"{path.rstrip('/')}-replacements"


def _note(spark: SparkSession, path: str, note: tuple, finished: bool) -> None:
    row = spark.createDataFrame([(*note, finished)], LOG_SCHEMA.removesuffix(", noted_at timestamp"))
    row.withColumn("noted_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{_notes(path)}/log")


def _put_in_place(spark: SparkSession, path: str, note: tuple) -> None:
    name, partition_col, covered, schema = note
    staged = spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(f"{_notes(path)}/{name}")
    written = [r[0] for r in staged.select(partition_col).distinct().collect()]
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    write_year_partitions(staged.limit(0), path, covered, partition_col, written)
    _note(spark, path, note, True)


def finish_replacements(spark: SparkSession, path: str) -> int:
    """Finish what earlier runs on the table at ``path`` had stored but not put in place; returns how many."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(f"{_notes(path)}/log")
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{_notes(path)}/log")
    open_notes = log.groupBy("id", "partition_col", "covered", "row_schema").agg(
        F.max("finished").alias("finished"), F.min("noted_at").alias("noted_at")).where("not finished").orderBy("noted_at").collect()
    for note in open_notes:
        _put_in_place(spark, path, tuple(note)[:4])
    return len(open_notes)


def replace_partitions(rows: DataFrame, path: str, covered: Iterable[object] = (), partition_col: str = "YEAR") -> None:
    """Replace the partitions of ``path`` that ``rows`` has, and empty those of ``covered`` that it lacks.

    ``rows`` may be read from ``path`` itself. Other partitions stay as they are.
    """
    note = (uuid.uuid4().hex, partition_col, sorted(str(c) for c in covered), rows.schema.json())
    rows.write.partitionBy(partition_col).parquet(f"{_notes(path)}/{note[0]}")
    _note(rows.sparkSession, path, note, False)
    _put_in_place(rows.sparkSession, path, note)
