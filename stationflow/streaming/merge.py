"""Keyed upserts into a bucketed Parquet table, one micro-batch at a time.

Plain Parquet has no row-level MERGE, so the target is laid out in hash buckets of its
key (``_bucket=`` folders), optionally within a coarse column the key determines, such
as the year of a station-year, so that a batch of one year's files touches only that
year's buckets. A micro-batch rewrites only the buckets it touches: it reads
their rows and the stored key versions, keeps for every key the rows of the greatest
version (replacing older rows, adding equal ones, ignoring older arrivals), stages the
result in the run's own folder and swaps it in by dynamic partition overwrite.

Every written row carries the id of the batch that wrote it. A replayed batch first
drops what its earlier attempt wrote, so a batch retried after a failure gives the
same target as one that ran once. Nothing is swapped in before all of a batch is staged;
if it fails after that, its replay swaps the staged rows in again and reads no bucket
that may be half replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.generations import key_table_limit, latest_rows
from stationflow.operators.joins import checked_broadcast
from stationflow.sinks.parquet import ensure_table, write_year_partitions

BUCKET = "_bucket"
BATCH = "_batch"


def bucket_of(keys: Sequence[str], n_buckets: int, within: Sequence[str] = ()) -> Column:
    """Bucket label of a key: ``<within values>_<hash of the key mod n_buckets>`` as text."""
    hashed = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("string")
    coarse = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in within]
    return F.concat_ws("_", *coarse, hashed)


def _read_touched(like: DataFrame, path: str, touched: list[str], batch_id: int) -> DataFrame:
    """Stored rows of the touched buckets, minus anything an earlier attempt of this batch wrote."""
    stored = ensure_table(like, path, BUCKET)
    return stored.where(F.col(BUCKET).isin(touched) & (F.col(BATCH) != batch_id))


def merge_latest(rows: DataFrame, versions: DataFrame | None, target: str, staging: str, keys: Sequence[str],
                 version: str, batch_id: int, n_buckets: int, within: Sequence[str] = ()) -> None:
    """Upsert ``rows`` into ``target`` keeping, per key, only rows of its greatest version.

    ``versions`` holds ``(keys..., version)`` for every key the batch brings, including
    keys whose rows were all filtered out, so a newer empty version still clears older
    rows; it is then kept as a second bucketed table beside the rows. When every
    version arrives with rows, pass ``None`` and the rows alone decide. ``within``
    names key columns (or columns the key determines) that lay the buckets out in
    coarser folders; their text must be plain (digits, letters, ``-``), since it becomes
    part of a folder name. ``staging`` must be a folder of this run.
    """
    spark = rows.sparkSession
    bucket = bucket_of(keys, n_buckets, within)
    tag = F.lit(batch_id).cast("long")
    new_rows = rows.withColumn(BUCKET, bucket).withColumn(BATCH, tag)
    source = new_rows if versions is None else versions.withColumn(BUCKET, bucket)
    # Buckets of a complete staging by an earlier attempt of this batch, or none.
    staged_buckets = ensure_table(source.select(BUCKET), f"{staging}/complete")
    replayed = [r[0] for r in staged_buckets.collect()]
    touched = replayed or [r[0] for r in source.select(BUCKET).distinct().collect()]
    if not touched:
        return
    all_rows = new_rows.unionByName(_read_touched(new_rows, f"{target}/rows", touched, batch_id))
    outputs = {}
    if versions is None:
        outputs["rows"] = latest_rows(all_rows, list(keys), version)
    else:
        new_versions = versions.groupBy(*keys, *within).agg(F.max(version).alias(version)).withColumn(BUCKET, bucket)
        new_versions = new_versions.withColumn(BATCH, tag)
        all_versions = new_versions.unionByName(
            _read_touched(new_versions, f"{target}/versions", touched, batch_id))
        latest = latest_rows(all_versions, list(keys), version)
        latest = latest.groupBy(*keys, version, BUCKET).agg(F.max(BATCH).alias(BATCH))
        renamed = [f"_k{i}" for i in range(len(keys))]
        lv = checked_broadcast(latest.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], F.col(version).alias("_v")),
                               key_table_limit(rows))
        cond = [all_rows[k].eqNullSafe(lv[r]) for k, r in zip(keys, renamed)] + [all_rows[version] == lv["_v"]]
        outputs["rows"] = all_rows.join(lv, cond, "left_semi")
        outputs["versions"] = latest

    if not replayed:
        for part, df in outputs.items():
            # One file for each task; a folder for each bucket here would make a file for each task and bucket.
            df.write.mode("overwrite").parquet(f"{staging}/{part}")
        spark.createDataFrame([(t,) for t in touched], f"{BUCKET} string").coalesce(1).write.mode("append").parquet(f"{staging}/complete")
    for part, df in outputs.items():
        # Read with the known schema: a batch that clears a bucket may stage no files.
        staged = spark.read.schema(df.schema).parquet(f"{staging}/{part}")
        present = [r[0] for r in staged.select(BUCKET).distinct().collect()]
        write_year_partitions(staged, f"{target}/{part}", touched, partition_col=BUCKET, written=present)


def read_merged(spark: SparkSession, target: str, columns: Sequence[str]) -> DataFrame:
    """The merged rows of ``target`` in the given columns."""
    return spark.read.parquet(f"{target}/rows").select(*columns)
