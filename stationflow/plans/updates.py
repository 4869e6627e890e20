"""The run after the first one: take up new archives and rebuild only the years they touch.

Everything lies under one root: the raw layer, the silver store, the failures, the table
``taken`` of archive fetches that were taken up, and the checkpoint of the serving table's
stream. A fetch is noted as taken only once its years are rebuilt. A run that dies before is
repeated in full by the next one, which lands the same files and replaces the same years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.measures import is_present
from stationflow.operators.joins import checked_broadcast
from stationflow.plans.acquisition import RAW_FILE_SCHEMA, acquire, land_members, last_member_texts
from stationflow.plans.cleaning import clean_lines
from stationflow.plans.end_to_end import member_lines
from stationflow.plans.stations import current_station_snapshot, snapshot_stations_to
from stationflow.schema import LOADING_SCHEMA
from stationflow.sinks.parquet import ensure_table, read_year_partitions
from stationflow.sinks.replace import finish_replacements, replace_partitions
from stationflow.streaming.jobs import autoload, stream_files

FETCH = ["url", "fetched_at"]


def take_up_archives(listings: DataFrame, archives: DataFrame, stations: DataFrame, root: str, serving_table: str,
                     run_at: dt.datetime) -> list[int]:
    """Land the archives not taken up before, rebuild their years and load these; returns the years.

    ``archives`` may hold all fetches so far: the contents of earlier ones are not read again.
    An unusable station list leaves the stored copy in use. What cannot be read becomes a
    failure row under ``root``; a link whose archive an earlier run took up is no failure.
    """
    spark = archives.sparkSession
    taken = ensure_table(archives.select(*FETCH), f"{root}/taken")
    fresh = archives.select(*FETCH).join(taken, FETCH, "left_anti").distinct().checkpoint()
    years: list[int] = []
    if not fresh.isEmpty():
        members, failures = acquire(listings, archives.join(checked_broadcast(fresh), FETCH, "left_semi"))
        known = taken.select(F.col("url").alias("item"), F.lit("archive").alias("stage"), F.lit(True).alias("known")).distinct()
        failures = failures.join(known, ["item", "stage"], "left").where("known IS NULL OR status IS NOT NULL").drop("known")
        failures.withColumn("run_at", F.lit(run_at).cast("timestamp")).write.mode("append").parquet(f"{root}/failures")
        texts = last_member_texts(members, ["fetched_at", "member_no"])
        land_members(texts, f"{root}/raw", run_at)
        years = sorted(r[0] for r in texts.select("YEAR").distinct().collect())
    finish_replacements(spark, f"{root}/silver")
    if years:
        snapshot_stations_to(stations, f"{root}/stations")
        landed = spark.read.schema(RAW_FILE_SCHEMA).parquet(f"{root}/raw").where(F.col("YEAR").isin(years))
        silver = clean_lines(member_lines(landed), current_station_snapshot(spark, f"{root}/stations"), created_at=run_at)
        replace_partitions(silver, f"{root}/silver", years)
    fresh.write.mode("append").parquet(f"{root}/taken")
    ensure_table(spark.createDataFrame([], LOADING_SCHEMA), f"{root}/silver", "YEAR")
    autoload(stream_files(spark, f"{root}/silver", LOADING_SCHEMA), serving_table, f"{root}/checkpoint", f"{root}/serving").awaitTermination()
    return years


def stored_years_after(spark: SparkSession, root: str, run_at: dt.datetime) -> DataFrame:
    """Per year of the raw layer: its files, those landed by the run at ``run_at``, its silver rows and their mean TEMP."""
    raw = ensure_table(spark.createDataFrame([], RAW_FILE_SCHEMA), f"{root}/raw", "YEAR")
    files = raw.groupBy("YEAR").agg(
        F.count("*").alias("files"), F.count_if(F.col("landed_at") == F.lit(run_at).cast("timestamp")).alias("files_landed"))
    rows = read_year_partitions(spark, f"{root}/silver").groupBy("YEAR").agg(
        F.count("*").alias("n_rows"), F.avg(F.when(is_present("TEMP"), F.col("TEMP"))).alias("avg_temp"))
    return files.join(rows, "YEAR", "left").select("YEAR", "files", "files_landed", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "avg_temp")
