"""The station list as published: regional CSV files, fetched again and again.

A refresh replaces a file's stored records only with those of a newer good fetch, so a
failed or unusable download never costs the list the cleaning jobs read. The history tells
from when until when each version of a record was listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.generations import latest_rows
from stationflow.operators.joins import checked_broadcast
from stationflow.operators.station_files import station_records
from stationflow.plans.stations import STATION_COLUMNS, snapshot_stations_to
from stationflow.session import work_dir
from stationflow.sinks.parquet import ensure_table
from stationflow.sources.tables import read_table

LISTED_COLUMNS = ("url", "fetched_at", *STATION_COLUMNS)
STORED_SCHEMA = f"url string, fetched_at timestamp, {', '.join(f'{c} string' for c in STATION_COLUMNS)}, snapshot string"


def stored_station_list(spark: SparkSession, root: str) -> DataFrame:
    """The current station list under ``root``, empty before the first good fetch."""
    stored = ensure_table(spark.createDataFrame([], STORED_SCHEMA), root, "snapshot")
    latest = stored.agg(F.max("snapshot")).first()[0]
    return stored.where(F.col("snapshot") == F.lit(latest)).select(*LISTED_COLUMNS)


def refresh_station_list_to(fetches: DataFrame, root: str, failures_root: str,
                            taken_at: dt.datetime | None = None) -> DataFrame:
    """Store the records of each url's latest good fetch under ``root`` and return the stored list.

    ``fetches`` has ``url``, ``status``, ``content`` and ``fetched_at``. Urls without a new good
    fetch keep their stored records. Every bad fetch is added to ``failures_root``.
    """
    spark = fetches.sparkSession
    records = station_records(fetches).checkpoint()
    records.where("error is not null").select("url", "fetched_at", "error").write.mode("append").parquet(failures_root)
    fresh = latest_rows(records.where("error is null"), ["url"], "fetched_at").select(*LISTED_COLUMNS)
    stored = stored_station_list(spark, root)
    seen = fresh.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).distinct()
    keep = stored.join(seen, (F.col("url") == F.col("_url")) & (F.col("fetched_at") <= F.col("_at")), "left_anti")
    snapshot_stations_to(latest_rows(fresh.unionByName(keep), ["url"], "fetched_at"), root, taken_at)
    return stored_station_list(spark, root)


def refresh_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station records of the latest good fetch of every file of the station list."""
    root = work_dir(spark, "refresh_station_list")
    return refresh_station_list_to(read_table(spark, data_dir, "station_fetches"), f"{root}/stations", f"{root}/failures")


def station_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each version of a station record was listed, over all good fetches."""
    records = station_records(read_table(spark, data_dir, "station_fetches")).where("error is null")
    listed = records.select(*LISTED_COLUMNS).distinct().checkpoint()
    in_order = Window.partitionBy("url").orderBy("fetched_at")
    fetches = listed.select("url", "fetched_at").distinct().select(
        "url", "fetched_at", F.row_number().over(in_order).alias("fetch_no"), F.lead("fetched_at").over(in_order).alias("next_at"))
    record = ["url", *STATION_COLUMNS]
    # Within a run of successive fetches, the fetch number and the row number rise together.
    runs = listed.join(checked_broadcast(fetches), ["url", "fetched_at"]).withColumn(
        "run", F.col("fetch_no") - F.row_number().over(Window.partitionBy(*record).orderBy("fetch_no")))
    return runs.groupBy(*record, "run").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("next_at", "fetch_no").alias("valid_to")).drop("run")
