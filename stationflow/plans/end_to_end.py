"""The whole flow, safe to rerun: acquire, land, clean, load through the stream, analyse.

1. Snapshot the station list (validated before it replaces the stored copy).
2. Follow the current listings to their archives and land the member texts in the raw
   layer, recording every failure.
3. Split the landed texts into lines and clean them into silver rows, replacing the
   silver years this run covers.
4. Load the silver store into the serving table with the checkpointed stream and wait
   until it has drained.
5. Analyse only the rows this run wrote (its own ``CREATED_AT``), so running the whole
   job again returns the same answer although the append-only table keeps older writes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.fetch import fetch_urls
from stationflow.plans.acquisition import Fetch, download, ingest
from stationflow.plans.analysis import country_mean_temp_of, geo_points_of
from stationflow.plans.cleaning import clean_lines, run_timestamp
from stationflow.plans.station_list import refresh_station_list_to
from stationflow.plans.stations import current_station_snapshot, missing_station_columns, snapshot_stations_to
from stationflow.schema import LOADING_SCHEMA
from stationflow.session import table_name, work_dir
from stationflow.sinks.parquet import write_year_partitions
from stationflow.sources.tables import read_table
from stationflow.streaming.jobs import autoload, stream_files

# A line ends at CRLF, CR or LF; a final line end adds no line.
LINE_END = "\r\n|\r|\n"


@dataclass
class PipelineResult:
    averages: DataFrame
    points: DataFrame
    failures: DataFrame
    serving_table: str


def member_lines(texts: DataFrame) -> DataFrame:
    """``(year, value)`` lines of landed member texts, split at any line end."""
    body = F.regexp_replace(F.col("text"), "(\r\n|\r|\n)$", "")
    return texts.select(F.col("YEAR").alias("year"), F.explode(F.split(body, LINE_END, -1)).alias("value"))


def run_pipeline(spark: SparkSession, listings: DataFrame, archives: DataFrame, stations: DataFrame,
                 root: str, serving_table: str, created_at: dt.datetime | None = None) -> PipelineResult:
    """Run every stage under ``root`` and return this run's country means and points."""
    stamp = created_at or run_timestamp()
    if snapshot_stations_to(stations, f"{root}/stations"):
        station_list = current_station_snapshot(spark, f"{root}/stations")
    else:
        raise ValueError(f"station list rejected: missing {missing_station_columns(stations)} or no rows")
    texts = ingest(listings, archives, f"{root}/raw", f"{root}/failures", landed_at=stamp)
    return clean_load_analyse(texts, station_list, root, serving_table, stamp)


def run_pipeline_from_urls(pages: DataFrame, station_urls: DataFrame, root: str, serving_table: str,
                           fetch: Fetch = fetch_urls, created_at: dt.datetime | None = None) -> PipelineResult:
    """Like :func:`run_pipeline`, but everything is requested by url through ``fetch``.

    ``pages`` are the year listings (see :func:`stationflow.plans.acquisition.download`),
    ``station_urls`` the ``url`` of every file of the station list. A station file that cannot
    be fetched keeps its stored records.
    """
    stamp = created_at or run_timestamp()
    station_list = refresh_station_list_to(fetch(station_urls), f"{root}/stations", f"{root}/station_failures", stamp)
    texts = download(pages, f"{root}/raw", f"{root}/failures", fetch, landed_at=stamp)
    return clean_load_analyse(texts, station_list, root, serving_table, stamp)


def clean_load_analyse(texts: DataFrame, station_list: DataFrame, root: str, serving_table: str,
                       stamp: dt.datetime) -> PipelineResult:
    """Clean landed texts into silver, load it through the stream and analyse this run's rows."""
    spark = texts.sparkSession
    covered = [r[0] for r in texts.select("YEAR").distinct().collect()]
    silver = clean_lines(member_lines(texts), station_list, created_at=stamp)
    write_year_partitions(silver, f"{root}/silver", covered)
    query = autoload(stream_files(spark, f"{root}/silver", LOADING_SCHEMA), serving_table,
                     f"{root}/checkpoint/{serving_table}", f"{root}/serving")
    query.awaitTermination()
    served = spark.table(serving_table).where(F.col("CREATED_AT") == F.lit(stamp).cast("timestamp"))
    return PipelineResult(
        averages=country_mean_temp_of(served),
        points=geo_points_of(served),
        failures=spark.read.parquet(f"{root}/failures"),
        serving_table=serving_table,
    )


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country means from a full run over the fetched listings, archives and station list."""
    result = run_pipeline(
        spark,
        read_table(spark, data_dir, "listings").withColumnRenamed("year", "YEAR"),
        read_table(spark, data_dir, "archives").withColumnRenamed("year", "YEAR"),
        read_table(spark, data_dir, "stations"),
        work_dir(spark, "run_end_to_end"),
        table_name("weather_auto"),
    )
    return result.averages
