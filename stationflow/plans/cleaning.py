"""Cleaning: current raw lines to typed, station-enriched silver rows per year."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.enrich import enrich_exact_station, enrich_with_stations
from stationflow.operators.generations import current_raw_lines
from stationflow.operators.parse import parse_observations
from stationflow.schema import LOADING_COLUMNS, OBSERVATION_LAYOUT
from stationflow.session import work_dir
from stationflow.sinks.parquet import read_year_partitions, write_year_partitions
from stationflow.sources.tables import read_table, scan_year_text_files, stored_years


def run_timestamp() -> dt.datetime:
    """One audit timestamp for a whole run, so every action of the run agrees on it."""
    return dt.datetime.now(dt.timezone.utc)


def clean_lines(lines: DataFrame, stations: DataFrame, created_at: dt.datetime | None = None,
                layout: Sequence[tuple[str, int, str]] = OBSERVATION_LAYOUT,
                exact_station: bool = False) -> DataFrame:
    """Raw ``(year, value)`` lines to silver rows in the 23 loading columns.

    Lines are split at whitespace runs, tokens cast leniently by position, undated lines
    dropped, and the rest joined to the station list on ``STN = usaf`` (or on both ids
    with ``exact_station``). ``CREATED_AT`` is ``created_at`` or the run's clock.
    """
    dated = parse_observations(lines, layout=layout)
    joined = enrich_exact_station(dated, stations) if exact_station else enrich_with_stations(dated, stations)
    stamp = F.lit(created_at or run_timestamp()).cast("timestamp")
    return joined.withColumn("CREATED_AT", stamp).select(*LOADING_COLUMNS)


def clean_raw_layer(raw_lines: DataFrame, stations: DataFrame, created_at: dt.datetime | None = None,
                    exact_station: bool = False) -> DataFrame:
    """Silver rows from the current landing of every raw file."""
    return clean_lines(current_raw_lines(raw_lines), stations, created_at, exact_station=exact_station)


def clean_years_to(spark: SparkSession, raw_lines: DataFrame, stations: DataFrame, silver_path: str,
                   created_at: dt.datetime | None = None, exact_station: bool = False) -> list[int]:
    """Clean the raw layer and replace the silver years it covers; returns those years.

    A covered year that yields no rows is emptied; other years stay as they are.
    """
    covered = [r[0] for r in raw_lines.select(F.col("year").cast("int")).distinct().collect()]
    silver = clean_raw_layer(raw_lines, stations, created_at, exact_station)
    write_year_partitions(silver, silver_path, covered)
    return covered


def clean_stored_files_to(spark: SparkSession, raw_root: str, stations: DataFrame, silver_path: str,
                          years: Sequence[int] | None = None,
                          created_at: dt.datetime | None = None) -> tuple[list[int], list[int]]:
    """Clean the raw text files in the year folders of ``raw_root`` and replace their silver years.

    Returns the years cleaned and the requested ``years`` (all by default) that have no raw
    files; those leave no silver folder.
    """
    stored = stored_years(spark, raw_root)
    wanted = stored if years is None else sorted(set(years))
    covered = [year for year in wanted if year in stored]
    lines = scan_year_text_files(spark, raw_root).where(F.col("year").isin(covered))
    write_year_partitions(clean_lines(lines, stations, created_at), silver_path, covered)
    return covered, [year for year in wanted if year not in stored]


def clean_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the current raw layer into a new year-partitioned silver store and read it back."""
    path = f"{work_dir(spark, 'clean_years')}/silver"
    clean_years_to(spark, read_table(spark, data_dir, "raw_lines"), read_table(spark, data_dir, "stations"), path)
    return read_year_partitions(spark, path)


def clean_years_exact_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean like :func:`clean_years` but join stations on both ids, so shared ids do not multiply rows."""
    path = f"{work_dir(spark, 'clean_years_exact_station')}/silver"
    clean_years_to(spark, read_table(spark, data_dir, "raw_lines"), read_table(spark, data_dir, "stations"),
                   path, exact_station=True)
    return read_year_partitions(spark, path)


def replace_year_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the existing silver rows to a store, then replace the years a cleaning run covers."""
    path = f"{work_dir(spark, 'replace_year_partitions')}/silver"
    existing = read_table(spark, data_dir, "silver_obs").select(*LOADING_COLUMNS)
    write_year_partitions(existing, path)
    clean_years_to(spark, read_table(spark, data_dir, "raw_lines"), read_table(spark, data_dir, "stations"), path)
    return read_year_partitions(spark, path)


def _typed_sql() -> str:
    from stationflow.plans.rawlayer import _double_sql

    doubles = ", ".join(_double_sql(i, n) for n, i, k in OBSERVATION_LAYOUT if k == "double")
    return doubles


# Silver rows of the current raw layer without the run stamp: every loading column but
# CREATED_AT, from the same tokens, casts, date filter and station join.
CLEANED_ROWS_SQL = """
WITH {lines},
typed AS (
  SELECT STN, WBAN, YEARMODA, year AS YEAR, {doubles}, t[16] AS FRSHTT FROM dated
)
SELECT typed.*, s.ctry AS CTRY, s.state AS STATE, s.station_name AS StationName, s.lat AS LAT, s.lon AS LON
FROM typed JOIN stations s ON typed.STN = s.usaf
"""


def cleaned_rows_sql(exact_station: bool = False) -> str:
    """DuckDB SQL stating the cleaning job's result, optionally joined on both station ids."""
    from stationflow.plans.sql_common import CURRENT_LINES_CTE

    sql = CLEANED_ROWS_SQL.format(lines=CURRENT_LINES_CTE, doubles=_typed_sql())
    if exact_station:
        sql = sql.replace(
            "FROM typed JOIN stations s ON typed.STN = s.usaf",
            "FROM typed JOIN (SELECT DISTINCT * FROM stations) s ON typed.STN = s.usaf "
            "AND regexp_full_match(s.wban, '[0-9]+') AND typed.WBAN = TRY_CAST(s.wban AS INTEGER)",
        )
    return sql
