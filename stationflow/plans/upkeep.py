"""Upkeep of stored observations: carry later changes of the station list into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.generations import current_silver
from stationflow.operators.joins import checked_broadcast
from stationflow.plans.station_list import refresh_station_list
from stationflow.schema import LOADING_COLUMNS, STATION_FIELDS
from stationflow.session import work_dir
from stationflow.sinks.parquet import read_year_partitions, write_year_partitions
from stationflow.sinks.replace import finish_replacements, replace_partitions
from stationflow.sources.tables import read_table

NEW = "_listed"


def agreed_station_fields(stations: DataFrame) -> DataFrame:
    """``usaf``, ``wban`` (a number) and the station fields on which all records of these ids agree.

    Fields are compared exactly, NULL equal to NULL; ids whose records disagree give no row.
    """
    fields = F.struct(*[F.col(source).alias(name) for source, name in STATION_FIELDS])
    numbered = stations.where(F.col("usaf").isNotNull() & F.col("wban").rlike(r"\A[0-9]+\z")).select(
        "usaf", F.col("wban").try_cast("int").alias("wban"), fields.alias("fields")).where("wban IS NOT NULL")
    spread = numbered.groupBy("usaf", "wban").agg(F.min("fields").alias(NEW), F.max("fields").alias("_last"))
    return spread.where(F.col(NEW).eqNullSafe(F.col("_last"))).drop("_last")


def update_station_fields_in(spark: SparkSession, store: str, stations: DataFrame) -> dict[int, int]:
    """Set the station fields of the observations in ``store`` to those of the list; returns the changed rows per year.

    Only years in which a row changes are rewritten, each as a whole: after a crash the next
    call first finishes what this one left undone. Observations without matching records, or
    whose records disagree, keep what they have.
    """
    finish_replacements(spark, store)
    stored, agreed = read_year_partitions(spark, store), checked_broadcast(agreed_station_fields(stations))
    matched = stored.join(agreed, (stored["STN"] == agreed["usaf"]) & (stored["WBAN"] == agreed["wban"]), "left")
    own = F.struct(*[F.col(name) for _, name in STATION_FIELDS])
    changed = F.col("usaf").isNotNull() & ~own.eqNullSafe(F.col(NEW))
    changes = {r["YEAR"]: r["n"] for r in matched.where(changed).groupBy("YEAR").agg(F.count("*").alias("n")).collect()}
    if changes:
        names = {name for _, name in STATION_FIELDS}
        updated = [F.when(F.col("usaf").isNotNull(), F.col(f"{NEW}.{c}")).otherwise(F.col(c)).alias(c) if c in names else stored[c] for c in LOADING_COLUMNS]
        replace_partitions(matched.where(F.col("YEAR").isin(list(changes))).select(*updated), store)
    return changes


def update_station_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current observations, stored by year, after an update from the latest fetched station list."""
    store = f"{work_dir(spark, 'update_station_fields')}/silver"
    write_year_partitions(current_silver(read_table(spark, data_dir, "silver_obs")).select(*LOADING_COLUMNS), store)
    update_station_fields_in(spark, store, refresh_station_list(spark, data_dir))
    return read_year_partitions(spark, store)
