"""Attach station metadata to observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.operators.joins import checked_broadcast
from stationflow.schema import STATION_FIELDS


def project_stations(stations: DataFrame) -> DataFrame:
    """The join key ``usaf`` and the five station columns under their silver names."""
    return stations.select(F.col("usaf"), *[F.col(src).alias(dst) for src, dst in STATION_FIELDS])


def enrich_with_stations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join on ``STN = usaf`` (exact text).

    Observations without a station record and NULL ids drop out; a station id listed in
    several records yields one row per record, as the project's analysis expects.
    """
    st = checked_broadcast(project_stations(stations))
    return obs.join(st, obs["STN"] == st["usaf"], "inner").drop(st["usaf"])


def enrich_exact_station(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Join on both station ids: ``STN = usaf`` and ``WBAN = int(wban)``.

    Only plain-digit ``wban`` text can match, a NULL ``WBAN`` never matches, and exact
    repeats of a station row count once.
    """
    st = (
        stations.distinct()
        .select(
            F.col("usaf"),
            F.when(F.col("wban").rlike("^[0-9]+$"), F.col("wban").try_cast("int")).alias("_wban"),
            *[F.col(src).alias(dst) for src, dst in STATION_FIELDS],
        )
        .where(F.col("_wban").isNotNull())
    )
    st = checked_broadcast(st)
    joined = obs.join(st, (obs["STN"] == st["usaf"]) & (obs["WBAN"] == st["_wban"]), "inner")
    return joined.drop(st["usaf"], st["_wban"])
