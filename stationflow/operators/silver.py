"""Common selections over silver rows used by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.measures import is_present, is_valid
from stationflow.operators.generations import current_silver


def present_temp(silver: DataFrame) -> DataFrame:
    """Rows whose TEMP is neither NULL nor NaN; sentinel values are kept as numbers."""
    return silver.where(is_present("TEMP"))


def valid_temp(silver: DataFrame) -> DataFrame:
    """Rows whose TEMP is a real reading: not NULL, not NaN, not the 9999.9 code."""
    return silver.where(is_valid("TEMP", "TEMP"))


def current_valid_temp(silver: DataFrame) -> DataFrame:
    """Current rows (latest write per station-year) with a real TEMP reading."""
    return valid_temp(current_silver(silver))


def station_key() -> Column:
    """The station identity (STN, WBAN) as one value, NULL WBAN included, for distinct counts."""
    return F.struct(F.col("STN"), F.col("WBAN"))


def has_rows(df: DataFrame) -> DataFrame:
    """One row ``(has_rows)``: whether ``df`` holds any row, reading at most one of them."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))
