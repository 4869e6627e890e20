"""Record layout, loading schema and missing-value codes of the daily summaries.

The raw feed is one whitespace-separated line per station and day. The cleaning job
maps tokens to typed fields by position; the layout below is the default and any job
that parses lines accepts another layout of ``(name, token_index, type)`` entries.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Default token layout of a raw observation line: (field, zero-based token, type).
OBSERVATION_LAYOUT: tuple[tuple[str, int, str], ...] = (
    ("STN", 0, "string"),
    ("WBAN", 1, "int"),
    ("YEARMODA", 2, "int"),
    ("TEMP", 3, "double"),
    ("DEWP", 4, "double"),
    ("SLP", 5, "double"),
    ("STP", 6, "double"),
    ("VISIB", 7, "double"),
    ("WDSP", 8, "double"),
    ("MXSPD", 9, "double"),
    ("GUST", 10, "double"),
    ("MAX", 11, "double"),
    ("MIN", 12, "double"),
    ("PRCP", 13, "double"),
    ("SNDP", 14, "double"),
    ("FRSHTT", 15, "string"),
)

# The twelve numeric measures, in feed order.
MEASURES: tuple[str, ...] = (
    "TEMP", "DEWP", "SLP", "STP", "VISIB", "WDSP",
    "MXSPD", "GUST", "MAX", "MIN", "PRCP", "SNDP",
)

# Missing-value codes the feed writes instead of a measurement.
SENTINELS: dict[str, float] = {
    "TEMP": 9999.9, "DEWP": 9999.9, "SLP": 9999.9, "STP": 9999.9,
    "MAX": 9999.9, "MIN": 9999.9,
    "VISIB": 999.9, "WDSP": 999.9, "MXSPD": 999.9, "GUST": 999.9, "SNDP": 999.9,
    "PRCP": 99.99,
}

# Event digits of FRSHTT, in order.
EVENT_NAMES: tuple[str, ...] = ("fog", "rain", "snow", "hail", "thunder", "tornado")

# Columns taken from the station list for the cleaning join: (source column, output name).
STATION_FIELDS: tuple[tuple[str, str], ...] = (
    ("ctry", "CTRY"),
    ("state", "STATE"),
    ("station_name", "StationName"),
    ("lat", "LAT"),
    ("lon", "LON"),
)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

# The 23-column schema shared by silver files, the load stream and the serving table.
LOADING_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, _, kind in OBSERVATION_LAYOUT[:3]]
    + [T.StructField("YEAR", T.IntegerType(), True)]
    + [T.StructField(name, _SPARK_TYPES[kind], True) for name, _, kind in OBSERVATION_LAYOUT[3:]]
    + [T.StructField("CREATED_AT", T.TimestampType(), True)]
    + [T.StructField(name, T.StringType(), True) for _, name in STATION_FIELDS]
)

LOADING_COLUMNS: tuple[str, ...] = tuple(f.name for f in LOADING_SCHEMA.fields)

# Station-year key of a silver write; a rerun rewrites a station-year with a later CREATED_AT.
STATION_YEAR: tuple[str, ...] = ("STN", "WBAN", "YEAR")
STATION: tuple[str, ...] = ("STN", "WBAN")

# Configured years of the archive.
FIRST_YEAR = 1929
LAST_YEAR = 2023

# Columns the cleaning job needs from the station list (compared ignoring case).
REQUIRED_STATION_COLUMNS: tuple[str, ...] = ("usaf", "ctry", "state", "station_name", "lat", "lon")

# Header names of the published station list files, by stored column.
STATION_HEADER: dict[str, str] = {
    "usaf": "USAF", "wban": "WBAN", "station_name": "STATION NAME", "ctry": "CTRY", "state": "STATE",
    "icao": "ICAO", "lat": "LAT", "lon": "LON", "elev_m": "ELEV(M)", "begin_date": "BEGIN", "end_date": "END",
}
