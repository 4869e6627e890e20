"""Publish the current observations as plain CSV files that lose nothing.

Files have no header; the 23 loading columns stand in their order. Fields with a comma,
quote or line end are quoted, NULL is an empty field and empty text a pair of quotes. Times
are written in UTC with microseconds, doubles with all digits they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.operators.generations import current_silver
from stationflow.schema import LOADING_SCHEMA
from stationflow.session import work_dir
from stationflow.sources.tables import read_table, scan_csv

FOLDER = "published_year"
DAY_MICROS = 86_400_000_000


def _utc_text(time: Column) -> Column:
    """A timestamp as ``2024-01-31T12:00:00.000001Z``, whatever the session's time zone."""
    micros = F.unix_micros(time)
    within = F.pmod(micros, F.lit(DAY_MICROS))
    day = F.date_from_unix_date(((micros - within) / DAY_MICROS).cast("int"))
    seconds = F.floor(within / 1_000_000)
    parts = [F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, within % 1_000_000]
    return F.concat(day.cast("string"), F.format_string("T%02d:%02d:%02d.%06dZ", *[p.cast("int") for p in parts]))


def _field_text(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    text = _utc_text(value) if isinstance(field.dataType, T.TimestampType) else value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike('^$|[,"\r\n]'), quoted).otherwise(text)


def publish_csv(rows: DataFrame, path: str, schema: T.StructType = LOADING_SCHEMA, year: str = "YEAR") -> None:
    """Write ``rows`` as CSV below ``path``, one folder per year; folders of other years stay as they are."""
    line = F.concat_ws(",", *[_field_text(f) for f in schema.fields])
    published = rows.select(line.alias("value"), F.col(year).alias(FOLDER)).hint("rebalance", FOLDER)
    published.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(FOLDER).text(path)


def read_published(spark: SparkSession, path: str, schema: T.StructType = LOADING_SCHEMA) -> DataFrame:
    """The rows of all published folders, from the order and types of the columns alone."""
    texts = scan_csv(spark, f"{path.rstrip('/')}/*", schema.names)
    return texts.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_silver_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current observations and return them as read back from the files."""
    path = work_dir(spark, "publish_silver_csv")
    publish_csv(current_silver(read_table(spark, data_dir, "silver_obs")), path)
    return read_published(spark, path)
