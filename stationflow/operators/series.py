"""Daily series per station: day values, short-gap interpolation and runs of hot days.

A station's series has at most one value per calendar day, so after the daily
aggregate a station partition is bounded by the days of its record (about 35,000 for
95 years) however many raw rows it had. Windows below are ordered by day number and
framed by calendar days, so gaps in the record are handled by value, not by row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.dates import day_number, is_valid_date
from stationflow.functions.measures import valid_or_null
from stationflow.schema import STATION


def station_day_values(rows: DataFrame) -> DataFrame:
    """``(STN, WBAN, YEARMODA, day, value)`` per station and valid date with rows.

    ``value`` is the mean valid TEMP of the date's rows, NULL when none is valid;
    ``day`` is the date's day number.
    """
    dated = rows.where(is_valid_date("YEARMODA"))
    return dated.groupBy(*STATION, "YEARMODA").agg(F.avg(valid_or_null("TEMP", "TEMP")).alias("value")).withColumn(
        "day", day_number("YEARMODA")
    )


def interpolate_gaps(days: DataFrame, max_gap: int = 7) -> DataFrame:
    """Fill days without a value from the nearest valued days at most ``max_gap`` days away.

    Returns ``(STN, WBAN, YEARMODA, temp, filled)``: ``temp`` is the day's value, or the
    linear interpolation between the nearest earlier and later valued days when both
    lie within ``max_gap`` calendar days (``filled`` true), else NULL.
    """
    w = Window.partitionBy(*STATION).orderBy("day")
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("day").alias("d"), F.col("value").alias("v")))
    before = F.max(known).over(w.rangeBetween(-max_gap, -1))
    after = F.min(known).over(w.rangeBetween(1, max_gap))
    framed = days.withColumn("_b", before).withColumn("_a", after)
    share = (F.col("day") - F.col("_b.d")) / (F.col("_a.d") - F.col("_b.d"))
    guess = F.col("_b.v") + (F.col("_a.v") - F.col("_b.v")) * share
    can_fill = F.col("value").isNull() & F.col("_b").isNotNull() & F.col("_a").isNotNull()
    return framed.select(
        *STATION,
        "YEARMODA",
        F.when(F.col("value").isNotNull(), F.col("value")).when(can_fill, guess).alias("temp"),
        can_fill.alias("filled"),
    )


def hot_spells(days: DataFrame, threshold: float = 80.0, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive calendar days whose value is at least ``threshold``.

    Consecutive hot days share ``day - row_number()``, the classic gaps-and-islands
    key, so each run is one group of an ordinary aggregate.
    """
    hot = days.where(F.col("value") >= threshold)
    w = Window.partitionBy(*STATION).orderBy("day")
    runs = hot.withColumn("_run", F.col("day") - F.row_number().over(w))
    return (
        runs.groupBy(*STATION, "_run")
        .agg(
            F.min("YEARMODA").alias("start_day"),
            F.max("YEARMODA").alias("end_day"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
            F.max("value").alias("peak_temp"),
        )
        .where(F.col("n_days") >= min_days)
        .select(*STATION, "start_day", "end_day", "n_days", "peak_temp")
    )
