"""Find stations that report another station's readings, such as one site listed under two ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.dates import day_number, is_valid_date
from stationflow.operators.generations import current_silver
from stationflow.operators.joins import checked_broadcast
from stationflow.operators.silver import valid_temp
from stationflow.schema import STATION

# Days whose presence fits into one 64-bit mask.
MASK_DAYS = 64


def daily_readings(silver: DataFrame) -> DataFrame:
    """``(STN, WBAN, YEARMODA, temp)``: the greatest valid TEMP per station and valid date of the current rows."""
    dated = valid_temp(current_silver(silver)).where(is_valid_date("YEARMODA"))
    return dated.groupBy(*STATION, "YEARMODA").agg(F.max("TEMP").alias("temp"))


def copied_stations(readings: DataFrame, min_days: int = 30, one_in: int = 10) -> DataFrame:
    """Pairs of stations with at least ``min_days`` common dates, of which at most one in ``one_in`` differs.

    ``readings`` has one ``temp`` per ``STN``, ``WBAN`` and ``YEARMODA``. Pairs meet only on dates with
    equal readings, which counts their equal days; pairs with too few of these are dropped before
    their common days are counted, 64 to a mask. The work grows with the equal readings of a day,
    not with the pairs of stations.
    """
    readings = readings.checkpoint()
    # Numbers in the order of the ids, NULL first, so that comparing numbers compares stations.
    numbered = readings.select(*STATION).distinct().orderBy(*STATION).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    keys = checked_broadcast(numbered.select(F.col("STN").alias("_stn"), F.col("WBAN").alias("_wban"), "id"))
    days = readings.join(keys, F.col("STN").eqNullSafe(F.col("_stn")) & F.col("WBAN").eqNullSafe(F.col("_wban"))).select(
        "id", day_number("YEARMODA").alias("day"), "temp")

    a, b = (days.select(F.col("id").alias(side), "day", "temp") for side in ("a", "b"))
    fewest = min_days - min_days // one_in
    equal = a.join(b, ["day", "temp"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("equal_days")).where(
        F.col("equal_days") >= fewest)

    block = F.floor(F.col("day") / MASK_DAYS).alias("block")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("day", F.lit(MASK_DAYS)).cast("int"))
    masks = days.groupBy("id", block).agg(F.bit_or(bit).alias("mask")).checkpoint()
    mask_a, mask_b = (masks.select(F.col("id").alias(side), "block", F.col("mask").alias(f"mask_{side}")) for side in ("a", "b"))
    common = equal.join(mask_a, "a").join(mask_b, ["b", "block"]).groupBy("a", "b", "equal_days").agg(
        F.sum(F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))).alias("common_days"))
    found = common.where((F.col("common_days") >= min_days) & ((F.col("common_days") - F.col("equal_days")) * one_in <= F.col("common_days")))

    names = [numbered.select(F.col("id").alias(side), F.col("STN").alias(f"stn_{side}"), F.col("WBAN").alias(f"wban_{side}")) for side in ("a", "b")]
    return found.join(names[0], "a").join(names[1], "b").select("stn_a", "wban_a", "stn_b", "wban_b", "common_days", "equal_days")
