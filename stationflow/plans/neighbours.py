"""Stations beside those nearby, to expose wrong coordinates and mixed-up ids.

The distance join runs on cubes of space as wide as the radius, so a station only meets
those of its own and the adjoining cubes, at the poles and the date line too. Stations at
one position are counted together before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.dates import month_of
from stationflow.functions.parsing import decimal_text
from stationflow.operators.silver import current_valid_temp
from stationflow.plans.sql_common import CURRENT_SILVER_CTE
from stationflow.schema import STATION
from stationflow.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
POSITION = ("lat", "lon")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half_lat, half_lon = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    chord = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def positions_within(positions: DataFrame, radius_km: float) -> DataFrame:
    """Pairs of distinct ``(lat, lon)`` at most ``radius_km`` apart, each with itself too.

    The second position's columns are ``near_lat`` and ``near_lon``.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # A straight line is never longer than the arc; the cubes are a little wider for rounding.
    cells = positions.select(*POSITION, *[F.floor(v * EARTH_RADIUS_KM / (radius_km * 1.001)).alias(a) for a, v in axes.items()])
    around = cells
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    near = cells.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), *axes)
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    return around.join(near, list(axes)).where(apart <= radius_km).select(*POSITION, "near_lat", "near_lon")


def neighbour_climate(spark: SparkSession, data_dir: str, radius_km: float = 300.0) -> DataFrame:
    """Each station's usual temperature per calendar month and the mean of the stations nearby."""
    silver = current_valid_temp(read_table(spark, data_dir, "silver_obs"))
    used = silver.select(*STATION, "TEMP", "YEARMODA", month_of("YEARMODA").alias("month"),
                         decimal_text("LAT").alias("lat"), decimal_text("LON").alias("lon")).where(
        F.col("month").between(1, 12) & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
        & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    # One row per station, month and position: few, and all that the rest needs.
    sums = used.groupBy(*STATION, "month", *POSITION).agg(
        F.sum("TEMP").alias("total"), F.count("TEMP").alias("n"), F.max("YEARMODA").alias("last_day")).checkpoint()
    place = F.max(F.struct("last_day", (-F.col("lat")).alias("south"), (-F.col("lon")).alias("west"))).alias("place")
    places = sums.groupBy(*STATION).agg(place).select(
        F.struct(*STATION).alias("station"), (-F.col("place.south")).alias("lat"), (-F.col("place.west")).alias("lon"))
    means = sums.groupBy(*STATION, "month").agg((F.sum("total") / F.sum("n")).alias("avg_temp")).withColumn("station", F.struct(*STATION))
    climate = means.join(places, "station").drop("station").checkpoint()

    at_place = climate.groupBy(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "month").agg(
        F.sum("avg_temp").alias("sum_temp"), F.count("avg_temp").alias("n_stations"))
    around = positions_within(climate.select(*POSITION).distinct(), radius_km).join(at_place, ["near_lat", "near_lon"]).groupBy(
        *POSITION, "month").agg(F.sum("sum_temp").alias("sum_temp"), F.sum("n_stations").alias("n_stations"))
    others = F.col("n_stations") - 1
    return climate.join(around, [*POSITION, "month"]).select(
        *STATION, "month", "avg_temp", others.alias("n_neighbours"),
        F.when(others > 0, (F.col("sum_temp") - F.col("avg_temp")) / others).alias("neighbour_temp"))


NEIGHBOUR_CLIMATE_SQL = f"""
WITH {CURRENT_SILVER_CTE},
u AS (SELECT STN, WBAN, TEMP, YEARMODA, (YEARMODA // 100) % 100 AS month, TRY_CAST(LAT AS DOUBLE) AS lat, TRY_CAST(LON AS DOUBLE) AS lon
      FROM valid WHERE regexp_full_match(LAT, '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(LON, '[+-]?[0-9]+([.][0-9]+)?')),
k AS (SELECT * FROM u WHERE month BETWEEN 1 AND 12 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
p AS (SELECT STN, WBAN, lat, lon FROM k
      QUALIFY row_number() OVER (PARTITION BY STN, WBAN ORDER BY YEARMODA DESC, lat, lon) = 1),
m AS (SELECT STN, WBAN, month, avg(TEMP) AS avg_temp FROM k GROUP BY ALL),
c AS (SELECT m.*, p.lat, p.lon FROM m JOIN p ON m.STN = p.STN AND m.WBAN IS NOT DISTINCT FROM p.WBAN)
SELECT a.STN, a.WBAN, a.month, a.avg_temp, count(b.STN) AS n_neighbours, avg(b.avg_temp) AS neighbour_temp
FROM c a LEFT JOIN c b ON a.month = b.month AND (a.STN <> b.STN OR a.WBAN IS DISTINCT FROM b.WBAN)
  AND 2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
      + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 300
GROUP BY a.STN, a.WBAN, a.month, a.avg_temp
"""
