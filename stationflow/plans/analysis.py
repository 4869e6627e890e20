"""Temperature and precipitation analyses over the silver observations.

Every job reads the silver table, keeps the rows it needs (all rows as loaded, or the
current write of each station-year) and aggregates with built-in functions, so each
plan is a Parquet scan with pushed filters, a map-side partial aggregate, one shuffle
on the group key and a final aggregate.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.measures import is_present, is_valid, valid_or_null
from stationflow.functions.parsing import decimal_text
from stationflow.operators.generations import current_silver, semi_join_on_keys
from stationflow.operators.joins import checked_broadcast
from stationflow.operators.silver import current_valid_temp, present_temp, station_key
from stationflow.plans.sql_common import CURRENT_SILVER_CTE
from stationflow.schema import LOADING_COLUMNS, MEASURES, STATION
from stationflow.sources.tables import read_table


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_obs")


# --- the project's own analysis ---------------------------------------------------------

def country_mean_temp_of(table: DataFrame) -> DataFrame:
    """Mean TEMP per country as stored; NULL and NaN readings dropped, every row weighs the same."""
    return present_temp(table).groupBy("CTRY").agg(F.avg("TEMP").alias("AVG_TEMP"))


def country_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily temperature per country over every loaded row."""
    return country_mean_temp_of(_silver(spark, data_dir))


COUNTRY_MEAN_TEMP_SQL = """
SELECT CTRY, avg(TEMP) AS AVG_TEMP FROM silver_obs
WHERE TEMP IS NOT NULL AND NOT isnan(TEMP) GROUP BY CTRY
"""


def geo_points_of(table: DataFrame) -> DataFrame:
    """One point per row with a TEMP that is neither NULL nor NaN; coordinates stay text."""
    return present_temp(table).select("LAT", "LON", "CTRY", "TEMP")


def temp_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature points with station coordinates and country, one per observation."""
    return geo_points_of(_silver(spark, data_dir))


TEMP_GEO_POINTS_SQL = """
SELECT LAT, LON, CTRY, TEMP FROM silver_obs WHERE TEMP IS NOT NULL AND NOT isnan(TEMP)
"""


def sample_geo_points(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                      seed: int = 17) -> DataFrame:
    """A Bernoulli sample of the temperature points; the same input and seed give the same rows.

    A row is drawn by a hash of its place in its file, whatever the partitions are.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    drawn = _silver(spark, data_dir).withColumn("_draw", place / F.lit(2.0**64) + 0.5)
    return geo_points_of(drawn.where(F.col("_draw") < fraction))


# --- current rows -----------------------------------------------------------------------

def current_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the latest write of each station-year, in the 23 loading columns."""
    return current_silver(_silver(spark, data_dir)).select(*LOADING_COLUMNS)


CURRENT_GENERATION_SQL = f"""
WITH {CURRENT_SILVER_CTE}
SELECT {", ".join(LOADING_COLUMNS)} FROM cur
"""


def current_country_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country mean TEMP over current rows only: the rerun-safe form of the project's analysis."""
    cur = present_temp(current_silver(_silver(spark, data_dir)))
    return cur.groupBy("CTRY").agg(F.avg("TEMP").alias("AVG_TEMP"), F.count(F.lit(1)).alias("n_obs"))


CURRENT_COUNTRY_MEAN_TEMP_SQL = f"""
WITH {CURRENT_SILVER_CTE}
SELECT CTRY, avg(TEMP) AS AVG_TEMP, count(*) AS n_obs FROM cur
WHERE TEMP IS NOT NULL AND NOT isnan(TEMP) GROUP BY CTRY
"""


def country_mean_station_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country mean TEMP in which each station (STN, WBAN) counts once."""
    per_station = (
        current_valid_temp(_silver(spark, data_dir))
        .groupBy("CTRY", *STATION)
        .agg(F.avg("TEMP").alias("station_mean"))
    )
    return per_station.groupBy("CTRY").agg(
        F.avg("station_mean").alias("avg_temp"), F.count(F.lit(1)).alias("n_stations")
    )


COUNTRY_MEAN_STATION_WEIGHTED_SQL = f"""
WITH {CURRENT_SILVER_CTE},
st AS (SELECT CTRY, STN, WBAN, avg(TEMP) AS m FROM valid GROUP BY CTRY, STN, WBAN)
SELECT CTRY, avg(m) AS avg_temp, count(*) AS n_stations FROM st GROUP BY CTRY
"""


def country_year_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean TEMP per country over current rows, sentinels excluded."""
    return current_valid_temp(_silver(spark, data_dir)).groupBy("CTRY", "YEAR").agg(
        F.avg("TEMP").alias("avg_temp"), F.count(F.lit(1)).alias("n_obs")
    )


COUNTRY_YEAR_MEAN_TEMP_SQL = f"""
WITH {CURRENT_SILVER_CTE}
SELECT CTRY, YEAR, avg(TEMP) AS avg_temp, count(*) AS n_obs FROM valid GROUP BY CTRY, YEAR
"""


def country_monthly_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climatological mean TEMP per country and calendar month over all years."""
    valid = current_valid_temp(_silver(spark, data_dir)).withColumn(
        "month", F.expr("(YEARMODA div 100) % 100").cast("int")
    )
    return (
        valid.where(F.col("month").between(1, 12))
        .groupBy("CTRY", "month")
        .agg(F.avg("TEMP").alias("avg_temp"), F.count(F.lit(1)).alias("n_obs"))
    )


COUNTRY_MONTHLY_MEAN_TEMP_SQL = f"""
WITH {CURRENT_SILVER_CTE},
m AS (SELECT *, CAST(((YEARMODA // 100) % 100) AS INTEGER) AS month FROM valid)
SELECT CTRY, month, avg(TEMP) AS avg_temp, count(*) AS n_obs FROM m
WHERE month BETWEEN 1 AND 12 GROUP BY CTRY, month
"""


def daily_country_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean TEMP per country, with the number of rows and of distinct stations."""
    return current_valid_temp(_silver(spark, data_dir)).groupBy("CTRY", "YEARMODA").agg(
        F.avg("TEMP").alias("avg_temp"),
        F.count(F.lit(1)).alias("n_obs"),
        F.countDistinct(station_key()).alias("n_stations"),
    )


DAILY_COUNTRY_MEAN_TEMP_SQL = f"""
WITH {CURRENT_SILVER_CTE}
SELECT CTRY, YEARMODA, avg(TEMP) AS avg_temp, count(*) AS n_obs,
       count(DISTINCT {{'s': STN, 'w': WBAN}}) AS n_stations
FROM valid GROUP BY CTRY, YEARMODA
"""


def rows_at_extremes(rows: DataFrame, keys: list[str], extremes: list[Column], columns: list[str]) -> DataFrame:
    """The rows that hold one of their group's ``extremes`` in the column at the same place of ``columns``."""
    groups = [f"_key{i}" for i in range(len(keys))]
    best = [f"_best{i}" for i in range(len(extremes))]
    found = checked_broadcast(rows.groupBy(*[F.col(k).alias(g) for k, g in zip(keys, groups)]).agg(
        *[e.alias(b) for e, b in zip(extremes, best)]))
    same_group = [rows[k].eqNullSafe(found[g]) for k, g in zip(keys, groups)]
    holds = reduce(or_, [rows[c] == found[b] for c, b in zip(columns, best)])
    return rows.join(found, [*same_group, holds], "left_semi")


def country_temp_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest and coldest valid reading per country, with the station and day of each.

    Ties go to the smallest YEARMODA, then the smallest STN. They are broken among the
    rows at a country's extremes only, which a hash aggregate finds first.
    """
    hot = F.min(F.struct((-F.col("TEMP")).alias("k"), F.col("YEARMODA"), F.col("STN")))
    cold = F.min(F.struct(F.col("TEMP").alias("k"), F.col("YEARMODA"), F.col("STN")))
    extreme = rows_at_extremes(current_valid_temp(_silver(spark, data_dir)), ["CTRY"], [F.max("TEMP"), F.min("TEMP")], ["TEMP", "TEMP"])
    agg = extreme.groupBy("CTRY").agg(hot.alias("h"), cold.alias("c"))
    return agg.select(
        "CTRY",
        (-F.col("h.k")).alias("max_temp"),
        F.col("h.STN").alias("max_stn"),
        F.col("h.YEARMODA").alias("max_day"),
        F.col("c.k").alias("min_temp"),
        F.col("c.STN").alias("min_stn"),
        F.col("c.YEARMODA").alias("min_day"),
    )


COUNTRY_TEMP_EXTREMES_SQL = f"""
WITH {CURRENT_SILVER_CTE},
hi AS (SELECT CTRY, TEMP, STN, YEARMODA,
              row_number() OVER (PARTITION BY CTRY ORDER BY TEMP DESC, YEARMODA, STN) AS r FROM valid),
lo AS (SELECT CTRY, TEMP, STN, YEARMODA,
              row_number() OVER (PARTITION BY CTRY ORDER BY TEMP, YEARMODA, STN) AS r FROM valid)
SELECT hi.CTRY, hi.TEMP AS max_temp, hi.STN AS max_stn, hi.YEARMODA AS max_day,
       lo.TEMP AS min_temp, lo.STN AS min_stn, lo.YEARMODA AS min_day
FROM hi JOIN lo ON hi.CTRY IS NOT DISTINCT FROM lo.CTRY AND lo.r = 1
WHERE hi.r = 1
"""


def hottest_days_per_country(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Every valid reading ranked within the top ``top`` of its country, ties sharing a rank.

    A country can hold a large share of all rows, so the ranking runs on the distinct
    (country, TEMP) values with their counts, never on one country's raw rows; the
    qualifying values are then joined back to the readings.
    """
    valid = current_valid_temp(_silver(spark, data_dir))
    counts = valid.groupBy("CTRY", "TEMP").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window

    w = Window.partitionBy("CTRY").orderBy(F.col("TEMP").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        counts.withColumn("rank", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int"))
        .where(F.col("rank") <= top)
        .select(F.col("CTRY").alias("_c"), F.col("TEMP").alias("_t"), "rank")
    )
    # At most ``top`` values of each country.
    ranked = F.broadcast(ranked)
    joined = valid.join(ranked, valid["CTRY"].eqNullSafe(ranked["_c"]) & (valid["TEMP"] == ranked["_t"]))
    return joined.select("CTRY", "rank", "STN", "WBAN", "YEARMODA", "TEMP")


HOTTEST_DAYS_PER_COUNTRY_SQL = f"""
WITH {CURRENT_SILVER_CTE},
r AS (SELECT CTRY, CAST(rank() OVER (PARTITION BY CTRY ORDER BY TEMP DESC) AS INTEGER) AS rank,
             STN, WBAN, YEARMODA, TEMP FROM valid)
SELECT * FROM r WHERE rank <= 3
"""


def country_precip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly precipitation per country over current rows, the 99.99 missing code excluded."""
    kept = current_silver(_silver(spark, data_dir)).where(is_valid("PRCP", "PRCP"))
    return kept.groupBy("CTRY", "YEAR").agg(
        F.sum("PRCP").alias("total_prcp"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("PRCP") > 0, 1)).alias("wet_days"),
    )


COUNTRY_PRECIP_TOTALS_SQL = f"""
WITH {CURRENT_SILVER_CTE}
SELECT CTRY, YEAR, sum(PRCP) AS total_prcp, count(*) AS n_days,
       count(*) FILTER (WHERE PRCP > 0) AS wet_days
FROM cur WHERE PRCP IS NOT NULL AND NOT isnan(PRCP) AND PRCP <> 99.99
GROUP BY CTRY, YEAR
"""


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly summary per station: rows, mean TEMP, highest MAX, lowest MIN, total PRCP."""
    cur = current_silver(_silver(spark, data_dir))
    return cur.groupBy("STN", "WBAN", F.expr("CAST(YEARMODA div 100 AS INT)").alias("ym")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(valid_or_null("TEMP", "TEMP")).alias("avg_temp"),
        F.max(valid_or_null("MAX", "MAX")).alias("max_max"),
        F.min(valid_or_null("MIN", "MIN")).alias("min_min"),
        F.sum(valid_or_null("PRCP", "PRCP")).alias("total_prcp"),
    )


MONTHLY_STATION_SUMMARY_SQL = f"""
WITH {CURRENT_SILVER_CTE}
SELECT STN, WBAN, CAST(YEARMODA // 100 AS INTEGER) AS ym, count(*) AS n_rows,
       avg(TEMP) FILTER (WHERE TEMP IS NOT NULL AND NOT isnan(TEMP) AND TEMP <> 9999.9) AS avg_temp,
       max(MAX) FILTER (WHERE MAX IS NOT NULL AND NOT isnan(MAX) AND MAX <> 9999.9) AS max_max,
       min(MIN) FILTER (WHERE MIN IS NOT NULL AND NOT isnan(MIN) AND MIN <> 9999.9) AS min_min,
       sum(PRCP) FILTER (WHERE PRCP IS NOT NULL AND NOT isnan(PRCP) AND PRCP <> 99.99) AS total_prcp
FROM cur GROUP BY STN, WBAN, CAST(YEARMODA // 100 AS INTEGER)
"""


def station_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature summary per station (STN, WBAN) over its whole record."""
    return current_valid_temp(_silver(spark, data_dir)).groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("TEMP").alias("avg_temp"),
        F.min("TEMP").alias("min_temp"),
        F.max("TEMP").alias("max_temp"),
        F.min("YEARMODA").alias("first_day"),
        F.max("YEARMODA").alias("last_day"),
    )


STATION_MEAN_TEMP_SQL = f"""
WITH {CURRENT_SILVER_CTE}
SELECT STN, WBAN, count(*) AS n_obs, avg(TEMP) AS avg_temp, min(TEMP) AS min_temp,
       max(TEMP) AS max_temp, min(YEARMODA) AS first_day, max(YEARMODA) AS last_day
FROM valid GROUP BY STN, WBAN
"""


def station_temp_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Valid readings more than ``threshold`` population standard deviations from their station mean.

    The per-station statistics are an aggregate joined back to the readings, so no
    station's rows are ever gathered into one task.
    """
    valid = current_valid_temp(_silver(spark, data_dir))
    stats = valid.groupBy(F.col("STN").alias("_s"), F.col("WBAN").alias("_w")).agg(
        F.avg("TEMP").alias("station_mean"), F.stddev_pop("TEMP").alias("station_std")
    ).where(F.col("station_std") > 0)
    stats = checked_broadcast(stats.checkpoint())
    joined = valid.join(stats, (valid["STN"] == stats["_s"]) & valid["WBAN"].eqNullSafe(stats["_w"]))
    z = (F.col("TEMP") - F.col("station_mean")) / F.col("station_std")
    return (
        joined.withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("STN", "WBAN", "YEARMODA", "TEMP", "station_mean", "station_std", "z")
    )


STATION_TEMP_ANOMALIES_SQL = f"""
WITH {CURRENT_SILVER_CTE},
st AS (SELECT STN AS s, WBAN AS w, avg(TEMP) AS station_mean, stddev_pop(TEMP) AS station_std
       FROM valid GROUP BY STN, WBAN),
j AS (SELECT v.STN, v.WBAN, v.YEARMODA, v.TEMP, st.station_mean, st.station_std,
             (v.TEMP - st.station_mean) / st.station_std AS z
      FROM valid v JOIN st ON v.STN = st.s AND v.WBAN IS NOT DISTINCT FROM st.w
      WHERE st.station_std > 0)
SELECT * FROM j WHERE abs(z) > 3
"""


def weather_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with fog, rain, snow, hail, thunder or tornado per country and year."""
    from stationflow.schema import EVENT_NAMES

    kept = current_silver(_silver(spark, data_dir)).where(F.col("FRSHTT").rlike("^[01]{6}$"))
    events = [
        F.count(F.when(F.substring("FRSHTT", i + 1, 1) == "1", 1)).alias(name)
        for i, name in enumerate(EVENT_NAMES)
    ]
    return kept.groupBy("CTRY", "YEAR").agg(F.count(F.lit(1)).alias("n_days"), *events)


WEATHER_EVENT_COUNTS_SQL = f"""
WITH {CURRENT_SILVER_CTE},
k AS (SELECT * FROM cur WHERE regexp_full_match(FRSHTT, '[01]{{6}}'))
SELECT CTRY, YEAR, count(*) AS n_days,
       count(*) FILTER (WHERE substr(FRSHTT, 1, 1) = '1') AS fog,
       count(*) FILTER (WHERE substr(FRSHTT, 2, 1) = '1') AS rain,
       count(*) FILTER (WHERE substr(FRSHTT, 3, 1) = '1') AS snow,
       count(*) FILTER (WHERE substr(FRSHTT, 4, 1) = '1') AS hail,
       count(*) FILTER (WHERE substr(FRSHTT, 5, 1) = '1') AS thunder,
       count(*) FILTER (WHERE substr(FRSHTT, 6, 1) = '1') AS tornado
FROM k GROUP BY CTRY, YEAR
"""


def geo_grid_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TEMP on a one-degree grid from the text coordinates of each row."""
    lat = decimal_text("LAT")
    lon = decimal_text("LON")
    cells = (
        current_valid_temp(_silver(spark, data_dir))
        .withColumn("_lat", lat)
        .withColumn("_lon", lon)
        .where(
            F.col("_lat").between(-90, 90)
            & F.col("_lon").between(-180, 180)
            & ~((F.col("_lat") == 0) & (F.col("_lon") == 0))
        )
    )
    return cells.groupBy(
        F.floor("_lat").cast("int").alias("cell_lat"), F.floor("_lon").cast("int").alias("cell_lon")
    ).agg(
        F.avg("TEMP").alias("avg_temp"),
        F.count(F.lit(1)).alias("n_obs"),
        F.countDistinct(station_key()).alias("n_stations"),
    )


GEO_GRID_MEAN_TEMP_SQL = f"""
WITH {CURRENT_SILVER_CTE},
c AS (SELECT *,
        CASE WHEN regexp_full_match(LAT, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(LAT AS DOUBLE) END AS la,
        CASE WHEN regexp_full_match(LON, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(LON AS DOUBLE) END AS lo
      FROM valid)
SELECT CAST(floor(la) AS INTEGER) AS cell_lat, CAST(floor(lo) AS INTEGER) AS cell_lon,
       avg(TEMP) AS avg_temp, count(*) AS n_obs, count(DISTINCT {{'s': STN, 'w': WBAN}}) AS n_stations
FROM c WHERE la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180 AND NOT (la = 0 AND lo = 0)
GROUP BY 1, 2
"""


def approx_temp_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of valid TEMP per country.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so even a country holding most rows needs no sort of its readings.
    """
    q = F.percentile_approx("TEMP", [0.1, 0.5, 0.9], accuracy)
    agg = current_valid_temp(_silver(spark, data_dir)).groupBy("CTRY").agg(
        F.count(F.lit(1)).alias("n_obs"), q.alias("q")
    )
    return agg.select("CTRY", "n_obs", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def approx_distinct_stations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations (STN, WBAN) per country and year, from a HyperLogLog++ sketch."""
    return _silver(spark, data_dir).groupBy("CTRY", "YEAR").agg(
        F.approx_count_distinct(station_key(), rsd).alias("n_stations")
    )


def sentinel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and measure: rows, NULL-or-NaN values and missing-value codes.

    One pass computes all twelve measures' counts per year; the small per-year result
    is then unpivoted to one row per measure.
    """
    from stationflow.functions.measures import is_sentinel

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in MEASURES:
        aggs.append(F.count(F.when(~is_present(m), 1)).alias(f"{m}_null"))
        aggs.append(F.count(F.when(is_sentinel(m, m), 1)).alias(f"{m}_sentinel"))
    per_year = _silver(spark, data_dir).groupBy("YEAR").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_null").alias("n_null"),
                 F.col(f"{m}_sentinel").alias("n_sentinel"))
        for m in MEASURES
    ]))
    return per_year.select("YEAR", "n_rows", rows.alias("r")).select(
        "YEAR", "r.measure", "n_rows", "r.n_null", "r.n_sentinel"
    )


SENTINEL_RATES_SQL = """
WITH m AS (
  SELECT YEAR, unnest([
    {'measure': 'TEMP', 'v': TEMP, 's': 9999.9}, {'measure': 'DEWP', 'v': DEWP, 's': 9999.9},
    {'measure': 'SLP', 'v': SLP, 's': 9999.9}, {'measure': 'STP', 'v': STP, 's': 9999.9},
    {'measure': 'VISIB', 'v': VISIB, 's': 999.9}, {'measure': 'WDSP', 'v': WDSP, 's': 999.9},
    {'measure': 'MXSPD', 'v': MXSPD, 's': 999.9}, {'measure': 'GUST', 'v': GUST, 's': 999.9},
    {'measure': 'MAX', 'v': MAX, 's': 9999.9}, {'measure': 'MIN', 'v': MIN, 's': 9999.9},
    {'measure': 'PRCP', 'v': PRCP, 's': 99.99}, {'measure': 'SNDP', 'v': SNDP, 's': 999.9}
  ], recursive := true) FROM silver_obs
)
SELECT YEAR, measure, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS n_null,
       count(*) FILTER (WHERE v = s) AS n_sentinel
FROM m GROUP BY YEAR, measure
"""


def year_has_rows(spark: SparkSession, data_dir: str, first_year: int = 1929,
                  last_year: int = 2023) -> DataFrame:
    """For each configured year, how many silver rows it holds and whether it holds any."""
    counts = (
        _silver(spark, data_dir)
        .where(F.col("YEAR").between(first_year, last_year))
        .groupBy(F.col("YEAR").alias("_y"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("YEAR"))
    joined = years.join(F.broadcast(counts), years["YEAR"] == counts["_y"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select("YEAR", (rows > 0).alias("has_rows"), rows.alias("rows"))


YEAR_HAS_ROWS_SQL = """
WITH y AS (SELECT CAST(range AS INTEGER) AS YEAR FROM range(1929, 2024)),
c AS (SELECT YEAR, count(*) AS n FROM silver_obs GROUP BY YEAR)
SELECT y.YEAR, coalesce(c.n, 0) > 0 AS has_rows, coalesce(c.n, 0) AS rows
FROM y LEFT JOIN c ON y.YEAR = c.YEAR
"""


def year_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed under a YEAR that differs from the year of their own date."""
    return (
        _silver(spark, data_dir)
        .where(F.expr("YEARMODA div 10000") != F.col("YEAR"))
        .select("STN", "WBAN", "YEARMODA", "YEAR", "file_path")
    )


YEAR_MISMATCH_ROWS_SQL = """
SELECT STN, WBAN, YEARMODA, YEAR, file_path FROM silver_obs
WHERE CAST(trunc(YEARMODA / 10000) AS BIGINT) <> YEAR
"""


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys (STN, WBAN, YEARMODA) seen more than once, with distinct versions and files.

    Most keys occur once, so the row count per key comes first (combined map-side) and
    only the rows of repeated keys go on to the distinct counts, both in one aggregate.
    """
    keys = ["STN", "WBAN", "YEARMODA"]
    silver = _silver(spark, data_dir)
    repeated = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    version = F.struct(*MEASURES, "FRSHTT")
    return semi_join_on_keys(silver, repeated, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version).alias("n_versions"),
        F.count_distinct("file_path").alias("n_files"))


DUPLICATE_OBSERVATIONS_SQL = """
SELECT STN, WBAN, YEARMODA, count(*) AS n_rows,
       count(DISTINCT {'a': TEMP, 'b': DEWP, 'c': SLP, 'd': STP, 'e': VISIB, 'f': WDSP, 'g': MXSPD,
                       'h': GUST, 'i': MAX, 'j': MIN, 'k': PRCP, 'l': SNDP, 'm': FRSHTT}) AS n_versions,
       count(DISTINCT file_path) AS n_files
FROM silver_obs GROUP BY STN, WBAN, YEARMODA HAVING count(*) >= 2
"""


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with data and days with a usable TEMP per station and year."""
    from stationflow.functions.dates import is_valid_date

    rows = _silver(spark, data_dir).where(
        is_valid_date("YEARMODA") & (F.expr("YEARMODA div 10000") == F.col("YEAR"))
    )
    return rows.groupBy("STN", "WBAN", "YEAR").agg(
        F.countDistinct("YEARMODA").alias("n_days"),
        F.countDistinct(F.when(is_valid("TEMP", "TEMP"), F.col("YEARMODA"))).alias("n_temp_days"),
        F.min("YEARMODA").alias("first_day"),
        F.max("YEARMODA").alias("last_day"),
    )


STATION_YEAR_COVERAGE_SQL = """
WITH r AS (
  SELECT * FROM silver_obs
  WHERE YEARMODA BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND YEARMODA // 10000 = YEAR
)
SELECT STN, WBAN, YEAR, count(DISTINCT YEARMODA) AS n_days,
       count(DISTINCT YEARMODA) FILTER (WHERE TEMP IS NOT NULL AND NOT isnan(TEMP) AND TEMP <> 9999.9)
         AS n_temp_days,
       min(YEARMODA) AS first_day, max(YEARMODA) AS last_day
FROM r GROUP BY STN, WBAN, YEAR
"""


def wind_gust_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest sustained wind (MXSPD) and gust (GUST) per country and year, with station and day.

    Over current rows, values that are NULL, NaN or the 999.9 code are skipped. Ties go
    to the smallest YEARMODA, then the smallest STN, among the rows at the extremes only.
    """

    def strongest(measure: str):
        return F.min(F.when(is_valid(measure, measure),
                            F.struct((-F.col(measure)).alias("k"), F.col("YEARMODA"), F.col("STN"))))

    measures = ["MXSPD", "GUST"]
    extreme = rows_at_extremes(current_silver(_silver(spark, data_dir)), ["CTRY", "YEAR"],
                               [F.max(valid_or_null(m, m)) for m in measures], measures)
    agg = extreme.groupBy("CTRY", "YEAR").agg(
        strongest("MXSPD").alias("w"), strongest("GUST").alias("g")
    )
    return agg.where(F.col("w").isNotNull() | F.col("g").isNotNull()).select(
        "CTRY", "YEAR",
        (-F.col("w.k")).alias("max_wind"), F.col("w.STN").alias("max_wind_stn"), F.col("w.YEARMODA").alias("max_wind_day"),
        (-F.col("g.k")).alias("max_gust"), F.col("g.STN").alias("max_gust_stn"), F.col("g.YEARMODA").alias("max_gust_day"),
    )


WIND_GUST_EXTREMES_SQL = f"""
WITH {CURRENT_SILVER_CTE},
w AS (SELECT CTRY, YEAR, MXSPD, STN, YEARMODA,
             row_number() OVER (PARTITION BY CTRY, YEAR ORDER BY MXSPD DESC, YEARMODA, STN) AS r
      FROM cur WHERE MXSPD IS NOT NULL AND NOT isnan(MXSPD) AND MXSPD <> 999.9),
g AS (SELECT CTRY, YEAR, GUST, STN, YEARMODA,
             row_number() OVER (PARTITION BY CTRY, YEAR ORDER BY GUST DESC, YEARMODA, STN) AS r
      FROM cur WHERE GUST IS NOT NULL AND NOT isnan(GUST) AND GUST <> 999.9),
k AS (SELECT DISTINCT CTRY, YEAR FROM w UNION SELECT DISTINCT CTRY, YEAR FROM g)
SELECT k.CTRY, k.YEAR, w.MXSPD AS max_wind, w.STN AS max_wind_stn, w.YEARMODA AS max_wind_day,
       g.GUST AS max_gust, g.STN AS max_gust_stn, g.YEARMODA AS max_gust_day
FROM k
LEFT JOIN w ON w.CTRY IS NOT DISTINCT FROM k.CTRY AND w.YEAR = k.YEAR AND w.r = 1
LEFT JOIN g ON g.CTRY IS NOT DISTINCT FROM k.CTRY AND g.YEAR = k.YEAR AND g.r = 1
"""
