"""What a station's own record tells over the years: records set, seasonal course, sudden breaks.

Each job first reduces the current rows to one value per station and date. A station's
part of a window is then bounded by the days of its record, however many rows it had.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.dates import as_date, is_valid_date, month_of, year_of
from stationflow.functions.measures import valid_or_null
from stationflow.operators.generations import current_silver
from stationflow.operators.series import station_day_values
from stationflow.plans.sql_common import CURRENT_SILVER_CTE, VALID_DAY_CTE
from stationflow.schema import STATION
from stationflow.sources.tables import read_table


def _day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations' mean valid temperature per date, where there is one."""
    return station_day_values(current_silver(read_table(spark, data_dir, "silver_obs"))).where("value IS NOT NULL")


def record_highs_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many station days beat every earlier year's high or low of the same calendar day.

    Days without an earlier value to compare with are not counted, and equalling a record sets none.
    """
    current = current_silver(read_table(spark, data_dir, "silver_obs")).where(is_valid_date("YEARMODA"))
    days = current.groupBy(*STATION, "YEARMODA").agg(
        F.max(valid_or_null("MAX", "MAX")).alias("high"), F.min(valid_or_null("MIN", "MIN")).alias("low"))
    earlier = Window.partitionBy(*STATION, F.col("YEARMODA") % 10000).orderBy("YEARMODA").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("high_before", F.max("high").over(earlier)).withColumn("low_before", F.min("low").over(earlier))
    return (
        days.groupBy(year_of("YEARMODA").alias("year"))
        .agg(
            F.count(F.col("high") + F.col("high_before")).alias("highs_compared"),
            F.count_if(F.col("high") > F.col("high_before")).alias("record_highs"),
            F.count(F.col("low") + F.col("low_before")).alias("lows_compared"),
            F.count_if(F.col("low") < F.col("low_before")).alias("record_lows"),
        )
        .where("highs_compared > 0 OR lows_compared > 0")
    )


RECORD_HIGHS_AND_LOWS_SQL = f"""
WITH {CURRENT_SILVER_CTE},
d AS (
  SELECT STN, WBAN, YEARMODA, YEARMODA // 10000 AS year, YEARMODA % 10000 AS md,
         max(MAX) FILTER (WHERE NOT isnan(MAX) AND MAX <> 9999.9) AS high,
         min(MIN) FILTER (WHERE NOT isnan(MIN) AND MIN <> 9999.9) AS low
  FROM cur
  WHERE YEARMODA BETWEEN 10000101 AND 99991231 AND try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') IS NOT NULL
  GROUP BY STN, WBAN, YEARMODA
),
c AS (
  SELECT a.year, a.high, a.low, max(b.high) AS high_before, min(b.low) AS low_before
  FROM d a LEFT JOIN d b ON a.STN = b.STN AND a.WBAN IS NOT DISTINCT FROM b.WBAN AND a.md = b.md AND b.year < a.year
  GROUP BY a.STN, a.WBAN, a.YEARMODA, a.year, a.high, a.low
)
SELECT year, count(*) FILTER (WHERE high IS NOT NULL AND high_before IS NOT NULL) AS highs_compared,
       count(*) FILTER (WHERE high > high_before) AS record_highs,
       count(*) FILTER (WHERE low IS NOT NULL AND low_before IS NOT NULL) AS lows_compared,
       count(*) FILTER (WHERE low < low_before) AS record_lows
FROM c GROUP BY year HAVING highs_compared > 0 OR lows_compared > 0
"""


def station_seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly course of each station's temperature: a cosine fitted by least squares to all its days.

    The fit needs only sums over a station's days, so one aggregate finds it. ``mean_temp``
    is the fitted constant, which missing seasons don't shift; stations without a value in
    some calendar month are left out.
    """
    angle = (F.dayofyear(as_date("YEARMODA")) - 1) * (2 * math.pi / 365.25)
    days = _day_values(spark, data_dir).select(*STATION, month_of("YEARMODA").alias("month"), "value", F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    sums = days.groupBy(*STATION).agg(
        F.count("*").alias("n_days"), F.size(F.collect_set("month")).alias("months"), *[F.avg(x).alias(x) for x in ("value", "c", "s")],
        *[F.covar_pop(x, y).alias(x + y) for x, y in (("c", "c"), ("s", "s"), ("c", "s"), ("c", "value"), ("s", "value"), ("value", "value"))],
    ).where("months = 12")
    det = F.expr("cc * ss - cs * cs")
    fitted = sums.withColumn("a", F.expr("ss * cvalue - cs * svalue") / det).withColumn("b", F.expr("cc * svalue - cs * cvalue") / det)
    amplitude = F.hypot("a", "b")
    warmest = F.pmod(F.atan2("b", "a"), F.lit(2 * math.pi)) * (365.25 / (2 * math.pi)) + 1
    return fitted.select(
        *STATION, "n_days", F.expr("value - a * c - b * s").alias("mean_temp"), amplitude.alias("amplitude"),
        F.when(amplitude >= 0.001, warmest).alias("warmest_day"),
        F.sqrt(F.greatest(F.expr("valuevalue - a * cvalue - b * svalue"), F.lit(0.0))).alias("residual_std"))


STATION_SEASONAL_CYCLE_SQL = f"""
WITH {CURRENT_SILVER_CTE},{VALID_DAY_CTE},
x AS (
  SELECT STN, WBAN, YEARMODA // 100 % 100 AS month, value,
         2 * pi() * (dayofyear(DATE '1970-01-01' + CAST(d AS INTEGER)) - 1) / 365.25 AS w
  FROM days WHERE value IS NOT NULL
),
m AS (
  SELECT STN, WBAN, count(*) AS n_days, avg(value) AS y, avg(cos(w)) AS c, avg(sin(w)) AS s, var_pop(cos(w)) AS cc, var_pop(sin(w)) AS ss,
         covar_pop(cos(w), sin(w)) AS cs, covar_pop(cos(w), value) AS cy, covar_pop(sin(w), value) AS sy
  FROM x GROUP BY STN, WBAN HAVING count(DISTINCT month) = 12
),
f AS (SELECT *, (ss * cy - cs * sy) / (cc * ss - cs * cs) AS a, (cc * sy - cs * cy) / (cc * ss - cs * cs) AS b FROM m)
SELECT f.STN, f.WBAN, any_value(n_days) AS n_days, any_value(y - a * c - b * s) AS mean_temp, any_value(sqrt(a * a + b * b)) AS amplitude,
       any_value(CASE WHEN sqrt(a * a + b * b) >= 0.001
                 THEN 1 + (CASE WHEN atan2(b, a) < 0 THEN atan2(b, a) + 2 * pi() ELSE atan2(b, a) END) * 365.25 / (2 * pi()) END) AS warmest_day,
       sqrt(avg((value - (y - a * c - b * s) - a * cos(w) - b * sin(w)) ** 2)) AS residual_std
FROM f JOIN x ON f.STN = x.STN AND f.WBAN IS NOT DISTINCT FROM x.WBAN
GROUP BY f.STN, f.WBAN
"""


def station_level_breaks(spark: SparkSession, data_dir: str, min_days: int = 365) -> DataFrame:
    """For each station, the day on which its temperature level most likely jumped.

    Values are taken against their calendar month's mean and scaled by their own spread. Where
    the means before and after a day differ most, by the standard normal homogeneity
    statistic from running sums, stands the break. ``shift`` is the step in °F.
    """
    station, months = Window.partitionBy(*STATION), Window.partitionBy(*STATION, month_of("YEARMODA"))
    days = _day_values(spark, data_dir).withColumn("d", F.col("value") - F.avg("value").over(months))
    days = days.withColumn("spread", F.stddev_pop("d").over(station)).withColumn("n", F.count("*").over(station))
    days = days.where((F.col("n") >= min_days) & (F.col("spread") > 0.001)).withColumn("z", F.col("d") / F.col("spread"))
    in_order = station.orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("k", F.row_number().over(in_order)).withColumn("next_day", F.lead("YEARMODA").over(in_order))
    days = days.withColumn("sum_before", F.sum("z").over(so_far)).withColumn("total", F.sum("z").over(station)).where("k < n")
    before, after = F.col("sum_before") / F.col("k"), (F.col("total") - F.col("sum_before")) / (F.col("n") - F.col("k"))
    days = days.withColumn("t", F.col("k") * before * before + (F.col("n") - F.col("k")) * after * after).withColumn("step", (after - before) * F.col("spread"))
    days = days.withColumn("statistic", F.max("t").over(station)).where(F.col("t") >= F.col("statistic") * (1 - 1e-6))
    first = F.min(F.struct("k", "next_day", "step")).alias("first")
    return days.groupBy(*STATION).agg(F.max("n").alias("n_days"), F.max("statistic").alias("statistic"), first).select(
        *STATION, "n_days", F.col("first.next_day").alias("break_day"), "statistic", F.col("first.step").alias("shift"))


STATION_LEVEL_BREAKS_SQL = f"""
WITH {CURRENT_SILVER_CTE},{VALID_DAY_CTE},
a AS (SELECT *, value - avg(value) OVER (PARTITION BY STN, WBAN, YEARMODA // 100 % 100) AS dev FROM days WHERE value IS NOT NULL),
b AS (SELECT *, stddev_pop(dev) OVER st AS spread, count(*) OVER st AS n, row_number() OVER (st ORDER BY d) AS k,
             lead(YEARMODA) OVER (st ORDER BY d) AS next_day FROM a WINDOW st AS (PARTITION BY STN, WBAN)),
c AS (SELECT *, avg(dev) OVER (st ROWS UNBOUNDED PRECEDING) AS m1, avg(dev) OVER (st ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS m2
      FROM b WHERE n >= 365 AND spread > 0.001 WINDOW st AS (PARTITION BY STN, WBAN ORDER BY d)),
t AS (SELECT *, (k * m1 * m1 + (n - k) * m2 * m2) / (spread * spread) AS t FROM c WHERE k < n),
g AS (SELECT *, max(t) OVER (PARTITION BY STN, WBAN) AS statistic FROM t)
SELECT STN, WBAN, max(n) AS n_days, min_by(next_day, k) AS break_day, max(statistic) AS statistic, min_by(m2 - m1, k) AS shift
FROM g WHERE t >= statistic * 0.999999 GROUP BY STN, WBAN
"""
