"""Quality gate on the serving rows: contradictions between a row's own values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.dates import is_valid_date
from stationflow.functions.measures import is_valid
from stationflow.session import work_dir
from stationflow.sources.tables import read_table

# Pairs of measures of which the first may not exceed the second.
ORDERED_MEASURES = (("MIN", "TEMP"), ("TEMP", "MAX"), ("DEWP", "TEMP"), ("WDSP", "MXSPD"), ("MXSPD", "GUST"))


def with_checks(rows: DataFrame) -> DataFrame:
    """Add ``checks``: per rule its name and whether the row passes, NULL when it can't be checked."""
    checks = [
        F.struct(F.lit(f"{low}<={high}").alias("rule"),
                 F.when(is_valid(low, low) & is_valid(high, high), F.col(low) <= F.col(high)).alias("passed"))
        for low, high in ORDERED_MEASURES
    ]
    checks.append(F.struct(F.lit("DATE").alias("rule"), is_valid_date("YEARMODA").alias("passed")))
    return rows.withColumn("checks", F.array(*checks))


def check_observations_to(rows: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Split ``rows`` into an accepted table and a quarantine with ``failed_rules``; return the counts.

    Every row is in exactly one of them. The counts have one row per YEAR and rule, with the
    rows checked and failed.
    """
    checked = with_checks(rows)
    failed = F.transform(F.filter("checks", lambda c: ~c["passed"]), lambda c: c["rule"])
    split = checked.withColumn("failed_rules", failed).drop("checks")
    split.where(F.size("failed_rules") == 0).drop("failed_rules").write.mode("overwrite").parquet(accepted_path)
    split.where(F.size("failed_rules") > 0).write.mode("overwrite").parquet(quarantine_path)
    return checked.select("YEAR", F.inline("checks")).groupBy("YEAR", "rule").agg(
        F.count("passed").alias("n_checked"), F.count_if(~F.col("passed")).alias("n_failed"))


def check_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and rule, how many serving rows were checked and how many contradict themselves."""
    root = work_dir(spark, "check_observations")
    return check_observations_to(read_table(spark, data_dir, "silver_obs"), f"{root}/accepted", f"{root}/quarantine")


def _valid_sql(name: str) -> str:
    from stationflow.schema import SENTINELS

    return f"({name} IS NOT NULL AND NOT isnan({name}) AND {name} <> {SENTINELS[name]})"


CHECK_OBSERVATIONS_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT YEAR, '{low}<={high}' AS rule, {_valid_sql(low)} AND {_valid_sql(high)} AS checked, {low} > {high} AS failed FROM silver_obs"
    for low, high in ORDERED_MEASURES
) + """
  UNION ALL SELECT YEAR, 'DATE', true, NOT (YEARMODA BETWEEN 10000101 AND 99991231
    AND try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') IS NOT NULL) FROM silver_obs)
SELECT YEAR, rule, count(*) FILTER (WHERE checked) AS n_checked, count(*) FILTER (WHERE checked AND failed) AS n_failed
FROM c GROUP BY YEAR, rule
"""
