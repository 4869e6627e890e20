"""Jobs over the raw layer: merging landings, inventory and quality reports on raw lines.

The raw layer holds one row per landed text line. A file landed again replaces its
earlier copy, so every job here first selects each file's latest landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions.dates import is_valid_date
from stationflow.functions.parsing import flag_suffix, lenient_int, token_at
from stationflow.operators.generations import current_raw_lines
from stationflow.operators.joins import checked_broadcast
from stationflow.operators.parse import TOKENS, parse_observations, with_tokens
from stationflow.plans.sql_common import CURRENT_LINES_CTE
from stationflow.schema import MEASURES, OBSERVATION_LAYOUT
from stationflow.session import work_dir
from stationflow.sinks.parquet import write_year_partitions
from stationflow.sources.tables import read_table

RAW_COLUMNS = ("year", "file_name", "value", "landed_at")


def _current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_raw_lines(read_table(spark, data_dir, "raw_lines"))


# --- merging landings -------------------------------------------------------------------

def write_raw_layer(lines: DataFrame, path: str) -> None:
    """Store the raw layer partitioned by year and clustered by file name.

    Only the years present in ``lines`` are replaced; each year's rows are sorted by
    file name within files so a reader of one file touches few row groups.
    """
    (
        lines.repartition("year", "file_name")
        .sortWithinPartitions("file_name", "landed_at")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def upsert_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landings into a year-partitioned raw layer and read the layer back."""
    path = f"{work_dir(spark, 'upsert_raw_layer')}/raw"
    lines = _current_lines(spark, data_dir).select(*RAW_COLUMNS)
    write_raw_layer(lines, path)
    return spark.read.schema(lines.schema).parquet(path).select(*RAW_COLUMNS)


UPSERT_RAW_LAYER_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT year, file_name, value, landed_at FROM cur_lines
"""


def raw_layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year folder: current files, lines, empty lines and the last landing time."""
    return _current_lines(spark, data_dir).groupBy("year").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
        F.max("landed_at").alias("last_landed_at"),
    )


RAW_LAYER_INVENTORY_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT year, count(DISTINCT file_name) AS files, count(*) AS lines,
       count(*) FILTER (WHERE value = '') AS empty_lines, max(landed_at) AS last_landed_at
FROM cur_lines GROUP BY year
"""


# --- parsed lines -----------------------------------------------------------------------

PARSED_COLUMNS = ("file_name", "YEAR") + tuple(name for name, _, _ in OBSERVATION_LAYOUT)


def parse_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every dated current raw line, with its file name and no station columns."""
    return parse_observations(_current_lines(spark, data_dir), keep=["file_name"]).select(*PARSED_COLUMNS)


def _double_sql(i: int, name: str) -> str:
    pattern = "([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN)"
    return (f"CASE WHEN regexp_full_match(t[{i + 1}], '{pattern}') "
            f"THEN TRY_CAST(regexp_replace(t[{i + 1}], '[dDfF]$', '') AS DOUBLE) END AS {name}")


PARSE_OBSERVATIONS_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT file_name, year AS YEAR, STN, WBAN, YEARMODA,
       {", ".join(_double_sql(i, n) for n, i, k in OBSERVATION_LAYOUT if k == "double")},
       t[16] AS FRSHTT
FROM dated
"""


def rejected_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines the date filter removes (headers, blanks, shifted or junk lines)."""
    date_index = {name: i for name, i, _ in OBSERVATION_LAYOUT}["YEARMODA"]
    tokens = with_tokens(_current_lines(spark, data_dir))
    return tokens.where(lenient_int(token_at(TOKENS, date_index)).isNull()).select(
        "year", "file_name", "value", F.size(TOKENS).alias("n_tokens")
    )


REJECTED_RAW_LINES_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT year, file_name, value, CAST(len(t) AS INTEGER) AS n_tokens FROM parsed WHERE YEARMODA IS NULL
"""


def invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines whose YEARMODA passes the filter but is not a real calendar date."""
    parsed = parse_current_lines(spark, data_dir)
    return parsed.where(~is_valid_date("YEARMODA")).select("file_name", "YEAR", "STN", "YEARMODA")


INVALID_DATES_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT file_name, year AS YEAR, STN, YEARMODA FROM dated
WHERE NOT (YEARMODA BETWEEN 10000101 AND 99991231
           AND try_strptime(CAST(YEARMODA AS VARCHAR), '%Y%m%d') IS NOT NULL)
"""


FLAGGED_FIELDS = (("MAX", 11), ("MIN", 12), ("PRCP", 13))


def measurement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the quality flags glued to MAX, MIN and PRCP tokens per year."""
    parsed = parse_observations(_current_lines(spark, data_dir), keep=[TOKENS])
    flags = F.explode(F.array(*[
        F.struct(F.lit(field).alias("field"), flag_suffix(token_at(TOKENS, index)).alias("flag"))
        for field, index in FLAGGED_FIELDS
    ]))
    return (
        parsed.select("YEAR", flags.alias("f"))
        .where(F.col("f.flag").isNotNull())
        .groupBy("YEAR", F.col("f.field").alias("field"), F.col("f.flag").alias("flag"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


MEASUREMENT_FLAGS_SQL = f"""
WITH {CURRENT_LINES_CTE},
f AS (
  SELECT year AS YEAR, unnest([{{'field': 'MAX', 'tok': t[12]}}, {{'field': 'MIN', 'tok': t[13]}},
                               {{'field': 'PRCP', 'tok': t[14]}}], recursive := true) FROM dated
)
SELECT YEAR, field, regexp_extract(tok, '^[+-]?[0-9]+([.][0-9]+)?([^0-9]+)$', 2) AS flag,
       count(*) AS n_lines
FROM f WHERE regexp_full_match(tok, '[+-]?[0-9]+([.][0-9]+)?([^0-9]+)')
GROUP BY ALL
"""


def missing_station_lines_of(dated: DataFrame, stations: DataFrame) -> DataFrame:
    """Dated lines whose STN matches no station record (exact text)."""
    ids = checked_broadcast(stations.select(F.col("usaf")).where(F.col("usaf").isNotNull()).distinct())
    return dated.join(ids, dated["STN"] == ids["usaf"], "left_anti")


def missing_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dated lines whose station id is unknown, beside the silver store, and read them back."""
    lines = _current_lines(spark, data_dir)
    dated = parse_observations(lines, keep=["file_name", "value"])
    missing = missing_station_lines_of(dated, read_table(spark, data_dir, "stations")).select(
        "file_name", "YEAR", "STN", "WBAN", "YEARMODA", "value"
    )
    path = f"{work_dir(spark, 'missing_station_lines')}/quarantine"
    write_year_partitions(missing, path)
    return spark.read.schema(missing.schema).parquet(path).select("file_name", "YEAR", "STN", "WBAN", "YEARMODA", "value")


MISSING_STATION_LINES_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT file_name, year AS YEAR, STN, WBAN, YEARMODA, value FROM dated
WHERE STN NOT IN (SELECT usaf FROM stations WHERE usaf IS NOT NULL)
"""


RESCUED_FIELDS = ("WBAN",) + MEASURES


def rescued_data(tokens: str = TOKENS) -> Column:
    """JSON object of the tokens that did not fit their typed field, NULL when there are none.

    Keys are WBAN and the twelve measures whose token is present but parsed to NULL,
    plus ``_extra`` with any tokens after the 16th joined by single spaces.
    """
    index = {name: i for name, i, _ in OBSERVATION_LAYOUT}
    entries = [
        F.struct(F.lit(name).alias("k"),
                 F.when(token_at(tokens, index[name]).isNotNull() & F.col(name).isNull(),
                        token_at(tokens, index[name])).alias("v"))
        for name in RESCUED_FIELDS
    ]
    extra = F.when(F.size(tokens) > 16, F.array_join(F.slice(tokens, 17, F.size(tokens)), " "))
    entries.append(F.struct(F.lit("_extra").alias("k"), extra.alias("v")))
    kept = F.filter(F.array(*entries), lambda e: e["v"].isNotNull())
    return F.when(F.size(kept) > 0, F.to_json(F.map_from_entries(kept)))


def rescue_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated line, the tokens that did not fit their typed field, as a JSON object."""
    parsed = parse_observations(_current_lines(spark, data_dir), keep=["file_name", TOKENS])
    return parsed.select("file_name", "STN", "WBAN", "YEARMODA", rescued_data().alias("_rescued_data"))


def station_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed station id: lines, matching station records, and the joined rows they make."""
    lines = parse_observations(_current_lines(spark, data_dir)).groupBy("STN").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    records = (
        read_table(spark, data_dir, "stations")
        .groupBy(F.col("usaf"))
        .agg(F.count(F.lit(1)).alias("n_station_rows"))
    )
    joined = lines.join(records, lines["STN"] == records["usaf"], "left")
    n_st = F.coalesce(F.col("n_station_rows"), F.lit(0)).cast("bigint")
    return joined.select("STN", "n_lines", n_st.alias("n_station_rows"),
                         (F.col("n_lines") * n_st).alias("joined_rows"))


STATION_JOIN_FANOUT_SQL = f"""
WITH {CURRENT_LINES_CTE},
l AS (SELECT STN, count(*) AS n_lines FROM dated GROUP BY STN),
s AS (SELECT usaf, count(*) AS n FROM stations GROUP BY usaf)
SELECT l.STN, l.n_lines, coalesce(s.n, 0) AS n_station_rows, l.n_lines * coalesce(s.n, 0) AS joined_rows
FROM l LEFT JOIN s ON l.STN = s.usaf
"""


def approx_heavy_stations(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Station ids holding more than ``min_share`` of all dated current lines.

    Counts per id are combined map-side into one row per id and checkpointed, so the
    total and the filter read that small table instead of the lines again.
    """
    counts = (
        parse_observations(_current_lines(spark, data_dir))
        .groupBy("STN")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("STN", F.lit(None).cast("double").alias("share")).limit(0)
    share = F.col("n") / F.lit(float(total))
    return counts.where(share > min_share).select("STN", share.alias("share"))


APPROX_HEAVY_STATIONS_SQL = f"""
WITH {CURRENT_LINES_CTE},
c AS (SELECT STN, count(*) AS n FROM dated GROUP BY STN)
SELECT STN, n / (SELECT sum(n) FROM c) AS share FROM c WHERE n / (SELECT sum(n) FROM c) > 0.01
"""


def raw_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines each landing of a file added (positive ``change``) or removed (negative), in copies.

    A landing is compared with the one before it, the first with an empty file. Its lines
    count for it and against the next landing, so one sum per line tells the difference and no
    two landings are ever joined.
    """
    lines = read_table(spark, data_dir, "raw_lines").select("file_name", "landed_at", "value")
    landings = lines.select("file_name", "landed_at").distinct()
    following = F.lead("landed_at").over(Window.partitionBy("file_name").orderBy("landed_at"))
    replaced = landings.select(F.col("file_name").alias("_file"), F.col("landed_at").alias("_at"), following.alias("_next")).where("_next IS NOT NULL")
    replaced = checked_broadcast(replaced)
    counted = lines.join(replaced, (F.col("file_name") == F.col("_file")) & (F.col("landed_at") == F.col("_at")), "left")
    added = F.struct(F.col("landed_at"), F.lit(1).alias("change"))
    removed = F.struct(F.col("_next").alias("landed_at"), F.lit(-1).alias("change"))
    sides = F.when(F.col("_next").isNull(), F.array(added)).otherwise(F.array(added, removed))
    return (
        counted.select("file_name", "value", F.explode(sides).alias("side"))
        .groupBy("file_name", F.col("side.landed_at").alias("landed_at"), "value")
        .agg(F.sum("side.change").alias("change"))
        .where("change <> 0")
        .select("file_name", "landed_at", "value", "change")
    )


RAW_LINE_CHANGES_SQL = """
WITH landings AS (
  SELECT file_name, landed_at, row_number() OVER (PARTITION BY file_name ORDER BY landed_at) AS no
  FROM (SELECT DISTINCT file_name, landed_at FROM raw_lines)
),
counts AS (
  SELECT file_name, no, value, count(*) AS n FROM raw_lines JOIN landings USING (file_name, landed_at) GROUP BY ALL
),
compared AS (
  SELECT coalesce(a.file_name, b.file_name) AS file_name, coalesce(a.no, b.no + 1) AS no, coalesce(a.value, b.value) AS value,
         coalesce(a.n, 0) - coalesce(b.n, 0) AS change
  FROM counts a FULL JOIN counts b ON a.file_name = b.file_name AND a.value = b.value AND a.no = b.no + 1
)
SELECT file_name, landed_at, value, change FROM compared JOIN landings USING (file_name, no) WHERE change <> 0
"""
