"""Jobs over the station list: snapshots, repeated ids, activity and identity groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.graph import membership_components
from stationflow.schema import FIRST_YEAR, LAST_YEAR, REQUIRED_STATION_COLUMNS, STATION_HEADER
from stationflow.session import work_dir
from stationflow.sources.tables import lower_case_columns, read_table

STATION_COLUMNS = tuple(STATION_HEADER)

NULL_MARK = "\x01"


# --- snapshot ---------------------------------------------------------------------------

def missing_station_columns(stations: DataFrame) -> list[str]:
    """Required columns absent from ``stations`` (names compared ignoring case and spaces)."""
    have = {c.strip().lower().replace(" ", "_") for c in stations.columns}
    return [c for c in REQUIRED_STATION_COLUMNS if c not in have]


def snapshot_stations_to(stations: DataFrame, root: str, taken_at: dt.datetime | None = None) -> bool:
    """Store ``stations`` as the new current snapshot under ``root`` if it passes the checks.

    The check needs at least one row and the columns the cleaning job reads. Column names
    are stored in lower case with underscores. A passing
    list is appended as a new ``snapshot=`` partition, so the previous copy is never
    touched; a failing list writes nothing and the previous snapshot stays current.
    Returns whether the snapshot was replaced.
    """
    if missing_station_columns(stations) or stations.limit(1).count() == 0:
        return False
    stamp = (taken_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%fZ")
    lower_case_columns(stations).withColumn("snapshot", F.lit(stamp)).write.mode("append").partitionBy("snapshot").parquet(root)
    return True


def current_station_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest stored station snapshot, without the snapshot column."""
    latest = spark.read.parquet(root).agg(F.max("snapshot")).first()[0]
    # Read alone, the snapshot keeps the columns that earlier ones lack.
    return spark.read.parquet(f"{root}/snapshot={latest}")


def snapshot_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fetched station list, store it as the current snapshot and read that back."""
    root = f"{work_dir(spark, 'snapshot_stations')}/stations"
    stations = read_table(spark, data_dir, "stations")
    if not snapshot_stations_to(stations, root):
        raise ValueError(f"station list rejected: missing {missing_station_columns(stations)} or no rows")
    return current_station_snapshot(spark, root).select(*STATION_COLUMNS)


SNAPSHOT_STATIONS_SQL = f"SELECT {', '.join(STATION_COLUMNS)} FROM stations"


# --- reports ----------------------------------------------------------------------------

def repeated_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids listed in two or more records, which multiply joined observations."""
    return (
        read_table(spark, data_dir, "stations")
        .groupBy("usaf")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("wban").alias("n_wban"),
            F.countDistinct("station_name").alias("n_names"),
        )
        .where(F.col("n_rows") >= 2)
    )


REPEATED_STATION_IDS_SQL = """
SELECT usaf, count(*) AS n_rows, count(DISTINCT wban) AS n_wban, count(DISTINCT station_name) AS n_names
FROM stations GROUP BY usaf HAVING count(*) >= 2
"""


def stations_active_per_year(spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR,
                             last_year: int = LAST_YEAR) -> DataFrame:
    """Distinct station records and ids active in each configured year.

    Each record expands to the configured years inside its period of record (at most
    one row per year), so no range join is needed.
    """
    st = read_table(spark, data_dir, "stations").distinct()
    dated = st.where(F.col("begin_date").rlike("^[0-9]{8}$") & F.col("end_date").rlike("^[0-9]{8}$"))
    lo = F.greatest(F.substring("begin_date", 1, 4).cast("int"), F.lit(first_year))
    hi = F.least(F.substring("end_date", 1, 4).cast("int"), F.lit(last_year))
    record = F.struct(*[F.col(c) for c in st.columns])
    active = (
        dated.where(lo <= hi)
        .select(F.explode(F.sequence(lo, hi)).alias("YEAR"), "usaf", record.alias("rec"))
        .groupBy("YEAR")
        .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("usaf").alias("n_usaf"))
    )
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("YEAR"))
    joined = years.join(F.broadcast(active.withColumnRenamed("YEAR", "_y")), F.col("YEAR") == F.col("_y"), "left")
    return joined.select(
        "YEAR",
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce("n_usaf", F.lit(0)).cast("bigint").alias("n_usaf"),
    )


STATIONS_ACTIVE_PER_YEAR_SQL = """
WITH st AS (SELECT DISTINCT * FROM stations),
d AS (SELECT *, CAST(substr(begin_date, 1, 4) AS INTEGER) AS b, CAST(substr(end_date, 1, 4) AS INTEGER) AS e
      FROM st WHERE regexp_full_match(begin_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')),
y AS (SELECT CAST(range AS INTEGER) AS YEAR FROM range(1929, 2024))
SELECT y.YEAR, count(d.usaf) FILTER (WHERE d.b IS NOT NULL) AS n_records, count(DISTINCT d.usaf) AS n_usaf
FROM y LEFT JOIN d ON y.YEAR BETWEEN d.b AND d.e
GROUP BY y.YEAR
"""


def station_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station records into physical stations by linking shared ids transitively.

    Each distinct (usaf, wban) pair is a node; it belongs to the group of its usaf
    (unless the shared placeholder ``999999``) and of its wban (unless ``99999`` or
    NULL). Components are found by label propagation over these memberships, so no
    list of all pairs within a shared id is ever built.
    """
    pairs = read_table(spark, data_dir, "stations").select("usaf", "wban").distinct()
    nodes = pairs.select(
        "usaf", "wban", F.concat(F.col("usaf"), F.lit("-"), F.coalesce(F.col("wban"), F.lit("")),
                                 # A null and an empty id are two nodes; the mark sorts right after its name.
                                 F.when(F.col("wban").isNull(), NULL_MARK).otherwise("")).alias("node")
    )
    memberships = nodes.select(
        "node",
        F.explode(F.array(
            F.when(F.col("usaf") != "999999", F.concat(F.lit("u:"), F.col("usaf"))),
            F.when(F.col("wban").isNotNull() & (F.col("wban") != "99999"), F.concat(F.lit("w:"), F.col("wban"))),
        )).alias("group"),
    ).where(F.col("group").isNotNull())
    labels = membership_components(nodes.select("node"), memberships)
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_pairs"))
    return (
        nodes.join(labels, "node")
        .join(sized, "label")
        .select("usaf", "wban", F.regexp_replace("label", NULL_MARK, "").alias("identity"), "n_pairs")
    )
