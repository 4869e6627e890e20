"""Acquisition: year listings to archive links, archives to member texts, texts to the raw layer.

The fetched listings and archives are tables (one row per fetch attempt). A retried
fetch repeats a url, and the latest attempt is the current one. Every failure - a
listing that did not load, a link line without a quoted link, a missing, failed or
unreadable archive, a member that is not gzip or not UTF-8 - becomes one row of the
failures table, and never stops the other years, archives or members.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.naming import raw_file_name
from stationflow.operators import archives as arc
from stationflow.operators.fetch import as_text, fetch_urls, year_manifest
from stationflow.operators.generations import key_table_limit, latest_rows
from stationflow.operators.joins import checked_broadcast
from stationflow.operators.links import extract_archive_links as links_of
from stationflow.session import work_dir
from stationflow.sinks.parquet import ensure_table
from stationflow.sinks.replace import finish_replacements, replace_partitions
from stationflow.sources.tables import read_table

FAILURE_COLUMNS = ("YEAR", "stage", "item", "status", "error")
MEMBER_KEYS = ["YEAR", "url", "fetched_at"]


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings").withColumnRenamed("year", "YEAR")


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archives").withColumnRenamed("year", "YEAR")


# --- single steps -----------------------------------------------------------------------

def extract_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive links on every successfully fetched listing page (each fetch separately)."""
    pages = _listings(spark, data_dir).where((F.col("status") == 200) & F.col("html").isNotNull())
    return links_of(pages.select("YEAR", "url", "fetched_at", "html")).select(
        "YEAR", "url", "fetched_at", "line_no", "link", "archive_url", "error"
    )


EXTRACT_ARCHIVE_LINKS_SQL = """
WITH l AS (
  SELECT year AS YEAR, url, fetched_at, unnest(string_split(html, chr(10))) AS line,
         generate_subscripts(string_split(html, chr(10)), 1) AS line_no
  FROM listings WHERE status = 200 AND html IS NOT NULL
)
SELECT YEAR, url, fetched_at, CAST(line_no AS INTEGER) AS line_no,
       CASE WHEN contains(line, '"') THEN split_part(line, '"', 2) END AS link,
       CASE WHEN contains(line, '"') THEN split_part(url, '?', 1) || split_part(line, '"', 2) END AS archive_url,
       CASE WHEN NOT contains(line, '"') THEN 'line names an archive but has no quoted link' END AS error
FROM l WHERE contains(line, '.tar')
"""


def fetched_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """``.gz`` members of every successfully fetched archive, as bytes, with failure rows."""
    fetched = _archives(spark, data_dir).where((F.col("status") == 200) & F.col("content").isNotNull())
    return arc.explode_tar_members(fetched, MEMBER_KEYS)


def explode_tar_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gzipped member of each fetched archive; unreadable archives as failure rows."""
    return fetched_archive_members(spark, data_dir).select(
        "YEAR", "url", "fetched_at", "member_no", "member_name", "content", "error"
    )


def gunzip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompressed, strictly decoded text of every archive member; bad members as failure rows."""
    members = fetched_archive_members(spark, data_dir).where(F.col("member_name").isNotNull())
    return arc.gunzip_members(members).select(
        "YEAR", "url", "fetched_at", "member_no", "member_name", "text", "error"
    )


def raw_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names of a year that land on the same raw file name once dots are removed."""
    names = (
        fetched_archive_members(spark, data_dir)
        .where(F.col("member_name").isNotNull())
        .select("YEAR", "member_name", raw_file_name("YEAR", "member_name").alias("raw_name"))
    )
    return (
        names.groupBy("YEAR", "raw_name")
        .agg(F.array_sort(F.collect_set("member_name")).alias("member_names"))
        .withColumn("n_names", F.size("member_names").cast("int"))
        .where(F.col("n_names") >= 2)
    )


# --- the ingest job ---------------------------------------------------------------------

def _failure(year: str, stage: str, item: Column, status: str | Column, error: Column) -> list[Column]:
    """The failure-row columns ``(YEAR, stage, item, status, error)``."""
    status_col = F.col(status) if isinstance(status, str) else status
    return [
        F.col(year).cast("int").alias("YEAR"),
        F.lit(stage).alias("stage"),
        item.alias("item"),
        status_col.cast("int").alias("status"),
        error.alias("error"),
    ]


def unpacking_failures(unpacked: DataFrame) -> DataFrame:
    """Failure rows of the archives and members that could not be read."""
    bad = unpacked.where(F.col("error").isNotNull())
    archives = bad.where(F.col("member_name").isNull()).select(
        *_failure("YEAR", "archive", F.col("archive_url"), F.lit(200), F.col("error")))
    members = bad.where(F.col("member_name").isNotNull()).select(
        *_failure("YEAR", "member", F.concat_ws("#", "archive_url", "member_name"), F.lit(200), F.col("error")))
    return archives.unionByName(members)


def acquire(listings: DataFrame, archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow the current listings to their current archives and unpack the members.

    Returns ``(members, failures)``: members are ``(YEAR, archive_url, fetched_at,
    member_no, member_name, text, error, row_id)`` rows of readable archives, failures the
    listing, link, archive and member failures in ``FAILURE_COLUMNS``.
    """
    current_pages = latest_rows(listings, ["url"], "fetched_at")
    listing_fail = current_pages.where(F.col("status") != 200).select(
        *_failure("YEAR", "listing", F.col("url"), "status",
                  F.concat(F.lit("listing fetch returned HTTP "), F.col("status").cast("string")))
    )
    pages = current_pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    links = links_of(pages.select("YEAR", "url", "html"))
    link_fail = links.where(F.col("error").isNotNull()).select(
        *_failure("YEAR", "link", F.concat(F.col("url"), F.lit("#"), F.col("line_no").cast("string")),
                  F.lit(None), F.col("error"))
    )
    wanted = (
        links.where(F.col("archive_url").isNotNull())
        .select("YEAR", F.col("archive_url"))
        .distinct()
    )
    # Decide which archives count from their metadata alone, so the archive bytes are
    # never shuffled: only the final join reads them, against a small key table.
    current_meta = latest_rows(archives.select("url", "status", "fetched_at"), ["url"], "fetched_at").select(
        F.col("url").alias("archive_url"), "status", "fetched_at")
    linked = wanted.join(current_meta, "archive_url", "left")
    archive_fail = linked.where(F.col("status").isNull() | (F.col("status") != 200)).select(
        *_failure("YEAR", "archive", F.col("archive_url"), "status",
                  F.when(F.col("status").isNull(), F.lit("archive was never fetched"))
                  .otherwise(F.concat(F.lit("archive fetch returned HTTP "), F.col("status").cast("string"))))
    )
    keys = checked_broadcast(linked.where(F.col("status") == 200).select(
        "YEAR", F.col("archive_url").alias("_url"), F.col("fetched_at").alias("_at")
    ))
    readable = archives.join(
        keys, (archives["url"] == keys["_url"]) & (archives["fetched_at"] == keys["_at"]), "inner"
    ).select(keys["YEAR"], F.col("_url").alias("archive_url"), F.col("_at").alias("fetched_at"), "content")
    unpacked = arc.unpack_text_members(readable, ["YEAR", "archive_url", "fetched_at"]).withColumn(
        "row_id", F.monotonically_increasing_id()).checkpoint()
    failures = (
        listing_fail.unionByName(link_fail).unionByName(archive_fail)
        .unionByName(unpacking_failures(unpacked))
        .dropDuplicates(["stage", "item"])
    )
    members = unpacked.where(F.col("member_name").isNotNull() & F.col("error").isNull())
    return members, failures


def last_member_texts(members: DataFrame, order: Sequence[str]) -> DataFrame:
    """One text per (YEAR, member_name): the last of its copies by ``order``.

    The copies are chosen by name and place alone and found again by ``row_id``, so no text
    is shuffled.
    """
    last = members.groupBy("YEAR", "member_name").agg(F.max(F.struct(*order, "row_id")).alias("last"))
    chosen = checked_broadcast(last.select("last.row_id"), key_table_limit(members))
    return members.join(chosen, "row_id", "left_semi").select(
        "YEAR", "member_name", "archive_url", raw_file_name("YEAR", "member_name").alias("raw_name"), "text"
    )


def land_members(texts: DataFrame, root: str, landed_at: dt.datetime | None = None) -> None:
    """Land member texts in the raw layer at ``root``, partitioned by YEAR.

    Same-named members of a touched year are replaced and its other members kept. A crash
    at any time loses none: the next landing finishes what this one left undone.
    """
    spark = texts.sparkSession
    stamp = F.lit(landed_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    finish_replacements(spark, root)
    new = texts.select("YEAR", "member_name", "archive_url", "raw_name", "text", stamp.alias("landed_at"))
    old = ensure_table(new, root, "YEAR").select(*new.columns)
    touched = new.select("YEAR").distinct()
    keep = old.join(F.broadcast(touched), "YEAR", "left_semi").join(
        new.select("YEAR", "member_name"), ["YEAR", "member_name"], "left_anti"
    )
    replace_partitions(new.unionByName(keep), root)


def ingest(listings: DataFrame, archives: DataFrame, raw_root: str, failures_root: str,
           landed_at: dt.datetime | None = None) -> DataFrame:
    """Land the members of the current archives in the raw layer and record the failures.

    Returns the landed ``(YEAR, member_name, archive_url, raw_name, text)`` rows of this run.
    """
    members, failures = acquire(listings, archives)
    texts = last_member_texts(members, ["fetched_at", "member_no"])
    land_members(texts, raw_root, landed_at)
    failures.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(failures_root)
    return texts


RAW_FILE_SCHEMA = "member_name string, archive_url string, raw_name string, text string, landed_at timestamp, YEAR int"


def ingest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every year from the fetched listings and archives into a new raw layer."""
    root = work_dir(spark, "ingest_years")
    ingest(_listings(spark, data_dir), _archives(spark, data_dir), f"{root}/raw", f"{root}/failures")
    return spark.read.schema(RAW_FILE_SCHEMA).parquet(f"{root}/raw").select("YEAR", "member_name", "raw_name", "text")


def archive_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed listing, link line, archive and member, kept as a table beside the raw layer."""
    root = work_dir(spark, "archive_failures")
    members, failures = acquire(_listings(spark, data_dir), _archives(spark, data_dir))
    failures.write.mode("overwrite").parquet(f"{root}/failures")
    return spark.read.parquet(f"{root}/failures").select(*FAILURE_COLUMNS)


# --- live fetching ----------------------------------------------------------------------

def fetch_listings(spark: SparkSession, base_url: str, first_year: int, last_year: int,
                   parallelism: int | None = None, timeout: float = 60.0) -> DataFrame:
    """Fetch every year's folder page: rows shaped like the listings table, plus ``error``."""
    fetched = fetch_urls(year_manifest(spark, base_url, first_year, last_year), timeout=timeout,
                         parallelism=parallelism)
    return as_text(fetched).select("YEAR", "url", "status", "html", "fetched_at", "error")


def fetch_linked_archives(listings: DataFrame, parallelism: int | None = None,
                          timeout: float = 600.0) -> DataFrame:
    """Fetch every archive linked from the current successful listings: rows shaped like the archives table."""
    pages = latest_rows(listings, ["url"], "fetched_at").where((F.col("status") == 200) & F.col("html").isNotNull())
    wanted = (
        links_of(pages.select("YEAR", "url", "html"))
        .where(F.col("archive_url").isNotNull())
        .select("YEAR", F.col("archive_url").alias("url"))
        .distinct()
    )
    return fetch_urls(wanted, timeout=timeout, parallelism=parallelism).select(
        "YEAR", "url", "status", "content", "fetched_at", "error"
    )


Fetch = Callable[[DataFrame], DataFrame]


def download(pages: DataFrame, raw_root: str, failures_root: str, fetch: Fetch = fetch_urls,
             landed_at: dt.datetime | None = None) -> DataFrame:
    """From the urls of year listings to the raw layer: request pages and archives, unpack, land.

    ``pages`` has ``YEAR``, ``url`` and the ``folder`` url that the page's links start from.
    ``fetch`` adds ``status``, ``content``, ``error`` and ``fetched_at`` to rows with a ``url``.
    Of a name met repeatedly in a year, the last copy that decodes lands, in order of page
    url, line and member. Whatever cannot be fetched or read becomes a failure row and loses
    only itself. Returns the landed rows of this run.
    """
    listings = as_text(fetch(pages)).checkpoint()
    answered = (F.col("status") == 200) & F.col("html").isNotNull()
    links = links_of(listings.where(answered).select("YEAR", "url", "folder", "html"))
    place = F.max(F.struct(F.col("url").alias("page_url"), "line_no")).alias("place")
    wanted = links.where("link is not null").groupBy("YEAR", F.concat("folder", "link").alias("archive_url")).agg(place)
    answers = fetch(wanted.select("YEAR", F.col("archive_url").alias("url"), "place.page_url", "place.line_no"))
    answers = answers.select("YEAR", F.col("url").alias("archive_url"), "page_url", "line_no", "status", "content",
                             F.col("error").alias("fetch_error"))
    unpacked = arc.unpack_text_members(answers, [c for c in answers.columns if c != "content"]).withColumn(
        "row_id", F.monotonically_increasing_id()).checkpoint()

    no_answer = F.coalesce("fetch_error", F.lit("answer without content"))
    fetched = F.col("fetch_error").isNull() & F.col("status").eqNullSafe(200)
    failures = (
        listings.where(~F.coalesce(answered, F.lit(False))).withColumnRenamed("error", "fetch_error")
        .select(*_failure("YEAR", "listing", F.col("url"), "status", no_answer))
        .unionByName(links.where("link is null").select(
            *_failure("YEAR", "link", F.concat_ws("#", "url", "line_no"), F.lit(None), F.col("error"))))
        .unionByName(unpacked.where(~fetched).select(
            *_failure("YEAR", "archive", F.col("archive_url"), "status", no_answer)))
        .unionByName(unpacking_failures(unpacked.where(fetched)))
    )
    failures.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(failures_root)
    texts = last_member_texts(unpacked.where("text is not null"), ["page_url", "line_no", "member_no"])
    land_members(texts, raw_root, landed_at)
    return texts


def archives_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked archives that are new, never arrived whole, or changed since their last good fetch."""
    pages = latest_rows(_listings(spark, data_dir), ["url"], "fetched_at").where("status = 200 and html is not null")
    linked = links_of(pages.select("YEAR", "url", "html")).where("link is not null").groupBy("YEAR", "archive_url").agg(
        F.max("modified").alias("modified")).checkpoint()
    archives = _archives(spark, data_dir)
    # Only contents of linked archives are opened, in the tasks that read them.
    urls = checked_broadcast(linked.select(F.col("archive_url").alias("url")).distinct())
    tries = archives.where((F.col("status") == 200) & F.col("content").isNotNull()).join(urls, "url", "left_semi")
    good = arc.readable_archives(tries, ["url", "fetched_at"]).groupBy("url").agg(F.max("fetched_at").alias("last_good_at"))
    known = archives.select("url").distinct().join(good, "url", "left").withColumn("known", F.lit(True))
    reason = (
        F.when(F.col("known").isNull(), "new")
        .when(F.col("last_good_at").isNull(), "failed")
        .when(F.col("modified") > F.col("last_good_at"), "changed")
    )
    return (
        linked.join(known, F.col("archive_url") == F.col("url"), "left")
        .select("YEAR", "archive_url", reason.alias("reason"), "modified", "last_good_at")
        .where("reason is not null")
    )
