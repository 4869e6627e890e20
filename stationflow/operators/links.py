"""Find archive links on fetched year-folder index pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.naming import folder_url


def extract_archive_links(pages: DataFrame, html: str = "html", url: str = "url",
                          marker: str = ".tar") -> DataFrame:
    """One row per page line containing ``marker``: its 1-based ``line_no``, ``link`` and ``archive_url``.

    The link is the text after the line's first double quote up to the next one (or the
    line end), even when that is not an ``href``; the archive url is the page url
    without its query string followed by the link. A line without any double quote
    gives NULL link and url and an ``error``. ``modified`` is the first ``YYYY-MM-DD HH:MM``
    of the line, as UTC, NULL if there is none or it is no real time. Other columns of
    ``pages`` are kept.
    """
    keep = [c for c in pages.columns if c != html]
    lines = pages.select(*keep, F.posexplode(F.split(F.col(html), "\n", -1)).alias("_pos", "_line"))
    hits = lines.where(F.col("_line").contains(marker))
    quoted = F.col("_line").contains('"')
    link = F.when(quoted, F.get(F.split(F.col("_line"), '"', -1), 1))
    changed = F.regexp_extract("_line", "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", 0)
    return hits.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        link.alias("link"),
        F.when(quoted, F.concat(folder_url(url), link)).alias("archive_url"),
        F.concat(changed, F.lit(":00Z")).try_cast("timestamp").alias("modified"),
        F.when(~quoted, F.lit("line names an archive but has no quoted link")).alias("error"),
    )
