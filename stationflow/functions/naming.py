"""Names the raw layer gives to landed archive members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_file_name(year: Column | str, member_name: Column | str) -> Column:
    """``<year>/<member name without any dot>test.csv``, the landed file of a member."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(member_name) if isinstance(member_name, str) else member_name
    return F.concat(y.cast("string"), F.lit("/"), F.replace(m, F.lit("."), F.lit("")), F.lit("test.csv"))


def folder_url(url: Column | str) -> Column:
    """A listing url without its query string: everything before the first ``?``."""
    u = F.col(url) if isinstance(url, str) else url
    return F.substring_index(u, "?", 1)
