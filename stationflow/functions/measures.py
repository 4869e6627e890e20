"""Validity tests for the numeric measures of a daily summary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.schema import SENTINELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(value: Column | str) -> Column:
    """Not NULL and not NaN: what the project's analysis keeps (sentinels count as values)."""
    v = _col(value)
    return F.coalesce(v.isNotNull() & ~F.isnan(v), F.lit(False))


def is_valid(value: Column | str, measure: str) -> Column:
    """Present and not the feed's missing-value code for ``measure``."""
    v = _col(value)
    return is_present(v) & (v != F.lit(SENTINELS[measure]))


def is_sentinel(value: Column | str, measure: str) -> Column:
    """Equal to the missing-value code of ``measure`` (NULL-safe: NULL gives false)."""
    return F.coalesce(_col(value) == F.lit(SENTINELS[measure]), F.lit(False))


def valid_or_null(value: Column | str, measure: str) -> Column:
    """The value when valid, else NULL, so plain aggregates skip missing readings."""
    return F.when(is_valid(value, measure), _col(value))
