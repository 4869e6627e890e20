"""Turn raw observation lines into typed fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.parsing import lenient_cast, nth_token, token_at, tokenize
from stationflow.schema import OBSERVATION_LAYOUT

TOKENS = "_tokens"


def with_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the whitespace tokens of ``value`` as an array column ``_tokens``.

    Tokenising once in its own projection lets every field share one split.
    """
    return lines.withColumn(TOKENS, tokenize(value))


def typed_fields(layout: Sequence[tuple[str, int, str]] = OBSERVATION_LAYOUT) -> list:
    """One expression per layout entry: the token at its index cast leniently to its type."""
    return [lenient_cast(token_at(TOKENS, index), kind).alias(name) for name, index, kind in layout]


def parse_observations(lines: DataFrame, keep: Sequence[str] = (), value: str = "value",
                       year: str = "year",
                       layout: Sequence[tuple[str, int, str]] = OBSERVATION_LAYOUT) -> DataFrame:
    """Typed fields of the dated lines, before any station join.

    ``keep`` columns of the input come first, then the layout fields with ``YEAR`` (the
    folder year of the line, as an integer) after ``YEARMODA``. Lines whose date token
    is not an integer (headers, blanks, shifted or junk lines) are dropped; dates are
    not otherwise checked.
    """
    parsed = parse_tokens(lines, keep, value, year, layout)
    return parsed.where(F.col("YEARMODA").isNotNull())


def parse_tokens(lines: DataFrame, keep: Sequence[str] = (), value: str = "value",
                 year: str = "year",
                 layout: Sequence[tuple[str, int, str]] = OBSERVATION_LAYOUT) -> DataFrame:
    """Like :func:`parse_observations` but keeping undated lines too.

    The date field is read straight from the line with one pattern match rather than
    from the token array, so the date filter, which the optimizer pushes down to the
    scan, does not split every line a second time.
    """
    fields = [
        lenient_cast(nth_token(value, index), kind).alias(name) if name == "YEARMODA" else field
        for (name, index, kind), field in zip(layout, typed_fields(layout))
    ]
    names = [name for name, _, _ in layout]
    year_at = names.index("YEARMODA") + 1 if "YEARMODA" in names else len(names)
    fields.insert(year_at, F.col(year).cast("int").alias("YEAR"))
    return with_tokens(lines, value).select(*[F.col(c) for c in keep], *fields)
