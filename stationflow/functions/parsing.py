"""Column expressions that turn raw text tokens into typed values.

Every function here returns a built-in Spark expression, so parsing stays inside
whole-stage code generation and behaves the same with ANSI mode on or off: a token
that does not fit its type becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of the feed: runs of space, tab, CR, LF or form feed. The no-break
# space and the vertical tab are deliberately not separators.
WHITESPACE_RUN = "[ \\t\\r\\n\\f]+"

# A 32-bit integer token: optional sign, then digits only.
INT_TOKEN = "^[+-]?[0-9]+$"

# A floating-point token: decimal or exponent notation with an optional single d/D/f/F
# suffix, or NaN.
DOUBLE_TOKEN = "^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|NaN)$"

# A number with a non-digit suffix glued on, as the feed flags some values.
FLAGGED_TOKEN = "^[+-]?[0-9]+([.][0-9]+)?([^0-9]+)$"

# A plain decimal coordinate: optional sign, digits, optional fraction.
DECIMAL_TEXT = "^[+-]?[0-9]+([.][0-9]+)?$"


def tokenize(value: Column | str) -> Column:
    """Split a line at whitespace runs without trimming; a leading blank gives an empty token 0.

    Runs are first collapsed to one space, so the split itself is on a single plain
    character and needs no regular expression per row.
    """
    return F.split(F.regexp_replace(_col(value), WHITESPACE_RUN, " "), " ", -1)


def nth_token(value: Column | str, index: int) -> Column:
    """Token ``index`` of a line without splitting it: one pattern match, '' when absent.

    Used for the date field, whose test decides which lines are kept, so the filter
    stays cheap wherever the optimizer places it.
    """
    # Possessive, so a line with too few tokens can't match by splitting one of them.
    field = "[^ \\t\\r\\n\\f]*+"
    sep = "[ \\t\\r\\n\\f]++"
    return F.regexp_extract(_col(value), f"^(?:{field}{sep}){{{index}}}({field})", 1)


def token_at(tokens: Column | str, index: int) -> Column:
    """Zero-based token, NULL past the end of the array."""
    return F.get(_col(tokens), F.lit(index))


def _only(t: Column, chars: str) -> Column:
    """True when ``t`` holds no character outside ``chars`` (no pattern match needed)."""
    return F.translate(t, chars, "") == ""


def lenient_int(token: Column | str) -> Column:
    """Plain signed digits as a 32-bit integer; anything else (or an overflow) is NULL."""
    t = _col(token)
    return F.when(_only(t, "0123456789+-"), t.try_cast("int"))


def lenient_double(token: Column | str) -> Column:
    """Decimal, exponent or NaN text as a double; flagged or malformed text is NULL.

    A token made only of digits, dots and signs is the common case: the cast alone
    decides it, exactly as the pattern would. Only tokens with other characters (an
    exponent, a d/f suffix, NaN, flags) go through the pattern.
    """
    t = _col(token)
    return F.when(_only(t, "0123456789.+-"), t.try_cast("double")).when(t.rlike(DOUBLE_TOKEN), t.try_cast("double"))


def lenient_cast(token: Column | str, kind: str) -> Column:
    """Cast a token to ``string``, ``int`` or ``double`` with the rules above."""
    if kind == "int":
        return lenient_int(token)
    if kind == "double":
        return lenient_double(token)
    if kind == "string":
        return _col(token)
    raise ValueError(f"unsupported field type {kind!r}")


def decimal_text(value: Column | str) -> Column:
    """A text coordinate such as ``+41.783`` as a double, NULL when it is not plain decimal."""
    v = _col(value)
    return F.when(v.rlike(DECIMAL_TEXT), v.try_cast("double"))


def flag_suffix(token: Column | str) -> Column:
    """The non-digit characters glued after a number (``55.0*`` gives ``*``), else NULL."""
    t = _col(token)
    return F.when(t.rlike(FLAGGED_TOKEN), F.regexp_extract(t, FLAGGED_TOKEN, 2))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
