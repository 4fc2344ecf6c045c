"""Parsing and cleaning expressions for the raw patent and citation fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around a claims value before it is parsed.
CLAIMS_BLANKS = " \t\r\n"

# An optional minus sign followed by ASCII digits; [0-9] never matches the
# other Unicode digit blocks, unlike Python's str.isdigit.
# ``\z`` ends the text; ``$`` would also match before a final line ending.
SIGNED_DIGITS = r"^-?[0-9]+\z"
UNSIGNED_DIGITS = r"^[0-9]+\z"


def regex_literal(s: str) -> str:
    """``s`` escaped for use as a literal inside a Java regular expression."""
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in s)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_code(c: Column | str = "country") -> Column:
    """The country code with every double quote removed; a blank stays ''."""
    return F.translate(_col(c), '"', "")


def trim_chars(c: Column | str, chars: str) -> Column:
    """Remove any of ``chars`` from both ends (``trim`` alone removes spaces only)."""
    return F.btrim(_col(c), F.lit(chars))


def strip_quotes_once(c: Column | str) -> Column:
    """Remove one pair of surrounding double quotes, if both are present."""
    c = _col(c)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, F.substring(c, F.lit(2), F.length(c) - 2)).otherwise(c)


def ascii_long(c: Column | str, signed: bool = True) -> Column:
    """Parse ``c`` as a 64-bit integer written with ASCII digits, else null.

    Spark's own cast trims white space and accepts a leading ``+``; the
    regular expression keeps the accepted text strict, and ``try_cast``
    turns out-of-range values into null instead of failing the task.
    """
    c = _col(c)
    pattern = SIGNED_DIGITS if signed else UNSIGNED_DIGITS
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def claims_value(c: Column | str = "claims") -> Column:
    """Claims as a number: null or blank counts as 0, junk becomes null.

    Blank means empty after trimming spaces, tabs, carriage returns and
    newlines.  A value that does not parse -- or does not fit in 64 bits --
    is null, so callers drop it with ``isNotNull``.
    """
    c = _col(c)
    t = trim_chars(c, CLAIMS_BLANKS)
    return F.when(c.isNull() | (t == ""), F.lit(0).cast("bigint")).otherwise(ascii_long(t))


def floor_div(total: Column | str, n: Column | str) -> Column:
    """Integer division rounding toward minus infinity (``-7 // 2 == -4``).

    Spark's ``div`` truncates toward zero; subtracting the non-negative
    remainder first makes the division exact, with no floating point.
    """
    total, n = _col(total), _col(n)
    return F.call_function("div", total - F.pmod(total, n), n)
