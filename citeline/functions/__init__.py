"""Column expressions shared by the operators.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from citeline.functions.parsing import (
    ascii_long,
    claims_value,
    country_code,
    floor_div,
    strip_quotes_once,
    trim_chars,
)

__all__ = [
    "ascii_long",
    "claims_value",
    "country_code",
    "floor_div",
    "strip_quotes_once",
    "trim_chars",
]
