"""Column expressions that turn raw event text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none of them raises on bad input: text that does not fit
becomes null, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optionally signed decimal integer, white space around allowed.
_INT_TRIMMED = r"^\s*([+-]?[0-9]+)\s*$"
# Optionally signed decimal integer, nothing else.
_INT_STRICT = r"^([+-]?[0-9]+)$"
# Decimal number with optional fraction and exponent, white space around allowed.
_DECIMAL_TRIMMED = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
_DECIMAL_STRICT = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, *, trim: bool = True, wide: bool = False) -> Column:
    """Integer from text, or null when the text is not an in-range integer.

    ``trim`` allows white space around the digits; ``wide`` parses to bigint.
    '3.5', 'x', '--' and '1O' all give null; ' 4' gives 4 when trimming.
    """
    digits = F.regexp_extract(_col(c), _INT_TRIMMED if trim else _INT_STRICT, 1)
    target = T.LongType() if wide else T.IntegerType()
    return F.when(digits != "", digits.try_cast(target))


def parse_double(c: str | Column, *, trim: bool = True) -> Column:
    """Finite double from decimal text, or null ('n/a', 'NaN', overflow)."""
    text = F.regexp_extract(_col(c), _DECIMAL_TRIMMED if trim else _DECIMAL_STRICT, 1)
    value = text.try_cast(T.DoubleType())
    return F.when((text != "") & ~F.isnan(value) & (F.abs(value) < float("inf")), value)


def parse_yyyymmdd(c: str | Column) -> Column:
    """Calendar date from a yyyyMMdd value (int or text); null if not a real date."""
    text = _col(c).cast(T.StringType())
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def empty_to_null(c: str | Column) -> Column:
    """Null for an empty string, the value otherwise."""
    col = _col(c)
    return F.when(col != "", col)
