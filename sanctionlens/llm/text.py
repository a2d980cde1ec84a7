"""Column expressions shared by the text operators.

A word is a run of characters other than the space and the controls U+0009 to
U+000D; every operator that counts or compares words uses this definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words in order; an empty array for null or blank text."""
    pieces = F.split(F.coalesce(text, F.lit("")), WORD_GAP)
    # Only the first and last piece can be empty, around leading or trailing white space.
    return F.filter(pieces, lambda w: w != "")
