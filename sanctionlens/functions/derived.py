"""Derived event columns used by the reports and the score model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanctionlens.schema import (
    IMPOSE_CODES,
    MATERIAL_CONFLICT_CLASS,
    REFUSE_CODES,
    SANCTION_CODES,
    THREATEN_CODES,
    VERBAL_CONFLICT_CLASS,
)


def _flag(cond: Column) -> Column:
    # A null condition (null code or class) gives 0, never null.
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def is_sanction_code(code: str | Column = "EventCode", codes: list[str] = SANCTION_CODES) -> Column:
    """True for one of the sanction codes (exact text); false or null otherwise."""
    c = F.col(code) if isinstance(code, str) else code
    return c.isin(codes)


def sanction_impose_flag(code: str | Column = "EventCode") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return _flag(c.isin(IMPOSE_CODES))


def sanction_threaten_flag(code: str | Column = "EventCode") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return _flag(c.isin(THREATEN_CODES))


def sanction_action(code: str | Column = "EventCode") -> Column:
    """'threaten', 'impose' or 'refuse' for a sanction code, else null."""
    c = F.col(code) if isinstance(code, str) else code
    return (
        F.when(c.isin(THREATEN_CODES), F.lit("threaten"))
        .when(c.isin(IMPOSE_CODES), F.lit("impose"))
        .when(c.isin(REFUSE_CODES), F.lit("refuse"))
    )


def total_media_coverage(
    mentions: str | Column = "NumMentions",
    sources: str | Column = "NumSources",
    articles: str | Column = "NumArticles",
) -> Column:
    """Sum of the three counts as bigint (no overflow); null if any is null."""
    parts = [F.col(p) if isinstance(p, str) else p for p in (mentions, sources, articles)]
    return parts[0].cast(T.LongType()) + parts[1].cast(T.LongType()) + parts[2].cast(T.LongType())


def verbal_conflict_flag(quad: str | Column = "QuadClass") -> Column:
    c = F.col(quad) if isinstance(quad, str) else quad
    return _flag(c == VERBAL_CONFLICT_CLASS)


def material_conflict_flag(quad: str | Column = "QuadClass") -> Column:
    c = F.col(quad) if isinstance(quad, str) else quad
    return _flag(c == MATERIAL_CONFLICT_CLASS)
