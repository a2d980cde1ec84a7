"""Collapse identical rows to a count, and expand counts back into rows.

Operators that must order rows (windows) cannot split a group of identical
rows across tasks.  Collapsing them first is an aggregation, which Spark
combines map-side, so a group of copies holding a third of all rows never
reaches one task.  Expanding a large count back into rows is done in chunks
that are spread over tasks before they are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
# Rows one task generates from one chunk of a large count.
CHUNK_ROWS = 1 << 16


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` with its number of copies in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, count: str = COPIES, chunk_rows: int | None = None) -> DataFrame:
    """Each row repeated ``count`` times, without the count column.

    Counts up to ``chunk_rows`` expand where they are; larger counts are split
    into chunks of at most ``chunk_rows``, the chunks are hash-spread over
    tasks, and each task expands its chunks.
    """
    chunk_rows = chunk_rows or CHUNK_ROWS
    n = F.col(count)
    columns = [c for c in df.columns if c != count]
    small = df.filter(n <= chunk_rows).select(*columns, F.explode(F.sequence(F.lit(1), n)).alias("_i"))
    chunks = df.filter(n > chunk_rows).select(
        *columns, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk_rows))).alias("_chunk")
    )
    spread = chunks.repartition("_chunk", *columns[:1]).select(
        *columns,
        F.explode(
            F.sequence(F.lit(1), F.least(F.lit(chunk_rows), F.col("_n") - F.col("_chunk") * chunk_rows))
        ).alias("_i"),
    )
    return small.drop("_i").unionByName(spread.drop("_i"))
