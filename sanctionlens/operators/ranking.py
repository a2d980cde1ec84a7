"""Exact global row positions without sending all rows to one task.

A global ``row_number()`` over an unpartitioned window runs in a single task.
Instead the rows are range-partitioned and sorted on the full ordering (the
range bounds are sampled from all sort keys, so one hot value of the leading
key is still spread over many tasks), each row gets its index within its
partition, and a tiny table of per-partition counts turns those indexes into
global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanctionlens.workspace import checkpointed

# monotonically_increasing_id keeps the partition index above this many bits.
_INDEX_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Rows equal in every ordering column get distinct, adjacent positions in an
    arbitrary order.  The sorted rows are checkpointed once, so the positions
    stay fixed however often the result is read.
    """
    # A per-row tie-break lets the range partitioner split even a group of
    # identical rows; rows equal in ``order`` are interchangeable anyway.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    sorted_rows = tied.orderBy(*order, F.asc("_tie")).drop("_tie")
    sorted_rows = sorted_rows.withColumn("_mid", F.monotonically_increasing_id())
    stored = checkpointed(sorted_rows).withColumns(
        {
            "_part": F.shiftrightunsigned("_mid", _INDEX_BITS),
            "_idx": F.col("_mid").bitwiseAND((1 << _INDEX_BITS) - 1),
        }
    )
    # One row per partition: bounded by the number of tasks, so broadcasting is safe.
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    positioned = stored.join(F.broadcast(offsets), on="_part", how="inner")
    return positioned.withColumn(name, F.col("_offset") + F.col("_idx") + 1).drop(
        "_mid", "_part", "_idx", "_offset"
    )
