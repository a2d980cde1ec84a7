"""Time-ordered train/validation/test split of the model rows.

Rows are ranked by (Date nulls first, GLOBALEVENTID, DATEADDED) with exact
global positions (see ``ranking``), then cut at floor(n * train) and
floor(n * (train + validation)).  The parts are disjoint, cover every row, and
are stored once in the checkpoint folder so every later use sees the same split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanctionlens.operators.prepare import MODEL_ROW_COLUMNS, MODEL_ROWS_CTE
from sanctionlens.operators.ranking import with_global_position

SPLITS = ["train", "validation", "test"]


def split_bounds(n: int, train: float = 0.7, validation: float = 0.15) -> tuple[int, int]:
    """Last position of train and of validation, with double arithmetic."""
    return math.floor(n * train), math.floor(n * (train + validation))


def chronological_split(rows: DataFrame, train: float = 0.7, validation: float = 0.15) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') to model rows, in date order."""
    order = [F.asc_nulls_first("Date"), F.asc("GLOBALEVENTID"), F.asc("DATEADDED")]
    ranked = with_global_position(rows, order, "_rank")
    n = ranked.count()
    train_end, validation_end = split_bounds(n, train, validation)
    rank = F.col("_rank")
    split = (
        F.when(rank <= train_end, F.lit("train"))
        .when(rank <= validation_end, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("_rank")


def split_sizes(split_rows: DataFrame) -> DataFrame:
    """Rows per part; every part gets a row, 0 when empty."""
    counts = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("count"))
    spark = split_rows.sparkSession
    parts = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return parts.join(counts, on="split", how="left").select(
        "split", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def holdout_remainder(split_rows: DataFrame) -> DataFrame:
    """Distinct model rows equal to no train row (nulls compare equal).

    Both sides are made distinct first (aggregations that combine copies
    map-side), so the null-safe anti-join keyed by every column never sees a
    group of copies.
    """
    columns = MODEL_ROW_COLUMNS
    train = split_rows.filter(F.col("split") == "train").select(*columns).distinct()
    return split_rows.select(*columns).distinct().subtract(train)


# ------------------------------------------------------------- reference SQL
# The split stated with a global row_number, for checking in DuckDB.

SPLIT_ROWS_CTE = MODEL_ROWS_CTE + """
, r AS (
  SELECT *, row_number() OVER (ORDER BY Date NULLS FIRST, GLOBALEVENTID, DATEADDED) AS rn,
         count(*) OVER () AS n
  FROM m
), sp AS (
  SELECT *, CASE WHEN rn <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
                 WHEN rn <= floor(n * (CAST(0.7 AS DOUBLE) + CAST(0.15 AS DOUBLE))) THEN 'validation'
                 ELSE 'test' END AS split
  FROM r
)
"""

CHRONOLOGICAL_SPLIT_SQL = SPLIT_ROWS_CTE + "SELECT GLOBALEVENTID, DATEADDED, Date, split FROM sp"

SPLIT_SIZES_SQL = SPLIT_ROWS_CTE + """
SELECT p.split, CAST(count(sp.split) AS BIGINT) AS count
FROM (VALUES ('train'), ('validation'), ('test')) p(split) LEFT JOIN sp ON sp.split = p.split
GROUP BY p.split
"""

HOLDOUT_REMAINDER_SQL = SPLIT_ROWS_CTE + """
SELECT GLOBALEVENTID, DATEADDED, Date, EventRootCode, QuadClass, NumMentions, NumSources, NumArticles,
       AvgTone, EventCode, GoldsteinScale FROM sp
EXCEPT
SELECT GLOBALEVENTID, DATEADDED, Date, EventRootCode, QuadClass, NumMentions, NumSources, NumArticles,
       AvgTone, EventCode, GoldsteinScale FROM sp WHERE split = 'train'
"""
