"""Sketch-based and top-k summaries of sanction events.

Quantiles and distinct counts use Spark's mergeable sketches (Greenwald-Khanna
and HyperLogLog++), whose partial states are combined map-side, so a hot group
never gathers its raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanctionlens.operators.prepare import sanctions_by_code
from sanctionlens.operators.reports import actor_pair_counts

# Rank error of the quantile sketch is 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_tone_quantiles_by_country(rows: DataFrame) -> DataFrame:
    """Median and 90th percentile of tone per source country, with exact counts."""
    key = "Actor1CountryCode"
    toned = rows.filter(F.col(key).isNotNull() & F.col("AvgTone").isNotNull())
    quantiles = F.percentile_approx("AvgTone", [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = toned.groupBy(key).agg(
        F.count(F.lit(1)).alias("tone_count"), quantiles.alias("_q")
    )
    return grouped.select(
        key,
        "tone_count",
        F.col("_q")[0].alias("median_tone"),
        F.col("_q")[1].alias("p90_tone"),
    )


def approx_distinct_sources_by_target(events: DataFrame) -> DataFrame:
    """Sanction-code events per target country and an estimate of distinct source URLs."""
    key = "Actor2CountryCode"
    rows = events.transform(sanctions_by_code).filter(F.col(key).isNotNull())
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("SOURCEURL", DISTINCT_RSD).cast("double").alias("distinct_sources"),
    )


def approx_top_actor_pairs(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent directed actor pairs.

    Pair counts are combined map-side before the shuffle, so the exact counts
    cost little more than a sketch would; the top k come from a per-task top-k
    and one merge of at most k rows per task.
    """
    pairs = actor_pair_counts(rows)
    return pairs.orderBy(F.desc("count"), "Actor1Name", "Actor2Name").limit(k)
