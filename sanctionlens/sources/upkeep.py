"""Upkeep of the published event table: a profile of its columns, and repair against the archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanctionlens.sources import catalog
from sanctionlens.sources.archives import export_archives_in_range
from sanctionlens.workspace import checkpointed

COMMON_SHARE = 0.01


def _present(name: str, kind: str) -> Column:
    """The column, with NaN as null."""
    return F.nanvl(name, F.lit(None).cast("double")) if kind == "double" else F.col(name)


def _as_text(name: str, kind: str) -> Column:
    return F.date_format(name, "yyyyMMdd") if kind == "date" else F.col(name).cast("string")


def profile_columns(rows: DataFrame, common_share: float = COMMON_SHARE) -> DataFrame:
    """Describe every column of ``rows``: nulls, distinct values, range and common values.

    One pass over the rows gives everything but the common values, with distinct values
    estimated by a sketch of fixed size.  Common values are first narrowed down to those
    that can be frequent enough, a few hundred a column at most, and only these are counted.
    """
    kinds = dict(rows.dtypes)
    described = []
    for name, kind in kinds.items():
        value = _present(name, kind)
        # The sketch passes over empty text, and 0.0 and -0.0 are one value.
        text = F.concat(F.lit("="), (value + F.lit(0.0) if kind == "double" else value).cast("string"))
        number = _as_text(name, kind).cast("double") if kind == "date" else value.cast("double")
        no_range = F.lit(None).cast("double")
        described.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(kind).alias("data_type"),
                F.count_if(value.isNull()).alias("nulls"),
                F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text, F.lit(14))), F.lit(0)).alias("distinct_values"),
                (no_range if kind == "string" else F.min(number)).alias("least"),
                (no_range if kind == "string" else F.max(number)).alias("greatest"),
            )
        )
    summary = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*described).alias("c")).select("n_rows", F.inline("c"))

    texts = rows.select(*[_as_text(name, kind).alias(name) for name, kind in kinds.items() if kind != "double"])
    # Half the share, as candidates may be too many but never too few.
    frequent = texts.freqItems(texts.columns, common_share / 2)
    candidates = frequent.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_freqItems").alias("v")) for c in texts.columns]))
    ).select("col.column_name", F.explode("col.v").alias("value"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts.columns])
    counted = (
        texts.select(F.inline(pairs))
        .join(F.broadcast(checkpointed(candidates)), ["column_name", "value"])
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    summary = checkpointed(summary)
    common = (
        counted.join(summary.select("column_name", "n_rows"), "column_name")
        .where(F.col("n") / F.col("n_rows") >= common_share)
        .groupBy("column_name")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rank"), "value"))).alias("ranked"))
    )
    values = F.coalesce(F.col("ranked.value"), F.expr("cast(array() as array<string>)"))
    return summary.join(common, "column_name", "left").select(
        *summary.drop("n_rows").columns, F.when(F.col("data_type") != "double", values).alias("common_values")
    )


def store_profile(spark: SparkSession, table: str) -> str:
    """Profile the published columns of ``table`` and store that as ``<table>_profile``, in the same database."""
    profile = profile_columns(spark.table(table).select(*catalog.PUBLISHED_COLUMNS))
    target = f"{table}_profile"
    profile.coalesce(1).write.mode("overwrite").option("path", catalog.lasting_dir(spark, target)).saveAsTable(target)
    return target


def repair_event_table(files: DataFrame, codes: DataFrame, start: str, end: str, table: str) -> DataFrame:
    """Compare ``table`` with the archives landed for days start..end, and reload the days that differ.

    Whole rows are compared by a digest of all their columns, with repeats counted.  The
    days' new rows are stored before partitions that no archive fills are emptied.
    Returns the row counts of each day as they were found, before the repair.
    """
    spark = files.sparkSession
    archived = catalog.archive_event_rows(export_archives_in_range(files, start, end), codes)
    archived = checkpointed(archived.withColumn("archive", catalog.archive_key()))
    landed = F.col("archive").startswith(f"{catalog.LANDED}-") & F.col("archive_date").between(start, end)

    def digests(rows: DataFrame, expected: int) -> DataFrame:
        digest = F.sha2(F.to_json(F.struct(*catalog.PUBLISHED_COLUMNS)), 256).alias("digest")
        return rows.select("archive_date", digest, F.lit(expected).alias("expected"), F.lit(1 - expected).alias("found"))

    both = digests(archived, 1).unionByName(digests(spark.table(table).where(landed), 0))
    per_row = both.groupBy("archive_date", "digest").agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    lacking = F.col("expected") - F.col("found")
    report = checkpointed(
        per_row.groupBy("archive_date")
        .agg(
            F.sum("expected").alias("expected"),
            F.sum("found").alias("found"),
            F.sum(F.greatest(lacking, F.lit(0))).alias("missing"),
            F.sum(F.greatest(-lacking, F.lit(0))).alias("surplus"),
        )
        .withColumn("repaired", (F.col("missing") > 0) | (F.col("surplus") > 0))
    )
    days = [row[0] for row in report.where("repaired").select("archive_date").collect()]
    if days:
        again = archived.where(F.col("archive_date").isin(days))
        catalog.publish(again, table)
        stored = catalog.stored_partitions(spark, table, catalog.LANDED).where(F.col("archive_date").isin(days))
        catalog.empty_partitions(table, stored, again.select(*catalog.PARTITION_COLUMNS).distinct())
    return report
