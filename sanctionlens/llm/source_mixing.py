"""Mix document sources to target weights.

The token budget is shared among the sources by weight, never more than a fixed
number of epochs of any source.  Within a source every complete epoch takes all
documents; the rest of the budget is filled by weighted sampling without
replacement (Efraimidis and Spirakis): each document draws an exponential key
divided by its quality weight, and documents are taken in key order until the
running total of words reaches the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanctionlens.llm.text import word_count
from sanctionlens.workspace import checkpointed

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0

# Characters per word, with the space after it, of ordinary prose.
_PROSE_WORD_LENGTH = 6.0


def prose_likeness(text: Column, n_words: Column) -> Column:
    """A quality weight in (0, 1]: less the further the mean word length is from that of prose."""
    per_word = F.greatest(F.length(text), F.lit(1)) / F.greatest(n_words, F.lit(1))
    return F.coalesce(1 / (1 + F.abs(F.log(per_word / _PROSE_WORD_LENGTH))), F.lit(1.0))


def source_targets(
    source_sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size``.

    The weights go to the sources in code-point order (null last) and repeat.
    A source gets ``weight * level`` but at most ``max_epochs`` times its size;
    the level is the one at which the targets add up to ``total_share`` of all
    sizes, which is where resharing the excess again and again ends.
    """
    # The windows without a key run over one row per source, not over documents.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighted = source_sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    # From the source that is full first to the one that is full last.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * total_share
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # With too many sources taken as full the level comes out too low, and with too few as well.
    return (
        weighted.withColumn("level", (budget - full_before) / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """Decide how often each document is taken.

    ``documents`` needs ``doc_id, text, source``; other columns are ignored.
    Returns one row per input row: ``doc_id, source, size`` (words),
    ``source_size, target, copies`` and ``taken`` (``copies * size``).  Null and
    blank texts have size 0 and null sources form one source.  The document at
    which a source's budget ends is taken if that brings the source closer to its
    target, so a source misses its target by at most half a document.  The draw
    depends on ``doc_id`` and ``seed`` only, so reruns agree.  ``row_key`` tells rows of
    different id, source or text apart for ``repeat_documents``.
    """
    n_words = word_count(F.col("text"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = documents.select("doc_id", "source", "text", n_words.alias("size")).select(
        "doc_id", "source", "size", _row_key().alias("row_key"), (-F.log(uniform) / prose_likeness(F.col("text"), F.col("size"))).alias("key")
    )
    # Ranges of the full order split a source of any size over many tasks; storing
    # them keeps each row's range fixed for both readers below.
    ranged = checkpointed(
        drawn.repartitionByRange("source", "key", "doc_id", "size").withColumn("range", F.spark_partition_id())
    )
    range_sizes = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    range_starts = range_sizes.select(
        "source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start")
    )
    targets = source_targets(
        range_sizes.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, total_share, max_epochs
    )
    plan = range_starts.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select(
        F.col("r.source").alias("plan_source"), F.col("range").alias("plan_range"), "range_start", "source_size", "target"
    )
    before = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("words_before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(
        plan, F.expr("source <=> plan_source AND range = plan_range")
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left_over = F.col("target") - epochs * F.col("source_size")
    start = F.col("range_start") + F.col("words_before")
    once_more = (start < left_over) & (start + F.col("size") / 2 <= left_over)
    return placed.withColumn("copies", (epochs + once_more.cast("int")).cast("long")).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
        "row_key",
    )


def _row_key() -> Column:
    """A hash of what the mix knows of a row; nulls and empty texts differ."""
    return F.xxhash64("doc_id", "source", "text", F.col("doc_id").isNull(), F.col("source").isNull(), F.col("text").isNull())


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: the rows of ``documents`` as often as ``mix`` takes them.

    Rows that share id, source and text count as one document, which comes as often as
    the mix takes all of them together, with the other columns of one of them.
    """
    totals = mix.where("copies > 0").groupBy("row_key").agg(F.sum("copies").alias("n"))
    # The row is kept in one column, so that its names cannot clash with those made here.
    keyed = documents.select(F.struct("*").alias("document"), _row_key().alias("row_key"))
    # The join leaves rows sorted by their key, so numbering them takes no further sort.
    same = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    taken = keyed.join(totals, "row_key").withColumn("same", same).where("same = 1")
    return taken.select("document", F.explode(F.expr("sequence(1L, n)"))).select("document.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the default mix takes from each document of ``documents``."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
