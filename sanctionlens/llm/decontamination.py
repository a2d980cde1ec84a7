"""Find benchmark items inside documents.

An item is compared with windows of its own size.  Windows are laid only where a
document shares one of the item's rarest word shingles; so many of these are
looked up that a window similar enough cannot avoid them all.  Every window that
holds such a shingle counts, as the parts of an item may stand in another order;
of those close together, the one that shares most with the item is kept.  Each window
left gets a 64-bit SimHash of its words.  Splitting the fingerprint into one block more than
the bits that may differ leaves at least one block intact, so an equality join on
blocks finds every fingerprint within the radius.  The remaining pairs are
compared exactly, by shingles weighted with how often they occur.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanctionlens.llm.text import words
from sanctionlens.workspace import checkpointed

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Similar windows differ in a ninth of their words at most, about 10 of 64 bits with a deviation below 3.
HAMMING_RADIUS = 23

# Documents are read in pieces of at least this many words, as each of its words passes on with its whole piece.
_PIECE_WORDS = 1_000
# Words of items broadcast at a time; a larger benchmark is looked up in several parts.
_LOOKUP_WORDS = 2_000_000


def hashed_words(text: str) -> Column:
    """Hashes of the lower-cased words of a text column; long texts are far smaller this way."""
    return F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))


def word_shingles(array: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words of an array column."""
    return F.transform(
        F.slice(array, F.lit(1), F.greatest(F.size(array) - (width - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(array, i + k) for k in range(1, width)]),
    )


def simhash(array: Column) -> Column:
    """64-bit SimHash of an array of words: each bit is what most of the words' hashes have there."""
    hashes = F.transform(array, lambda word: F.xxhash64(word))

    def bit(total: Column, at: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, at) == 1))
        return total + F.when(2 * ones > F.size(array), F.call_function("shiftleft", F.lit(1).cast("long"), at)).otherwise(
            F.lit(0).cast("long")
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def fingerprint_blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint in ``radius + 1`` numbered blocks, one of which survives ``radius`` flipped bits."""
    edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"),
            )
            for i, (low, high) in enumerate(zip(edges, edges[1:]))
        ]
    )


def _prepared_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", hashed_words("text").alias("item_words")).where("size(item_words) > 0")
    sized = items.select("item_id", "item_words", F.size("item_words").alias("n_words")).distinct()
    return sized.withColumn("item", F.monotonically_increasing_id())


def _lookup_shingles(items: DataFrame, width: int, min_similarity: float) -> DataFrame:
    """The shingles to look an item up by: its rarest, one more than a similar window may lack."""
    # A window cut short by the end of its document may lack the most.
    may_lack = F.floor((F.size("item_words") - (width - 1)) * (1 - min_similarity) + 1e-9)
    placed = items.select("item", may_lack.alias("may_lack"), F.posexplode(word_shingles("item_words", width)))
    rarest = Window.partitionBy("item").orderBy("shared_by", "col", "pos")
    return (
        placed.withColumn("shared_by", F.count("*").over(Window.partitionBy("col")))
        .withColumn("place", F.row_number().over(rarest))
        .where("place <= may_lack + 1")
        .select(F.col("col").alias("shingle"), "item")
        .distinct()
    )


def _pieces(texts: DataFrame, longest: int) -> DataFrame:
    """Documents in pieces that overlap by twice the longest item's words; ``offset`` is a piece's first word."""
    step = max(_PIECE_WORDS, 4 * longest)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
    cut = F.transform(
        starts, lambda at: F.struct(at.alias("offset"), F.slice("words", at + 1, step + 2 * longest).alias("words"))
    )
    # The outer form keeps Spark from filtering on the number of pieces before "words" has been
    # computed, which would split the text again for each word.
    pieces = texts.select("doc_id", F.explode_outer(cut).alias("p")).select("doc_id", "p.*")
    return pieces.withColumn("next_offset", F.col("offset") + step)


def _regions(texts: DataFrame, lookup: DataFrame, items: DataFrame, width: int, min_similarity: float) -> DataFrame:
    """The stretches of documents in which a window similar to an item may start.

    A document is cut into blocks of the item's size.  A region has all words of the
    windows that start in one block, and counts once however many of the item's
    looked-up shingles it holds.
    """
    known = items.join(lookup.groupBy("item").agg(F.collect_set("shingle").alias("looked_up")), "item").select(
        "item", "n_words", "looked_up", word_shingles("item_words", width).alias("item_shingles")
    )
    longest = items.agg(F.max("n_words")).first()[0] or 0
    hits = (
        _pieces(texts, longest)
        .withColumn("shingles", word_shingles("words", width))
        .select("*", F.posexplode_outer("shingles").alias("at", "shingle"))
        .withColumn("pos", F.col("offset") + F.col("at"))
        .join(F.broadcast(lookup), "shingle")
        .join(F.broadcast(known), "item")
    )
    n_words = F.col("n_words")
    # The first window around a shingle ends with it, the last one starts with it.
    first, last = F.greatest(F.col("pos") - n_words + width, F.lit(0)), F.col("pos")
    blocks = F.array_distinct(F.array(first - first % n_words, last - last % n_words))
    # A region belongs to the piece in which it starts.
    placed = hits.withColumn("first_word", F.explode(blocks)).where("offset <= first_word AND first_word < next_offset")
    first_here = F.col("first_word") - F.col("offset") + 1
    earlier = F.slice("shingles", first_here, F.greatest(F.col("pos") - F.col("first_word"), F.lit(0)))
    # Even if all repeats of the item's shingles are in the window, this many different ones must be.
    n_shingles, n_different = F.size("item_shingles"), F.size(F.array_distinct("item_shingles"))
    n_shared = F.size(F.array_intersect("item_shingles", F.slice("shingles", first_here, 2 * n_words - width)))
    enough = n_shared + 1e-6 >= n_shingles * min_similarity - (n_shingles - n_different)
    return placed.where(~F.arrays_overlap(earlier, "looked_up") & enough).select(
        "doc_id", "item", "n_words", "first_word", F.slice("words", first_here, 2 * n_words - 1).alias("region")
    )


def _best_windows(regions: DataFrame, items: DataFrame, width: int, min_similarity: float) -> DataFrame:
    """The most similar window of each region, if it is similar enough.

    A shared shingle counts for the windows that hold it, unless they already hold as
    many equal ones before it as the item has.  These windows start in one interval,
    so a running sum over interval ends gives what every window shares with the item.
    """
    regions = checkpointed(regions.withColumn("region_id", F.monotonically_increasing_id()))
    held = (
        items.select("item", F.explode(word_shingles("item_words", width)).alias("shingle"))
        .groupBy("item", "shingle")
        .agg(F.count("*").cast("int").alias("times"))
    )
    in_regions = regions.select(
        "region_id",
        "item",
        "n_words",
        F.greatest(F.size("region") - (width - 1), F.lit(0)).alias("n_here"),
        word_shingles("region", width).alias("shingles"),
    ).select("region_id", "item", "n_words", "n_here", F.posexplode_outer("shingles").alias("pos", "shingle"))
    size = F.col("n_words") - (width - 1)
    intervals = F.transform(
        "places",
        lambda at, i: F.struct(
            F.greatest(F.coalesce(F.get("places", i - F.col("times")) + 1, F.lit(0)), at - size + 1).alias("low"),
            F.least(at, F.col("n_words") - 1).alias("high"),
        ),
    )
    changes = (
        in_regions.join(F.broadcast(held), ["item", "shingle"])
        .groupBy("region_id", "n_words", "n_here", "shingle", "times")
        .agg(F.sort_array(F.collect_list("pos")).alias("places"))
        .select("region_id", "n_words", "n_here", F.explode(intervals).alias("i"))
        .where("i.low <= i.high")
        .selectExpr("region_id", "n_words", "n_here", "stack(2, i.low, 1, i.high + 1, -1) AS (low, step)")
        .groupBy("region_id", "n_words", "n_here", "low")
        .agg(F.sum("step").alias("change"))
    )
    in_order = Window.partitionBy("region_id").orderBy("low")
    # Windows cut short by the end of the document lose other shingles first, so both ends of a stretch count.
    stretches = changes.select(
        "region_id",
        "n_words",
        "n_here",
        F.sum("change").over(in_order).alias("shared"),
        F.array("low", F.coalesce(F.lead("low").over(in_order) - 1, "low")).alias("ends"),
    ).withColumn("at", F.explode("ends"))
    either = size + F.least(size, F.col("n_here") - F.col("at")) - F.col("shared")
    best = (
        stretches.where("shared > 0")
        .select("region_id", "at", (F.col("shared") / either).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("region_id")
        .agg(F.max(F.struct("similarity", (-F.col("at")).alias("before"))).alias("best"))
        .select("region_id", (-F.col("best.before")).alias("at"))
    )
    return regions.join(best, "region_id").select(
        "doc_id",
        "n_words",
        (F.col("first_word") + F.col("at")).alias("start"),
        F.slice("region", F.col("at") + 1, F.col("n_words")).alias("window_words"),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, start`` for every item found in a document.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  Words are compared in lower case.
    ``similarity`` is that of the most similar window and ``start`` its first word,
    counted from 0.  Items with fewer than ``shingle_words`` words are one shingle.
    Null and blank texts match nothing.  The documents are scanned where they lie;
    only windows around looked-up shingles are shuffled.
    """
    items = checkpointed(_prepared_items(benchmark))
    texts = documents.select("doc_id", hashed_words("text").alias("words"))
    widths = [row[0] for row in items.select(F.least("n_words", F.lit(shingle_words))).distinct().collect()]
    found = []
    for width in widths:
        sized = items.where(F.least("n_words", F.lit(shingle_words)) == width)
        lookup = checkpointed(_lookup_shingles(sized, width, min_similarity))
        n_parts = math.ceil(sized.agg(F.sum("n_words")).first()[0] / _LOOKUP_WORDS)
        in_part = [F.pmod(F.xxhash64("item"), F.lit(n_parts)) == part for part in range(n_parts)]
        laid = [
            _best_windows(
                _regions(texts, lookup.where(x), sized.where(x), width, min_similarity), sized.where(x), width, min_similarity
            )
            for x in in_part
        ]
        windows = reduce(DataFrame.unionByName, laid).distinct()
        found.append(_similar_pairs(windows, sized, width, min_similarity, radius))
    if not found:
        return documents.where("false").selectExpr("doc_id", "0L AS item_id", "0D AS similarity", "0 AS start")
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("from"))).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.from")).alias("start"))
    )


def _similar_pairs(windows: DataFrame, items: DataFrame, width: int, min_similarity: float, radius: int) -> DataFrame:
    """Pairs of window and item within the radius whose shingles are similar enough."""
    printed = checkpointed(windows.withColumn("window_print", simhash(F.col("window_words"))))
    known = checkpointed(items.withColumn("item_print", simhash(F.col("item_words"))))

    def blocks(table: DataFrame, fingerprint: str) -> DataFrame:
        exploded = table.withColumn("b", F.explode(fingerprint_blocks(F.col(fingerprint), radius)))
        return exploded.select("n_words", "b.*", fingerprint).distinct()

    # Only fingerprints are joined on blocks; equal windows in many documents count once.
    close = (
        blocks(printed, "window_print")
        .join(blocks(known, "item_print"), ["n_words", "block", "value"])
        .where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= radius)
        .select("n_words", "window_print", "item_print")
        .distinct()
    )
    pairs = printed.join(close, ["n_words", "window_print"]).join(known, ["n_words", "item_print"])

    def counted(array: str, in_window: int) -> Column:
        return F.transform(
            word_shingles(array, width),
            lambda s: F.struct(s.alias("shingle"), F.lit(in_window).alias("here"), F.lit(1 - in_window).alias("there")),
        )

    keys = ["doc_id", "item_id", "start", "texts"]
    weighed = (
        pairs.withColumn("texts", F.xxhash64("window_words", "item_words"))
        .select(*keys, F.concat(counted("window_words", 1), counted("item_words", 0)).alias("both"))
        .select(*keys, F.explode_outer("both").alias("s"))
        .select(*keys, "s.*")
        .groupBy(*keys, "shingle")
        .agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    )
    return (
        weighed.groupBy(*keys)
        .agg((F.sum(F.least("here", "there")) / F.sum(F.greatest("here", "there"))).alias("similarity"))
        .where(F.col("similarity") >= min_similarity)
        .select("doc_id", "item_id", "similarity", "start")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Rows of ``documents`` in which no benchmark item was found."""
    found = find_contamination(documents, benchmark, **options).select(F.col("doc_id").alias("found_doc_id")).distinct()
    return documents.join(found, F.expr("doc_id <=> found_doc_id"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in ``documents``."""
    return find_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
