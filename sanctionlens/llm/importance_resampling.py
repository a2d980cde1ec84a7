"""Draw the documents that look most like a target collection.

Texts become hashed bags of word n-grams.  A bucket gains weight by how much more
frequent it is in the target than in the corpus, and a document's weight is the sum
over its n-grams.  Adding a Gumbel draw to each weight and taking the highest scores
samples without replacement in proportion to the weights.  The n-grams are built by
Arrow and numpy on whole batches: words are dictionary-encoded, and only distinct
n-grams are ever hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanctionlens.operators.ranking import with_global_position
from sanctionlens.workspace import checkpointed

# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
N_BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10

_TEXT_BYTES_AT_ONCE = 1 << 23


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in parts of limited text size, or single longer texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // _TEXT_BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def hashed_ngrams(texts: pa.Array, max_words: int, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the text that every n-gram is from, in order, and its bucket."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    flat, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    # Separators at either end of a text leave an empty word there.
    filled = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(filled).dictionary_encode()
    owner, word = owner.filter(filled).to_numpy(), encoded.indices.to_numpy().astype(np.int64)
    names = encoded.dictionary.cast(pa.binary()).to_pylist()
    checksums = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    gram = word
    yield owner, (checksums % n_buckets)[gram]
    for size in range(2, max_words + 1):
        # Lengthen each n-gram by the next word, unless that is in another text.
        whole = owner[size - 1 :] == owner[: len(owner) - size + 1]
        pair = (gram[: len(whole)] * len(names) + word[size - 1 :])[whole]
        distinct, numbers = np.unique(pair, return_inverse=True)
        checksums = np.fromiter(
            (zlib.crc32(b" " + names[p % len(names)], int(checksums[p // len(names)])) for p in distinct.tolist()),
            np.int64,
            len(distinct),
        )
        # Positions without an n-gram keep a number that no later step reads as whole.
        gram = np.zeros(len(whole), np.int64)
        gram[whole] = numbers
        yield owner[: len(whole)][whole], (checksums % n_buckets)[numbers]


def bucket_counts(texts: DataFrame, max_words: int, n_buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; every task hands on one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for part in _slices(batches):
            for _, buckets in hashed_ngrams(part.column("text"), max_words, n_buckets):
                total += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(n_buckets, np.int64)
    for bucket, n in counted.collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed frequencies in the target and in the corpus, rounded down."""
    in_corpus, in_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (in_corpus + n) / ((s + 1) * (in_target + n))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
    for part in _slices(batches):
        edges = np.arange(len(part) + 1)
        n_words, n_features, weight = None, 0, 0
        for owner, buckets in hashed_ngrams(part.column("text"), max_words, len(gains)):
            at = np.searchsorted(owner, edges)
            sums = np.concatenate(([0], np.cumsum(gains[buckets])))
            n_features, weight = n_features + np.diff(at), weight + np.diff(sums[at])
            n_words = np.diff(at) if n_words is None else n_words
        columns = [pa.array(x, pa.int64()) for x in (n_words, n_features, weight)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])


def resample(
    documents: DataFrame,
    target: DataFrame,
    max_words: int = 2,
    n_buckets: int = N_BUCKETS,
    min_words: int = MIN_WORDS,
    drawn_percent: int = DRAWN_PERCENT,
    seed: int = 2024,
) -> DataFrame:
    """Weigh all ``documents`` by likeness to ``target`` and draw a share of them.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Features are all runs of 1 to ``max_words`` words.  Returns
    one row per input row: ``doc_id, n_features, weight, score`` and ``rank``, which
    counts the drawn documents from the highest score on and is null for the others.
    ``drawn_percent`` of the documents with at least ``min_words`` words are drawn.
    Null and blank texts have no features and weight 0.  The draw depends on
    ``doc_id`` and ``seed`` only; rows without a ``doc_id`` share one draw.
    """
    gains = bucket_gains(bucket_counts(documents, max_words, n_buckets), bucket_counts(target, max_words, n_buckets))
    weighed = documents.select("doc_id", "text").mapInArrow(
        lambda batches: _weigh(batches, gains, max_words), "doc_id long, n_words long, n_features long, weight long"
    )
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = checkpointed(
        weighed.select(
            "doc_id",
            "n_features",
            "weight",
            (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"),
            (F.col("n_words") >= min_words).alias("eligible"),
        )
    )
    n_drawn = scored.where("eligible").count() * drawn_percent // 100
    placed = with_global_position(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
    rank = F.when(F.col("position") <= n_drawn, F.col("position"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of ``documents`` by the single words they share with ``benchmark``."""
    return resample(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), max_words=1
    )
