"""Language identification by nearest centroids.

A text is a vector of TF-IDF weighted character n-grams, hashed to a fixed number
of dimensions and normalised.  Every language has several centroids, found by
clustering its labelled texts, and a text gets the language of the centroid with
the highest cosine.  Texts further from it than nearly all it was made from are
marked as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
GRAM_LENGTHS = (1, 2, 3)
DIMENSIONS = 4096
CENTROIDS_PER_LANGUAGE = 3
# The model is fitted on at most this many texts of each language, chosen by a hash of doc_id.
TEXTS_PER_LANGUAGE = 400
CLUSTER_ROUNDS = 10
# A text is unsure if it is less similar than all but this share of the texts behind its centroid.
UNSURE_SHARE = 0.005

_BLOCK = 1 << 20


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed character n-grams of the whole text.

    Letters count in lower case, and each run of ASCII characters that are no
    letters counts as one space: digits and symbols say nothing about a language.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    gap = (codes < 128) & ((codes < ord("a")) | (codes > ord("z")))
    first = np.ones(len(codes), bool)
    first[1:] = ~(gap[1:] & gap[:-1])
    codes = np.where(gap, np.uint32(ord(" ")), codes)[first]
    counts = np.zeros(DIMENSIONS)
    for length in GRAM_LENGTHS:
        # Blocks overlap by one character less than an n-gram, so none is missed or counted twice.
        for at in range(0, len(codes) - length + 1, _BLOCK):
            block = codes[at : at + _BLOCK + length - 1]
            mixed = np.full(len(block) - length + 1, length, np.uint32)
            for i in range(length):
                mixed = (mixed ^ block[i : len(block) - length + 1 + i]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            counts += np.bincount(mixed % DIMENSIONS, minlength=DIMENSIONS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one normalised row each), their languages and least usual similarities."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    floors: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Normalised TF-IDF vectors of rows of n-gram counts."""
        weighted = np.log1p(counts) * self.weights
        return (weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _cluster(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Spherical k-means; starts from the first text and then the ones least like those chosen."""
    chosen = [0]
    while len(chosen) < min(n_clusters, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(CLUSTER_ROUNDS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            counts = gram_counts(text.as_py()).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([counts], pa.binary())], ["lang", "counts"])


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit on ``doc_id, text, lang``; rows with a null or letterless text or a null language are left out.

    At most ``TEXTS_PER_LANGUAGE`` texts of each language are used, and the result
    depends on the rows only, not on their order.  Returns None without any row.
    """
    named = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in named.groupBy("lang").count().collect()}
    if not sizes:
        return None
    # Draws are uniform below 1. Taking twice as many as needed by threshold keeps the ranking small.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 2.0 * TEXTS_PER_LANGUAGE / n)])
    drawn = named.withColumn("draw", draw).where((F.col("draw") < share[F.col("lang")]) & _has_letters(F.col("text")))
    by_draw = Window.partitionBy("lang").orderBy("draw", "doc_id", "text")
    sample = drawn.withColumn("place", F.row_number().over(by_draw)).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    rows = sample.select("lang", "text").mapInArrow(_count_grams, "lang string, counts binary").collect()
    rows.sort(key=lambda row: (row["lang"], bytes(row["counts"])))
    if not rows:
        return None
    counts = np.stack([np.frombuffer(row["counts"], np.float32) for row in rows])
    languages = sorted({row["lang"] for row in rows})
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = LanguageModel(weights, np.zeros((0, DIMENSIONS)), (), np.zeros(0))
    vectors, of_row = model.vectors(counts), np.array([row["lang"] for row in rows])
    centroids, names, floors = [], [], []
    for language in languages:
        own = vectors[of_row == language]
        found = _cluster(own, CENTROIDS_PER_LANGUAGE)
        similarity, nearest = own @ found.T, (own @ found.T).argmax(axis=1)
        for c in range(len(found)):
            members = similarity[nearest == c, c]
            centroids.append(found[c])
            names.append(language)
            floors.append(np.quantile(members, UNSURE_SHARE) if len(members) else 0.0)
    return LanguageModel(weights, np.stack(centroids).astype(np.float32), tuple(names), np.array(floors))


def _has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array(model.languages, dtype=object)
    for batch in batches:
        for at in range(0, len(batch), 256):
            some = batch.slice(at, 256)
            counts = np.stack([gram_counts(text.as_py() or "") for text in some.column("text")])
            similarity = model.vectors(counts) @ model.centroids.T
            best = similarity.argmax(axis=1)
            score = np.clip(similarity[np.arange(len(best)), best], 0.0, 1.0).astype(np.float64)
            readable = np.array(some.column("has_letters").to_pylist(), dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [
                    some.column("doc_id"),
                    pa.array(np.where(readable, names[best], UNKNOWN).tolist(), pa.string()),
                    pa.array(np.where(readable, score, 0.0)),
                    pa.array(~readable | (score < model.floors[best])),
                ],
                ["doc_id", "lang_pred", "score", "unsure"],
            )


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return ``doc_id, lang_pred, score, unsure`` for every row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``score`` is the cosine to the nearest centroid.  Null texts and texts
    without a letter, and all texts if there is no model, get ``und`` and score 0.
    """
    texts = documents.select("doc_id", "text", _has_letters(F.col("text")).alias("has_letters"))
    if model is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("unsure"))
    return texts.mapInArrow(
        lambda batches: _predict(batches, model), "doc_id long, lang_pred string, score double, unsure boolean"
    )


def held_out() -> Column:
    """Whether a document is kept for testing: one third, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents`` with a model fitted on those that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "unsure")
