"""Near-duplicate documents by b-bit MinHash.

Every text becomes a set of word shingles.  Texts with equal sets are merged
first.  The minima of 128 hash functions are grouped into bands, and texts that
agree on a whole band become candidates.  Only the two lowest bits of each minimum
are kept for comparing them: packed into 256 bits, two signatures are compared by
counting bits, and the estimate is corrected for minima that agree by chance.
Pairs that this cannot rule out are confirmed on the full shingle sets.

A band shared by a large group is not expanded into all pairs.  Its members are
first compared with the one text that shares most bands with others.  Texts that
this connects need no comparison among each other.  Those left over can only be
similar to texts that differ from the central one in the same shingles, which are
looked up instead of comparing them with the whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanctionlens.operators.components import connected_components
from sanctionlens.workspace import checkpointed

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

# With four rows a band, two texts of similarity 0.8 miss all 32 bands once in twenty million pairs.
N_BANDS = 32
BAND_ROWS = 4
N_HASHES = N_BANDS * BAND_ROWS
KEPT_BITS = 2
_PER_LONG = 64 // KEPT_BITS
_LOW_BITS = 0x5555555555555555
# A pair is dropped on its estimate only if that lies this many standard errors too low.
_SAFE_ERRORS = 6.0

_MULTIPLIERS = np.random.default_rng(2014).integers(0, 2**63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 4096


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes | None, n_words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``n_words``-word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; without words the set is empty.
    """
    # For bytes, lower() changes A-Z only and split() parts at space and U+0009 to U+000D.
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n_words, len(words))
    if not size:
        return hashes
    shingles = hashes[: len(words) - size + 1]
    for i in range(1, size):
        shingles = _mixed(shingles * _STEP + hashes[i : len(words) - size + 1 + i])
    return np.unique(shingles)


def _minima(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(N_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        np.minimum(lowest, np.multiply.outer(_MULTIPLIERS, shingles[at : at + _BLOCK]).min(axis=1), out=lowest)
    return lowest >> np.uint64(24)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _sign(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    shifts = (np.arange(_PER_LONG, dtype=np.uint64) * np.uint64(KEPT_BITS))[None, None, :]
    for batch in batches:
        sizes, digests = [], []
        minima = np.zeros((len(batch), N_HASHES), np.uint64)
        for i, text in enumerate(batch.column("text")):
            shingles = shingle_set(text.as_py(), n_words)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            minima[i] = _minima(shingles)
        low = (minima & np.uint64(2**KEPT_BITS - 1)).reshape(len(batch), -1, _PER_LONG)
        bands = np.broadcast_to(np.arange(N_BANDS, dtype=np.uint64), (len(batch), N_BANDS))
        for row in range(BAND_ROWS):
            bands = _mixed(bands * _STEP + minima[:, row::BAND_ROWS])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                _lists(np.bitwise_or.reduce(low << shifts, axis=2)),
                _lists(bands),
            ],
            ["doc_id", "n_shingles", "digest", "signature", "bands"],
        )


def _list_shingles(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py(), n_words).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
        )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures, corrected for chance agreement."""
    differing = F.lit(0)
    for i in range(N_HASHES // _PER_LONG):
        x = a[i].bitwiseXOR(b[i])
        differing = differing + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_LOW_BITS)))
    chance = 2.0**-KEPT_BITS
    return (1 - differing / N_HASHES - chance) / (1 - chance)


def _estimate_floor(similarity: float) -> float:
    chance = 2.0**-KEPT_BITS
    agree = chance + (1 - chance) * similarity
    return similarity - _SAFE_ERRORS * math.sqrt(agree * (1 - agree) / N_HASHES) / (1 - chance)


def _confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``u, v`` whose shingle sets are similar enough."""

    def side(table: DataFrame, node: str, value: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(node), F.col(value).alias(f"{value}_{node}"))

    likely = (
        pairs.join(side(signatures, "u", "signature"), "u")
        .join(side(signatures, "v", "signature"), "v")
        .where(estimated_similarity(F.col("signature_u"), F.col("signature_v")) >= _estimate_floor(percent / 100))
        .select("u", "v")
    )
    shared = F.size(F.array_intersect("shingles_u", "shingles_v"))
    either = F.size("shingles_u") + F.size("shingles_v") - shared
    return (
        likely.join(side(sets, "u", "shingles"), "u")
        .join(side(sets, "v", "shingles"), "v")
        .where(100 * shared >= percent * either)
        .select("u", "v")
    )


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct()


def _sharing_differences(met: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``u, v`` that may link two components, found by how both texts differ from a third.

    ``met`` says which texts (``node``) share a band with its ``leader``.  Let A and B be
    two of them, and A not similar enough to the leader, which has ``l`` shingles.  If they
    add ``p`` shingles to the leader's and lack ``m`` of them, counted together, they are
    similar only if they have at least ``(percent p + 100 m - (100 - percent) l) / (100 +
    percent)`` of these differences in common, which is about half of B's own.  With the
    rarest difference first, the first common one must leave room for all others, so only
    the rarer differences of both need to be compared.  Copies edited in different places
    hardly share any.
    """
    component = F.coalesce("component", "node").alias("component")
    own = met.join(components, "node", "left").select("leader", "node", component)
    of_leader = components.select(F.col("node").alias("leader"), F.col("component").alias("leader_component"))
    placed = own.join(of_leader, "leader", "left").withColumn(
        "apart", F.col("component") != F.coalesce("leader_component", "leader")
    )
    divided = placed.where("apart").select("leader").distinct()

    def shingles(node: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(node), F.col("shingles").alias(f"{node}_shingles"))

    compared = (
        placed.join(divided, "leader", "left_semi")
        .join(shingles("leader"), "leader")
        .join(shingles("node"), "node")
        .select(
            "leader",
            "node",
            "component",
            "apart",
            F.array_except("node_shingles", "leader_shingles").alias("added"),
            F.array_except("leader_shingles", "node_shingles").alias("lacking"),
            F.size("leader_shingles").alias("n_leader"),
        )
    )
    weight = percent * F.size("added") + 100 * F.size("lacking")
    differences = checkpointed(
        compared.select(
            "leader",
            "node",
            "component",
            "apart",
            (F.size("added") + F.size("lacking")).alias("n_own"),
            weight.alias("weight"),
            ((100 - percent) * F.col("n_leader")).alias("allowance"),
            F.explode(F.concat("added", "lacking")).alias("shingle"),
        )
    )
    shared = differences.groupBy("leader", "shingle").agg(F.count("*").alias("n"), F.max("apart").alias("asked_for"))
    # All others come first in every text's order, as no pair can share them. They need no row to be counted.
    common = differences.join(shared.where("n > 1 AND asked_for"), ["leader", "shingle"])
    of_text = Window.partitionBy("leader", "node")
    place = F.row_number().over(of_text.orderBy("n", "shingle")) + F.col("n_own") - F.count("*").over(of_text)
    ranked = common.withColumn("room", F.col("n_own") - place)
    # The least that any pair of a text has to share. Its partner is too far from the leader, or differs from it at all.
    beyond = F.when(F.col("apart"), F.least(percent - F.col("allowance"), F.lit(1))).otherwise(1)
    least = F.ceil((F.col("weight") + beyond) / (100 + percent))
    ranked = checkpointed(ranked.where(F.col("room") >= least - 1).drop("n", "n_own", "asked_for"))
    pairs = ranked.where("apart").alias("a").join(ranked.alias("b"), ["leader", "shingle"])
    must_share = F.ceil((F.col("a.weight") + F.col("b.weight") - F.col("a.allowance")) / (100 + percent))
    near = (F.col("a.component") != F.col("b.component")) & (F.least("a.room", "b.room") >= must_share - 1)
    return _ordered(pairs.where(near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), "a", "b")


def near_duplicate_groups(
    documents: DataFrame, n_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group documents that are linked by similar texts.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    texts are linked if their shingle sets have at least ``similar_percent`` of
    their union in common.  Returns one row per input row: ``doc_id, n_shingles,
    component_id`` (the smallest ``doc_id`` reachable over links, its own included)
    and ``kept`` (whether that is the row's own).  Null and blank texts have no
    shingles and no links.  Rows without a ``doc_id`` are found as exact copies of others
    only; alone they get a null ``component_id`` and are kept.  Rows that share a
    ``doc_id`` should hold the same text: of several, one stands for all.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = checkpointed(
        texts.mapInArrow(
            lambda batches: _sign(batches, n_words),
            "doc_id long, n_shingles long, digest binary, signature array<long>, bands array<long>",
        )
    )
    # One node per distinct set, named after its smallest document.
    classes = checkpointed(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")))
    nodes = signed.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    in_bands = nodes.select("doc_id", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    sized = in_bands.join(shared, "band").withColumnRenamed("doc_id", "node")
    # Edited copies resemble their original more than each other, and it shares more bands.
    members = checkpointed(
        sized.withColumn("centrality", F.sum("n").over(Window.partitionBy("node"))).select("band", "node", "centrality")
    )
    involved = checkpointed(members.select(F.col("node").alias("doc_id")).distinct())
    signatures = checkpointed(nodes.join(involved, "doc_id").select("doc_id", "signature"))
    sets = checkpointed(
        texts.join(involved, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(lambda batches: _list_shingles(batches, n_words), "doc_id long, shingles array<long>")
    )

    # Every band's most central member meets the others.
    leading = members.groupBy("band").agg(F.max(F.struct("centrality", "node"))["node"].alias("leader"))
    met = checkpointed(members.join(leading, "band").where("node <> leader").select("leader", "node").distinct())
    links = checkpointed(_confirmed(_ordered(met, "leader", "node"), signatures, sets, similar_percent))
    components = checkpointed(connected_components(links))

    # Then those it was not linked to meet whoever shares their differences from it.
    further = _sharing_differences(met, components, sets, similar_percent)
    links = links.unionByName(checkpointed(_confirmed(further, signatures, sets, similar_percent)))
    components = checkpointed(connected_components(links))

    of_class = classes.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    grouped = signed.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest ``doc_id``."""
    kept = near_duplicate_groups(documents, **options).where("kept").select(F.col("doc_id").alias("kept_doc_id"))
    return documents.join(kept.distinct(), F.expr("doc_id <=> kept_doc_id"), "left_semi")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, by two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), n_words=2)
