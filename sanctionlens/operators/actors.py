"""Actors by name: their influence in the sanctions network, and the spellings of each name."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanctionlens.workspace import checkpointed

DAMPING = 0.85
STEPS_A_ROUND = 5
# The share of its exact score by which an actor's score may be too low.
MOST_ERROR = 0.0005

# Characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def actor_influence(pairs: DataFrame, damping: float = DAMPING, most_error: float = MOST_ERROR) -> DataFrame:
    """Weighted PageRank of the actors in ``pairs`` (Actor1Name, Actor2Name, count).

    Scores sum to 1, and an actor is central if central actors target it.  The score of
    actors that target nobody is shared out evenly among all, which comes to the same as
    leaving it out and scaling the result.

    Scores are built up as a sum of steps, each of which passes the one before along the
    edges.  Steps are taken in rounds.  If no actor gains more than ``q`` times what the
    round before gave it, at most ``q / (1 - q)`` times the last gain is missing.  Where
    score runs in long circles ``q`` may stay high; then the sum of all steps to come is
    held against the least score.  Either bound ends the sum.
    """
    edges = pairs.select(F.col("Actor1Name").alias("u"), F.col("Actor2Name").alias("v"), F.col("count").alias("w"))
    out = edges.groupBy("u").agg(F.sum("w").alias("total"))
    shares = checkpointed(edges.join(out, "u").select("u", "v", (damping * F.col("w") / F.col("total")).alias("share")))
    actors = shares.select(F.explode(F.array("u", "v")).alias("actor")).distinct()
    state = actors.select("actor", *[F.lit(1.0).alias(c) for c in ("step", "score", "gain")])
    while True:
        state = state.withColumn("last_gain", F.col("gain")).withColumn("gain", F.lit(0.0))
        for _ in range(STEPS_A_ROUND):
            passed = state.join(shares, F.col("actor") == F.col("u")).groupBy(F.col("v").alias("actor")).agg(
                F.sum(F.col("step") * F.col("share")).alias("passed")
            )
            step = F.coalesce("passed", F.lit(0.0))
            state = state.join(passed, "actor", "left").select(
                "actor", step.alias("step"), (F.col("score") + step).alias("score"), (F.col("gain") + step).alias("gain"), "last_gain"
            )
        state = checkpointed(state)
        growth, part, to_come, total = state.agg(
            F.max(F.try_divide("gain", "last_gain")),
            F.max(F.col("gain") / F.col("score")),
            F.sum("step") * damping / (1 - damping) / F.min("score"),
            F.sum("score"),
        ).first()
        if growth is None or to_come <= most_error or (growth < 1 and part * growth / (1 - growth) <= most_error):
            return state.select(F.col("actor").alias("actor_name"), (F.col("score") / F.lit(total)).alias("score"))


def name_key(name: str) -> str:
    """What all spellings of an actor's name have in common: no accents, lower case, single blanks."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return _WHITE_SPACE.sub(" ", plain.lower()).strip(" ")


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.array([name_key(name) for name in batch.column("name").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("name"), batch.column("occurrences"), keys], ["name", "occurrences", "key"])


def resolve_actor_names(events: DataFrame) -> DataFrame:
    """Bring the spellings of each actor's name together under the most frequent one.

    Returns one row per distinct spelling in either actor column; names that are blank
    are left out.  Names are counted before they are normalised, so Python sees each
    spelling once, however many events name it.
    """
    names = events.select(F.explode(F.array("Actor1Name", "Actor2Name")).alias("name")).where("name IS NOT NULL")
    counted = names.groupBy("name").agg(F.count(F.lit(1)).alias("occurrences"))
    keyed = checkpointed(counted.mapInArrow(_keyed, "name string, occurrences long, key string").where("key <> ''"))
    actors = keyed.groupBy("key").agg(
        F.min_by("name", F.struct(-F.col("occurrences"), "name")).alias("actor_name"),
        F.sum("occurrences").alias("actor_occurrences"),
    )
    return keyed.join(actors, "key").select("name", "actor_name", "occurrences", "actor_occurrences")
