"""Quality filtering by an ordered list of learned, readable rules.

Fixed rules reject texts that are too short or mostly repetition.  What passes
them is judged by a decision list learned from labelled documents by sequential
covering: a rule is a conjunction of thresholds on text statistics, grown one
condition at a time on one part of the labelled rows, pruned on the other, and
kept only if nearly all it rejects is bad.  The rows it covers are set aside and
the next rule is learned from the rest.  The list becomes one Spark conditional
expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanctionlens.llm.text import words
from sanctionlens.workspace import checkpointed

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# What the learned rules look at, as SQL over the statistics below.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "word_length": "word_chars / n_words",
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Count words, symbols and repetitions of every text.

    Returns ``doc_id, n_words, word_chars`` (code points in words), ``n_symbols,
    n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words inside three-word windows that occur at
    least twice).  Null and blank texts count 0 everywhere.  Other columns are
    ignored.  Every step is a projection, so no text is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
    )
    windows = split.select(
        "doc_id",
        "n_symbols",
        "word_chars",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
        ).alias("windows"),
    )
    # Equal windows become neighbours; texts without any need no sorting.
    ordered = windows.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    repeated = F.filter(
        "windows",
        lambda w, i: w["hash"].eqNullSafe(F.get("windows", i - 1)["hash"])
        | w["hash"].eqNullSafe(F.get("windows", i + 1)["hash"]),
    )
    starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(at - acc["last"], F.lit(3))).alias("n")),
        lambda acc: acc["n"],
    )
    return ordered.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def fails_fixed_rules() -> Column:
    """Whether a text is too short or mostly repeats itself, from its statistics."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects a text."""

    conditions: tuple[Condition, ...]

    def sql(self) -> str:
        return " AND ".join(c.sql() for c in self.conditions)


def _foil_gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], bad_before: int, good_before: int) -> Condition | None:
    """The condition of the highest gain, found from one histogram per feature.

    The histograms have one row per feature and cut, however many rows there
    are.  The threshold is put midway between the values on either side.
    """

    def binned(name: str) -> Column:
        below = F.filter(F.array(*[F.lit(c) for c in cuts[name]]), lambda c: c < F.col(name))
        return F.struct(F.lit(name).alias("feature"), F.size(below).alias("bin"), F.col(name).alias("value"))

    counted = (
        rows.select("bad", F.explode(F.array(*map(binned, cuts))).alias("b"))
        .groupBy("b.feature", "b.bin")
        .agg(
            F.count_if("bad").alias("bad"),
            F.count_if(~F.col("bad")).alias("good"),
            F.min("b.value").alias("low"),
            F.max("b.value").alias("high"),
        )
        .orderBy("feature", "bin")
        .collect()
    )
    best, best_gain = None, 0.0
    for name in cuts:
        bins_of = [r for r in counted if r["feature"] == name]
        bad = good = 0
        for below, over in zip(bins_of, bins_of[1:]):
            bad, good = bad + below["bad"], good + below["good"]
            threshold = (below["high"] + over["low"]) / 2
            for above, covered in ((False, (bad, good)), (True, (bad_before - bad, good_before - good))):
                gain = _foil_gain(*covered, bad_before, good_before)
                if gain > best_gain:
                    best, best_gain = Condition(name, above, threshold), gain
    return best


def _covered(rows: DataFrame, rules: list[Rule]) -> list[tuple[int, int]]:
    """Bad and good rows that each rule covers, in one pass."""
    counts = [F.count_if(F.expr(f"({r.sql()}) AND {which}")) for r in rules for which in ("bad", "NOT bad")]
    found = rows.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)]).first()
    return list(zip(found[::2], found[1::2]))


def learn_rules(
    labelled: DataFrame, min_precision: float = 0.95, max_rules: int = 8, max_conditions: int = 3, n_cuts: int = 16
) -> list[Rule]:
    """Learn an ordered list of rejecting rules from all labelled rows.

    ``labelled`` needs ``doc_id``, boolean ``bad`` and the columns of
    ``FEATURES``.  Two thirds of the rows, chosen by a hash of ``doc_id``, grow the
    rules and one third prunes them.  A rule must be right in ``min_precision`` of
    the rows it covers in either part.  Without bad or without good rows the list
    is empty.  The driver sees counts and cut points only.
    """
    rows = checkpointed(
        labelled.select("bad", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prunes")).dropna()
    )
    quantiles = [i / n_cuts for i in range(n_cuts + 1)]
    at = rows.groupBy("bad").agg(*[F.percentile_approx(f, quantiles, 1000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({value for row in at for value in row[f]}) for f in FEATURES}
    everything = Rule((Condition("word_length", True, -1.0),))
    rules: list[Rule] = []
    while len(rules) < max_rules:
        rest = rows.where(" AND ".join(["true", *[f"NOT ({r.sql()})" for r in rules]]))
        growing, pruning = rest.where("NOT prunes"), rest.where("prunes")
        bad, good = _covered(growing, [everything])[0]
        conditions: list[Condition] = []
        while bad and good and len(conditions) < max_conditions:
            condition = _best_condition(growing, cuts, bad, good)
            if condition is None:
                break
            conditions.append(condition)
            growing = growing.where(condition.sql())
            bad, good = _covered(growing, [everything])[0]
        if not conditions:
            break
        # Leave off last conditions that do not help on rows the rule was not grown on.
        prefixes = [Rule(tuple(conditions[:n])) for n in range(1, len(conditions) + 1)]
        on_pruning, on_growing = _covered(pruning, prefixes), _covered(rest.where("NOT prunes"), prefixes)

        def worth(n: int) -> float:
            bad, good = on_pruning[n]
            return (bad - good) / (bad + good) if bad + good else -1.0

        chosen = max(range(len(prefixes)), key=worth)
        if any(bad < min_precision * max(bad + good, 1) for bad, good in (on_pruning[chosen], on_growing[chosen])):
            break
        rules.append(prefixes[chosen])
    return rules


def keeps(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression: false at the first rule that fits, else true."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(F.expr(rule.sql()), False)
    return verdict.otherwise(True)


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every row of ``documents``: its statistics, ``base_failed`` and ``kept``.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``quality`` (0 bad, 1 good, null ignored).  ``base_failed`` says that a fixed
    rule rejects the text, and ``kept`` that neither these nor the learned rules
    do.  Without usable labels only the fixed rules count.
    """
    features = {name: F.coalesce(F.expr(f"try_divide({x.replace(' / ', ', ')})"), F.lit(0.0)) for name, x in FEATURES.items()}
    judged = checkpointed(text_statistics(documents)).withColumn("base_failed", fails_fixed_rules()).withColumns(features)
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(judged.where("NOT base_failed").join(known, "doc_id"))
    return judged.withColumn("kept", ~F.col("base_failed") & keeps(rules)).drop(*FEATURES)


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``documents`` that ``judge_quality`` keeps; rows that share a ``doc_id`` stay or go together."""
    kept = judge_quality(documents, labels).where("kept").select(F.col("doc_id").alias("kept_doc_id")).distinct()
    return documents.join(kept, F.expr("doc_id <=> kept_doc_id"), "left_semi")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents`` by rules learned from ``labels``."""
    judged = judge_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
