"""Find credentials in texts: known shapes first, then strings that look random.

Random-looking strings are found by Shannon entropy in a window that slides over
every long token.  The window keeps one count per character of the token's class
and updates them as characters enter and leave.  Tokens on an allow list, such
as plain words and numbers, are passed over.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretShape:
    """A pattern of credentials; matches are kept if the given group has ``least`` characters."""

    kind: str
    pattern: str
    group: str
    least: int


# In the order in which spans with the same start are listed.
SECRET_SHAPES = (
    SecretShape(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        8,
    ),
    SecretShape("access", r"AKIA[A-Z0-9]+", "", 16),
    SecretShape("hex", r"[0-9a-f]{32,}", "", 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """Tokens made of ``alphabet`` only are suspicious from ``threshold`` bits per character on."""

    alphabet: str
    threshold: float


_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Narrow classes first: a token belongs to the first class that holds all its characters.  The fewer
# characters a class has, the less entropy its random keys reach.  Hex with hyphens covers UUIDs.
CHARACTER_CLASSES = (
    CharacterClass(_DIGITS + "abcdef", 3.0),
    CharacterClass(_DIGITS + "ABCDEF", 3.0),
    CharacterClass(_DIGITS + "abcdef-", 3.0),
    CharacterClass(_DIGITS + "ABCDEF-", 3.0),
    CharacterClass(_DIGITS + _LETTERS, 3.6),
    CharacterClass(_DIGITS + _LETTERS.upper(), 3.4),
    CharacterClass(_DIGITS + _LETTERS + _LETTERS.upper() + "+/_=-", 3.8),
)
WINDOW = 20
# lower, Capitalised, camelCase or UPPER; keys of letters only mix their cases in other ways.
_WORD = r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*+|[A-Z]+)"
# Whole tokens that are never secrets: words joined by hyphens or slashes, numbers, ruled lines.
# Repeated groups are possessive, as Java would take stack space for every repetition otherwise.
ALLOWED_TOKENS = (rf"{_WORD}(?:[-_/=+]++{_WORD}?+)*+", r"[0-9]++(?:[-_/=+]++[0-9]*+)*+", r"[-_/=+]+")

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _placed_matches(text: Column, pattern: str, span: object) -> Column:
    """Fold the matches of ``pattern`` into spans.

    ``span(match, start)`` gives a struct of kind, start and end, or null to drop
    the match.  Positions come from the lengths of the matches and of the text
    between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    none = F.expr(f"cast(array() as {_SPANS})")

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + F.length(step["gap"])
        new = span(step["match"], start)
        return F.struct(
            (start + F.length(step["match"])).alias("at"),
            F.when(new.isNull(), acc["spans"]).otherwise(F.array_append(acc["spans"], new)).alias("spans"),
        )

    placed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])
    # Most texts hold no match; they are scanned once and not split.
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.cast("int").alias("start"), end.cast("int").alias("end"))


def shape_spans(text: Column, shape: SecretShape) -> Column:
    """Spans of one known shape: leftmost matches that do not overlap."""

    def span(match: Column, start: Column) -> Column:
        value = F.regexp_replace(match, shape.group, "") if shape.group else match
        return F.when(F.length(value) >= shape.least, _span(shape.kind, start, start + F.length(match)))

    return _placed_matches(text, shape.pattern, span)


def random_region(token: Column, characters: CharacterClass, window: int = WINDOW) -> Column:
    """``from, to`` of the part of ``token`` covered by windows of high entropy; zeros if there is none.

    With counts ``n`` of the characters in a window of ``w``, its entropy is
    ``log2 w - sum(n log2 n) / w``.  Only the sum is carried along: it changes by
    the terms of the character that enters and of the one that leaves.
    """
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(characters.alphabet), c))
    n_log_n = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    most = window * (math.log2(window) - characters.threshold)
    empty = F.struct(
        F.array_repeat(F.lit(0), len(characters.alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("at"),
        F.lit(0).alias("from"),
        F.lit(0).alias("to"),
        codes.alias("codes"),
    )

    def slide(acc: Column, entering: Column) -> Column:
        leaving = F.when(acc["at"] >= window, F.get(acc["codes"], acc["at"] - window)).otherwise(0)
        n_in = F.get(acc["counts"], entering - 1)
        n_out = F.when(leaving > 0, F.get(acc["counts"], leaving - 1)).otherwise(0)
        change = (
            F.when((leaving == entering), 0.0)
            .when(leaving > 0, F.get(n_log_n, n_in + 1) - F.get(n_log_n, n_in) - F.get(n_log_n, n_out) + F.get(n_log_n, n_out - 1))
            .otherwise(F.get(n_log_n, n_in + 1) - F.get(n_log_n, n_in))
        )
        total = acc["total"] + change
        counts = F.transform(
            acc["counts"], lambda n, i: n + (i == entering - 1).cast("int") - (i == leaving - 1).cast("int")
        )
        at = acc["at"] + 1
        random = (at >= window) & (total <= most)
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            at.alias("at"),
            F.when(random & (acc["to"] == 0), at - window).otherwise(acc["from"]).alias("from"),
            F.when(random, at).otherwise(acc["to"]).alias("to"),
            acc["codes"].alias("codes"),
        )

    return F.aggregate(
        codes, empty, slide, lambda acc: F.struct(acc["from"].alias("from"), acc["to"].alias("to"))
    )


def random_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWED_TOKENS,
    window: int = WINDOW,
) -> Column:
    """Spans of kind ``entropy``: the random-looking parts of long tokens that no allow pattern covers."""
    allow = "^(?:" + "|".join(allowed) + ")$" if allowed else r"^\b$"
    every = "A-Za-z0-9+/_=-"

    def span(token: Column, start: Column) -> Column:
        region = F.when(token.rlike(allow), None)
        for c in classes:
            members = "".join("\\" + x if x in "+/_=-" else x for x in c.alphabet)
            region = region.when(token.rlike(f"^[{members}]+$"), random_region(token, c, window))
        return F.when(region["to"] > 0, _span("entropy", start + region["from"], start + region["to"]))

    return _placed_matches(text, f"[{every}]{{{window},}}", span)


def find_secrets(documents: DataFrame, shapes: Sequence[SecretShape] = SECRET_SHAPES) -> DataFrame:
    """Return ``doc_id, shaped, random`` for every row of ``documents``.

    Both are arrays of ``kind, start, end`` (code points, end exclusive):
    ``shaped`` holds the known shapes ordered by start and then by the order of
    ``shapes``, ``random`` the high-entropy strings.  Spans of different kinds
    may overlap; redaction should cover their union.  Null and empty texts have
    no spans.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def ranked(shape: SecretShape, rank: int) -> Column:
        return F.transform(
            shape_spans(text, shape),
            lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x.alias("span")),
        )

    shaped = F.array_sort(F.flatten(F.array(*[ranked(s, rank) for rank, s in enumerate(shapes)])))
    return documents.select(
        "doc_id",
        F.transform(shaped, lambda x: x["span"]).alias("shaped"),
        random_spans(text).alias("random"),
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in every text of ``documents``."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    every = F.array_sort(
        F.transform(
            F.concat("shaped", "random"),
            lambda s: F.struct(
                s["start"],
                F.array_position(F.array(*[F.lit(x.kind) for x in SECRET_SHAPES], F.lit("entropy")), s["kind"]),
                s.alias("span"),
            ),
        )
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("shaped", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(s.kind).alias(f"n_{s.kind}") for s in SECRET_SHAPES],
        F.sha2(spans_text(F.col("shaped")), 256).alias("base_sha256"),
        spans_text(F.transform(every, lambda x: x["span"])).alias("spans"),
    )
