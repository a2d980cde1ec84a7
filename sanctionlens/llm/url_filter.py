"""Allow and block lists for web addresses.

Each address is expanded into the host suffixes and path prefixes that some
rule could have, and these expressions are joined to the rules on a short hash
prefix.  The full digests then confirm the match, and the longest rule decides.
The work per address depends on the shapes of the rules, not on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanctionlens.llm.text import ascii_lower

_PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``host``, ``path``
    and ``action`` (``allow`` or ``block``).  A rule fits its host and all
    subdomains when the address's path starts with the rule's path.  The longest
    fitting rule wins; between rules of equal length the longer host does, and
    ``block`` beats ``allow``.  Addresses without a rule get a null ``rule`` and
    the ``default`` verdict, as do null addresses and those without ``://``.
    Rules with a null field are ignored.  Other columns are not carried along.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = (
        rules.select("host", "path", "action")
        .dropna()
        .select(
            F.concat("host", "path").alias("rule"),
            F.length("host").alias("host_length"),
            F.size(F.split("host", r"\.")).alias("labels"),
            F.length("path").alias("path_length"),
            (F.col("action") == "block").alias("blocks"),
        )
        .withColumn("digest", F.sha2("rule", 256))
        .withColumn("short", F.left("digest", F.lit(_PREFIX_HEX_DIGITS)))
    )
    # One row: the shapes that occur, at most as many as the longest rule has characters.
    shapes = rules.agg(F.collect_set("labels").alias("labels"), F.collect_set("path_length").alias("lengths")).first()

    expressions = [
        F.when(
            (F.size(F.split("host", r"\.")) >= n_labels) & (F.length("path") >= length),
            F.concat(F.substring_index("host", ".", -n_labels), F.left("path", F.lit(length))),
        )
        for n_labels in sorted(shapes["labels"])
        for length in sorted(shapes["lengths"])
    ]
    if not expressions:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    expanded = (
        judged.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.array_compact(F.array(*expressions))).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("short", F.left("digest", F.lit(_PREFIX_HEX_DIGITS)))
    )
    winners = (
        expanded.join(rules.withColumnRenamed("digest", "rule_digest"), "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "blocks", "rule")).alias("winner"))
    )
    return judged.join(winners, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("winner.rule").alias("rule"),
        F.when(F.col("winner").isNull(), default)
        .when(F.col("winner.blocks"), "block")
        .otherwise("allow")
        .alias("verdict"),
    )
