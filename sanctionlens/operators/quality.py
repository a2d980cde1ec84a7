"""Data-quality checks over the coded event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanctionlens.functions.parsing import parse_double, parse_yyyymmdd
from sanctionlens.functions.sql_text import sql_date, sql_double

_DIGITS_TRIMMED = r"^\s*[+-]?[0-9]+\s*$"
COUNT_COLUMNS = ["NumMentions", "NumSources", "NumArticles"]


def rule_violations(events: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted names of the file rules each row breaks."""
    root = F.col("EventRootCode")
    code = F.col("EventCode")
    score = parse_double("GoldsteinScale")
    bad_count = F.lit(False)
    for name in COUNT_COLUMNS:
        c = F.col(name)
        bad_count = bad_count | (c.isNotNull() & ~c.rlike(_DIGITS_TRIMMED))
    rules = {
        "bad_sqldate": parse_yyyymmdd("SQLDATE").isNull(),
        "null_event_code": code.isNull(),
        "bad_root_code": root.isNull() | ~root.rlike(_DIGITS_TRIMMED),
        "root_mismatch": root.isNotNull() & code.isNotNull() & (root != F.substring(code, 1, 2)),
        "bad_count": bad_count,
        "bad_score": F.col("GoldsteinScale").isNotNull()
        & (score.isNull() | ~score.between(-10.0, 10.0)),
        "bad_tone": F.col("AvgTone").isNotNull() & parse_double("AvgTone").isNull(),
    }
    names = [F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]
    return events.withColumn("reasons", F.array_compact(F.array(*names)))


def split_by_rules(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, unchanged; failing rows with their reasons)."""
    checked = rule_violations(events)
    failing = F.size("reasons") > 0
    passed = checked.filter(~failing).drop("reasons")
    quarantined = checked.filter(failing)
    return passed, quarantined


def validate_event_rows(events: DataFrame) -> DataFrame:
    """Failing rows as (GLOBALEVENTID, source_file, reasons)."""
    _, quarantined = split_by_rules(events)
    return quarantined.select("GLOBALEVENTID", "source_file", "reasons")


def repeated_event_report(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: rows, distinct versions, first and last add day.

    Versions are told apart by a digest of the whole row, so one pass shuffles an
    id, a digest and the counts instead of every column.  In the JSON text behind
    the digest a null field is missing and an empty one is not, so the two differ.
    """
    key = "GLOBALEVENTID"
    digest = F.sha2(F.to_json(F.struct(*events.columns)), 256)
    versions = events.groupBy(key, digest.alias("version")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("DATEADDED").alias("first_added"),
        F.max("DATEADDED").alias("last_added"),
    )
    per_id = versions.groupBy(key).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_added").alias("first_added"),
        F.max("last_added").alias("last_added"),
    )
    return per_id.filter(F.col("rows") > 1)


def unknown_event_codes(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Non-null event codes the lookup does not list, with use counts and add days."""
    used = (
        events.filter(F.col("EventCode").isNotNull())
        .groupBy("EventCode")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("DATEADDED").alias("first_added"),
            F.max("DATEADDED").alias("last_added"),
        )
    )
    known = codes.select("EventCode").distinct()
    return used.join(known, on="EventCode", how="left_anti")


# ------------------------------------------------------------- reference SQL

UNKNOWN_EVENT_CODES_SQL = """
SELECT EventCode, count(*) AS events, min(DATEADDED) AS first_added, max(DATEADDED) AS last_added
FROM coded_events
WHERE EventCode IS NOT NULL AND EventCode NOT IN (SELECT EventCode FROM cameo_codes)
GROUP BY EventCode
"""

REPEATED_EVENT_REPORT_SQL = """
SELECT a.GLOBALEVENTID, a.rows, v.versions, a.first_added, a.last_added
FROM (SELECT GLOBALEVENTID, count(*) AS rows, min(DATEADDED) AS first_added, max(DATEADDED) AS last_added
      FROM coded_events GROUP BY GLOBALEVENTID HAVING count(*) > 1) a
JOIN (SELECT GLOBALEVENTID, count(*) AS versions FROM (SELECT DISTINCT * FROM coded_events)
      GROUP BY GLOBALEVENTID) v ON a.GLOBALEVENTID = v.GLOBALEVENTID
"""

_DIGITS_SQL = r"'^\s*[+-]?[0-9]+\s*$'"

VALIDATE_EVENT_ROWS_SQL = f"""
SELECT GLOBALEVENTID, source_file, reasons FROM (
  SELECT GLOBALEVENTID, source_file, list_sort(list_filter([
    CASE WHEN {sql_date('SQLDATE')} IS NULL THEN 'bad_sqldate' END,
    CASE WHEN EventCode IS NULL THEN 'null_event_code' END,
    CASE WHEN EventRootCode IS NULL OR NOT regexp_matches(EventRootCode, {_DIGITS_SQL}) THEN 'bad_root_code' END,
    CASE WHEN EventRootCode IS NOT NULL AND EventCode IS NOT NULL AND EventRootCode <> substr(EventCode, 1, 2)
         THEN 'root_mismatch' END,
    CASE WHEN (NumMentions IS NOT NULL AND NOT regexp_matches(NumMentions, {_DIGITS_SQL}))
           OR (NumSources IS NOT NULL AND NOT regexp_matches(NumSources, {_DIGITS_SQL}))
           OR (NumArticles IS NOT NULL AND NOT regexp_matches(NumArticles, {_DIGITS_SQL})) THEN 'bad_count' END,
    CASE WHEN GoldsteinScale IS NOT NULL AND coalesce({sql_double('GoldsteinScale')} NOT BETWEEN -10 AND 10, true)
         THEN 'bad_score' END,
    CASE WHEN AvgTone IS NOT NULL AND {sql_double('AvgTone')} IS NULL THEN 'bad_tone' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM coded_events
) WHERE len(reasons) > 0
"""
