"""Typing, enrichment and row selection over the coded event table.

Every function maps a DataFrame to a DataFrame and composes with
``DataFrame.transform``.  Measures arrive as raw text; ``cast_measures`` turns
them into numbers without ever failing on bad text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanctionlens.functions import derived
from sanctionlens.functions.parsing import parse_double, parse_int, parse_yyyymmdd
from sanctionlens.functions.sql_text import SANCTION_CODE_LIST, sql_date, sql_double, sql_int
from sanctionlens.schema import (
    DOUBLE_MEASURES,
    FEATURES,
    INT_MEASURES,
    LOOKUP_HEADER_CODE,
    SANCTION_CODES,
    SANCTION_TERM,
)


# --------------------------------------------------------------------------- typing


def cast_measures(events: DataFrame) -> DataFrame:
    """Parse score, tone, the three counts and the root code from text."""
    parsed = {m: parse_int(m) for m in INT_MEASURES}
    parsed.update({m: parse_double(m) for m in DOUBLE_MEASURES})
    return events.withColumns(parsed)


def parse_event_date(events: DataFrame) -> DataFrame:
    """Add ``Date``: SQLDATE read as yyyyMMdd, null when not a real date."""
    return events.withColumn("Date", parse_yyyymmdd("SQLDATE"))


# ------------------------------------------------------------------------ the lookup


def code_pairs(codes: DataFrame) -> DataFrame:
    """Distinct (EventCode, EventDescription) pairs of the raw lookup."""
    return codes.select("EventCode", "EventDescription").distinct()


def load_code_lookup(codes: DataFrame) -> DataFrame:
    """Clean lookup: distinct pairs without the repeated header line.

    Codes stay text exactly as given; a code listed with two different
    descriptions keeps both rows.
    """
    header = F.col("EventCode").eqNullSafe(F.lit(LOOKUP_HEADER_CODE))
    return code_pairs(codes).filter(~header)


def sanction_code_pairs(codes: DataFrame, term: str = SANCTION_TERM) -> DataFrame:
    """Lookup pairs whose description contains ``term`` (case-sensitive)."""
    return code_pairs(codes).filter(F.col("EventDescription").contains(term))


def enrich_with_descriptions(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Left-join each event to the lookup on exact EventCode text.

    Unknown and null codes keep a null description; a code with k distinct
    descriptions gives k rows.  Spark broadcasts the lookup as long as its files
    are small, so the event side is not shuffled.
    """
    joined = events.join(code_pairs(codes), on="EventCode", how="left")
    return joined.select(*events.columns, "EventDescription")


# -------------------------------------------------------------------- row selection


def sanctions_by_description(
    events: DataFrame, codes: DataFrame, term: str = SANCTION_TERM
) -> DataFrame:
    """The reports' sanction events: codes whose description mentions ``term``.

    An inner join with the matching lookup pairs, so an event counts once per
    matching pair and events with unknown or null codes drop out.
    """
    joined = events.join(sanction_code_pairs(codes, term), on="EventCode", how="inner")
    return joined.select(*events.columns, "EventDescription")


def sanctions_by_code(events: DataFrame, codes: list[str] = SANCTION_CODES) -> DataFrame:
    """The model's sanction events: one of the six sanction codes, exact text."""
    return events.filter(derived.is_sanction_code("EventCode", codes))


def with_both_countries(events: DataFrame) -> DataFrame:
    """Events whose source and target actors both have a country (may be equal)."""
    return events.filter(
        F.col("Actor1CountryCode").isNotNull() & F.col("Actor2CountryCode").isNotNull()
    )


def for_actor_country(events: DataFrame, country: str) -> DataFrame:
    """Events whose source actor's country equals ``country`` exactly."""
    return events.filter(F.col("Actor1CountryCode") == F.lit(country))


MODEL_ROW_COLUMNS = [
    "GLOBALEVENTID",
    "DATEADDED",
    "Date",
    "EventRootCode",
    "QuadClass",
    "NumMentions",
    "NumSources",
    "NumArticles",
    "AvgTone",
    "EventCode",
    "GoldsteinScale",
]


def labelled_model_rows(events: DataFrame) -> DataFrame:
    """Sanction-code events with both countries and a label, typed for the model.

    The code and country filters run on the raw columns, so they reach the
    Parquet scan before any parsing.  A zero label is kept.
    """
    rows = (
        events.transform(sanctions_by_code)
        .transform(with_both_countries)
        .transform(cast_measures)
        .transform(parse_event_date)
    )
    return rows.select(*MODEL_ROW_COLUMNS).filter(F.col("GoldsteinScale").isNotNull())


def add_model_features(rows: DataFrame) -> DataFrame:
    """Add the five derived feature columns to typed event rows."""
    return rows.withColumns(
        {
            "SanctionActionImpose": derived.sanction_impose_flag(),
            "SanctionActionThreaten": derived.sanction_threaten_flag(),
            "TotalMediaCoverage": derived.total_media_coverage(),
            "VerbalConflict": derived.verbal_conflict_flag(),
            "MaterialConflict": derived.material_conflict_flag(),
        }
    )


def model_rows(events: DataFrame) -> DataFrame:
    """Labelled model rows whose ten features are all present, with features added."""
    rows = labelled_model_rows(events).transform(add_model_features)
    complete = F.lit(True)
    for name in FEATURES:
        complete = complete & F.col(name).isNotNull()
    return rows.filter(complete)


# ------------------------------------------------------------- reference SQL
# Plain SQL over the raw tables stating what each selection returns; the tests
# run them in DuckDB and compare with the DataFrame results.

CAST_MEASURES_SQL = f"""
SELECT GLOBALEVENTID, DATEADDED, {sql_double('GoldsteinScale')} AS GoldsteinScale,
  {sql_double('AvgTone')} AS AvgTone, {sql_int('NumMentions')} AS NumMentions,
  {sql_int('NumSources')} AS NumSources, {sql_int('NumArticles')} AS NumArticles,
  {sql_int('EventRootCode')} AS EventRootCode
FROM coded_events
"""

PARSE_EVENT_DATE_SQL = f"SELECT GLOBALEVENTID, DATEADDED, SQLDATE, {sql_date('SQLDATE')} AS Date FROM coded_events"

SANCTIONS_BY_CODE_SQL = f"""
SELECT GLOBALEVENTID, DATEADDED, EventCode FROM coded_events WHERE EventCode IN {SANCTION_CODE_LIST}
"""

SANCTIONS_BY_DESCRIPTION_SQL = """
SELECT e.GLOBALEVENTID, e.DATEADDED, e.EventCode, p.EventDescription
FROM coded_events e JOIN (SELECT DISTINCT EventCode, EventDescription FROM cameo_codes
                          WHERE contains(EventDescription, 'sanction')) p ON e.EventCode = p.EventCode
"""

WITH_BOTH_COUNTRIES_SQL = """
SELECT GLOBALEVENTID, DATEADDED, Actor1CountryCode, Actor2CountryCode FROM coded_events
WHERE Actor1CountryCode IS NOT NULL AND Actor2CountryCode IS NOT NULL
"""

ACTOR_COUNTRY_EVENTS_SQL = """
SELECT GLOBALEVENTID, DATEADDED, Year, AvgTone FROM coded_events WHERE Actor1CountryCode = 'RUS'
"""

LOAD_CODE_LOOKUP_SQL = """
SELECT DISTINCT EventCode, EventDescription FROM cameo_codes WHERE EventCode <> 'EventCode'
"""

SANCTION_ACTION_FLAGS_SQL = """
SELECT GLOBALEVENTID, DATEADDED, EventCode,
  CASE WHEN EventCode IN ('163', '172') THEN 1 ELSE 0 END AS SanctionActionImpose,
  CASE WHEN EventCode IN ('1312', '132') THEN 1 ELSE 0 END AS SanctionActionThreaten
FROM coded_events
"""

TOTAL_MEDIA_COVERAGE_SQL = f"""
SELECT GLOBALEVENTID, DATEADDED,
  CAST({sql_int('NumMentions')} AS BIGINT) + {sql_int('NumSources')} + {sql_int('NumArticles')}
    AS TotalMediaCoverage
FROM coded_events
"""

CONFLICT_FLAGS_SQL = """
SELECT GLOBALEVENTID, DATEADDED, QuadClass,
  CASE WHEN QuadClass = 3 THEN 1 ELSE 0 END AS VerbalConflict,
  CASE WHEN QuadClass = 4 THEN 1 ELSE 0 END AS MaterialConflict
FROM coded_events
"""

LABELLED_MODEL_ROWS_SQL = f"""
SELECT * FROM (
  SELECT GLOBALEVENTID, DATEADDED, {sql_date('SQLDATE')} AS Date, {sql_int('EventRootCode')} AS EventRootCode,
    QuadClass, {sql_int('NumMentions')} AS NumMentions, {sql_int('NumSources')} AS NumSources,
    {sql_int('NumArticles')} AS NumArticles, {sql_double('AvgTone')} AS AvgTone, EventCode,
    {sql_double('GoldsteinScale')} AS GoldsteinScale
  FROM coded_events
  WHERE EventCode IN {SANCTION_CODE_LIST} AND Actor1CountryCode IS NOT NULL AND Actor2CountryCode IS NOT NULL
) WHERE GoldsteinScale IS NOT NULL
"""

# Model rows: labelled rows whose ten features are all present.
MODEL_ROWS_CTE = f"""
WITH m AS (
  SELECT * FROM ({LABELLED_MODEL_ROWS_SQL})
  WHERE EventRootCode IS NOT NULL AND NumMentions IS NOT NULL AND NumSources IS NOT NULL
    AND NumArticles IS NOT NULL AND AvgTone IS NOT NULL
)
"""

ENRICH_WITH_DESCRIPTIONS_SQL = """
SELECT e.*, p.EventDescription
FROM coded_events e LEFT JOIN (SELECT DISTINCT EventCode, EventDescription FROM cameo_codes) p
  ON e.EventCode = p.EventCode
"""
