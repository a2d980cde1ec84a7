"""Grouped sanction reports.

The nine reports of the sanction analysis run over *sanction rows*: events whose
code description mentions sanctions (``sanctions_by_description``), with
measures parsed.  Each is one partial/final hash aggregation, so even a key that
holds a third of all rows is combined map-side before the shuffle.  Ordering is
part of each report and uses explicit tie-breaks so that output is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanctionlens.functions import derived
from sanctionlens.functions.parsing import parse_yyyymmdd
from sanctionlens.functions.sql_text import SANCTION_CODE_LIST, SANCTION_ROWS_CTE, sql_date, sql_double
from sanctionlens.operators.prepare import (
    cast_measures,
    for_actor_country,
    parse_event_date,
    sanctions_by_code,
    sanctions_by_description,
)
from sanctionlens.schema import (
    EVENT_COLUMNS,
    IMPOSE_CODES,
    REFUSE_CODES,
    SANCTION_CODES,
    THREATEN_CODES,
)


def sanction_rows(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Description-based sanction rows with parsed measures."""
    return sanctions_by_description(events, codes).transform(cast_measures)


def sanctions_by_location(rows: DataFrame) -> DataFrame:
    """Events per action location; null locations left out; count descending."""
    key = "ActionGeo_CountryCode"
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(key))
    )


def sanctions_by_year(rows: DataFrame) -> DataFrame:
    """Events per stored Year; a null year is its own row; year ascending."""
    return (
        rows.groupBy("Year")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("Year"))
    )


def tone_by_source_country(rows: DataFrame) -> DataFrame:
    """Mean tone per source country (null country kept); mean descending."""
    key = "Actor1CountryCode"
    return (
        rows.groupBy(key)
        .agg(F.avg("AvgTone").alias("AvgTone"))
        .orderBy(F.desc_nulls_last("AvgTone"), F.asc_nulls_first(key))
    )


def key_actors(rows: DataFrame) -> DataFrame:
    """Events per named source actor (exact text); count descending."""
    key = "Actor1Name"
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(key))
    )


def country_tone_by_year(rows: DataFrame, country: str = "RUS") -> DataFrame:
    """Mean tone per year of one source country's sanction rows; year ascending."""
    return (
        rows.transform(lambda df: for_actor_country(df, country))
        .groupBy("Year")
        .agg(F.avg("AvgTone").alias("AvgTone"))
        .orderBy(F.asc_nulls_first("Year"))
    )


def actor_pair_counts(rows: DataFrame) -> DataFrame:
    """Directed pairs of named, different actors; count descending."""
    a, b = F.col("Actor1Name"), F.col("Actor2Name")
    return (
        rows.filter(a.isNotNull() & b.isNotNull() & (a != b))
        .groupBy("Actor1Name", "Actor2Name")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "Actor1Name", "Actor2Name")
    )


def actor_pair_degrees(rows: DataFrame) -> DataFrame:
    """Per named actor in the directed pair network: distinct partners and events each way.

    Built from the pair counts (one row per directed pair), so each side is an
    aggregation over pairs, and the two sides meet in a join keyed by actor.
    """
    pairs = actor_pair_counts(rows)
    out_side = pairs.groupBy(F.col("Actor1Name").alias("actor")).agg(
        F.count(F.lit(1)).alias("out_partners"), F.sum("count").alias("out_events")
    )
    in_side = pairs.groupBy(F.col("Actor2Name").alias("actor")).agg(
        F.count(F.lit(1)).alias("in_partners"), F.sum("count").alias("in_events")
    )
    joined = out_side.join(in_side, on="actor", how="full")
    return joined.select(
        "actor",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("out_partners", "in_partners", "out_events", "in_events")],
    )


def quadclass_by_year(rows: DataFrame) -> DataFrame:
    """Long-form counts per (Year, QuadClass), nulls as groups; ordered by year."""
    return (
        rows.groupBy("Year", "QuadClass")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("Year"), F.asc_nulls_first("QuadClass"))
    )


def media_attention_by_code(rows: DataFrame) -> DataFrame:
    """Mean article count per event code; mean descending."""
    return (
        rows.groupBy("EventCode")
        .agg(F.avg("NumArticles").alias("AvgArticles"))
        .orderBy(F.desc_nulls_last("AvgArticles"), "EventCode")
    )


def goldstein_by_country(rows: DataFrame) -> DataFrame:
    """Mean Goldstein score per source country (null country kept); mean descending."""
    key = "Actor1CountryCode"
    return (
        rows.groupBy(key)
        .agg(F.avg("GoldsteinScale").alias("AvgGoldsteinScale"))
        .orderBy(F.desc_nulls_last("AvgGoldsteinScale"), F.asc_nulls_first(key))
    )


def top_k(report: DataFrame, by: str, keys: list[str], k: int = 20) -> DataFrame:
    """The first ``k`` rows of ``report`` by ``by`` descending, ties by ``keys``.

    Spark plans ``orderBy(...).limit(k)`` as a per-task top-k plus one final
    merge of at most k rows per task; ``rank`` is numbered on those k rows only.
    """
    order = [F.desc(by)] + [F.asc(c) for c in keys]
    leading = report.orderBy(*order).limit(k)
    ranked = leading.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast(T.IntegerType()).alias("rank"), *report.columns)


def top_sanction_locations(rows: DataFrame, k: int = 20) -> DataFrame:
    return top_k(sanctions_by_location(rows), "count", ["ActionGeo_CountryCode"], k)


def most_sanctioned_country(rows: DataFrame) -> DataFrame:
    """The action location with the most sanction rows (ties: smallest code)."""
    by_location = sanctions_by_location(rows)
    return by_location.orderBy(F.desc("count"), F.asc("ActionGeo_CountryCode")).limit(1)


# ------------------------------------------------------------------ the report suite

_SUITE_KEYS = [
    "ActionGeo_CountryCode",
    "Year",
    "Actor1CountryCode",
    "Actor1Name",
    "Actor2Name",
    "QuadClass",
    "EventCode",
]


def sanction_report_suite(rows: DataFrame, country: str = "RUS") -> DataFrame:
    """All nine reports from one scan and one shuffle, as a long table.

    One grouping-sets aggregation computes every report's groups together;
    the result is unpacked into (report, key1, key2, value) rows.
    """
    a1, a2 = F.col("Actor1Name"), F.col("Actor2Name")
    is_country = F.col("Actor1CountryCode") == F.lit(country)
    sets = [
        ["ActionGeo_CountryCode"],
        ["Year"],
        ["Actor1CountryCode"],
        ["Actor1Name"],
        ["Actor1Name", "Actor2Name"],
        ["Year", "QuadClass"],
        ["EventCode"],
    ]
    grouped = rows.select(
        *_SUITE_KEYS,
        "AvgTone",
        "NumArticles",
        "GoldsteinScale",
        is_country.alias("_in_country"),
        (a1.isNotNull() & a2.isNotNull() & (a1 != a2)).alias("_pair"),
    ).groupingSets(
        [[F.col(c) for c in s] for s in sets], *[F.col(c) for c in _SUITE_KEYS]
    ).agg(
        F.grouping_id(*[F.col(c) for c in _SUITE_KEYS]).alias("gid"),
        F.count(F.lit(1)).cast("double").alias("n"),
        F.avg("AvgTone").alias("tone"),
        F.avg("NumArticles").alias("articles"),
        F.avg("GoldsteinScale").alias("goldstein"),
        F.count_if(F.col("_in_country")).alias("country_rows"),
        F.avg(F.when(F.col("_in_country"), F.col("AvgTone"))).alias("country_tone"),
        F.count_if(F.col("_pair")).cast("double").alias("pair_rows"),
    )

    def gid(*cols: str) -> int:
        # grouping_id sets bit (n-1-i) for each key i that is NOT grouped.
        n = len(_SUITE_KEYS)
        return sum(1 << (n - 1 - i) for i, c in enumerate(_SUITE_KEYS) if c not in cols)

    def entry(report: str, set_cols: tuple[str, ...], key1, key2, value, keep=None):
        cond = F.col("gid") == gid(*set_cols)
        if keep is not None:
            cond = cond & keep
        return F.struct(
            F.lit(report).alias("report"),
            key1.cast("string").alias("key1"),
            (key2.cast("string") if key2 is not None else F.lit(None).cast("string")).alias("key2"),
            value.cast("double").alias("value"),
            cond.alias("_keep"),
        )

    c = F.col
    entries = [
        entry("by_location", ("ActionGeo_CountryCode",), c("ActionGeo_CountryCode"), None, c("n"),
              c("ActionGeo_CountryCode").isNotNull()),
        entry("by_year", ("Year",), c("Year"), None, c("n")),
        entry("tone_by_country", ("Actor1CountryCode",), c("Actor1CountryCode"), None, c("tone")),
        entry("key_actors", ("Actor1Name",), c("Actor1Name"), None, c("n"),
              c("Actor1Name").isNotNull()),
        entry("rus_tone_by_year", ("Year",), c("Year"), None, c("country_tone"),
              c("country_rows") > 0),
        entry("actor_pairs", ("Actor1Name", "Actor2Name"), c("Actor1Name"), c("Actor2Name"),
              c("pair_rows"), c("pair_rows") > 0),
        entry("quadclass_by_year", ("Year", "QuadClass"), c("Year"), c("QuadClass"), c("n")),
        entry("articles_by_code", ("EventCode",), c("EventCode"), None, c("articles")),
        entry("goldstein_by_country", ("Actor1CountryCode",), c("Actor1CountryCode"), None,
              c("goldstein")),
    ]
    # Each group row unpacks into the one or two reports it belongs to.
    unpacked = grouped.select(F.inline(F.array(*entries)))
    return unpacked.filter(F.col("_keep")).drop("_keep")


# ------------------------------------------------ profiles over sanction-code events


def country_sanction_profile(events: DataFrame) -> DataFrame:
    """Per target country: counts by kind, source countries, tone, score, date span."""
    code = F.col("EventCode")
    rows = (
        events.transform(sanctions_by_code)
        .filter(F.col("Actor2CountryCode").isNotNull())
        .transform(cast_measures)
        .transform(parse_event_date)
    )
    return rows.groupBy("Actor2CountryCode").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(code.isin(IMPOSE_CODES)).alias("imposed"),
        F.count_if(code.isin(THREATEN_CODES)).alias("threatened"),
        F.count_if(code.isin(REFUSE_CODES)).alias("refused"),
        F.countDistinct("Actor1CountryCode").alias("source_countries"),
        F.avg("AvgTone").alias("mean_tone"),
        F.avg("GoldsteinScale").alias("mean_goldstein"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    )


def monthly_sanction_trend(events: DataFrame) -> DataFrame:
    """Sanction-code events per (month, kind of action) with mean tone."""
    rows = (
        events.transform(sanctions_by_code)
        .transform(parse_event_date)
        .filter(F.col("Date").isNotNull())
        .transform(cast_measures)
    )
    return (
        rows.groupBy(
            F.trunc("Date", "month").alias("month"), derived.sanction_action().alias("action")
        )
        .agg(F.count(F.lit(1)).alias("events"), F.avg("AvgTone").alias("mean_tone"))
        .orderBy("month", "action")
    )


def sanction_code_mix_by_target(events: DataFrame) -> DataFrame:
    """One count column per sanction code and their total, per target country."""
    code = F.col("EventCode")
    counts = [F.count_if(code == c).alias(f"c{c}") for c in SANCTION_CODES]
    return (
        events.transform(sanctions_by_code)
        .groupBy("Actor2CountryCode")
        .agg(*counts, F.count(F.lit(1)).alias("total"))
    )


def sanction_dataset_shape(events: DataFrame) -> DataFrame:
    """Rows of the sanction-code subset and the width of the table it carries."""
    width = len(EVENT_COLUMNS) + 2  # the event columns plus Date and EventDescription
    return events.transform(sanctions_by_code).agg(
        F.count(F.lit(1)).alias("num_rows"), F.lit(width).cast("int").alias("num_columns")
    )


def event_lateness_by_day(events: DataFrame) -> DataFrame:
    """Per delivery day: how many events are same-day, within a week, older, future or undated."""
    rows = events.transform(parse_event_date).withColumn(
        "_lag", F.datediff(parse_yyyymmdd("DATEADDED"), F.col("Date"))
    )
    lag = F.col("_lag")
    return rows.groupBy("DATEADDED").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag == 0).alias("same_day"),
        F.count_if(lag.between(1, 7)).alias("within_week"),
        F.count_if(lag > 7).alias("older"),
        F.count_if(lag < 0).alias("future"),
        F.count_if(F.col("Date").isNull()).alias("no_date"),
    )


# ----------------------------------------------------- reference SQL of the reports
# Plain SQL over the tables coded_events and cameo_codes stating what each
# report returns; the tests run them in DuckDB and compare.

SANCTIONS_BY_LOCATION_SQL = SANCTION_ROWS_CTE + """
SELECT ActionGeo_CountryCode, count(*) AS count FROM s
WHERE ActionGeo_CountryCode IS NOT NULL GROUP BY ActionGeo_CountryCode
"""

SANCTIONS_BY_YEAR_SQL = SANCTION_ROWS_CTE + "SELECT Year, count(*) AS count FROM s GROUP BY Year"

TONE_BY_SOURCE_COUNTRY_SQL = SANCTION_ROWS_CTE + """
SELECT Actor1CountryCode, avg(AvgTone) AS AvgTone FROM s GROUP BY Actor1CountryCode
"""

KEY_ACTORS_SQL = SANCTION_ROWS_CTE + """
SELECT Actor1Name, count(*) AS count FROM s WHERE Actor1Name IS NOT NULL GROUP BY Actor1Name
"""

COUNTRY_TONE_BY_YEAR_SQL = SANCTION_ROWS_CTE + """
SELECT Year, avg(AvgTone) AS AvgTone FROM s WHERE Actor1CountryCode = 'RUS' GROUP BY Year
"""

ACTOR_PAIR_COUNTS_SQL = SANCTION_ROWS_CTE + """
SELECT Actor1Name, Actor2Name, count(*) AS count FROM s
WHERE Actor1Name IS NOT NULL AND Actor2Name IS NOT NULL AND Actor1Name <> Actor2Name
GROUP BY Actor1Name, Actor2Name
"""

ACTOR_PAIR_DEGREES_SQL = SANCTION_ROWS_CTE + """
, actor_pairs AS (
  SELECT Actor1Name, Actor2Name, count(*) AS n FROM s
  WHERE Actor1Name IS NOT NULL AND Actor2Name IS NOT NULL AND Actor1Name <> Actor2Name
  GROUP BY Actor1Name, Actor2Name
), o AS (SELECT Actor1Name AS actor, count(*) AS out_partners, sum(n) AS out_events FROM actor_pairs GROUP BY 1),
i AS (SELECT Actor2Name AS actor, count(*) AS in_partners, sum(n) AS in_events FROM actor_pairs GROUP BY 1)
SELECT coalesce(o.actor, i.actor) AS actor,
  CAST(coalesce(out_partners, 0) AS BIGINT) AS out_partners, CAST(coalesce(in_partners, 0) AS BIGINT) AS in_partners,
  CAST(coalesce(out_events, 0) AS BIGINT) AS out_events, CAST(coalesce(in_events, 0) AS BIGINT) AS in_events
FROM o FULL OUTER JOIN i ON o.actor = i.actor
"""

QUADCLASS_BY_YEAR_SQL = SANCTION_ROWS_CTE + """
SELECT Year, QuadClass, count(*) AS count FROM s GROUP BY Year, QuadClass
"""

MEDIA_ATTENTION_BY_CODE_SQL = SANCTION_ROWS_CTE + """
SELECT EventCode, avg(NumArticles) AS AvgArticles FROM s GROUP BY EventCode
"""

GOLDSTEIN_BY_COUNTRY_SQL = SANCTION_ROWS_CTE + """
SELECT Actor1CountryCode, avg(GoldsteinScale) AS AvgGoldsteinScale FROM s GROUP BY Actor1CountryCode
"""

TOP_SANCTION_LOCATIONS_SQL = SANCTION_ROWS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ActionGeo_CountryCode) AS INTEGER) AS rank,
       ActionGeo_CountryCode, count(*) AS count
FROM s WHERE ActionGeo_CountryCode IS NOT NULL GROUP BY ActionGeo_CountryCode
ORDER BY count DESC, ActionGeo_CountryCode LIMIT 20
"""

MOST_SANCTIONED_COUNTRY_SQL = SANCTION_ROWS_CTE + """
SELECT ActionGeo_CountryCode, count(*) AS count FROM s WHERE ActionGeo_CountryCode IS NOT NULL
GROUP BY ActionGeo_CountryCode ORDER BY count DESC, ActionGeo_CountryCode LIMIT 1
"""

SANCTION_CODE_MIX_BY_TARGET_SQL = f"""
SELECT Actor2CountryCode,
  count(*) FILTER (WHERE EventCode = '1312') AS c1312, count(*) FILTER (WHERE EventCode = '132') AS c132,
  count(*) FILTER (WHERE EventCode = '163') AS c163, count(*) FILTER (WHERE EventCode = '172') AS c172,
  count(*) FILTER (WHERE EventCode = '1241') AS c1241, count(*) FILTER (WHERE EventCode = '1244') AS c1244,
  count(*) AS total
FROM coded_events WHERE EventCode IN {SANCTION_CODE_LIST} GROUP BY Actor2CountryCode
"""

SANCTION_DATASET_SHAPE_SQL = f"""
SELECT count(*) AS num_rows, CAST(60 AS INTEGER) AS num_columns
FROM coded_events WHERE EventCode IN {SANCTION_CODE_LIST}
"""

COUNTRY_SANCTION_PROFILE_SQL = f"""
SELECT Actor2CountryCode, count(*) AS events,
  count(*) FILTER (WHERE EventCode IN ('163', '172')) AS imposed,
  count(*) FILTER (WHERE EventCode IN ('1312', '132')) AS threatened,
  count(*) FILTER (WHERE EventCode IN ('1241', '1244')) AS refused,
  count(DISTINCT Actor1CountryCode) AS source_countries,
  avg({sql_double('AvgTone')}) AS mean_tone, avg({sql_double('GoldsteinScale')}) AS mean_goldstein,
  min({sql_date('SQLDATE')}) AS first_date, max({sql_date('SQLDATE')}) AS last_date
FROM coded_events WHERE EventCode IN {SANCTION_CODE_LIST} AND Actor2CountryCode IS NOT NULL
GROUP BY Actor2CountryCode
"""

MONTHLY_SANCTION_TREND_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
  CASE WHEN EventCode IN ('1312', '132') THEN 'threaten' WHEN EventCode IN ('163', '172') THEN 'impose'
       ELSE 'refuse' END AS action,
  count(*) AS events, avg(tone) AS mean_tone
FROM (SELECT *, {sql_date('SQLDATE')} AS d, {sql_double('AvgTone')} AS tone FROM coded_events
      WHERE EventCode IN {SANCTION_CODE_LIST})
WHERE d IS NOT NULL GROUP BY 1, 2
"""

EVENT_LATENESS_BY_DAY_SQL = f"""
SELECT DATEADDED, count(*) AS rows,
  count(*) FILTER (WHERE lag = 0) AS same_day,
  count(*) FILTER (WHERE lag BETWEEN 1 AND 7) AS within_week,
  count(*) FILTER (WHERE lag > 7) AS older,
  count(*) FILTER (WHERE lag < 0) AS future,
  count(*) FILTER (WHERE d IS NULL) AS no_date
FROM (SELECT DATEADDED, {sql_date('SQLDATE')} AS d,
             date_diff('day', {sql_date('SQLDATE')}, {sql_date('DATEADDED')}) AS lag FROM coded_events)
GROUP BY DATEADDED
"""

SANCTION_REPORT_SUITE_SQL = SANCTION_ROWS_CTE + """
SELECT 'by_location' AS report, ActionGeo_CountryCode AS key1, NULL AS key2, CAST(count(*) AS DOUBLE) AS value
  FROM s WHERE ActionGeo_CountryCode IS NOT NULL GROUP BY 2
UNION ALL SELECT 'by_year', CAST(Year AS VARCHAR), NULL, count(*) FROM s GROUP BY Year
UNION ALL SELECT 'tone_by_country', Actor1CountryCode, NULL, avg(AvgTone) FROM s GROUP BY 2
UNION ALL SELECT 'key_actors', Actor1Name, NULL, count(*) FROM s WHERE Actor1Name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'rus_tone_by_year', CAST(Year AS VARCHAR), NULL, avg(AvgTone)
  FROM s WHERE Actor1CountryCode = 'RUS' GROUP BY Year
UNION ALL SELECT 'actor_pairs', Actor1Name, Actor2Name, count(*) FROM s
  WHERE Actor1Name IS NOT NULL AND Actor2Name IS NOT NULL AND Actor1Name <> Actor2Name GROUP BY 2, 3
UNION ALL SELECT 'quadclass_by_year', CAST(Year AS VARCHAR), CAST(QuadClass AS VARCHAR), count(*)
  FROM s GROUP BY Year, QuadClass
UNION ALL SELECT 'articles_by_code', EventCode, NULL, avg(NumArticles) FROM s GROUP BY 2
UNION ALL SELECT 'goldstein_by_country', Actor1CountryCode, NULL, avg(GoldsteinScale) FROM s GROUP BY 2
"""
