"""Sanction history per target country: previous sanction code and first-event flag.

The natural plan, ``lag(...) OVER (PARTITION BY Actor2CountryCode ORDER BY ...)``,
sends every event of one target to one task; a third of all rows have a null
target, and a few countries dominate the rest.  Here the window is partitioned
by (target, Date, id block) instead, where an id block is a range of 2^20
consecutive event ids, so a window partition never holds more than one block of
one target's events of one day, however hot the target or the day.  A small
summary with one row per (target, Date, block), windowed per target, carries the
last code of the preceding block into each block as a marker row that sorts
before the block's events, so ``lag`` across block boundaries needs no join.

Rows are ordered by Date (nulls first), GLOBALEVENTID, DATEADDED and then
EventCode; rows equal in the first three are interchangeable, the code only
makes the choice among them consistent.  The block is a function of the id, so
ordering by (Date, block, id) is ordering by (Date, id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanctionlens.operators.multiplicity import COPIES, collapse_copies, expand_copies
from sanctionlens.operators.prepare import parse_event_date, sanctions_by_code
from sanctionlens.operators.ranking import with_global_position
from sanctionlens.workspace import checkpointed
from sanctionlens.functions.sql_text import SANCTION_CODE_LIST, sql_date
from sanctionlens.schema import IMPOSE_CODES, REFUSE_CODES, THREATEN_CODES

TARGET = "Actor2CountryCode"
HISTORY_COLUMNS = ["GLOBALEVENTID", "DATEADDED", TARGET, "Date", "EventCode"]


def sanction_history_rows(events: DataFrame) -> DataFrame:
    """All sanction-code events (before any country filter), narrowed and dated."""
    return (
        events.transform(sanctions_by_code)
        .transform(parse_event_date)
        .select(*HISTORY_COLUMNS)
    )


# Event ids per window block: 2^20 consecutive ids.
ID_BLOCK_BITS = 20


def with_sanction_history(rows: DataFrame, id_block_bits: int = ID_BLOCK_BITS) -> DataFrame:
    """Add ``PreviousSanction`` and ``HadPreviousSanction`` to sanction rows.

    ``rows`` must carry GLOBALEVENTID, DATEADDED, Actor2CountryCode, Date and a
    non-null EventCode; other columns pass through.  Identical rows are
    collapsed to one row with a count before the window (so even a huge group
    of copies is one row there) and expanded afterwards: the first copy takes
    the computed values, the others follow it directly, so their previous code
    is their own and their flag is 1.
    """
    distinct = collapse_copies(rows)
    flagged = _history_of_distinct_rows(distinct, id_block_bits)
    first = F.struct(
        F.lit(1).cast("long").alias(COPIES),
        F.col("PreviousSanction").alias("PreviousSanction"),
        F.col("HadPreviousSanction").alias("HadPreviousSanction"),
    )
    others = F.when(
        F.col(COPIES) > 1,
        F.struct(
            (F.col(COPIES) - 1).alias(COPIES),
            F.col("EventCode").alias("PreviousSanction"),
            F.lit(1).alias("HadPreviousSanction"),
        ),
    )
    passthrough = [c for c in rows.columns]
    # Stored once, so expanding small and large counts reads the windowed rows
    # instead of computing the window twice.
    parts = checkpointed(flagged.select(*passthrough, F.inline(F.array_compact(F.array(first, others)))))
    return expand_copies(parts).select(*passthrough, "PreviousSanction", "HadPreviousSanction")


def _history_of_distinct_rows(rows: DataFrame, id_block_bits: int) -> DataFrame:
    blocked = rows.withColumn("_block", F.shiftright("GLOBALEVENTID", id_block_bits))
    order_key = F.struct("GLOBALEVENTID", "DATEADDED", "EventCode")
    blocks = blocked.groupBy(TARGET, "Date", "_block").agg(
        F.max_by("EventCode", order_key).alias("_last")
    )
    # The last code before each block: from the block before it in the same month, or carried
    # over from earlier months. Only the latter looks at a target as a whole, a row a month.
    blocks = blocks.withColumn("_month", F.trunc("Date", "month"))
    in_month = Window.partitionBy(TARGET, "_month").orderBy(F.asc_nulls_first("Date"), "_block")
    blocks = blocks.withColumns({"_before": F.lag("_last").over(in_month), "_place": F.row_number().over(in_month)})
    by_month = Window.partitionBy(TARGET).orderBy(F.asc_nulls_first("_month"))
    carried = (
        blocks.groupBy(TARGET, "_month")
        .agg(F.max_by("_last", "_place").alias("_month_last"))
        .select(
            F.col(TARGET).alias("_target"), F.col("_month").alias("_in"), F.lag("_month_last").over(by_month).alias("_carried")
        )
    )
    opens_month = (F.col("_place") == 1) & F.col(TARGET).eqNullSafe(F.col("_target")) & F.col("_month").eqNullSafe(F.col("_in"))
    markers = (
        blocks.join(carried, opens_month, "left")
        .select(TARGET, "Date", "_block", F.coalesce("_before", "_carried").alias("EventCode"))
        .filter(F.col("EventCode").isNotNull())
        .withColumn("_marker", F.lit(True))
    )
    events = blocked.withColumn("_marker", F.lit(False))
    combined = events.unionByName(markers, allowMissingColumns=True)
    per_block = Window.partitionBy(TARGET, "Date", "_block").orderBy(
        F.desc("_marker"), "GLOBALEVENTID", "DATEADDED", "EventCode"
    )
    previous = F.lag("EventCode").over(per_block)
    flagged = combined.withColumns(
        {
            "PreviousSanction": previous,
            "HadPreviousSanction": F.when(previous.isNotNull(), 1).otherwise(0),
        }
    )
    return flagged.filter(~F.col("_marker")).drop("_marker", "_block")


def previous_sanction(events: DataFrame) -> DataFrame:
    """Each sanction event with the code of the previous one against its target."""
    return with_sanction_history(sanction_history_rows(events)).select(
        *HISTORY_COLUMNS, "PreviousSanction"
    )


def had_previous_sanction(events: DataFrame) -> DataFrame:
    """Each sanction event flagged 1 if its target had an earlier sanction event."""
    return with_sanction_history(sanction_history_rows(events)).select(
        *HISTORY_COLUMNS, "HadPreviousSanction"
    )


def event_timeline(rows: DataFrame, by_target: bool = True) -> DataFrame:
    """Rows numbered by ``position`` in (target,) Date, id, added order, nulls first."""
    order = [F.asc_nulls_first(TARGET)] if by_target else []
    order += [F.asc_nulls_first("Date"), F.asc("GLOBALEVENTID"), F.asc("DATEADDED")]
    return with_global_position(rows, order, "position")


def sanction_timeline(events: DataFrame, by_target: bool = True) -> DataFrame:
    """Sanction events numbered in (target, Date, id, added) order, nulls first."""
    positioned = event_timeline(sanction_history_rows(events), by_target)
    return positioned.select("position", *HISTORY_COLUMNS)


# ------------------------------------------------------------- reference SQL
# The history stated with one window per target country, for checking in DuckDB.

_HISTORY_SQL = f"""
SELECT GLOBALEVENTID, DATEADDED, Actor2CountryCode, {sql_date('SQLDATE')} AS Date, EventCode
FROM coded_events WHERE EventCode IN {SANCTION_CODE_LIST}
"""

PREVIOUS_SANCTION_SQL = f"""
SELECT *, lag(EventCode) OVER (PARTITION BY Actor2CountryCode
                               ORDER BY Date NULLS FIRST, GLOBALEVENTID, DATEADDED) AS PreviousSanction
FROM ({_HISTORY_SQL})
"""

HAD_PREVIOUS_SANCTION_SQL = f"""
SELECT *, CASE WHEN row_number() OVER (PARTITION BY Actor2CountryCode
                                       ORDER BY Date NULLS FIRST, GLOBALEVENTID, DATEADDED) = 1
               THEN 0 ELSE 1 END AS HadPreviousSanction
FROM ({_HISTORY_SQL})
"""

SANCTION_TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY Actor2CountryCode NULLS FIRST, Date NULLS FIRST, GLOBALEVENTID, DATEADDED)
         AS position, *
FROM ({_HISTORY_SQL})
"""


def sanction_escalations_by_target(events: DataFrame) -> DataFrame:
    """Per named target country: sanction events and how often one kind followed another.

    ``escalations`` counts impositions whose previous sanction against the same
    target was a threat; ``repeat_impositions`` impositions after an imposition;
    ``refusals_after_imposition`` refusals to ease after an imposition.  Built on
    the block-partitioned history, so no target is gathered in one task.
    """
    flagged = with_sanction_history(sanction_history_rows(events)).filter(F.col(TARGET).isNotNull())
    prev, code = F.col("PreviousSanction"), F.col("EventCode")
    return flagged.groupBy(TARGET).agg(
        F.count(F.lit(1)).alias("sanction_events"),
        F.count_if(prev.isin(THREATEN_CODES) & code.isin(IMPOSE_CODES)).alias("escalations"),
        F.count_if(prev.isin(IMPOSE_CODES) & code.isin(IMPOSE_CODES)).alias("repeat_impositions"),
        F.count_if(prev.isin(IMPOSE_CODES) & code.isin(REFUSE_CODES)).alias("refusals_after_imposition"),
    )


def target_sanction_streaks(events: DataFrame) -> DataFrame:
    """Per named target country: days with sanction events and the longest run of consecutive days.

    Days are first reduced to distinct (target, Date) pairs, so each target's
    window holds at most one row per calendar day.
    """
    days = (
        sanction_history_rows(events)
        .filter(F.col(TARGET).isNotNull() & F.col("Date").isNotNull())
        .select(TARGET, "Date")
        .distinct()
    )
    ordered = Window.partitionBy(TARGET).orderBy("Date")
    islands = days.withColumn(
        "_island", F.date_sub(F.col("Date"), F.row_number().over(ordered).cast("int"))
    )
    runs = islands.groupBy(TARGET, "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("Date").alias("start"), F.max("Date").alias("end")
    )
    return runs.groupBy(TARGET).agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("length"), F.col("start"))).alias("longest_streak_start"),
    )

SANCTION_ESCALATIONS_BY_TARGET_SQL = f"""
SELECT Actor2CountryCode, count(*) AS sanction_events,
  count(*) FILTER (WHERE prev IN ('1312', '132') AND EventCode IN ('163', '172')) AS escalations,
  count(*) FILTER (WHERE prev IN ('163', '172') AND EventCode IN ('163', '172')) AS repeat_impositions,
  count(*) FILTER (WHERE prev IN ('163', '172') AND EventCode IN ('1241', '1244')) AS refusals_after_imposition
FROM (SELECT *, lag(EventCode) OVER (PARTITION BY Actor2CountryCode
                                     ORDER BY Date NULLS FIRST, GLOBALEVENTID, DATEADDED, EventCode) AS prev
      FROM ({_HISTORY_SQL}))
WHERE Actor2CountryCode IS NOT NULL GROUP BY Actor2CountryCode
"""

TARGET_SANCTION_STREAKS_SQL = f"""
WITH d AS (
  SELECT DISTINCT Actor2CountryCode, Date FROM ({_HISTORY_SQL})
  WHERE Actor2CountryCode IS NOT NULL AND Date IS NOT NULL
), runs AS (
  SELECT Actor2CountryCode, count(*) AS length, min(Date) AS start
  FROM (SELECT *, Date - CAST(row_number() OVER (PARTITION BY Actor2CountryCode ORDER BY Date) AS INTEGER) AS island
        FROM d)
  GROUP BY Actor2CountryCode, island
)
SELECT Actor2CountryCode, CAST(sum(length) AS BIGINT) AS active_days, max(length) AS longest_streak,
  arg_min(start, (-length, start)) AS longest_streak_start
FROM runs GROUP BY Actor2CountryCode
"""
