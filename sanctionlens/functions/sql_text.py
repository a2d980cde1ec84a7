"""SQL text fragments that state the parsing rules in plain SQL.

The reference queries kept beside each operator are written with these, so
that a second engine (DuckDB in the tests) can compute the same answers from
the same tables independently of the DataFrame code.
"""

from __future__ import annotations

INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def sql_int(column: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({column}, '{INT_TEXT}', 1), '') AS INTEGER)"


def sql_double(column: str) -> str:
    value = f"TRY_CAST(NULLIF(regexp_extract({column}, '{DECIMAL_TEXT}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def sql_date(column: str) -> str:
    text = f"CAST({column} AS VARCHAR)"
    return f"(CASE WHEN regexp_matches({text}, '^[0-9]{{8}}$') THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END)"


# Description-based sanction rows with parsed measures, as a WITH clause named s.
SANCTION_ROWS_CTE = f"""
WITH pairs AS (
  SELECT DISTINCT EventCode, EventDescription FROM cameo_codes
  WHERE contains(EventDescription, 'sanction')
), s AS (
  SELECT e.GLOBALEVENTID, e.DATEADDED, e.Year, e.QuadClass, e.EventCode, e.Actor1Name, e.Actor2Name,
         e.Actor2CountryCode, e.SQLDATE,
         e.Actor1CountryCode, e.ActionGeo_CountryCode, p.EventDescription,
         {sql_double('e.AvgTone')} AS AvgTone,
         {sql_double('e.GoldsteinScale')} AS GoldsteinScale,
         {sql_int('e.NumArticles')} AS NumArticles
  FROM coded_events e JOIN pairs p ON e.EventCode = p.EventCode
)
"""

SANCTION_CODE_LIST = "('1312', '132', '163', '172', '1241', '1244')"
