"""The one-pass report suite holds exactly the rows of the nine separate reports."""

from sanctionlens.operators import reports
from sanctionlens.sources.tables import read_code_table, read_events
from tests.helpers import as_multiset


def _long(report, rows, key1, key2, value):
    out = []
    for r in rows:
        k1 = None if r[key1] is None else str(r[key1])
        k2 = None if key2 is None or r[key2] is None else str(r[key2])
        v = None if r[value] is None else float(r[value])
        out.append((report, k1, k2, v))
    return out


def test_suite_equals_separate_reports(spark, odd):
    rows = reports.sanction_rows(read_events(spark, odd), read_code_table(spark, odd))
    expected = []
    expected += _long("by_location", reports.sanctions_by_location(rows).collect(), "ActionGeo_CountryCode", None, "count")
    expected += _long("by_year", reports.sanctions_by_year(rows).collect(), "Year", None, "count")
    expected += _long("tone_by_country", reports.tone_by_source_country(rows).collect(), "Actor1CountryCode", None, "AvgTone")
    expected += _long("key_actors", reports.key_actors(rows).collect(), "Actor1Name", None, "count")
    expected += _long("rus_tone_by_year", reports.country_tone_by_year(rows).collect(), "Year", None, "AvgTone")
    expected += _long("actor_pairs", reports.actor_pair_counts(rows).collect(), "Actor1Name", "Actor2Name", "count")
    expected += _long("quadclass_by_year", reports.quadclass_by_year(rows).collect(), "Year", "QuadClass", "count")
    expected += _long("articles_by_code", reports.media_attention_by_code(rows).collect(), "EventCode", None, "AvgArticles")
    expected += _long("goldstein_by_country", reports.goldstein_by_country(rows).collect(), "Actor1CountryCode", None,
                      "AvgGoldsteinScale")
    suite = [tuple(r) for r in reports.sanction_report_suite(rows).collect()]
    assert as_multiset(suite) == as_multiset(expected)
