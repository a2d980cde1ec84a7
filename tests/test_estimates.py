"""Queries whose answers are estimates or models, held to the limits they promise."""

import io
import math
import zipfile
from sanctionlens.plans import event_jobs, ingest_jobs
from sanctionlens.functions.sql_text import SANCTION_CODE_LIST, sql_double
from tests.helpers import duckdb_rows

SANCTION_ROWS = """(SELECT e.*, p.EventDescription FROM coded_events e
  JOIN (SELECT DISTINCT EventCode, EventDescription FROM cameo_codes WHERE contains(EventDescription, 'sanction')) p
  ON e.EventCode = p.EventCode)"""


def test_tone_quantiles_keep_their_rank_error(spark, sf001):
    tones = duckdb_rows(
        sf001,
        f"SELECT Actor1CountryCode, list(t ORDER BY t) FROM (SELECT *, {sql_double('AvgTone')} AS t FROM {SANCTION_ROWS}) "
        "WHERE t IS NOT NULL AND Actor1CountryCode IS NOT NULL GROUP BY 1",
    )
    found = {r.Actor1CountryCode: r for r in event_jobs.approx_tone_quantiles_by_country_job(spark, sf001).collect()}
    assert set(found) == {country for country, _ in tones}
    for country, values in tones:
        row, n = found[country], len(values)
        assert row.tone_count == n
        for q, value in ((0.5, row.median_tone), (0.9, row.p90_tone)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_sources_stay_within_five_percent(spark, sf001):
    true = duckdb_rows(
        sf001,
        "SELECT Actor2CountryCode, count(*), count(DISTINCT SOURCEURL) FROM coded_events "
        f"WHERE EventCode IN {SANCTION_CODE_LIST} AND Actor2CountryCode IS NOT NULL GROUP BY 1",
    )
    found = {r.Actor2CountryCode: r for r in event_jobs.approx_distinct_sources_by_target_job(spark, sf001).collect()}
    assert set(found) == {country for country, _, _ in true}
    for country, events, sources in true:
        assert found[country].events == events and abs(found[country].distinct_sources - sources) <= 0.05 * sources


def test_top_pairs_miss_no_frequent_pair(spark, sf001):
    true = {
        (a, b): n
        for a, b, n in duckdb_rows(
            sf001,
            f"SELECT Actor1Name, Actor2Name, count(*) FROM {SANCTION_ROWS} WHERE Actor1Name <> Actor2Name GROUP BY 1, 2",
        )
    }
    total, ranked = sum(true.values()), sorted(true.values(), reverse=True)
    twentieth = ranked[19] if len(ranked) >= 20 else 0
    found = {(r.Actor1Name, r.Actor2Name): r["count"] for r in event_jobs.approx_top_actor_pairs_job(spark, sf001).collect()}
    assert len(found) <= 20
    assert {pair for pair, n in true.items() if n > twentieth + 0.002 * total} <= set(found)
    for pair, n in found.items():
        assert true[pair] >= twentieth - 0.002 * total and abs(n - true[pair]) <= 0.001 * total


def test_knowledge_graph_lines_are_those_in_the_archives(spark, sf001):
    expected = 0
    for path, content in duckdb_rows(sf001, "SELECT path, content FROM archive_files WHERE path LIKE '%.gkg%.zip'", ("archive_files",)):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            expected += sum(len(archive.read(name).splitlines()) for name in archive.namelist())
    lines = ingest_jobs.gkg_raw_lines_job(spark, sf001)
    assert lines.count() == lines.select("path", "member", "line_number").distinct().count() == expected > 0
    assert {r.kind for r in lines.select("kind").distinct().collect()} <= {"gkg", "gkgcounts"}
