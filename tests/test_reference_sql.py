"""Each query with a reference SQL statement gives the same rows in DuckDB."""

import pytest

from sanctionlens.operators import  split
from sanctionlens.plans import ingest_jobs
from sanctionlens.sources import archives, catalog, links
from tests.helpers import as_multiset, duckdb_rows, spark_rows


LANDING_CASES = [
    (ingest_jobs.extract_links_job, links.EXTRACT_LINKS_SQL),
    (ingest_jobs.parse_archive_names_job, links.PARSE_ARCHIVE_NAMES_SQL),
    (ingest_jobs.filter_archive_dates_job, links.FILTER_ARCHIVE_DATES_SQL),
    (ingest_jobs.pending_archives_job, archives.PENDING_ARCHIVES_SQL),
]


@pytest.mark.parametrize("job,sql", LANDING_CASES, ids=[c[0].__name__ for c in LANDING_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_query_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = as_multiset(spark_rows(job(spark, data_dir)))
    expected = as_multiset(duckdb_rows(data_dir, sql, tables=("index_pages", "archive_files", "loaded_archives")))
    assert got == expected
