"""Jobs over the landing area: index pages, archives, the published table.

Jobs that write take their output folder from the work root, a fresh folder
per run, and return what they stored read back from storage.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanctionlens.schema import EVENT_COLUMNS, EXPORT_MEMBER_SUFFIX
from sanctionlens.sources import archives, catalog, links, upkeep
from sanctionlens.sources.event_lines import apply_event_schema, read_inferred_events
from sanctionlens.sources.tables import (
    read_archive_files,
    read_code_table,
    read_events,
    read_index_pages,
    read_loaded_archives,
)
from sanctionlens.workspace import checkpointed, new_run_dir

log = logging.getLogger(__name__)

# The default ingest range: four landed days, both ends inclusive.
DEFAULT_START = "2024-08-10"
DEFAULT_END = "2024-08-13"
DEFAULT_RELOAD_DAY = "2024-08-11"


def event_table(data_dir: str) -> str:
    """The lasting event table of a data folder, which questions are asked of."""
    return f"gdelt.events_of_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


# ------------------------------------------------------------------ index pages


def extract_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.extract_links(read_index_pages(spark, data_dir)).select("page_url", "href", "url")


def parse_archive_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.parse_archive_names(links.extract_links(read_index_pages(spark, data_dir)))


def filter_archive_dates_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    named = links.parse_archive_names(links.extract_links(read_index_pages(spark, data_dir)))
    return links.filter_archive_dates(named, start, end)


# --------------------------------------------------------------------- archives


def pending_archives_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    return archives.pending_archives(
        read_archive_files(spark, data_dir), read_loaded_archives(spark, data_dir), start, end
    )


def _unpacked_lines(spark: SparkSession, data_dir: str, member_suffix: str | None = None) -> DataFrame:
    """Unpack the landed zip files once; write and log the unreadable ones; return the lines."""
    files = archives.zip_files(read_archive_files(spark, data_dir))
    entries = checkpointed(archives.zip_entries(files, member_suffix))
    bad = entries.filter(F.col("error").isNotNull()).select("path", "error")
    bad.write.parquet(new_run_dir(spark, "unreadable-archives"))
    for row in bad.collect():
        log.warning("unreadable archive %s: %s", row["path"], row["error"])
    return entries.filter(F.col("error").isNull()).drop("error")


def read_zipped_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _unpacked_lines(spark, data_dir)


def unreadable_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.unreadable_archives(read_archive_files(spark, data_dir))


def apply_event_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _unpacked_lines(spark, data_dir, member_suffix=EXPORT_MEMBER_SUFFIX)
    return apply_event_schema(lines, keep=["path", "member"])


def read_inferred_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = archives.read_zipped_lines(read_archive_files(spark, data_dir), member_suffix="export.CSV")
    return read_inferred_events(spark, lines, new_run_dir(spark, "inferred-lines"))


def archive_member_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.archive_member_inventory(read_archive_files(spark, data_dir))


def gkg_raw_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.gkg_raw_lines(read_archive_files(spark, data_dir))


# -------------------------------------------------------------- published table


def _published(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*catalog.PUBLISHED_COLUMNS)


def ingest_archive_range_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, table: str | None = None
) -> DataFrame:
    """Load a range of days into ``table`` and return what it then holds for them."""
    table = table or catalog.new_table_name()
    files, codes = read_archive_files(spark, data_dir), read_code_table(spark, data_dir)
    catalog.ingest_archive_range(files, codes, start, end, table, new_run_dir(spark, "events-table"))
    return _published(spark, table).filter(F.col("archive_date").between(start, end))


def reload_archive_day_job(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_RELOAD_DAY, table: str | None = None
) -> DataFrame:
    """Rebuild one day of ``table`` and return its rows; without a table, load the default range first."""
    files, codes = read_archive_files(spark, data_dir), read_code_table(spark, data_dir)
    if table is None:
        table = catalog.new_table_name()
        catalog.ingest_archive_range(files, codes, DEFAULT_START, DEFAULT_END, table, new_run_dir(spark, "events-table"))
    catalog.reload_archive_day(files, codes, day, table)
    return _published(spark, table).filter(F.col("archive_date") == F.lit(day).cast("date"))


def resume_ingest_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, table: str | None = None
) -> DataFrame:
    """Load the archives the load log does not list yet into ``table``; returns the rows this run added."""
    run = new_run_dir(spark, "resume-ingest")
    log_folder = f"{run}/load-log"
    read_loaded_archives(spark, data_dir).write.parquet(log_folder)
    table = table or catalog.new_table_name()
    loaded = catalog.resume_ingest(
        read_archive_files(spark, data_dir),
        spark.read.parquet(log_folder),
        read_code_table(spark, data_dir),
        start,
        end,
        table,
        log_folder,
        location=f"{run}/table",
    )
    added = spark.createDataFrame([(path,) for path in loaded], "path string").select(catalog.archive_key().alias("added"))
    stored = spark.table(table).join(added, F.col("archive") == F.col("added"), "left_semi")
    return stored.select(*catalog.PUBLISHED_COLUMNS)


def publish_event_table_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish the events of ``data_dir`` to its lasting table, or to ``table``, and return them as stored."""
    table = table or event_table(data_dir)
    catalog.publish_event_table(read_events(spark, data_dir), read_code_table(spark, data_dir), table)
    return spark.table(table).where(F.col("archive").startswith(catalog.READ)).select(*catalog.PUBLISHED_COLUMNS)


def profile_event_table_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish the events, describe the table's columns, and return the stored description."""
    table = table or catalog.new_table_name()
    publish_event_table_job(spark, data_dir, table)
    return spark.table(upkeep.store_profile(spark, table))


# The chat assistant's sample question, "Which country is most affected by
# sanctions?", written as SQL over the published table.
MOST_AFFECTED_COUNTRY_SQL = """
SELECT ActionGeo_CountryCode, count(*) AS events
FROM IDENTIFIER(:events_table)
WHERE EventDescription LIKE '%sanction%' AND ActionGeo_CountryCode IS NOT NULL
GROUP BY ActionGeo_CountryCode
ORDER BY events DESC, ActionGeo_CountryCode
"""


def ask_events_sql_job(
    spark: SparkSession, data_dir: str, sql: str = MOST_AFFECTED_COUNTRY_SQL, table: str | None = None
) -> DataFrame:
    """Run a caller's SQL question over the published table.

    The question only reads.  Just where nothing was ever published, the events of
    ``data_dir`` are published first.
    """
    table = table or event_table(data_dir)
    if not catalog.table_exists(spark, table):
        publish_event_table_job(spark, data_dir, table)
    return catalog.query_events(spark, sql, {"events_table": table}, read_only=True)


def refresh_events_and_report(
    spark: SparkSession, folder: str, codes: DataFrame, table: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Load what has landed in ``folder`` since ``table`` was last refreshed, then ask which countries sanctions affect most.

    Returns sanction events per action country before and after this load.
    """
    files = archives.read_landed_days(spark, folder, start, end)
    added = catalog.load_new_archives(files, codes, start, end, table)
    log.info("%d archives added to %s", len(added), table)
    return catalog.affected_countries(spark, table, added)


def upsert_event_revisions_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the event deliveries into the table at ``folder``, or into a new one; returns the table."""
    folder = folder or new_run_dir(spark, "event-revisions")
    catalog.merge_by_id(read_events(spark, data_dir), folder)
    return spark.read.parquet(folder).select(*EVENT_COLUMNS, "source_file")


def archive_fetch_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which archives the index pages list but neither the landing folders nor the load log hold."""
    return archives.archive_fetch_plan(
        read_index_pages(spark, data_dir), read_archive_files(spark, data_dir), read_loaded_archives(spark, data_dir)
    )
