"""Archive links on fetched index pages.

Links are found with one regular expression over each page's HTML (entities are
not decoded and links inside comments count), so the whole scan is built-in
string work on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanctionlens.functions.parsing import parse_yyyymmdd
from sanctionlens.schema import ARCHIVE_NAME_PATTERN, LINK_PATTERN


def base_of(url: Column) -> Column:
    """The URL up to and including its last '/'."""
    return F.regexp_extract(url, r"^(.*/)", 1)


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per link match on each page: page_url, href, url = base + href."""
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(LINK_PATTERN), 1)
    links = pages.select("page_url", F.explode(hrefs).alias("href"))
    return links.withColumn("url", F.concat(base_of(F.col("page_url")), F.col("href")))


def archive_name_columns(name: Column) -> dict[str, Column]:
    """file_name, kind and archive_date of the first archive name inside ``name``."""
    return {
        "file_name": F.regexp_extract(name, ARCHIVE_NAME_PATTERN, 0),
        "kind": F.regexp_extract(name, ARCHIVE_NAME_PATTERN, 2),
        "archive_date": parse_yyyymmdd(F.regexp_extract(name, ARCHIVE_NAME_PATTERN, 1)),
    }


def parse_archive_names(links: DataFrame) -> DataFrame:
    """Keep links naming a daily archive, with its file name, kind and day."""
    archives = links.filter(F.col("href").rlike(ARCHIVE_NAME_PATTERN))
    return archives.withColumns(archive_name_columns(F.col("href")))


def filter_archive_dates(archives: DataFrame, start: str, end: str) -> DataFrame:
    """Archives whose day lies in [start, end]; every link is tested on its own."""
    return archives.filter(F.col("archive_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


# ------------------------------------------------------------- reference SQL
# The link scan stated in SQL over the table index_pages, for checking in DuckDB.

_SQL_LINK_PATTERN = LINK_PATTERN.replace("'", "''")

EXTRACT_LINKS_SQL = f"""
SELECT page_url, href, regexp_extract(page_url, '^(.*/)', 1) || href AS url
FROM (SELECT page_url, unnest(regexp_extract_all(html, '{_SQL_LINK_PATTERN}', 1)) AS href FROM index_pages)
"""

PARSE_ARCHIVE_NAMES_SQL = f"""
SELECT page_url, href, url,
  regexp_extract(href, '{ARCHIVE_NAME_PATTERN}', 0) AS file_name,
  regexp_extract(href, '{ARCHIVE_NAME_PATTERN}', 2) AS kind,
  CAST(try_strptime(regexp_extract(href, '{ARCHIVE_NAME_PATTERN}', 1), '%Y%m%d') AS DATE) AS archive_date
FROM ({EXTRACT_LINKS_SQL})
WHERE regexp_matches(href, '{ARCHIVE_NAME_PATTERN}')
"""

FILTER_ARCHIVE_DATES_SQL = f"""
SELECT * FROM ({PARSE_ARCHIVE_NAMES_SQL})
WHERE archive_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-13'
"""
