"""Landed daily zip archives: listing, unpacking and inventory.

Spark has no zip reader, so unpacking is the one piece of per-row Python in
the library: each landed file is unpacked in a task and its lines leave it in
blocks of limited size.  The listing is range-partitioned by path
first, so tasks hold about one archive each and the work spreads over as many
tasks as there are archives.  Everything after the unpacking (field splitting,
typing, joins) is built-in Spark.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sanctionlens.functions.parsing import parse_yyyymmdd
from sanctionlens.schema import (
    EXPORT_ARCHIVE_PATTERN,
    EXPORT_MEMBER_SUFFIX,
    GKG_ARCHIVE_PATTERN,
    HEADER_FIRST_FIELD,
)
from sanctionlens.sources.links import archive_name_columns, extract_links, parse_archive_names

# The unpacking functions travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LINE_SCHEMA = "path string, member string, line_number bigint, line string, error string"
INVENTORY_SCHEMA = (
    "path string, member string, readable boolean, lines bigint, header_lines bigint, "
    "short_lines bigint"
)
EVENT_FIELD_COUNT = 58
LINES_PER_BLOCK = 10_000


def file_name(path_col: str = "path") -> F.Column:
    """Text after the last '/' of a path."""
    return F.substring_index(F.col(path_col), "/", -1)


def _spread(files: DataFrame) -> DataFrame:
    """Landed files spread over tasks, about one file per task.

    A listing that already has a partition per file or more (a ``binaryFile``
    listing, a table of many row groups) is used as it is; only a listing packed
    into fewer partitions is range-partitioned by path, which moves the file
    bytes once.
    """
    n = max(1, files.select("path").count())
    if files.rdd.getNumPartitions() >= n:
        return files
    return files.repartitionByRange(n, "path")


def _open_zip(content: bytes) -> zipfile.ZipFile:
    """The archive in ``content``, with every member's checksum verified."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    bad = archive.testzip()
    if bad is not None:
        raise zipfile.BadZipFile(f"bad member {bad}")
    return archive


def _without_line_end(raw: bytes) -> bytes:
    return raw.removesuffix(b"\n").removesuffix(b"\r")


def _archive_lines(path: str, content: bytes, member_suffix: str | None, fail_on_unreadable: bool) -> Iterator[tuple]:
    """Rows of ``LINE_SCHEMA``: a row per line of each member, or one with the error."""
    try:
        archive = _open_zip(content)
    except Exception as exc:
        if fail_on_unreadable:
            raise RuntimeError(f"cannot open archive {path}: {exc}") from exc
        yield path, None, None, None, f"{type(exc).__name__}: {exc}"
        return
    for info in archive.infolist():
        if info.is_dir() or (member_suffix is not None and not info.filename.endswith(member_suffix)):
            continue
        with archive.open(info) as handle:
            for number, raw in enumerate(handle, 1):
                yield path, info.filename, number, _without_line_end(raw).decode("utf-8", "replace"), None


def _archive_members(path: str, content: bytes) -> Iterator[tuple]:
    """Rows of ``INVENTORY_SCHEMA``: line, header and short-line counts of each member."""
    try:
        archive = _open_zip(content)
    except Exception:
        yield path, None, False, None, None, None
        return
    for info in archive.infolist():
        if info.is_dir():
            continue
        is_export = info.filename.endswith(EXPORT_MEMBER_SUFFIX)
        lines = headers = short = 0
        with archive.open(info) as handle:
            for text in map(_without_line_end, handle):
                lines += 1
                if text.split(b"\t", 1)[0] == HEADER_FIRST_FIELD.encode():
                    headers += 1
                elif is_export and text and text.count(b"\t") + 1 < EVENT_FIELD_COUNT:
                    short += 1
        yield path, info.filename, True, lines, headers, short if is_export else None


def _archive_opens(path: str, content: bytes) -> Iterator[tuple]:
    """One row with the path and whether the file is a whole zip archive."""
    try:
        _open_zip(content)
    except Exception:
        yield path, False
    else:
        yield path, True


def in_blocks(rows: Iterable[tuple], schema: pa.Schema, most_rows: int = LINES_PER_BLOCK) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``most_rows`` rows, so memory does not grow with the archive."""
    rows = iter(rows)
    while block := list(itertools.islice(rows, most_rows)):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*block), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _unpacked(files: DataFrame, rows_of: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``rows_of`` to the path and content of each file, streaming out its rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield from in_blocks(rows_of(path.as_py(), content.as_py()), arrow_schema)

    return _spread(files.select("path", "content")).mapInArrow(unpack, schema)


def zip_entries(files: DataFrame, member_suffix: str | None = None, fail_on_unreadable: bool = False) -> DataFrame:
    """Lines of the members of landed files, plus an error row per unreadable file."""
    return _unpacked(
        files, lambda path, content: _archive_lines(path, content, member_suffix, fail_on_unreadable), LINE_SCHEMA
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files in a landing folder and the folders below it: path, modificationTime, length, content."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)


def read_landed_days(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    """Zip files landed for days start..end: those in ``<folder>/<any drop>/<yyyyMMdd>/``.

    Files of other days are not even listed, let alone read.
    """
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = [f"{first + dt.timedelta(i):%Y%m%d}" for i in range((last - first).days + 1)]
    try:
        return spark.read.format("binaryFile").load(f"{folder}/*/{{{','.join(days)}}}/*.zip")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_SCHEMA)


def stream_landed_files(spark: SparkSession, folder: str, files_per_batch: int = 64) -> DataFrame:
    """The same files as a stream that picks up new ones as they land."""
    reader = spark.readStream.format("binaryFile").schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", files_per_batch).load(folder)


def zip_files(files: DataFrame) -> DataFrame:
    """Landed files whose path ends with '.zip'."""
    return files.filter(F.col("path").endswith(".zip"))


def read_zipped_lines(files: DataFrame, member_suffix: str | None = None) -> DataFrame:
    """One row per line of every member of the landed zip files.

    Lines are split on LF with a trailing CR removed; unreadable files give no
    rows (see ``unreadable_archives``).
    """
    entries = zip_entries(zip_files(files), member_suffix)
    return entries.filter(F.col("error").isNull()).drop("error")


def unreadable_archives(files: DataFrame) -> DataFrame:
    """Landed zip files that cannot be opened, with the reason."""
    checked = _unpacked(zip_files(files), _archive_members, INVENTORY_SCHEMA)
    return checked.filter(~F.col("readable")).select("path").distinct()


def archive_member_inventory(files: DataFrame) -> DataFrame:
    """Every landed file: readable or not, its members and their line counts."""
    inventory = _unpacked(files, _archive_members, INVENTORY_SCHEMA)
    named = inventory.withColumns(archive_name_columns(file_name()))
    return named.select(
        "path",
        "member",
        "readable",
        F.when(F.col("file_name") != "", F.col("kind")).alias("kind"),
        "archive_date",
        "lines",
        "header_lines",
        "short_lines",
    )


def export_archives(files: DataFrame) -> DataFrame:
    """Landed export archives with a real day, named by the text after the last '/'."""
    name = file_name()
    digits = F.regexp_extract(name, EXPORT_ARCHIVE_PATTERN, 1)
    archives = files.filter(name.rlike(EXPORT_ARCHIVE_PATTERN)).withColumns(
        {
            "file_name": F.regexp_extract(name, EXPORT_ARCHIVE_PATTERN, 0),
            "archive_date": parse_yyyymmdd(digits),
        }
    )
    return archives.filter(F.col("archive_date").isNotNull())


def export_archives_in_range(files: DataFrame, start: str, end: str) -> DataFrame:
    day = F.col("archive_date")
    return export_archives(files).filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def pending_archives(files: DataFrame, loaded: DataFrame, start: str, end: str) -> DataFrame:
    """In-range export archives whose path is not yet in the load log."""
    in_range = export_archives_in_range(files, start, end)
    done = loaded.select("path").distinct()
    return in_range.join(done, on="path", how="left_anti").select("path", "file_name", "archive_date", "length")


def archive_fetch_plan(pages: DataFrame, files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare index pages, landed files and the load log, one row per archive name.

    ``to_fetch`` marks archives of a real day that a page lists and that neither landed
    whole nor were loaded; a file that does not open as a zip has to be fetched again.
    Repeated links and load records count once.
    """
    links = parse_archive_names(extract_links(pages)).groupBy("file_name").agg(
        F.count_distinct("url").alias("listed"), F.min("url").alias("url")
    )
    named = files.withColumns(archive_name_columns(file_name())).where("file_name <> ''")
    opened = _unpacked(named, _archive_opens, "path string, readable boolean")
    landed = opened.groupBy(archive_name_columns(file_name())["file_name"].alias("file_name")).agg(
        F.count_if("readable").alias("landed"), F.count_if(~F.col("readable")).alias("damaged")
    )
    done = loaded.groupBy("file_name").agg(F.count_distinct("path").alias("loaded"))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("listed", "landed", "damaged", "loaded")}
    plan = links.join(landed, "file_name", "full").join(done, "file_name", "left").withColumns(counts)
    names = archive_name_columns(F.col("file_name"))
    missing = (F.col("listed") > 0) & names["archive_date"].isNotNull() & (F.col("landed") + F.col("loaded") == 0)
    return plan.select(
        "file_name",
        names["kind"].alias("kind"),
        names["archive_date"].alias("archive_date"),
        "url",
        *counts,
        missing.alias("to_fetch"),
    )


def gkg_raw_lines(files: DataFrame) -> DataFrame:
    """Knowledge-graph archive lines, split on tabs, with the archive's kind and day."""
    name = file_name()
    gkg = files.filter(name.rlike(GKG_ARCHIVE_PATTERN))
    lines = read_zipped_lines(gkg)
    named = lines.withColumns(
        {
            "kind": F.regexp_extract(name, GKG_ARCHIVE_PATTERN, 2),
            "archive_date": parse_yyyymmdd(F.regexp_extract(name, GKG_ARCHIVE_PATTERN, 1)),
            "fields": F.split(F.col("line"), "\t", -1),
        }
    )
    return named.select("path", "kind", "archive_date", "member", "line_number", "fields")


# ------------------------------------------------------------- reference SQL
# Pending archives stated in SQL over archive_files and loaded_archives.

PENDING_ARCHIVES_SQL = f"""
SELECT path, file_name, archive_date, length FROM (
  SELECT path, length,
    regexp_extract(name, '{EXPORT_ARCHIVE_PATTERN}', 0) AS file_name,
    CAST(try_strptime(regexp_extract(name, '{EXPORT_ARCHIVE_PATTERN}', 1), '%Y%m%d') AS DATE) AS archive_date
  FROM (SELECT *, regexp_extract(path, '[^/]*$', 0) AS name FROM archive_files)
  WHERE regexp_matches(name, '{EXPORT_ARCHIVE_PATTERN}')
)
WHERE archive_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-13'
  AND path NOT IN (SELECT path FROM loaded_archives)
"""
