"""The published event table: load, reload, resume and merge.

The table is a Parquet catalog table partitioned by ``archive_date`` and, below
it, by ``archive``, a short name for the file that the rows came from.  All loaders
share this layout and can fill one table together.  The names tell landed archives from
rows read elsewhere, and a loader replaces or removes only partitions of its own kind.
New rows are always stored before partitions that got none are emptied, so a load that
stops leaves every day's old or new rows, and running it again completes it.

The table lies in a folder named after it, below ``spark.sql.warehouse.dir`` unless another
location is given.  A session whose catalog does not know it yet finds it there by name.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanctionlens.operators.prepare import cast_measures, enrich_with_descriptions
from sanctionlens.operators.revisions import one_delivery_per_id
from sanctionlens.schema import EVENT_COLUMNS, EXPORT_ARCHIVE_PATTERN, EXPORT_MEMBER_SUFFIX
from sanctionlens.sources.archives import (
    export_archives,
    export_archives_in_range,
    file_name,
    zip_entries,
)
from sanctionlens.sources.event_lines import apply_event_schema
from sanctionlens.functions.parsing import parse_yyyymmdd
from sanctionlens.functions.sql_text import sql_double, sql_int
from sanctionlens.workspace import checkpointed, read_stored

PUBLISHED_COLUMNS = EVENT_COLUMNS + ["EventDescription", "archive_date"]
PARTITION_COLUMNS = ["archive_date", "archive"]


# Kinds of partitions: rows of landed archives, and rows that were already read.
LANDED, READ = "landed", "read"


def archive_key(path_col: str = "path", kind: str = LANDED) -> F.Column:
    """A stable partition value naming the file that a row came from."""
    return F.concat(F.lit(f"{kind}-"), F.sha2(F.col(path_col), 256).substr(1, 20))


def new_table_name() -> str:
    """A name of its own for the table of a load for which none was given."""
    return f"gdelt.events_{uuid.uuid4().hex[:8]}"


def lasting_dir(spark: SparkSession, table: str) -> str:
    """The folder in which a table of this name lies if its creator named none."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tables/{table}"


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether there is a table of this name; one that only its folder shows is put into the catalog."""
    if spark.catalog.tableExists(table):
        return True
    location = lasting_dir(spark, table)
    if not _holds_rows(spark, location):
        return False
    _create(spark.read.parquet(location), table, location)
    return True


def _holds_rows(spark: SparkSession, location: str) -> bool:
    stored = read_stored(spark, location, "GLOBALEVENTID bigint")
    return stored is not None and not stored.isEmpty()


def _create(like: DataFrame, table: str, location: str) -> None:
    """Put ``table`` into the catalog with the columns of ``like`` and whatever rows its location holds."""
    spark = like.sparkSession
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{location}'"
    )
    if _holds_rows(spark, location):
        spark.sql(f"MSCK REPAIR TABLE {table}")


@contextlib.contextmanager
def partition_overwrite(spark: SparkSession, mode: str):
    """Overwrite partitions in ``mode`` (static: all that match, dynamic: those with new rows) for a while."""
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def publish(df: DataFrame, table: str, location: str | None = None) -> str:
    """Replace the partitions of ``table`` that ``df`` has rows for, creating the table if it is missing.

    ``df`` needs the published columns and ``archive``.  A table with other columns
    is refused before anything is written.
    """
    spark = df.sparkSession
    rows = df.select(*PUBLISHED_COLUMNS[:-1], *PARTITION_COLUMNS)
    if not table_exists(spark, table):
        _create(rows, table, location or lasting_dir(spark, table))
    if spark.table(table).columns != rows.columns:
        raise ValueError(f"{table} is not a table of published events: its columns differ")
    # One writer per day and file, and more for days that are large.
    with partition_overwrite(spark, "dynamic"):
        rows.hint("rebalance", *PARTITION_COLUMNS).write.insertInto(table, overwrite=True)
    return table


def empty_partitions(table: str, own: DataFrame, filled: DataFrame) -> None:
    """Remove the rows of the partitions in ``own`` that are not in ``filled``."""
    spark = own.sparkSession
    same = [own[c].eqNullSafe(filled[c]) for c in PARTITION_COLUMNS]
    nothing = spark.createDataFrame([], spark.table(table).drop(*PARTITION_COLUMNS).schema)
    with partition_overwrite(spark, "static"):
        for day, archive in own.join(filled, same, "left_anti").collect():
            day = "NULL" if day is None else f"DATE '{day}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (archive_date = {day}, archive = '{archive}') SELECT * FROM {{nothing}}",
                nothing=nothing,
            )


def stored_partitions(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """Day and name of each partition of one kind that holds rows."""
    return spark.table(table).where(F.col("archive").startswith(f"{kind}-")).select(*PARTITION_COLUMNS).distinct()


def typed_described_events(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Event rows with parsed measures and their code description."""
    return enrich_with_descriptions(cast_measures(events), codes)


def publish_event_table(events: DataFrame, codes: DataFrame, table: str, location: str | None = None) -> str:
    """Publish rows already read, typed and described, by archive day.

    They replace all rows that were published this way before; landed archives that
    other loaders put into the table stay.  The archive day is the first eight
    characters of ``source_file``.
    """
    partition = {
        "archive_date": parse_yyyymmdd(F.substring("source_file", 1, 8)),
        "archive": archive_key("source_file", READ),
    }
    publish(typed_described_events(events, codes).withColumns(partition), table, location)
    filled = events.select("source_file").distinct().select(*[c.alias(name) for name, c in partition.items()])
    empty_partitions(table, stored_partitions(events.sparkSession, table, READ), filled)
    return table


def archive_event_rows(archives: DataFrame, codes: DataFrame, fail_on_unreadable: bool = True) -> DataFrame:
    """Typed, described event rows of export archives, with the archive's day and path."""
    lines = zip_entries(archives, EXPORT_MEMBER_SUFFIX, fail_on_unreadable)
    return event_rows_from_lines(lines.filter(F.col("error").isNull()), codes)


def event_rows_from_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Typed, described event rows from unpacked export lines, with the archive day."""
    rows = apply_event_schema(lines, keep=["path"])
    # The archive day is a function of the path, so no join back to the listing.
    digits = F.regexp_extract(file_name(), EXPORT_ARCHIVE_PATTERN, 1)
    return enrich_with_descriptions(rows.withColumn("archive_date", parse_yyyymmdd(digits)), codes)


def ingest_archive_range(
    files: DataFrame, codes: DataFrame, start: str, end: str, table: str, location: str | None = None
) -> str:
    """Load every export archive landed for days start..end into ``table``.

    An in-range archive that cannot be opened fails the job, naming its path.
    The landed archives of the range are replaced whole, and those that are gone lose
    their rows; other days, and rows that were not landed as archives, stay.
    """
    rows = archive_event_rows(export_archives_in_range(files, start, end), codes).withColumn("archive", archive_key())
    # Unpacked once, for the table and for the list of partitions that have rows.
    rows = checkpointed(rows)
    publish(rows, table, location)
    own = stored_partitions(files.sparkSession, table, LANDED).where(F.col("archive_date").between(start, end))
    empty_partitions(table, own, rows.select(*PARTITION_COLUMNS).distinct())
    return table


def reload_archive_day(files: DataFrame, codes: DataFrame, day: str, table: str, location: str | None = None) -> str:
    """Rebuild one archive day of ``table`` from all archives landed for it."""
    return ingest_archive_range(files, codes, day, day, table, location)


def resume_ingest(
    files: DataFrame,
    loaded_log: DataFrame,
    codes: DataFrame,
    start: str,
    end: str,
    table: str,
    log_folder: str,
    location: str | None = None,
    batch_size: int = 64,
) -> list[str]:
    """Load the range's export archives not yet in the load log, recording each load.

    Archives go in batches of ``batch_size``.  A batch's rows replace the
    (archive_date, archive) partitions they belong to, and only after that write
    commits are the batch's archives appended to the log with their row counts.
    A run stopped at any point and started again therefore loads each pending
    archive exactly once.  Returns the paths loaded by this run.
    """
    spark = files.sparkSession
    done = loaded_log.select("path").distinct()
    pending = export_archives_in_range(files, start, end).join(done, on="path", how="left_anti")
    paths = [r["path"] for r in pending.select("path").orderBy("path").collect()]
    for i in range(0, len(paths), batch_size):
        batch_paths = paths[i : i + batch_size]
        batch = pending.filter(F.col("path").isin(batch_paths))
        rows = archive_event_rows(batch, codes).withColumn("archive", archive_key())
        publish(rows, table, location)
        stored = spark.table(table).filter(F.col("archive").isin([_key(p) for p in batch_paths]))
        counts = stored.groupBy("archive").agg(F.count(F.lit(1)).alias("row_count"))
        log_rows = (
            batch.select("path", "file_name", "archive_date", archive_key().alias("archive"))
            .join(counts, on="archive", how="left")
            .select(
                "path",
                "file_name",
                "archive_date",
                F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("loaded_at"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            )
        )
        log_rows.write.mode("append").parquet(log_folder)
    return paths


LOAD_LOG_SCHEMA = "path string, file_name string, archive_date date, loaded_at timestamp, row_count bigint"


def load_log(spark: SparkSession, table: str) -> DataFrame:
    """Which archives ``table`` holds, as its lasting load log tells; no rows if nothing was recorded yet."""
    stored = read_stored(spark, lasting_dir(spark, f"{table}_loads"), LOAD_LOG_SCHEMA)
    return spark.createDataFrame([], LOAD_LOG_SCHEMA) if stored is None else stored


def record_loads(loads: DataFrame, table: str) -> None:
    """Note in the load log that ``table`` holds these archives already."""
    columns = [name.split()[0] for name in LOAD_LOG_SCHEMA.split(", ")]
    loads.select(*columns).write.mode("append").parquet(lasting_dir(loads.sparkSession, f"{table}_loads"))


def load_new_archives(files: DataFrame, codes: DataFrame, start: str, end: str, table: str) -> list[str]:
    """Bring ``table`` up to date with the archives landed for days start..end.

    Only archives that the table's lasting load log does not list are read, and each
    is recorded after its rows are stored.  Returns the paths that were added.
    """
    spark = files.sparkSession
    return resume_ingest(
        files, load_log(spark, table), codes, start, end, table, lasting_dir(spark, f"{table}_loads")
    )


def _key(path: str) -> str:
    """The value ``archive_key`` gives for ``path``."""
    return f"{LANDED}-{hashlib.sha256(path.encode('utf-8')).hexdigest()[:20]}"


def all_export_archive_rows(files: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows of every export archive with a real day; unreadable archives are skipped."""
    rows = archive_event_rows(export_archives(files), codes, fail_on_unreadable=False)
    return rows.select(*PUBLISHED_COLUMNS)


def merge_by_id(batch: DataFrame, folder: str, latest: bool = True, id_block: int = 1 << 20) -> None:
    """Merge event deliveries into the table at ``folder``, which holds each GLOBALEVENTID once.

    Each id keeps its latest delivery, or else its first (see ``one_delivery_per_id``),
    so neither the order of merges nor repeating one changes the table.  It is
    partitioned by blocks of consecutive ids, and a merge rewrites only the blocks
    that the batch touches.
    """
    spark = batch.sparkSession
    incoming = batch.withColumn("id_block", F.floor(F.col("GLOBALEVENTID") / id_block).cast("bigint"))
    # The touched blocks are few (one per 2^20 ids); listing them lets the read
    # of the existing table skip every other block's files.
    touched = [r[0] for r in incoming.select("id_block").distinct().collect()]
    # With its schema given, a table that no row was ever written to can be read as well.
    existing = read_stored(spark, folder, incoming.schema)
    if existing is None:
        merged = one_delivery_per_id(incoming, latest)
    else:
        current = existing.filter(F.col("id_block").isin(touched)).select(*incoming.columns)
        # Stored apart first, as the files it is read from are about to be replaced.
        merged = checkpointed(one_delivery_per_id(current.unionByName(incoming), latest))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_block").parquet(folder)


def affected_countries(spark: SparkSession, table: str, added: list[str]) -> DataFrame:
    """Sanction events per action country in ``table``, and how many of them the archives ``added`` did not bring.

    A sanction event is one whose description contains "sanction".
    """
    is_new = F.col("archive").isin([_key(path) for path in added])
    rows = spark.table(table).where(F.col("EventDescription").contains("sanction") & F.col("ActionGeo_CountryCode").isNotNull())
    return rows.groupBy("ActionGeo_CountryCode").agg(
        F.count_if(~is_new).alias("before"), F.count(F.lit(1)).alias("count")
    )


def query_events(spark: SparkSession, sql: str, args: dict | None = None, read_only: bool = False) -> DataFrame:
    """Run a caller's SQL over the published table, for trusted callers.

    ``read_only`` wraps the text as a subquery, so statements that change
    tables or the catalog are rejected; it guards against accidents, not
    against hostile SQL (functions such as ``reflect`` still run).
    """
    if read_only:
        return spark.sql(f"SELECT * FROM ({sql.strip().rstrip(';')}) AS answer", args or {})
    return spark.sql(sql, args or {})


# ------------------------------------------------------------- reference SQL


def _typed_event_columns_sql() -> str:
    parsed = {name: sql_int(name) for name in ("NumMentions", "NumSources", "NumArticles", "EventRootCode")}
    parsed.update({name: sql_double(name) for name in ("GoldsteinScale", "AvgTone")})
    return ", ".join(f"{parsed[c]} AS {c}" if c in parsed else f"e.{c}" for c in EVENT_COLUMNS)


PUBLISH_EVENT_TABLE_SQL = f"""
SELECT {_typed_event_columns_sql()}, p.EventDescription,
  CAST(try_strptime(substr(e.source_file, 1, 8), '%Y%m%d') AS DATE) AS archive_date
FROM coded_events e LEFT JOIN (SELECT DISTINCT EventCode, EventDescription FROM cameo_codes) p
  ON e.EventCode = p.EventCode
"""


def _latest_row_sql(direction: str) -> str:
    keys = ", ".join(f"CAST({c} AS VARCHAR) {direction} NULLS {'LAST' if direction == 'DESC' else 'FIRST'}"
                     for c in EVENT_COLUMNS + ["source_file"])
    return f"""
SELECT {', '.join(EVENT_COLUMNS + ['source_file'])} FROM (
  SELECT *, row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY DATEADDED {direction}, {keys}) AS rn
  FROM coded_events
) WHERE rn = 1
"""


# Latest revision per id (greatest DATEADDED, then last as text with nulls first).
UPSERT_EVENT_REVISIONS_SQL = _latest_row_sql("DESC")
# First delivery per id (least DATEADDED, then first as text with nulls first).
FIRST_DELIVERY_PER_ID_SQL = _latest_row_sql("ASC")
