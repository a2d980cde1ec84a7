"""Streaming jobs run to the end of the data available now.

Each job reads its table as a stream of landed Parquet files, keeps progress
and state under a fresh folder of the work root, processes everything available
(``availableNow``), and returns the final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanctionlens.plans.model_jobs import goldstein_model
from sanctionlens.sources import catalog
from sanctionlens.sources.tables import read_archive_files, read_code_table, read_events, read_scoring_requests
from sanctionlens.streaming import event_streams as streams
from sanctionlens.workspace import new_run_dir


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Stream table ``name`` of ``data_dir``, be it one file or a folder of part files.

    A file stream needs a folder or a pattern, and this pattern matches just the table.
    """
    return streams.file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema)


def stream_sanctions_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-locations")
    events = _stream(spark, data_dir, "coded_events", read_events(spark, data_dir).schema)
    streams.sanctions_by_location_stream(events, read_code_table(spark, data_dir), f"{run}/checkpoint", f"{run}/counts")
    return spark.read.parquet(f"{run}/counts")


def stream_daily_sanction_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-daily-counts")
    events = _stream(spark, data_dir, "coded_events", read_events(spark, data_dir).schema)
    streams.daily_sanction_counts_stream(events, f"{run}/checkpoint", f"{run}/counts")
    return spark.read.parquet(f"{run}/counts")


def stream_dedupe_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-dedupe")
    schema = read_events(spark, data_dir).schema
    streams.dedupe_events_stream(_stream(spark, data_dir, "coded_events", schema), f"{run}/checkpoint", f"{run}/events")
    return spark.read.parquet(f"{run}/events").select(*schema.names)


def stream_previous_sanction_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-history")
    events = _stream(spark, data_dir, "coded_events", read_events(spark, data_dir).schema)
    streams.previous_sanction_flags_stream(events, f"{run}/checkpoint", f"{run}/sink")
    return streams.current_previous_sanction_flags(spark, f"{run}/sink")


def stream_score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-requests")
    model = goldstein_model(spark, data_dir)
    requests = _stream(spark, data_dir, "scoring_requests", read_scoring_requests(spark, data_dir).schema)
    streams.score_requests_stream(requests, model, f"{run}/checkpoint", f"{run}/sink")
    return streams.current_answers(spark, f"{run}/sink")


def stream_ingest_archives_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Stream the landed archives into the event table ``table``, or into a new one; returns the table."""
    run, table = new_run_dir(spark, "stream-archives"), table or catalog.new_table_name()
    files = _stream(spark, data_dir, "archive_files", read_archive_files(spark, data_dir).schema)
    codes = read_code_table(spark, data_dir)
    streams.ingest_archives_stream(files, codes, f"{run}/checkpoint", table, f"{run}/unreadable")
    return spark.table(table).select(*catalog.PUBLISHED_COLUMNS)
