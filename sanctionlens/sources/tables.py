"""Readers for the landed Parquet tables of the workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded events as read from the daily export files (measures still text)."""
    return read_table(spark, data_dir, "coded_events")


def read_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event-code lookup, header repeats and duplicates included."""
    return read_table(spark, data_dir, "cameo_codes")


def read_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_pages")


def read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files as a binary listing: path, modificationTime, length, content."""
    return read_table(spark, data_dir, "archive_files")


def read_loaded_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loaded_archives")


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")
