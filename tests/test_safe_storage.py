"""Reads that fail must not cost stored rows, and tables may be files or folders."""

import datetime as dt
import tempfile

import pytest
from sanctionlens.operators import prepare, quality
from sanctionlens.plans import stream_jobs
from sanctionlens.schema import EVENT_COLUMNS
from sanctionlens.sources import catalog, event_lines
from sanctionlens.workspace import read_stored
from tests.helpers import as_multiset, spark_rows


@pytest.fixture(scope="module")
def as_folders(spark, data_root):
    """The small tables again, each stored as a folder of several part files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("coded_events", "cameo_codes", "archive_files", "scoring_requests"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        stream_jobs.stream_sanctions_by_location_job,
        stream_jobs.stream_daily_sanction_counts_job,
        stream_jobs.stream_dedupe_events_job,
        stream_jobs.stream_previous_sanction_flags_job,
        stream_jobs.stream_ingest_archives_job,
    ],
)
def test_streams_read_files_and_folders_alike(spark, data_root, as_folders, job):
    one_file = as_multiset(spark_rows(job(spark, f"{data_root}/sf0.001")))
    assert one_file and as_multiset(spark_rows(job(spark, as_folders))) == one_file


def test_a_failed_read_fails_the_merge_and_keeps_the_rows(spark, data_root, monkeypatch):
    events = spark.read.parquet(f"{data_root}/sf0.001/coded_events.parquet").limit(40)
    folder = tempfile.mkdtemp(prefix="merge-") + "/events"
    assert read_stored(spark, folder) is None
    catalog.merge_by_id(events, folder)
    stored = as_multiset(spark_rows(spark.read.parquet(folder)))

    def broken(*_):
        raise OSError("the storage did not answer in time")

    with monkeypatch.context() as patched:
        patched.setattr("pyspark.sql.readwriter.DataFrameReader.parquet", broken)
        with pytest.raises(OSError):
            catalog.merge_by_id(events, folder)
    assert as_multiset(spark_rows(spark.read.parquet(folder))) == stored


def test_reports_follow_tables_that_others_change(spark):
    folder = tempfile.mkdtemp(prefix="changing-")
    events = spark.createDataFrame([(1, "10", 20240101), (2, "20", 20240101)], "GLOBALEVENTID long, EventCode string, DATEADDED long")
    codes = "EventCode string, EventDescription string"
    spark.createDataFrame([("10", "a")], codes).write.parquet(f"{folder}/codes/1")
    events.write.parquet(f"{folder}/events/1")

    def described():
        joined = prepare.enrich_with_descriptions(events, spark.read.parquet(f"{folder}/codes/*"))
        return {r.GLOBALEVENTID: r.EventDescription for r in joined.collect()}

    def repeated():
        return quality.repeated_event_report(spark.read.parquet(f"{folder}/events/*")).count()

    assert described() == {1: "a", 2: None} and repeated() == 0
    spark.createDataFrame([("20", "b")], codes).write.parquet(f"{folder}/codes/2")
    events.write.parquet(f"{folder}/events/2")
    assert described() == {1: "a", 2: "b"} and repeated() == 2


def test_inference_keeps_all_columns_after_a_short_first_line(spark):
    lines = spark.createDataFrame(
        [("x.export.CSV", "1\t20240101\t202401"), ("x.export.CSV", "\t".join(map(str, range(58))))], "member string, line string"
    ).coalesce(1)
    found = event_lines.read_inferred_events(spark, lines, tempfile.mkdtemp(prefix="lines-") + "/text")
    assert found.columns == EVENT_COLUMNS
    assert found.where("GLOBALEVENTID = 0").first()[EVENT_COLUMNS[-1]] == 57
