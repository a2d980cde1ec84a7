"""Streams over several landed files give the batch answers, late rows included."""

import tempfile

from pyspark.sql import functions as F

from sanctionlens.operators import history, reports
from sanctionlens.streaming import event_streams as streams
from tests.helpers import as_multiset, spark_rows


def _land_in_batches(spark, sf001, parts=3):
    """Write coded_events as several files with interleaved days, so earlier ones arrive in later batches."""
    events = spark.read.parquet(f"{sf001}/coded_events.parquet")
    folder = tempfile.mkdtemp(prefix="landing-")
    bucket = F.pmod(F.col("DATEADDED"), F.lit(parts))
    for i in range(parts):
        events.filter(bucket == i).coalesce(1).write.parquet(f"{folder}/part-{i}")
    return events, folder


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part-*")


def test_location_counts_and_history_flags_over_batches(spark, sf001):
    events, folder = _land_in_batches(spark, sf001)
    codes = spark.read.parquet(f"{sf001}/cameo_codes.parquet")
    run = tempfile.mkdtemp(prefix="stream-")
    streams.sanctions_by_location_stream(_stream(spark, folder, events.schema), codes, f"{run}/c1", f"{run}/counts")
    expected = reports.sanctions_by_location(reports.sanction_rows(events, codes))
    assert as_multiset(spark_rows(spark.read.parquet(f"{run}/counts"))) == as_multiset(spark_rows(expected))

    streams.previous_sanction_flags_stream(_stream(spark, folder, events.schema), f"{run}/c2", f"{run}/hist")
    flags = streams.current_previous_sanction_flags(spark, f"{run}/hist")
    assert spark.read.parquet(f"{run}/hist/state").select("batch_id").distinct().count() == 3
    assert as_multiset(spark_rows(flags)) == as_multiset(spark_rows(history.had_previous_sanction(events)))


def test_an_original_takes_the_place_of_its_revision(spark):
    schema, run = "GLOBALEVENTID long, DATEADDED long, note string", tempfile.mkdtemp(prefix="late-")
    for i, row in enumerate([(1, 20240812, "revision"), (1, 20240811, "original"), (1, 20240813, "later")]):
        spark.createDataFrame([row], schema).write.parquet(f"{run}/in/part-{i}")
        streams.dedupe_events_stream(_stream(spark, f"{run}/in", schema), f"{run}/c", f"{run}/out")
    assert [r.note for r in spark.read.parquet(f"{run}/out").collect()] == ["original"]


def test_archive_stream_loads_each_line_once(spark, sf001):
    from sanctionlens.sources import catalog

    files = spark.read.parquet(f"{sf001}/archive_files.parquet")
    codes = spark.read.parquet(f"{sf001}/cameo_codes.parquet")
    folder = tempfile.mkdtemp(prefix="archives-")
    part = F.pmod(F.xxhash64("path"), F.lit(3))
    for i in range(3):
        files.filter(part == i).coalesce(1).write.parquet(f"{folder}/part-{i}")
    run, table = tempfile.mkdtemp(prefix="archive-stream-"), "gdelt.events_test_stream"
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        streams.ingest_archives_stream(_stream(spark, folder, files.schema), codes, f"{run}/c", table, f"{run}/bad")
    got = spark.table(table).select(*catalog.PUBLISHED_COLUMNS)
    expected = catalog.all_export_archive_rows(files, codes)
    assert as_multiset(spark_rows(got)) == as_multiset(spark_rows(expected))
    unreadable = [r["path"] for r in spark.read.parquet(f"{run}/bad").collect()]
    assert unreadable == ["/landing/drop-000/20240630/20240630.export.CSV.zip"]


def test_daily_counts_over_batches(spark, sf001, data_root):
    import duckdb

    events, folder = _land_in_batches(spark, sf001)
    run = tempfile.mkdtemp(prefix="daily-")
    streams.daily_sanction_counts_stream(_stream(spark, folder, events.schema), f"{run}/c", f"{run}/counts")
    got = as_multiset(spark_rows(spark.read.parquet(f"{run}/counts")))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW coded_events AS SELECT * FROM read_parquet('{sf001}/coded_events.parquet')")
    assert got == as_multiset(con.execute(streams.DAILY_SANCTION_COUNTS_SQL).fetchall())
