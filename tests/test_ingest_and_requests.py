"""Zip ingest round trips, reloads, resumable loads, merges and request validation."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from sanctionlens.plans import ingest_jobs
from sanctionlens.schema import EVENT_COLUMNS
from sanctionlens.sources import archives, catalog
from sanctionlens.sources.event_lines import apply_event_schema
from sanctionlens.streaming import event_streams

CODES = [("163", "Impose embargo, boycott, or sanctions"), ("010", "Make statement"), ("163", "Impose sanctions")]


def _line(event_id, code="163", tone="-2.5", mentions="4"):
    fields = [""] * 58
    fields[0], fields[1], fields[26], fields[28] = str(event_id), "20240810", code, code[:2]
    fields[31], fields[34], fields[56] = mentions, tone, "20240810"
    return "\t".join(fields)


def _zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buffer.getvalue()


def _files(spark, entries):
    rows = [(p, dt.datetime(2024, 8, 14), len(c), bytearray(c)) for p, c in entries]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


@pytest.fixture()
def landed(spark):
    header = "\t".join(EVENT_COLUMNS)
    good = _zip({
        "20240810.export.CSV": f"{header}\n{_line(1)}\r\n{_line(2, '010', 'n/a', '3.5')}\n\n{header}\n",
        "extra/20240810.late.export.CSV": f'{_line(3)}\n"open quote\tx\n',
        "empty.export.CSV": "",
    })
    second = _zip({"20240811.export.CSV": f"{_line(4)}\n{_line(5)}"})
    entries = [
        ("/landing/a/20240810/20240810.export.CSV.zip", good),
        ("/landing/b/20240811/20240811.export.CSV.zip", second),
        ("/landing/a/20240630/20240630.export.CSV.zip", b"PK\x03\x04 truncated"),  # made-up corrupt archive
        ("/landing/a/md5sums", b"not a zip"),
    ]
    return _files(spark, entries)


def test_zipped_lines_and_typed_rows(spark, landed):
    lines = archives.read_zipped_lines(landed)
    assert lines.filter(F.col("path").endswith("20240810.export.CSV.zip")).count() == 7
    assert [r[0] for r in archives.unreadable_archives(landed).collect()] == [
        "/landing/a/20240630/20240630.export.CSV.zip"
    ]
    typed = apply_event_schema(lines, keep=["path", "member"])
    got = {r["GLOBALEVENTID"]: r for r in typed.collect() if r["GLOBALEVENTID"] is not None}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[2]["NumMentions"] is None and got[2]["AvgTone"] is None and got[1]["AvgTone"] == -2.5
    assert typed.filter(F.col("GLOBALEVENTID").isNull()).count() == 1  # the short quoted line


def test_inventory_counts_headers_and_short_lines(spark, landed):
    inv = {(r["path"], r["member"]): r for r in archives.archive_member_inventory(landed).collect()}
    main = inv[("/landing/a/20240810/20240810.export.CSV.zip", "20240810.export.CSV")]
    assert (main["lines"], main["header_lines"], main["short_lines"]) == (5, 2, 0)
    assert inv[("/landing/a/20240810/20240810.export.CSV.zip", "empty.export.CSV")]["lines"] == 0
    assert inv[("/landing/a/md5sums", None)]["readable"] is False


def test_ingest_reload_and_failure(spark, landed):
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    folder = tempfile.mkdtemp(prefix="ingest-")
    table = "gdelt.events_test_ingest"
    catalog.ingest_archive_range(landed, codes, "2024-08-10", "2024-08-13", table, f"{folder}/t")
    first = spark.table(table).count()
    catalog.reload_archive_day(landed, codes, "2024-08-11", table)
    assert spark.table(table).count() == first
    assert spark.table(table).filter(F.col("archive_date") == dt.date(2024, 8, 11)).count() == 4  # 2 rows x 2 pairs
    with pytest.raises(Exception, match="20240630.export.CSV.zip"):
        catalog.ingest_archive_range(landed, codes, "2024-06-30", "2024-06-30", table)


def test_resume_loads_each_archive_once(spark, landed):
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    folder = tempfile.mkdtemp(prefix="resume-")
    log = f"{folder}/log"
    spark.createDataFrame([], "path string, file_name string, archive_date date, loaded_at timestamp, row_count long").write.parquet(log)
    table = "gdelt.events_test_resume"
    first = catalog.resume_ingest(landed, spark.read.parquet(log), codes, "2024-08-10", "2024-08-13", table, log,
                                  f"{folder}/t", batch_size=1)
    again = catalog.resume_ingest(landed, spark.read.parquet(log), codes, "2024-08-10", "2024-08-13", table, log)
    assert len(first) == 2 and again == []
    counts = {r["path"]: r["row_count"] for r in spark.read.parquet(log).collect()}
    assert sum(counts.values()) == spark.table(table).count()


def test_upsert_is_order_independent(spark):
    base = [(1, 20240101, "a"), (1, 20240105, "b"), (2, 20240101, "c"), (2, 20240101, "d"), (3, 20240102, None)]
    df = spark.createDataFrame(base, "GLOBALEVENTID long, DATEADDED long, note string")
    one, two = tempfile.mkdtemp(prefix="up-"), tempfile.mkdtemp(prefix="up-")
    catalog.merge_by_id(df, f"{one}/t")
    for part in (df.filter("DATEADDED > 20240101"), df.filter("DATEADDED <= 20240101"), df):
        catalog.merge_by_id(part, f"{two}/t")
    rows = lambda p: sorted(tuple(r) for r in spark.read.parquet(p).select("GLOBALEVENTID", "DATEADDED", "note").collect())
    assert rows(f"{one}/t") == rows(f"{two}/t") == [(1, 20240105, "b"), (2, 20240101, "d"), (3, 20240102, None)]


def test_text_export_files_round_trip(spark, landed, tmp_path):
    from sanctionlens.sources.event_lines import read_code_lookup_file, read_export_files

    lines = archives.read_zipped_lines(landed, member_suffix="export.CSV")
    expected = apply_event_schema(lines).collect()
    for i, (path, member) in enumerate(lines.select("path", "member").distinct().collect()):
        text = "\n".join(r["line"] for r in lines.filter((F.col("path") == path) & (F.col("member") == member))
                         .orderBy("line_number").collect())
        folder = tmp_path / f"day{i}" / "nested"
        folder.mkdir(parents=True)
        (folder / f"{i}.export.CSV").write_text(text + "\r\n" if text else "")
    got = read_export_files(spark, str(tmp_path)).drop("path").collect()
    key = lambda r: repr(tuple(r))
    assert sorted(got, key=key) == sorted(expected, key=key)

    lookup = tmp_path / "cameo.csv"
    lookup.write_text("EventCode\tEventDescription\n085\tEase economic sanctions\n")
    assert [tuple(r) for r in read_code_lookup_file(spark, str(lookup)).collect()] == [("085", "Ease economic sanctions")]


def test_republishing_replaces(spark, data_root):
    from sanctionlens.sources.tables import read_code_table, read_events

    small = f"{data_root}/sf0.001"
    events, codes = read_events(spark, small), read_code_table(spark, small)
    table = "gdelt.events_test_publish"
    catalog.publish_event_table(events, codes, table, tempfile.mkdtemp(prefix="pub-") + "/t")
    first = spark.table(table).count()
    catalog.publish_event_table(events, codes, table)
    assert spark.table(table).count() == first == catalog.typed_described_events(events, codes).count()


def test_resume_after_a_stop_between_write_and_log(spark, landed):
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    folder = tempfile.mkdtemp(prefix="resume-stop-")
    log = f"{folder}/log"
    spark.createDataFrame([], "path string, file_name string, archive_date date, loaded_at timestamp, row_count long").write.parquet(log)
    table = "gdelt.events_test_resume_stop"
    # A first run stored one archive's rows and stopped before logging it.
    one = archives.export_archives_in_range(landed, "2024-08-11", "2024-08-11")
    rows = catalog.archive_event_rows(one, codes).withColumn("archive", catalog.archive_key())
    catalog.publish(rows, table, f"{folder}/t")
    stored_once = spark.table(table).count()
    catalog.resume_ingest(landed, spark.read.parquet(log), codes, "2024-08-10", "2024-08-13", table, log)
    expected = catalog.archive_event_rows(archives.export_archives_in_range(landed, "2024-08-10", "2024-08-13"), codes)
    assert spark.table(table).count() == expected.count() > stored_once


def test_read_only_questions_reject_changes(spark):
    spark.createDataFrame([(1, "US")], "id long, ActionGeo_CountryCode string").createOrReplaceTempView("answers_probe")
    got = catalog.query_events(spark, "SELECT count(*) AS n FROM answers_probe;", read_only=True).first()["n"]
    assert got == 1
    with pytest.raises(Exception):
        catalog.query_events(spark, "DROP VIEW answers_probe", read_only=True)
    assert spark.catalog.tableExists("answers_probe")


def test_a_hot_archive_gives_all_its_lines(spark):
    big = _zip({"20240810.export.CSV": "\n".join(_line(i) for i in range(30_000))})
    small = _zip({"20240811.export.CSV": _line(9)})
    files = _files(spark, [("/l/a/20240810.export.CSV.zip", big), ("/l/b/20240811.export.CSV.zip", small),
                           ("/l/c/20240812.export.CSV.zip", small)])
    lines = archives.zip_entries(files, "export.CSV")
    assert {r["path"][3]: r["count"] for r in lines.groupBy("path").count().collect()} == {"a": 30_000, "b": 1, "c": 1}


def test_reload_keeps_other_days_and_rerun_is_idempotent(spark, landed):
    from tests.helpers import as_multiset, spark_rows

    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    table = "gdelt.events_test_rerun"
    catalog.ingest_archive_range(landed, codes, "2024-08-10", "2024-08-13", table, tempfile.mkdtemp(prefix="rr-") + "/t")
    before = as_multiset(spark_rows(spark.table(table)))
    others = lambda: as_multiset(spark_rows(spark.table(table).filter(F.col("archive_date") != dt.date(2024, 8, 11))))
    other_days = others()
    catalog.reload_archive_day(landed, codes, "2024-08-11", table)
    catalog.reload_archive_day(landed, codes, "2024-08-11", table)
    assert others() == other_days
    catalog.ingest_archive_range(landed, codes, "2024-08-10", "2024-08-13", table)
    assert as_multiset(spark_rows(spark.table(table))) == before


def test_inferred_reader_turns_codes_into_numbers(spark, tmp_path):
    from sanctionlens.sources.event_lines import read_export_files_inferred

    header = "\t".join(EVENT_COLUMNS)
    (tmp_path / "20240810.export.CSV").write_text(f"{header}\n{_line(1, '085')}\n{header}\n{_line(2, '085')}\n")
    inferred = read_export_files_inferred(spark, str(tmp_path), str(tmp_path / "landed"))
    rows = inferred.select("GLOBALEVENTID", "EventCode").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 85), (2, 85)]


def test_loaders_share_one_table(spark, landed):
    """A day can be emptied, and archives can be added to a table that another loader made."""
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    table = "gdelt.events_test_shared"

    def rows_by_day():
        return {str(r[0]): r[1] for r in spark.table(table).groupBy("archive_date").count().collect()}

    catalog.ingest_archive_range(landed, codes, "2024-08-10", "2024-08-10", table, tempfile.mkdtemp(prefix="sh-") + "/t")
    first = rows_by_day()
    nothing_loaded, log = spark.createDataFrame([], "path string"), tempfile.mkdtemp(prefix="sh-") + "/log"
    catalog.resume_ingest(landed, nothing_loaded, codes, "2024-08-11", "2024-08-12", table, log)
    assert rows_by_day() == first | {"2024-08-11": 4}
    catalog.reload_archive_day(landed.where("path NOT LIKE '%20240811%'"), codes, "2024-08-11", table)
    assert rows_by_day() == first and set(first) == {"2024-08-10"}


def test_a_question_only_reads(spark, data_root, landed, monkeypatch):
    """Loaded archives are still there after a question, and also after the events are published again."""
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    table, small = "gdelt.events_test_ask", f"{data_root}/sf0.001"
    first = ingest_jobs.ask_events_sql_job(spark, small, table=table).collect()
    assert first == sorted(first, key=lambda r: (-r.events, r.ActionGeo_CountryCode)) and first
    published = spark.table(table).count()
    catalog.ingest_archive_range(landed, codes, "2024-08-10", "2024-08-13", table)
    both = spark.table(table).count()
    assert both > published

    with monkeypatch.context() as patched:
        patched.setattr(catalog, "publish", lambda *_: pytest.fail("a question must not write"))
        assert ingest_jobs.ask_events_sql_job(spark, small, table=table).collect() == first
    assert spark.table(table).count() == both
    assert ingest_jobs.publish_event_table_job(spark, small, table).count() == published
    assert spark.table(table).count() == both


def test_publishing_fewer_events_empties_only_their_own_days(spark, data_root, landed):
    events = spark.read.parquet(f"{data_root}/sf0.001/coded_events.parquet")
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    table = "gdelt.events_test_fewer"
    catalog.publish_event_table(events, codes, table)
    catalog.ingest_archive_range(landed, codes, "2024-08-10", "2024-08-13", table)
    loaded = spark.table(table).where("archive LIKE 'landed-%'").count()
    # Some of the rows that stay came from a file without a real day in its name.
    fewer = events.where("DATEADDED % 2 = 0").withColumn(
        "source_file", F.expr("CASE WHEN DATEADDED % 4 = 0 THEN 'unnamed.export.CSV' ELSE source_file END")
    )
    for rows in (fewer, fewer.where("source_file <> 'unnamed.export.CSV'")):
        catalog.publish_event_table(rows, codes, table)
        assert spark.table(table).count() == loaded + catalog.typed_described_events(rows, codes).count()


def test_a_stopped_range_load_leaves_no_day_empty(spark, landed, monkeypatch):
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    table = "gdelt.events_test_stopped"
    catalog.ingest_archive_range(landed, codes, "2024-08-10", "2024-08-13", table)
    rows = spark.table(table).count()
    for step in ("publish", "empty_partitions"):
        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(catalog, step, lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
            catalog.ingest_archive_range(landed, codes, "2024-08-10", "2024-08-13", table)
        assert spark.table(table).count() == rows


def _as_files(listing, folder):
    for row in listing.collect():
        target = f"{folder}{row['path']}"
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as handle:
            handle.write(row["content"])


def test_refreshing_adds_each_new_archive_once(spark, landed):
    """A table known to later sessions by its name alone takes up what has landed since."""
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    root, table, days = tempfile.mkdtemp(prefix="refresh-"), "gdelt.events_test_refresh", ("2024-08-10", "2024-08-13")
    _as_files(landed.where("path LIKE '%20240810.%'"), root)

    def refresh(session):
        files = archives.read_landed_days(session, f"{root}/landing", *days)
        return catalog.load_new_archives(files, codes, *days, table)

    assert len(refresh(spark)) == 1 and refresh(spark) == []
    before = spark.table(table).count()
    _as_files(landed, root)
    # As if the catalog were that of another application: the name alone leads to the rows.
    spark.sql(f"DROP TABLE {table}")
    added = refresh(spark.newSession())
    assert [os.path.basename(path) for path in added] == ["20240811.export.CSV.zip"]
    assert spark.table(table).count() == before + 4 and refresh(spark) == []
    log = catalog.load_log(spark, table).collect()
    assert len(log) == 2 and sum(r.row_count for r in log) == before + 4
    assert archives.read_landed_days(spark, f"{root}/landing", "2020-01-01", "2020-01-02").count() == 0


def test_fetch_plan_compares_links_files_and_log(spark):
    whole, names = _zip({}), ["20240810.export.CSV.zip", "20240811.gkg.csv.zip", "20240812.export.CSV.zip"]
    pages = [
        ("http://x.org/a/index.html", "".join(f'<a href="{n}">' for n in [*names, "20240231.export.CSV.zip", "20240813.export.CSV.zip"])),
        ("http://x.org/b/index.html", f'<a href="{names[0]}"><a href="{names[0]}">'),
    ]
    files = _files(spark, [(f"/l/a/{names[0]}", whole), (f"/l/b/{names[0]}", b"broken"), (f"/l/a/{names[1]}", b"broken"),
                           ("/l/a/20240101.export.CSV.zip", whole), ("/l/a/md5sums", b"x")])
    loaded = spark.createDataFrame([(f"/old/{names[2]}", names[2])] * 2, "path string, file_name string")
    plan = archives.archive_fetch_plan(spark.createDataFrame(pages, "page_url string, html string"), files, loaded)
    found = {r.file_name: (r.url, r.listed, r.landed, r.damaged, r.loaded, r.to_fetch) for r in plan.collect()}
    assert found == {
        names[0]: (f"http://x.org/a/{names[0]}", 2, 1, 1, 0, False),
        names[1]: (f"http://x.org/a/{names[1]}", 1, 0, 1, 0, True),
        names[2]: (f"http://x.org/a/{names[2]}", 1, 0, 0, 1, False),
        "20240231.export.CSV.zip": ("http://x.org/a/20240231.export.CSV.zip", 1, 0, 0, 0, False),
        "20240813.export.CSV.zip": ("http://x.org/a/20240813.export.CSV.zip", 1, 0, 0, 0, True),
        "20240101.export.CSV.zip": (None, 0, 1, 0, 0, False),
    }


def test_a_large_archive_leaves_in_several_blocks():
    rows = ((f"line {i}", i) for i in range(25_000))
    schema = archives.pa.schema([("line", archives.pa.string()), ("number", archives.pa.int64())])
    blocks = list(archives.in_blocks(rows, schema))
    assert [len(b) for b in blocks] == [10_000, 10_000, 5_000] and blocks[2].column("number")[-1].as_py() == 24_999


def test_landing_folders_are_read_and_streamed(spark, landed):
    """Archives as real files in dated folders give the lines that the stored listing gives."""
    folder = tempfile.mkdtemp(prefix="landing-")
    _as_files(landed, folder)
    expected = sorted(r["line"] for r in archives.read_zipped_lines(landed).collect())
    found = archives.read_zipped_lines(archives.read_landed_files(spark, folder))
    assert sorted(r["line"] for r in found.collect()) == expected
    run, table = tempfile.mkdtemp(prefix="landing-stream-"), "gdelt.events_test_landing"
    codes = spark.createDataFrame(CODES, "EventCode string, EventDescription string")
    event_streams.ingest_archives_stream(archives.stream_landed_files(spark, folder), codes, f"{run}/c", table, f"{run}/bad")
    assert spark.table(table).count() == catalog.all_export_archive_rows(landed, codes).count()
