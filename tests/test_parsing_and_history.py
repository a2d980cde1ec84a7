"""Parsing rules on built rows, and the skew-proof history against a brute force."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sanctionlens.functions.parsing import parse_double, parse_int, parse_yyyymmdd
from sanctionlens.operators import history
from sanctionlens.operators.ranking import with_global_position


def test_integer_and_decimal_text(spark):
    rows = [("3.5",), ("x",), (" 4",), ("085",), ("+7",), ("",), (None,), ("99999999999",), ("--",), ("1O",)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(parse_int("t"), parse_double("t")).collect()]
    assert got == [
        (None, 3.5), (None, None), (4, 4.0), (85, 85.0), (7, 7.0), (None, None), (None, None),
        (None, 99999999999.0), (None, None), (None, None),
    ]


def test_decimal_rejects_non_finite(spark):
    df = spark.createDataFrame([("n/a",), ("NaN",), ("1e999",), ("-0.25",)], "t string")
    assert [r[0] for r in df.select(parse_double("t")).collect()] == [None, None, None, -0.25]


def test_yyyymmdd(spark):
    df = spark.createDataFrame([(20240231,), (2024011,), (None,), (20240229,)], "d int")
    got = [r[0] for r in df.select(parse_yyyymmdd("d")).collect()]
    assert got == [None, None, None, dt.date(2024, 2, 29)]


def _brute_force(rows):
    """Per target, in (Date nulls first, id, added, code) order: previous code and flag."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[3] is not None, r[3] or dt.date.min, r[0], r[1], r[4]))
        previous = None
        for i, r in enumerate(members):
            out.append((*r, previous, 0 if i == 0 else 1))
            previous = r[4]
    return sorted(out, key=repr)


def test_history_matches_brute_force_with_hot_and_null_targets(spark):
    rng = random.Random(7)
    codes = ["1312", "132", "163", "172", "1241", "1244"]
    rows = []
    for i in range(3000):
        # One target holds about a third of the rows, null another third.
        target = rng.choice([None, None, "USA", "USA", "RUS", "CHN"])
        day = None if rng.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(20))
        rows.append((rng.randrange(500), 20240101 + rng.randrange(3), target, day, rng.choice(codes)))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "GLOBALEVENTID long, DATEADDED long, Actor2CountryCode string, Date date, EventCode string")
    got = history.with_sanction_history(df).select(*history.HISTORY_COLUMNS, "PreviousSanction", "HadPreviousSanction")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_force(rows)


def test_global_position_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("k"), F.col("id").alias("v"))
    order = [F.asc("k"), F.desc("v")]
    got = with_global_position(df.repartition(11), order, "pos")
    expected = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, got.select("k", "v", "pos").collect())) == sorted(
        map(tuple, expected.select("k", "v", "pos").collect())
    )


def test_history_across_many_small_id_blocks(spark):
    rng = random.Random(11)
    rows = [
        (rng.randrange(2000), 20240101, rng.choice([None, "USA"]), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(3)),
         rng.choice(["163", "172", "1312"]))
        for _ in range(1500)
    ]
    df = spark.createDataFrame(rows, "GLOBALEVENTID long, DATEADDED long, Actor2CountryCode string, Date date, EventCode string")
    got = history.with_sanction_history(df, id_block_bits=3).select(
        *history.HISTORY_COLUMNS, "PreviousSanction", "HadPreviousSanction"
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute_force(rows)


def test_escalations_and_streaks_match_brute_force(spark):
    from pyspark.sql import types as T

    from sanctionlens.schema import EVENT_SCHEMA

    rng = random.Random(5)
    rows = []
    for i in range(400):
        target = rng.choice([None, "USA", "RUS"])
        day = dt.date(2024, 3, 1) + dt.timedelta(days=rng.randrange(12))
        code = rng.choice(["1312", "132", "163", "172", "1241", "1244", "010"])
        rows.append((i, int(day.strftime("%Y%m%d")), target, code))
    schema = T.StructType([f for f in EVENT_SCHEMA.fields if f.name in ("GLOBALEVENTID", "SQLDATE", "Actor2CountryCode", "EventCode")])
    events = spark.createDataFrame(rows, schema).withColumn("DATEADDED", F.lit(20240320).cast("long"))

    sanction = [r for r in rows if r[3] in ("1312", "132", "163", "172", "1241", "1244") and r[2] is not None]
    expected_esc, expected_streak = {}, {}
    for target in {r[2] for r in sanction}:
        ordered = sorted((r for r in sanction if r[2] == target), key=lambda r: (r[1], r[0]))
        pairs = list(zip(ordered, ordered[1:]))
        esc = sum(1 for a, b in pairs if a[3] in ("1312", "132") and b[3] in ("163", "172"))
        rep = sum(1 for a, b in pairs if a[3] in ("163", "172") and b[3] in ("163", "172"))
        ref = sum(1 for a, b in pairs if a[3] in ("163", "172") and b[3] in ("1241", "1244"))
        expected_esc[target] = (len(ordered), esc, rep, ref)
        days = sorted({dt.datetime.strptime(str(r[1]), "%Y%m%d").date() for r in ordered})
        best, run, start, best_start = 0, 0, None, None
        for i, d in enumerate(days):
            run = run + 1 if i and (d - days[i - 1]).days == 1 else 1
            start = d if run == 1 else start
            if run > best:
                best, best_start = run, start
        expected_streak[target] = (len(days), best, best_start)

    esc = {r[0]: tuple(r[1:]) for r in history.sanction_escalations_by_target(events).collect()}
    streaks = {r[0]: tuple(r[1:]) for r in history.target_sanction_streaks(events).collect()}
    assert esc == expected_esc and streaks == expected_streak


def test_history_with_a_huge_group_of_copies(spark):
    from sanctionlens.operators import multiplicity

    rows = [(1, 20240101, "USA", dt.date(2024, 1, 1), "163")] * 5000
    rows += [(2, 20240101, "USA", dt.date(2024, 1, 1), "1312"), (0, 20240101, "USA", dt.date(2024, 1, 1), "172")]
    df = spark.createDataFrame(rows, "GLOBALEVENTID long, DATEADDED long, Actor2CountryCode string, Date date, EventCode string")
    original = multiplicity.CHUNK_ROWS
    try:
        multiplicity.CHUNK_ROWS = 300  # forces the chunked, spread expansion
        got = history.with_sanction_history(df).select(*history.HISTORY_COLUMNS, "PreviousSanction", "HadPreviousSanction")
        got_rows = sorted((tuple(r) for r in got.collect()), key=repr)
    finally:
        multiplicity.CHUNK_ROWS = original
    assert got_rows == _brute_force(rows)


def test_expand_copies_restores_counts(spark):
    from sanctionlens.operators.multiplicity import collapse_copies, expand_copies

    df = spark.createDataFrame([("a",)] * 1000 + [("b",)] * 3 + [(None,)] * 2, "k string")
    back = expand_copies(collapse_copies(df), chunk_rows=64)
    assert sorted(back.groupBy("k").count().collect(), key=repr) == sorted(df.groupBy("k").count().collect(), key=repr)


def test_rule_split_keeps_every_row_once(spark, odd):
    from sanctionlens.operators import quality
    from sanctionlens.sources.tables import read_events

    events = read_events(spark, odd)
    passed, quarantined = quality.split_by_rules(events)
    assert passed.count() + quarantined.count() == events.count()
    assert passed.columns == events.columns
    assert quarantined.filter(F.size("reasons") == 0).count() == 0
    assert events.exceptAll(passed.unionByName(quarantined.drop("reasons"))).count() == 0
