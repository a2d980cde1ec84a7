"""Hotspots, forecasts, explained predictions and column profiles against small brute-force versions."""

import collections
import datetime as dt
import itertools
import math
import random

from sanctionlens.learning import forecast
from sanctionlens.operators import hotspots
from sanctionlens.sources import upkeep


def distance(a, b):
    x, y = ([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))] for p, q in (a, b))
    return 6371 * math.acos(max(-1, min(1, sum(i * j for i, j in zip(x, y)))))


def test_hotspots_equal_those_of_all_pairs(spark):
    draw = random.Random(4)
    # Chains of places around a border, across the date line and at a pole, and some apart.
    centres = [(10.0, 20.0), (0.0, 179.9), (89.9, 40.0), (-33.0, 151.0)]
    at = [(a + draw.uniform(-0.8, 0.8), (b + draw.uniform(-0.8, 0.8) + 180) % 360 - 180) for a, b in centres * 25]
    at = [(min(a, 90.0), b) for a, b in at] + [(50.0, 8.0)] * 5 + [(-50.0, 8.0)] * 4
    rows = [(i, "163", 3 + i % 2, a, b, draw.choice(["x", "y", None]), draw.choice(["A", "B"]), 20240101 + i % 9, 20240201) for i, (a, b) in enumerate(at)]
    rows += [(500, "163", 1, 50.0, 8.0, "x", "A", 20240101, 1), (501, "010", 3, 50.0, 8.0, "x", "A", 20240101, 1), (502, "163", 3, None, 8.0, "x", "A", 1, 1)]
    events = spark.createDataFrame(
        rows,
        "GLOBALEVENTID long, EventCode string, ActionGeo_Type int, ActionGeo_Lat double, ActionGeo_Long double, "
        "ActionGeo_FullName string, ActionGeo_CountryCode string, SQLDATE int, DATEADDED long",
    )
    codes = spark.createDataFrame([("163", "Impose sanctions"), ("010", "Make statement")], "EventCode string, EventDescription string")
    near = {i: [j for j in range(len(at)) if distance(at[i], at[j]) <= 50] for i in range(len(at))}
    busy, groups = {i for i in near if len(near[i]) >= 5}, {}
    for i in sorted(busy):
        if not any(i in g for g in groups.values()):
            groups[i], todo = set(), [i]
            while todo:
                k = todo.pop()
                if k not in groups[i]:
                    groups[i].add(k)
                    todo += [j for j in near[k] if j in busy]
    found = {r.hotspot_id: r for r in hotspots.sanction_hotspots(events, codes).collect()}
    assert len(groups) >= 5 and {k: r.events for k, r in found.items()} == {k: len(g) for k, g in groups.items()}
    for k, members in groups.items():
        names = collections.Counter(rows[i][5] for i in members if rows[i][5])
        assert found[k].place == min(names, key=lambda name: (-names[name], name), default=None)
        assert found[k].countries == sorted({rows[i][6] for i in members})
    assert hotspots.sanction_hotspots(events.limit(0), codes).count() == 0


def test_crowded_cities_are_not_compared_place_by_place(spark, monkeypatch):
    """Two cities 60 km apart and one 40 km from the second, each with 400 places."""
    draw, stored, keep = random.Random(6), [], hotspots.checkpointed
    at = [(10 + draw.uniform(0, 0.02), lon + draw.uniform(0, 0.02)) for lon in (20.0, 20.55, 20.91) for _ in range(400)]
    rows = [(i, "163", 3, a, b, "x", "A", 20240101, 20240201) for i, (a, b) in enumerate(at)]
    events = spark.createDataFrame(
        rows,
        "GLOBALEVENTID long, EventCode string, ActionGeo_Type int, ActionGeo_Lat double, ActionGeo_Long double, "
        "ActionGeo_FullName string, ActionGeo_CountryCode string, SQLDATE int, DATEADDED long",
    )
    codes = spark.createDataFrame([("163", "Impose sanctions")], "EventCode string, EventDescription string")
    monkeypatch.setattr(hotspots, "checkpointed", lambda rows: stored.append(keep(rows)) or stored[-1])
    found = {r.hotspot_id: r.events for r in hotspots.sanction_hotspots(events, codes).collect()}
    assert found == {0: 400, 400: 800}
    assert max(rows.count() for rows in stored) <= len(at)


def test_forecasts_use_only_what_was_known(spark):
    draw, rows = random.Random(5), []
    for month, country in itertools.product(range(1, 9), "ABCDEFGH"):
        for _ in range(draw.randint(0, 2 * ord(country) - 128)):
            rows.append(("163", country, 20240000 + month * 100 + draw.randint(1, 28), 20240000 + month * 100 + 28))
    schema = "EventCode string, Actor2CountryCode string, SQLDATE int, DATEADDED long"
    late = [("163", "A", 20240515, 20240601)] * 40 + [("163", "new", 20240620, 20240701)]
    plain, more = (
        {(r.month, r.Actor2CountryCode): r for r in forecast.forecast_monthly_sanctions(spark.createDataFrame(x, schema)).collect()}
        for x in (rows, rows + late)
    )
    june = dt.date(2024, 6, 1)
    assert {k for k in plain if k[0] == june} == {k for k in more if k[0] == june} and (dt.date(2024, 7, 1), "new") not in more
    for key, row in plain.items():
        inside = [r for r in rows if r[1] == key[1] and r[2] // 100 == key[0].year * 100 + key[0].month]
        before = [r for r in rows if r[1] == key[1] and r[2] // 100 == key[0].year * 100 + key[0].month - 1]
        assert (row.actual, row.previous) == (len(inside), len(before)) and row.forecast >= 0
        if key[0] == june:
            assert abs(more[key].forecast - row.forecast) < 1e-9 and more[key].previous == row.previous
    assert forecast.forecast_monthly_sanctions(spark.createDataFrame([], schema)).count() == 0
    only = forecast.forecast_monthly_sanctions(spark.createDataFrame([("163", "A", 20240710, 20240731)], schema)).collect()
    assert [(r.month.month, r.actual, r.previous) for r in only] == [(8, 0, 1)]


def test_profile_of_odd_columns(spark):
    rows = [("" if i % 2 else "a ", float("nan") if i < 7 else -0.0 if i % 2 else 0.0, i if i >= 7 else 3, dt.date(2024, 1, 1 + i % 3), None) for i in range(700)]
    table = spark.createDataFrame(rows, "s string, d double, n long, day date, none string")
    found = {r.column_name: tuple(r)[1:] for r in upkeep.profile_columns(table).collect()}
    n = found.pop("n")
    assert n[:2] == ("bigint", 0) and abs(n[2] - 694) < 35 and n[3:] == (3.0, 699.0, ["3"])
    assert found == {
        "s": ("string", 0, 2, None, None, ["", "a "]),
        "d": ("double", 7, 1, 0.0, 0.0, None),
        "day": ("date", 0, 3, 20240101.0, 20240103.0, ["20240101", "20240102", "20240103"]),
        "none": ("string", 700, 0, None, None, []),
    }
