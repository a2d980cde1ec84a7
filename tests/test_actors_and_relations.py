"""Influence, spellings, relations and surges against small brute-force versions."""

import datetime as dt

import numpy as np

from sanctionlens.operators import actors


def exact_scores(pairs, damping=0.85):
    names = sorted({name for pair in pairs for name in pair[:2]})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    matrix = np.zeros((n, n))
    for a, b, count in pairs:
        matrix[at[b], at[a]] += count
    totals = matrix.sum(axis=0)
    matrix = np.where(totals > 0, matrix / np.where(totals > 0, totals, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * matrix, np.full(n, (1 - damping) / n))))


def test_influence_solves_the_equations(spark):
    draw = np.random.default_rng(6)
    rings = [("a", "b", 1), ("b", "a", 7), ("c", "d", 2), ("d", "e", 2)]
    drawn = {(f"n{int(a)}", f"n{int(b)}"): int(c) for a, b, c in draw.integers(1, 40, (120, 3)) if a != b and a % 5}
    star = [(x, y, 1) for i in range(30) for x, y in (("hub", f"leaf{i}"), (f"leaf{i}", "hub"))]
    for pairs in (rings, star, [(a, b, c) for (a, b), c in drawn.items()], [("x", "y", 3)]):
        schema = "Actor1Name string, Actor2Name string, count long"
        found = {r.actor_name: r.score for r in actors.actor_influence(spark.createDataFrame(pairs, schema)).collect()}
        wanted = exact_scores(pairs)
        assert found.keys() == wanted.keys()
        assert all(abs(found[name] / score - 1) < 0.001 for name, score in wanted.items())
    assert actors.actor_influence(spark.createDataFrame([], schema)).count() == 0


def test_spellings_of_a_name_come_together(spark):
    # Made-up spellings with accents, composed and not, odd blanks and cases.
    names = ["S\u00c3O PAULO", "SA\u0303O PAULO", " sao\u00a0 paulo ", "SAO PAULO", "SAO PAULO", "IRAN", "IRAN ", " \t", "", None]
    rows = [(name, "IRAN" if i % 2 else None) for i, name in enumerate(names)]
    found = actors.resolve_actor_names(spark.createDataFrame(rows, "Actor1Name string, Actor2Name string"))
    assert {tuple(r) for r in found.collect()} == {
        ("S\u00c3O PAULO", "SAO PAULO", 1, 5),
        ("SA\u0303O PAULO", "SAO PAULO", 1, 5),
        (" sao\u00a0 paulo ", "SAO PAULO", 1, 5),
        ("SAO PAULO", "SAO PAULO", 2, 5),
        ("IRAN", "IRAN", 6, 7),
        ("IRAN ", "IRAN", 1, 7),
    }


def _events(spark, rows):
    """Events of (source, target, day offset, code, score), each with an id of its own."""
    day = lambda n: int(f"{dt.date(2024, 3, 1) + dt.timedelta(n):%Y%m%d}")
    full = [(i, a, b, day(n), code, score, 20250101) for i, (a, b, n, code, score) in enumerate(rows)]
    return spark.createDataFrame(
        full,
        "GLOBALEVENTID long, Actor1CountryCode string, Actor2CountryCode string, SQLDATE int, EventCode string, GoldsteinScale string, DATEADDED long",
    )
