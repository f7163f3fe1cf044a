"""Projections: exact on plain series, better than repeating the last value on noisy ones."""

import numpy as np

from terrastar.operators.projections import project_series

SCHEMA = "country_code string, indicator_code string, year int, value double"


def _projected(spark, series):
    rows = [(c, "I", y, float(v)) for c, points in series.items() for y, v in points]
    found = {}
    for r in sorted(project_series(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect(), key=lambda r: r["year"]):
        found.setdefault(r["country_code"], []).append(r)
    return found


def test_constant_and_straight_series(spark):
    found = _projected(spark, {
        "flat": [(2000 + i, 0.1) for i in range(12) for _ in range(3)],
        "line": [(2000 + i, 5 + 2 * i) for i in range(15)],
        "gaps": [(2000 + 3 * i, 6 * i) for i in range(10)],
        "odd": [(2000 + i, 1) for i in range(10)] + [(2004, float("nan")), (2020, float("inf"))],
        "short": [(2000 + i, i) for i in range(9)]})
    assert set(found) == {"flat", "line", "gaps", "odd"}
    assert [(r["value"], r["low"], r["high"], r["test_error"], r["test_covered"]) for r in found["flat"]] == [(0.1, 0.1, 0.1, 0, 3)] * 5
    assert [(r["year"], r["value"]) for r in found["line"]] == [(2015 + i, 35 + 2 * i) for i in range(5)]
    assert found["line"][0]["test_error"] == 0 and found["line"][0]["naive_error"] == 4
    assert [round(r["value"], 9) for r in found["gaps"]] == [56, 58, 60, 62, 64]
    assert [r["year"] for r in found["odd"]] == [2010 + i for i in range(5)]


def test_held_back_years_are_covered_and_beat_the_last_value(spark):
    rng = np.random.default_rng(4)
    kinds = [lambda n: rng.normal(50, 9, n), lambda n: np.cumsum(rng.normal(0, 1, n)), lambda n: np.exp(rng.normal(10, 3, n)),
             lambda n: np.arange(n) * 3 + rng.normal(0, 4, n)]
    found = _projected(spark, {f"{i:03d}": list(enumerate(kinds[i % 4](rng.integers(10, 56)), 1960)) for i in range(600)})
    firsts = [rows[0] for rows in found.values()]
    assert len(firsts) == 600 and all(r["low"] <= r["value"] <= r["high"] for rows in found.values() for r in rows)
    assert np.mean([r["test_error"] > r["naive_error"] for r in firsts]) < 0.5
    assert 0.6 < np.mean([r["test_covered"] for r in firsts]) / 3 < 0.95


def test_held_back_years_do_not_help_their_own_test(spark):
    start = [(1990 + i, v) for i, v in enumerate([3, 9, 4, 8, 5, 7, 6, 9])]
    found = _projected(spark, {"a": start + [(1998 + i, 1e6) for i in range(3)], "b": start + [(1998 + i, 6.5) for i in range(3)]})
    guess = found["b"][0]["test_error"]
    assert found["a"][0]["test_covered"] == 0 and abs(found["a"][0]["test_error"] - 1e6) < 10 and guess < 3


def test_empty_table(spark):
    assert project_series(spark.createDataFrame([], SCHEMA)).collect() == []
