"""The fact in versions: loads at once, keys that enter once, partial releases, restores and expiry."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from terrastar.plans import versioned
from terrastar.plans.versioned import FACT, REFUSED
from terrastar.session import new_run_dir

ROWS = "indicator_code string, country_code string, year int, value double"


def _values(tables, version=None):
    return sorted(tuple(r) for r in tables.read(FACT, version).select("indicator_code", "country_code", "year", "value").collect())


def _local(path):
    return path.replace("file:", "", 1)


def test_only_stored_keys_of_a_deliverys_years_are_compared(spark):
    tables = versioned.open_fact(spark, new_run_dir(spark, "t-years"))
    versioned.load_fact(tables, spark.createDataFrame([("A", "X", year, 1.0) for year in range(1990, 2000)], ROWS))
    delivery = spark.createDataFrame([("A", "X", 1992, 2.0), ("A", "Y", 1996, 2.0), ("A", "Y", 2004, 2.0)], ROWS)
    parts = tables.latest(tables.state()[1])[FACT]
    assert sorted(r["year"] for r in versioned.stored_keys(tables, parts, delivery).collect()) == [1992, 1996]
    versioned.append_new_keys(tables, delivery, "later")
    assert _values(tables) == sorted([("A", "X", year, 1) for year in range(1990, 2000)] + [("A", "Y", 1996, 2), ("A", "Y", 2004, 2)])
    assert [tuple(r) for r in tables.read(REFUSED).select("year", "reason").collect()] == [(1992, "the key is already stored")]


def test_a_reader_that_began_before_the_expiry_can_finish(spark):
    tables = versioned.open_fact(spark, new_run_dir(spark, "t-reader"))
    for n in range(3):
        versioned.load_fact(tables, spark.createDataFrame([("A", "X", 2000, float(n))], ROWS), replace=True)
    with tables.reading(1) as table:
        begun = table(FACT)
        tables.expire(1)
        assert begun.first()["value"] == 0
    tables.expire(1)
    assert len(tables.state()[1]["versions"]) == 1


def test_deliveries_at_once_enter_each_key_once(spark):
    root = new_run_dir(spark, "t-at-once")
    tables = versioned.open_fact(spark, root)
    versioned.append_new_keys(tables, spark.createDataFrame([("A", "X", y, 1.0) for y in range(1990, 1995)], ROWS), "first")
    deliveries = [[("A", "X", y, float(d)) for y in range(1990, 2000)] + [(f"own{d}", "X", 2000, v) for v in (1.5, 9.0, 9.0)]
                  + [("long", "TOOLONG", 2000, 1.0), ("A", "X", 2000, float("inf"))] for d in range(3)]

    def append(d):  # every delivery with an object of its own, as from different machines
        versioned.append_new_keys(versioned.open_fact(spark, root), spark.createDataFrame(deliveries[d], ROWS), str(d))

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(append, range(3)))
    rows = tables.read(FACT).collect()
    assert sorted(r["indicator_id"] for r in rows) == list(range(13))
    assert sorted(r["indicator_id"] for r in rows if r["year"] < 1995) == list(range(5))
    assert {(r["indicator_code"], r["country_code"], r["year"]) for r in rows} == {("A", "X", y) for y in range(1990, 2000)} | {(f"own{d}", "X", 2000) for d in range(3)}
    assert all(r["value"] == (9 if r["year"] == 2000 else 1) for r in rows if r["year"] not in range(1995, 2000))
    refused = tables.read(REFUSED).groupBy("delivery").agg(F.sum("copies")).collect()
    total = sum(n for _, n in refused)
    assert total + len(rows) == 5 + sum(map(len, deliveries))
    assert {r[0] for r in tables.read(REFUSED).select("reason").distinct().collect()} == {
        "the key is already stored", "another row of the delivery has this key", "country_code longer than 3", "value outside the 64-bit range"}


def test_only_files_that_may_hold_a_key_are_read(spark):
    tables = versioned.open_fact(spark, new_run_dir(spark, "t-scan"))
    versioned.load_fact(tables, spark.createDataFrame([(f"I{i}", "X", 1990 + i % 2, 1.0) for i in range(200)], ROWS))
    parts = tables.latest(tables.state()[1])[FACT]
    near = tables.may_hold(FACT, parts, spark.createDataFrame([("I4", "X", 1990, 1.0)], ROWS))
    assert len(parts) > 40 and 1 <= len(near) < 5 and len({p["bucket"] for p in near}) == 1
    assert tables.may_hold(FACT, parts, spark.createDataFrame([("I4", "X", 2010, 1.0)], ROWS)) == []
