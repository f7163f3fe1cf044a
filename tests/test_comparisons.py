"""Comparisons of countries and series, clean-up, merges and loads from SELECTs on small rows."""

import math

import pytest
from pyspark.sql import functions as F

from terrastar.operators.contracts import ContractViolation, add_ids_by_hash
from terrastar.operators.levels import level_breaks
from terrastar.operators.metadata import clean_series, search_series
from terrastar.operators.peers import aggregate_by_method, nearest_peers
from terrastar.plans.pipeline import fresh_workspace, load_query
from terrastar.plans.releases import compare_release, merge_release
from terrastar.specs import ColumnSpec, TableSpec

FACT = "country_code string, indicator_code string, year int, value double"


def test_level_break_is_found_where_the_level_changes(spark):
    jump = [("A", "X", 2000 + i, 1.0 if i < 6 else 9.0) for i in range(12)]
    flat = [("B", "X", 2000 + i, 3.3) for i in range(12)]
    short = [("C", "X", 2000 + i, float(i)) for i in range(9)]
    odd = [("A", "X", 2030, float("nan")), ("A", "X", 2031, None), ("A", "X", 2032, float("inf"))]
    row, = level_breaks(spark.createDataFrame(jump + flat + short + odd, FACT)).collect()
    assert (row["country_code"], row["years"], row["break_year"]) == ("A", 12, 2006)
    assert (row["mean_before"], row["mean_after"], row["explained"]) == pytest.approx((1.0, 9.0, 1.0))


def test_peers_are_nearest_by_standing_whatever_the_unit(spark):
    values = {"A": 1.0, "B": 2.0, "C": 50.0, "Z": 60.0}
    rows = [(c, f"I{i}", 2000, v * 10 ** i) for c, v in values.items() for i in range(5)]
    rows += [("A", "I0", 1990, 999.0), ("A", "ALONE", 2000, 1.0), ("B", "I0", 2001, None)]
    countries = spark.createDataFrame([("A", "r"), ("B", "r"), ("C", "r"), ("Z", "")], "country_code string, region string")
    got = {(r["country_code"], r["peer_code"]): (r["rank"], round(r["distance"], 9), r["shared_indicators"])
           for r in nearest_peers(spark.createDataFrame(rows, FACT), countries).collect()}
    assert got == {("A", "B"): (1, 0.5, 5), ("A", "C"): (2, 1.0, 5), ("B", "A"): (1, 0.5, 5),
                   ("B", "C"): (2, 0.5, 5), ("C", "B"): (1, 0.5, 5), ("C", "A"): (2, 1.0, 5)}


def test_regions_follow_each_indicators_method(spark):
    fact = [(c, i, y, v) for i in ("SUM", "GAP", "MED", "WAVG", "NONE")
            for c, y, v in (("A", 2000, 1.0), ("A", 2002, 3.0), ("B", 2000, 5.0))]
    series = [("SUM", " Sum "), ("GAP", "Gap-filled total"), ("MED", "median"), ("WAVG", "Weighted average"), ("NONE", None)]
    got = aggregate_by_method(
        spark.createDataFrame(fact, FACT),
        spark.createDataFrame(series, "series_code string, aggregation_method string"),
        spark.createDataFrame([("A", "r"), ("B", "r")], "country_code string, region string"),
        spark.createDataFrame([("A", 2000, 3.0), ("B", 2000, 1.0), ("A", 2002, 0.0)], "country_code string, year int, value double"))
    assert {(r["indicator_code"], r["year"]): (r["countries"], r["value"]) for r in got.collect()} == {
        ("SUM", 2000): (2, 6.0), ("SUM", 2002): (1, 3.0), ("MED", 2000): (2, 3.0), ("MED", 2002): (1, 3.0),
        ("GAP", 2000): (2, 6.0), ("GAP", 2001): (1, 2.0), ("GAP", 2002): (1, 3.0), ("WAVG", 2000): (2, 2.0)}


def test_search_scores_whole_words(spark):
    rows = [("S1", "Carbon, carbon!", None, "emission"), ("S2", "emissions", "", None), ("S3", "EMISSION of gas", None, None)]
    found = {r["series_code"]: r for r in search_series(
        spark.createDataFrame(rows, "series_code string, indicator_name string, short_definition string, long_definition string"),
        "carbon emission").collect()}
    assert {k: r["matched_words"] for k, r in found.items()} == {"S1": 2, "S3": 1}
    part = lambda n, f, length: math.log(1 + (3 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / (7 / 3))
    assert found["S1"]["score"] == pytest.approx(part(1, 2, 3) + part(2, 1, 3))


def test_series_clean_up(spark):
    schema = "series_code string, topic string, indicator_name string, periodicity string, base_period string, aggregation_method string"
    rows = [(" S1 ", "t", "n" * 120, "Annual", "2004-06", None), ("S1", "a", "n", "annual", " ", "sum"),
            ("S2", "t", "n", None, "20045", "sum"), ("S3" * 11, "t", "n", "x", None, "sum")]
    cleaned = clean_series(spark.createDataFrame(rows, schema))
    assert [tuple(r) for r in cleaned.rows.collect()] == [("S1", "t", "n" * 100, "annual", 2004, "")]
    assert {r["series_code"]: r["broken_rules"] for r in cleaned.rejected.collect()} == {
        "S2": ["base_period: not a year"], "S3" * 11: ["series_code: over 20 characters"]}
    assert dict(map(tuple, cleaned.changes.collect()))["periodicity"] == 2


def test_release_comparison(spark):
    stored = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "k string, v double")
    release = spark.createDataFrame([("b", 2.0), ("c", 4.0), ("d", 5.0)], "k string, v double")
    assert {tuple(r) for r in compare_release(stored, release, ["k"], "v").collect()} == {
        ("a", 1.0, 1.0, "kept"), ("b", 2.0, 2.0, "same"), ("c", 4.0, 3.0, "revised"), ("d", 5.0, None, "added")}


def test_merged_rows_are_stored_once_and_a_refused_merge_changes_nothing(spark):
    spec = TableSpec("readings", (ColumnSpec("k", "string", True), ColumnSpec("v", "double", True)), key=("k",), sort_key=("k",))
    ws, schema = fresh_workspace(spark, "t-merge"), "k string, v double"
    ws.warehouse.replace(spec, spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema))
    for status in ("revised", "same"):  # the second merge finds what the first stored
        merged = merge_release(ws, spec, spark.createDataFrame([("b", 3.0)], schema))
        assert {r["k"]: r["status"] for r in merged.collect()} == {"a": "kept", "b": status}
    table = ws.warehouse.table("readings")
    assert table.columns == ["k", "v"] and set(table.inputFiles()) == set(merged.inputFiles())
    for refused in (lambda rows: merge_release(ws, spec, rows), lambda rows: ws.warehouse.replace(spec, rows)):
        with pytest.raises(ContractViolation, match="v "):
            refused(spark.createDataFrame([("b", None)], schema))
    assert sorted(map(tuple, ws.warehouse.table("readings").collect())) == [("a", 1.0), ("b", 3.0)]


def test_select_loads_with_generated_ids_and_refuses_what_does_not_fit(spark):
    ws, columns = fresh_workspace(spark, "t-select"), ["indicator_code", "country_code", "year", "value"]
    load_query(ws, "indicators_fact", "SELECT 'X', 'AAA', id, id + 0.5D FROM range(2000, 2005)", columns, mode="replace")
    load_query(ws, "indicators_fact", "SELECT 'Y', 'BBB', 2000, 7", columns)
    before = sorted(map(tuple, ws.warehouse.table("indicators_fact").collect()))
    assert [r[0] for r in before] == list(range(6)) and before[5][1:] == ("Y", "BBB", 2000, 7)
    assert {r[3]: r[4] for r in before[:5]} == {2000: 2000, 2001: 2002, 2002: 2002, 2003: 2004, 2004: 2004}
    for mode in ("append", "replace"):
        with pytest.raises(ContractViolation, match="value"):
            load_query(ws, "indicators_fact", "SELECT 'X', 'AAA', 2000, 1e30", columns, mode=mode)
    assert sorted(map(tuple, ws.warehouse.table("indicators_fact").collect())) == before


def test_a_hot_key_is_dealt_to_several_tasks(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.col("id").cast("string")).alias("code"), "id")
    out = add_ids_by_hash(rows, "made", "code", 16).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["made"] for r in out) == list(range(4000))
    assert len({r["task"] for r in out if r["code"] == "HOT"}) >= 4


def test_equal_values_have_no_break_however_often_they_repeat(spark):
    from terrastar.operators.levels import level_breaks
    rows = [("A", "I", 2000 + i, 0.1) for i in range(12) for _ in range(3 if i == 5 else 1)]
    fact = spark.createDataFrame(rows, "country_code string, indicator_code string, year int, value double")
    assert level_breaks(fact).collect() == []
