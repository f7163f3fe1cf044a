"""Edge cases of the operators on small rows built here, including the failure paths."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from terrastar.functions.numeric import round_half_even_to_long
from terrastar.operators import series as S
from terrastar.operators.contracts import ContractViolation, check_contract, key_repeats
from terrastar.operators.joins import attach_climate
from terrastar.operators.landing import csv_write, parse_staging, rename_positional
from terrastar.operators.quality import EmptyTableError, check_not_empty
from terrastar.operators.transforms import glacier_dimension, temperature_dimension
from terrastar.plans.pipeline import fresh_workspace, run_dataset
from terrastar.session import new_run_dir
from terrastar.specs import DATASETS, PRODUCTION, STAGING, ColumnSpec, TableSpec

D1, D2, D3 = dt.date(2000, 1, 1), dt.date(2000, 2, 1), dt.date(2000, 3, 1)
TEMP = [("GCAG", D1, 0.5), ("GCAG", D1, 0.7), ("GISTEMP", D1, 0.6), ("GCAG", D2, -0.1),
        ("OTHER", D3, 9.0)]
TEMP_SCHEMA = "source string, date date, mean double"


def test_pivot_keeps_dates_with_missing_sources(spark):
    rows = temperature_dimension(spark.createDataFrame(TEMP, TEMP_SCHEMA)).collect()
    assert sorted(map(tuple, rows)) == [(D1, 0.7, 0.6), (D2, -0.1, None), (D3, None, None)]


def test_pivot_with_missing_source_fails_the_load(spark):
    ws = fresh_workspace(spark, "t-pivot")
    with pytest.raises(ContractViolation) as err:
        run_dataset(ws, DATASETS["global_temperature"], spark.createDataFrame(TEMP, TEMP_SCHEMA))
    assert {c for c, _, _ in err.value.report} == {"gcag", "gistemp"}
    assert ws.warehouse.table("temperature_dimension").count() == 0


def test_join_pairs_every_match(spark):
    rows = S.temperature_series(spark.createDataFrame(TEMP, TEMP_SCHEMA)).collect()
    assert sorted(map(tuple, rows)) == [(D1, 0.5, 0.6), (D1, 0.7, 0.6)]


def test_join_pairs_null_dates(spark):
    df = spark.createDataFrame([("GCAG", None, 1.0), ("GISTEMP", None, 2.0)], TEMP_SCHEMA)
    assert [tuple(r) for r in S.temperature_series(df).collect()] == [(None, 1.0, 2.0)]


def test_glacier_distinct_keeps_two_values_of_a_year(spark):
    df = spark.createDataFrame([(1945, 0.0, None), (1946, -1.0, 1), (1946, -1.0, 2),
                                (1946, -1.5, 2)],
                               "year int, mean_cumulative_mass_balance double, "
                               "number_of_observations int")
    dim = glacier_dimension(df)
    assert dim.count() == 3
    assert [tuple(r) for r in key_repeats(dim, ["year"]).collect()] == [(1946, 2)]


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (3.5,), (0.7,)], "v double")
    assert [r[0] for r in df.select(round_half_even_to_long("v")).collect()] == [2, -2, 4, 1]


def test_rounding_overflow_raises(spark):
    df = spark.createDataFrame([(1e19,)], "v double")
    with pytest.raises(Exception):
        df.select(round_half_even_to_long("v")).collect()


def _countries_rows(spark, region="Polar"):
    """One made-up area for the test."""
    cols = STAGING["countries_staging"].column_names
    base = {c: None for c in cols}
    base.update(country_code="AAA", shortname="Aland", alpha_code="AA", currency_unit="Unit",
                region=region, income_group="High income")
    return spark.createDataFrame([tuple(base[c] for c in cols)],
                                 ", ".join(f"{c} string" for c in cols))


def test_null_in_required_column_fails_and_keeps_target(spark):
    ws = fresh_workspace(spark, "t-notnull")
    ds = DATASETS["country_info"]
    run_dataset(ws, ds, _countries_rows(spark))
    with pytest.raises(ContractViolation) as err:
        run_dataset(ws, ds, _countries_rows(spark, region=None))
    assert [c for c, _, _ in err.value.report] == ["region"]
    assert [r["region"] for r in ws.warehouse.table("countries_dimension").collect()] == ["Polar"]


def test_length_limit_counts_characters(spark):
    spec = TableSpec("t", (ColumnSpec("code", "string", True, 3),))
    ok = spark.createDataFrame([("ABC",), ("ÄÖÜ",)], "code string")
    assert check_contract(ok, spec) == []
    with pytest.raises(ContractViolation):
        check_contract(spark.createDataFrame([("ABCD",)], "code string"), spec)


def _indicator_rows(spark, rows):
    return spark.createDataFrame(rows, "country_name string, country_code string, "
                                       "indicator_name string, indicator_code string, "
                                       "year int, value double")


def test_appended_ids_continue_after_the_maximum(spark):
    ws = fresh_workspace(spark, "t-ids")
    ds = DATASETS["indicators"]
    first = [("A", "AAA", "x", "X.1", 1960 + i, float(i)) for i in range(3)]
    second = [("B", "BBB", "y", "Y.1", 1990 + i, float(i)) for i in range(2)]
    run_dataset(ws, ds, _indicator_rows(spark, first))
    run_dataset(ws, ds, _indicator_rows(spark, second), mode="append")
    rows = ws.warehouse.table("indicators_fact").collect()
    ids = {r["indicator_code"]: set() for r in rows}
    for r in rows:
        ids[r["indicator_code"]].add(r["indicator_id"])
    assert ids == {"X.1": {0, 1, 2}, "Y.1": {3, 4}}


def test_failed_append_leaves_table_unchanged(spark):
    ws = fresh_workspace(spark, "t-append-fail")
    ds = DATASETS["indicators"]
    run_dataset(ws, ds, _indicator_rows(spark, [("A", "AAA", "x", "X.1", 1960, 1.0)]))
    for bad in ([("B", "BBBB", "y", "Y.1", 1990, 1.0)], [("B", "BBB", "y", "Y.1", 1990, 1e19)],
                [("B", None, "y", "Y.1", 1990, 1.0)]):
        with pytest.raises(ContractViolation):
            run_dataset(ws, ds, _indicator_rows(spark, bad), mode="append")
    assert [tuple(r) for r in ws.warehouse.table("indicators_fact").collect()] == [
        (0, "X.1", "AAA", 1960, 1)]


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_strict_csv_quoting(spark):
    folder = new_run_dir(spark, "t-quote")
    spec = TableSpec("q", tuple(ColumnSpec(c, "string") for c in "abcde"))
    _write_text(f"{folder}/q.csv", 'a,b,c,d,e\n"a ""b"", c",NA,"",,"two\nlines"\n')
    rows = parse_staging(spark, f"{folder}/q.csv", spec).collect()
    assert [tuple(r) for r in rows] == [('a "b", c', "NA", "", None, "two\nlines")]


@pytest.mark.parametrize("body", ["1,2,3\n", "1\n", "1.0,2\n"])
def test_strict_csv_rejects_malformed_lines(spark, body):
    folder = new_run_dir(spark, "t-bad")
    spec = TableSpec("b", (ColumnSpec("a", "int"), ColumnSpec("b", "int")))
    _write_text(f"{folder}/b.csv", "a,b\n0,0\n" + body)
    with pytest.raises(Exception):
        parse_staging(spark, f"{folder}/b.csv", spec).collect()


def test_staging_append_twice_doubles_rows(spark):
    ws = fresh_workspace(spark, "t-stage")
    spec = STAGING["glacier_staging"]
    dest = ws.lake_path("glacier")
    rows = spark.createDataFrame([(1945, 0.0, None), (1946, -1.0, 1), (1947, -1.5, 2)],
                                 spec.struct())
    csv_write(rows, dest)
    for _ in range(2):
        ws.warehouse.append(spec, parse_staging(spark, dest, spec), check=False)
    assert ws.warehouse.table(spec.name).count() == 6


def test_arity_mismatch_fails_before_writing(spark):
    ws = fresh_workspace(spark, "t-arity")
    spec = STAGING["co2_ppm_staging"]
    ws.warehouse.create(spec)
    three = spark.createDataFrame([(D1, 1.0, 2.0)], "date date, decimal_date double, average double")
    with pytest.raises(Exception):
        ws.warehouse.append(spec, three, check=False)
    assert ws.warehouse.table(spec.name).count() == 0


def test_rerun_gives_the_same_rows(spark):
    ws = fresh_workspace(spark, "t-rerun")
    ds = DATASETS["glacier_mass_balance"]
    df = spark.createDataFrame([(1945, 0.0, None), (1946, -1.0, 1), (1946, -1.0, 1)],
                               STAGING["glacier_staging"].struct())
    run_dataset(ws, ds, df)
    once = sorted(map(tuple, ws.warehouse.table(ds.production).collect()))
    run_dataset(ws, ds, df)
    assert sorted(map(tuple, ws.warehouse.table(ds.production).collect())) == once


def test_empty_table_gate(spark):
    one = spark.createDataFrame([(1,)], "x int")
    empty = spark.createDataFrame([], "x int")
    with pytest.raises(EmptyTableError, match="nothing_here"):
        check_not_empty(spark, {"one": one, "nothing_here": empty})
    assert [tuple(r) for r in check_not_empty(spark, {"one": one}).collect()] == [(1, "one")]


def test_positional_rename_needs_matching_count(spark):
    with pytest.raises(ValueError):
        rename_positional(spark.createDataFrame([(1, 2, 3)], "a int, b int, c int"), ["x", "y"])


def test_world_filter_is_exact(spark):
    df = spark.createDataFrame([("World", "WLD", 2000, 1.0), ("world", "WLD", 2000, 2.0),
                                (None, "WLD", 2000, 3.0)],
                               "country_name string, country_code string, year int, value double")
    assert [tuple(r) for r in S.world_population_series(df).collect()] == [(2000, 1.0)]


def test_change_over_span(spark):
    df = spark.createDataFrame([(1960, 3.0), (1990, 5.0), (2016, 7.5)], "t int, v double")
    r = S.change_over_span(df, [], "t", "v").first()
    assert (r["change"], r["ratio"], r["percent_change"]) == (4.5, 2.5, 150.0)


def test_change_from_baseline(spark):
    df = spark.createDataFrame([(dt.date(1960, 1, 1), 3.0), (dt.date(1990, 1, 1), 5.0),
                                (dt.date(2016, 1, 1), 7.5)], "d date, v double")
    out = S.change_from_baseline(df, "d", {"v": "delta"}, 1960, 1990)
    assert [r["delta"] for r in out.orderBy("d").collect()] == [-1.0, 1.0, 3.5]


def test_climate_roll_up_keeps_fact_grain(spark):
    fact = spark.createDataFrame([("AAA", "X.1", 2000, 1.0)],
                                 "country_code string, indicator_code string, year int, "
                                 "value double")
    temp = spark.createDataFrame([("GCAG", dt.date(2000, m, 1), float(m)) for m in range(1, 13)]
                                 + [("GISTEMP", dt.date(2000, m, 1), 1.0) for m in range(1, 13)],
                                 TEMP_SCHEMA)
    empty_g = spark.createDataFrame([], "year int, mean_cumulative_mass_balance double, "
                                        "number_of_observations int")
    empty_s = spark.createDataFrame([], "time date, gmsl double, uncertainty double")
    empty_c = spark.createDataFrame([], "date date, decimal_date double, average double, "
                                        "interpolated double, trend double, number_days int")
    yearly = S.climate_by_year(temp, empty_g, empty_s, empty_c)
    rows = attach_climate(fact, yearly).collect()
    assert len(rows) == 1 and rows[0]["gcag"] == 6.5 and rows[0]["gistemp"] == 1.0


def test_production_specs_are_all_required():
    assert all(c.required for spec in PRODUCTION.values() for c in spec.columns)


def test_replace_after_failed_cast_keeps_old_rows(spark):
    ws = fresh_workspace(spark, "t-cast")
    ds = DATASETS["sea_level_change"]
    good = spark.createDataFrame([(D1, 1.5, 0.1)], STAGING["sealevel_staging"].struct())
    bad = spark.createDataFrame([(D2, float("nan"), 0.1)], STAGING["sealevel_staging"].struct())
    run_dataset(ws, ds, good)
    with pytest.raises(ContractViolation):
        run_dataset(ws, ds, bad)
    assert [tuple(r) for r in ws.warehouse.table(ds.production).collect()] == [(D1, 2)]
    assert ws.warehouse.table(ds.production).where(F.col("sealevel") == 2).count() == 1


def test_cast_to_schema_binds_by_name_and_casts(spark):
    from terrastar.operators.contracts import cast_to_schema
    spec = TableSpec("t", (ColumnSpec("year", "int"), ColumnSpec("base", "smallint")))
    df = spark.createDataFrame([("2010", 1999, "x")], "base string, year long, other string")
    out = cast_to_schema(df, spec)
    assert out.columns == ["year", "base"]
    assert [tuple(r) for r in out.collect()] == [(1999, 2010)]
    with pytest.raises(Exception):
        cast_to_schema(spark.createDataFrame([("2004-06", 1)], "base string, year int"),
                       spec).collect()


def test_empty_batch_fails_and_keeps_previous_rows(spark):
    from terrastar.operators.quality import EmptyTableError
    ws = fresh_workspace(spark, "t-empty")
    ds = DATASETS["glacier_mass_balance"]
    schema = STAGING["glacier_staging"].struct()
    run_dataset(ws, ds, spark.createDataFrame([(1945, 0.0, None)], schema))
    with pytest.raises(EmptyTableError):
        run_dataset(ws, ds, spark.createDataFrame([], schema))
    assert [tuple(r) for r in ws.warehouse.table(ds.production).collect()] == [(1945, 0.0)]


def test_conversions_fail_without_ansi_mode(spark):
    from terrastar.functions.numeric import to_numeric
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for value in (1e19, float("nan"), float("inf")):
            df = spark.createDataFrame([(value,)], "v double")
            with pytest.raises(Exception):
                df.select(round_half_even_to_long("v")).collect()
        with pytest.raises(Exception):
            to_numeric(spark.createDataFrame([("abc",)], "v string"), ["v"]).collect()
        ok = spark.createDataFrame([(2.5,), (None,)], "v double")
        assert [r[0] for r in ok.select(round_half_even_to_long("v")).collect()] == [2, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
