"""Package and file deliveries through the whole pipeline, and the notebook conversions."""

import contextlib
import datetime as dt
import io
import json
import os

import pytest

from terrastar.functions.numeric import to_datetime, to_numeric
from terrastar.operators.landing import csv_write
from terrastar.operators.transforms import filter_equals, select_columns
from terrastar.plans.pipeline import fresh_workspace, run_file_pipeline, run_package_pipeline
from terrastar.session import new_run_dir
from terrastar.specs import DATASETS, DatasetSpec


def _descriptors(spark, package, resource, path, fields):
    doc = {"name": package, "resources": [
        {"name": resource + "_json", "path": "data/x.json", "format": "json"},
        {"name": resource, "path": path, "format": "csv",
         "schema": {"fields": [{"name": n, "type": t} for n, t in fields]}}]}
    return spark.createDataFrame([(package, "1.0.0", json.dumps(doc))],
                                 "package_name string, version string, descriptor string")


def test_package_delivery_loads_the_dimension(spark):
    root = new_run_dir(spark, "t-pkg")
    fields = [("Source", "string"), ("Date", "date"), ("Mean", "number")]
    descriptors = _descriptors(spark, "temp-pkg", "monthly", "data/monthly.csv", fields)
    rows = [("GCAG", dt.date(2000, 1, 1), 0.5), ("GISTEMP", dt.date(2000, 1, 1), 0.4),
            ("GCAG", dt.date(2000, 2, 1), 0.7), ("GISTEMP", dt.date(2000, 2, 1), 0.6)]
    csv_write(spark.createDataFrame(rows, "source string, date date, mean double"),
              f"{root}/packages/temp-pkg/data/monthly.csv")
    ds = DatasetSpec("t", "temperature_raw", "temperature_staging", "temperature_dimension",
                     "package", "temp-pkg", "monthly", ("source", "year", "mean"))
    ws = fresh_workspace(spark, "t-pkg")
    run_package_pipeline(ws, ds, descriptors, f"{root}/packages")
    got = sorted(map(tuple, ws.warehouse.table("temperature_dimension").collect()))
    assert got == [(dt.date(2000, 1, 1), 0.5, 0.4), (dt.date(2000, 2, 1), 0.7, 0.6)]


def test_unknown_resource_and_header_mismatch_fail(spark):
    descriptors = _descriptors(spark, "p", "r", "data/r.csv", [("A", "string")])
    ws = fresh_workspace(spark, "t-pkg-bad")
    bad = DatasetSpec("t", "x", "glacier_staging", "glacier_dimension", "package", "p", "nope",
                      ("a",))
    with pytest.raises(LookupError):
        run_package_pipeline(ws, bad, descriptors, "/nonexistent")
    with pytest.raises(LookupError):
        run_package_pipeline(ws, DatasetSpec("t", "x", "glacier_staging", "glacier_dimension",
                                             "package", "other", "r", ("a",)),
                             descriptors, "/nonexistent")


def test_file_delivery_binds_countries_by_name(spark):
    from terrastar.plans.indicators import COUNTRIES_COLUMNS
    root = new_run_dir(spark, "t-file")
    os.makedirs(root, exist_ok=True)
    filler = ",".join([""] * (len(COUNTRIES_COLUMNS) - 10))
    with open(f"{root}/Country.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(COUNTRIES_COLUMNS) + "\n")
        # made-up areas for the test
        fh.write('NA,"Namland, the",Namland,Namland,NA,Dollar,"two\nlines",South,Low income,NA,'
                 + filler + "\n")
        fh.write('WLD,World ,World,World,1W,"","","","",1W,' + filler + "\n")
    ws = fresh_workspace(spark, "t-file")
    run_file_pipeline(ws, DATASETS["country_info"], f"{root}/Country.csv")
    got = sorted(map(tuple, ws.warehouse.table("countries_dimension").collect()))
    assert got == [("NA", "Namland, the", "NA", "Dollar", "South", "Low income"),
                   ("WLD", "World ", "1W", "", "", "")]
    missing = f"{root}/Short.csv"
    with open(missing, "w", encoding="utf-8") as fh:
        fh.write("country_code,shortname\nAAA,Aland\n")
    with pytest.raises(ValueError):
        run_file_pipeline(ws, DATASETS["country_info"], missing)
    assert ws.warehouse.table("countries_dimension").count() == 2


def test_notebook_conversions(spark):
    df = spark.createDataFrame([("1.5", "2000-01-15"), ("", "2000-02-15"), ("NaN", None)],
                               "v string, d string")
    out = to_datetime(to_numeric(df, ["v"]), ["d"]).collect()
    assert [r["v"] for r in out] == [1.5, None, None]
    assert out[0]["d"] == dt.datetime(2000, 1, 15)
    with pytest.raises(Exception):
        to_numeric(spark.createDataFrame([("abc",)], "v string"), ["v"]).collect()


def test_select_and_exact_filter(spark):
    df = spark.createDataFrame([("World", 1), ("world", 2), (None, 3)], "n string, v int")
    assert [tuple(r) for r in select_columns(filter_equals(df, "n", "World"), ["v", "n"])
            .collect()] == [(1, "World")]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        filter_equals(df, "n", "World").explain()
    assert "World" in out.getvalue()


def test_load_query_binds_by_position_and_fills_unlisted(spark):
    ws = fresh_workspace(spark, "t-query")
    from terrastar.plans.pipeline import load_query, stage_csv
    root = new_run_dir(spark, "t-query")
    rows = spark.createDataFrame([(1945, 0.5, 3), (1946, -0.5, None)],
                                 "year int, mean_cumulative_mass_balance double, "
                                 "number_of_observations int")
    csv_write(rows, f"{root}/glacier")
    stage_csv(ws, f"{root}/glacier", "glacier_staging")
    stage_csv(ws, f"{root}/glacier", "glacier_staging")
    assert ws.warehouse.table("glacier_staging").count() == 4
    staging = ws.warehouse.qualified("glacier_staging")
    load_query(ws, "glacier_dimension",
               f'SELECT DISTINCT "year", "mean_cumulative_mass_balance" FROM {staging}',
               ["year", "cumulative_mass"], mode="replace")
    assert sorted(map(tuple, ws.warehouse.table("glacier_dimension").collect())) == [
        (1945, 0.5), (1946, -0.5)]
    with pytest.raises(ValueError):
        load_query(ws, "glacier_dimension", f"SELECT year FROM {staging}",
                   ["year", "cumulative_mass"])
    with pytest.raises(Exception):
        load_query(ws, "glacier_dimension", f"SELECT year FROM {staging}", ["year"])
    assert ws.warehouse.table("glacier_dimension").count() == 2


def test_align_series_matches_null_keys(spark):
    from terrastar.operators.series import align_series
    left = spark.createDataFrame([(None, 1.0), (1, 2.0)], "k int, a double")
    right = spark.createDataFrame([(None, 3.0), (1, 4.0), (1, 5.0)], "k int, b double")
    got = sorted(map(tuple, align_series(left, right, "k").collect()), key=str)
    assert got == sorted([(None, 1.0, 3.0), (1, 2.0, 4.0), (1, 2.0, 5.0)], key=str)


def test_write_bucketed_records_buckets(spark):
    from terrastar.operators.tables import write_bucketed
    ws = fresh_workspace(spark, "t-bucket")
    df = spark.createDataFrame([(f"K{i % 5}", i) for i in range(50)], "k string, v int")
    name = ws.warehouse.qualified("bucketed")
    write_bucketed(df, name, "k", 4, ["v"])
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert info["Num Buckets"] == "4" and info["Bucket Columns"] == "[`k`]"
    assert spark.table(name).count() == 50


def test_field_names_are_normalised():
    from terrastar.sources.packages import normalize_field_name
    assert normalize_field_name("Mean cumulative mass balance") == "mean_cumulative_mass_balance"
    assert normalize_field_name("GMSL  uncertainty") == "gmsl_uncertainty"
    assert normalize_field_name("Données (€/km)") == "données_km_"
