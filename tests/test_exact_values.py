"""Values and rows that must survive loading and analysis exactly, with expected rows by hand."""

import datetime as dt
import json

import pytest

from terrastar.operators import landing, series, transforms
from terrastar.operators.landing import csv_write
from terrastar.session import new_run_dir
from terrastar.sources import csv, packages


def test_csv_keeps_every_text(spark):
    rows = [(1, "\\N"), (2, ""), (3, None), (4, "NA"), (5, 'a "b"\n,c '), (6, "null")]
    path = new_run_dir(spark, "exact")
    df = spark.createDataFrame(rows, "id int, text string")
    csv_write(df, path)
    assert sorted(tuple(r) for r in csv.csv_strict(spark, path, df.schema).collect()) == rows


def test_base_period_takes_whole_numbers_alone(spark):
    df = spark.createDataFrame([("2010",), ("2010\n",), (" 2010",), ("2004-06",)], "base_period string")
    got = [r[0] for r in df.select(transforms.whole_smallint("base_period")).collect()]
    assert got == [2010, None, None, None]


def test_text_after_a_descriptor_makes_it_invalid(spark):
    good = json.dumps({"name": "p", "resources": [{"name": "r", "path": "r.csv", "format": "csv"}]})
    df = spark.createDataFrame([("a", "1", good), ("b", "1", good + " {}"), ("c", "1", good + ", 1"), ("d", "1", None)],
                               "package_name string, version string, descriptor string")
    listing = packages.list_package_resources(df)
    assert [r["package_name"] for r in listing.resources.collect()] == ["a"]
    assert sorted(r["package_name"] for r in listing.rejected.collect()) == ["b", "c", "d"]


def test_a_resource_comes_from_the_highest_version(spark):
    entry = lambda *names: json.dumps({"resources": [{"name": n, "path": f"{n}-{len(names)}.csv"} for n in names]})
    df = spark.createDataFrame([("p", "1.9.0", entry("old", "both")), ("p", "1.10.0", entry("both"))],
                               "package_name string, version string, descriptor string")
    assert packages.resolve_resource(df, "p", "both").path == "both-1.csv"
    assert packages.resolve_resource(df, "p", "both", version="1.9.0").path == "both-2.csv"
    assert packages.resolve_resource(df, "p", "old", version="1.9.0").path == "old-2.csv"
    for name in ("old", "new"):  # the highest version counts, whether it has the resource or not
        with pytest.raises(LookupError):
            packages.resolve_resource(df, "p", name)


def test_one_descriptor_of_many_versions_reaches_the_driver(spark, monkeypatch):
    rows = [("p", f"1.{i}", json.dumps({"resources": [{"name": "r", "path": f"{i}.csv"}]})) for i in range(200)]
    df = spark.createDataFrame(rows + [("p", "0.9", "[1]"), ("p", "3.0", "{")], "package_name string, version string, descriptor string")
    sizes, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: sizes.append(len(out := collect(self))) or out)
    assert packages.resolve_resource(df, "p", "r").path == "199.csv"
    assert sizes == [1]


def test_two_dates_of_a_month_count_as_one(spark):
    rows = [("a", dt.date(2000, 1, 1), 1.0), ("a", dt.date(2000, 1, 20), 3.0), ("a", dt.date(2000, 2, 1), 4.0)]
    got = series.rolling_monthly_mean(spark.createDataFrame(rows, "k string, d date, v double"), "k", "d", "v", months=2)
    assert [tuple(r) for r in got.orderBy("d").collect()] == [("a", dt.date(2000, 1, 1), None, 1), ("a", dt.date(2000, 2, 1), 3.0, 2)]


def test_lake_files_are_compressed_and_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "FILE_ROWS", 10)
    dest = f"{tmp_path}/lake"
    rows = [(i, None if i % 7 == 0 else "" if i % 5 == 0 else f'a "name",\nin two lines {i}') for i in range(35)]
    df = spark.createDataFrame(rows, "id int, name string").coalesce(1)
    landing.land_files(df, dest, min_parts=1)
    assert len(list((tmp_path / "lake").glob("part-*.csv.gz"))) == 4
    assert sorted(tuple(r) for r in csv.csv_strict(spark, dest, df.schema).collect()) == rows
