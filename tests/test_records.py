"""Delivered CSV files cut into records in parallel."""

import csv
import io
import random

import pytest

from terrastar.operators.landing import csv_write
from terrastar.session import new_run_dir
from terrastar.sources.csv import csv_strict
from terrastar.sources.records import MalformedDelivery, csv_delivery, csv_records, malformed_records


@pytest.fixture
def small_blocks(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set(key, before)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _file(tmp_path, rows, end="\n"):
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows(rows)
    path = tmp_path / "delivered.csv"
    path.write_bytes(text.getvalue().encode())
    return str(path), text.getvalue()


def test_records_of_a_file_in_many_blocks(spark, tmp_path, small_blocks):
    rng = random.Random(1)
    fields = ["", "a", "é,\n\n", 'q"uote', "x" * 30, 'two\n"lines"', "\r\n", " space "]
    rows = [["code", "name", "text"]] + [[rng.choice(fields) for _ in range(rng.choice([3, 3, 3, 2, 4]))] + ["end"] for _ in range(300)]
    rows[50][0] = "long\n" * 300  # spans several blocks
    path, text = _file(tmp_path, rows)
    got = sorted(csv_records(spark, path).collect(), key=lambda r: r["line"])
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    line, expected = 1, []
    for row in rows:
        own = io.StringIO()
        csv.writer(own, lineterminator="").writerow(row)
        expected.append((line, own.getvalue(), len(row), True))
        line += own.getvalue().count("\n") + 1
    assert [tuple(r)[1:] for r in got] == expected
    assert malformed_records(csv_records(spark, path), 4).count() == sum(len(r) != 4 for r in rows[1:])


def test_delivery_keeps_every_text_or_is_refused(spark, tmp_path, small_blocks):
    rows = [["code", "text"]] + [[f"c{i}", t] for i, t in enumerate(["NA", "\\N", "a,b", 'say "hi"', "two\nlines", " x ", "null"] * 20)]
    path, _ = _file(tmp_path, rows, end="\r\n")
    assert sorted(map(list, csv_delivery(spark, path).collect())) == sorted(rows[1:])
    with open(path, "a", newline="") as more:
        more.write('c,d,one too many\nlast,"never closed\n')
    with pytest.raises(MalformedDelivery, match="2 malformed records.* line 162 .* has 3 fields"):
        csv_delivery(spark, path)


def test_empty_fields_and_single_columns(spark, tmp_path):
    path = tmp_path / "one.csv"
    path.write_text('name\n\n""\nx\n\n')
    assert [r[0] for r in csv_delivery(spark, str(path)).collect()] == [None, "", "x", None]
    path.write_text("")
    with pytest.raises(MalformedDelivery):
        csv_delivery(spark, str(path))


def test_one_column_table_round_trips(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a\nb",), (None,), ("x,y",)], "name string").repartition(2)
    path = new_run_dir(spark, "one-column")
    csv_write(rows, path)
    assert sorted(map(str, csv_strict(spark, path, rows.schema).collect())) == sorted(map(str, rows.collect()))
    numbers = spark.createDataFrame([(1,), (None,), (3,)], "n int")
    csv_write(numbers, path)
    assert {r[0] for r in csv_strict(spark, path, numbers.schema).collect()} == {1, None, 3}
