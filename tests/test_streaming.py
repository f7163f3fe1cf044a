"""Streaming jobs over files that arrive in several batches, with restarts in between."""

import datetime as dt

from pyspark.sql import functions as F

from terrastar.operators.transforms import temperature_dimension
from terrastar.plans.pipeline import fresh_workspace, load_query
from terrastar.session import new_run_dir
from terrastar.streaming import jobs

TEMP_SCHEMA = "source string, date date, mean double"
FACT_SCHEMA = ("country_name string, country_code string, indicator_name string, "
               "indicator_code string, year int, value double")


def _arrive(spark, folder, rows, schema, name):
    """New files land in the watched folder (``name`` only labels the batch)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_temperature_pivot_takes_late_and_repeated_readings(spark):
    root = new_run_dir(spark, "t-stream-temp")
    inbox, paths = f"{root}/inbox", jobs.StreamPaths(f"{root}/job")
    schema = spark.createDataFrame([], TEMP_SCHEMA).schema
    d1, d2 = dt.date(2000, 1, 1), dt.date(2000, 2, 1)
    batches = [
        [("GCAG", d1, 0.5), ("GISTEMP", d1, 0.6)],
        [("GCAG", d2, 0.1), ("GCAG", d1, 0.5)],          # a repeat
        [("GCAG", d1, 0.9), ("GISTEMP", d2, None), ("gcag ", d2, 5.0)],  # late reading
    ]
    seen = []
    for i, rows in enumerate(batches):
        _arrive(spark, inbox, rows, TEMP_SCHEMA, f"part{i}")
        seen += rows
        out = jobs.run_temperature_pivot(spark, jobs.arriving_files(spark, inbox, schema), paths)
    expected = temperature_dimension(spark.createDataFrame(seen, TEMP_SCHEMA))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    again = jobs.run_temperature_pivot(spark, jobs.arriving_files(spark, inbox, schema), paths)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, expected.collect()))


def _fact_rows(offset, n):
    return [("Area", f"A{i % 3:02d}", "Name", f"X.{i % 4}", 1960 + i % 50, float(i) + 0.5)
            for i in range(offset, offset + n)]


def test_counts_by_year_survive_restarts(spark):
    root = new_run_dir(spark, "t-stream-counts")
    inbox, paths = f"{root}/inbox", jobs.StreamPaths(f"{root}/job")
    schema = spark.createDataFrame([], FACT_SCHEMA).schema
    seen = []
    for i in range(3):
        rows = _fact_rows(i * 20, 20) + [("Late", "A01", "Name", "X.1", 1960, None)]
        _arrive(spark, inbox, rows, FACT_SCHEMA, f"part{i}")
        seen += rows
        out = jobs.run_counts_by_year(spark, jobs.arriving_files(spark, inbox, schema), paths)
    df = spark.createDataFrame(seen, FACT_SCHEMA)
    expected = df.groupBy("year").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count("value").alias("valued_rows"),
                                      F.count_distinct("country_code").alias("areas"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_into_fact_is_exactly_once(spark):
    ws = fresh_workspace(spark, "t-stream-fact")
    inbox, paths = f"{ws.root}/inbox", jobs.StreamPaths(f"{ws.root}/job")
    load_query(ws, "indicators_fact", "SELECT 'LOADED', 'AAA', 2000, 7", ["indicator_code", "country_code", "year", "value"], mode="replace")
    schema = spark.createDataFrame([], FACT_SCHEMA).schema
    bad = [("Bad", "TOOLONG", "Name", "X.1", 1990, 1.0), ("Bad", "A01", "Name", None, 1990, 1.0)]
    for i in range(3):
        _arrive(spark, inbox, _fact_rows(i * 30, 30) + (bad if i == 1 else []), FACT_SCHEMA,
                f"part{i}")
        fact = jobs.run_stream_to_fact(jobs.arriving_files(spark, inbox, schema), paths, ws.warehouse)

    def check(fact):
        rows = fact.collect()
        assert sorted(r["indicator_id"] for r in rows) == list(range(91))
        assert sorted(r["value"] for r in rows) == sorted([7] + [round(float(i) + 0.5) for i in range(90)])

    check(fact)
    # Batches that run again, as after a stop before their progress was saved, change nothing,
    # and put in what a stopped append left out.
    replay = spark.createDataFrame(_fact_rows(0, 30), FACT_SCHEMA)
    jobs.ingest_fact_batch(replay, 0, paths, ws.warehouse)
    check(ws.warehouse.table("indicators_fact"))
    spec = ws.production["indicators_fact"]
    ws.warehouse.replace(spec, spark.createDataFrame(fact.where("indicator_id not between 10 and 20").collect(), fact.schema))
    jobs.ingest_fact_batch(replay, 0, paths, ws.warehouse)
    check(jobs.run_stream_to_fact(jobs.arriving_files(spark, inbox, schema), paths, ws.warehouse))
    rejected = jobs.stream_rejected(spark, paths).collect()
    assert sorted(r["reason"] for r in rejected) == ["country_code longer than 3",
                                                    "indicator_code is NULL"]
