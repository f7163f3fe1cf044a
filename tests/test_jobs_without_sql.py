"""Jobs whose results SQL cannot state exactly, checked against brute force or exact rules."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrastar.operators.contracts import ContractViolation
from terrastar.plans import files, indicators, loads, quality, climate
from terrastar.plans import streams
from terrastar.sources.raw import read_raw
from terrastar.specs import PRODUCTION, STAGING


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _fact_multiset(df):
    return Counter(tuple(r) for r in df.select("indicator_code", "country_code", "year",
                                               "value").collect())


def _expected_fact(spark, folder):
    return _fact_multiset(quality.cast_to_fact_types(spark, folder))


def _assert_dense(df, n):
    ids = sorted(r[0] for r in df.select("indicator_id").collect())
    assert ids == list(range(n))


def test_fact_load_is_the_cast_rows_with_dense_ids(spark, folder):
    fact = loads.load_indicators_fact(spark, folder)
    expected = _expected_fact(spark, folder)
    assert _fact_multiset(fact) == expected
    _assert_dense(fact, sum(expected.values()))


def test_stream_into_fact_holds_each_row_once(spark, folder):
    fact = streams.stream_indicators_to_fact(spark, folder)
    assert _fact_multiset(fact) == _expected_fact(spark, folder)
    assert fact.select("indicator_id").distinct().count() == fact.count()


def test_series_load_is_refused_with_its_report(spark, folder):
    with pytest.raises(ContractViolation, match="base_period"):
        loads.load_series_dimension(spark, folder)


def test_landing_round_trips_every_value(spark, folder):
    raw = read_raw(spark, folder, "indicators_raw")
    landed = files.land_indicator_files(spark, folder)
    back = landed.select("country_name", "country_code", "indicator_name", "indicator_code",
                         F.col("year").cast("int"), F.col("value").cast("double"))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, raw.collect()))


def test_approximate_distincts_are_close(spark, folder):
    raw = read_raw(spark, folder, "indicators_raw")
    exact = {r[0]: (r[1], r[2], r[3]) for r in raw.groupBy("indicator_code").agg(
        F.count(F.lit(1)), F.count_distinct("country_code"),
        F.count_distinct("country_code", "year")).collect()}
    est = indicators.approx_distinct_areas_per_indicator(spark, folder).collect()
    assert len(est) == len(exact)
    good = 0
    for r in est:
        rows, areas, keys = exact[r["indicator_code"]]
        assert r["rows"] == rows and r["areas_est"] >= 1
        good += abs(r["areas_est"] - areas) <= 0.05 * areas and abs(r["keys_est"] - keys) <= 0.05 * keys
    assert good >= 0.95 * len(est)


def test_approximate_quantiles_are_actual_values_near_the_rank(spark, folder):
    raw = read_raw(spark, folder, "indicators_raw").where("value IS NOT NULL AND NOT isnan(value)")
    groups = {}
    for r in raw.select("indicator_code", "value").collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in indicators.approx_value_quantiles_by_indicator(spark, folder).collect():
        values = sorted(groups[r["indicator_code"]])
        assert r["n"] == len(values)
        for q, got in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            assert got in values
            ranks = [i for i, v in enumerate(values) if v == got]
            target = q * len(values)
            assert min(abs(i - target) for i in ranks) <= 0.01 * len(values) + 1


def test_approximate_column_profile(spark, folder):
    raw = read_raw(spark, folder, "indicators_raw")
    rows = {r["column_name"]: r for r in indicators.approx_column_profile(spark, folder).collect()}
    for c in raw.columns:
        exact = raw.where(F.col(c).isNotNull()).select(c).distinct().count()
        assert rows[c]["rows"] == raw.count()
        assert abs(rows[c]["distinct_est"] - exact) <= max(1, 0.05 * exact)


def test_forecast_continues_the_series(spark, folder):
    out = climate.forecast_co2_trend(spark, folder).collect()
    last = read_raw(spark, folder, "co2_raw").agg(F.max("date"), F.max("trend")).first()
    assert len(out) == 60 and out[0]["date"] > last[0]
    assert abs(out[0]["forecast_trend"] - last[1]) < 10


def test_truncate_then_append_holds_exactly_the_appended_rows(spark, folder):
    from terrastar.plans.pipeline import fresh_workspace, run_dataset
    from terrastar.specs import DATASETS
    ws = fresh_workspace(spark, "t-truncate")
    ds = DATASETS["population_growth"]
    run_dataset(ws, ds, read_raw(spark, folder, ds.raw_table))
    ws.warehouse.truncate(ds.production)
    spec = PRODUCTION[ds.production]
    assert ws.warehouse.table(ds.production).count() == 0
    assert [c.name for c in ws.warehouse.describe(ds.production)] == spec.column_names
    rows = spark.createDataFrame([("AAA", 2000, 1.0), ("BBB", 2001, 2.0)],
                                 "country_code string, year int, population double")
    ws.warehouse.append(spec, rows)
    assert ws.warehouse.table(ds.production).count() == 2


def test_raw_rows_append_unchanged_into_staging(spark, folder):
    from terrastar.plans.pipeline import create_all, fresh_workspace
    from terrastar.specs import DATASETS
    ws = fresh_workspace(spark, "t-staging-law")
    create_all(ws)
    for ds in DATASETS.values():
        spec = STAGING[ds.staging]
        raw = read_raw(spark, folder, ds.raw_table).select(*spec.column_names)
        ws.warehouse.append(spec, raw, check=False)
        back = ws.warehouse.table(ds.staging)
        assert Counter(map(tuple, back.collect())) == Counter(map(tuple, raw.collect()))


def test_outlier_flags_follow_their_fences(spark, folder):
    import numpy as np
    out = indicators.indicator_outlier_flags(spark, folder).collect()
    for r in out:
        assert (r["direction"] == "low" and r["value"] < r["lower_bound"]) or \
               (r["direction"] == "high" and r["value"] > r["upper_bound"])
    raw = read_raw(spark, folder, "indicators_raw").where("value IS NOT NULL")
    values = {}
    for r in raw.select("indicator_code", "value").collect():
        values.setdefault(r[0], []).append(r[1])
    fences = {r["indicator_code"]: (r["lower_bound"], r["upper_bound"]) for r in out}
    for code, (lo, hi) in fences.items():
        q1, q3 = np.quantile(values[code], [0.25, 0.75], method="inverted_cdf")
        width = max(q3 - q1, 1e-9)
        assert abs(lo - (q1 - 3 * (q3 - q1))) <= 0.1 * width + 0.05 * abs(q1) + 1e-6
        assert abs(hi - (q3 + 3 * (q3 - q1))) <= 0.1 * width + 0.05 * abs(q3) + 1e-6


def test_fact_bucket_count_can_be_raised(spark, folder):
    fact = loads.load_indicators_fact(spark, folder, buckets=128)
    expected = _expected_fact(spark, folder)
    assert _fact_multiset(fact) == expected
    _assert_dense(fact, sum(expected.values()))
    buckets = fact.select(F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})\.c\d+", 1)
                          .cast("int").alias("b")).agg(F.max("b")).first()[0]
    assert 64 <= buckets < 128
