"""Models checked against brute force (least squares) and held-out accuracy (imputation)."""

import os

import numpy as np
from pyspark.sql import functions as F

from terrastar.plans.climate import climate_by_year, least_squares, regress_sealevel_on_temperature
from terrastar.plans.models import cluster_country_profiles, cluster_profiles, impute_missing_values
from terrastar.sources.raw import read_raw


def test_regression_matches_numpy(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r["term"]: r for r in regress_sealevel_on_temperature(spark, folder).collect()}
    pdf = (climate_by_year(spark, folder)
           .where("sealevel_mm IS NOT NULL AND gcag IS NOT NULL AND co2_ppm IS NOT NULL")
           .toPandas())
    x = np.column_stack([np.ones(len(pdf)), pdf["gcag"], pdf["co2_ppm"]])
    beta, *_ = np.linalg.lstsq(x, pdf["sealevel_mm"], rcond=None)
    for term, b in zip(["intercept", "gcag", "co2_ppm"], beta):
        assert np.isclose(got[term]["coefficient"], b, rtol=1e-6)
        assert got[term]["n"] == len(pdf)


def test_least_squares_recovers_exact_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 + 3.0 * x) for x in range(10)], "x double, y double")
    beta, r2, n = least_squares(df, "y", ["x"])
    assert np.allclose(beta, [2.0, 3.0]) and np.isclose(r2, 1.0) and n == 10


def test_imputation_beats_the_regional_mean_on_held_out_values(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fact = read_raw(spark, folder, "indicators_raw").where(F.col("value").isNotNull())
    countries = read_raw(spark, folder, "countries_raw")
    keyed = fact.withColumn("_h", F.abs(F.xxhash64("country_code", "indicator_code", "year")) % 10)
    held_out = keyed.where("_h = 0").groupBy("country_code", "indicator_code", "year").agg(
        F.avg("value").alias("truth"))
    pred = impute_missing_values(keyed.where("_h <> 0").drop("_h"), countries)
    scored = pred.join(held_out, ["country_code", "indicator_code", "year"]).toPandas()
    assert len(scored) > 100
    ratio = scored[scored.method == "regional_ratio"]

    def log_error(pred):
        return np.median(np.abs(np.log1p(np.abs(pred)) - np.log1p(np.abs(ratio.truth))))
    assert len(ratio) > 50
    assert log_error(ratio.predicted_value) < log_error(ratio.regional_mean)


def test_clusters_cover_every_profiled_country(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = cluster_country_profiles(spark, folder, k=3, features=5).collect()
    assert out and {r["cluster"] for r in out} <= {0, 1, 2}
    assert len({r["country_code"] for r in out}) == len(out)


def test_clusters_separate_clearly_different_profiles(spark):
    from terrastar.plans.models import cluster_profiles
    # made-up areas and series for the test: two groups with opposite profiles
    countries = spark.createDataFrame(
        [(f"C{i:02d}", "North" if i < 6 else "South", "High income") for i in range(12)],
        "country_code string, region string, income_group string")
    rows = []
    for i in range(12):
        high = i < 6
        for j in range(3):
            rows.append((f"C{i:02d}", f"S.{j}", 2000, (1e6 if high else 1.0) * (1 + 0.01 * i)))
    fact = spark.createDataFrame(rows, "country_code string, indicator_code string, year int, "
                                       "value double")
    out = {r["country_code"]: r["cluster"] for r in
           cluster_profiles(fact, countries, k=2, features=3).collect()}
    assert len({out[f"C{i:02d}"] for i in range(6)}) == 1
    assert len({out[f"C{i:02d}"] for i in range(6, 12)}) == 1
    assert out["C00"] != out["C11"]


def _counted_fact(spark):
    """Made-up values of 8 areas, 3 series and 4 years with gaps, and a counter of the rows read."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(f"C{i}", f"S.{j}", 2000 + y, float((i + 1) * (j + 2) + y)) for i in range(8) for j in range(3) for y in range(4) if (i + j + y) % 5]
    schema = "country_code string, indicator_code string, year int, value double"
    countries = spark.createDataFrame([(f"C{i}", "North" if i < 5 else "South", "High income") for i in range(8)],
                                      "country_code string, region string, income_group string")
    return rows, spark.createDataFrame(rows, schema).mapInArrow(counted, schema), countries, read


def test_clustering_reads_the_fact_once(spark):
    rows, fact, countries, read = _counted_fact(spark)
    assert cluster_profiles(fact, countries, k=2, features=4).count() == 8
    assert read.value == len(rows)


def test_imputation_matches_each_cell_worked_out_alone_and_reads_the_fact_once(spark):
    rows, fact, countries, read = _counted_fact(spark)
    got = {(r["country_code"], r["indicator_code"], r["year"]): r for r in impute_missing_values(fact, countries).collect()}
    assert read.value == len(rows)
    value, region = {r[:3]: r[3] for r in rows}, lambda c: int(c[1]) < 5
    near = lambda c, s, y: [v for (c2, s2, y2), v in value.items() if (s2, y2) == (s, y) and region(c2) == region(c)]
    cells = {(c, s, y) for c, s, _ in value for y in range(2000, 2004) if (c, s, y) not in value and near(c, s, y)}
    assert set(got) == cells
    for c, s, y in cells:
        ratios = sorted(v * (n - 1) / (sum(near(*k)) - v) for k, v in value.items() if k[:2] == (c, s) and (n := len(near(*k))) > 1)
        mean, found = sum(near(c, s, y)) / len(near(c, s, y)), got[c, s, y]
        assert found["neighbours"] == len(near(c, s, y)) and np.isclose(found["regional_mean"], mean)
        assert np.isclose(found["predicted_value"], mean * ratios[(len(ratios) - 1) // 2] if ratios else mean)
