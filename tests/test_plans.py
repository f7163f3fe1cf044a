"""Physical plans and stored files have the shape the jobs promise."""

import contextlib
import io
import os

import pyarrow.parquet as pq
import pytest

from terrastar.operators.contracts import add_ids_by_hash
from terrastar.operators.transforms import indicators_fact
from terrastar.plans import climate, indicators, population, quality
from terrastar.sources.raw import read_raw


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dimensions_are_broadcast(spark, small):
    plan = _plan(indicators.enrich_indicators(spark, small))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_fact_rows_are_shuffled_for_many_series_before_they_carry_area_texts(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(indicators.enrich_indicators(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.split("\n") if "SortMergeJoin" in line]
    assert ["country_code" in joins[0], "indicator_code" in joins[1]] == [True, True]  # the lower join runs first


@pytest.mark.parametrize("job", [
    indicators.latest_value_per_indicator, indicators.year_over_year_indicator_change,
    indicators.top_areas_by_indicator, indicators.rank_within_region,
    indicators.indicators_by_region_income, indicators.indicator_climate_correlation,
    climate.climate_by_year, climate.monthly_series_gaps, population.population_growth_rate,
    quality.check_not_null_report])
def test_no_python_in_the_plan(spark, small, job):
    plan = _plan(job(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(indicators.latest_value_per_indicator(spark, small))
    assert "country_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fact_ids_need_one_exchange_of_fact_rows(spark, small):
    rows = indicators_fact(read_raw(spark, small, "indicators_raw"))
    plan = _plan(add_ids_by_hash(rows, "indicator_id", "indicator_code", 16))
    assert plan.count("REPARTITION_BY_NUM") == 1 and "hashpartitioning" not in plan


def test_top_k_keeps_k_per_group_before_the_shuffle(spark, small):
    plan = _plan(indicators.top_areas_by_indicator(spark, small))
    assert "WindowGroupLimit" in plan


def test_sorted_writer_orders_rows_within_each_file(spark, small, tmp_path_factory):
    from terrastar.operators.tables import write_sorted
    dest = str(tmp_path_factory.mktemp("sorted") / "fact")
    write_sorted(read_raw(spark, small, "indicators_raw"), dest,
                 ["year", "country_code", "indicator_code"], files=4)
    files = sorted(f for f in os.listdir(dest) if f.endswith(".parquet"))
    ranges = []
    for f in files:
        t = pq.read_table(os.path.join(dest, f), columns=["year", "country_code", "indicator_code"])
        keys = list(zip(*(t.column(c).to_pylist() for c in t.column_names)))
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


@pytest.mark.parametrize("job", [
    indicators.enrich_indicators, indicators.latest_value_per_indicator,
    indicators.year_over_year_indicator_change, indicators.top_areas_by_indicator,
    indicators.rank_within_region, indicators.fill_indicator_year_gaps,
    indicators.indicator_share_of_world, indicators.attach_population,
    quality.assign_fact_ids, quality.cast_to_fact_types])
def test_fact_rows_never_pass_through_one_partition(spark, small, job):
    assert "SinglePartition" not in _plan(job(spark, small))


def test_fact_load_rows_never_pass_through_one_partition(spark, small):
    rows = indicators_fact(read_raw(spark, small, "indicators_raw"))
    plan = _plan(add_ids_by_hash(rows, "indicator_id", "indicator_code", 16))
    assert "SinglePartition" not in plan
