"""Loads that are refused leave the table as it was."""

import pytest

from terrastar.operators.quality import EmptyTableError
from terrastar.plans.pipeline import fresh_workspace, load_query, run_file_pipeline
from terrastar.sources.records import MalformedDelivery
from terrastar.specs import DATASETS


def test_an_empty_select_replaces_nothing(spark):
    ws, columns = fresh_workspace(spark, "empty-select"), ["indicator_code", "country_code", "year", "value"]
    load_query(ws, "indicators_fact", "SELECT 'A', 'XYZ', 2000, 1.5", columns, mode="replace")
    with pytest.raises(EmptyTableError):
        load_query(ws, "indicators_fact", "SELECT 'A', 'XYZ', 2000, 1.5 WHERE false", columns, mode="replace")
    assert [tuple(r) for r in ws.warehouse.table("indicators_fact").collect()] == [(0, "A", "XYZ", 2000, 2)]


def test_a_malformed_delivery_lands_and_loads_nothing(spark, tmp_path):
    ws, dataset = fresh_workspace(spark, "malformed"), DATASETS["population_growth"]
    path = tmp_path / "population.csv"
    path.write_text("country_name,country_code,year,value\nAland,ALA,2000,5\n")
    assert run_file_pipeline(ws, dataset, str(path)) == 1
    path.write_text("country_name,country_code,year,value\nAland,ALA,2000,5,one,more\nBland,BLA\n")
    with pytest.raises(MalformedDelivery, match="2 malformed records"):
        run_file_pipeline(ws, dataset, str(path))
    assert ws.warehouse.table(dataset.production).count() == 1
    assert ws.warehouse.table(dataset.staging).count() == 1
