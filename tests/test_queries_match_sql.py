"""Every job that has a SQL statement of its result returns the same rows as that SQL."""

import os

import pytest

from terrastar.operators.contracts import ContractViolation
from terrastar.plans import climate, files, indicators, loads, population, quality, streams
from tests.compare import assert_same_rows

MODULES = [climate, files, indicators, loads, population, quality, streams]
PAIRS = sorted(
    (m.__name__.rsplit(".", 1)[1], name[:-4].lower())
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and hasattr(m, name[:-4].lower()))
BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}

# Loads whose contract the deliberately dirty ("odd") tables break: they must refuse.
REFUSED_ON_ODD = {"load_temperature_dimension", "load_glacier_dimension",
                  "load_population_dimension", "load_countries_dimension"}


def test_pairs_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("module,name", PAIRS)
def test_small_scale(spark, data_root, module, name):
    folder = os.path.join(data_root, "sf0.001")
    mod = BY_NAME[module]
    assert_same_rows(getattr(mod, name)(spark, folder), getattr(mod, name.upper() + "_SQL"),
                     folder)


@pytest.mark.parametrize("module,name", PAIRS)
def test_odd_rows(spark, data_root, module, name):
    folder = os.path.join(data_root, "odd")
    mod = BY_NAME[module]
    if name in REFUSED_ON_ODD:
        with pytest.raises(ContractViolation):
            getattr(mod, name)(spark, folder)
        return
    assert_same_rows(getattr(mod, name)(spark, folder), getattr(mod, name.upper() + "_SQL"),
                     folder)


@pytest.mark.parametrize("module,name", [("climate", "co2_series"), ("climate", "sealevel_series"),
                                         ("climate", "climate_by_year"),
                                         ("climate", "monthly_series_gaps"),
                                         ("loads", "load_sealevel_dimension")])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, module, name):
    folder = os.path.join(data_root, "sf0.001")
    mod = BY_NAME[module]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(getattr(mod, name)(spark, folder), getattr(mod, name.upper() + "_SQL"),
                         folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
