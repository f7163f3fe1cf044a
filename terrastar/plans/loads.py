"""Load jobs of the eight datasets, and the warehouse maintenance jobs.

Every job takes a SparkSession and the folder holding the raw tables, runs in its own fresh
workspace (lake folder and database under the shared folder) and returns the resulting table
as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from terrastar.operators.metadata import clean_series
from terrastar.plans.pipeline import fresh_workspace, run_dataset
from terrastar.sources.raw import read_raw
from terrastar.specs import DATASETS, PRODUCTION, TableSpec, with_buckets

_log = logging.getLogger(__name__)


def delivered_rows(spark: SparkSession, data_dir: str, dataset_id: str) -> DataFrame:
    """The rows of a dataset as delivered: its raw table, in file column order."""
    return read_raw(spark, data_dir, DATASETS[dataset_id].raw_table)


def load_dataset(spark: SparkSession, data_dir: str, dataset_id: str,
                 overrides: dict[str, TableSpec] | None = None) -> DataFrame:
    """Land, stage and load one dataset into a fresh workspace; return its production table.

    A batch that breaks the table's contract raises ``ContractViolation`` with its report.
    ``overrides`` replaces production specs (for example a fact with more buckets).
    """
    ds = DATASETS[dataset_id]
    ws = fresh_workspace(spark, dataset_id, overrides)
    run_dataset(ws, ds, delivered_rows(spark, data_dir, dataset_id))
    return ws.warehouse.table(ds.production)


def load_temperature_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature: one row per month with the two sources' largest anomaly."""
    return load_dataset(spark, data_dir, "global_temperature")


def load_glacier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (year, cumulative mass balance) pairs of the glacier record."""
    return load_dataset(spark, data_dir, "glacier_mass_balance")


def load_sealevel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly global mean sea level in whole millimetres."""
    return load_dataset(spark, data_dir, "sea_level_change")


def load_co2_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CO2: date, interpolated concentration and seasonally adjusted trend."""
    return load_dataset(spark, data_dir, "co2_ppm_trend")


def load_population_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per area code and year (countries and aggregates alike)."""
    return load_dataset(spark, data_dir, "population_growth")


def load_countries_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six descriptive columns per area, bound by name from the country file."""
    return load_dataset(spark, data_dir, "country_info")


def load_series_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series code, topic, name, periodicity, base period and aggregation method.

    Series files commonly break the contract (base periods like ``2004-06``, long codes), in
    which case the load raises with a per-column report and the dimension stays as it was;
    ``series_dimension_cleaned`` tidies such files first.
    """
    return load_dataset(spark, data_dir, "series_info")


def series_dimension_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series dimension after clean-up, so that untidy metadata loads too.

    Rows that still break a rule are written to ``rejected`` in the job's folder, with the rules
    they break; the log tells how many rows each clean-up rule changed.
    """
    ws = fresh_workspace(spark, "series_cleaned")
    cleaned = clean_series(delivered_rows(spark, data_dir, "series_info"))
    cleaned.rejected.write.parquet(f"{ws.root}/rejected")
    for column, rows in cleaned.changes.collect():
        _log.info("clean-up changed %s in %d rows", column, rows)
    spec = ws.production["series_dimension"]
    ws.warehouse.replace(spec, cleaned.rows, min_rows=1)
    return ws.warehouse.table(spec.name)


def load_indicators_fact(spark: SparkSession, data_dir: str,
                         buckets: int | None = None) -> DataFrame:
    """The fact: one row per observation with a dense generated id, bucketed by indicator.

    ``buckets`` overrides the declared bucket count; size it so that a bucket stays a few
    hundred megabytes at the deployment's data volume.
    """
    overrides = None
    if buckets:
        overrides = {"indicators_fact": with_buckets(PRODUCTION["indicators_fact"], buckets)}
    return load_dataset(spark, data_dir, "indicators", overrides=overrides)


LOAD_TEMPERATURE_DIMENSION_SQL = """
SELECT date, max(CASE WHEN source = 'GCAG' THEN mean END) AS gcag,
       max(CASE WHEN source = 'GISTEMP' THEN mean END) AS gistemp
FROM temperature_raw GROUP BY date
"""

LOAD_GLACIER_DIMENSION_SQL = """
SELECT DISTINCT year, mean_cumulative_mass_balance AS cumulative_mass FROM glacier_raw
"""

LOAD_SEALEVEL_DIMENSION_SQL = """
SELECT time AS date, CAST(round_even(gmsl, 0) AS BIGINT) AS sealevel FROM sealevel_raw
"""

LOAD_CO2_DIMENSION_SQL = "SELECT date, interpolated, trend FROM co2_raw"

LOAD_POPULATION_DIMENSION_SQL = """
SELECT country_code, year, value AS population FROM population_raw
"""

LOAD_COUNTRIES_DIMENSION_SQL = """
SELECT country_code, shortname, alpha_code, currency_unit, region, income_group
FROM countries_raw
"""
