"""Table contracts of the warehouse: eight staging tables and eight production tables.

A ``TableSpec`` drives the DDL, the casts and checks on load, and the physical layout (sort key,
distribution key, buckets). The column lists, types, length limits and keys below are the
warehouse's declared contracts and must stay exactly as they are for loads to be right.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str  # Spark simple type name: int, bigint, smallint, double, date, string
    required: bool = False
    max_length: int | None = None

    def ddl(self) -> str:
        if self.max_length is not None:
            return f"`{self.name}` VARCHAR({self.max_length})"
        return f"`{self.name}` {self.data_type.upper()}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    sort_key: tuple[str, ...] = ()
    distribution_key: str | None = None
    buckets: int = 0
    identity: str | None = None
    kind: str = "staging"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def limited(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.max_length is not None]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.data_type), True)
                             for c in self.columns])

    def ddl_schema(self) -> str:
        return ", ".join(c.ddl() for c in self.columns)


_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "smallint": T.ShortType(),
    "double": T.DoubleType(), "date": T.DateType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def _cols(text: str, required: bool = False) -> tuple[ColumnSpec, ...]:
    """Parse ``name type[(n)], ...`` into column specs; ``varchar(n)`` becomes a limited string."""
    out = []
    for part in text.split(","):
        name, typ = part.split()
        limit = None
        if typ.startswith("varchar("):
            limit = int(typ[len("varchar("):-1])
            typ = "string"
        out.append(ColumnSpec(name, typ, required, limit))
    return tuple(out)


# Staging layouts: every column nullable, columns in file order.
STAGING = {
    "glacier_staging": TableSpec("glacier_staging", _cols(
        "year int, mean_cumulative_mass_balance double, number_of_observations int")),
    "temperature_staging": TableSpec("temperature_staging", _cols(
        "source string, date date, mean double")),
    "population_staging": TableSpec("population_staging", _cols(
        "country_name string, country_code string, year int, value double")),
    "sealevel_staging": TableSpec("sealevel_staging", _cols(
        "time date, gmsl double, uncertainty double")),
    "series_staging": TableSpec("series_staging", _cols(
        "series_code string, topic string, indicator_name string, short_definition string, "
        "long_definition string, unit_of_measure string, periodicity string, base_period string, "
        "other_notes double, aggregation_method string, limitations_and_exceptions string, "
        "notes_from_original_source string, general_comments string, source string, "
        "statistical_concept_and_methodology string, development_relevance string, "
        "related_source_links string, other_web_links string, related_indicators double, "
        "license_type string")),
    "co2_ppm_staging": TableSpec("co2_ppm_staging", _cols(
        "date date, decimal_date double, average double, interpolated double, trend double, "
        "number_days int")),
    "countries_staging": TableSpec("countries_staging", _cols(
        "country_code string, shortname string, tablename string, longname string, "
        "alpha_code string, currency_unit string, special_notes string, region string, "
        "income_group string, national_accounts_base_year string, "
        "national_accounts_reference_year string, sna_price_valuation string, "
        "lendingcategory string, other_groups string, system_of_national_accounts string, "
        "alternative_conversion_factor string, ppp_survey_year string, "
        "balance_of_payments_manual_in_use string, external_debt_reporting_status string, "
        "system_of_trade string, government_accounting_concept string, "
        "imf_data_dissemination_standard string, latest_population_census string, "
        "latest_household_survey string, source_of_most_recent_income_data string, "
        "vital_registration_complete string, latest_agricultural_census string, "
        "latest_industrial_data string, latest_trade_data string, "
        "latest_water_withdrawal_data string")),
    "indicators_staging": TableSpec("indicators_staging", _cols(
        "country_name string, country_code string, indicator_name string, "
        "indicator_code string, year int, value double")),
}

# Production layouts: every column is required (a key or NOT NULL).
PRODUCTION = {
    "glacier_dimension": TableSpec(
        "glacier_dimension", _cols("year int, cumulative_mass double", True),
        key=("year",), sort_key=("cumulative_mass",), kind="dimension"),
    "temperature_dimension": TableSpec(
        "temperature_dimension", _cols("date date, gcag double, gistemp double", True),
        key=("date",), sort_key=("gcag", "gistemp"), kind="dimension"),
    "population_dimension": TableSpec(
        "population_dimension",
        _cols("country_code varchar(3), year int, population double", True),
        key=("country_code", "year"), sort_key=("population",), kind="dimension"),
    "sealevel_dimension": TableSpec(
        "sealevel_dimension", _cols("date date, sealevel bigint", True),
        key=("date",), sort_key=("sealevel",), kind="dimension"),
    "series_dimension": TableSpec(
        "series_dimension",
        _cols("series_code varchar(20), topic varchar(255), indicator_name varchar(100), "
              "periodicity varchar(20), base_period smallint, aggregation_method varchar(40)",
              True),
        key=("series_code",), sort_key=("topic", "aggregation_method", "base_period"),
        distribution_key="topic", buckets=8, kind="dimension"),
    "co2_ppm_dimension": TableSpec(
        "co2_ppm_dimension", _cols("date date, interpolated double, trend double", True),
        key=("date",), sort_key=("interpolated",), kind="dimension"),
    "countries_dimension": TableSpec(
        "countries_dimension",
        _cols("country_code varchar(3), shortname varchar(80), alpha_code varchar(2), "
              "currency_unit varchar(80), region varchar(30), income_group varchar(30)", True),
        key=("country_code",), sort_key=("region", "income_group"),
        distribution_key="shortname", buckets=8, kind="dimension"),
    "indicators_fact": TableSpec(
        "indicators_fact",
        _cols("indicator_id int, indicator_code varchar(40), country_code varchar(3), "
              "year int, value bigint", True),
        key=("indicator_id",), sort_key=("year", "country_code", "indicator_code"),
        distribution_key="indicator_code", buckets=64, identity="indicator_id", kind="fact"),
}

ALL_TABLES = {**STAGING, **PRODUCTION}


def with_buckets(spec: TableSpec, buckets: int) -> TableSpec:
    """The same contract with another bucket count (more buckets for larger facts)."""
    return TableSpec(spec.name, spec.columns, spec.key, spec.sort_key, spec.distribution_key,
                     buckets, spec.identity, spec.kind)


@dataclass(frozen=True)
class DatasetSpec:
    """One dataset: where its raw rows come from, its two tables and its transform name."""
    dataset_id: str
    raw_table: str
    staging: str
    production: str
    source_kind: str  # "package" or "file"
    package: str | None = None
    resource: str | None = None
    headers: tuple[str, ...] = field(default_factory=tuple)
    multiline: bool = False
    bind_by_name: bool = False


# The eight datasets: five data-package resources and three delivered files.
DATASETS = {
    "global_temperature": DatasetSpec(
        "global_temperature", "temperature_raw", "temperature_staging", "temperature_dimension",
        "package", "global-temperature-sample", "monthly_csv", ("source", "year", "mean")),
    "glacier_mass_balance": DatasetSpec(
        "glacier_mass_balance", "glacier_raw", "glacier_staging", "glacier_dimension",
        "package", "glacier-mass-sample", "glaciers_csv",
        ("year", "mean_cumulative_mass_balance", "number_of_observations")),
    "sea_level_change": DatasetSpec(
        "sea_level_change", "sealevel_raw", "sealevel_staging", "sealevel_dimension",
        "package", "sea-level-sample", "gmsl_monthly_csv", ("time", "gmsl", "uncertainty")),
    "co2_ppm_trend": DatasetSpec(
        "co2_ppm_trend", "co2_raw", "co2_ppm_staging", "co2_ppm_dimension",
        "package", "co2-ppm-sample", "co2-mm_csv",
        ("date", "decimal_date", "average", "interpolated", "trend", "number_days")),
    "population_growth": DatasetSpec(
        "population_growth", "population_raw", "population_staging", "population_dimension",
        "package", "population-sample", "population_csv",
        ("country_name", "country_code", "year", "value")),
    "country_info": DatasetSpec(
        "country_info", "countries_raw", "countries_staging", "countries_dimension", "file",
        multiline=True, bind_by_name=True),
    "series_info": DatasetSpec(
        "series_info", "series_raw", "series_staging", "series_dimension", "file",
        multiline=True),
    "indicators": DatasetSpec(
        "indicators", "indicators_raw", "indicators_staging", "indicators_fact", "file",
        multiline=True),
}
