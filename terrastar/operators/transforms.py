"""The eight staging-to-production transforms, plus the generic pieces they use.

Each transform is a pure ``DataFrame -> DataFrame`` function from a staging-shaped frame to
the production table's columns. ``strict=True`` (the load) uses ANSI casts that fail on
values that cannot convert; ``strict=False`` (reports) turns those values into NULL so that
they are counted rather than raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastar.functions.numeric import round_half_even_to_long


def _to_long(c: str, strict: bool) -> Column:
    if strict:
        return round_half_even_to_long(c)
    return F.bround(F.col(c).cast("double"), 0).try_cast("long")


def pivot_max(df: DataFrame, key: str, label: str, value: str,
              labels: dict[str, str]) -> DataFrame:
    """Long to wide: per ``key``, the largest non-NULL ``value`` for each exact ``label``.

    Written as conditional aggregates so that the plan has one partial and one final
    aggregate (one exchange), and labels outside ``labels`` count for nothing.
    """
    return df.groupBy(key).agg(*[
        F.max(F.when(F.col(label) == F.lit(v), F.col(value))).alias(out)
        for v, out in labels.items()])


TEMPERATURE_SOURCES = {"GCAG": "gcag", "GISTEMP": "gistemp"}


def temperature_dimension(staging: DataFrame, strict: bool = True) -> DataFrame:
    """One row per month: the largest mean reported by each of the two sources."""
    return pivot_max(staging, "date", "source", "mean", TEMPERATURE_SOURCES)


def glacier_dimension(staging: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct (year, balance) pairs; two balances for one year both survive."""
    return (staging.select("year", F.col("mean_cumulative_mass_balance").alias("cumulative_mass"))
            .distinct())


def population_dimension(staging: DataFrame, strict: bool = True) -> DataFrame:
    return staging.select("country_code", "year", F.col("value").alias("population"))


def sealevel_dimension(staging: DataFrame, strict: bool = True) -> DataFrame:
    """Month and global mean sea level in whole millimetres (half to even)."""
    return staging.select(F.col("time").alias("date"), _to_long("gmsl", strict).alias("sealevel"))


def co2_dimension(staging: DataFrame, strict: bool = True) -> DataFrame:
    return staging.select("date", "interpolated", "trend")


def countries_dimension(staging: DataFrame, strict: bool = True) -> DataFrame:
    return staging.select("country_code", "shortname", "alpha_code", "currency_unit", "region",
                          "income_group")


def whole_smallint(c: str) -> Column:
    """Text of a whole number in the 16-bit range as a smallint, else NULL (no spaces)."""
    text = F.col(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("smallint"))


def series_dimension(staging: DataFrame, strict: bool = True) -> DataFrame:
    return staging.select("series_code", "topic", "indicator_name", "periodicity",
                          whole_smallint("base_period").alias("base_period"),
                          "aggregation_method")


def indicators_fact(staging: DataFrame, strict: bool = True) -> DataFrame:
    """Fact rows without their id: codes, year and the value as a whole number."""
    return staging.select("indicator_code", "country_code", "year",
                          _to_long("value", strict).alias("value"))


TRANSFORMS = {
    "temperature_dimension": temperature_dimension,
    "glacier_dimension": glacier_dimension,
    "population_dimension": population_dimension,
    "sealevel_dimension": sealevel_dimension,
    "co2_ppm_dimension": co2_dimension,
    "countries_dimension": countries_dimension,
    "series_dimension": series_dimension,
    "indicators_fact": indicators_fact,
}

# Projection transforms: each production column and the staging column it is made from.
SOURCES = {
    "sealevel_dimension": {"date": "time", "sealevel": "gmsl"},
    "indicators_fact": {"indicator_code": "indicator_code", "country_code": "country_code",
                        "year": "year", "value": "value"},
}

# Columns whose doubles become 64-bit integers, checked for range before a load writes.
RANGE_CHECKED = {"sealevel_dimension": {"gmsl": "sealevel"}, "indicators_fact": {"value": "value"}}


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep and reorder columns."""
    return df.select(*[F.col(n) for n in names])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and spaces count; NULL never
    matches). The predicate reaches the Parquet scan as a pushed filter."""
    return df.where(F.col(column) == F.lit(value))
