"""Column expressions shared by the operators. All are built-in Spark expressions."""

from terrastar.functions.numeric import (
    nan_to_null, percent_change, round_half_even_to_long, safe_ratio, to_datetime, to_numeric,
)
from terrastar.functions.stats import ols_columns, pearson_columns

__all__ = ["nan_to_null", "percent_change", "round_half_even_to_long", "safe_ratio",
           "to_datetime", "to_numeric", "ols_columns", "pearson_columns"]
