"""Numeric column expressions: rounding, NaN handling and guarded division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


LONG_LIMIT = 9.223372036854775807e18


def round_half_even_to_long(c: str | Column) -> Column:
    """Round to the nearest integer, exact halves to the even neighbour, as a 64-bit integer.

    A NaN, an infinity or a value outside the 64-bit range raises an error when the row is
    evaluated, whatever the session's ANSI setting; NULL stays NULL.
    """
    v = _col(c).cast("double")
    bad = F.isnan(v) | (F.abs(v) >= F.lit(LONG_LIMIT))
    return (F.when(bad, F.raise_error(F.lit("value cannot become a 64-bit integer")))
            .otherwise(F.bround(v, 0)).cast("long"))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that counts and extremes treat it as missing."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when either side is NULL or ``den`` is zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent_change(new: str | Column, old: str | Column) -> Column:
    """``100 * (new / old - 1)``, NULL when ``old`` is zero or either is NULL."""
    return F.lit(100.0) * (safe_ratio(new, old) - F.lit(1.0))


def to_numeric(df, columns: list[str], integral: bool = False):
    """Convert text columns to numbers (double, or bigint with ``integral``).

    An empty string becomes NULL first and NaN becomes NULL after; any other text that is
    not a number raises under ANSI casts, so bad input is never silently dropped.
    """
    target = "bigint" if integral else "double"
    out = df
    for c in columns:
        v = F.col(c)
        text = F.when(v.cast("string") == F.lit(""), F.lit(None)).otherwise(v.cast("string"))
        num = text.try_cast(target)
        checked = F.when(text.isNotNull() & num.isNull(),
                         F.raise_error(F.concat(F.lit(f"not a number in {c}: "), text))
                         ).otherwise(num).cast(target)
        out = out.withColumn(c, checked if integral else nan_to_null(checked))
    return out


def to_datetime(df, columns: list[str]):
    """Convert date or date-time text to timestamps without a time zone (bad text raises)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return out
