"""Aggregate statistics built from Spark's mergeable aggregate functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ols_columns(y: str, x: str) -> list[Column]:
    """Least-squares fit of ``y = intercept + slope * x`` as aggregate columns.

    ``r2`` is NULL when every ``y`` is equal, since the fit then explains no variance.
    """
    yv, xv = F.col(y), F.col(x)
    return [
        F.regr_count(yv, xv).cast("int").alias("n"),
        F.regr_slope(yv, xv).alias("slope"),
        F.regr_intercept(yv, xv).alias("intercept"),
        F.when(F.var_pop(F.when(xv.isNotNull(), yv)) > 0, F.regr_r2(yv, xv)).alias("r2"),
    ]


def pearson_columns(a: str, b: str) -> list[Column]:
    """Pearson correlation over rows where both sides are present.

    NULL when fewer than three pairs remain or when either side is constant.
    """
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    av, bv = F.when(both, F.col(a)), F.when(both, F.col(b))
    n = F.count(av)
    return [
        n.cast("int").alias("n"),
        F.when((n >= 3) & (F.var_pop(av) > 0) & (F.var_pop(bv) > 0), F.corr(av, bv))
        .alias("pearson"),
    ]
