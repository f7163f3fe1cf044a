"""Projections of yearly series, with ranges and an error measured on held-back years."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastar.operators.indicators import AREA_SERIES
from terrastar.operators.peers import finite

_SERIES_AT_ONCE = 2000
#: The fewest reports that a trial projection starts from.
_LEAST_REPORTS = 3
_RESULT = ("country_code string, indicator_code string, year int, value double, low double, high double, "
           "test_error double, naive_error double, test_covered int")


def _methods(years: np.ndarray, values: np.ndarray, steps: int) -> np.ndarray:
    """Projections by method, number of reports they start from, and steps ahead, for every series.

    The methods: the median of all reports, the last one, and the last one moved on by the mean
    yearly change. Series are rows; missing reports at their ends are NaN.
    """
    rows, width = values.shape
    found = np.full((3, width + 1, steps, rows), np.nan)
    for n in range(_LEAST_REPORTS, width + 1):
        # Series with fewer reports are never asked for this place.
        known = values[:, n - 1] == values[:, n - 1]
        if not known.any():
            break
        last, first = values[known, n - 1], values[known, 0]
        change = (last - first) / np.maximum(1, years[known, n - 1] - years[known, 0])
        found[0, n][:, known] = np.median(values[known, :n], axis=1)
        found[1, n][:, known] = last
        for step in range(steps):
            ahead = years[known, n + step] - years[known, n - 1] if n + step < width else np.full(len(last), np.nan)
            found[2, n, step, known] = last + change * np.where(ahead > 0, ahead, step + 1)
    return found


def _project(methods: np.ndarray, errors: np.ndarray, counts: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value, low and high for ``steps`` years after the first ``counts`` reports of every series.

    Of the methods, the one with the least mean error in earlier trials of the same series counts;
    the range spans the middle 80 % of that method's errors as many steps ahead, or one more or less.
    """
    width, most, rows = errors.shape[1] - 1, errors.shape[2], np.arange(len(counts))
    reached = np.arange(width + 1)[:, None, None] + np.arange(1, most + 1)[None, :, None] <= counts
    tried = np.where(reached, errors, np.nan)
    with np.errstate(invalid="ignore", over="ignore"):
        trials = np.sum(~np.isnan(tried), axis=(1, 2))
        best = np.argmin(np.nansum(np.abs(tried), axis=(1, 2)) / np.maximum(1, trials), axis=0)
    own = tried[best, :, :, rows]
    value, low, high = (np.empty((steps, len(counts))) for _ in range(3))
    for step in range(steps):
        value[step] = methods[best, counts, step, rows]
        near = np.sort(own[:, :, max(0, step - 1):step + 2].reshape(len(counts), -1), axis=1)
        n = np.sum(~np.isnan(near), axis=1)
        at = lambda rank: near[rows, np.clip(rank, 1, np.maximum(1, n)).astype(int) - 1]
        low[step] = value[step] + np.minimum(0, np.nan_to_num(at(np.floor((n + 1) * 0.1))))
        high[step] = value[step] + np.maximum(0, np.nan_to_num(at(np.ceil((n + 1) * 0.9))))
    return value, low, high


def project_batch(years: np.ndarray, values: np.ndarray, steps: int = 5, held_back: int = 3) -> dict[str, np.ndarray]:
    """Projections of series given as rows of reports in order, NaN after their last."""
    counts = np.sum(~np.isnan(values), axis=1)
    rows, width = np.arange(len(counts)), values.shape[1]
    methods = _methods(years, values, steps)
    truth = np.full((width + 1, steps, len(counts)), np.nan)
    for step in range(steps):
        truth[:width - step, step] = values[:, step:].T
    errors = truth - methods
    value, low, high = _project(methods, errors, counts, steps)
    tested, under, over = _project(methods, errors, counts - held_back, held_back)
    actual = np.stack([values[rows, counts - held_back + i] for i in range(held_back)])
    return {"value": value, "low": low, "high": high, "test_error": np.abs(actual - tested).mean(axis=0),
            "naive_error": np.abs(actual - values[rows, counts - held_back - 1]).mean(axis=0),
            "test_covered": ((under <= actual) & (actual <= over)).sum(axis=0)}


def project_series(fact: DataFrame, steps: int = 5, held_back: int = 3, min_years: int = 10) -> DataFrame:
    """Each (area, indicator) series ``steps`` years beyond its last report, one row per year.

    A year's value is the mean of its finite values; series with fewer than ``min_years`` reported
    years are left out. ``low`` and ``high`` are meant to hold 80 % of outcomes. ``test_error`` is the
    mean absolute error of projecting the last ``held_back`` reports from those before, ``naive_error``
    that of repeating the last one before, ``test_covered`` how many fell in their range.
    """
    yearly = finite(fact).groupBy(*AREA_SERIES, "year").agg(
        # The mean of equal values can differ from them in the last digit.
        F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value")).alias("value"))
    series = (yearly.filter(F.col("year").isNotNull()).groupBy(*AREA_SERIES)
              .agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("reports")).filter(F.size("reports") >= min_years))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _SERIES_AT_ONCE):
                part = batch.slice(at, _SERIES_AT_ONCE)
                reports = part.column(2)
                sizes, flat = reports.value_lengths().to_numpy(), reports.flatten()
                filled = np.arange(sizes.max()) < sizes[:, None]
                years, values = np.zeros(filled.shape), np.full(filled.shape, np.nan)
                years[filled], values[filled] = flat.field("year").to_numpy(), flat.field("value").to_numpy()
                found = project_batch(years, values, steps, held_back)
                last = years[np.arange(len(part)), sizes - 1].astype(np.int32)
                each = np.tile(np.arange(len(part)), steps)
                columns = [part.column(0).take(pa.array(each)), part.column(1).take(pa.array(each)),
                           pa.array((last[None, :] + np.arange(1, steps + 1, dtype=np.int32)[:, None]).ravel())]
                columns += [pa.array(found[c].ravel()) for c in ("value", "low", "high")]
                columns += [pa.array(np.tile(found[c], steps)) for c in ("test_error", "naive_error")]
                columns.append(pa.array(np.tile(found["test_covered"], steps).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _RESULT.split(", ")])

    return series.select("country_code", "indicator_code", "reports").mapInArrow(run, _RESULT)
