"""Compare a Spark result with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("indicators_raw", "series_raw", "countries_raw", "population_raw",
              "temperature_raw", "glacier_raw", "sealevel_raw", "co2_raw", "datapackages")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return _norm(float(v), digits)
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 6, rel: float = 1e-6) -> None:
    """Same column names and the same multiset of rows; doubles agree to ``rel``.

    Rows are sorted on values rounded to ``digits`` significant digits, then compared
    value by value with a relative tolerance (sums of doubles depend on their order).
    """
    names, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    def key(r):
        return tuple((x is None, str(type(x)), str(x)) for x in r)
    a = sorted(zip(normalized(got, digits), normalized(got, 15)), key=lambda p: key(p[0]))
    b = sorted(zip(normalized(expected, digits), normalized(expected, 15)), key=lambda p: key(p[0]))
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    diffs = [(x[1], y[1]) for x, y in zip(a, b)
             if len(x[1]) != len(y[1]) or not all(_close(u, v, rel) for u, v in zip(x[1], y[1]))]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
