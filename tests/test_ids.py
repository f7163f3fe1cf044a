"""Generated ids are dense and unique under any partitioning, and follow the stated order."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrastar.operators.contracts import add_ids_by_hash, add_ordered_ids

ROW = st.tuples(st.sampled_from(["A", "B", "C", None]), st.integers(1960, 1965),
                st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=60), parts=st.integers(1, 7),
       start=st.integers(0, 5))
def test_hash_ids_are_dense(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "code string, year int, value double").repartition(parts)
    ids = sorted(r["id"] for r in add_ids_by_hash(df, "id", "code", 5, start).collect())
    assert ids == list(range(start, start + len(rows)))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, min_size=1, max_size=60), parts=st.integers(1, 5))
def test_ordered_ids_follow_the_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "code string, year int, value double").repartition(parts)
    order = [F.col("year").asc_nulls_first(), F.col("code").asc_nulls_first(),
             F.col("value").asc_nulls_first()]
    out = add_ordered_ids(df, "id", order, partitions=3).collect()
    assert sorted(r["id"] for r in out) == list(range(len(rows)))

    def key(r):
        return (r["year"], r["code"] is not None, r["code"] or "", r["value"] is not None,
                r["value"] or 0.0)
    by_id = [key(r) for r in sorted(out, key=lambda r: r["id"])]
    assert by_id == sorted(by_id)
