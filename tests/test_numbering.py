"""Dense ids: no gaps, no repeats and input order kept, under any layout."""

import os

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stratalog.operators.numbering import dense_number


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), min_size=0, max_size=60, unique=True),
       st.integers(1, 7), st.integers(0, 50))
def test_dense_number_any_partitioning(spark, rows, parts, start):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    out = dense_number(df, ["a", "b"], start=start, num_partitions=parts).collect()
    got = sorted((r.id, r.a, r.b) for r in out)
    want = [(start + i + 1, a, b) for i, (a, b) in enumerate(sorted(rows))]
    assert got == want
