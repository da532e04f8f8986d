"""Exact order statistics over positions, against sorting in Python."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwire.operators.positions import kth_smallest_distinct, median_position


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-(2**40), 2**40), min_size=1, max_size=60), pick=st.floats(0, 1))
def test_kth_smallest_distinct(spark, values, pick):
    df = spark.createDataFrame([(v,) for v in values], "seq long")
    distinct = sorted(set(values))
    k = max(1, math.ceil(pick * len(distinct)))
    assert kth_smallest_distinct(df, "seq", k, bins=4) == distinct[k - 1]


def test_median_position_counts_distinct_values(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 1, 2, 3, 10]], "seq long")
    assert median_position(df) == 2
