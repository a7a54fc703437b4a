"""The bucketed continuity checks equal a brute-force sort over random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from assayer.operators import continuity as K


def brute_sequence(values, increment=1, start=None):
    vals = sorted(v for v in values if v is not None)
    failed = sum(1 for p, c in zip(vals, vals[1:]) if c != p + increment)
    if start is not None and vals and vals[0] != start:
        failed += 1
    return len(values), failed


def brute_gaps(values, limit):
    vals = sorted(v for v in values if v is not None)
    return len(values), sum(1 for p, c in zip(vals, vals[1:]) if c - p > limit)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-70, 70), st.sampled_from([-2**63, -2**63 + 1, 2**63 - 1, 62, 63, 64])), max_size=60), st.sampled_from([1, 1, 2, 5]),
       st.one_of(st.none(), st.integers(-3, 3)), st.integers(1, 6))
def test_sequence_equals_brute_force(spark, values, increment, start, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(partitions)
    row = K.check_sequence(df, "v", increment, start).collect()[0]
    assert (row.total_rows, row.failed_rows) == brute_sequence(values, increment, start)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 10_000_000)), max_size=40), st.integers(0, 3_000_000))
def test_time_gaps_equal_brute_force(spark, micros, limit_micros):
    base = dt.datetime(2024, 1, 1)
    rows = [(None if m is None else base + dt.timedelta(microseconds=m),) for m in micros]
    df = spark.createDataFrame(rows, "ts timestamp").repartition(3)
    limit_seconds = limit_micros / 1_000_000
    row = K.check_time_gaps(df, "ts", limit_seconds).collect()[0]
    assert (row.total_rows, row.failed_rows) == brute_gaps(micros, K.gap_micros(limit_seconds))


def test_steps_are_counted_down_to_the_smallest_long(spark):
    values = [-2**63, -2**63 + 5, -2**63 + 11, -5, 0, None]
    row = K.check_sequence(spark.createDataFrame([(v,) for v in values], "v bigint"), "v", 5).collect()[0]
    assert (row.total_rows, row.failed_rows) == brute_sequence(values, 5)
