"""Distributed row numbering equals numbering a plain sorted list."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marktide.operators.numbering import number_rows

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(["x", "y", "z", None]), st.integers(0, 5)),
    max_size=30,
    unique=True,
)


def _sort_key(row):
    part, coarse, fine = row
    return (part is not None, part or "", coarse is not None, coarse or "", fine)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_numbers_follow_the_sort_within_each_partition(spark, rows):
    df = spark.createDataFrame(rows, "part string, coarse string, fine int")
    got = number_rows(df, "coarse", [F.col("fine")], "n", ["part"]).collect()
    by_part: dict = {}
    for r in sorted(rows, key=_sort_key):
        by_part.setdefault(r[0], []).append(r)
    expected = {(p, c, f): i + 1 for p, rs in by_part.items() for i, (_, c, f) in enumerate(rs)}
    assert {(r.part, r.coarse, r.fine): r.n for r in got} == expected
