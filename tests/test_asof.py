"""The as-of join equals a brute-force pairing of every row with every earlier bar."""

from __future__ import annotations

from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marktide.operators.asof import asof_join

SYMBOLS = st.sampled_from(["A", "B", "C", None])
DAYS = st.one_of(st.none(), st.integers(0, 20).map(lambda d: date(2024, 1, 1) + timedelta(days=d)))


def brute_force(left, right):
    out = []
    for i, sym, day in left:
        best = None
        if sym is not None and day is not None:
            for s, d, close in right:
                if s == sym and d is not None and d <= day and (best is None or d > best[0]):
                    best = (d, close)
        out.append((i, sym, day, best[0] if best else None, best[1] if best else None))
    return sorted(out, key=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    left=st.lists(st.tuples(SYMBOLS, DAYS), max_size=25),
    right=st.lists(st.tuples(SYMBOLS, DAYS, st.floats(0, 100, allow_nan=False)), max_size=25),
)
def test_asof_matches_brute_force(spark, left, right):
    left_rows = [(i, s, d) for i, (s, d) in enumerate(left)]
    seen, right_rows = set(), []
    for s, d, c in right:  # one bar per (symbol, date), as the operator requires
        if (s, d) not in seen:
            seen.add((s, d))
            right_rows.append((s, d, c))
    ldf = spark.createDataFrame(left_rows, "i int, symbol string, day date")
    rdf = spark.createDataFrame(right_rows, "symbol string, date date, close double")
    got = asof_join(ldf, rdf, "symbol", "day", "date", {"date": "close_date", "close": "close_price"})
    rows = sorted(map(tuple, got.select("i", "symbol", "day", "close_date", "close_price").collect()), key=lambda r: r[0])
    assert rows == brute_force(left_rows, right_rows)
