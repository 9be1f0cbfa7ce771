"""Tolerant casts accept exactly the documented shapes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marktide.functions.casts import parse_bar_date, parse_compact_date, parse_double, parse_long, parse_timestamp

LONGS = [
    ("12", 12), ("+5", 5), (" 12 ", 12), ("-50", -50), ("0", 0),
    ("1.5", None), ("1e3", None), ("1,000", None), ("abc", None), ("", None), (" ", None),
    ("99999999999999999999", None), (None, None),
]

DOUBLES = [
    ("42.10", 42.1), (" 42.10 ", 42.1), ("-12.50", -12.5), ("1e3", 1000.0), ("1.5d", 1.5), ("2F", 2.0),
    ("NaN", float("nan")), ("infinity", float("inf")), ("-Infinity", float("-inf")),
    ("$50", None), ("n/a", None), ("--", None), ("1,250.00", None), ("0x1p3", None), ("inf", None),
    ("", None), (None, None),
]

TIMESTAMPS = [
    ("2024-01-05 10:00:00", datetime(2024, 1, 5, 10)),
    ("2024-01-05T10:00:00Z", datetime(2024, 1, 5, 10)),
    ("2024-01-05T10:00:00-05:00", datetime(2024, 1, 5, 15)),
    ("2024-01-05 10:00", datetime(2024, 1, 5, 10)),
    ("2024-01-05", datetime(2024, 1, 5)),
    ("2024-1-5 09:30:00.25", datetime(2024, 1, 5, 9, 30, 0, 250000)),
    ("2024", datetime(2024, 1, 1)),
    ("2024-03", datetime(2024, 3, 1)),
    (" 2024-01-05 10:00:00 ", datetime(2024, 1, 5, 10)),
    ("2024/01/05 10:00:00", None), ("not-a-date", None), ("2024-13-40", None), ("", None),
    ("T10:00:00", None), ("2024-01-05 1:2:3", None), ("2024-01-05 10:00:00 UTC", None), (None, None),
]


def _eval(spark, values, fn, typ):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def _same(a, b):
    if isinstance(b, float) and b != b:
        return isinstance(a, float) and a != a
    return a == b


@pytest.mark.parametrize("fn,cases", [(parse_long, LONGS), (parse_double, DOUBLES), (parse_timestamp, TIMESTAMPS)])
def test_cast_shapes(spark, fn, cases):
    got = _eval(spark, [c[0] for c in cases], fn, None)
    for (raw, want), value in zip(cases, got):
        assert _same(value, want), f"{fn.__name__}({raw!r}) = {value!r}, want {want!r}"


def test_bar_dates(spark):
    got = _eval(spark, ["2024-01-05", "2024-1-5", "2024/13/01", "01/02/2024", "bad", "2024-02-30", None], parse_bar_date, None)
    assert [str(v) if v else None for v in got] == ["2024-01-05", "2024-01-05", None, None, None, None, None]
    got = _eval(spark, ["20240105", "2024-01-05", "20241332", ""], parse_compact_date, None)
    assert [str(v) if v else None for v in got] == ["2024-01-05", None, None, None]
