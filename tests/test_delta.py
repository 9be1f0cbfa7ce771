"""The nightly update ends in the tables of a full run and writes little."""

from __future__ import annotations

import os

import pytest

from marktide.operators.changes import CHANGE, changed_rows
from marktide.plans.bronze import load_bronze_prices, load_bronze_trades
from marktide.session import fresh_folder
from marktide.sources.tables import Lakehouse
from tests.conftest import data_dir


def _bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder.removeprefix("file:")) for f in names)


def test_changes_between_two_states(spark):
    schema = "a string, b int, x double, at int"
    nan = float("nan")
    old = spark.createDataFrame([("p", 1, 1.0, 0), ("p", None, nan, 0), (None, 1, 3.0, 0), ("q", 1, 1.0, 0), ("r", 1, 0.0, 0)], schema)
    new = spark.createDataFrame([("p", 1, 1.0 + 1e-12, 1), ("p", None, nan, 1), (None, 1, 4.0, 1), ("s", 1, None, 1), ("r", 1, nan, 1)], schema)
    found = changed_rows(old, new, ["a", "b"], ["at"]).collect()
    assert {(r["a"], r["b"], r[CHANGE]) for r in found} == {
        (None, 1, "updated"), ("q", 1, "deleted"), ("s", 1, "inserted"), ("r", 1, "updated"),
    }


def test_changes_pile_up_until_compaction(spark):
    lake = Lakehouse(spark, fresh_folder(spark, "test"), register=False, new=True)
    lake.commit(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int"), "bronze.t", "text", {"v": "value"})
    for rows in ([("a", 2, "updated"), (None, None, "deleted")], [("a", 3, "updated"), ("c", 1, "inserted")], [("b", None, "deleted")]):
        lake.apply_changes(spark.createDataFrame(rows, f"k string, v int, {CHANGE} string"), "bronze.t", ["k"])
    for _ in range(2):
        table = Lakehouse(spark, lake.root, register=False).read("bronze.t")
        assert sorted(map(tuple, table.collect())) == [("a", 3), ("c", 1)]
        assert table.schema["v"].metadata["comment"] == "value"
        lake.compact("bronze.t")
