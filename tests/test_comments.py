"""A daily run leaves every data table registered with its table and column comments."""

from __future__ import annotations

from marktide import jobs
from marktide.plans.layout import COLUMN_COMMENTS, DATA_TABLES, TABLE_COMMENTS
from tests.conftest import data_dir


def test_tables_carry_comments_after_a_run(spark):
    audit = jobs.run_daily_batch(spark, data_dir("sf0.001"))
    assert audit.count() == 3
    for name in DATA_TABLES:
        table = spark.catalog.getTable(name)
        assert table.description == TABLE_COMMENTS[name], name
        described = {c.name: c.description for c in spark.catalog.listColumns(name)}
        for column, text in COLUMN_COMMENTS[name].items():
            assert described.get(column) == text, (name, column)
