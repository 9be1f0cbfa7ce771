"""Approximate summaries stay within their stated bounds of the exact answers,
and the quarantine sample draws the right number of rows reproducibly."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marktide import jobs
from marktide.plans import reports
from tests.conftest import data_dir

SF = "sf0.01"


def test_distinct_ids_within_five_percent(spark):
    feed = jobs.Layers(spark, data_dir(SF)).input("trade_feed")
    exact = feed.groupBy(F.col("book").alias("b"), F.trunc(F.to_date("received_at"), "month").alias("m")).agg(
        F.count_distinct("trade_id").alias("exact")
    )
    got = jobs.approx_distinct_trade_ids(spark, data_dir(SF))
    cond = got["book"].eqNullSafe(exact["b"]) & (got["month"] == exact["m"])
    rows = got.join(exact, cond, "full_outer").collect()
    assert rows and all(r.approx_ids is not None and r.exact is not None for r in rows)
    for r in rows:
        assert abs(r.approx_ids - r.exact) <= 0.05 * r.exact, r


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    tolerance = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(rank - target) <= tolerance for rank in ranks)


def test_price_quantiles_within_rank_bound(spark):
    layers = jobs.Layers(spark, data_dir(SF))
    priced = layers.clean.where(F.col("price").isNotNull() & ~F.isnan("price"))
    values = {r.symbol: sorted(r.p) for r in priced.groupBy("symbol").agg(F.collect_list("price").alias("p")).collect()}
    for r in jobs.approx_price_quantiles(spark, data_dir(SF)).collect():
        assert r.n == len(values[r.symbol])
        assert _rank_ok(values[r.symbol], r.p50, 0.5) and _rank_ok(values[r.symbol], r.p95, 0.95), r


def test_pnl_quantiles_within_rank_bound(spark):
    pnl = jobs.Layers(spark, data_dir(SF)).pnl
    finite = pnl.where(F.col("pnl").isNotNull() & ~F.isnan("pnl") & (F.abs("pnl") != float("inf")))
    values = {r.book: sorted(r.p) for r in finite.groupBy("book").agg(F.collect_list("pnl").alias("p")).collect()}
    for r in jobs.approx_pnl_quantiles(spark, data_dir(SF)).collect():
        v = values[r.book]
        assert r.n == len(v)
        assert _rank_ok(v, r.p01, 0.01) and _rank_ok(v, r.p05, 0.05) and _rank_ok(v, r.p50, 0.5), r


def test_top_symbols_catch_every_heavy_hitter(spark):
    feed = jobs.Layers(spark, data_dir(SF)).input("trade_feed").where(F.col("symbol").isNotNull())
    n = feed.count()
    exact = {r.symbol: r["count"] for r in feed.groupBy("symbol").count().collect()}
    got = {r.symbol: r.approx_messages for r in jobs.approx_top_symbols(spark, data_dir(SF)).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.005 * n and abs(c - exact[s]) <= 0.001 * n for s, c in got.items())


@pytest.mark.parametrize("k", [1, 5])
def test_quarantine_sample_counts_and_reproducibility(spark, k):
    quarantined = jobs.Layers(spark, data_dir(SF)).quarantine
    sample = reports.quarantine_sample(quarantined, k, seed=11)
    per_reason = {r.rejection_reason: r["count"] for r in quarantined.groupBy("rejection_reason").count().collect()}
    drawn = {r.rejection_reason: r["count"] for r in sample.groupBy("rejection_reason").count().collect()}
    assert drawn == {reason: min(k, n) for reason, n in per_reason.items()}
    again = reports.quarantine_sample(quarantined.repartition(3), k, seed=11)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    other = reports.quarantine_sample(quarantined, k, seed=12)
    assert other.count() == sample.count()


def test_sample_rows_come_from_quarantine(spark):
    quarantined = jobs.Layers(spark, data_dir(SF)).quarantine
    sample = reports.quarantine_sample(quarantined, 5, seed=3)
    cols = sample.columns
    assert sample.exceptAll(quarantined.select(*cols)).count() == 0
