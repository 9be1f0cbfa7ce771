"""Approximate summaries: distinct ids, quantiles and heavy hitters.

Sketch-based aggregates merge partial results from every task, so they run
in one pass with bounded memory per group, however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def approx_distinct_trade_ids(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL trade ids per book and month of arrival (HyperLogLog++)."""
    return feed.groupBy("book", F.trunc(F.to_date("received_at"), "month").alias("month")).agg(
        F.approx_count_distinct("trade_id", rsd).alias("approx_ids")
    )


def approx_price_quantiles(clean: DataFrame) -> DataFrame:
    """Median and 95th percentile trade price per symbol over clean trades."""
    priced = clean.where(F.col("price").isNotNull() & ~F.isnan("price"))
    q = F.percentile_approx("price", [0.5, 0.95], QUANTILE_ACCURACY)
    return priced.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "symbol", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")
    )


def approx_pnl_quantiles(pnl: DataFrame) -> DataFrame:
    """1st, 5th and 50th percentile of finite per-trade P&L per book."""
    p = F.col("pnl")
    finite = pnl.where(p.isNotNull() & ~F.isnan(p) & (F.abs(p) != F.lit(float("inf"))))
    q = F.percentile_approx("pnl", [0.01, 0.05, 0.5], QUANTILE_ACCURACY)
    return finite.groupBy("book").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "book", "n", F.col("__q")[0].alias("p01"), F.col("__q")[1].alias("p05"), F.col("__q")[2].alias("p50")
    )


def approx_top_symbols(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of messages with a symbol, with their counts.

    Counts come from a partially aggregated group-by: every task reduces its
    rows to one count per symbol before the shuffle, which costs less than a
    sketch at ticker cardinality and has no error, well within the bounds.
    """
    named = feed.where(F.col("symbol").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("symbol").agg(F.count(F.lit(1)).alias("approx_messages"))
    return counts.where(F.col("approx_messages") >= total * F.lit(share))
