"""The gold feature table: return, volatility, trend, drawdown and relative volume per bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marktide.plans.silver import silver_chain
from marktide.sources.tables import Lakehouse

PRICE_FEATURES = "gold.price_features"
COMMENT = "Features of each trading day of a symbol; windows count its bars, not calendar days."
COLUMN_COMMENTS = {
    "symbol": "Ticker of the bar.",
    "date": "Trading day of the bar.",
    "close": "Closing price, finite and above 0.",
    "return_1d": "close / previous close - 1.",
    "volatility_20d": "Sample standard deviation of the latest 20 values of return_1d.",
    "average_50d": "Mean of the latest 50 closes.",
    "drawdown_252d": "close / greatest of the latest 252 closes - 1.",
    "volume_ratio_20d": "Volume against the mean of the 20 bars before; NULL if one of these volumes is missing or the mean is 0.",
}


def price_features(prices: DataFrame) -> DataFrame:
    """Features of each bar from it and the bars before; each is NULL until its window is full."""
    usable = (F.col("symbol") != "") & (F.col("close") > 0) & ~F.isnan("close") & (F.col("close") != float("inf"))
    line = Window.partitionBy("symbol").orderBy("date")

    def latest(n: int, last: int = 0) -> Window:
        return line.rowsBetween(last - n + 1, last)

    def full(n: int, value: Column) -> Column:
        return F.when(F.col("n") >= n, value)

    bars = prices.where(usable).select(
        "symbol", "date", "close", "volume",
        F.row_number().over(line).alias("n"),
        (F.col("close") / F.lag("close").over(line) - 1).alias("return_1d"),
    )
    before = latest(20, -1)
    mean = F.avg("volume").over(before)
    whole = (F.count("volume").over(before) == 20) & (mean != 0)
    return bars.select(
        "symbol", "date", "close", "return_1d",
        full(21, F.stddev_samp("return_1d").over(latest(20))).alias("volatility_20d"),
        full(50, F.avg("close").over(latest(50))).alias("average_50d"),
        full(252, F.col("close") / F.max("close").over(latest(252)) - 1).alias("drawdown_252d"),
        full(21, F.when(whole, F.col("volume") / mean)).alias("volume_ratio_20d"),
    )


def build_price_features(lake: Lakehouse, prices: DataFrame) -> DataFrame:
    """Write the feature table with its descriptions and return it."""
    lake.replace(price_features(prices), PRICE_FEATURES, COMMENT, COLUMN_COMMENTS)
    return lake.read(PRICE_FEATURES)


# The same windows over lists of the latest bars.
PRICE_FEATURES_SQL = silver_chain(
    """
SELECT symbol, date, close, close / closes[-2] - 1 AS return_1d,
       CASE WHEN len(closes) >= 21 THEN
         list_stddev_samp([closes[-i] / closes[-i - 1] - 1 FOR i IN range(1, 21)]) END AS volatility_20d,
       CASE WHEN len(closes) >= 50 THEN list_avg(closes[-50:]) END AS average_50d,
       CASE WHEN len(closes) >= 252 THEN close / list_max(closes[-252:]) - 1 END AS drawdown_252d,
       CASE WHEN len(closes) >= 21 AND list_count(volumes[-21:]) = 21 AND list_sum(volumes[-21:-2]) <> 0
            THEN volume / list_avg(volumes[-21:-2]) END AS volume_ratio_20d
FROM (SELECT *, list(close) OVER w AS closes, list(volume) OVER w AS volumes FROM silver_prices
      WHERE symbol <> '' AND close > 0 AND isfinite(close)
      WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW))
"""
)
