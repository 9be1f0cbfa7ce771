"""Load of the bulk history dump into the stored tables, and what it changed in each trade's P&L."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktide.operators.changes import changed_rows, matching
from marktide.operators.dedupe import keep_first
from marktide.plans.bronze import BRONZE_PRICE_COLUMNS, PRICE_KEYS, as_time
from marktide.plans.gold import build_gold, gold_chain
from marktide.plans.layout import BRONZE_PRICES, GOLD_PNL, SILVER_CLEAN, TABLE_COMMENTS
from marktide.plans.silver import build_silver
from marktide.sources.bulk import READ_BULK_BARS_SQL, read_bulk_bars
from marktide.sources.tables import Lakehouse


def bulk_price_changes(stored: DataFrame, bars: DataFrame, at: datetime | None = None) -> DataFrame:
    """The rows that the dump changes in the ``stored`` bronze prices.

    A bar of the dump replaces the stored one of its ticker and date whatever
    file that came from, missing values included; NULL matches NULL. Of equal
    keys within the dump, the last line of the greatest file name counts.
    """
    newest = keep_first(bars, PRICE_KEYS, [F.desc_nulls_last("source_file"), F.desc_nulls_last("line_no")])
    loaded = newest.withColumn("ingested_at", as_time(at)).select(*BRONZE_PRICE_COLUMNS)
    return changed_rows(matching(stored, loaded, PRICE_KEYS), loaded, PRICE_KEYS, ignore=("ingested_at",))


def load_bulk_history(lake: Lakehouse, bulk_files: DataFrame, at: datetime | None = None) -> DataFrame:
    """Upsert the dump into bronze prices, rebuild silver and gold, and compare each trade's P&L with the one before.

    Only bars that the dump changes are written. ``old_pnl`` is NULL for
    trades that had no P&L, such as those in symbols known only from the dump.
    """
    before = lake.read(GOLD_PNL).select("trade_id", F.col("pnl").alias("old_pnl"))
    changes = bulk_price_changes(lake.read(BRONZE_PRICES), read_bulk_bars(bulk_files), at)
    lake.apply_changes(changes, BRONZE_PRICES, PRICE_KEYS, TABLE_COMMENTS[BRONZE_PRICES])
    build_silver(lake, at)
    build_gold(lake, at)
    pnl = lake.read(GOLD_PNL).select("trade_id", "close_date", "close_price", "pnl")
    versions = lake.read(SILVER_CLEAN).select("trade_id", "version")
    joined = versions.join(pnl, "trade_id").join(before, "trade_id", "left")
    return joined.select("trade_id", "version", "close_date", "close_price", "pnl", "old_pnl")


_NEWEST_BULK_BARS = f"""
SELECT ticker, date, open, high, low, close, volume, source_file FROM ({READ_BULK_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY source_file DESC, line_no DESC) = 1
"""
_LOADED_PRICES = """
SELECT * FROM newest_bulk_bars
UNION ALL
SELECT * FROM bronze_prices p WHERE NOT EXISTS (
  SELECT 1 FROM newest_bulk_bars b WHERE b.ticker IS NOT DISTINCT FROM p.ticker AND b.date IS NOT DISTINCT FROM p.date)
"""
# The trades of both states marked by DuckDB's own as-of join.
LOAD_BULK_HISTORY_SQL = gold_chain(
    """
SELECT t.trade_id, t.version, p.date AS close_date, p.close AS close_price,
       (p.close - t.price_cast) * CAST(CASE WHEN t.side = 'BUY' THEN t.qty_cast ELSE -t.qty_cast END AS DOUBLE) AS pnl,
       o.pnl AS old_pnl
FROM (
  SELECT *, CAST(ts_cast AS DATE) AS trade_date FROM flagged_trades
  WHERE rejection_reason = '' OR (rejection_reason = 'unknown_symbol' AND symbol IN (SELECT ticker FROM loaded_prices WHERE ticker <> ''))
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version DESC) = 1
) t
ASOF LEFT JOIN (SELECT * FROM loaded_prices WHERE close IS NOT NULL AND date IS NOT NULL) p
  ON t.symbol = p.ticker AND t.trade_date >= p.date
LEFT JOIN daily_pnl o ON o.trade_id = t.trade_id
""",
    (("newest_bulk_bars", _NEWEST_BULK_BARS), ("loaded_prices", _LOADED_PRICES)),
)
