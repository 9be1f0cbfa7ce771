"""Table names and their comments."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

BRONZE_PRICES = "bronze.market_prices_raw"
BRONZE_TRADES = "bronze.trades_raw"
SILVER_PRICES = "silver.market_prices"
SILVER_QUARANTINE = "silver.trades_quarantine"
SILVER_CLEAN = "silver.trades_clean"
GOLD_PNL = "gold.daily_pnl"
GOLD_POSITIONS = "gold.positions"
AUDIT = "audit.pipeline_metrics"

DATA_TABLES = (
    BRONZE_PRICES,
    BRONZE_TRADES,
    SILVER_PRICES,
    SILVER_QUARANTINE,
    SILVER_CLEAN,
    GOLD_PNL,
    GOLD_POSITIONS,
)

TABLE_COMMENTS = {
    BRONZE_PRICES: "Daily price bars from landed files, one per ticker and date; newest download wins.",
    BRONZE_TRADES: "Raw trade messages, one per trade id and version; latest message wins; text kept as sent.",
    SILVER_PRICES: "Bars with ticker, date and close present; ticker renamed to symbol.",
    SILVER_QUARANTINE: "Trades that failed validation, raw values kept, with every reason.",
    SILVER_CLEAN: "Latest valid version of each trade with typed values.",
    GOLD_PNL: "Each clean trade marked at the latest close on or before its trade date.",
    GOLD_POSITIONS: "Net and gross quantity, average price and trade count per book and symbol.",
    AUDIT: "Row counts reported by each layer of each run.",
}

_BAR = {
    "open": "First traded price of the day; NULL when the field did not parse.",
    "high": "Highest traded price of the day; NULL when the field did not parse.",
    "low": "Lowest traded price of the day; NULL when the field did not parse.",
    "close": "Closing price; NULL when the field did not parse.",
    "volume": "Traded volume; NULL when not a whole number.",
}
_RAW_TRADE = {
    "trade_id": "Trade identifier as sent.",
    "version": "1 for the original, higher for corrections.",
    "symbol": "Traded ticker as sent.",
    "side": "BUY or SELL, as sent.",
    "qty": "Quantity text as sent.",
    "price": "Price text as sent.",
    "trade_ts": "Execution time text as sent.",
    "book": "Trading book as sent.",
    "received_at": "Arrival time of the surviving message.",
}

COLUMN_COMMENTS = {
    BRONZE_PRICES: {
        "ticker": "Ticker taken from the file name; '' when the name misses the pattern.",
        "date": "Trading day of the bar.",
        **_BAR,
        "source_file": "Path of the file the bar was read from.",
        "ingested_at": "Time of the load that last wrote the row.",
    },
    BRONZE_TRADES: {**_RAW_TRADE, "ingested_at": "Time of the load that last wrote the row."},
    SILVER_PRICES: {
        "symbol": "Ticker of the bar, only bronze bars with a close are kept.",
        "date": "Trading day of the bar.",
        **_BAR,
        "close": "Closing price, never NULL.",
    },
    SILVER_QUARANTINE: {
        **_RAW_TRADE,
        "rejection_reason": "Every failed rule, joined with '; ' in rule order.",
        "quarantined_at": "Processing time of the silver run.",
    },
    SILVER_CLEAN: {
        "trade_id": "One row per trade id: its highest valid version.",
        "version": "Version that is live: 1 for the original, higher for corrections.",
        "symbol": "Checked against tickers known to bronze prices.",
        "side": "BUY or SELL.",
        "qty": "Traded quantity; NULL when none was sent.",
        "price": "Traded price; NULL when none was sent.",
        "trade_ts": "Execution time in UTC; NULL when none was sent.",
        "trade_date": "UTC date of trade_ts.",
        "book": "Trading book as sent.",
        "received_at": "Arrival time of the live version.",
    },
    GOLD_PNL: {
        "trade_id": "The clean trade that is marked.",
        "book": "Trading book of the trade.",
        "symbol": "Traded ticker.",
        "side": "BUY or SELL.",
        "qty": "Traded quantity.",
        "trade_price": "Traded price.",
        "trade_date": "UTC date of the trade.",
        "close_date": "Date of the latest bar on or before trade_date; NULL without one.",
        "close_price": "Closing price on close_date, at which the trade is marked.",
        "signed_qty": "Quantity, negative for sells.",
        "pnl": "(close_price - trade_price) * signed_qty.",
        "processed_at": "Processing time of the gold run.",
    },
    GOLD_POSITIONS: {
        "book": "Trading book.",
        "symbol": "Traded ticker.",
        "net_qty": "Sum of quantities, sells negative.",
        "gross_qty": "Sum of quantities, buys and sells together.",
        "avg_price": "sum(qty * price) / sum(qty) over buys and sells together; not a cost basis.",
        "trade_count": "Number of clean trades.",
        "processed_at": "Processing time of the gold run.",
    },
    AUDIT: {
        "run_id": "Identifier of the run, shared by its three rows.",
        "task": "Layer that the row counts: bronze, silver or gold.",
        "catalog": "Deployment that the run belongs to.",
        "schema": "Same as task.",
        "rows_in": "Rows the layer read.",
        "rows_out": "Rows in the layer's tables afterwards.",
        "rejects": "Rows sent to quarantine.",
        "duplicates": "Rows replaced by a later one of the same key.",
        "run_ts": "Time at which the run wrote its audit rows.",
        "env": "Environment label of the run.",
        "run_date": "Logical date of the run, YYYY-MM-DD.",
    },
}

_AUDIT_TYPES = {"rows_in": LongType(), "rows_out": LongType(), "rejects": LongType(), "duplicates": LongType(), "run_ts": TimestampType()}
AUDIT_SCHEMA = StructType(
    [
        StructField(name, _AUDIT_TYPES.get(name, StringType()), metadata={"comment": comment})
        for name, comment in COLUMN_COMMENTS[AUDIT].items()
    ]
)

METRIC_COLUMNS = ("rows_in", "rows_out", "rejects", "duplicates")
