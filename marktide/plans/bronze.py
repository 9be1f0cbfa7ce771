"""Bronze layer: load landed price files and the raw trade feed with keyed upserts.

Both loads merge a batch into the stored table by rank: for every key, the
best-ranked row among the stored rows and the batch survives. The ranking is a
total order on content, so reloading, loading in several batches or replaying
a batch all end in the same table as one full load.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marktide.operators.changes import CHANGE, upsert_changes
from marktide.operators.upsert import merge_by_rank
from marktide.plans.layout import BRONZE_PRICES, BRONZE_TRADES, COLUMN_COMMENTS, TABLE_COMMENTS
from marktide.sources.landing import LANDED_PRICE_BARS_STAGE, landed_price_bars, ticker_from_path, window_end
from marktide.sources.tables import Lakehouse

PRICE_KEYS = ("ticker", "date")
BRONZE_PRICE_COLUMNS = (
    "ticker", "date", "open", "high", "low", "close", "volume", "source_file", "ingested_at",
)

TRADE_KEYS = ("trade_id", "version")
RAW_TRADE_COLUMNS = ("trade_id", "version", "symbol", "side", "qty", "price", "trade_ts", "book")
BRONZE_TRADE_COLUMNS = (*RAW_TRADE_COLUMNS, "received_at", "ingested_at")


def price_rank() -> list[Column]:
    """Survivor order for bars of one (ticker, date): newest download first.

    The file whose name carries the latest window end wins; names off the
    pattern rank below all others; then the greatest path; then the last line.
    """
    return [
        F.desc_nulls_last(window_end(F.col("source_file"))),
        F.desc_nulls_last("source_file"),
        F.desc_nulls_last("line_no"),
    ]


def trade_rank() -> list[Column]:
    """Survivor order for messages of one (trade_id, version).

    Latest received_at first; remaining ties go to the greatest symbol, then
    side, qty, price, trade_ts and book in plain string order, NULL lowest.
    """
    return [F.desc("received_at")] + [F.desc_nulls_last(c) for c in RAW_TRADE_COLUMNS[2:]]


def as_time(at: datetime | None) -> Column:
    """A load time literal, fixed for all rows and tables of one run."""
    return F.lit(at or datetime.now(timezone.utc)).cast("timestamp")


def _merged(
    existing: DataFrame | None,
    batch: DataFrame,
    keys: tuple[str, ...],
    rank: list[Column],
    columns: tuple[str, ...],
    at: datetime | None,
) -> DataFrame:
    """The best row of each key; those of the batch are loaded ``at`` this time."""
    loaded = as_time(at)
    if existing is None:  # one time for all rows, so it need not travel with them
        return merge_by_rank(None, batch, keys, rank).withColumn("ingested_at", loaded).select(*columns)
    target = existing.select(*columns)
    for missing in set(batch.columns) - set(columns):
        target = target.withColumn(missing, F.lit(None).cast(batch.schema[missing].dataType))
    return merge_by_rank(target, batch.withColumn("ingested_at", loaded), keys, rank).select(*columns)


def merge_prices(existing: DataFrame | None, bars: DataFrame, at: datetime | None = None) -> DataFrame:
    """Bronze price rows after upserting parsed ``bars`` into ``existing`` rows.

    One row per (ticker, date), NULL dates of a ticker forming one key.
    """
    batch = bars.select(*PRICE_KEYS, "open", "high", "low", "close", "volume", "source_file", "line_no")
    return _merged(existing, batch, PRICE_KEYS, price_rank(), BRONZE_PRICE_COLUMNS, at)


def merge_trades(existing: DataFrame | None, feed: DataFrame, at: datetime | None = None) -> DataFrame:
    """Bronze trade rows after upserting feed messages into ``existing`` rows.

    One row per (trade_id, version), NULL equal to NULL; raw text is kept.
    """
    batch = feed.select(*RAW_TRADE_COLUMNS, "received_at")
    return _merged(existing, batch, TRADE_KEYS, trade_rank(), BRONZE_TRADE_COLUMNS, at)


def require_usable_ticker(landed_files: DataFrame) -> None:
    """Fail when no landed file name carries a ticker, before anything is written.

    Only file names are read, so the check costs a listing-sized scan.
    """
    if landed_files.select("path").where(ticker_from_path("path") != "").isEmpty():
        raise ValueError("no landed price file has a usable ticker; nothing was written")


@dataclass
class LoadCounts:
    rows_in: int
    rows_out: int


def _count() -> Column:
    return F.count(F.lit(1)).alias("rows")


def price_place() -> Column:
    """:func:`price_rank` as one value, greatest first."""
    return F.struct(window_end(F.col("source_file")).alias("window_end"), "source_file", "line_no")


def trade_place() -> Column:
    """:func:`trade_rank` as one value, greatest first."""
    return F.struct("received_at", *RAW_TRADE_COLUMNS[2:])


def price_changes(stored: DataFrame, bars: DataFrame, at: datetime | None = None) -> DataFrame:
    """The rows that upserting ``bars`` changes in the ``stored`` bronze prices."""
    old = stored.select(*BRONZE_PRICE_COLUMNS).withColumn("line_no", F.lit(None).cast("int"))
    batch = bars.withColumn("ingested_at", as_time(at)).select(*old.columns)
    return upsert_changes(old, batch, PRICE_KEYS, price_place(), BRONZE_PRICE_COLUMNS, ignore=("ingested_at",))


def trade_changes(stored: DataFrame, feed: DataFrame, at: datetime | None = None) -> DataFrame:
    """The rows that upserting feed messages changes in the ``stored`` bronze trades."""
    old = stored.select(*BRONZE_TRADE_COLUMNS)
    batch = feed.withColumn("ingested_at", as_time(at)).select(*old.columns)
    return upsert_changes(old, batch, TRADE_KEYS, trade_place(), BRONZE_TRADE_COLUMNS, ignore=("ingested_at",))


def _upsert(
    lake: Lakehouse, name: str, keys: tuple[str, ...], changes: Callable[..., DataFrame], batch: DataFrame, at: datetime | None
) -> LoadCounts:
    """Store the changes of a later load; the rows of both sides are counted as they are read."""
    old, seen = Observation("stored"), Observation("batch_in")
    found = changes(lake.read(name).observe(old, _count()), batch.observe(seen, _count()), at)
    written = lake.apply_changes(found, name, keys, TABLE_COMMENTS[name])
    return LoadCounts(seen.get["rows"], old.get["rows"] + written.where(F.col(CHANGE) == "inserted").count())


def _merge(lake: Lakehouse, name: str, merge: Callable[..., DataFrame], batch: DataFrame, at: datetime | None) -> LoadCounts:
    """Write the table with the batch merged in; rows are counted as they pass."""
    seen, kept = Observation("batch_in"), Observation("table_out")
    stored = lake.read(name) if lake.exists(name) else None
    merged = merge(stored, batch.observe(seen, _count()), at).observe(kept, _count())
    lake.commit(merged, name, TABLE_COMMENTS[name], COLUMN_COMMENTS[name], "upsert")
    return LoadCounts(seen.get["rows"], kept.get["rows"])


def load_bronze_prices(lake: Lakehouse, landed_files: DataFrame, at: datetime | None = None) -> LoadCounts:
    """Parse landed files and upsert their bars into ``bronze.market_prices_raw``.

    Creates the table with comments on the first load; a later one writes only
    the rows that it changes. Returns the number of parsed bars and the table
    size afterwards.
    """
    require_usable_ticker(landed_files)
    bars = landed_price_bars(landed_files)
    if lake.exists(BRONZE_PRICES):
        return _upsert(lake, BRONZE_PRICES, PRICE_KEYS, price_changes, bars, at)
    return _merge(lake, BRONZE_PRICES, merge_prices, bars, at)


def load_bronze_trades(lake: Lakehouse, feed: DataFrame, at: datetime | None = None) -> LoadCounts:
    """Upsert trade feed messages into ``bronze.trades_raw``."""
    if lake.exists(BRONZE_TRADES):
        return _upsert(lake, BRONZE_TRADES, TRADE_KEYS, trade_changes, feed, at)
    return _merge(lake, BRONZE_TRADES, merge_trades, feed, at)


def merge_into_bronze(lake: Lakehouse, bars: DataFrame, feed: DataFrame, at: datetime | None = None) -> tuple[LoadCounts, LoadCounts]:
    """Upsert parsed bars and feed messages, and write both bronze tables whole.

    For loads that change much of the tables and are followed by several reads of
    them: readers then find one row per key and have no changes to lay over others.
    """
    return _merge(lake, BRONZE_PRICES, merge_prices, bars, at), _merge(lake, BRONZE_TRADES, merge_trades, feed, at)


def bronze_metrics(prices: LoadCounts, trades: LoadCounts) -> dict[str, int]:
    rows_in = prices.rows_in + trades.rows_in
    rows_out = prices.rows_out + trades.rows_out
    return {"rows_in": rows_in, "rows_out": rows_out, "rejects": 0, "duplicates": max(rows_in - rows_out, 0)}


# --- DuckDB statements -----------------------------------------

# Bronze price rows from the landed_price_bars relation: newest download wins.
BRONZE_PRICES_STAGE = (
    "bronze_prices",
    """
SELECT ticker, date, open, high, low, close, volume, source_file
FROM landed_price_bars
QUALIFY row_number() OVER (
  PARTITION BY ticker, date
  ORDER BY nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^.*_([0-9]{8})_([0-9]{8})\\.csv$', 2), '')
           DESC NULLS LAST,
           source_file DESC, line_no DESC) = 1
""",
)

# Bronze trade rows from the trade_feed table: latest message per key wins.
BRONZE_TRADES_STAGE = (
    "bronze_trades",
    """
SELECT trade_id, version, symbol, side, qty, price, trade_ts, book, received_at
FROM trade_feed
QUALIFY row_number() OVER (
  PARTITION BY trade_id, version
  ORDER BY received_at DESC, symbol DESC NULLS LAST, side DESC NULLS LAST, qty DESC NULLS LAST,
           price DESC NULLS LAST, trade_ts DESC NULLS LAST, book DESC NULLS LAST) = 1
""",
)

# Bronze price rows of one full load (load time excluded).
BRONZE_PRICES_SQL = (
    "WITH "
    + ",\n".join(f"{n} AS ({b})" for n, b in (LANDED_PRICE_BARS_STAGE, BRONZE_PRICES_STAGE))
    + "\nSELECT * FROM bronze_prices"
)

# Bronze trade rows of one full load (load time excluded).
BRONZE_TRADES_SQL = f"WITH {BRONZE_TRADES_STAGE[0]} AS ({BRONZE_TRADES_STAGE[1]})\nSELECT * FROM bronze_trades"

# Plain-key upsert of the bars landed from 2024 into the rows landed before.
UPSERT_PRICES_PLAIN_KEYS_SQL = (
    "WITH "
    + ",\n".join(
        [
            f"{LANDED_PRICE_BARS_STAGE[0]} AS ({LANDED_PRICE_BARS_STAGE[1]})",
            "early_bars AS (SELECT b.* FROM landed_price_bars b JOIN landed_files f ON f.path = b.source_file "
            "WHERE f.modified_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')",
            "late_bars AS (SELECT b.* FROM landed_price_bars b JOIN landed_files f ON f.path = b.source_file "
            "WHERE f.modified_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00')",
            "target AS (" + BRONZE_PRICES_STAGE[1].replace("FROM landed_price_bars", "FROM early_bars") + ")",
            "source AS (" + BRONZE_PRICES_STAGE[1].replace("FROM landed_price_bars", "FROM late_bars") + ")",
        ]
    )
    + """
SELECT * FROM target t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.ticker = t.ticker AND s.date = t.date)
UNION ALL
SELECT * FROM source
"""
)
