"""Nightly update of all seven tables by what arrived since the last run.

Each table is brought up to date from the changes of the one below it: only the
keys that these can affect are computed again, from the stored rows, and only
rows that come out different are written. The result equals a full run over
all inputs, old dates included.

The changes of all tables are written first and then published from gold down
to bronze. A run that stops in between is repaired by running it again: what is
still old below leads to the same changes, and what is new above stays.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marktide.operators.changes import CHANGE, changed_rows, matching, with_changes
from marktide.plans.bronze import PRICE_KEYS, TRADE_KEYS, price_changes, trade_changes
from marktide.plans.gold import book_positions, daily_pnl
from marktide.plans.layout import (
    BRONZE_PRICES,
    BRONZE_TRADES,
    DATA_TABLES,
    GOLD_PNL,
    GOLD_POSITIONS,
    SILVER_CLEAN,
    SILVER_PRICES,
    SILVER_QUARANTINE,
    TABLE_COMMENTS,
)
from marktide.plans.silver import clean_trades, flag_trades, known_symbols, quarantine, silver_prices
from marktide.sources.landing import landed_price_bars
from marktide.sources.tables import Lakehouse

#: Columns that say when a row was written, not what it holds.
STAMPS = ("ingested_at", "quarantined_at", "processed_at")
#: What identifies a row of each table; NULL equals NULL.
KEYS: dict[str, tuple[str, ...]] = {
    BRONZE_PRICES: PRICE_KEYS,
    BRONZE_TRADES: TRADE_KEYS,
    SILVER_PRICES: ("symbol", "date"),
    SILVER_QUARANTINE: TRADE_KEYS,
    SILVER_CLEAN: ("trade_id",),
    GOLD_PNL: ("trade_id",),
    GOLD_POSITIONS: ("book", "symbol"),
}


class Update:
    """The changes of one run: staged table by table, each from those of the table below."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.before = {name: lake.read(name) for name in DATA_TABLES}
        self.folders: dict[str, str] = {}

    def stage(self, name: str, changes: DataFrame) -> DataFrame:
        self.folders[name] = self.lake.stage_changes(changes, name)
        return self.changes(name)

    def stage_difference(self, name: str, old: DataFrame, new: DataFrame) -> DataFrame:
        return self.stage(name, changed_rows(old, new.select(*old.columns), KEYS[name], ignore=STAMPS))

    def changes(self, name: str) -> DataFrame:
        return self.lake.staged_changes(name, self.folders[name])

    def after(self, name: str) -> DataFrame:
        return with_changes(self.before[name], self.changes(name), KEYS[name])

    def publish(self) -> None:
        for name in reversed(DATA_TABLES):
            self.lake.publish_changes(name, self.folders[name], KEYS[name], TABLE_COMMENTS[name])


def apply_arrivals(lake: Lakehouse, landed_files: DataFrame, feed: DataFrame, at: datetime | None = None) -> DataFrame:
    """Update the seven stored tables with newly landed files and newly received messages.

    Returns one row per table: how many rows were inserted, updated, deleted
    and left as they were. A row counts as updated if anything but its load and
    processing times changed.
    """
    update = Update(lake)
    before = update.before
    sizes = {name: rows.count() for name, rows in before.items()}

    # a changed bronze bar is a changed silver bar, a new one or none any more
    bars = update.stage(BRONZE_PRICES, price_changes(before[BRONZE_PRICES], landed_price_bars(landed_files), at))
    touched = bars.select(F.col("ticker").alias("symbol"), "date")
    old = matching(before[SILVER_PRICES], touched, KEYS[SILVER_PRICES])
    prices = update.stage_difference(SILVER_PRICES, old, silver_prices(bars))

    # trades to validate: all versions of trades with a changed one, or in a symbol known only now
    messages = update.stage(BRONZE_TRADES, trade_changes(before[BRONZE_TRADES], feed, at))
    trades, known = update.after(BRONZE_TRADES), known_symbols(update.after(BRONZE_PRICES))
    new_symbols = known_symbols(bars).join(known_symbols(before[BRONZE_PRICES]), "ticker", "left_anti")
    newly_known = matching(trades, new_symbols.select(F.col("ticker").alias("symbol")), ("symbol",))
    ids = messages.select("trade_id").union(newly_known.select("trade_id")).distinct().checkpoint()
    flagged = flag_trades(matching(trades, ids, ("trade_id",)), known)
    update.stage_difference(SILVER_QUARANTINE, matching(before[SILVER_QUARANTINE], ids, ("trade_id",)), quarantine(flagged, at))
    corrected = update.stage_difference(SILVER_CLEAN, matching(before[SILVER_CLEAN], ids, ("trade_id",)), clean_trades(flagged))

    # marks: of changed trades, and of trades on or after the first changed bar of their symbol
    clean, changed = update.after(SILVER_CLEAN), corrected.select("trade_id")
    first = prices.groupBy(F.col("symbol").alias("__symbol")).agg(F.min("date").alias("__from"))
    later = clean.join(first, (clean["symbol"] == first["__symbol"]) & (clean["trade_date"] >= first["__from"]), "left_semi")
    marked = changed.union(later.select("trade_id")).distinct().checkpoint()
    new = daily_pnl(matching(clean, marked, ("trade_id",)), update.after(SILVER_PRICES), at)
    update.stage_difference(GOLD_PNL, matching(before[GOLD_PNL], marked, ("trade_id",)), new)

    # positions: of every book and symbol that a changed trade was or is in
    positions = KEYS[GOLD_POSITIONS]
    was = matching(before[SILVER_CLEAN], changed, ("trade_id",)).select(*positions)
    now = corrected.where(F.col(CHANGE) != "deleted").select(*positions)
    groups = was.union(now).distinct().checkpoint()
    new = book_positions(matching(clean, groups, positions), at)
    update.stage_difference(GOLD_POSITIONS, matching(before[GOLD_POSITIONS], groups, positions), new)

    update.publish()
    rows = []
    for name in DATA_TABLES:
        kinds = {r[CHANGE]: r["count"] for r in update.changes(name).groupBy(CHANGE).count().collect()}
        inserted, updated, deleted = (kinds.get(kind, 0) for kind in ("inserted", "updated", "deleted"))
        rows.append((name, inserted, updated, deleted, sizes[name] - updated - deleted))
    return lake.spark.createDataFrame(
        rows, "table_name string, inserted bigint, updated bigint, deleted bigint, unchanged bigint"
    )
