"""Quarantined trades that become valid once their text is tidied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marktide.functions.sqltext import sql_double, sql_long, sql_timestamp
from marktide.plans.silver import accepted, flag_known_symbols, flag_trades, silver_chain

BLANKS = " \t\r\n"
#: Digits grouped in threes by commas, with an optional sign and fraction.
GROUPED = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"


def _trimmed(name: str) -> Column:
    return F.btrim(F.col(name), F.lit(BLANKS))


def _ungrouped(name: str) -> Column:
    text = _trimmed(name)
    return F.when(text.rlike(GROUPED), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def mend(quarantined: DataFrame, known: DataFrame) -> DataFrame:
    """Trim the text fields, put side and symbol in upper case and drop thousands separators.

    A symbol that is known as it stands is left alone. Nothing else is guessed.
    The key as it was is kept in ``old_trade_id``.
    """
    flagged = flag_known_symbols(quarantined, known)
    return flagged.select(
        F.col("trade_id").alias("old_trade_id"),
        _trimmed("trade_id").alias("trade_id"),
        "version",
        F.when(F.col("known"), F.col("symbol")).otherwise(F.upper(_trimmed("symbol"))).alias("symbol"),
        F.upper(_trimmed("side")).alias("side"),
        _ungrouped("qty").alias("qty"),
        _ungrouped("price").alias("price"),
        _trimmed("trade_ts").alias("trade_ts"),
        "book",
        F.col("rejection_reason").alias("old_reason"),
    )


def repair_quarantined_trades(quarantined: DataFrame, known: DataFrame, clean: DataFrame) -> DataFrame:
    """Quarantined trades that pass the same casts and rules once mended, ready for re-entry.

    ``status`` compares with the stored clean trade of the same id: ``new``
    without one, ``newer`` for a higher version, else ``outdated``.
    """
    mended = accepted(flag_trades(mend(quarantined, known), known))
    stored = clean.select(F.col("trade_id").alias("__id"), F.col("version").alias("__version"))
    joined = mended.join(stored, mended["trade_id"] == stored["__id"], "left")
    status = (
        F.when(F.col("__id").isNull(), "new").when(F.col("version") > F.col("__version"), "newer").otherwise("outdated")
    )
    return joined.select(
        F.col("old_trade_id").alias("trade_id"),
        "version",
        F.col("trade_id").alias("mended_trade_id"),
        "symbol",
        "side",
        F.col("qty_cast").alias("qty"),
        F.col("price_cast").alias("price"),
        F.col("ts_cast").alias("trade_ts"),
        "book",
        "old_reason",
        status.alias("status"),
    )


def _sql_ungrouped(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?') THEN replace({x}, ',', '') ELSE {x} END"


_BLANKS = "' ' || chr(9) || chr(10) || chr(13)"

# The rules once more over the mended text, with only those that can still fail spelled out.
REPAIR_QUARANTINED_TRADES_SQL = silver_chain(
    f"""
SELECT m.old_id AS trade_id, m.version, m.trade_id AS mended_trade_id, m.symbol, m.side, m.qty_cast AS qty,
       m.price_cast AS price, m.ts_cast AS trade_ts, m.book, m.old_reason,
       CASE WHEN c.trade_id IS NULL THEN 'new' WHEN m.version > c.version THEN 'newer' ELSE 'outdated' END AS status
FROM (
  SELECT *, {sql_long("qty")} AS qty_cast, {sql_double("price")} AS price_cast, {sql_timestamp("trade_ts")} AS ts_cast
  FROM (
    SELECT old_id, trade_id, version, symbol, side, {_sql_ungrouped("qty")} AS qty, {_sql_ungrouped("price")} AS price,
           trade_ts, book, old_reason
    FROM (
      SELECT trade_id AS old_id, trim(trade_id, {_BLANKS}) AS trade_id, version,
             CASE WHEN symbol IN (SELECT ticker FROM known_symbols) THEN symbol ELSE upper(trim(symbol, {_BLANKS})) END AS symbol,
             upper(trim(side, {_BLANKS})) AS side, trim(qty, {_BLANKS}) AS qty, trim(price, {_BLANKS}) AS price,
             trim(trade_ts, {_BLANKS}) AS trade_ts, book, rejection_reason AS old_reason
      FROM flagged_trades WHERE rejection_reason <> ''
    )
  )
) m LEFT JOIN clean_trades c ON c.trade_id = m.trade_id
WHERE m.trade_id <> '' AND m.version IS NOT NULL AND m.side IN ('BUY', 'SELL')
  AND m.symbol IN (SELECT ticker FROM known_symbols)
  AND (m.qty IS NULL OR m.qty_cast > 0) AND (m.price IS NULL OR m.price_cast > 0 OR isnan(m.price_cast))
  AND (m.trade_ts IS NULL OR m.ts_cast IS NOT NULL)
"""
)
