"""The nine trade validation rules and the combined rejection reason."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REASON_SEPARATOR = "; "


def _failed_cast(raw: str, cast: str) -> Column:
    return F.col(raw).isNotNull() & F.col(cast).isNull()


# Rules in output order: (reason name, predicate that fires on a bad row).
# They read the raw strings, the typed casts qty_cast / price_cast / ts_cast
# and a boolean ``known`` saying whether the symbol is a known ticker. A rule
# whose predicate is NULL does not fire.
TRADE_RULES: list[tuple[str, Callable[[], Column]]] = [
    ("null_or_empty_trade_id", lambda: F.col("trade_id").isNull() | (F.col("trade_id") == "")),
    ("null_version", lambda: F.col("version").isNull()),
    ("non_numeric_qty", lambda: _failed_cast("qty", "qty_cast")),
    ("non_numeric_price", lambda: _failed_cast("price", "price_cast")),
    ("non_parseable_trade_ts", lambda: _failed_cast("trade_ts", "ts_cast")),
    ("non_positive_qty", lambda: F.col("qty_cast") <= 0),
    ("non_positive_price", lambda: F.col("price_cast") <= 0),
    ("invalid_side", lambda: F.col("side").isNull() | ~F.col("side").isin("BUY", "SELL")),
    ("unknown_symbol", lambda: ~F.coalesce(F.col("known"), F.lit(False))),
]


def rule_names() -> list[str]:
    return [name for name, _ in TRADE_RULES]


def rejection_reason() -> Column:
    """Names of the rules that fire, joined by '; ' in rule order; '' when valid."""
    return F.concat_ws(REASON_SEPARATOR, *[F.when(pred(), F.lit(name)) for name, pred in TRADE_RULES])


def rule_hits() -> Column:
    """Array of the names of the rules that fire, in rule order (no NULLs)."""
    return F.filter(F.array(*[F.when(pred(), F.lit(name)) for name, pred in TRADE_RULES]), lambda x: x.isNotNull())
