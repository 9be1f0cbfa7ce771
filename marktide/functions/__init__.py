"""Column expressions: tolerant casts, trade arithmetic and validation rules."""

from marktide.functions.casts import parse_bar_date, parse_compact_date, parse_double, parse_long, parse_timestamp
from marktide.functions.rules import TRADE_RULES, rejection_reason, rule_names
from marktide.functions.trading import mark_to_market, signed_qty

__all__ = [
    "TRADE_RULES",
    "mark_to_market",
    "parse_bar_date",
    "parse_compact_date",
    "parse_double",
    "parse_long",
    "parse_timestamp",
    "rejection_reason",
    "rule_names",
    "signed_qty",
]
