"""Trade arithmetic shared by P&L and positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_qty(side: Column | str = "side", qty: Column | str = "qty") -> Column:
    """qty for BUY, -qty for anything else (NULL qty stays NULL)."""
    side = F.col(side) if isinstance(side, str) else side
    qty = F.col(qty) if isinstance(qty, str) else qty
    return F.when(side == "BUY", qty).otherwise(-qty)


def mark_to_market(close: Column | str, price: Column | str, signed: Column | str) -> Column:
    """(close - price) * signed quantity; NULL when any input is NULL."""
    close = F.col(close) if isinstance(close, str) else close
    price = F.col(price) if isinstance(price, str) else price
    signed = F.col(signed) if isinstance(signed, str) else signed
    return (close - price) * signed.cast("double")
