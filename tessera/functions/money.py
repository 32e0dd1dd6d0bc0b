"""Exact money arithmetic: amounts are summed as decimals, never as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_revenue(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """price + freight as decimal(18,2); null when either amount is null (the item is void)."""
    return _col(price).cast(MONEY) + _col(freight).cast(MONEY)


def money_total(amount: Column) -> Column:
    """Exact sum of decimal amounts returned as a double; null if every amount is null."""
    return F.sum(amount).cast("double")
