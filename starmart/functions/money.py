"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import SUM_MONEY, TOTAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount: Column | str = "discount",
) -> Column:
    """quantity × unit_price × (1 − discount), exact, rounded half away from zero.

    Decimal arithmetic keeps every digit until the final rounding to cents,
    so no binary floating-point error creeps in. Null when any input is null.
    """
    q = _col(quantity).cast("decimal(10,0)")
    gross = q * _col(unit_price)
    net = gross * (F.lit(1).cast("decimal(1,0)") - _col(discount))
    return F.round(net, 2).try_cast(TOTAL)


def gross_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    return _col(quantity).cast("decimal(10,0)") * _col(unit_price)


def money_sum(c: Column | str) -> Column:
    """Sum of a money column with nulls skipped, 0 over no values, as decimal(38,2)."""
    return F.coalesce(F.sum(_col(c)).cast(SUM_MONEY), F.lit(0).cast(SUM_MONEY))


def count_sum(c: Column | str) -> Column:
    """Sum of an integer column with nulls skipped, 0 over no values."""
    return F.coalesce(F.sum(_col(c)).cast("bigint"), F.lit(0).cast("bigint"))


def share(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a double, null when the whole is 0 or null."""
    w = _col(whole)
    return F.when(w != 0, _col(part).cast("double") / w.cast("double"))
