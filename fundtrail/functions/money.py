"""Exact aggregation of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundtrail.schemas import TOTAL_TYPE

# Amounts below this threshold round to zero cents.
HALF_CENT = 0.005


def zero_if_null(amount: Column | str) -> Column:
    """Cast `amount` to `TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: str = "amount", where: Column | None = None) -> Column:
    """Return the exact sum of `amount` over rows matching `where`, or 0 if none match."""
    return zero_if_null(
        F.sum(amount if where is None else F.when(where, F.col(amount)))
    )


def unrounded_total(where: Column) -> Column:
    """Sum like `total` but without rounding, for prorated amounts with fractional cents."""
    return F.coalesce(F.sum(F.when(where, F.col("amount"))), F.lit(0.0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` / `denominator` as a double, or null if `denominator` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
