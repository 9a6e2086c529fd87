"""Arithmetic, classification and formatting of monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytally.model import (
    STATUS_AMOUNT_MISMATCH,
    STATUS_INVOICE_ONLY,
    STATUS_LEDGER_ONLY,
    STATUS_OK,
    TOLERANCE,
    TOTAL,
)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts matching ``where``, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return coalesce_zero(
        F.sum(amount if where is None else F.when(where, amount))
    ).cast(TOTAL)


def signed_difference(invoiced: Column, expected: Column) -> Column:
    """Return invoiced minus expected, rounded half-even to four decimal places."""
    return F.bround(invoiced - expected, 4).cast(TOTAL)


def is_within_tolerance(
    difference: Column | str, tolerance: Decimal = TOLERANCE
) -> Column:
    """Check whether the absolute difference is at most the tolerance."""
    return F.abs(difference) <= F.lit(tolerance)


def classify_status(
    difference: Column,
    invoiced: Column,
    expected: Column,
    tolerance: Decimal = TOLERANCE,
) -> Column:
    """Classify a pair of amounts by value, not row presence: an explicit 0 counts as missing."""
    return (
        F.when(is_within_tolerance(difference, tolerance), STATUS_OK)
        .when(expected == 0, STATUS_INVOICE_ONLY)
        .when(invoiced == 0, STATUS_LEDGER_ONLY)
        .otherwise(STATUS_AMOUNT_MISMATCH)
    )


def is_divergent() -> Column:
    """Check whether a result row has a non-OK status and needs analyst review."""
    return F.col("status") != STATUS_OK


def format_money(
    amount: Column | str, signed: bool = False, currency: str = ""
) -> Column:
    """Format an amount to two decimal places, rounded half-even.

    Uses a decimal point and no thousands separator, and never produces negative zero.
    """
    rounded = F.bround(amount, 2)
    sign_prefix = F.when(rounded >= 0, "+" if signed else "").otherwise("")
    return F.concat(F.lit(currency), sign_prefix, rounded.cast("string"))
