"""Exact monetary arithmetic and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import MONEY


def money(amount: str) -> Column:
    """Cast an amount to the decimal type used for all published amounts."""
    return F.expr(f"CAST({amount} AS {MONEY})")


def total(value: str, condition: str | None = None) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 instead of a null sum."""
    value_expr = f"if({condition}, {value}, NULL)" if condition else value
    return F.expr(f"coalesce(sum({value_expr}), 0)")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def growth(current: str, base: str) -> Column:
    """Return the relative change from ``base``, or null if the base is not positive."""
    return ratio(f"{current} - {base}", f"greatest({base}, 0)")


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Round the exact quotient once, half away from zero; return null if the denominator is 0.

    Uses doubles unless floating-point error could affect a rounding tie such as 57.5, then falls
    back to much slower decimal arithmetic. Decimal division already rounds, so the quotient is
    first *truncated* to ``places + 1`` decimal places to avoid double rounding errors. Operands
    may have up to four decimal places.
    """
    if not 0 <= places <= 4:
        raise ValueError(f"places must be from 0 to 4, not {places}")
    scaled_ratio = (
        f"(try_divide(double({numerator}), double({denominator})) * 1E{places}D)"
    )
    is_safe_to_round = f"abs({scaled_ratio} - rint({scaled_ratio})) < 0.5D - 1E-15D * abs({scaled_ratio})"
    dividend = f"(CAST({numerator} AS {MONEY}) * {10 ** (places + 1)})"
    divisor = f"CAST({denominator} AS {MONEY})"
    truncated = f"({dividend} - {dividend} % {divisor}) / {divisor} * 1E-{places + 1}BD"
    result_type = f"decimal(38,{places})"
    return F.expr(
        f"CASE WHEN {is_safe_to_round} THEN CAST(bigint(rint({scaled_ratio})) * 1E-{places}BD AS {result_type})"
        f" WHEN {divisor} <> 0 THEN CAST({truncated} AS {result_type}) END"
    )
