"""Money: rounding, stored decimal types and report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise import config

# Inserts a comma after every digit that is followed by pairs of digits and a
# final group of three: Indian digit grouping, 12345678 -> 1,23,45,678.
_INDIAN_GROUPING = r"(\d)(?=(\d\d)*\d{3}$)"


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round a double half up; Spark rounds the shortest decimal form."""
    return F.round(x, places)


def volume_multiplier(volume: Column, threshold: float) -> Column:
    """Trade value as a multiple of the alert threshold, to 2 places."""
    if not threshold > 0:
        raise ValueError("threshold must be positive")
    return round_half_up(volume / F.lit(float(threshold)), 2)


def to_stored_money(x: Column, decimal_type: str = config.MONEY_TYPE) -> Column:
    """A double as the stored decimal, rounded half up; null when it does not fit."""
    return finite_or_null(x).try_cast(decimal_type)


def finite_or_null(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def rupee_text(amount: Column) -> Column:
    """``₹`` plus the amount with Indian digit grouping and two decimals.

    180000 -> ₹1,80,000.00; -0.5 -> -₹0.50; null -> null.
    """
    amount = amount.cast("decimal(38,2)")
    digits = F.abs(amount).cast("string")
    whole = F.substring_index(digits, ".", 1)
    cents = F.substring_index(digits, ".", -1)
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        amount.isNotNull(),
        F.concat(sign, F.lit("₹"), F.regexp_replace(whole, _INDIAN_GROUPING, "$1,"), F.lit("."), cents),
    )


def chart_rupee_text(amount: Column, places: int) -> Column:
    """Rupees as the price chart writes them: at most ``places`` decimals, rounded half away
    from zero, without trailing zeros, and the sign after the ``₹``.

    5223061.50 -> ₹52,23,062 with no places and ₹52,23,061.5 with two; -0.4 -> ₹-0 with none.
    """
    digits = F.round(F.abs(amount.cast("decimal(38,2)")), places).cast("string")
    whole = F.regexp_replace(F.substring_index(digits, ".", 1), _INDIAN_GROUPING, "$1,")
    decimals = F.regexp_replace(F.regexp_extract(digits, r"\.\d+$", 0), r"\.?0*$", "")
    return F.concat(F.when(amount < 0, F.lit("₹-")).otherwise(F.lit("₹")), whole, decimals)


def multiplier_badge(multiplier: Column) -> Column:
    """``2.5x Vol`` for 2.50: no trailing zeros or point; empty for 0 or null."""
    m = multiplier.cast("decimal(38,2)")
    text = F.regexp_replace(F.regexp_replace(m.cast("string"), r"0+$", ""), r"\.$", "")
    return F.when(m.isNull() | (m == 0), F.lit("")).otherwise(F.concat(text, F.lit("x Vol")))
