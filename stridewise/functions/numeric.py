"""Unit conversions and rounding that match decimal arithmetic.

Doubles such as ``1005 / 1000`` are not exact, so rounding them directly drops
half-way cases. Values are taken at their shortest decimal form, computed in
``DECIMAL`` and rounded half away from zero, then returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(30,12)"


def exact(col: Column) -> Column:
    """The decimal value of a double at its shortest representation; NULL if not finite."""
    return col.try_cast(_EXACT)


def round_half_up(value: Column, scale: int) -> Column:
    """Round a decimal expression half away from zero and return a double."""
    return F.round(value, scale).cast("double")


def metres_to_km(metres: Column) -> Column:
    """Kilometres at 2 decimals."""
    return round_half_up(exact(metres) * F.lit(0.001).cast("decimal(3,3)"), 2)


def seconds_to_minutes(seconds: Column) -> Column:
    """Minutes at 2 decimals."""
    return round_half_up(seconds.try_cast("decimal(20,0)") / F.lit(60), 2)


def whole(value: Column) -> Column:
    """A double rounded to 0 decimals, half away from zero."""
    return round_half_up(exact(value), 0)


def ascent_rate(gain_m: Column, seconds: Column) -> Column:
    """Vertical ascent rate in m/h from the unrounded gain.

    0 when the time is NULL or not positive; NULL when only the gain is NULL.
    """
    rate = exact(gain_m) * F.lit(3600) / seconds.try_cast("decimal(12,0)")
    return F.when(seconds > 0, round_half_up(rate, 0)).otherwise(F.lit(0.0))


def ratio_or_zero(numerator: Column, divisor: Column) -> Column:
    """``numerator / divisor``; NULL for a NULL numerator, else 0 for a zero or NULL divisor."""
    return (
        F.when(numerator.isNull(), F.lit(None).cast("double"))
        .when(divisor.isNull() | (divisor == 0), F.lit(0.0))
        .otherwise(F.try_divide(numerator, divisor))
    )


def exact_sum(col: Column, scale: int = 2) -> Column:
    """Sum of a column already rounded to ``scale`` decimals, added exactly.

    Decimal addition makes the total independent of row order and partitioning.
    """
    return F.sum(col.try_cast(f"decimal(28,{scale})")).cast("double")


def exact_avg(col: Column, scale: int = 2) -> Column:
    """Mean of a rounded column from its exact sum and count; NULL when no values."""
    total = F.sum(col.try_cast(f"decimal(28,{scale})"))
    return total.cast("double") / F.count(col)
