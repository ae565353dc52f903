"""Arithmetic on counts and on amounts with two decimal places, such as currency."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

# The correction exceeds the floating-point error of a few operations, but is smaller than the gap
# between a rounding tie and any other quotient of two amounts below ten million.
_ROUNDING_CORRECTION = 1 + 2**-48


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero, correcting for floating-point error just below a tie.

    Unlike `round`, this allocates no decimal object, so it is cheap enough to run on every row.
    """
    scale = 10**digits
    return normalize_negative_zero(rint(value * (scale * _ROUNDING_CORRECTION)) / scale)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other doubles unchanged."""
    return value + 0.0


def to_hundredths(amount: Column | str) -> Column:
    """Convert to whole hundredths as a double, so sums are exact up to 2^53 and never overflow."""
    return rint((col(amount) if isinstance(amount, str) else amount) * 100)


def money_sum(amount: Column | str) -> Column:
    """Sum in whole cents so that the result is independent of row order."""
    return F.sum(to_hundredths(amount)) / 100


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over rows matching the condition, returning 0 if none match."""
    return sum_or_zero(when(condition, col(col_name)))
