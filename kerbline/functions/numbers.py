"""Helpers for floating-point columns that may contain null, NaN or infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and both infinities. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def finite_or_null(number: Column | str) -> Column:
    return F.when(
        is_finite(number), F.col(number) if isinstance(number, str) else number
    )


def is_finite_pair(numbers: Column | str) -> Column:
    """Check that an array has exactly two elements, both finite. Never returns null."""
    return (
        is_finite(F.get(numbers, 0))
        & is_finite(F.get(numbers, 1))
        & (F.size(numbers) == 2)
    )


def clamp(number: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def split_for_exact_sum(number: Column) -> tuple[Column, Column]:
    """Split a number into a multiple of 2^-20 and a small remainder that sum to it exactly.

    Each part has few enough significant bits that sums of typical magnitudes are exact, and
    therefore independent of summation order.
    """
    high_part = (number + 2.0**32) - 2.0**32
    return high_part, number - high_part
