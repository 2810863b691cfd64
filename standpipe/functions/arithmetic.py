"""Changes, ratios, rounding and interpolation. Nulls propagate unless stated otherwise."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from standpipe.vocabulary import MIN_BASELINE_RATE


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def zero_fill(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def row_sum(*values: Column) -> Column:
    """Sum the non-null values in each row. Returns null only if all are null."""
    return F.when(F.coalesce(*values).isNotNull(), reduce(add, map(zero_fill, values)))


def clamp_min(value: Column, floor: float) -> Column:
    """Clamp a value to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < floor, float(floor)).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def percent_change(value: Column, base: Column, infinite: bool = False) -> Column:
    """Compute the percent change from ``base``.

    A zero base returns null. With ``infinite`` it returns infinity with the sign of the value
    instead, unless the value is also 0.
    """
    change = F.try_divide(value - base, base) * 100
    if not infinite:
        return change
    return F.when((base == 0) & (value != 0), F.signum(value) * math.inf).otherwise(
        change
    )


def floored_ratio(
    rate: Column, base: Column, floor: float = MIN_BASELINE_RATE
) -> Column:
    """Divide ``rate`` by ``base``, clamping near-zero or negative bases to ``floor``."""
    return rate / clamp_min(base, floor)


def interpolate(year: Column, before: Column, after: Column) -> Column:
    """Linearly interpolate the value at ``year`` from two ``(year, value)`` structs."""
    fraction = F.try_divide(year - before["year"], after["year"] - before["year"])
    return before["value"] + (after["value"] - before["value"]) * fraction


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a proportion between 0 and 1."""
    return 1 / (1 + F.exp(-log_odds))


def logit(proportion: Column) -> Column:
    """Convert a proportion strictly between 0 and 1 to log-odds."""
    return F.log(proportion / (1 - proportion))


def euclidean_distance(left: Column, right: Column, dimensions: int) -> Column:
    """Compute the Euclidean distance between two arrays of length ``dimensions``."""
    diffs = [left[axis] - right[axis] for axis in range(dimensions)]
    return F.sqrt(reduce(add, (diff * diff for diff in diffs)))


def round_scaled(value: Column, places: int) -> Column:
    """Round as NumPy does: scale up, round half-even to an integer, then scale back."""
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def round_exact(value: Column, places: int) -> Column:
    """Round half-even on the double's exact binary value, as Python does.

    Results can differ at apparent ties: 2.675 is stored just below the tie, so this returns 2.67
    while ``round_scaled`` returns 2.68. Spark's ``bround`` matches neither function because it
    rounds the decimal string representation. Adding 0.0 normalizes negative zero.
    """
    formatted = F.replace(F.format_number(value, places), F.lit(","))
    return F.when(is_finite(value), formatted.try_cast("double") + 0.0).otherwise(value)
