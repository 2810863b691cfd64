"""UTC date and month expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_periods(micros: Column, period_micros: int) -> Column:
    """Floor-divide ``micros`` by ``period_micros``, rounding toward negative infinity."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_periods(F.unix_micros(moment), MICROS_PER_DAY).cast("int")
    )


def utc_month(moment: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(moment), "month")
