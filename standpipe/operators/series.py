"""Operators on yearly time series: tables with at most one row per key and ``year``.

Series length is bounded by the number of years, so per-series windows and arrays are safe
regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import interpolate


def window_by_year(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by year."""
    return Window.partitionBy(*keys).orderBy("year")


def year_value_struct(value_col: str) -> Column:
    """Build a ``(year, value)`` struct for each row."""
    return F.struct("year", F.col(value_col).alias("value"))


def collect_points(value_col: str) -> Column:
    """Aggregate the non-null points of a series into an array sorted by year."""
    return F.sort_array(
        F.collect_list(
            F.when(F.col(value_col).isNotNull(), year_value_struct(value_col))
        )
    )


def first_year_above(value: Column, threshold: float) -> Column:
    """Aggregate to the first year strictly above ``threshold`` (or null), ignoring later drops."""
    return F.min(F.when(value > threshold, F.col("year")))


def change_per_year(value_col: str) -> Column:
    """Aggregate to (last value - first value) / elapsed years, or null for a single year."""
    year = F.when(F.col(value_col).isNotNull(), F.col("year"))
    return F.try_divide(
        F.max_by(value_col, year) - F.min_by(value_col, year), F.max(year) - F.min(year)
    )


def mean_change(points: Column, per_year: bool = False) -> Column:
    """Return the mean difference between consecutive ``points``, or null for a single point.

    The differences sum to last minus first. With ``per_year``, that is divided by the elapsed
    years instead of the number of intervals, so gaps don't inflate the result.
    """
    first = F.get(points, 0)
    last = F.try_element_at(points, F.lit(-1))
    periods = last["year"] - first["year"] if per_year else F.size(points) - 1
    return F.try_divide(last["value"] - first["value"], periods)


def with_lag_changes(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Add ``previous_year``, ``previous_value``, ``step`` and ``step_per_year``.

    All four are based on the previous row in the series and are null for the first row.
    """
    window = window_by_year(keys)
    delta = F.col(value_col) - F.col("previous_value")
    return df.withColumns(
        {
            "previous_year": F.lag("year").over(window),
            "previous_value": F.lag(value_col).over(window),
        }
    ).withColumns(
        {
            "step": delta,
            "step_per_year": delta / (F.col("year") - F.col("previous_year")),
        }
    )


def interpolate_missing_years(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Fill gaps in each series by linear interpolation, flagging new rows as ``filled``."""
    intervals_df = df.select(
        *keys,
        year_value_struct(value_col).alias("start"),
        F.lead(year_value_struct(value_col)).over(window_by_year(keys)).alias("end"),
    )
    start = F.col("start")
    end = F.col("end")
    year = F.col("year")
    years = F.sequence(start["year"], F.coalesce(end["year"] - 1, start["year"]))
    is_filled = year != start["year"]
    return intervals_df.withColumn("year", F.explode(years)).select(
        *keys,
        "year",
        F.when(is_filled, interpolate(year, start, end))
        .otherwise(start["value"])
        .alias(value_col),
        is_filled.alias("filled"),
    )


def find_spells_above(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: float
) -> DataFrame:
    """Return one row per spell: a run of consecutive points strictly above ``threshold``.

    The output has ``spell_no``, ``start_year``, ``end_year``, ``observations``, the ``lowest``
    value and ``relapse_year``, the year of the point that ended the spell.
    """
    is_above = F.col(value_col) > threshold
    year_above = F.when(is_above, F.col("year"))
    preceding_window = window_by_year(keys).rowsBetween(Window.unboundedPreceding, -1)
    # Exclude the current row from the count so the point that ends a spell is grouped with it.
    spells_df = (
        df.withColumn("_lapses", F.count_if(~is_above).over(preceding_window))
        .groupBy(*keys, "_lapses")
        .agg(
            F.min(year_above).alias("start_year"),
            F.max(year_above).alias("end_year"),
            F.count(year_above).cast("int").alias("observations"),
            F.min(F.when(is_above, F.col(value_col))).alias("lowest"),
            F.max(F.when(~is_above, F.col("year"))).alias("relapse_year"),
        )
        .filter(F.col("observations") > 0)
    )
    spell_number = F.row_number().over(Window.partitionBy(*keys).orderBy("start_year"))
    return spells_df.withColumn("_lapses", spell_number).withColumnRenamed(
        "_lapses", "spell_no"
    )
