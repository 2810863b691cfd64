"""Running totals, row numbers and lag/lead values over groups of any size.

A window function processes each group in a single task. ``WindowOrder`` uses plain windows and
suits bounded groups. ``SlicedOrder`` returns the same results but distributes each group across
tasks. ``apply_to_ordered_groups`` chooses between them based on each group's size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from standpipe.operators.joins import join_on, with_group_aggregates
from standpipe.operators.skew import split_hot_groups
from standpipe.workspace import materialize

SLICE_COLUMN = "_slice"

AggregateFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class WindowOrder:
    """Window operations partitioned by ``keys`` in ascending ``order``, one task per group."""

    keys: Sequence[str]
    order: Sequence[str]

    def running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_func: AggregateFunction = F.sum,
        inclusive: bool = True,
    ) -> DataFrame:
        """Add a running sum, max or min of ``value``; ``inclusive`` includes the current row."""
        return df.withColumn(
            output_col,
            agg_func(value).over(_cumulative_window(self._window(), inclusive)),
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running(df, output_col, F.lit(1))

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value``, or null for the first row of a group."""
        return df.withColumn(output_col, F.lag(value).over(self._window()))

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value``, or null for the last row of a group."""
        return df.withColumn(output_col, F.lead(value).over(self._window()))

    def overall(self, df: DataFrame, output_col: str, aggregate: Column) -> DataFrame:
        """Add an aggregate computed over each row's entire group."""
        return df.withColumn(output_col, aggregate.over(Window.partitionBy(*self.keys)))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


class SlicedOrder(WindowOrder):
    """Window operations for groups too large for one task, or a whole table if ``keys`` is empty.

    Rows are range-partitioned into slices of similar size. Each slice is aggregated to one summary
    row, the summaries provide each slice's carry-over value, and the window then runs per slice.
    Rows that tie on ``order`` share a slice, so ``order`` should have high cardinality.
    """

    def running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_func: AggregateFunction = F.sum,
        inclusive: bool = True,
    ) -> DataFrame:
        agg_expr = agg_func(F.col("_value"))
        return self._across_slices(
            df.withColumn("_value", value),
            output_col,
            summary=agg_expr,
            carry=lambda summary_window: agg_expr.over(
                _cumulative_window(summary_window, inclusive=False)
            ),
            result=lambda window: agg_expr.over(_cumulative_window(window, inclusive)),
        )

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        return self._across_slices(
            df.withColumn("_value", value),
            output_col,
            summary=F.max_by("_value", F.struct(*self.order)),
            carry=F.lag("_value").over,
            result=F.lag("_value").over,
        )

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        return self._across_slices(
            df.withColumn("_value", value),
            output_col,
            summary=F.min_by("_value", F.struct(*self.order)),
            carry=F.lead("_value").over,
            result=F.lead("_value").over,
            carry_last=True,
        )

    def overall(self, df: DataFrame, output_col: str, aggregate: Column) -> DataFrame:
        if not self.keys:
            return df.withColumn(output_col, df.select(aggregate).scalar())
        return with_group_aggregates(df, self.keys, **{output_col: aggregate})

    def _across_slices(
        self,
        df: DataFrame,
        output_col: str,
        summary: Column,
        carry: Callable[[WindowSpec], Column],
        result: Callable[[WindowSpec], Column],
        carry_last: bool = False,
    ) -> DataFrame:
        sliced_df = partition_into_slices(df, [*self.keys, *self.order])

        # Add one boundary row per slice to hold the value carried over from the other slices.
        boundary_df = (
            sliced_df.groupBy(*self.keys, SLICE_COLUMN)
            .agg(summary.alias("_value"))
            .withColumn(
                "_value", carry(Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN))
            )
            .withColumn("_edge", F.lit(1 if carry_last else -1))
        )
        window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            "_edge", *self.order
        )
        return (
            sliced_df.withColumn("_edge", F.lit(0))
            .unionByName(boundary_df, allowMissingColumns=True)
            .repartitionById(max(1, sliced_df.rdd.getNumPartitions()), SLICE_COLUMN)
            .withColumn(output_col, result(window))
            .filter(F.col("_edge") == 0)
            .drop("_value", SLICE_COLUMN, "_edge")
        )


def partition_into_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into similar-sized slices and add their ID as ``SLICE_COLUMN``.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def apply_to_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, WindowOrder], DataFrame],
    sized_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` using plain windows for regular groups and slices for hot groups.

    Regular groups are repartitioned by ``keys``, so their aggregates and windows share a shuffle.
    ``sized_by`` may give a subset of the keys to count rows by, which is cheaper for tiny groups.
    """
    regular_df, hot_df = split_hot_groups(df, sized_by or keys, gather_by=keys)
    result = transform(regular_df, WindowOrder(keys, order))
    return (
        result
        if hot_df is None
        else result.unionByName(transform(hot_df, SlicedOrder(keys, order)))
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, where: Column
) -> DataFrame:
    """Replace ``column`` with its running total in the rows that satisfy ``where``.

    Nulls are ignored in the total and stay null. Other rows pass through without a shuffle.
    """

    def accumulate(groups_df: DataFrame, ordering: WindowOrder) -> DataFrame:
        totals_df = ordering.running(groups_df, "_total", F.col(column))
        total = F.when(F.col(column).isNotNull(), F.col("_total"))
        return totals_df.withColumn(column, total).drop("_total")

    is_selected = where.eqNullSafe(True)
    accumulated_df = apply_to_ordered_groups(
        df.filter(is_selected), keys, order, accumulate
    )
    return df.filter(~is_selected).unionByName(accumulated_df)


def rank_descending(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by ``column`` descending. Ties share a rank, as in SQL ``RANK``."""
    counts_df = df.groupBy(*keys, column).count().withColumn("_negated", -F.col(column))
    cumulative_df = SlicedOrder(keys, ["_negated"]).running(
        counts_df, "_through", F.col("count")
    )
    ranks_df = cumulative_df.select(
        *keys, column, (F.col("_through") - F.col("count") + 1).alias(output_col)
    )
    return join_on(df, ranks_df, [*keys, column])


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based row number.

    Spark also applies the limit before the shuffle, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def percentile_from_row_numbers(
    value: Column, row_number: Column, group_size: Column, quantile: float
) -> Column:
    """Build an aggregate for the exact, interpolated percentile of rows numbered in value order.

    Spark's ``percentile`` buffers all of a group's values in memory; this keeps only two.
    """
    position = (group_size - 1) * quantile
    lower = F.max(F.when(row_number - 1 == F.floor(position), value))
    upper = F.max(F.when(row_number - 1 == F.ceil(position), value))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _cumulative_window(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
