"""Deduplicate or aggregate a DataFrame to one row per key.

Partial aggregation runs within each task before the shuffle, so even a skewed key with a billion
rows costs no more than any other.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any group aggregates in ``totals``."""
    return _select_row_per_key(rows, keys, order, F.max, totals)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any group aggregates in ``totals``."""
    return _select_row_per_key(rows, keys, order, F.min, totals)


def pivot_sum(
    rows: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    columns: Mapping[str, Any],
    value: Column,
) -> DataFrame:
    """Pivot on ``pivot_col`` and sum ``value``, returning null where no rows match.

    ``columns`` maps each output column name to a value of ``pivot_col``. This takes one shuffle,
    whereas ``DataFrame.pivot`` takes two.
    """
    sum_exprs = [
        F.sum(F.when(F.col(pivot_col) == pivot_value, value)).alias(name)
        for name, pivot_value in columns.items()
    ]
    return (
        rows.filter(F.col(pivot_col).isin(*columns.values()))
        .groupBy(*keys)
        .agg(*sum_exprs)
    )


def align_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key in either input with the columns of both, like a full outer join.

    ``partition_by`` is a subset of the keys to shuffle on, so downstream steps can reuse the
    partitioning.
    """
    union_df = left.unionByName(right, allowMissingColumns=True)
    if partition_by:
        union_df = union_df.repartition(*partition_by)
    agg_exprs = [
        F.max(name).alias(name) for name in union_df.columns if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*agg_exprs)


def _select_row_per_key(rows, keys, order, agg_func, totals) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order, *totals)]
    selected_df = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row"),
        *[expr.alias(name) for name, expr in totals.items()],
    )
    return selected_df.select(*keys, "_row.*", *totals)
