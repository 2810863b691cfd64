"""Join helpers for label lookups and baseline comparisons.

None of them uses a broadcast hint, because country lookups and baselines grow with the data. Spark
broadcasts a side if it finds it small enough and falls back to a shuffle otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from ``left``.

    Null-safe keys also make Spark shuffle both sides immediately before the join, which is the
    plan shape that adaptive query execution needs to split a skewed key across tasks.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(
    rows: DataFrame, allowed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys appear in ``allowed_df``. Duplicate keys there cause no fan-out."""
    return join_on(rows, allowed_df.select(*keys).distinct(), keys, "left_semi")


def recode(
    rows: DataFrame, column: str, labels: DataFrame, listed_only: bool = False
) -> DataFrame:
    """Replace the codes in ``column`` with their labels, leaving unmapped codes unchanged.

    ``labels`` has one row per ``code``, with its ``label``. If ``listed_only`` is set, it also acts
    as an allow-list, and rows with unlisted codes are dropped.
    """
    lookup_df = labels.select(
        F.col("code").alias(column), F.col("label").alias("_label")
    )
    labelled_df = join_on(rows, lookup_df, [column], "inner" if listed_only else "left")
    return labelled_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def join_baseline(
    rows: DataFrame,
    baseline_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    **columns: str,
) -> DataFrame:
    """Join baseline columns on ``keys``, each specified as ``new_name="baseline column"``."""
    baseline_cols = [F.col(source).alias(name) for name, source in columns.items()]
    return join_on(rows, baseline_df.select(*keys, *baseline_cols), keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike with a window, no task has to hold a whole group."""
    aggregates_df = rows.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in totals.items()]
    )
    return join_on(rows, aggregates_df, keys)
