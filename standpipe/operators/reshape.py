"""Operators that expand one row into multiple rows."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from standpipe.operators.joins import join_on
from standpipe.operators.ordering import SlicedOrder

# Maximum number of dimension values to inline as literals in a query plan.
INLINE_LIMIT = 1_000


def replicate(rows: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Replicate each row once per value, storing the value in ``column``."""
    return rows.withColumn(column, F.explode(F.lit(list(values))))


def unpivot_measures(
    rows: DataFrame, label_col: str, value_col: str, measures: Mapping[Any, Column]
) -> DataFrame:
    """Unpivot ``measures`` into label and value columns, one row per measure, keeping nulls."""
    entries = [
        F.struct(F.lit(name).alias("label"), measure.alias("value"))
        for name, measure in measures.items()
    ]
    exploded_df = rows.withColumn("_entry", F.explode(F.array(*entries)))
    entry = F.col("_entry")
    return exploded_df.withColumns(
        {label_col: entry["label"], value_col: entry["value"]}
    ).drop("_entry")


def expand_by_dimension(
    rows: DataFrame, dimension_df: DataFrame, inline_limit: int = INLINE_LIMIT
) -> DataFrame:
    """Replicate each row once per distinct value of a single-column dimension, such as year.

    A small dimension is inlined and exploded, avoiding a join. A larger one is assigned row
    numbers, and the input is exploded over those numbers and joined to it.
    """
    (field,) = dimension_df.schema.fields
    values = dimension_df.distinct()
    head = values.take(inline_limit + 1)
    if len(head) <= inline_limit:
        literals = F.lit([row[0] for row in head]).cast(ArrayType(field.dataType))
        return rows.withColumn(field.name, F.explode(literals))

    numbered_df = SlicedOrder([], [field.name]).numbered(values, "_number")
    row_numbers = F.sequence(F.lit(1).cast("bigint"), F.lit(numbered_df.count()))
    exploded_df = rows.withColumn("_number", F.explode(row_numbers))
    return join_on(exploded_df, numbered_df, ["_number"]).drop("_number")


def collect_bounded(
    rows: DataFrame, description: str, limit: int = INLINE_LIMIT
) -> list[Row]:
    """Collect job metadata, such as column names. Raise above ``limit`` instead of truncating."""
    head = rows.take(limit + 1)
    if len(head) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return head
