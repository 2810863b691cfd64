"""Build dimension tables with columns ``dimension``, ``label`` and ``number`` (surrogate key)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.operators.ordering import SlicedOrder
from standpipe.operators.reshape import unpivot_measures


def build_dimensions(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Assign 1-based keys to each column's distinct values in case-insensitive alphabetical order.

    ``columns`` maps each dimension name to its source column. All are built in a single scan.
    """
    label_exprs = {dimension: F.col(column) for dimension, column in columns.items()}
    labels_df = (
        unpivot_measures(df, "dimension", "label", label_exprs)
        .select("dimension", "label")
        .distinct()
    )
    label_order = SlicedOrder(["dimension"], ["_folded", "label"])
    numbered_df = label_order.numbered(
        labels_df.withColumn("_folded", F.lower("label")), "number"
    )
    return numbered_df.drop("_folded")


def build_static_dimension(
    spark: SparkSession, dimension: str, labels: Sequence[str]
) -> DataFrame:
    """Assign 1-based keys to ``labels`` in the order given."""
    return spark.tvf.posexplode(F.lit(list(labels))).select(
        F.lit(dimension).alias("dimension"),
        F.col("col").alias("label"),
        (F.col("pos") + 1).cast("bigint").alias("number"),
    )


def build_period_dimension(
    spark: SparkSession, dimension: str, start: int, end: int
) -> DataFrame:
    """Assign 1-based keys to the periods from ``start`` to ``end``, inclusive."""
    return spark.range(start, end + 1, numPartitions=1).select(
        F.lit(dimension).alias("dimension"),
        F.col("id").cast("string").alias("label"),
        (F.col("id") - start + 1).alias("number"),
    )
