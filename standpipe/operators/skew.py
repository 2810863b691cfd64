"""Data skew handling: detect hot groups and process them separately from regular groups."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.operators.joins import join_on
from standpipe.workspace import stash, get_partition_count

GROUP_LIMIT_SETTING = "spark.standpipe.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000
TASK_ROWS_SETTING = "spark.standpipe.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000
# Below this many rows per salt bucket, the overhead of salting outweighs the benefit.
MIN_ROWS_PER_SALT = 16


def estimate_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a task count averaging at most ``spark.standpipe.rowsPerTask`` rows per task.

    Adaptive query execution sizes tasks by compressed bytes and never adds tasks. Rows with
    repeated labels are dozens of times larger in a hash table or sort, so row counts are used
    instead. The result is a multiple of the core count, so no core is idle in the last wave of
    tasks. Returns None if a single task is enough.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    return (
        math.ceil(row_count / (rows_per_task * cores)) * cores
        if row_count > rows_per_task
        else None
    )


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], gather_by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular and hot groups. The second result is None if no group is hot.

    A group is hot if it exceeds ``spark.standpipe.maxGroupRows`` rows. Counting requires an extra
    pass over the key columns, so ``rows`` should be a plain scan or materialized. If ``gather_by``
    is set, regular rows are repartitioned by it, with a partition count based on their row count.
    """
    max_group_rows = int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    group_hash = F.xxhash64(*keys).alias("_group")
    is_hot = F.col("count") > max_group_rows
    counts_df = rows.groupBy(group_hash).count()
    any_hot, regular_count = counts_df.agg(
        F.max(is_hot), F.sum(F.when(~is_hot, F.col("count")))
    ).first()

    regular_df, hot_df = rows, None
    if any_hot:
        hot_keys_df = stash(counts_df.filter(is_hot).select("_group"))
        regular_df, hot_df = (
            join_on(rows.select("*", group_hash), hot_keys_df, ["_group"], how).drop(
                "_group"
            )
            for how in ("left_anti", "left_semi")
        )
    if not gather_by:
        return regular_df, hot_df
    if task_count := estimate_task_count(rows.sparkSession, regular_count or 0):
        return regular_df.repartition(task_count, *gather_by), hot_df
    return regular_df.repartition(*gather_by), hot_df


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a multi-step, per-group transformation with as few shuffles as skew allows.

    Regular groups are repartitioned once, and all steps reuse that shuffle. Hot groups are not,
    so ``transform`` must start with an aggregation that reduces them before any shuffle.
    If given, ``hot_transform`` is used for hot groups instead and must produce the same result.
    """
    regular_df, hot_df = split_hot_groups(rows, keys, gather_by=keys)
    result = transform(regular_df)
    return (
        result
        if hot_df is None
        else result.unionByName((hot_transform or transform)(hot_df))
    )


def reduce_groups(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation within the groups of ``keys`` that barely reduces the row count.

    Map-side aggregation would hold a task's entire input in memory for little benefit, so large
    tables are repartitioned first. Small tables and streams are aggregated directly.
    """
    if rows.isStreaming or not estimate_task_count(rows.sparkSession, rows.count()):
        return aggregate(rows)
    return apply_per_group(rows, keys, aggregate)


@dataclass(frozen=True)
class Salting:
    """Salt bucket counts for the hot values of ``keys``. ``salts`` is None if no key is hot.

    A key is hot if it has more rows than the average task. There are therefore fewer hot keys
    than tasks regardless of table size, so ``salts`` is safe to broadcast.
    """

    keys: Sequence[str]
    salts: DataFrame | None

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys and compute their salt bucket counts. Reads ``rows`` twice."""
        rows_per_salt = max(
            rows.count() // get_partition_count(rows.sparkSession) + 1,
            MIN_ROWS_PER_SALT,
        )
        counts_df = rows.groupBy(F.xxhash64(*keys).alias("_group")).count()
        counts_df = counts_df.filter(F.col("count") > rows_per_salt)
        salts_df = stash(
            counts_df.select(
                "_group", F.ceil(F.col("count") / rows_per_salt).alias("_salts")
            )
        )
        return cls(keys, None if salts_df.isEmpty() else salts_df)

    def join(
        self, rows: DataFrame, other: DataFrame, salt_hash: Column, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left ``join_on``, salting the hot keys in ``rows`` by ``salt_hash``."""
        if self.salts is None:
            return join_on(rows, other, self.keys, how)
        salt_count = F.coalesce("_salts", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            hashed_df = df.withColumn("_group", F.xxhash64(*self.keys))
            with_counts_df = hashed_df.join(F.broadcast(self.salts), "_group", "left")
            return with_counts_df.withColumn("_salt", salt).drop("_group", "_salts")

        row_salt = F.pmod(salt_hash, salt_count)
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
        joined_df = join_on(
            add_salt(rows, row_salt),
            add_salt(other, all_salts),
            [*self.keys, "_salt"],
            how,
        )
        return joined_df.drop("_salt")
