"""Utilities for managing intermediate results and running independent writes concurrently.

An intermediate table is deleted when its ``scratch_scope`` exits, or when the application ends
if it has no scope. Call ``release`` to delete it earlier.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standpipe import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_active_scope: ContextVar["Scope | None"] = ContextVar("scratch scope", default=None)
_scratch_folders: WeakKeyDictionary[DataFrame, filesystem.TempFolder] = (
    WeakKeyDictionary()
)


class Scope:
    """Tracks the intermediate tables created during a run or one of its phases."""

    def __init__(self, outer: "Scope | None"):
        self.outer = outer
        self.folders: list[filesystem.TempFolder] = []

    @contextmanager
    def outside(self) -> Iterator[None]:
        """Register tables created in the block with the outer scope so they outlive this one."""
        token = _active_scope.set(self.outer)
        try:
            yield
        finally:
            _active_scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete intermediate tables created in the block on exit, even if it raises.

    Scopes can be nested and propagate to ``run_concurrently``; other threads have their own.
    A DataFrame used after the block may only depend on the block's outputs and on tables created
    under ``Scope.outside``.
    """
    scope = Scope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for folder in scope.folders:
            folder.remove()


def release(df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` or ``stash`` result.

    Call this only after the last read. It is a no-op for any other DataFrame.
    """
    if (folder := _scratch_folders.pop(df, None)) is not None:
        folder.remove()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="standpipe-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_folder: str | None = None) -> str:
    """Return ``output_folder`` if given, otherwise a unique path under the shared folder."""
    if output_folder is not None:
        return str(output_folder)
    return filesystem.join(get_shared_folder(spark), f"run-{uuid.uuid4().hex}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table under the shared folder."""
    return filesystem.join(_create_scratch_folder(spark).path, "table")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df, folder = filesystem.TempFolder.checkpoint(rows)
    _scratch_folders[checkpointed_df] = _register_for_cleanup(folder)
    return checkpointed_df


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as an intermediate Parquet table.

    Writing is slower than with ``materialize``, but reads benefit from column pruning and
    predicate pushdown, and Spark plans them using the actual size instead of an estimate.
    """
    folder = _create_scratch_folder(rows.sparkSession)
    stored_df = store(rows, filesystem.join(folder.path, "table"))
    _scratch_folders[stored_df] = folder
    return stored_df


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(path)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def materialize_locally(df: DataFrame) -> DataFrame:
    """Collect and recreate a small DataFrame so it no longer depends on its source tables."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def hide_size_estimate(rows: DataFrame) -> DataFrame:
    """Invalidate the size estimate so Spark only broadcasts ``rows`` based on runtime statistics.

    Spark assumes a Python task's output is as large as its input, so an entire folder could be
    estimated at a few bytes. A union with an empty relation that has no statistics invalidates
    that estimate without adding a task.
    """
    spark = rows.sparkSession
    return rows.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), rows.schema))


def get_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count for work that adaptive query execution (AQE) can't size.

    AQE uses compressed sizes, which greatly underestimate the cost of decoding files, and it does
    not resize streaming state. In local mode, the default is one partition per core.
    """
    if _is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows that are expensive to process, such as file paths, across all tasks.

    Spark skips a shuffle on the raw keys if a join or aggregation just partitioned by them, then
    coalesces the small partitions into one task. Partitioning by their hash forces the shuffle.
    """
    return rows.repartition(get_partition_count(rows.sparkSession), F.xxhash64(*keys))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, its exception is raised after all actions have finished.
    """
    # Initialize the shared folder first to avoid a race between threads.
    get_shared_folder(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _create_scratch_folder(spark: SparkSession) -> filesystem.TempFolder:
    return _register_for_cleanup(
        filesystem.TempFolder.inside(spark, get_shared_folder(spark))
    )


def _register_for_cleanup(folder: filesystem.TempFolder) -> filesystem.TempFolder:
    if (scope := _active_scope.get()) is not None:
        scope.folders.append(folder)
    return folder


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
