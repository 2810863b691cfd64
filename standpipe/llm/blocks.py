"""Share a query set with every task of a scan by writing it as blocks to shared storage.

Blocks are built on executors, and scan tasks load them one at a time. The query set can therefore
be any size and never passes through the driver, and the corpus is scanned once without a shuffle.
"""

import pickle
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.llm.rows import spill
from standpipe.storage import AtomicFile, join_location, reading
from standpipe.workspace import release, new_scratch_path

Block = TypeVar("Block")


class SharedBlocks(Generic[Block]):
    """A lazily loaded iterable of pickled blocks stored under the ``folder`` URI."""

    def __init__(self, folder: str, block_names: list[str]):
        self._folder = folder
        self._names = block_names
        self._loaded = {}

    def __iter__(self) -> Iterator[Block]:
        """Yield each block in a task. The latest is cached, so a single block is read only once."""
        for name in self._names:
            if name not in self._loaded:
                self._loaded.clear()
                with reading(join_location(self._folder, name)) as file:
                    self._loaded[name] = pickle.loads(file.read())
            yield self._loaded[name]


def share_blocks(
    df: DataFrame,
    row_size: Column,
    block_size: int,
    build_block: Callable[[pa.Table], Block],
) -> SharedBlocks[Block]:
    """Hash-partition distinct rows into blocks whose ``row_size`` sums to about ``block_size``.

    ``build_block`` converts a block's rows into the object that scan tasks load.
    """
    spark, df = df.sparkSession, spill(df)
    path = new_scratch_path(spark)
    filesystem.make_folder(spark, path)
    folder = filesystem.to_uri(spark, path)

    def write_block(key: tuple[pa.Scalar, ...], block_rows: pa.Table) -> pa.Table:
        name = f"block-{key[0].as_py()}"
        with AtomicFile(folder) as block_file:
            block_file.write(
                cloudpickle.dumps(build_block(block_rows.drop_columns("_block")))
            )
            block_file.publish(name)
        return pa.table({"name": [name]})

    num_blocks = (df.agg(F.sum(row_size)).first()[0] or 0) // block_size + 1
    grouped = df.withColumn(
        "_block", F.pmod(F.xxhash64("*"), F.lit(num_blocks))
    ).groupBy("_block")
    block_names = sorted(
        name for (name,) in grouped.applyInArrow(write_block, "name string").collect()
    )
    release(df)
    return SharedBlocks(folder, block_names)
