"""Build a per-folder inventory of delivered files before they are parsed.

A file delivered twice is double-counted in the reports, so the inventory also detects exact
duplicates across all folders. Only files with the same size as another file are hashed, and large
files are split into byte ranges that are read in parallel.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.operators.joins import with_group_aggregates
from standpipe.sinks.publish import publish_table
from standpipe.sources.folders import (
    repartition_round_robin,
    get_large_file_threshold,
    list_tree,
)
from standpipe.storage import UnusableFileError, reading
from standpipe.workspace import scratch_scope, stash

INVENTORY_TABLE = "delivery_inventory"
RANGE_SCHEMA = "location string, start bigint, digest string, fault string"


def publish_inventory(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Publish the ``delivery_inventory`` of a folder and all its subfolders, and return it."""
    with scratch_scope():
        files = flag_duplicate_files(list_tree(spark, folder))
        return publish_table(delivery_inventory(files), output_dir, INVENTORY_TABLE)


def delivery_inventory(files: DataFrame) -> DataFrame:
    """Roll up ``flag_duplicate_files`` output to each ancestor ``folder``; the root is ``""``.

    Each row has totals for ``files``, ``bytes``, ``empty_files`` and ``unreadable_files``, plus
    the count and size of duplicates (``copies`` and ``copied_bytes``).
    """
    depth = F.col("depth")
    size = F.col("size")
    is_duplicate = F.col("copy_of").isNotNull()
    path_parts = F.split("file_name", "/")
    return (
        files.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.size(path_parts) - 1))
        )
        .groupBy(
            F.array_join(F.slice(path_parts, 1, depth), "/").alias("folder"), "depth"
        )
        .agg(
            F.count("*").alias("files"),
            F.sum(size).alias("bytes"),
            F.count_if((size == 0) & F.isnull("error")).alias("empty_files"),
            F.count("error").alias("unreadable_files"),
            F.count_if(is_duplicate).alias("copies"),
            F.sum(F.when(is_duplicate, size).otherwise(0)).alias("copied_bytes"),
        )
    )


def flag_duplicate_files(listing: DataFrame) -> DataFrame:
    """Add ``copy_of``: the first file name with identical content, or null for the original.

    Empty files are never flagged. A file deleted or modified during hashing gets an ``error``.
    """
    readable = listing.filter(F.isnull("error") & (F.col("size") > 0))
    candidates = with_group_aggregates(readable, ["size"], alike=F.count("*")).filter(
        F.col("alike") > 1
    )
    files = stash(listing.join(_compute_digests(candidates), "location", "left"))
    hashed_files = files.filter(F.col("digest").isNotNull() & F.isnull("fault"))
    duplicates = with_group_aggregates(
        hashed_files, ["digest"], copy_of=F.min("file_name")
    )
    duplicates = duplicates.filter(F.col("copy_of") != F.col("file_name")).select(
        "location", "copy_of"
    )
    files = files.withColumn("error", F.coalesce("error", "fault")).select(
        *listing.columns
    )
    return files.join(duplicates, "location", "left")


def _compute_digests(files: DataFrame) -> DataFrame:
    """Return a ``digest`` of the byte-range SHA-256 hashes, and any ``fault``, per ``location``."""
    range_bytes = get_large_file_threshold(files.sparkSession)

    def hash_range(
        location: str, stamp: str, start: int
    ) -> tuple[str | None, str | None]:
        try:
            with reading(location, stamp) as file:
                return (
                    hashlib.sha256(file.read_at(start, range_bytes)).hexdigest(),
                    None,
                )
        except UnusableFileError as error:
            return None, str(error)

    def hash_range_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            digests, errors = zip(*[hash_range(**row) for row in batch.to_pylist()])
            result = batch.drop_columns("stamp")
            result = result.append_column("digest", pa.array(digests, pa.string()))
            yield result.append_column("fault", pa.array(errors, pa.string()))

    offsets = F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(range_bytes))
    ranges = files.withColumn("start", F.explode(offsets))
    ordered_digests = F.sort_array(F.collect_list(F.struct("start", "digest")))[
        "digest"
    ]
    return (
        repartition_round_robin(ranges, F.floor(F.col("start") / range_bytes))
        .select("location", "stamp", "start")
        .mapInArrow(hash_range_batches, RANGE_SCHEMA)
        .groupBy("location")
        .agg(
            F.sha2(F.array_join(ordered_digests, ""), 256).alias("digest"),
            F.min("fault").alias("fault"),
        )
    )
