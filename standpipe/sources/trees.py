"""Distributed recursive folder listing.

Deliveries partitioned by sender or by day, as in ``2025/05/17/a.csv``, are traversed breadth-first:
the folders of one level are distributed across tasks, and the subfolders they contain form the next
level. A task holds at most one folder's names at a time and the driver holds none, so the same
approach lists an object store with millions of files in parallel.

Each level is persisted, so losing an executor recomputes at most its folders from a single level.
"""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from standpipe import filesystem
from standpipe.storage import MISSING, UnusableFileError, join_under_root, iter_entries
from standpipe.workspace import repartition_evenly, stash

# Metadata and temporary files left by Hadoop writers and by this library's incomplete writes.
METADATA_FILE_PATTERN = r"_SUCCESS|\..*\.crc|.*\._COPYING_|\.draft-[0-9a-f]{32}"
# Name prefixes of folders that contain logs, incomplete writes or trash.
HIDDEN_PREFIXES = (b"_", b".")
NAMES_PER_PAGE = 10_000

ENTRY_SCHEMA = pa.schema(
    {
        "stored_as": pa.binary(),
        "file_name": pa.string(),
        "fault": pa.string(),
        "is_folder": pa.bool_(),
    }
)

_METADATA_FILE_REGEX = re.compile(METADATA_FILE_PATTERN.encode())


def is_matching_data_file(name: bytes, pattern: str) -> bool:
    """Return whether a file's base name matches ``pattern``, excluding writer metadata files."""
    return fnmatchcase(name, pattern.encode()) and not _METADATA_FILE_REGEX.fullmatch(
        name
    )


def walk(
    spark: SparkSession, folder: str, pattern: str = "*", hidden: bool = False
) -> DataFrame:
    """Recursively list the files under ``folder`` that match ``pattern``.

    ``stored_as`` is a file's relative path as bytes, and ``file_name`` is that path as text.
    Symlinked folders are skipped, as are folders starting with ``_`` or ``.`` unless ``hidden`` is
    set. A subfolder that can't be listed produces one placeholder row, such as ``2025/*.csv``,
    with the error in ``fault``. If the root folder can't be listed, the job fails.
    """
    root_uri = filesystem.to_uri(spark, folder)

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["stored_as"].to_pylist())
        entries = (
            row for path in paths for row in found_in(root_uri, path, pattern, hidden)
        )
        while page := list(islice(entries, NAMES_PER_PAGE)):
            yield pa.record_batch(list(zip(*page)), ENTRY_SCHEMA)

    levels = []
    pending_folders = spark.range(1, numPartitions=1).select(
        F.lit(b"").alias("stored_as")
    )
    while True:
        level = stash(
            pending_folders.mapInArrow(list_level, from_arrow_schema(ENTRY_SCHEMA))
        )
        levels.append(level.where(~F.col("is_folder")).drop("is_folder"))
        subfolders = level.where("is_folder").select("stored_as")
        if subfolders.isEmpty():
            return reduce(DataFrame.union, levels)
        pending_folders = repartition_evenly(subfolders, "stored_as")


def found_in(
    root_uri: str, subfolder: bytes, pattern: str, hidden: bool = False
) -> Iterator[tuple]:
    """Yield ``ENTRY_SCHEMA`` rows for one ``subfolder`` of ``root_uri``. Runs on executors."""
    prefix = subfolder + b"/" if subfolder else b""

    def build_entry(
        name: bytes, is_folder: bool = False, error: str | None = None
    ) -> tuple:
        return (
            prefix + name,
            (prefix + name).decode(errors="backslashreplace"),
            error,
            is_folder,
        )

    try:
        for name, is_folder in iter_entries(join_under_root(root_uri, prefix)):
            if (
                (hidden or not name.startswith(HIDDEN_PREFIXES))
                if is_folder
                else is_matching_data_file(name, pattern)
            ):
                yield build_entry(name, is_folder)
    except UnusableFileError as exc:
        if not subfolder:
            raise
        # A subfolder deleted since it was discovered has no files to report as rejected.
        if str(exc) != MISSING:
            yield build_entry(pattern.encode(), error=str(exc))
