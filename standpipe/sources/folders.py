"""Listing and reading folders of delivered files.

Readers accept *files* in one of two forms, both with ``file_name`` and ``arrived_at``. An *archive*
has each file's ``content``. A *listing* has its ``location``, ``size`` and ``stamp`` instead, so
a job can filter files, and tasks can read byte ranges, without loading any content up front.
A single bad file never fails a job: an unreadable file becomes a row with an ``error``.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, fail on
colons, and hold all names on the driver. Here one task streams a folder's names in pages, and the
metadata lookups are distributed across all tasks. Non-UTF-8 names are escaped, as in
``caf\\xe9.csv``.

With ``spark.standpipe.readSubfolders``, every delivery folder is listed recursively, and a file's
name is its relative path, such as ``2025/05/a.csv``.

A file's arrival time is its modification time. Copying resets that time and some names aren't
valid on every filesystem, so a folder may contain a delivery log that overrides both: a Parquet
table ``_deliveries`` with the columns ``stored_as``, ``file_name`` and ``arrived_at``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standpipe import filesystem
from standpipe.operators.joins import join_on
from standpipe.sources.trees import NAMES_PER_PAGE, is_matching_data_file, walk
from standpipe.storage import (
    UnusableFileError,
    join_location,
    join_under_root,
    iter_names,
    reading,
    status,
)
from standpipe.workspace import (
    materialize,
    hide_size_estimate,
    scratch_scope,
    repartition_evenly,
    stash,
    get_partition_count,
)

DELIVERY_LOG = "_deliveries"
DELIVERY_LOG_SCHEMA = "stored_as string, file_name string, arrived_at timestamp"
JOURNAL_SCHEMA = (
    "stored_as binary, file_name string, arrived_at timestamp, fault string"
)
FILES_PER_BATCH = 100_000

# Columns used to access a file's content. All other columns belong to the caller.
FILE_ACCESS_COLUMNS = ("content", "location", "size", "stamp", "error")
STATUS_SCHEMA = """
    name string, location string, size bigint, modified bigint, stamp string, error string"""
STATUS_TYPES = (
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.string(),
)

LARGE_FILE_SETTING = "spark.standpipe.largeFileBytes"
DEFAULT_LARGE_FILE_BYTES = 8 * 1024**2
SUBFOLDER_SETTING = "spark.standpipe.readSubfolders"

BYTES_PER_TRANSFER = 16 * 1024**2


def list_folder(
    spark: SparkSession, folder: str, pattern: str = "*", subfolders: Sequence[str] = ()
) -> DataFrame:
    """Return a materialized listing of files matching ``pattern`` in ``folder`` and ``subfolders``.

    If no subfolders are given, ``spark.standpipe.readSubfolders`` controls whether to recurse.
    """
    with scratch_scope() as scope:
        names = _names(spark, folder, pattern, subfolders)
        with scope.outside():
            return materialize(_stat_files(names, folder))


def list_tree(
    spark: SparkSession, folder: str, pattern: str = "*", hidden: bool = False
) -> DataFrame:
    """Return a materialized recursive listing by relative path, ignoring any delivery log."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    with scratch_scope() as scope:
        names = walk(spark, folder, pattern, hidden).to(
            StructType.fromDDL(JOURNAL_SCHEMA)
        )
        with scope.outside():
            return materialize(_stat_files(names, folder))


def resolve_source_files(
    spark: SparkSession, source: DataFrame | str, pattern: str = "*"
) -> DataFrame:
    """Return ``source`` if it is a DataFrame, or list that folder's files matching ``pattern``."""
    return (
        source if isinstance(source, DataFrame) else list_folder(spark, source, pattern)
    )


def record_new_files(
    spark: SparkSession,
    folder: str,
    journal: str,
    pattern: str = "*",
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append new file names in ``folder`` to the ``journal`` table, one part file per batch.

    Files must be moved into the folder atomically. Each is recorded once, however old its
    timestamp. Files that are already recorded are only listed; their metadata isn't fetched again.
    """
    filesystem.make_folder(spark, journal)
    seen_files = spark.read.schema(JOURNAL_SCHEMA).parquet(
        filesystem.escape_glob(journal)
    )
    with scratch_scope():
        new_files = _names(spark, folder, pattern).join(
            seen_files, "stored_as", "left_anti"
        )
        new_files.write.mode("append").option(
            "maxRecordsPerFile", files_per_batch
        ).parquet(journal)


def watch_folder(spark: SparkSession, folder: str, journal: str) -> DataFrame:
    """Stream the listing of ``folder`` as ``record_new_files`` appends files to ``journal``."""
    reader = spark.readStream.schema(JOURNAL_SCHEMA)
    reader = reader.options(maxFilesPerTrigger=1, maxFileAge="36500d")
    return _stat_files(reader.parquet(filesystem.escape_glob(journal)), folder)


def is_listing(files: DataFrame) -> bool:
    """Return whether ``files`` is a listing rather than an archive."""
    return "content" not in files.columns


def get_passthrough_columns(files: DataFrame) -> list[str]:
    """Return the columns that readers copy from a file to each of its output rows."""
    return [name for name in files.columns if name not in FILE_ACCESS_COLUMNS]


def get_large_file_threshold(spark: SparkSession) -> int:
    """Return the size in bytes above which a file is split across tasks."""
    return int(spark.conf.get(LARGE_FILE_SETTING, str(DEFAULT_LARGE_FILE_BYTES)))


def split_by_size(files: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Return the files of at most ``limit`` bytes and the larger ones (None if there are none)."""
    is_large = (
        F.col("size") if is_listing(files) else F.octet_length("content")
    ) > limit
    if not files.agg(F.bool_or(is_large)).first()[0]:
        return files, None
    return files.filter(~is_large), files.filter(is_large)


def read_file_content(file: dict) -> bytes:
    """Return the content of a file row, or raise ``UnusableFileError``. Runs on executors."""
    if file.get("error"):
        raise UnusableFileError(file["error"])
    if "content" in file:
        return file["content"]
    with reading(file["location"], file["stamp"]) as handle:
        return handle.read_at(0, file["size"])


def load_contents(files: DataFrame) -> DataFrame:
    """Load each file's full ``content``. Unreadable files get empty content and an ``error``."""
    if not is_listing(files):
        has_error_column = "error" in files.columns
        return (
            files
            if has_error_column
            else files.withColumn("error", F.lit(None).cast("string"))
        )
    passthrough_columns = get_passthrough_columns(files)

    def fetch_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, errors, buffered_bytes = [], [], 0
            for files_read, file in enumerate(
                batch.drop_columns(passthrough_columns).to_pylist(), 1
            ):
                try:
                    content, error = read_file_content(file), None
                except UnusableFileError as exc:
                    content, error = b"", str(exc)
                contents.append(content)
                errors.append(error)
                buffered_bytes += len(content)
                if buffered_bytes >= BYTES_PER_TRANSFER or files_read == len(batch):
                    output = batch[files_read - len(contents) : files_read].select(
                        passthrough_columns
                    )
                    output = output.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    yield output.append_column("error", pa.array(errors, pa.string()))
                    contents, errors, buffered_bytes = [], [], 0

    return files.mapInArrow(
        fetch_files, _schema(files, passthrough_columns, "content binary, error string")
    )


def repartition_round_robin(splits: DataFrame, number: Column) -> DataFrame:
    """Distribute each file's splits across partitions round-robin, by split ``number``."""
    num_partitions = get_partition_count(splits.sparkSession)
    partition_id = F.pmod(
        F.hash("file_name").cast("bigint") + number, F.lit(num_partitions)
    )
    return splits.repartitionById(num_partitions, partition_id.cast("int"))


def flat_map_rows(
    df: DataFrame,
    kept: Sequence[str],
    func: Callable[[dict], Iterable[Sequence[pa.Array]]],
    added_schema: str,
) -> DataFrame:
    """Flat-map ``func`` over rows, returning the ``kept`` columns plus ``added_schema``."""
    schema = _schema(df, kept, added_schema)
    column_names = schema.names

    def expand_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                for columns in func(batch.slice(index, 1).to_pylist()[0]):
                    passthrough = [
                        pa.repeat(batch[name][index], len(columns[0])) for name in kept
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [*passthrough, *columns], column_names
                    )

    return hide_size_estimate(df.mapInArrow(expand_rows, schema))


def separate_failed_files(
    results: DataFrame, file: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Persist task results and exclude every file, keyed by ``file``, on which any task failed.

    Returns the rows of the successful files, and the key columns and ``error`` of each failed file.
    """
    results = stash(results)
    failed = results.filter(F.col("error").isNotNull()).groupBy(*file)
    failed = stash(failed.agg(F.min("error").alias("error")))
    return (
        results if failed.isEmpty() else join_on(results, failed, file, "left_anti")
    ), failed


def iter_name_pages(folder: str, subfolder: str, pattern: str) -> Iterator[list[bytes]]:
    """Yield pages of relative paths matching ``pattern`` in ``subfolder``. Runs on executors."""
    prefix = f"{subfolder}/".encode() if subfolder else b""
    paths = (
        prefix + name
        for name in iter_names(join_location(folder, subfolder))
        if is_matching_data_file(name, pattern)
    )
    while page := list(islice(paths, NAMES_PER_PAGE)):
        yield page


def _names(
    spark: SparkSession, folder: str, pattern: str, subfolders: Sequence[str] = ()
) -> DataFrame:
    """List a folder as ``JOURNAL_SCHEMA``. A null name or arrival time means no override."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    if not subfolders and spark.conf.get(SUBFOLDER_SETTING, "false").lower() == "true":
        names = walk(spark, folder, pattern)
    else:
        names = _list_file_names(spark, folder, pattern, subfolders)
    names = names.to(StructType.fromDDL(JOURNAL_SCHEMA))
    log_path = filesystem.join(folder, DELIVERY_LOG)
    if not filesystem.exists(spark, log_path):
        return names

    log_glob = filesystem.join(filesystem.escape_glob(log_path), "*.parquet")
    delivery_log = spark.read.schema(JOURNAL_SCHEMA).parquet(log_glob)
    logged_files = delivery_log.select(
        "stored_as", F.struct("arrived_at", "file_name").alias("logged")
    )
    listed_files = names.select(
        "stored_as", F.struct("file_name", "fault").alias("found")
    )
    file_name = F.coalesce("logged.file_name", "found.file_name").alias("file_name")
    return (
        listed_files.unionByName(logged_files, allowMissingColumns=True)
        .groupBy("stored_as")
        .agg(F.max("found").alias("found"), F.max("logged").alias("logged"))
        .filter(F.col("found").isNotNull())
        .select("stored_as", file_name, "logged.arrived_at", "found.fault")
    )


def _list_file_names(
    spark: SparkSession, folder: str, pattern: str, subfolders: Sequence[str]
) -> DataFrame:
    uri = filesystem.to_uri(spark, folder)
    existing_subfolders = [
        sub
        for sub in subfolders
        if filesystem.exists(spark, filesystem.join(folder, sub))
    ]
    folder_paths = ["", *existing_subfolders]

    def list_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            for page in iter_name_pages(uri, folder_paths[index], pattern):
                yield pa.record_batch({"stored_as": pa.array(page, pa.binary())})

    folder_indices = spark.range(len(folder_paths), numPartitions=len(folder_paths))
    return hide_size_estimate(folder_indices.mapInArrow(list_names, "stored_as binary"))


def _stat_files(names: DataFrame, folder: str) -> DataFrame:
    """Build a listing from file names, fetching each file's metadata when its task runs."""
    uri = filesystem.to_uri(names.sparkSession, folder)

    def stat_file(stored_as: bytes) -> tuple:
        name = stored_as.rpartition(b"/")[2].decode(errors="backslashreplace")
        location = join_under_root(uri, stored_as)
        try:
            return name, location, *(status(location) or [None] * 3), None
        except UnusableFileError as exc:
            return name, location, 0, 0, None, str(exc)

    def add_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            status_columns = zip(*map(stat_file, batch["stored_as"].to_pylist()))
            arrays = [*batch.columns, *map(pa.array, status_columns, STATUS_TYPES)]
            yield pa.record_batch(arrays, column_names)

    schema = _schema(names, names.columns, STATUS_SCHEMA)
    column_names = schema.names
    statuses = repartition_evenly(names, "stored_as").mapInArrow(add_metadata, schema)
    return statuses.filter(F.col("size").isNotNull()).select(
        F.coalesce("file_name", "name").alias("file_name"),
        F.coalesce("arrived_at", F.timestamp_micros("modified")).alias("arrived_at"),
        *("location", "size", "stamp"),
        F.coalesce("fault", "error").alias("error"),
    )


def _schema(rows: DataFrame, kept: Sequence[str], added_schema: str) -> StructType:
    return StructType(
        [*(rows.schema[name] for name in kept), *StructType.fromDDL(added_schema)]
    )
