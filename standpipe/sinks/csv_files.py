"""Write size-limited CSV files with headers and stable names, for tools that load them by name.

The first file for ``name`` is ``name.csv``, followed by ``name_0000000002.csv`` and so on, so
sorting by file name preserves row order. Each task writes its files under their final names.
Contents depend only on the rows, so task retries are idempotent: same bytes, same path.
"""

import csv
import hashlib
import io
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.operators.joins import join_on
from standpipe.operators.ordering import SLICE_COLUMN, SlicedOrder
from standpipe.operators.skew import estimate_task_count
from standpipe.storage import AtomicFile
from standpipe.workspace import materialize, scratch_scope, get_partition_count

MAX_FILE_BYTES = 100_000_000


class WrittenFile(NamedTuple):
    """An output file's base name, size in bytes and SHA-256 hex digest."""

    name: str
    size: int
    sha256: str


def get_checksums(files: Sequence[WrittenFile]) -> dict[str, str]:
    """Map file names to checksums, stored in the manifest as ``sha256`` for later verification."""
    return {file.name: file.sha256 for file in files}


def write_files(
    df: DataFrame,
    line: Column,
    header: Sequence[str],
    order: Sequence[Column | str],
    folder: str,
    name: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> list[WrittenFile]:
    """Write each row's ``line``, sorted by ``order``, to files smaller than ``max_file_bytes``.

    A single file is written if all rows fit. Otherwise files are on average over a third full, and
    nearly full if all lines are short. ``df`` is evaluated more than once. The output name must
    not already exist in the folder. Rows with equal sort keys are sorted by a single task, so
    ``order`` should be nearly unique to avoid skew.
    """
    spark = df.sparkSession
    if filesystem.exists(
        spark, first_path := filesystem.join(folder, _format_file_name(name, 1))
    ):
        raise FileExistsError(first_path)
    header_line = io.StringIO()
    csv.writer(header_line, lineterminator="\n").writerow(header)
    header_line = header_line.getvalue()
    max_data_bytes = max_file_bytes - 1 - len(header_line.encode())
    encoded_line = F.concat(line, F.lit("\n")).cast("binary")

    def sort_lines(lines_df: DataFrame) -> DataFrame:
        # Use the line as a tiebreaker so the order is deterministic across task attempts.
        return lines_df.sortWithinPartitions(*order, "_line").select("_line")

    def build_sorted_slices(num_partitions: int) -> DataFrame:
        # Spark resamples the range boundaries on every evaluation, so materialize the slices.
        lines_df = sort_lines(
            df.repartitionByRange(num_partitions, *order).withColumn(
                "_line", encoded_line
            )
        )
        return materialize(lines_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in write_lines(batches, folder_uri, name, header_line):
            yield pa.RecordBatch.from_pylist([file._asdict()])

    with scratch_scope():
        # Formatting is expensive, so large inputs are formatted once and then measured.
        num_tasks = estimate_task_count(spark, df.count())
        lines_df = (
            build_sorted_slices(num_tasks)
            if num_tasks
            else df.withColumns({"_line": encoded_line, SLICE_COLUMN: F.lit(0)})
        )
        slice_sizes, max_line_bytes = _measure_slice_sizes(lines_df)
        if max_line_bytes > max_data_bytes:
            raise ValueError(
                f"a row of {name} does not fit into a file of {max_file_bytes} bytes"
            )
        if not slice_sizes:
            filesystem.write_text(spark, first_path, header_line)
            checksum = hashlib.sha256(header_line.encode()).hexdigest()
            return [
                WrittenFile(
                    _format_file_name(name, 1), len(header_line.encode()), checksum
                )
            ]

        filesystem.make_folder(spark, folder)
        folder_uri = filesystem.to_uri(spark, folder)
        if num_tasks:
            assigned_df = _assign_lines_to_files(
                lines_df, slice_sizes, max_line_bytes, max_data_bytes
            )
        elif slice_sizes[0] <= max_data_bytes:
            assigned_df = sort_lines(lines_df.repartition(1)).withColumn(
                "_file", F.lit(1)
            )
        else:
            lines_df = build_sorted_slices(get_partition_count(spark))
            assigned_df = _assign_lines_to_files(
                lines_df, *_measure_slice_sizes(lines_df), max_data_bytes
            )
        written_files = assigned_df.mapInArrow(
            write_partition, "name string, size bigint, sha256 string"
        ).collect()
    return sorted(WrittenFile(*file) for file in written_files)


def write_lines(
    batches: Iterator[pa.RecordBatch], folder_uri: str, name: str, header_line: str
) -> Iterator[WrittenFile]:
    """Write sorted ``_file`` and ``_line`` rows to files in ``folder_uri``. Runs on an executor."""
    for file_number, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        checksum = hashlib.sha256(header_line.encode())
        with AtomicFile(folder_uri) as temp_file:
            temp_file.write(header_line.encode())
            for _, chunk in chunks:
                temp_file.write(chunk)
                checksum.update(chunk)
            temp_file.publish(_format_file_name(name, file_number))
        yield WrittenFile(
            _format_file_name(name, file_number), temp_file.size, checksum.hexdigest()
        )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, memoryview]]:
    """For each batch, yield each file's number and its bytes in Arrow's contiguous data buffer."""
    for batch in filter(len, batches):
        file_numbers, start_indices = np.unique(batch["_file"], return_index=True)
        lines = batch["_line"].cast(pa.large_binary())
        _, offsets_buffer, data_buffer = lines.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[lines.offset :][
            [*start_indices, len(batch)]
        ]
        for file_number, (start, end) in zip(file_numbers.tolist(), pairwise(bounds)):
            yield file_number, memoryview(data_buffer)[start:end]


def _format_file_name(name: str, file_number: int) -> str:
    return f"{name}.csv" if file_number == 1 else f"{name}_{file_number:010d}.csv"


def _measure_slice_sizes(lines_df: DataFrame) -> tuple[dict[int, int], int]:
    """Return the byte size of each non-empty slice, in slice order, and of the longest line."""
    line_sizes_df = lines_df.select(
        SLICE_COLUMN, F.octet_length("_line").alias("_size")
    )
    slice_stats = sorted(
        line_sizes_df.groupBy(SLICE_COLUMN)
        .agg(F.sum("_size"), F.max("_size"))
        .collect()
    )
    slice_sizes = {slice_id: size for slice_id, size, _ in slice_stats}
    return slice_sizes, max(
        (max_line_bytes for *_, max_line_bytes in slice_stats), default=0
    )


def _assign_lines_to_files(
    slices_df: DataFrame, slice_sizes: dict[int, int], max_line_bytes: int, room: int
) -> DataFrame:
    """Return sorted blocks of lines (``_line``) with consecutive 1-based file numbers (``_file``).

    Each file gets the lines that start in its byte range, with headroom for the last line to fit
    within ``room``, the file's data capacity in bytes. A line that still overflows gets its own
    file, so it doesn't reduce the capacity of the other files.
    """
    *slice_offsets, total_bytes = accumulate(slice_sizes.values(), initial=0)
    headroom_bytes = min(max_line_bytes, room // 16)
    range_bytes = room if total_bytes <= room else room - headroom_bytes
    concat_lines = partial(
        _concat_lines_into_blocks,
        starts=dict(zip(slice_sizes, slice_offsets)),
        stretch=range_bytes,
        room=room,
    )
    blocks_df = slices_df.mapInArrow(
        concat_lines, "_slot bigint, _start bigint, _line binary"
    )
    if total_bytes <= room or max_line_bytes == headroom_bytes:
        blocks_df = blocks_df.withColumn("_file", F.shiftright("_slot", 1) + 1)
    else:
        file_numbers_df = SlicedOrder([], ["_slot"]).numbered(
            blocks_df.select("_slot").distinct(), "_file"
        )
        blocks_df = join_on(blocks_df, file_numbers_df, ["_slot"])

    # Large files get one task each; small files share tasks.
    max_tasks = max(
        get_partition_count(slices_df.sparkSession),
        math.ceil(2 * total_bytes / MAX_FILE_BYTES),
    )
    num_tasks = min(math.ceil(total_bytes / range_bytes), max_tasks)
    partitioned_df = blocks_df.repartitionById(
        num_tasks, (F.col("_file") % num_tasks).cast("int")
    )
    return partitioned_df.sortWithinPartitions("_start").select("_file", "_line")


def _concat_lines_into_blocks(
    batches: Iterator[pa.RecordBatch], starts: dict[int, int], stretch: int, room: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate each batch's lines into one block per output file. Runs as one task per slice.

    ``_start`` is a block's global byte offset, and ``starts`` maps each slice to its offset.
    ``stretch`` is the size of each file's byte range. ``_slot`` is twice the index of the block's
    range, plus 1 for a line that overflows the file's data capacity, ``room``.
    """
    bytes_processed = 0
    for batch in filter(len, batches):
        line_sizes = pc.binary_length(batch["_line"]).to_numpy().astype(np.int64)
        global_offsets = (
            starts[batch[SLICE_COLUMN][0].as_py()]
            + bytes_processed
            + line_sizes.cumsum()
            - line_sizes
        )
        bytes_processed += line_sizes.sum()
        range_indices, local_offsets = np.divmod(global_offsets, stretch)
        slots, start_indices = np.unique(
            2 * range_indices + (local_offsets + line_sizes > room), return_index=True
        )
        line_groups = pa.ListArray.from_arrays(
            [*start_indices.tolist(), len(batch)], batch["_line"]
        )
        blocks = pc.binary_join(line_groups, pa.scalar(b"", batch["_line"].type))
        yield pa.record_batch(
            {"_slot": slots, "_start": global_offsets[start_indices], "_line": blocks}
        )
