"""Build an index for existing WARC files so that their records can be read selectively.

Crawlers compress each record as a separate gzip member, so byte ranges of a file can be scanned
independently. Each task finds the first member that starts in its range, follows the *run* of
contiguous members from there, and resumes searching wherever the run ends.

A payload may itself contain WARC records. If a range starts inside such a payload, its task reads
them as top-level records, but their run is nested in an earlier one and is dropped. Bytes not
covered by any run are the file's *gaps*. Only a file's runs, about one per range, are shuffled to
a single task.
"""

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from standpipe import filesystem
from standpipe.llm.warc import INDEX_DIR, INDEX_SCHEMA, Archive
from standpipe.llm.warc_records import (
    CORRUPT_RECORD_ERRORS,
    GZIP_WBITS,
    RESPONSE,
    REVISIT,
    extract_page,
    parse_record_size,
)
from standpipe.operators.skew import Salting
from standpipe.sources.folders import (
    separate_failed_files,
    repartition_round_robin,
    flat_map_rows,
    get_large_file_threshold,
    list_tree,
)
from standpipe.storage import UnusableFileError, OpenFile, join_under_root, reading
from standpipe.workspace import scratch_scope, store

WARC_GLOB = "*.warc.gz"
GAPS_DIR = "gaps"
CORRUPT = "damaged"
GZIP_MAGIC = b"\x1f\x8b\x08"
DECOMPRESS_BLOCK_BYTES = 16 << 10

# Each row is a page record with its ``run`` offset, a run with its end offset, or an error.
SCAN_SCHEMA = pa.schema(
    [
        *INDEX_SCHEMA,
        ("run", pa.int64()),
        ("run_end", pa.int64()),
        ("error", pa.string()),
    ]
)


class IndexedFiles(NamedTuple):
    """The ``archive``, and the ``file``, ``offset``, ``length`` and ``error`` of its ``gaps``."""

    archive: Archive
    gaps: DataFrame


def index_files(spark: SparkSession, folder: str, index_dir: str) -> IndexedFiles:
    """Index the responses and revisits in all ``*.warc.gz`` files under ``folder``.

    The files are not modified; the index and the gaps are stored in ``index_dir``. A digest-only
    revisit is linked to the matching response with the smallest record id. Duplicate files are
    each indexed, and an empty folder produces an empty index. A task holds one record in memory
    at a time, regardless of its size.

    Corruption only loses the affected records. A file compressed as a single gzip member is
    reported as one gap. So is an unreadable file, but with a null offset and length.
    """
    root_uri = filesystem.to_uri(spark, folder)
    range_bytes = get_large_file_threshold(spark)
    with scratch_scope():
        zero = F.lit(0).cast("bigint")
        starts = F.sequence(
            zero, F.greatest(F.col("size") - 1, zero), F.lit(range_bytes)
        )
        ranges = list_tree(spark, folder, WARC_GLOB).withColumn(
            "start", F.explode(starts)
        )
        ranges = repartition_round_robin(ranges, F.floor(F.col("start") / range_bytes))
        scan = partial(_scan, root_uri, range_bytes)
        schema = from_arrow_schema(SCAN_SCHEMA).toDDL()
        scanned, failed = separate_failed_files(
            flat_map_rows(ranges, [], scan, schema), ["file"]
        )

        run_start = F.col("run")
        covered_end = F.col("covered")
        file_window = Window.partitionBy("file").orderBy("run")
        max_prior_end = F.max("run_end").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        runs = scanned.where(F.col("run_end").isNotNull()).select(
            "file", "run", "run_end"
        )
        runs = runs.withColumn("covered", F.coalesce(max_prior_end, zero))
        gap_columns = covered_end.alias("offset"), (run_start - covered_end).alias(
            "length"
        )
        gaps = runs.where(run_start > covered_end).select(
            "file", *gap_columns, F.lit(CORRUPT).alias("error")
        )
        gaps = gaps.unionByName(failed, allowMissingColumns=True)
        gaps = store(gaps, filesystem.join(index_dir, GAPS_DIR))

        records = scanned.where(F.col("offset").isNotNull())
        records = records.join(
            runs.where(run_start < covered_end), ["file", "run"], "left_anti"
        )
        index = _link_revisits(records).select(*INDEX_SCHEMA.names)
        return IndexedFiles(
            Archive(folder, store(index, filesystem.join(index_dir, INDEX_DIR))), gaps
        )


def scan_range(file: OpenFile, start: int, length: int) -> Iterator[dict]:
    """Yield ``SCAN_SCHEMA`` rows for the gzip members starting in a range. Runs on an executor.

    The last range also yields an empty run at the end of the file so that a trailing gap is found.
    """
    data = file.read_at(start, length + len(GZIP_MAGIC) - 1)
    run_start = run_end = None
    search_from = 0
    while (position := data.find(GZIP_MAGIC, search_from)) >= 0:
        offset = start + position
        try:
            record, member_size = _decompress_member(
                _read_blocks(file, data, start, position)
            )
            page = extract_page(record)
        except CORRUPT_RECORD_ERRORS:
            search_from = position + 1
            continue
        if offset != run_end:
            if run_start is not None:
                yield {"run": run_start, "run_end": run_end}
            run_start = offset
        run_end = offset + member_size
        search_from = position + member_size
        if page is not None:
            payload_hash = (
                None if page.payload is None else hashlib.sha256(page.payload).digest()
            )
            index_fields = {
                "payload_sha256": payload_hash,
                "offset": offset,
                "length": member_size,
                "run": run_start,
            }
            yield page.capture._asdict() | index_fields
    if run_start is not None:
        yield {"run": run_start, "run_end": run_end}
    if start + length >= file.size:
        yield {"run": file.size, "run_end": file.size}


def _scan(top: str, range_bytes: int, unit: dict) -> Iterator[list[pa.Array]]:
    file_name = unit["file_name"]
    try:
        with reading(join_under_root(top, file_name), unit["stamp"]) as file:
            rows = list(scan_range(file, unit["start"], range_bytes))
    except UnusableFileError as exc:
        rows = [{"error": str(exc)}]
    rows = [{"error": unit["error"]}] if unit["error"] else rows
    yield pa.RecordBatch.from_pylist(
        [row | {"file": file_name} for row in rows], SCAN_SCHEMA
    ).columns


def _read_blocks(
    file: OpenFile, data: bytes, start: int, position: int
) -> Iterator[bytes]:
    """Yield blocks of the file from ``position`` in ``data``, a buffer read at offset ``start``.

    Once the buffer is exhausted, each further read doubles in size.
    """
    read_size = DECOMPRESS_BLOCK_BYTES
    while data:
        yield from (
            data[i : i + DECOMPRESS_BLOCK_BYTES]
            for i in range(position, len(data), DECOMPRESS_BLOCK_BYTES)
        )
        start, position, read_size = start + len(data), 0, 2 * read_size
        data = file.read_at(start, read_size)


def _decompress_member(blocks: Iterator[bytes]) -> tuple[bytes, int]:
    """Decompress the first gzip member and return its single record and compressed length."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    record = bytearray()
    expected_size = None
    bytes_read = 0
    for block in blocks:
        record += decompressor.decompress(block)
        bytes_read += len(block)
        expected_size = expected_size or parse_record_size(record)
        if expected_size is not None and len(record) > expected_size:
            raise ValueError("the member holds more than one record")
        if decompressor.eof:
            return bytes(record), bytes_read - len(decompressor.unused_data)
    raise ValueError("the file ends inside the member")


def _link_revisits(records: DataFrame) -> DataFrame:
    is_unlinked = (F.col("record_type") == REVISIT) & F.isnull("original")
    unlinked = records.where(is_unlinked).drop("original")
    join_keys = ["payload_digest"]
    if unlinked.isEmpty():
        return records
    responses = records.where(F.col("record_type") == RESPONSE)
    originals = responses.groupBy(*join_keys).agg(F.min("record_id").alias("original"))
    linked = Salting.measure(unlinked, join_keys).join(
        unlinked, originals, F.hash("file", "offset"), "left"
    )
    return records.where(~is_unlinked).unionByName(linked)
