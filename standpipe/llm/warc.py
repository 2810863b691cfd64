"""Write WARC archives and read them through a Parquet index.

An archive is a folder of standard ``*.warc.gz`` files and a Parquet ``index`` with the ``file``,
``offset``, ``length``, ``url`` and ``payload_digest`` of every record. Readers filter the index
with any DataFrame operation before opening the files. The selected byte ranges are then sorted,
and nearby ranges are coalesced into a single read.
Use ``warc_scan`` to index files written by other crawlers.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from standpipe import filesystem
from standpipe.llm.rows import spill
from standpipe.llm.warc_records import (
    CORRUPT_RECORD_ERRORS,
    RESPONSE,
    REVISIT,
    Capture,
    digest,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
)
from standpipe.operators.grouping import first_per_key
from standpipe.operators.joins import join_on
from standpipe.operators.skew import Salting
from standpipe.storage import AtomicFile, UnusableFileError, join_under_root, reading
from standpipe.workspace import hide_size_estimate, scratch_scope, store

INDEX_DIR = "index"
MISSING_ORIGINAL_ERROR = "the archive lacks the response"
FILE_BYTES = 1_000_000_000
# Reading through a gap smaller than this is faster than issuing another request.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20
TASK_BYTES = 128 << 20
ROWS_PER_BATCH = 256

CAPTURE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_id": pa.string(),
    "record_type": pa.string(),
    "original": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    CAPTURE_FIELDS
    | {"payload_sha256": pa.binary()}
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    CAPTURE_FIELDS | {"payload": pa.binary(), "error": pa.string()}
)


@dataclass(frozen=True)
class Archive:
    """The WARC files in ``folder`` and their ``index``.

    A single read spans gaps of up to ``max_gap_bytes`` between records and is limited to
    ``max_read_bytes``, unless one record alone is larger.
    """

    folder: str
    index: DataFrame
    max_gap_bytes: int = MAX_GAP_BYTES
    max_read_bytes: int = MAX_READ_BYTES

    def read_records(self, selection: DataFrame) -> DataFrame:
        """Read the stored record for each selected index row. Revisits have no payload.

        A record that is corrupt, or whose file is missing, keeps its index fields and has an
        ``error`` instead of a ``payload``. Adjacent records are still read.
        """
        spark = selection.sparkSession
        location = filesystem.to_uri(spark, self.folder)
        selected_bytes = selection.agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            selected_bytes // TASK_BYTES + 1, spark.sparkContext.defaultParallelism
        )
        entries = selection.select(*CAPTURE_FIELDS, "file", "offset", "length")
        entries = entries.repartitionByRange(num_partitions, "file", "offset")
        read_partition = partial(
            _read_records, location, self.max_gap_bytes, self.max_read_bytes
        )
        entries = entries.sortWithinPartitions("file", "offset")
        return hide_size_estimate(
            entries.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
        )

    def read_pages(self, selection: DataFrame | None = None) -> DataFrame:
        """Like ``read_records``, but resolve revisit payloads. Defaults to the whole index.

        A revisit gets the payload of its original response, whose ``page_id`` is in ``refers_to``.
        The original is read once for all its revisits, whether or not it is selected. If it is
        missing from the index, the revisits have an ``error``. If it is indexed more than once,
        the first entry by file and offset is used.
        """
        selection = self.index if selection is None else spill(selection)
        revisits = selection.where(F.col("record_type") == REVISIT)
        pages = self.read_records(selection.where(F.col("record_type") == RESPONSE))
        pages = pages.withColumn("refers_to", F.lit(None).cast("bigint"))
        if revisits.isEmpty():
            return pages

        original_ids = revisits.select(F.col("original").alias("record_id")).distinct()
        responses = self.index.where(F.col("record_type") == RESPONSE)
        original_entries = responses.join(original_ids, "record_id", "left_semi")
        original_entries = first_per_key(
            original_entries, ["record_id"], ["file", "offset"]
        )
        originals = self.read_records(spill(original_entries))
        source = F.struct("page_id", "payload", "error").alias("source")
        originals = originals.select(F.col("record_id").alias("original"), source)
        salting = Salting.measure(revisits, ["original"])
        resolved = salting.join(
            self.read_records(revisits), originals, F.hash("record_id"), "left"
        )
        resolved_columns = {
            "payload": F.when(F.isnull("error"), F.col("source.payload")),
            "error": F.coalesce(
                "error",
                "source.error",
                F.when(F.isnull("source"), MISSING_ORIGINAL_ERROR),
            ),
            "refers_to": F.col("source.page_id"),
        }
        return pages.unionByName(resolved.withColumns(resolved_columns).drop("source"))


def open_archive(
    spark: SparkSession, folder: str, index_dir: str | None = None
) -> Archive:
    """Open the archive in ``folder``, loading its index from ``index_dir`` if given."""
    index_path = filesystem.join(index_dir or folder, INDEX_DIR)
    return Archive(folder, spark.read.parquet(filesystem.escape_glob(index_path)))


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    captured_at: datetime | None = None,
) -> Archive:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new folder.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a response and the rest as revisits.
    Duplicates are detected by SHA-256, since the SHA-1 in record headers is open to collision
    attacks. A file rolls over after the record that brings it to ``file_bytes``. Each file is
    published atomically, and the index is written last.

    Null HTML is treated as empty, and a page is never split across records. Null ids and URLs are
    preserved, and a null id sorts lowest. Rows that tie for the largest id, such as duplicate rows,
    are all responses. Extra columns are ignored. Empty input produces an empty index and no files.
    """
    spark = pages.sparkSession
    if filesystem.list_folder(spark, folder):
        raise FileExistsError(folder)
    filesystem.make_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_records(df: DataFrame, record_type: str) -> DataFrame:
        writer = _RecordWriter(
            filesystem.to_uri(spark, folder), record_type, date, file_bytes
        )
        return df.mapInArrow(writer.write, from_arrow_schema(INDEX_SCHEMA))

    keys = ["payload_sha256"]
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(F.col("page_id").cast("bigint"), "url", payload)
    pages = pages.withColumn("payload_sha256", F.unhex(F.sha2("payload", 256)))
    with scratch_scope():
        is_eligible = F.octet_length("payload") >= min_revisit_bytes
        eligible = spill(pages.where(is_eligible).drop("payload"))
        groups = eligible.groupBy(*keys).agg(F.max("page_id"), F.count("*"))
        groups = groups.toDF(*keys, "leader", "n")
        canonical_ids = spill(groups.where(F.col("n") > 1).drop("n"))
        if canonical_ids.isEmpty():
            index = write_records(pages, RESPONSE)
        else:
            salting = Salting.measure(eligible, keys)
            salt_hash = F.hash("page_id", "url")
            matched = salting.join(eligible, canonical_ids, salt_hash)
            duplicates = spill(
                matched.where(~F.col("page_id").eqNullSafe(F.col("leader"))).drop(
                    "leader"
                )
            )
            deduplicated = join_on(
                pages,
                duplicates.drop("url").distinct(),
                [*keys, "page_id"],
                "left_anti",
            )
            responses = spill(write_records(deduplicated, RESPONSE))

            # Look up each revisit's original record in the index, as a crawler would.
            sources = first_per_key(
                responses.join(canonical_ids, keys, "left_semi"), keys, ["record_id"]
            )
            source = F.struct(
                "record_id", "url", "payload_bytes", "payload_digest"
            ).alias("source")
            revisits = salting.join(
                duplicates, sources.select(*keys, source), salt_hash
            )
            index = responses.union(write_records(revisits, REVISIT))
        return Archive(folder, store(index, filesystem.join(folder, INDEX_DIR)))


def coalesce_reads(
    entries: Iterable[dict], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[dict]]:
    """Group index entries, already sorted by file and offset, so that each group takes one read.

    Records can be far larger once decompressed, so ``max_read_bytes`` also limits the total
    payload size of a group.
    """
    group, decompressed_bytes = [], 0
    for entry in entries:
        payload_bytes = (
            entry["payload_bytes"] if entry["record_type"] == RESPONSE else 0
        )
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end(group[-1]) > max_gap_bytes
            or max(_end(entry) - group[0]["offset"], decompressed_bytes + payload_bytes)
            > max_read_bytes
        ):
            yield group
            group, decompressed_bytes = [], 0
        group.append(entry)
        decompressed_bytes += payload_bytes
    if group:
        yield group


@dataclass(frozen=True)
class _RecordWriter:
    """Writes records of one type to ``location`` on an executor and yields their index entries.

    Record ids and file names are derived from the content. A retried task therefore replaces its
    files with identical ones, and a task that receives different rows can't overwrite an indexed
    file.
    """

    location: str
    record_type: str
    date: str
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_name = f"{self.record_type}-{TaskContext.get().partitionId():05d}"
        pages = enumerate(_rows(batches))
        for first in pages:
            yield self._write_file(task_name, first[0], chain([first], pages))

    def _write_file(
        self, task_name: str, start_index: int, pages: Iterator[tuple]
    ) -> pa.RecordBatch:
        entries, content_hash = [], hashlib.sha256()
        with AtomicFile(self.location) as staged_file:
            staged_file.write(
                build_warcinfo_record(
                    self._record_id(task_name, start_index), self.date
                )
            )
            for row_index, page in pages:
                record_id = self._record_id(
                    task_name, row_index, page["page_id"], page["payload_sha256"]
                )
                capture, member = self._record(record_id, page)
                byte_range = {"offset": staged_file.size, "length": len(member)}
                dedup_key = {"payload_sha256": page["payload_sha256"]}
                entries.append(capture._asdict() | dedup_key | byte_range)
                staged_file.write(member)
                content_hash.update(member)
                if staged_file.size >= self.file_bytes:
                    break
            file_name = f"{task_name}-{content_hash.hexdigest()[:16]}.warc.gz"
            staged_file.publish(file_name)
        for entry in entries:
            entry["file"] = file_name
        return pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)

    def _record(self, record_id: str, page: dict) -> tuple[Capture, bytes]:
        if self.record_type == REVISIT:
            original_id, original_url, size, payload_digest = page["source"].values()
            payload = b""
        else:
            payload = page["payload"]
            original_id = None
            original_url = None
            size = len(payload)
            payload_digest = digest(payload)
        identity_fields = page["page_id"], page["url"], record_id, self.record_type
        capture = Capture(*identity_fields, original_id, size, payload_digest)
        return capture, build_page_record(capture, self.date, payload, original_url)

    def _record_id(self, *parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.location, self.date, *parts))).urn}>"


def _read_records(
    location: str,
    max_gap_bytes: int,
    max_read_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in coalesce_reads(_rows(batches), max_gap_bytes, max_read_bytes):
        start = group[0]["offset"]
        try:
            with reading(join_under_root(location, group[0]["file"])) as file:
                data = file.read_at(start, _end(group[-1]) - start)
        except UnusableFileError as exc:
            records = [entry | {"error": str(exc)} for entry in group]
        else:
            records = [
                _parse_record(row, data[row["offset"] - start : _end(row) - start])
                for row in group
            ]
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _parse_record(entry: dict, member: bytes) -> dict:
    try:
        capture, payload = parse_page_record(member)
    except CORRUPT_RECORD_ERRORS as exc:
        return entry | {"error": f"damaged: {exc}"}
    # For a digest-only revisit, the original record id is stored only in the index.
    capture = capture._replace(original=capture.original or entry["original"])
    if capture != tuple(entry[name] for name in Capture._fields):
        return entry | {"error": "the record isn't the one in the index"}
    return capture._asdict() | {"payload": payload}


def _end(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()
