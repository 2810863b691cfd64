"""Exact deduplication by Grace hashing.

Records are spilled to the shared folder and partitioned by hash. Buckets that would not fit in a
task's memory are spilled and partitioned again. Each bucket is then deduplicated with an
open-addressing hash table that compares full content, so hash collisions cannot cause false
matches. Hot keys are salted and pre-aggregated first to avoid skewed buckets.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.llm.rows import ROW_KEY_COLUMNS, select_one_per_key, row_key, spill
from standpipe.llm.texts import WHITESPACE, lengths_to_offsets
from standpipe.workspace import get_partition_count

BUCKET_BYTES = 32 << 20
MAX_FAN_OUT = 1 << 24
# Memory overhead of a hash table entry, excluding its content.
ENTRY_BYTES = 400
RECORDS_PER_SALT = 128
DEDUP_RESULT_COLUMNS = ("winner", "keep_id", "group_size")


@dataclass(slots=True)
class ContentEntry:
    """A hash table entry holding one distinct content value and the members that share it."""

    code: int
    content: bytes
    members: list = field(default_factory=list)


class ContentHashTable:
    """An open-addressing hash table with linear probing and a maximum load factor of 0.5."""

    def __init__(self) -> None:
        self.entries: list[ContentEntry] = []
        self._slots: list[ContentEntry | None] = [None] * 64

    def add(self, code: int, content: bytes, member: object) -> None:
        """Add ``member`` under ``content``; the hash ``code`` only sets where probing starts."""
        slot = self._probe(code, content)
        entry = self._slots[slot]
        if entry is None:
            entry = self._slots[slot] = ContentEntry(code, content)
            self.entries.append(entry)
            if 2 * len(self.entries) > len(self._slots):
                self._grow()
        entry.members.append(member)

    def _probe(self, code: int, content: bytes) -> int:
        slot = code % len(self._slots)
        while (entry := self._slots[slot]) is not None and entry.content != content:
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [None] * (4 * len(self._slots))
        for entry in self.entries:
            self._slots[self._probe(entry.code, entry.content)] = entry


def exact_duplicate_groups(
    documents: DataFrame,
    ignored_chars: bytes = WHITESPACE,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    heat_records: int = RECORDS_PER_SALT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after removing the ASCII ``ignored_chars``; the digest is
    computed on that normalized text. Each group keeps the row with the most code points, breaking
    ties by lowest id. A hash table holds at most ``bucket_bytes``, or a single larger text, and
    each partitioning pass splits a bucket into at most ``max_fan_out`` partitions. Salting limits
    a bucket to about ``heat_records`` records per text, however many duplicates that text has.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Repeated input rows each
    produce an output row and count towards ``group_size``; exactly one row per group is ``kept``.
    Other columns are ignored, and empty input returns no rows.
    """
    return _mark_duplicates(
        documents, ignored_chars, bucket_bytes, max_fan_out, heat_records
    ).drop(*ROW_KEY_COLUMNS)


def drop_exact_duplicates(
    documents: DataFrame,
    ignored_chars: bytes = WHITESPACE,
    bucket_bytes: int = BUCKET_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
    heat_records: int = RECORDS_PER_SALT,
) -> DataFrame:
    """Return the rows kept by ``exact_duplicate_groups``, unchanged.

    Remaining ties are broken by ``select_one_per_key``.
    """
    marked_df = _mark_duplicates(
        documents, ignored_chars, bucket_bytes, max_fan_out, heat_records
    )
    return select_one_per_key(documents, marked_df.filter("kept"))


def _mark_duplicates(
    documents: DataFrame,
    ignored_chars: bytes,
    bucket_bytes: int,
    max_fan_out: int,
    heat_records: int,
) -> DataFrame:
    if bucket_bytes < 1 or min(max_fan_out, heat_records) < 2:
        raise ValueError(
            "bucket_bytes must be positive, max_fan_out and heat_records at least 2"
        )
    id_type = documents.select("doc_id").dtypes[0][1]
    schema = f"record bigint, winner bigint, keep_id {id_type}, group_size bigint"

    def resolve_duplicates(records: DataFrame) -> DataFrame:
        buckets = _partition(records, bucket_bytes, max_fan_out).groupBy("bucket")
        return buckets.applyInArrow(_resolve_bucket, schema)

    records = _spill_records(documents, ignored_chars, id_type)
    hash_counts_df = records.groupBy("code").count()
    results_df = _resolve_with_salting(
        records.drop("members", "text_sha256"),
        hash_counts_df,
        heat_records,
        resolve_duplicates,
    )
    members_df = records.select("record", "members", "text_sha256").join(
        results_df, "record"
    )
    return members_df.select(
        "*", F.posexplode("members").alias("place", "member")
    ).select(
        "member.doc_id",
        "keep_id",
        "group_size",
        ((F.col("record") == F.col("winner")) & (F.col("place") == 0)).alias("kept"),
        "text_sha256",
        *(f"member.{name}" for name in ROW_KEY_COLUMNS),
    )


def _priority_key(characters: int, doc_id: object) -> tuple:
    return -characters, doc_id is None, doc_id


def _spill_records(
    documents: DataFrame, ignored_chars: bytes, id_type: str
) -> DataFrame:
    """Spill one record per distinct content in each batch, with ``members`` in priority order.

    The members stay in the spill file, so a heavily duplicated text shuffles only one record per
    batch to its bucket.
    """

    def combine_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            table = ContentHashTable()
            priorities = map(
                _priority_key,
                batch["characters"].to_pylist(),
                batch["doc_id"].to_pylist(),
            )
            for _, row_index in sorted(zip(priorities, range(len(batch)))):
                content = (
                    batch["content"][row_index].as_py().translate(None, ignored_chars)
                )
                table.add(xxhash.xxh3_64_intdigest(content) >> 1, content, row_index)
            entries = table.entries
            group_sizes = pa.array([len(entry.members) for entry in entries])
            members = batch.drop_columns("content").take(
                [m for e in entries for m in e.members]
            )
            offsets = pa.array(lengths_to_offsets(group_sizes.to_numpy()), pa.int32())
            yield pa.record_batch(
                {
                    "code": [entry.code for entry in entries],
                    "content": [entry.content for entry in entries],
                    "text_sha256": [
                        hashlib.sha256(entry.content).hexdigest() for entry in entries
                    ],
                    "rows": group_sizes,
                    "doc_id": members["doc_id"].take(offsets[:-1]),
                    "characters": members["characters"].take(offsets[:-1]),
                    "members": pa.ListArray.from_arrays(
                        offsets, members.to_struct_array()
                    ),
                }
            )

    text = F.coalesce("text", F.lit(""))
    text_columns = [
        F.length(text).alias("characters"),
        text.cast("binary").alias("content"),
    ]
    input_df = documents.select("doc_id", *row_key(), *text_columns)
    member_type = f"struct<doc_id: {id_type}, id_hash: bigint, text_hash: bigint, characters: int>"
    records = input_df.mapInArrow(
        combine_duplicates,
        f"""code bigint, content binary, text_sha256 string, rows bigint, doc_id {id_type},
        characters int, members array<{member_type}>""",
    )
    size_bytes = F.length("content").cast("bigint") + ENTRY_BYTES
    return spill(
        records.withColumns(
            {"record": F.monotonically_increasing_id(), "size": size_bytes}
        )
    )


def _resolve_with_salting(
    records: DataFrame,
    copies: DataFrame,
    heat_records: int,
    resolve_duplicates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``DEDUP_RESULT_COLUMNS`` for each ``record``, salting hot keys to avoid skew.

    ``copies`` holds the record ``count`` per hash code. Codes with too many records are split into
    salted groups. Only each group's winner is resolved recursively, carrying the group's row
    count, and its final result is joined back to the other records in the group.
    """
    hot_keys_df = copies.filter(F.col("count") > heat_records)
    salt_counts_df = spill(
        hot_keys_df.withColumn("count", F.ceil(F.col("count") / heat_records))
    )
    if salt_counts_df.isEmpty():
        return resolve_duplicates(records)

    salt = F.pmod(F.xxhash64("record"), F.coalesce("count", F.lit(1)))
    salted_df = records.join(salt_counts_df, "code", "left").withColumn(
        "code", F.xxhash64("code", salt)
    )
    partial_df = spill(resolve_duplicates(salted_df.drop("count")))

    group_sizes_df = partial_df.filter(F.col("record") == F.col("winner"))
    group_sizes_df = group_sizes_df.select("record", F.col("group_size").alias("rows"))
    winners_df = spill(
        records.join(salt_counts_df, "code", "left_semi")
        .drop("rows")
        .join(group_sizes_df, "record")
    )
    final_df = _resolve_with_salting(
        winners_df, salt_counts_df, heat_records, resolve_duplicates
    )
    final_df = final_df.select(
        F.col("record").alias("winner"), F.struct(*DEDUP_RESULT_COLUMNS).alias("final")
    )
    result = F.coalesce("final", F.struct(*DEDUP_RESULT_COLUMNS)).alias("last")
    return (
        partial_df.join(final_df, "winner", "left")
        .select("record", result)
        .select("record", "last.*")
    )


def _partition(records: DataFrame, bucket_bytes: int, max_fan_out: int) -> DataFrame:
    """Assign each record a ``bucket`` so that a bucket's distinct contents fit in a hash table."""
    pending_df = records.withColumn("bucket", F.lit(0).cast("bigint"))
    largest_bytes = records.agg(F.sum("size")).first()[0] or 0
    min_fan_out = 2 * get_partition_count(records.sparkSession)
    completed_dfs = []
    while True:
        # Target half the size limit to leave headroom for uneven partitions.
        fan_out = min(
            max(math.ceil(2 * largest_bytes / bucket_bytes), min_fan_out), max_fan_out
        )
        partition_id = F.pmod(F.xxhash64("bucket", "code"), F.lit(fan_out))
        pending_df = pending_df.withColumn("bucket", F.xxhash64("bucket", partition_id))
        bucket_sizes = (
            pending_df.select("bucket", "code", "size").distinct().groupBy("bucket")
        )
        needs_split = (F.sum("size") > bucket_bytes) & (F.min("code") < F.max("code"))
        bucket_sizes = bucket_sizes.agg(
            F.sum("size").alias("bytes"), needs_split.alias("splits")
        )
        oversized_df = spill(bucket_sizes.filter("splits"))
        largest_bytes = oversized_df.agg(F.max("bytes")).first()[0]
        min_fan_out = 2
        if largest_bytes is None:
            return reduce(DataFrame.unionByName, completed_dfs, pending_df)
        completed_dfs.append(pending_df.join(oversized_df, "bucket", "left_anti"))
        pending_df = spill(pending_df.join(oversized_df, "bucket", "left_semi"))


def _resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream a bucket through a hash table and yield the deduplication result for each record."""
    table = ContentHashTable()
    for batch in batches:
        id_type = batch["doc_id"].type
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            priority = _priority_key(row["characters"], row["doc_id"])
            table.add(
                row["code"], content.as_py(), (priority, row["record"], row["rows"])
            )

    results = []
    for entry in table.entries:
        (*_, keep_id), winner_id, _ = min(entry.members)
        group_size = sum(row_count for *_, row_count in entry.members)
        results += [
            (record_id, winner_id, keep_id, group_size)
            for _, record_id, _ in entry.members
        ]
    fields = dict.fromkeys(("record", *DEDUP_RESULT_COLUMNS), pa.int64()) | {
        "keep_id": id_type
    }
    yield pa.RecordBatch.from_struct_array(pa.array(results, pa.struct(fields)))
