"""Helpers for passing documents through operators without column changes or name collisions."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.session import session_defaults
from standpipe.workspace import new_scratch_path, stash, get_partition_count

ROW_KEY_COLUMNS = ["id_hash", "text_hash"]
DOCUMENT_COLUMN = "document"

SPILL_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Allow a bucketed join when the bucket columns are only a subset of the join keys.
BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Blocked Bloom filter sizing: each key sets up to BITS_PER_KEY bits in a single 64-bit word.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MAX_FILTER_WORDS = 1 << 20


def row_key() -> list[Column]:
    """Return the ``ROW_KEY_COLUMNS`` expressions: non-null hashes of ``doc_id`` and ``text``."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def pack_documents(documents: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``DOCUMENT_COLUMN`` struct to avoid collisions with working columns."""
    return documents.select(F.struct("*").alias(DOCUMENT_COLUMN), *columns)


def unpack_documents(packed: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``pack_documents`` and append ``results``, replacing columns of the same name."""
    names = packed.schema[DOCUMENT_COLUMN].dataType.names
    original_cols = [
        F.col(DOCUMENT_COLUMN)[name].alias(name)
        for name in names
        if name.lower() not in results
    ]
    return packed.select(
        *original_cols, *(value.alias(name) for name, value in results.items())
    )


def with_struct_fields(
    documents: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add fields of a struct as columns, replacing columns of the same name."""
    return documents.withColumns({name: struct[name] for name in names})


def select_one_per_key(
    documents: DataFrame, keys: DataFrame, all_keys: DataFrame | None = None
) -> DataFrame:
    """Return one row of ``documents`` for each row key (``ROW_KEY_COLUMNS``) in ``keys``.

    Among rows with the same id and text, keeps the one whose other columns sort first as a string.
    Only rows that may be duplicated or absent from ``keys`` are shuffled. Pass ``all_keys``, the
    key of every row in ``documents``, if it has already been materialised.
    """
    all_keys = documents.select(*row_key()) if all_keys is None else all_keys
    selected_keys = keys.select(*ROW_KEY_COLUMNS, F.lit(True).alias("wanted"))
    key_counts = (
        all_keys.groupBy(*ROW_KEY_COLUMNS)
        .count()
        .join(selected_keys, ROW_KEY_COLUMNS, "left")
    )
    keys_to_resolve = spill(
        key_counts.filter((F.col("count") > 1) | F.isnull("wanted"))
    )

    passthrough, candidates = split_by_bloom_filter(
        pack_documents(documents, *row_key()), keys_to_resolve, ROW_KEY_COLUMNS
    )
    first_document = F.min_by(DOCUMENT_COLUMN, tie_breaker())
    deduped = candidates.groupBy(*ROW_KEY_COLUMNS).agg(
        first_document.alias(DOCUMENT_COLUMN)
    )
    return unpack_documents(
        passthrough.unionByName(
            deduped.join(
                keys_to_resolve.filter(F.isnull("wanted")), ROW_KEY_COLUMNS, "anti"
            )
        )
    )


def tie_breaker() -> Column:
    """Return a tie-breaking sort key: the packed row without ``text``, cast to a string."""
    return F.col(DOCUMENT_COLUMN).dropFields("text").cast("string")


def split_by_bloom_filter(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by key into those definitely not in ``listed`` and those possibly in it.

    The Bloom filter is capped at ``MAX_FILTER_WORDS`` so it can be broadcast, which avoids
    shuffling ``rows``. Exceeding its capacity only raises the false positive rate.
    """
    n_words = min(listed.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(n_words)).alias("_word")
    bit_positions = [
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = spill(listed.groupBy(word_index).agg(F.bit_or(mask).alias("_bits")))
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(condition).drop("_word", "_bits")
        for condition in (~might_contain, might_contain)
    )


def spill(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and clean up the upstream shuffle files.

    If an executor is lost, a multi-phase job then recomputes at most the current phase. The table
    has the same lifetime as any other ``stash`` output.
    """
    with session_defaults(rows.sparkSession, SPILL_SETTINGS):
        return stash(rows)


@contextmanager
def spilled_in_buckets(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a bucketed table that joins on ``key`` without a shuffle in this context.

    The write needs no shuffle either, but creates one file per task and bucket, so each task should
    hold few distinct ``key`` values. The table is dropped from the catalog on exit; its files have
    the same lifetime as those written by ``spill``.
    """
    spark = rows.sparkSession
    name = f"spill_{uuid.uuid4().hex}"
    # Use an absolute URI, since the catalog resolves relative paths against the warehouse.
    path = unquote(filesystem.to_uri(spark, new_scratch_path(spark)))
    with session_defaults(spark, SPILL_SETTINGS | BUCKET_JOIN_SETTINGS):
        rows.write.bucketBy(get_partition_count(spark), key).saveAsTable(
            name, format="parquet", path=path
        )
        try:
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


def assign_batch_id(
    rows: DataFrame, keys: Sequence[str], count: int, batch_size: int
) -> Column:
    """Hash small groups, totalling ``count`` rows, into batches of about ``batch_size`` rows."""
    n_batches = max(count // batch_size, 2 * get_partition_count(rows.sparkSession))
    return F.pmod(F.xxhash64(*keys), F.lit(n_batches))
