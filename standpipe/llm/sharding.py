"""Split a corpus into size-bounded shards using extendible hashing.

A bucket holds the documents whose leading ``depth`` hash bits equal its ``prefix``. A bucket splits
on the next bit only when it exceeds the size limit. As the corpus grows, a document is therefore
reassigned only if its own shard overflows, and only to one of that shard's children.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.llm.rows import (
    tie_breaker,
    pack_documents,
    spill,
    split_by_bloom_filter,
    unpack_documents,
)
from standpipe.operators.ordering import WindowOrder, apply_to_ordered_groups

SHARD_BYTES = 32 << 20
HASH_BITS = 62
BITS_PER_PASS = 4


def assign_shards(
    documents: DataFrame, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Assign each row to a shard holding at most ``max_bytes`` of UTF-8 text.

    Adds or replaces ``n_bytes``, ``shard`` (``s`` followed by the prefix bits), ``shard_depth``,
    ``shard_bytes`` and ``shard_order`` (a pseudorandom sort key within the shard). The result
    depends only on the rows and the seed, not on the input order.

    Null text counts as zero bytes, and a null ``doc_id`` is hashed like any other value. A text
    over the limit gets its own shard. Duplicate rows are salted with their occurrence number, so
    the epochs of a data mix are distributed like unrelated documents. Empty input yields no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_code = _hash_code(F.lit(seed), "doc_id", "text")
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    packed_df = pack_documents(
        documents, hash_code.alias("code"), text_bytes.alias("size")
    )

    sizes_df = spill(packed_df.select("code", "size"))
    collisions_df = spill(sizes_df.groupBy("code").count().filter(F.col("count") > 1))
    if not collisions_df.isEmpty():
        packed_df = _rehash_collisions(packed_df, collisions_df)
        sizes_df = spill(packed_df.select("code", "size"))
    total_capped_bytes = (
        sizes_df.agg(F.sum(F.least("size", F.lit(max_bytes)))).first()[0] or 0
    )
    slot_bits = (total_capped_bytes // max_bytes).bit_length()
    buckets_df = _find_leaf_buckets(sizes_df, max_bytes, slot_bits)

    in_slot = _hash_prefix("code", F.lit(slot_bits)) == F.col("slot")
    in_bucket = _hash_prefix("code", F.col("depth")) == F.col("prefix")
    assigned_df = packed_df.join(
        spill(_build_bucket_directory(buckets_df, slot_bits)), in_slot & in_bucket
    )
    return unpack_documents(
        assigned_df,
        n_bytes=F.col("size"),
        shard=F.col("shard"),
        shard_depth=F.col("depth"),
        shard_bytes=F.col("bytes"),
        shard_order=F.col("code"),
    )


def write_shards(
    documents: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Write one sorted Parquet file per shard to a new ``output_dir`` and read the result back."""
    sharded_df = assign_shards(documents, max_bytes, seed)
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "shard_order"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(
        filesystem.escape_glob(output_dir)
    )


def _hash_code(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _rehash_collisions(packed_df: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Rehash all but the first row for each hash code in ``collisions_df``."""

    def rehash(df: DataFrame, window_order: WindowOrder) -> DataFrame:
        hash_code = F.when(F.col("copy") > 1, _hash_code("code", "copy")).otherwise(
            F.col("code")
        )
        return (
            window_order.numbered(df, "copy")
            .withColumn("code", hash_code)
            .select(*packed_df.columns)
        )

    unique_df, candidates_df = split_by_bloom_filter(packed_df, collisions_df, ["code"])
    sort_keys = {
        "others": F.xxhash64(tie_breaker()),
        "arrival": F.monotonically_increasing_id(),
    }
    rehashed_df = apply_to_ordered_groups(
        spill(candidates_df.withColumns(sort_keys)), ["code"], list(sort_keys), rehash
    )
    return unique_df.unionByName(spill(rehashed_df))


def _hash_prefix(hash_column: str, depth: Column) -> Column:
    return F.call_function("shiftright", F.col(hash_column), HASH_BITS - depth)


def _find_leaf_buckets(
    sizes_df: DataFrame, max_bytes: int, expected_depth: int
) -> DataFrame:
    """Return the ``depth``, ``prefix``, ``bytes`` and ``rows`` of each leaf bucket.

    Each pass resolves several levels by aggregating at the deepest level and rolling up the totals.
    A bucket exists if its parent (the bucket plus its sibling) has to split. Only rows in buckets
    that are still oversized at the deepest level need another pass.
    """
    pending_df = sizes_df.select(
        F.col("size").alias("bytes"),
        F.lit(1).alias("rows"),
        *(F.col("code").alias(name) for name in ("low", "high")),
    )
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    needs_split = (F.col("bytes") > max_bytes) & (F.col("low") < F.col("high"))
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_needs_split = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )

    min_depth = 0
    max_depth = min(expected_depth + BITS_PER_PASS, HASH_BITS)
    leaf_dfs = []
    while True:
        deepest_prefix = _hash_prefix("low", F.lit(max_depth))
        nodes_df = spill(
            pending_df.groupBy(deepest_prefix.alias("cell"))
            .agg(*aggregations)
            .withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            .groupBy("depth", _hash_prefix("low", F.col("depth")).alias("prefix"))
            .agg(*aggregations)
            .withColumn("exists", (F.col("depth") == 0) | parent_needs_split)
            .filter("exists")
        )
        leaf_dfs.append(
            nodes_df.filter(~needs_split).select("depth", "prefix", "bytes", "rows")
        )
        oversized_df = nodes_df.filter(
            needs_split & (F.col("depth") == max_depth)
        ).select("prefix")
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        pending_df = spill(
            pending_df.join(
                oversized_df, deepest_prefix == F.col("prefix"), "left_semi"
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)


def _build_bucket_directory(buckets_df: DataFrame, slot_bits: int) -> DataFrame:
    """Name each bucket and emit a row for every ``slot`` (``slot_bits``-bit prefix) it overlaps.

    Buckets deeper than ``slot_bits`` share a slot, so one skewed prefix can't double the directory.
    """
    suffix_bits = HASH_BITS - F.col("depth")
    binary_prefix = F.substring(
        F.lpad(F.bin("start"), HASH_BITS, "0"), F.lit(1), F.col("depth")
    )
    slots = F.sequence(
        *(_hash_prefix(bound, F.lit(slot_bits)) for bound in ("start", "end"))
    )
    return (
        buckets_df.withColumn(
            "start", F.call_function("shiftleft", F.col("prefix"), suffix_bits)
        )
        .withColumn(
            "end", F.call_function("shiftleft", F.col("prefix") + 1, suffix_bits) - 1
        )
        .select(
            *buckets_df.columns,
            F.concat(F.lit("s"), binary_prefix).alias("shard"),
            slots.alias("slot"),
        )
        .withColumn("slot", F.explode("slot"))
    )
