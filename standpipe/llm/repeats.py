"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

A full suffix array is several times larger than the corpus, so it is never materialised:

1. Parse all texts and count the dictionary phrases. A window that contains a unique phrase cannot
   be a duplicate, so its suffix is excluded from the sort.
2. Bucket the remaining windows by *anchor*, a minimizer that depends only on the window's bytes.
   Adjacent windows usually share an anchor and are shuffled together as one *piece*.
3. Each bucket is highly repetitive. Within it, combine the suffix arrays of the dictionary and the
   parse to sort the suffixes, which makes identical windows adjacent.

Rolling hashes only control how work is partitioned, so collisions never change the result. Full
texts are shuffled only in the final step, and only if they may have spans to remove.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.llm.prefix_free import PrefixFreeParser, sort_suffixes
from standpipe.llm.rows import (
    DOCUMENT_COLUMN,
    ROW_KEY_COLUMNS,
    assign_batch_id,
    pack_documents,
    row_key,
    spill,
    spilled_in_buckets,
    split_by_bloom_filter,
    unpack_documents,
)
from standpipe.llm.texts import (
    Texts,
    list_array,
    merge_ranges,
    lengths_to_parent_indices,
    make_text_udf,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    struct_array,
)
from standpipe.workspace import scratch_scope, get_partition_count

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
PIECE_SCHEMA = (
    "id_hash bigint, text_hash bigint, offset bigint, anchor bigint, piece binary"
)
BATCH_PIECES = 512
# Pieces with more copies than this are pre-aggregated before being shuffled to their bucket.
PIECE_COPIES = 16
# Each block of 2**BLOCK_BITS consecutive texts is stored in a single bucket.
BLOCK_BITS = 10


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    parser: PrefixFreeParser = PrefixFreeParser(),
    bucket_pieces: int = 1024,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Matches may occur within one text and may overlap, but never
    cross text boundaries. All occurrences are removed, including the first. ``parser`` and
    ``bucket_pieces`` (the maximum number of distinct pieces per anchor) only affect performance.

    Adds or replaces ``n_bytes``, ``n_removed``, ``removed`` (the maximal half-open byte ranges)
    and ``kept`` (the remaining bytes; binary, since a removal may split a multi-byte character).

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Each row is a
    separate text, even if its ``doc_id`` is null or duplicated, so duplicate rows match each other.
    Each text is parsed in full by one task, whose memory use grows with the text's length. Empty
    input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = documents.select(
        *row_key(),
        F.monotonically_increasing_id().alias("row"),
        F.col("text").cast("binary").alias("piece"),
    )
    with scratch_scope() as scope:
        with spilled_in_buckets(texts.select("*", _block()), "block") as texts:
            unique_phrases = _find_unique_phrases(texts, min_bytes, parser).hint(
                "merge"
            )
            candidates = texts.join(
                unique_phrases, ["block", "row"], "left"
            ).withColumn("offset", F.lit(0))
            pieces = _bucket_by_anchor(candidates, min_bytes, bucket_pieces)
        repeats = _find_repeated_spans(pieces, min_bytes, parser)
        with scope.outside():
            repeats = spill(repeats)

    unaffected, maybe_affected = split_by_bloom_filter(
        pack_documents(documents, *row_key()), repeats, ROW_KEY_COLUMNS
    )
    deduped = F.arrow_udf(_remove_spans, f"removed {SPANS_TYPE}, kept binary")(
        f"{DOCUMENT_COLUMN}.text", "spans"
    )
    n_bytes = F.coalesce(F.octet_length(f"{DOCUMENT_COLUMN}.text"), F.lit(0)).cast(
        "bigint"
    )
    return unpack_documents(
        maybe_affected.join(repeats, ROW_KEY_COLUMNS, "left").unionByName(
            unaffected, allowMissingColumns=True
        ),
        n_bytes=n_bytes,
        n_removed=n_bytes - F.length(deduped["kept"]),
        removed=deduped["removed"],
        kept=deduped["kept"],
    )


def _block() -> Column:
    return F.shiftright("row", BLOCK_BITS).alias("block")


def _piece_digest() -> Column:
    return F.unhex(F.substring(F.sha2("piece", 256), 1, 32))


def _find_unique_phrases(
    texts: DataFrame, min_bytes: int, parser: PrefixFreeParser
) -> DataFrame:
    """Return each text's ``spans`` of phrases that fit in a window and occur once in the corpus."""

    def extract_phrases(chunk: Texts) -> pa.Array:
        starts, ends, fingerprints = parser.closed_phrases(chunk)
        # Short phrases are rarely unique in a large corpus, so they are not worth counting.
        is_eligible = (ends - starts >= 2 * parser.window) & (
            ends - starts <= min_bytes
        )
        text_indices = chunk.owners(starts[is_eligible])
        phrases = struct_array(
            phrase=fingerprints[is_eligible].view(np.int64),
            start=starts[is_eligible] - chunk.offsets[text_indices],
            end=ends[is_eligible] - chunk.offsets[text_indices],
        )
        return list_array(text_indices, phrases, len(chunk))

    phrases_udf = make_text_udf(
        extract_phrases, "array<struct<phrase: bigint, start: bigint, end: bigint>>"
    )
    location_aggs = [F.min(name).alias(name) for name in ("row", "start", "end")]
    dictionary = (
        texts.select("row", F.inline_outer(phrases_udf("piece")))
        .groupBy("phrase")
        .agg(F.count("phrase").alias("occurrences"), *location_aggs)
    )
    return (
        dictionary.filter(F.col("occurrences") == 1)
        .select(_block(), "row", "start", "end")
        .repartition(get_partition_count(texts.sparkSession), "block")
        .groupBy("block", "row")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def _bucket_by_anchor(
    candidates: DataFrame, min_bytes: int, bucket_pieces: int
) -> DataFrame:
    """Split texts into ``PIECE_SCHEMA`` rows, at most ``bucket_pieces`` distinct pieces per anchor.

    A passage that appears in many different contexts causes skew on its anchors. Those pieces are
    re-split with longer anchors, and finally by full windows, which include no outside context.
    """
    balanced_dfs = []
    for anchor_bytes in sorted(
        {max(min_bytes // 5, 1), min_bytes - min_bytes // 8, min_bytes}
    ):
        split_fn = partial(
            _split_into_pieces, min_bytes=min_bytes, anchor_bytes=anchor_bytes
        )
        pieces = spill(
            candidates.mapInArrow(split_fn, PIECE_SCHEMA).withColumn(
                "digest", _piece_digest()
            )
        )
        distinct_counts = (
            pieces.select("anchor", "digest").distinct().groupBy("anchor").count()
        )
        skewed_anchors = spill(distinct_counts.filter(F.col("count") > bucket_pieces))
        if anchor_bytes == min_bytes or skewed_anchors.isEmpty():
            break
        balanced_dfs.append(pieces.join(skewed_anchors, "anchor", "left_anti"))
        candidates = pieces.join(skewed_anchors, "anchor", "left_semi")
        candidates = candidates.withColumn("spans", F.lit(None).cast(SPANS_TYPE))
    return reduce(DataFrame.unionByName, balanced_dfs, pieces)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor and contain none of the unique ``spans``.

    A window's anchor is the minimum hash over its substrings of length ``anchor_bytes``.
    """
    for batch in batches:
        row_offset = 0
        for chunk in Texts.of(batch["piece"]).chunks():
            rows = batch.slice(row_offset, len(chunk))
            row_offset += len(chunk)
            starts, ends = _find_candidate_ranges(chunk, rows["spans"], min_bytes)
            candidates = chunk.spans(starts, ends)
            window_counts = candidates.lengths - min_bytes + 1
            hashes = rolling_hashes(candidates.data, anchor_bytes)
            anchors = _sliding_minima(hashes, min_bytes - anchor_bytes + 1)
            anchors = anchors[concat_ranges(candidates.offsets[:-1], window_counts)]

            # The anchor never changes in periodic text, so also split runs at a fixed length.
            window_indices = np.arange(len(anchors))
            run_start = np.maximum.accumulate(
                window_indices
                * run_start_mask(lengths_to_parent_indices(window_counts), anchors)
            )
            piece_starts = np.flatnonzero((window_indices - run_start) % min_bytes == 0)
            first_pos = concat_ranges(starts, window_counts)[piece_starts]
            last_pos = first_pos + np.diff(piece_starts, append=len(anchors)) - 1
            text_indices = chunk.owners(first_pos)
            yield pa.record_batch(
                {
                    **{name: rows[name].take(text_indices) for name in ROW_KEY_COLUMNS},
                    "offset": rows["offset"].to_numpy()[text_indices]
                    + first_pos
                    - chunk.offsets[text_indices],
                    "anchor": anchors[piece_starts].view(np.int64),
                    "piece": chunk.spans(first_pos, last_pos + min_bytes)
                    .to_arrow()
                    .cast(pa.binary()),
                }
            )


def _find_candidate_ranges(
    texts: Texts, unique_spans: pa.ListArray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges of at least ``min_bytes`` with no complete unique phrase."""
    text_indices, starts, ends = _flatten_spans(unique_spans)
    range_starts = np.sort(
        np.concatenate([texts.offsets[:-1], texts.offsets[text_indices] + starts + 1])
    )
    range_ends = np.sort(
        np.concatenate([texts.offsets[text_indices] + ends - 1, texts.offsets[1:]])
    )
    long_enough = range_ends - range_starts >= min_bytes
    return range_starts[long_enough], range_ends[long_enough]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_repeated_spans(
    pieces: DataFrame, min_bytes: int, parser: PrefixFreeParser
) -> DataFrame:
    """Return the ``spans`` that cover each text's repeated windows.

    Identical pieces are deduplicated before the suffix sort. Most pieces are shuffled directly to
    their bucket; only frequent ones go through an extra shuffle to pre-aggregate their counts.
    """

    def find_batch_repeats(batch: pa.Table) -> pa.Table:
        batch = batch.group_by(["digest", "piece"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        texts = Texts.of(batch["piece"].combine_chunks())
        positions, same_as_next = sort_suffixes(texts, min_bytes, parser)
        is_repeated = np.repeat(batch["count_sum"].to_numpy() > 1, texts.lengths)[
            positions
        ]
        is_repeated[:-1] |= same_as_next
        is_repeated[1:] |= same_as_next
        repeat_positions = np.sort(positions[is_repeated])
        piece_indices = texts.owners(repeat_positions)
        is_run_start = run_start_mask(
            piece_indices, repeat_positions - np.arange(len(repeat_positions))
        )
        local_offsets = repeat_positions - texts.offsets[piece_indices]
        return pa.table(
            {
                "digest": batch["digest"].take(piece_indices[is_run_start]),
                "start": local_offsets[is_run_start],
                "end": local_offsets[np.roll(is_run_start, -1)] + min_bytes,
            }
        )

    hashed = pieces.select("anchor", "piece", F.xxhash64("digest").alias("code"))
    hot_keys = spill(
        hashed.groupBy("code").count().filter(F.col("count") > PIECE_COPIES)
    )
    rare_pieces, frequent_pieces = (
        df.drop("code") for df in split_by_bloom_filter(hashed, hot_keys, ["code"])
    )
    batch_id = assign_batch_id(pieces, ["anchor"], pieces.count(), BATCH_PIECES)
    piece_spans = (
        frequent_pieces.groupBy("anchor", "piece")
        .count()
        .unionByName(rare_pieces.withColumn("count", F.lit(1)))
        .select(batch_id.alias("batch"), "count", "piece")
        .repartition(get_partition_count(pieces.sparkSession), "batch")
        .withColumn("digest", _piece_digest())
        .groupBy("batch")
        .applyInArrow(find_batch_repeats, "digest binary, start bigint, end bigint")
    )
    span = F.struct(
        *((F.col("offset") + F.col(name)).alias(name) for name in ("start", "end"))
    )
    return (
        pieces.join(piece_spans, "digest")
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.collect_set(span).alias("spans"))
    )


def _remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(text)
    text_indices, starts, ends = _flatten_spans(spans)
    # Pad by one position between texts so that spans from adjacent texts are not merged.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    starts, ends = merge_ranges(
        padded_offsets[text_indices] + starts, padded_offsets[text_indices] + ends
    )
    text_indices = np.searchsorted(padded_offsets, starts, side="right") - 1
    removed = struct_array(
        start=starts - padded_offsets[text_indices],
        end=ends - padded_offsets[text_indices],
    )

    kept_ranges = zip(
        [0, *(ends - text_indices)], [*(starts - text_indices), len(texts.data)]
    )
    cumulative_removed = np.append(0, np.cumsum(ends - starts))[
        np.searchsorted(starts, padded_offsets)
    ]
    kept_texts = Texts(
        np.concatenate([texts.data[a:b] for a, b in kept_ranges]),
        texts.offsets - cumulative_removed,
    )
    return struct_array(
        removed=list_array(text_indices, removed, len(texts)),
        kept=kept_texts.to_arrow().cast(pa.binary()),
    )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a ``SPANS_TYPE`` column."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        lengths_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy()),
        starts,
        ends,
    )
