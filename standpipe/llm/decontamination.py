"""Benchmark decontamination: find benchmark n-grams in documents using Wu-Manber search."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.llm.blocks import share_blocks
from standpipe.llm.rows import DOCUMENT_COLUMN, pack_documents, unpack_documents
from standpipe.llm.texts import (
    NOT_ALPHANUMERIC,
    Texts,
    Words,
    list_array,
    merge_ranges,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from standpipe.llm.wu_manber import PatternSet

WINDOW_WORDS = 10
BLOCK_CHARACTERS = 2 << 20
# Each batch of this size is tokenized once and then searched against every block in turn.
SCAN_BATCH_BYTES = 8 << 20
MATCH_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Flag the words in each document that are part of an n-gram from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. An n-gram is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter.

    Adds or overwrites ``n_words``, ``hit_words`` (ascending zero-based positions), ``item_ids``
    (sorted strings) and ``contaminated``.

    The benchmark is indexed on executors in blocks of about ``block_characters``. Regardless of
    the number of blocks, the documents are scanned once and never shuffled.

    In both inputs, null and empty texts have no words and long texts are never truncated. Each
    document row is evaluated independently of its ``doc_id``. Rows sharing an ``item_id`` count as
    one item. An item with a null id flags words but is omitted from ``item_ids``. An empty
    benchmark flags nothing, and empty ``documents`` produce an empty result.
    """
    matches_df = _find_matches(documents, benchmark, window_words, block_characters)
    result_columns = {
        name: F.col(name) for name in ("n_words", "hit_words", "item_ids")
    }
    return unpack_documents(
        matches_df, **result_columns, contaminated=F.size("hit_words") > 0
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag and return the rest unchanged."""
    matches_df = _find_matches(documents, benchmark, window_words, block_characters)
    return unpack_documents(matches_df.filter(F.size("hit_words") == 0))


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, block_characters: int
) -> DataFrame:
    """Return the packed documents with their ``MATCH_SCHEMA`` columns."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    # Add an empty item to guarantee one block, so words are counted even with an empty benchmark.
    items = items.union(
        items.sparkSession.range(1).select(F.lit(None), F.lit(""))
    ).distinct()
    build_index = partial(BenchmarkIndex, window_words=window_words)
    blocks = share_blocks(items, F.length("text"), block_characters, build_index)

    def search_all_blocks(texts: Texts) -> pa.StructArray:
        chunks = [Words.of(chunk, NOT_ALPHANUMERIC) for chunk in texts.chunks()]
        return reduce(
            _merge_matches,
            (pa.concat_arrays(map(block.search, chunks)) for block in blocks),
        )

    def search(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            map(search_all_blocks, Texts.of(column).chunks(SCAN_BATCH_BYTES))
        )

    matches_df = pack_documents(
        documents, F.arrow_udf(search, MATCH_SCHEMA)("text").alias("found")
    )
    return matches_df.select(DOCUMENT_COLUMN, "found.*")


def _merge_matches(*findings: pa.StructArray) -> pa.StructArray:
    """Merge the match results from multiple blocks for the same texts."""

    def union_field(name: str) -> pa.ListArray:
        arrays = [matches.field(name) for matches in findings]
        pairs = [
            pa.table({"text": arr.value_parent_indices(), name: arr.flatten()})
            for arr in arrays
        ]
        distinct = (
            pa.concat_tables(pairs)
            .group_by(["text", name], use_threads=False)
            .aggregate([])
        )
        doc_indices, values = distinct.sort_by(
            [("text", "ascending"), (name, "ascending")]
        ).columns
        return list_array(
            doc_indices.to_numpy(), values.combine_chunks(), len(findings[0])
        )

    merged_fields = {name: union_field(name) for name in ("hit_words", "item_ids")}
    return struct_array(n_words=findings[0].field("n_words"), **merged_fields)


class BenchmarkIndex:
    """An inverted index from distinct n-gram patterns to the benchmark items containing them.

    Each pattern includes its surrounding spaces, so it matches whole words only.
    """

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.of(Texts.of(items["text"].combine_chunks()), NOT_ALPHANUMERIC)
        text_bytes = words.texts.data.tobytes()
        row_indices, starts, ends = words.windows(window_words)
        ngrams = pa.array(
            (text_bytes[start : end + 1] for start, end in zip(starts, ends)),
            pa.large_binary(),
        )
        pattern_ids = ngrams.dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(pattern_ids, return_index=True)
        self.patterns = PatternSet(
            text_bytes, starts[first_indices], ends[first_indices] + 1
        )

        item_ids = items["item_id"].to_pylist()
        unique_ids = sorted(set(item_ids) - {None})
        id_to_index = {item_id: index for index, item_id in enumerate(unique_ids)}
        item_indices = np.array(
            [id_to_index.get(item_id, -1) for item_id in item_ids], np.int64
        )[row_indices]
        item_pattern_ids, self.items = _distinct_pairs(
            pattern_ids[item_indices >= 0], item_indices[item_indices >= 0]
        )
        self.item_offsets = lengths_to_offsets(
            np.bincount(item_pattern_ids, minlength=len(first_indices))
        )
        self.ids = pa.array(unique_ids, pa.string())

    def search(self, words: Words) -> pa.StructArray:
        """Search for the indexed patterns and return one ``MATCH_SCHEMA`` struct per text."""
        match_starts, pattern_ids = self.patterns.find(words.texts.data)

        match_ends = (
            match_starts
            + self.patterns.ends[pattern_ids]
            - self.patterns.starts[pattern_ids]
            - 1
        )
        span_starts, span_ends = merge_ranges(
            *np.searchsorted(words.spaces, [match_starts, match_ends])
        )
        hit_indices = concat_ranges(span_starts, span_ends - span_starts)
        hit_doc_indices = words.texts.owners(words.spaces[hit_indices])

        doc_indices, pattern_ids = _distinct_pairs(
            words.texts.owners(match_starts), pattern_ids
        )
        items_per_pattern = (
            self.item_offsets[pattern_ids + 1] - self.item_offsets[pattern_ids]
        )
        item_indices = self.items[
            concat_ranges(self.item_offsets[pattern_ids], items_per_pattern)
        ]
        item_doc_indices, item_indices = _distinct_pairs(
            np.repeat(doc_indices, items_per_pattern), item_indices
        )
        return struct_array(
            n_words=words.counts,
            hit_words=list_array(
                hit_doc_indices,
                hit_indices - words.first[hit_doc_indices],
                len(words.texts),
            ),
            item_ids=list_array(
                item_doc_indices, self.ids.take(item_indices), len(words.texts)
            ),
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
