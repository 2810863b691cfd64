"""Ranked lexical search: the exact best documents for each query, by BM25 in whole numbers.

The index is cut by document into *segments*. Each has a K2-treap over its grid of terms and
documents, whose values are *impacts*: what a term adds to a document's score per unit of weight.
Lengths and frequencies are those of the whole corpus, so no score depends on the segments. Neither
texts nor postings are shuffled: the queries go to the segments, in blocks, and only each segment's
best documents come back.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from standpipe import filesystem
from standpipe.llm.blocks import SharedBlocks, share_blocks
from standpipe.llm.k2_treap import (
    COMPRESSED_TREAP_TYPE,
    K2Treap,
    ColumnRanges,
    QueryTerms,
    find_top_k_columns,
    compress_treap,
)
from standpipe.llm.rows import spill
from standpipe.llm.texts import (
    NOT_ALPHANUMERIC,
    Texts,
    Words,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    make_text_udf,
    run_start_mask,
)
from standpipe.operators.joins import join_on
from standpipe.operators.ordering import top_per_key
from standpipe.workspace import store

DEFAULT_TOP_K = 20
SEGMENTS, DICTIONARY = "segments", "dictionary"

# BM25 k1 (in tenths) and b (in hundredths), and the fixed-point scales for weights and impacts.
SATURATION, LENGTH_SHARE = 12, 25
WEIGHT_SCALE, IMPACT_SCALE = 1_000, 1_000_000

SEGMENT_BYTES = 8 << 20
# Per-document overhead added to the text length when sizing segments.
DOCUMENT_BYTES = 32
# Terms occupy every 16th matrix row, so the smallest cells hold a single term and their maxima
# are tight enough upper bounds to prune entire document ranges.
ROW_SPACING = 16
BLOCK_TERMS = 1 << 18
# Queries are batched into one traversal until their terms have this many postings in the segment.
DESCENT_POSTINGS = 1 << 20


class SearchIndex(NamedTuple):
    """Two stored tables: ``segments``, and a ``dictionary`` of ``term``, ``df`` and ``weight``."""

    segments: DataFrame
    dictionary: DataFrame


def build_index(
    documents: DataFrame,
    index_dir: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> SearchIndex:
    """Index all terms, writing to a new ``index_dir`` if given or else to intermediate tables.

    Given N documents with at least one term and L terms in total, a term with document frequency df
    has weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. With term frequency tf in a document of n
    terms, its impact is ``10^9 tf div (1000 tf + 12 m)``, where ``m = 75 + (25 n N div L)``.

    Null and empty texts have no terms and do not affect the statistics. Each row is a document,
    even if it is a duplicate or its ``doc_id`` is null; other columns are ignored. Empty input
    produces an empty index. A text longer than ``segment_bytes`` is indexed in full by one task,
    which needs about 20 times the text's size in memory.
    """
    count_terms = make_text_udf(
        lambda texts: pa.array(_tokenize(texts).counts), "bigint"
    )
    doc_lengths = documents.select(count_terms("text").alias("n"))
    n_docs, total_terms = doc_lengths.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_docs in _split_into_segments(batches, segment_bytes):
            yield from _build_segment(
                segment_docs.sort_by("doc_id"), n_docs, total_terms
            )

    def write_table(rows: DataFrame, name: str) -> DataFrame:
        return (
            spill(rows)
            if index_dir is None
            else store(rows, filesystem.join(index_dir, name))
        )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    treap_type = from_arrow_type(COMPRESSED_TREAP_TYPE).simpleString()
    schema = f"doc_ids array<{id_type}>, terms array<binary>, dfs array<bigint>, treap {treap_type}"
    segments = write_table(
        documents.select("doc_id", "text").mapInArrow(index_partition, schema), SEGMENTS
    )

    idf = F.floor(WEIGHT_SCALE * F.ln((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    entries = segments.select(F.inline(F.arrays_zip("terms", "dfs")))
    doc_freqs = entries.groupBy(F.col("terms").alias("term")).agg(
        F.sum("dfs").alias("df")
    )
    return SearchIndex(
        segments, write_table(doc_freqs.withColumn("weight", idf), DICTIONARY)
    )


def open_index(spark: SparkSession, index_dir: str) -> SearchIndex:
    """Load the index that ``build_index`` wrote to ``index_dir``."""
    paths = [
        filesystem.escape_glob(filesystem.join(index_dir, name))
        for name in (SEGMENTS, DICTIONARY)
    ]
    return SearchIndex(*map(spark.read.parquet, paths))


def search(
    index: SearchIndex,
    items: DataFrame,
    results: int = DEFAULT_TOP_K,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``results`` documents for each query item.

    ``items`` must have ``item_id`` and ``text``; the output has ``item_id``, ``rank``, ``doc_id``
    and ``score``. The score is the sum of weight times impact over the item's terms, including
    repeats. Only positive scores are returned, with ties broken by ``doc_id``, nulls last.

    Items with null text or no indexed terms produce no rows. Duplicate items are deduplicated, but
    different texts with the same id, including a null id, are ranked separately.
    """
    if results < 1:
        raise ValueError("results must be positive")
    query_keys = ["item_id", "text_hash"]
    tokenize = make_text_udf(_extract_term_lists, "array<binary>")
    terms = (
        items.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            F.xxhash64("text").alias("text_hash"),
            tokenize("text").alias("terms"),
        )
        .select(*query_keys, F.explode("terms").alias("term"))
    )
    weighted_terms = join_on(
        terms.groupBy(*terms.columns).count(), index.dictionary, ["term"]
    )
    entry = F.struct("term", (F.col("weight") * F.col("count")).alias("weight"))
    queries = (
        weighted_terms.where("weight > 0")
        .groupBy(*query_keys)
        .agg(F.collect_list(entry).alias("terms"))
    )
    blocks = share_blocks(
        queries, F.size("terms"), block_terms, pa.Table.combine_chunks
    )

    item_type = items.schema["item_id"].dataType.simpleString()
    id_type = index.segments.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"item_id {item_type}, text_hash bigint, doc_id {id_type}, score bigint"
    hits = index.segments.mapInArrow(partial(_search_segments, blocks, results), schema)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = top_per_key(hits, query_keys, order, results, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")


def _tokenize(texts: Texts) -> Words:
    return Words.of(texts, NOT_ALPHANUMERIC)


def _extract_term_lists(texts: Texts) -> pa.Array:
    words = _tokenize(texts)
    terms = words.flat().to_arrow().cast(pa.binary())
    return list_array(lengths_to_parent_indices(words.counts), terms, len(texts))


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.Table]:
    def iter_segment_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            offsets = bytes_read + lengths_to_offsets(
                Texts.of(batch["text"]).lengths + DOCUMENT_BYTES
            )
            segment_ids = offsets[:-1] // segment_bytes
            bytes_read = offsets[-1]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(segment_ids)), len(batch)]
            ):
                yield segment_ids[start], batch[start:end]

    for _, parts in groupby(iter_segment_slices(), key=itemgetter(0)):
        yield pa.Table.from_batches(part for _, part in parts)


def _build_segment(
    documents: pa.Table, n_docs: int, total_terms: int
) -> Iterator[pa.RecordBatch]:
    """Build one segment from documents sorted by id. Yields nothing if they have no terms."""
    tokenized = map(_tokenize, Texts.of(documents["text"].combine_chunks()).chunks())
    counts, words = zip(
        *[(chunk.counts, chunk.flat().to_arrow()) for chunk in tokenized]
    )
    doc_lengths = np.concatenate(counts)
    encoded = pa.concat_arrays(words).dictionary_encode()
    if not len(encoded):
        return
    postings = encoded.indices.to_numpy().astype(
        np.int64
    ) << 32 | lengths_to_parent_indices(doc_lengths)
    postings, tf = np.unique(postings, return_counts=True)
    term_ids, columns = np.divmod(postings, 1 << 32)

    # Assign frequent terms to adjacent rows so that the cells for rare terms are mostly empty.
    doc_freqs = np.bincount(term_ids)
    by_frequency = np.argsort(-doc_freqs, kind="stable")
    rows = ROW_SPACING * np.argsort(by_frequency)[term_ids]

    scaled_lengths = np.array(
        [LENGTH_SHARE * n * n_docs // total_terms for n in doc_lengths.tolist()]
    )
    norms = SATURATION * (100 - LENGTH_SHARE + scaled_lengths)
    impacts = 1000 * IMPACT_SCALE * tf // (1000 * tf + norms[columns])
    arrays = {
        "doc_ids": documents["doc_id"].combine_chunks(),
        "terms": encoded.dictionary.take(by_frequency).cast(pa.binary()),
        "dfs": pa.array(doc_freqs[by_frequency]),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in arrays.items()
    }
    yield pa.record_batch(
        row
        | {
            "treap": pa.array(
                [compress_treap(rows, columns, impacts)], COMPRESSED_TREAP_TYPE
            )
        }
    )


def _search_segments(
    blocks: SharedBlocks[pa.Table], results: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's top hits, pruned by the top scores of earlier segments in the batch."""
    for segments in batches:
        for queries in blocks:
            top_scores = np.ones((len(queries), results), np.int64)
            for segment in segments.to_struct_array():
                for hits in _search_segment(
                    segment, queries, top_scores.min(axis=1), results
                ):
                    _update_top_scores(top_scores, hits)
                    hit_rows = queries.select(["item_id", "text_hash"]).take(hits.query)
                    doc_ids = segment["doc_ids"].values.take(hits.first)
                    hit_rows = hit_rows.append_column("doc_id", doc_ids)
                    yield from hit_rows.append_column(
                        "score", pa.array(hits.bound)
                    ).to_batches()


def _search_segment(
    segment: pa.StructScalar, queries: pa.Table, min_scores: np.ndarray, results: int
) -> Iterator[ColumnRanges]:
    """Search one segment in query batches of about ``DESCENT_POSTINGS`` postings each."""
    term_lists = queries["terms"].combine_chunks()
    entries = term_lists.flatten()
    term_ids = (
        pc.index_in(entries.field("term"), segment["terms"].values)
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(term_ids >= 0)
    query_indices = term_lists.value_parent_indices().to_numpy()[matched]
    term_ids = term_ids[matched]
    weights = entries.field("weight").to_numpy()[matched]

    # Add a fixed cost per term, since even rare terms traverse shared upper-level cells.
    query_costs = np.bincount(
        query_indices, segment["dfs"].values.to_numpy()[term_ids] + ROW_SPACING
    )
    batch_ids = (lengths_to_offsets(query_costs.astype(np.int64)) // DESCENT_POSTINGS)[
        query_indices
    ]
    treap = K2Treap.load(segment["treap"].as_py())
    for bounds in pairwise(
        [*np.flatnonzero(run_start_mask(batch_ids)), len(batch_ids)]
    ):
        batch = slice(*bounds)
        terms = QueryTerms(
            query_indices[batch],
            ROW_SPACING * term_ids[batch].astype(np.int64),
            weights[batch],
        )
        yield find_top_k_columns(treap, terms, min_scores, results)


def _update_top_scores(scores: np.ndarray, hits: ColumnRanges) -> None:
    """Merge ``hits``, which must be sorted by query, into each query's top-k scores in place."""
    queries, starts, inverse = np.unique(
        hits.query, return_index=True, return_inverse=True
    )
    new_scores = np.zeros_like(scores[queries])
    new_scores[inverse, np.arange(len(inverse)) - starts[inverse]] = hits.bound
    scores[queries] = np.sort(np.hstack([scores[queries], new_scores]))[
        :, scores.shape[1] :
    ]
