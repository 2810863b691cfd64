"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.llm.components import connected_components
from standpipe.llm.hamming_trie import link_near_duplicates
from standpipe.llm.rows import ROW_KEY_COLUMNS, select_one_per_key, row_key, spill
from standpipe.llm.texts import Texts, Words, make_text_udf
from standpipe.operators.joins import join_on

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TRIE_LEAVES = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint fingerprint from the bits set in over half of a text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces.
    Repeated shingles count each time. A shorter text forms a single shingle, and a text that is
    null or has no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: Texts) -> pa.Array:
        words = Words.of(texts)
        text_indices, left_spaces, right_spaces = words.windows(shingle_words)
        data = words.texts.data.tobytes()
        hash_fn = xxhash.xxh64_intdigest
        shingle_spans = zip((left_spaces + 1).tolist(), right_spaces.tolist())
        hashes = np.array(
            [hash_fn(data[start:end], HASH_SEED) for start, end in shingle_spans], "<u8"
        )

        # Derive bit counts from per-byte histograms, which takes 8 passes instead of 64.
        byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
        histograms = (
            np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        )
        bit_counts = np.hstack([histogram @ byte_bits for histogram in histograms])
        majority_bits = (
            2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
        )
        return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))

    return make_text_udf(compute_fingerprints, "bigint")(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_leaves: int = TRIE_LEAVES,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and near-duplicate ``component_id`` of each row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. Each connected component is identified by its minimum ``doc_id``. The search
    is exact; ``trie_leaves`` only limits the work per task.

    Texts that are null or have no words get fingerprint zero and are linked like any other.
    Duplicate rows are preserved. Rows are linked by text only, never by matching ids.
    ``component_id`` is null only if every ``doc_id`` in the component is null. Extra columns are
    ignored, and empty input yields no rows. Each text is loaded in full, so task memory grows with
    text length.
    """
    fingerprints_df, groups_df = _group(
        documents, shingle_words, max_distance, trie_leaves
    )
    components_df = join_on(groups_df, _select_representatives(groups_df), ["root"])
    components_df = components_df.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return fingerprints_df.join(components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_leaves: int = TRIE_LEAVES,
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicate_groups`` component, by minimum id.

    Ties are broken by the other column values, never by row order or partitioning.
    """
    fingerprints_df, groups_df = _group(
        documents, shingle_words, max_distance, trie_leaves
    )
    return select_one_per_key(
        documents,
        _select_representatives(groups_df).select("leader.*"),
        fingerprints_df,
    )


def _group(
    documents: DataFrame, shingle_words: int, max_distance: int, trie_leaves: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and the ``first`` row and ``root`` per distinct fingerprint."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = spill(documents.select("doc_id", *row_key(), fingerprint))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY_COLUMNS)
    distinct_df = spill(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots_df = connected_components(
        link_near_duplicates(distinct_df, max_distance, trie_leaves)
    )
    groups_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprints_df, groups_df.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _select_representatives(groups_df: DataFrame) -> DataFrame:
    return groups_df.groupBy("root").agg(F.min("first").alias("leader"))
