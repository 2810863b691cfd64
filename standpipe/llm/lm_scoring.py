"""Document scoring with count-based language models trained on a full corpus.

The main model uses prediction by partial matching (PPM); the baseline is a word unigram model with
add-one smoothing. Both score a text as a sum over its *items* (n-grams or words), and neither is
pruned. A bounded set of the most frequent items, the *head*, is looked up map-side. Only the
remaining rare items, the *tail*, are shuffled and joined to the model.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.llm import ppm
from standpipe.llm.rows import spill
from standpipe.llm.texts import (
    HASH_MULTIPLIER,
    Texts,
    Words,
    list_array,
    make_text_udf,
    span_hashes,
    struct_array,
)

DEFAULT_ORDER = 4
HEAD_ITEMS = 1 << 18
# Bytes of text counted per run, and the number of runs to buffer before merging their counts.
COUNT_BATCH_BYTES = 1 << 21
RUNS_PER_MERGE = 16

ItemExtractor = Callable[[Words], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A ``trie`` of byte contexts and a ``tokens`` table with the ``count`` of each ``item``.

    A token is a word with its leading space, or a single space marking the end of a text.
    """

    order: int
    trie: DataFrame
    tokens: DataFrame


def train_language_model(
    documents: DataFrame, order: int = DEFAULT_ORDER
) -> LanguageModel:
    """Train a model on all ``documents``, using contexts of up to ``order`` bytes.

    ASCII letters are lowercased, and whitespace between words is collapsed to one space. Null text
    is treated as empty, and duplicate rows are counted each time they occur.
    """
    if not 1 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 1 to {ppm.MAX_ORDER}")
    ngram_counts = _count_items(
        documents, partial(_extract_ngram_items, order=order), "bigint"
    )
    trie = spill(
        ppm.build_context_trie(ngram_counts.withColumnRenamed("item", "gram"), order)
    )
    return LanguageModel(
        order, trie, _count_items(documents, _extract_token_items, "binary")
    )


def score_documents(
    documents: DataFrame, model: LanguageModel, head_items: int = HEAD_ITEMS
) -> DataFrame:
    """Return the ``doc_id`` and likelihood scores of each document.

    ``score`` is the log10 probability of the ``n_symbols`` (bytes plus an end marker) under the PPM
    model, and ``bits_per_symbol`` is their mean code length. ``base_score`` is the log10
    probability of the ``n_tokens`` (words plus an end marker) under the baseline. ``n_known`` of
    those are in its vocabulary, and ``train_tokens`` is its training token count. Each task holds
    up to ``head_items`` items per model, which affects performance but not results.

    Null text is treated as empty, so only its end marker is scored. Duplicate rows and null ids
    each produce an output row. A model trained on no documents treats all symbols as equally
    likely. Extra columns are ignored. Long texts are not split, so task memory grows with text
    length. Empty input returns no rows.
    """
    ngram_values = spill(
        ppm.get_observed_ngrams(model.trie, model.order).toDF("item", "count", "value")
    )
    token_values = model.tokens.withColumn("value", F.log10(F.col("count") + 1))
    ngram_lookup = _FrequentItemLookup(
        ngram_values, head_items, partial(_extract_ngram_items, order=model.order)
    )
    token_lookup = _FrequentItemLookup(token_values, head_items, _extract_token_items)

    def look_up(texts: Texts) -> pa.Array:
        words = Words.of(texts)
        return struct_array(
            grams=ngram_lookup.look_up(words), tokens=token_lookup.look_up(words)
        )

    result_type = "struct<items: bigint, sum: double, tail: array<{}>>".format
    lookup_udf = make_text_udf(
        look_up, f"grams {result_type('bigint')}, tokens {result_type('binary')}"
    )
    head_scores = documents.select("doc_id", lookup_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    head_scores = spill(head_scores.withColumn("row", F.monotonically_increasing_id()))

    unseen_ngrams = (
        _explode_tail_items(head_scores, "grams")
        .select("item")
        .distinct()
        .join(ngram_values, "item", "left_anti")
    )
    backoff_values = ppm.predict(
        unseen_ngrams.toDF("gram"), model.trie, model.order
    ).toDF("item", "value")
    ngram_tails = _explode_tail_items(head_scores, "grams").join(
        ngram_values.drop("count").union(backoff_values), "item"
    )
    token_tails = _explode_tail_items(head_scores, "tokens").join(token_values, "item")
    tail_scores = (
        ngram_tails.select("row", F.col("value").alias("gram"))
        .unionByName(token_tails.select("row", F.col("value").alias("token")), True)
        .groupBy("row")
        .agg(F.sum("gram"), F.sum("token"), F.count("token"))
        .toDF("row", "gram", "token", "known")
    )

    def add_tail(head_total: Column, tail_col: str) -> Column:
        return head_total + F.coalesce(tail_col, F.lit(0))

    train_tokens, vocab_size = model.tokens.agg(F.sum("count"), F.count("*")).first()
    train_tokens = F.lit(train_tokens or 0).cast("bigint")
    n_tokens = F.col("tokens.items")
    n_symbols = F.col("grams.items")
    log_smoothed_total = F.log10(train_tokens + vocab_size + 1)
    base_score = add_tail(F.col("tokens.sum"), "token") - n_tokens * log_smoothed_total
    score = add_tail(F.col("grams.sum"), "gram")
    return head_scores.join(tail_scores, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        add_tail(n_tokens - F.size("tokens.tail"), "known").alias("n_known"),
        train_tokens.alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        n_symbols.alias("n_symbols"),
        (-score * F.log2(F.lit(10)) / n_symbols).alias("bits_per_symbol"),
    )


def _extract_ngram_items(words: Words, order: int) -> tuple[pa.Array, np.ndarray]:
    ngrams, offsets = ppm.extract_ngrams(words, order)
    return pa.array(ngrams), offsets


def _extract_token_items(words: Words) -> tuple[pa.Array, np.ndarray]:
    data = words.texts.data
    tokens = Texts(data, np.append(words.spaces, len(data)))
    return tokens.to_arrow().cast(pa.binary()), words.first


def _count_items(
    documents: DataFrame, extract_items: ItemExtractor, item_type: str
) -> DataFrame:
    """Return the ``count`` of each ``item``, pre-aggregating each batch before the shuffle."""

    def count_run(texts: Texts) -> tuple[pa.Array, np.ndarray]:
        items = pa.concat_arrays(
            [extract_items(Words.of(chunk))[0] for chunk in texts.chunks()]
        )
        if items.type == pa.int64():
            # Sorting integers is several times faster than hashing them.
            unique_items, counts = np.unique(items.to_numpy(), return_counts=True)
            return pa.array(unique_items), counts
        unique_items, counts = pc.value_counts(items).flatten()
        return unique_items, counts.to_numpy()

    def merge_counts(
        partial_counts: list[tuple[pa.Array, np.ndarray]],
    ) -> tuple[pa.Array, np.ndarray]:
        items, counts = zip(*partial_counts)
        encoded = pa.concat_arrays(items).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
        return encoded.dictionary, totals.astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = []
            for texts in Texts.of(batch["text"]).chunks(COUNT_BATCH_BYTES):
                partial_counts.append(count_run(texts))
                if len(partial_counts) > RUNS_PER_MERGE:
                    partial_counts = [merge_counts(partial_counts)]
            yield pa.record_batch(list(merge_counts(partial_counts)), ["item", "count"])

    texts = documents.select(F.col("text").alias("text"))
    counts = texts.mapInArrow(count_partition, f"item {item_type}, count bigint")
    return spill(counts.groupBy("item").agg(F.sum("count").alias("count")))


class _FrequentItemLookup:
    """An in-memory ``value`` lookup for up to ``size`` of a model's most frequent items.

    Items are sorted by hash code. A hash table of indices resolves nearly all of them in one probe.
    On a slot collision the more frequent item is stored, and the others fall back to binary search.
    """

    def __init__(self, values: DataFrame, size: int, extract_items: ItemExtractor):
        head = _select_frequent_items(values, size).toArrow()
        head = head.take(np.argsort(_hash_items(head["item"].combine_chunks())))
        self.itemise = extract_items
        self.items = head["item"].combine_chunks()
        self.values = head["value"].to_numpy()
        self.codes = _hash_items(self.items)
        self.bits = (2 * len(head) + 1).bit_length()
        self.places = np.zeros(1 << self.bits, np.int32)
        frequency_order = np.argsort(head["count"].to_numpy())
        self.places[self._slots(self.codes[frequency_order])] = frequency_order

    def look_up(self, words: Words) -> pa.Array:
        """Return each text's number of ``items``, ``sum`` of head values, and ``tail`` items."""
        items, offsets = self.itemise(words)
        values = np.zeros(len(items))
        tail_indices = np.arange(len(items))
        if len(self.items):
            hashes = _hash_items(items)
            head_indices = self.places[self._slots(hashes)].astype(np.intp)
            misses = np.flatnonzero(self.codes[head_indices] != hashes)
            head_indices[misses] = np.searchsorted(self.codes[:-1], hashes[misses])
            tail_indices = np.flatnonzero(
                pc.not_equal(self.items.take(head_indices), items)
            )
            values = self.values[head_indices]
            values[tail_indices] = 0
        text_indices = np.searchsorted(offsets, tail_indices, side="right") - 1
        return struct_array(
            items=np.diff(offsets),
            sum=np.add.reduceat(values, offsets[:-1]),
            tail=list_array(text_indices, items.take(tail_indices), len(offsets) - 1),
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(HASH_MULTIPLIER) >> np.uint64(64 - self.bits)).view(
            np.int64
        )


def _select_frequent_items(values: DataFrame, size: int) -> DataFrame:
    """Return at most ``size`` of the most frequent items, using a frequency threshold.

    The threshold comes from a log-scale histogram, because a top-k would send ``size`` rows per
    partition to a single task.
    """
    bucket = F.floor(16 * F.log2("count"))
    for cutoff, n_items in sorted(
        values.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        size -= n_items
        if size < 0:
            return values.filter(bucket > cutoff)
    return values


def _hash_items(items: pa.Array) -> np.ndarray:
    """Return a 64-bit hash code for each item. Collisions are rare but possible."""
    if items.type == pa.int64():
        return items.to_numpy().view(np.uint64)
    tokens = Texts.of(items)
    return span_hashes(tokens.data, tokens.offsets[:-1], tokens.offsets[1:])


def _explode_tail_items(head_scores: DataFrame, model_col: str) -> DataFrame:
    return head_scores.select("row", F.explode(f"{model_col}.tail").alias("item"))
