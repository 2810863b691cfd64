"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

A symbol is coded in the longest observed context. A context with ``n`` observations of ``d``
distinct symbols assigns probability ``c / (n + d)`` to a symbol seen ``c`` times, and escapes to
the next shorter context with probability ``d / (n + d)``. After an escape, the symbols seen in the
longer context are excluded from the counts. Escaping from the empty context falls back to a
uniform distribution over the remaining symbols.

An n-gram (``gram``) is a context and its next symbol, packed into one integer: a leading 1 bit,
then nine bits per symbol. The alphabet is the 256 byte values plus a boundary symbol that marks
the start and end of a text.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standpipe.llm.texts import Words, lengths_to_offsets

SYMBOL_BITS = 9
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257
MAX_ORDER = 5


def extract_ngrams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams of all texts, and each text's offset into that array.

    A text is encoded as its words joined by single spaces, followed by an end marker.
    """
    first_indices = words.texts.offsets[:-1]
    last_indices = words.texts.offsets[1:] - 1
    symbols = words.texts.data.astype(np.int16)
    symbols[first_indices] = symbols[last_indices] = BOUNDARY_SYMBOL
    # A text's leading space provides one symbol of initial context, unless it is also the end.
    padding = order - (first_indices < last_indices)
    symbols = np.insert(symbols, np.repeat(first_indices, padding), BOUNDARY_SYMBOL)

    ngrams = np.ones(len(symbols), np.int64)
    for lag in range(order, -1, -1):
        ngrams <<= SYMBOL_BITS
        ngrams |= np.roll(symbols, lag)
    lengths = words.texts.lengths + padding
    context_only_indices = lengths_to_offsets(lengths)[:-1, None] + np.arange(order)
    return np.delete(ngrams, context_only_indices.ravel()), lengths_to_offsets(
        lengths - order
    )


def build_context_trie(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Build a trie with one node per observed ``context`` of up to ``order`` symbols.

    ``ngram_counts`` has ``gram`` and ``count`` columns. In the result, ``symbols`` maps each symbol
    seen after the context to its ``count`` and ``log_probability``. A context's symbols are a
    subset of its parent's, so the exclusions after an escape depend only on that context. This lets
    ``escape`` combine the escape probability with the parent's renormalisation. All logarithms are
    base 10.
    """
    ngrams = ngram_counts.select(
        F.explode(_suffixes("gram", order)).alias("gram"), "count"
    )
    edges = ngrams.groupBy("gram").agg(F.sum("count").alias("count"))
    parent_count = F.sum("count").over(
        Window.partitionBy(_drop_first_symbol("gram", order + 1))
    )
    nodes = (
        edges.withColumn("in_parent", parent_count)
        .groupBy(F.shiftright("gram", SYMBOL_BITS).alias("context"))
        .agg(
            F.count("*").alias("distinct"),
            (F.sum("count") + F.count("*")).alias("mass"),
            F.sum("in_parent").alias("excluded"),
            F.collect_list(F.struct(_last_symbol("gram"), "count")).alias("counts"),
        )
    )
    parents = nodes.select(
        F.col("context").alias("parent"), F.col("mass").alias("parent_mass")
    )
    renorm_factor = F.coalesce(
        F.col("parent_mass") / (F.col("parent_mass") - F.col("excluded")),
        1 / F.greatest(ALPHABET_SIZE - F.col("distinct"), F.lit(1)),
    )

    def build_symbol_stats(_: Column, count: Column) -> Column:
        log_prob = F.log10(count / F.col("mass"))
        return F.struct(count.alias("count"), log_prob.alias("log_probability"))

    return nodes.join(
        parents, _drop_first_symbol("context", order) == F.col("parent"), "left"
    ).select(
        "context",
        F.transform_values(F.map_from_entries("counts"), build_symbol_stats).alias(
            "symbols"
        ),
        F.log10(F.col("distinct") / F.col("mass") * renorm_factor).alias("escape"),
    )


def get_observed_ngrams(trie: DataFrame, order: int) -> DataFrame:
    """Return the ``gram``, ``count`` and ``log_probability`` of each observed full-order n-gram."""
    leaf_nodes = trie.filter(F.col("context") >= 1 << SYMBOL_BITS * order)
    edges = leaf_nodes.select("context", F.explode("symbols").alias("symbol", "seen"))
    ngram = F.shiftleft("context", SYMBOL_BITS) + F.col("symbol")
    return edges.select(ngram.alias("gram"), "seen.*")


def predict(ngrams: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Return the ``log_probability`` of each distinct ``gram``, summing escape and symbol terms."""
    backoff_steps = ngrams.select(
        "gram", F.explode(_suffixes("gram", order)).alias("suffix")
    )
    backoff_steps = backoff_steps.join(
        trie, F.shiftright("suffix", SYMBOL_BITS) == F.col("context"), "left"
    )
    step_log_prob = F.try_element_at("symbols", _last_symbol("gram"))["log_probability"]
    escape_log_prob = F.sum(F.when(step_log_prob.isNull(), F.col("escape")))
    symbol_log_prob = F.max_by(
        step_log_prob, F.when(step_log_prob.isNotNull(), F.col("suffix"))
    )
    uniform_log_prob = F.log10(F.lit(1 / ALPHABET_SIZE))
    log_prob = F.coalesce(
        escape_log_prob + symbol_log_prob,
        escape_log_prob,
        symbol_log_prob,
        uniform_log_prob,
    )
    return backoff_steps.groupBy("gram").agg(log_prob.alias("log_probability"))


def _last_symbol(ngram_col: str) -> Column:
    return F.col(ngram_col).bitwiseAND((1 << SYMBOL_BITS) - 1).cast("int")


def _packed_suffix(packed_col: str, length: int) -> Column:
    sentinel_bit = 1 << SYMBOL_BITS * length
    return F.col(packed_col).bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _suffixes(ngram_col: str, order: int) -> Column:
    return F.array(
        *(_packed_suffix(ngram_col, length + 1) for length in range(order + 1))
    )


def _drop_first_symbol(packed_col: str, max_length: int) -> Column:
    """Drop the first symbol of a packed sequence, returning null if the sequence is empty."""
    suffix = F.lit(None).cast("bigint")
    for length in range(1, max_length + 1):
        has_min_length = F.col(packed_col) >= 1 << SYMBOL_BITS * length
        suffix = F.when(
            has_min_length, _packed_suffix(packed_col, length - 1)
        ).otherwise(suffix)
    return suffix
