from collections import Counter, defaultdict
from functools import cache
from math import log10
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from standpipe.llm import ppm
from standpipe.llm.lm_scoring import (
    DEFAULT_ORDER,
    score_documents,
    train_language_model,
)
from standpipe.llm.queries import language_model_scoring
from tests.llm.support import (
    make_df,
    make_edge_case_rows,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of

END_SYMBOL = 256


def split_words(text):
    return (text or "").encode().lower().split()


def get_context_symbol_pairs(text, order):
    symbols = (*[END_SYMBOL] * order, *b" ".join(split_words(text)), END_SYMBOL)
    return [(symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))]


def build_reference_scorer(training_texts, order):
    """Build a textbook PPM scorer that backs off through the orders with explicit exclusions."""
    context_counts = defaultdict(Counter)
    ngram_counts = Counter(
        pair
        for text in training_texts
        for pair in get_context_symbol_pairs(text, order)
    )
    for (context, symbol), count in ngram_counts.items():
        for start in range(order + 1):
            context_counts[context[start:]][symbol] += count
    token_counts = Counter(
        token for text in training_texts for token in [*split_words(text), END_SYMBOL]
    )
    total = token_counts.total()

    @cache
    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            seen = context_counts.get(context[start:])
            if seen:
                denominator = sum(
                    n for other, n in seen.items() if other not in excluded
                ) + len(seen)
                if symbol in seen:
                    return escape_prob * seen[symbol] / denominator
                escape_prob *= len(seen) / denominator
                excluded |= seen.keys()
        return escape_prob / (257 - len(excluded))

    def score(text):
        counts = [token_counts[token] for token in [*split_words(text), END_SYMBOL]]
        unigram_log_prob = sum(
            log10((count + 1) / (total + len(token_counts) + 1)) for count in counts
        )
        ppm_log_prob = sum(
            log10(compute_probability(*pair))
            for pair in get_context_symbol_pairs(text, order)
        )
        return (
            len(counts),
            sum(count > 0 for count in counts),
            total,
            unigram_log_prob,
            ppm_log_prob,
        )

    return score


def test_report_matches_brute_force(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    rows = [
        (i, i is not None and crc32(str(i).encode()) % 7 == 2, text) for i, text in rows
    ]
    score = build_reference_scorer(
        [text for _, held_out, text in rows if not held_out], DEFAULT_ORDER
    )
    result = language_model_scoring(spark, corpus_dir).drop(
        "n_symbols", "bits_per_symbol"
    )
    assert_same_rows(
        rows_of(result), [(i, held_out, *score(text)) for i, held_out, text in rows]
    )


@pytest.mark.parametrize(
    ("order", "head_items", "trained"), [(1, 0, 6), (5, 40, 6), (2, 40, 0)]
)
def test_scores_are_independent_of_head_tail_split(spark, order, head_items, trained):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 5000]
    model = train_language_model(
        add_conflicting_columns(make_df(spark, rows[:trained])), order
    )
    result = score_documents(
        add_conflicting_columns(make_df(spark, rows)), model, head_items
    )
    score = build_reference_scorer([row[1] for row in rows[:trained]], order)
    actual = rows_of(result.drop("n_symbols", "bits_per_symbol"))
    assert_same_rows(actual, [(row[0], *score(row[1])) for row in rows])


def test_symbol_probabilities_sum_to_one_per_context(spark):
    model = train_language_model(make_df(spark, [(1, "abracadabra"), (2, "a cab")]), 2)
    contexts = [
        (1 << 9 | first) << 9 | second for first, second in (b"ab", b"ra", b"za", b"zz")
    ]
    ngrams = [
        (context << 9 | symbol,)
        for context in contexts
        for symbol in range(ppm.ALPHABET_SIZE)
    ]
    predictions = ppm.predict(
        spark.createDataFrame(ngrams, "gram bigint"), model.trie, 2
    )
    totals = predictions.groupBy(F.shiftright("gram", 9)).agg(
        F.sum(10 ** F.col("log_probability"))
    )
    assert_same_rows(rows_of(totals), [(context, 1.0) for context in contexts])
