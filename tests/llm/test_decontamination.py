import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.llm.decontamination import drop_contaminated, find_contamination
from standpipe.llm.queries import benchmark_decontamination
from standpipe.llm.texts import sliding_uint64, lengths_to_offsets
from standpipe.llm.wu_manber import PatternSet
from tests.llm.conftest import BENCHMARK_SCHEMA
from tests.llm.support import (
    assert_matches_named_sql,
    make_df,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.jobs import get_executed_plan

ITEMS = [
    (10, "one two three four"),
    (9, "Two three FOUR"),
    (2, "été"),
    (None, "x y"),
    (4, "?!"),
]
DOCUMENTS = [
    (1, "zero ONE-two, three... four five"),
    (2, "one two"),
    (3, "three four one two threefold"),
    (4, "ÉTÉ été_été"),
    (4, "ÉTÉ été_été"),
    (None, "x y"),
    (6, None),
]


def make_pattern_set(patterns):
    offsets = lengths_to_offsets([len(pattern) for pattern in patterns])
    return PatternSet(b"".join(patterns), offsets[:-1], offsets[1:])


BYTE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"ab" * 20, b"a" * 130]), min_size=1
)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(BYTE_CHUNKS_STRATEGY.map(b"".join), max_size=12, unique=True),
    BYTE_CHUNKS_STRATEGY.map(b"".join),
)
def test_search_finds_every_occurrence(patterns, text):
    matches = make_pattern_set(patterns).find(np.frombuffer(text, np.uint8))
    assert sorted(zip(*matches)) == [
        (start, pattern_id)
        for start in range(len(text))
        for pattern_id, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]


def test_shared_prefix_does_not_require_comparing_all_patterns(monkeypatch):
    prefix = (
        b"which of the following statements about the passage above is true of case "
    )
    patterns = make_pattern_set(
        [prefix + str(number).encode() for number in range(5000)]
    )
    compared_ids, get_pattern = [], patterns.pattern
    monkeypatch.setattr(
        patterns, "pattern", lambda n: compared_ids.append(n) or get_pattern(n)
    )
    matches = patterns.find(
        np.frombuffer(b"so " + prefix + b"1234? " + prefix + b"x", np.uint8)
    )
    assert sorted(zip(*matches)) == [(3, 1), (3, 12), (3, 123), (3, 1234)]
    assert len(compared_ids) < 200


def test_shift_table_skips_most_non_matching_text():
    (table,) = make_pattern_set(
        [generate_text(seed, 12).encode() for seed in range(50)]
    ).tables
    text = np.frombuffer(generate_text(99, 5000).encode(), np.uint8)
    assert len(table.stops(sliding_uint64(text), len(text))) < len(text) / 100


def test_long_pattern_does_not_inflate_max_length_of_other_buckets():
    (table,) = make_pattern_set([b"a" * 40, b"b" * 100_000]).tables
    text = np.frombuffer(b"a" * 50, np.uint8)
    assert {
        max_length
        for _, max_length, _ in table.candidates(sliding_uint64(text), len(text))
    } == {40}


def test_report_matches_python_reference(spark, corpus_dir):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in read_parquet_rows(corpus_dir, "benchmark"):
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - 9, bool(item_tokens))):
            ngram_index.setdefault(item_tokens[start : start + 10], set()).add(item_id)
    expected = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in read_parquet_rows(corpus_dir, "documents", "doc_id", "text"):
        tokens = tokenize(text)
        ngrams = [
            (start, tokens[start : start + n])
            for n in ngram_sizes
            for start in range(len(tokens))
        ]
        hits = {
            start + n
            for start, ngram in ngrams
            if ngram in ngram_index
            for n in range(len(ngram))
        }
        item_ids = sorted(
            {
                str(i)
                for _, ngram in ngrams
                for i in ngram_index.get(ngram, ())
                if i is not None
            }
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, len(tokens), len(hits), len(item_ids), digest, bool(hits))
        )
    assert_same_rows(rows_of(benchmark_decontamination(spark, corpus_dir)), expected)


def test_report_matches_sql_reference(spark, corpus_dir):
    result_df = benchmark_decontamination(spark, corpus_dir)
    assert_matches_named_sql(result_df, corpus_dir, "benchmark_decontamination")


@pytest.mark.parametrize("block_characters", [1000, 16])
def test_matched_words_and_items_are_independent_of_block_size(spark, block_characters):
    documents_df = add_conflicting_columns(make_df(spark, DOCUMENTS))
    benchmark_df = make_df(spark, ITEMS, BENCHMARK_SCHEMA)
    result_df = find_contamination(documents_df, benchmark_df, 3, block_characters)
    assert_same_rows(
        rows_of(
            result_df,
            "doc_id",
            "n_words",
            "hit_words",
            "item_ids",
            "contaminated",
            "found",
        ),
        [
            (1, 6, [1, 2, 3, 4], ["10", "9"], True, "own"),
            (2, 2, [], [], False, "own"),
            (3, 5, [], [], False, "own"),
            (4, 3, [1, 2], ["2"], True, "own"),
            (4, 3, [1, 2], ["2"], True, "own"),
            (None, 2, [0, 1], [], True, "own"),
            (6, 0, [], [], False, "own"),
        ],
    )
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
    clean_df = drop_contaminated(documents_df, benchmark_df, 3, block_characters)
    assert_same_rows(
        rows_of(clean_df), rows_of(documents_df.filter("doc_id in (2, 3, 6)"))
    )


def test_empty_benchmark_drops_no_rows(spark):
    assert (
        drop_contaminated(
            make_df(spark, DOCUMENTS), make_df(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 7
    )
