import re
from collections import Counter
from hashlib import sha256
from itertools import groupby
from unittest import mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.llm.prefix_free import PrefixFreeParser, sort_suffixes
from standpipe.llm.queries import suffix_array_dedup
from standpipe.llm.repeats import PIECE_COPIES, remove_repeats
from standpipe.llm.texts import Texts
from standpipe.workspace import stash
from tests.llm.support import (
    make_df,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.jobs import get_executed_plan


def remove_repeats_brute_force(rows, length):
    """Yield each row's ID, removed ranges and retained bytes by counting all sliding windows."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = [False] * len(text)
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        retained = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], retained


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_repeats(
        add_conflicting_columns(make_df(spark, rows)), length, **options
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    assert_same_rows(actual, remove_repeats_brute_force(rows, length))
    assert {(row.piece, row.spans, row["a.b"]) for row in result} == {("own",) * 3}


REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"abab", b"abcabcaab", b"a" * 9])
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY.map(b"".join), min_size=1, max_size=5).filter(
        any
    ),
    st.integers(1, 24),
    st.builds(PrefixFreeParser, st.integers(1, 5), st.integers(1, 6)),
)
def test_prefix_free_parsing_sorts_suffixes_lexicographically(texts, depth, parser):
    flat_texts = Texts.of(pa.array(texts))
    positions, same_as_next = sort_suffixes(flat_texts, depth, parser)
    start_ranges = [
        range(a, b - depth + 1)
        for a, b in zip(flat_texts.offsets, flat_texts.offsets[1:])
    ]
    assert sorted(positions) == [start for starts in start_ranges for start in starts]
    windows = [b"".join(texts)[start : start + depth] for start in positions]
    assert windows == sorted(windows)
    assert list(same_as_next) == [
        left == right for left, right in zip(windows, windows[1:])
    ]


def test_report_matches_brute_force(spark, corpus_dir):
    expected = []
    for doc_id, spans, retained in remove_repeats_brute_force(
        read_parquet_rows(corpus_dir, "documents", "doc_id", "text"), 200
    ):
        removed_bytes = sum(end - start for start, end in spans)
        digest = sha256(retained).hexdigest()
        expected.append(
            (doc_id, removed_bytes + len(retained), removed_bytes, len(spans), digest)
        )
    assert_same_rows(rows_of(suffix_array_dedup(spark, corpus_dir)), expected)


def test_match_requires_min_length_within_single_document(spark):
    long, short, split = (
        generate_text(seed, 80, "ka lo mi nu pe")[:200] for seed in range(3)
    )
    texts = [f"<{long}>", f"[{long}]", f"<{short[1:]}>", f"[{short[1:]}]"]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, split[:90], split[90:], split, "é" * 101])), 200
    )


def test_splitting_skewed_anchor_buckets_preserves_matches(spark, as_if_large):
    passage = generate_text(0, 12)
    rows = [
        (n, f"{generate_text(n % 17, 6)} {passage} {generate_text(n % 29, 6)}")
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark, rows, 40, parser=PrefixFreeParser(4, 5), bucket_pieces=2
    )


def test_finds_repeats_across_aggregated_and_unaggregated_pieces(spark, as_if_large):
    frequent_text = generate_text(1, 30)
    rare_text = generate_text(2, 30)
    texts = [
        *[frequent_text] * (PIECE_COPIES + 5),
        f"<{frequent_text[20:70]}>",
        rare_text,
        rare_text,
        generate_text(3, 30),
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 40, parser=PrefixFreeParser(4, 5)
    )


def test_phrase_join_does_not_shuffle_texts(spark, as_if_large):
    plans = []

    def record_plan_and_stash(df):
        plans.append(get_executed_plan(df))
        return stash(df)

    with mock.patch("standpipe.llm.rows.stash", record_plan_and_stash):
        remove_repeats(
            make_df(spark, [(n, generate_text(n % 5, 60)) for n in range(8)])
        )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plans[0])
    assert sorted(shuffle_keys) == ["block", "phrase"]
    assert not spark.catalog.listTables(pattern="spill_*")
