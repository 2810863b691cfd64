from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from standpipe.llm.components import connected_components
from standpipe.llm.hamming_trie import find_close_leaf_pairs, link_near_duplicates
from standpipe.llm.queries import simhash_near_dedup
from standpipe.llm.simhash import drop_near_duplicates, simhash
from tests.llm.support import (
    make_df,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_groups(values, max_distance):
    groups = {value: {value} for value in values}
    for left, right in combinations(groups, 2):
        if distance(left, right) <= max_distance:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def test_report_matches_brute_force(spark, corpus_dir):
    rows = [
        (i, compute_reference_fingerprint(t))
        for i, t in read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    groups = compute_reference_groups([value for _, value in rows], 2)

    def get_min_doc_id(value):
        return min(
            (i for i, v in rows if v in groups[value] and i is not None), default=None
        )

    expected = [
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in rows
    ]
    assert_same_rows(rows_of(simhash_near_dedup(spark, corpus_dir)), expected)


def test_simhash_of_single_shingle_equals_shingle_hash(spark):
    hashes_match = simhash("text") == F.xxhash64(F.lit("Él dijo"))
    assert make_df(spark, [(1, " Él\tDIJO\n")]).select(hashes_match).first()[0]


SPARSE_FINGERPRINT_STRATEGY = st.sets(
    st.sampled_from([0, 1, 2, 20, 21, 40, 62, 63])
).map(lambda bits: sum(1 << bit for bit in bits))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sets(SPARSE_FINGERPRINT_STRATEGY, min_size=1), min_size=1, max_size=3),
    st.integers(0, 4),
)
def test_trie_join_finds_exactly_the_pairs_within_max_distance(tries, max_distance):
    leaves = [
        (trie_id, leaf) for trie_id, trie in enumerate(tries) for leaf in sorted(trie)
    ]
    values = np.array([leaf for _, leaf in leaves], np.uint64).view(np.int64)
    offsets = np.cumsum([0, *map(len, tries[:-1])])
    actual = [
        pair
        for pairs in find_close_leaf_pairs(values, offsets, max_distance)
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == [
        (i, j)
        for (i, (left_trie, left)), (j, (right_trie, right)) in combinations(
            enumerate(leaves), 2
        )
        if left_trie == right_trie and distance(left, right) <= max_distance
    ]


@pytest.mark.parametrize(("max_distance", "trie_leaves"), [(2, 12), (3, 1000)])
def test_splitting_dense_cluster_preserves_connectivity(
    spark, max_distance, trie_leaves
):
    rng = Random(0)
    values = {
        (0x5A5A5A5A5A5A5A5A ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
        - 2**63
        for flips in [1] * 12 + [2, 3, 4] * 60
    }
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    roots = connected_components(
        link_near_duplicates(fingerprints, max_distance, trie_leaves)
    )
    expected = {
        value: min(group)
        for value, group in compute_reference_groups(values, max_distance).items()
    }
    assert_same_rows(
        rows_of(roots), [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_long_chain_forms_single_component(spark):
    nodes = Random(0).sample(range(100), 100)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (200, 201), (7, 7)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 100)] + [(201, 200)]
    assert_same_rows(rows_of(connected_components(edges)), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 3000)
    other_text = generate_text(1, 50)
    rows = [
        (5, text),
        (3, text + " end"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (9, None),
        (8, ""),
    ]
    documents = add_conflicting_columns(
        make_df(spark, [*rows, (None, generate_text(2, 50))])
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(
        rows_of(deduplicated, "doc_id", "root"), [(i, "own") for i in (3, 7, 8, None)]
    )
