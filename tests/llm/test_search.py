import math
import re
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.llm import k2_treap
from standpipe.llm.k2_treap import (
    K2Treap,
    QueryTerms,
    find_top_k_columns,
    compress_treap,
)
from standpipe.llm.queries import ranked_search
from standpipe.llm.search import ROW_SPACING, build_index, open_index, search
from tests.llm.conftest import BENCHMARK_SCHEMA
from tests.llm.support import (
    assert_matches_named_sql,
    make_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.faults import simulate_shuffle_loss
from tests.support.jobs import recorded_plans

GRID_STRATEGY = st.dictionaries(
    st.tuples(st.integers(0, 20), st.integers(0, 40)),
    st.sampled_from([0, 1, 2, 3, 70_000]),
    min_size=1,
)
QUERIES_STRATEGY = st.lists(
    st.dictionaries(st.integers(0, 20), st.integers(1, 3)), min_size=1, max_size=4
)


def make_treap(grid: dict) -> K2Treap:
    rows, columns = np.array(list(grid)).T
    return K2Treap.load(compress_treap(rows, columns, np.array(list(grid.values()))))


def score_brute_force(documents, queries, top_k: int) -> list[tuple]:
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    bags = [(doc_id, Counter(tokenize(text))) for doc_id, text, *_ in documents]
    num_docs = sum(bool(bag) for _, bag in bags)
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)

    def score_term(term, bag, length):
        idf = math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
        length_norm = 75 + 25 * length * num_docs // total_terms
        return idf * (10**9 * bag[term] // (1000 * bag[term] + 12 * length_norm))

    rows = []
    doc_stats = [(doc_id, bag, bag.total()) for doc_id, bag in bags]
    for item_id, text in set(queries):
        query_terms = tokenize(text)
        scores = [
            (i, sum(score_term(term, *stats) for term in query_terms))
            for i, *stats in doc_stats
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:top_k], 1)
            if hit[1]
        ]
    return rows


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(GRID_STRATEGY, QUERIES_STRATEGY, st.integers(1, 5), st.integers(1, 4))
def test_top_k_columns_match_brute_force(grid, queries, top_k, min_score):
    indexed_rows = {row for row, _ in grid}
    term_rows = [
        (n, *term) for n, query in enumerate(queries) for term in query.items()
    ]
    term_rows = [term for term in term_rows if term[1] in indexed_rows]
    terms = QueryTerms(*np.array(term_rows, np.int64).reshape(-1, 3).T)
    result = find_top_k_columns(
        make_treap(grid), terms, np.full(len(queries), min_score), top_k
    )

    expected = []
    for query_id, query in enumerate(queries):
        scores = [
            sum(w * grid.get((row, col), 0) for row, w in query.items())
            for col in range(41)
        ]
        top_columns = sorted(enumerate(scores), key=lambda column: -column[1])[:top_k]
        expected += [
            (query_id, column, score)
            for column, score in top_columns
            if score >= min_score
        ]
    assert list(zip(result.query, result.first, result.bound)) == expected


def test_treap_stores_one_node_per_point_averaging_under_four_bytes():
    rng = np.random.default_rng(0)
    rows, columns = np.divmod(rng.choice(1 << 20, 100_000, replace=False), 1 << 10)
    compressed = compress_treap(rows, columns, rng.integers(0, 50_000, len(rows)))
    assert sum(level["nodes"] for level in compressed["levels"]) == len(rows)
    buffers = [
        level[name]
        for level in compressed["levels"]
        for name in ("quadrants", "places", "drops")
    ]
    assert sum(map(len, buffers)) < 4 * len(rows)


@pytest.mark.parametrize(
    "query, best, unavoidable",
    # Cells wider than the row spacing contain both rows, so their bounds cannot prune anything.
    [
        ({0: 1, ROW_SPACING: 50}, [77, 2077, 4077], 20_000 / ROW_SPACING),
        ({0: 1}, [0, 1, 2], 0),
    ],
)
def test_bounds_and_tie_breaking_prune_most_columns(query, best, unavoidable):
    grid = {(0, column): 9 for column in range(20_000)}
    grid |= {(ROW_SPACING, column): 5 for column in range(77, 20_000, 2000)}
    terms = QueryTerms(*np.array([(0, *term) for term in query.items()]).T)
    with mock.patch.object(k2_treap, "_halves", wraps=k2_treap._halves) as split_spy:
        result = find_top_k_columns(make_treap(grid), terms, np.ones(1, np.int64), 3)
    assert result.first.tolist() == best
    assert (
        sum(len(call.args[3].query) for call in split_spy.call_args_list)
        < unavoidable + 400
    )


def test_report_matches_reference_sql(spark, corpus_dir):
    assert_matches_named_sql(
        ranked_search(spark, corpus_dir), corpus_dir, "ranked_search"
    )


@pytest.mark.parametrize(
    "segment_bytes, block_terms", [(1 << 20, 1 << 20), (1500, 300)]
)
def test_ranking_is_independent_of_segment_and_block_size(
    spark, tmp_path, segment_bytes, block_terms
):
    documents = make_edge_case_rows() + [
        (200 - n, generate_text(n % 40 if n % 3 else 0, 25)) for n in range(150)
    ]
    queries = [(n, generate_text(n, 6)) for n in range(12)]
    queries += [
        (1, generate_text(1, 6)),
        (2, "WORD, word; wo"),
        (None, "46 😀"),
        (20, generate_text(8, 900)),
    ]
    queries += [(21, None), (22, ""), (23, "?!"), (24, "unheard"), (25, "BÉ")]
    build_index(
        add_conflicting_columns(make_df(spark, documents)), str(tmp_path), segment_bytes
    )
    index = open_index(spark, str(tmp_path))
    result = search(
        index,
        add_conflicting_columns(make_df(spark, queries, BENCHMARK_SCHEMA)),
        7,
        block_terms,
    )
    assert_same_rows(result.collect(), score_brute_force(documents, queries, 7))
    simulate_shuffle_loss(spark)
    assert_same_rows(result.collect(), score_brute_force(documents, queries, 7))


def test_search_handles_string_ids_and_inputs_without_terms(spark):
    rows = [("b", "x"), ("a", "x"), ("c", "y")]
    documents = spark.createDataFrame(rows, "doc_id string, text string")
    queries = spark.createDataFrame([("q", "X")], "item_id string, text string")
    index = build_index(documents)
    assert sorted(rows_of(search(index, queries).drop("score"))) == [
        ("q", 1, "a"),
        ("q", 2, "b"),
    ]
    assert search(index, queries.limit(0)).isEmpty()
    assert search(
        build_index(make_df(spark, [(1, None), (2, "...")])), queries
    ).isEmpty()


def test_search_does_not_shuffle_texts_or_segments(spark, corpora):
    with recorded_plans() as plans:
        ranked_search(spark, corpora["typical"]).toArrow()
    assert not re.search("Cartesian|NestedLoop", "".join(plans[None]))
    input_plans = [
        plan.partition("MapInArrow")[2] for plan in plans[None] if "MapInArrow" in plan
    ]
    assert len(input_plans) == 2 and "Exchange" not in "".join(input_plans)
