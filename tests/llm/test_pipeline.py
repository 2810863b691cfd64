import re
from collections import Counter

import pytest

import corpus_pipeline
from standpipe.llm import queries
from standpipe.llm.rows import split_by_bloom_filter
from tests.llm.support import (
    make_df,
    make_edge_case_rows,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.faults import simulate_shuffle_loss, list_scratch_files
from tests.support.jobs import get_executed_plan, recorded_plans

ALL_IDS = [row[0] for row in make_edge_case_rows()]
RETAINED_IDS = {
    "language_id": [1, 2, 6, 6, 6, None, None, -7, 8, 10, 11, 12],
    "simhash_near_dedup": [1, 2, 3, 6, 6, None, None, -7, 8, 9, 10, 11, 12],
    "benchmark_decontamination": [2, 3, 4, 5, 6, 6, 6, None, None, -7, 8, 11, 12, None],
    "sharding": ALL_IDS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, corpora, name, stage
):
    documents = add_conflicting_columns(make_df(spark, make_edge_case_rows()))
    result = stage(spark, documents, corpora["odd"]).toArrow()
    if name != "sharding":
        assert result.column_names == documents.columns
        assert set(rows_of(result)) <= set(rows_of(documents))
    if name in RETAINED_IDS:
        assert_same_rows(
            rows_of(result, "doc_id"), [(doc_id,) for doc_id in RETAINED_IDS[name]]
        )
    else:
        assert Counter(rows_of(result, "doc_id"))[(10,)] == 3


def test_near_dedup_is_independent_of_row_order(spark, corpora):
    rows = [(1, "one two three", "en", source) for source in ("web", "books", None)]
    for ordered_rows in (rows, rows[::-1]):
        documents = make_df(spark, ordered_rows).selectExpr("*", "map('a', 1) AS tags")
        deduplicated = corpus_pipeline.keep_one_of_near_copies(
            spark, documents, corpora["odd"]
        )
        assert rows_of(deduplicated, "doc_id", "source") == [(1, "books")]


def test_pipeline_applies_all_stages_end_to_end(spark, corpora, tmp_path):
    data_dir = corpora["typical"]
    corpus_pipeline.main([f"--data={data_dir}", f"--output={tmp_path / 'shards'}"])
    result = spark.read.parquet(str(tmp_path / "shards")).toArrow()
    documents = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    assert set(rows_of(result, "doc_id", "text")) < set(documents)
    assert result["shard"].null_count == 0

    copy_counts = Counter(result["doc_id"].to_pylist())
    canonical_ids = set(
        queries.simhash_near_dedup(spark, data_dir)
        .toArrow()["component_id"]
        .to_pylist()
    )
    contaminated = (
        queries.benchmark_decontamination(spark, data_dir)
        .where("contaminated")
        .toArrow()
    )
    assert len(contaminated) > 0 and copy_counts.keys() < canonical_ids - set(
        contaminated["doc_id"].to_pylist()
    )
    assert max(copy_counts.values()) == 3


def test_empty_corpus_returns_empty_result_and_cleans_up_intermediates(spark, corpora):
    files_before = list_scratch_files(spark)
    result = corpus_pipeline.run(spark, corpora["empty"])
    assert result.count() == 0 and "shard" in result.columns
    assert len({path.parent for path in list_scratch_files(spark) - files_before}) == 1


def test_bloom_filter_passes_most_unmatched_rows_without_shuffle(spark, as_if_large):
    unmatched, candidates = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10), ["id"]
    )
    assert (
        "Exchange hash" not in get_executed_plan(unmatched)
        and unmatched.where("id % 10 = 0").isEmpty()
    )
    assert 20_000 - unmatched.count() == candidates.count() < 2400


@pytest.mark.parametrize("query", [queries.source_mixing, queries.shard_assignment])
def test_mixing_and_sharding_avoid_python_udfs_and_cross_joins(spark, corpora, query):
    with recorded_plans() as plans:
        query(spark, corpora["odd"]).toArrow()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans[None])
    )


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.simhash_near_dedup])
def test_duplicate_groups_are_unchanged_after_shuffle_loss(
    spark, corpora, as_if_large, query
):
    result = query(spark, corpora["odd"])
    expected = result.collect()
    simulate_shuffle_loss(spark)
    assert_same_rows(result.collect(), expected)
