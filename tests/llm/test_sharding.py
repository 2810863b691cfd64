from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from standpipe.llm.mixing import assign_cyclic_weights, mix_documents
from standpipe.llm.queries import shard_assignment
from standpipe.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of


def split_recursively(rows, max_bytes, prefix=""):
    """Shard (ID, hash bits, size) rows by hash prefix into (ID, size, shard, depth, shard size)."""
    total = sum(size for *_, size in rows)
    if total <= max_bytes or len(rows) == 1:
        return [
            (doc_id, size, f"s{prefix}", len(prefix), total) for doc_id, _, size in rows
        ]
    buckets = {
        bit: [row for row in rows if row[1].startswith(prefix + bit)] for bit in "01"
    }
    return [
        row
        for bit in "01"
        for row in split_recursively(buckets[bit], max_bytes, prefix + bit)
    ]


def test_only_oversized_buckets_split(spark, as_if_large):
    documents = make_df(
        spark, [(n, generate_text(n, 5 if n % 3 else 90 + n // 3)) for n in range(240)]
    )
    hashed = documents.selectExpr(
        "doc_id", "xxhash64(0, doc_id, text)", "octet_length(text)"
    )
    rows = [
        (doc_id, f"{row_hash % 2**64:064b}", size)
        for doc_id, row_hash, size in rows_of(hashed)
    ]
    sharded = assign_shards(documents, 1000).drop(
        "text", "lang", "source", "shard_order"
    )
    assert_same_rows(rows_of(sharded), split_recursively(rows, 1000))


def test_small_corpus_fits_in_single_shard(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    rows = [(doc_id, "", len((text or "").encode())) for doc_id, text in rows]
    assert_same_rows(
        rows_of(shard_assignment(spark, corpus_dir)), split_recursively(rows, 1 << 25)
    )


def test_report_splits_large_corpus_into_multiple_shards(spark, tmp_path):
    documents = spark.range(90).selectExpr(
        "id AS doc_id", "repeat('x', 1000000 + int(id)) AS text"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    hashed = documents.selectExpr(
        "doc_id", "xxhash64(0, doc_id, text)", "octet_length(text)"
    )
    rows = [
        (doc_id, f"{row_hash % 2**64:064b}", size)
        for doc_id, row_hash, size in rows_of(hashed)
    ]
    actual = rows_of(shard_assignment(spark, str(tmp_path)))
    assert_same_rows(actual, split_recursively(rows, 1 << 25))
    assert len({row[2] for row in actual}) >= 3


def test_mixture_shards_are_reproducible_shuffled_and_match_source_weights(
    spark, tmp_path
):
    documents = make_df(
        spark, [(n, generate_text(n, 10), "en", "aaaabc"[n % 6]) for n in range(3000)]
    )
    mixed = mix_documents(documents, assign_cyclic_weights(documents, (1, 2, 3)))

    def write_and_read(name: str, df, seed: int) -> list[list[tuple]]:
        write_shards(df, str(tmp_path / name), 40_000, seed)
        files = sorted((tmp_path / name).glob("shard=*/*.parquet"))
        return [rows_of(pq.read_table(file), "doc_id", "source") for file in files]

    shards = write_and_read("first", mixed, 1)
    assert (
        write_and_read("again", mixed.repartition(5), 1)
        == shards
        != write_and_read("reseeded", mixed, 2)
    )
    assert (
        sum(left == right for shard in shards for left, right in pairwise(shard)) < 10
    )
    shards_per_doc = Counter(
        row for shard in shards for row in set(shard) if row[1] == "c"
    )
    assert (
        len(shards) >= 5
        and sum(count > 1 for count in shards_per_doc.values()) > 0.9 * 500
    )
    for shard in shards:
        proportions = [
            sum(row[1] == source for row in shard) / len(shard) for source in "abc"
        ]
        assert proportions == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.08)


def test_duplicates_respect_size_limit_and_oversized_document_gets_own_shard(
    spark, as_if_large
):
    rows = make_edge_case_rows() + [(20, "x" * 400, None, None)] * 7
    sharded = assign_shards(
        add_conflicting_columns(make_df(spark, rows)), 1000
    ).collect()
    assert_same_rows(
        [(*row[:4], row.code) for row in sharded], [(*row, "own") for row in rows]
    )
    for shard, row_count in Counter(row.shard for row in sharded).items():
        sizes = [
            (row.n_bytes, row.shard_bytes) for row in sharded if row.shard == shard
        ]
        assert {total for _, total in sizes} == {sum(size for size, _ in sizes)}
        assert sizes[0][1] <= 1000 or row_count == 1


def test_write_shards_round_trip(spark, tmp_path):
    rows = [(n, generate_text(n, 20), "en", "web") for n in range(50)]
    result = write_shards(make_df(spark, rows), str(tmp_path / "shards"), 2000)
    assert_same_rows(rows_of(result, "doc_id", "text", "lang", "source"), rows)
    files = list((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert len(files) == result.select("shard").distinct().count() > 3
