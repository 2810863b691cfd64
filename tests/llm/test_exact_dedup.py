import hashlib
from unittest import mock

from pyspark.sql import functions as F

from standpipe.llm import exact_dedup as grace
from standpipe.llm.queries import exact_dedup
from tests.llm.support import (
    assert_matches_named_sql,
    make_df,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of


def test_report_matches_sql_and_python_references(spark, corpus_dir):
    result_df = exact_dedup(spark, corpus_dir)
    groups = {}
    expected = []
    assert_matches_named_sql(result_df, corpus_dir, "exact_dedup")
    for doc_id, text in read_parquet_rows(corpus_dir, "documents", "doc_id", "text"):
        content = b"".join((text or "").encode().split())
        groups.setdefault(content, []).append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (member[2], min(members)[2], len(members), digest) for member in members
        ]
    assert_same_rows(rows_of(result_df.drop("kept")), expected)


def test_hash_table_resolves_collisions():
    table = grace.ContentHashTable()
    for member in range(300):
        table.add(63, str(member % 100).encode(), member)
    assert [entry.members for entry in table.entries] == [
        [n, n + 100, n + 200] for n in range(100)
    ]


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "ab"), (None, "a b"), (3, "a\tb"), (2, "ab\n"), (2, "ab\n"), (4, "a b")]
    documents_df = add_conflicting_columns(make_df(spark, [*rows, (5, None), (6, " ")]))
    deduplicated_df = grace.drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        rows_of(deduplicated_df, "doc_id", "content"),
        [(2, "own"), (4, "own"), (6, "own")],
    )


def test_recursive_partitioning_preserves_duplicate_groups(spark, as_if_large):
    canonical_ids = [0 if n % 3 == 0 else n % 60 for n in range(180)]
    documents_df = make_df(
        spark,
        [
            (n, generate_text(canonical_id, 30))
            for n, canonical_id in enumerate(canonical_ids)
        ],
    )
    groups_df = grace.exact_duplicate_groups(
        documents_df, bucket_bytes=5000, max_fan_out=3
    )
    assert_same_rows(
        rows_of(groups_df.drop("text_sha256")),
        [
            (n, canonical_id, canonical_ids.count(canonical_id), n == canonical_id)
            for n, canonical_id in enumerate(canonical_ids)
        ],
    )


def test_only_single_record_buckets_may_exceed_size_limit(spark):
    size = F.when(F.col("id") == 0, 9000).otherwise(500)
    records_df = spark.range(60).select(F.col("id").alias("code"), size.alias("size"))
    buckets = (
        grace._partition(records_df, 5000, 3)
        .groupBy("bucket")
        .agg(F.sum("size"), F.count("*"))
    )
    buckets = rows_of(buckets)
    assert all(size <= 5000 or count == 1 for _, size, count in buckets)
    assert sum(count for *_, count in buckets) == 60


def test_duplicates_of_hot_key_are_split_across_buckets(spark, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    texts = ["not found" if n % 3 else generate_text(n % 45, 5) for n in range(90)] + [
        "not  found"
    ]
    original_partition = grace._partition
    max_key_counts = []

    def spy_on_partition(records_df, *limits):
        max_key_counts.append(
            records_df.groupBy("code").count().agg(F.max("count")).first()[0]
        )
        return original_partition(records_df, *limits)

    with mock.patch.object(grace, "_partition", spy_on_partition):
        groups_df = grace.exact_duplicate_groups(
            make_df(spark, enumerate(texts)), heat_records=6
        )
    canonical_ids = [
        90 if text.startswith("not ") else n % 45 for n, text in enumerate(texts)
    ]
    assert_same_rows(
        rows_of(groups_df.drop("text_sha256")),
        [
            (n, canonical_id, canonical_ids.count(canonical_id), n == canonical_id)
            for n, canonical_id in enumerate(canonical_ids)
        ],
    )
    assert len(max_key_counts) == 3
    assert max(max_key_counts) <= 15
