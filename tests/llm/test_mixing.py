from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from standpipe.llm.apportionment import apportion, apportion_sainte_lague
from standpipe.llm.mixing import (
    MAX_BLOCK_WORDS,
    Recipe,
    assign_cyclic_weights,
    mix_documents,
    plan_mixture,
)
from standpipe.llm.queries import source_mixing
from tests.llm.support import (
    make_df,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows, rows_of


def compute_reference_targets(sizes):
    """Compute weighted targets, capping each at 3x its source size and redistributing the excess."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle([1, 2, 3])))
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: Fraction(remaining * w, uncapped_weight)
            for s, w in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_report_meets_source_targets(spark, corpus_dir):
    documents = read_parquet_rows(corpus_dir, "documents", "doc_id", "text", "source")
    documents = [
        (i, len((text or "").encode().split()), source) for i, text, source in documents
    ]
    sizes = Counter()
    for _, size, source in documents:
        sizes[source] += size
    targets = compute_reference_targets(sizes)

    result = source_mixing(spark, corpus_dir).toArrow()
    assert_same_rows(
        rows_of(result, "doc_id", "size", "source_size", "target"),
        [
            (i, size, sizes[source], float(targets[source]))
            for i, size, source in documents
        ],
    )
    sampled_words = Counter()
    for source, size, word_count in rows_of(result, "source", "size", "taken"):
        assert 0 <= word_count <= 3 * size
        sampled_words[source] += word_count
    assert all(
        abs(sampled_words[source] - targets[source]) <= MAX_BLOCK_WORDS
        for source in sizes
    )


@pytest.mark.parametrize(
    "votes",
    [[53000, 24000, 23000, 0], [5, 5, 5, 15], [1000] + [3] * 25, [0.25, 0.5, 7.75]],
)
def test_sainte_lague_allocates_seats_by_highest_quotient(spark, votes):
    seat_counts, expected = [0] * len(votes), {}
    for seat in range(230):
        winner = max(
            range(len(votes)),
            key=lambda p: Fraction(votes[p]) / (2 * seat_counts[p] + 1),
        )
        expected.setdefault((seat // 50, winner), [seat_counts[winner], 0])[1] += 1
        seat_counts[winner] += 1
    parties = spark.createDataFrame(
        list(enumerate(map(float, votes))), "party int, votes double"
    )
    actual = rows_of(apportion_sainte_lague(parties, 230, 50))
    assert_same_rows(actual, [(*key, *seats) for key, seats in expected.items()])


def test_seats_over_limit_are_reallocated_by_next_highest_quotient(spark):
    parties = [(0, 100.0, 3), (1, 10.0, 12), (2, 4.0, 50), (3, 3.0, 50), (4, 0.0, 50)]
    seat_counts = Counter()
    for _ in range(40):
        quotients = {
            n: votes / (2 * seat_counts[n] + 1)
            for n, votes, limit in parties
            if seat_counts[n] < limit
        }
        seat_counts[max(quotients, key=quotients.get)] += 1
    result = apportion(
        spark.createDataFrame(parties, "party int, votes double, limit bigint"), 40
    )
    assert dict(rows_of(result)) == seat_counts and (
        seat_counts[0],
        seat_counts[1],
    ) == (3, 12)


@pytest.mark.parametrize("sizes", [[10] * 600, [1 + n * n % 97 for n in range(300)]])
def test_small_sources_are_within_two_words_of_target(spark, sizes):
    documents = make_df(
        spark,
        [(n, generate_text(n, size), None, str(n)) for n, size in enumerate(sizes)],
    )
    mixture = plan_mixture(documents, assign_cyclic_weights(documents, (1, 2, 3)))
    shares = mixture.shares.collect()
    assert sum(row.taken for row in shares) == sum(sizes)
    assert all(
        abs(row.taken - row.target) < 2 and row.taken <= 3 * row.size for row in shares
    )
    assert "quotas" not in vars(mixture)


def test_block_sampling_depends_on_seed_not_partitioning(spark):
    documents = make_df(
        spark, [(n, generate_text(n, 10), None, "ab"[n % 2]) for n in range(80)]
    )
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")

    def get_sampled_word_counts(df, seed):
        mixture = plan_mixture(
            df, weights, Recipe(block_words=10, shard_blocks=40, seed=seed)
        )
        expected_quotas = [
            (0, "a", 0, 10),
            (0, "b", 0, 30),
            (1, "a", 10, 10),
            (1, "b", 30, 30),
        ]
        assert_same_rows(rows_of(mixture.quotas), expected_quotas)
        return dict(rows_of(mixture.shares, "doc_id", "taken"))

    assert (
        get_sampled_word_counts(documents.repartition(5), 1)
        == get_sampled_word_counts(documents, 1)
        != get_sampled_word_counts(documents, 2)
    )


def test_all_quota_blocks_have_equal_word_counts(spark):
    documents = make_df(
        spark,
        [(n, generate_text(n, n), None, "b" if n % 3 else None) for n in range(40)],
    )
    weights = spark.createDataFrame([(None, 3), ("b", 1)], "source string, weight int")
    mixture = plan_mixture(documents, weights, Recipe(block_words=13, shard_blocks=8))
    block_sizes, usage_counts = Counter(), Counter()
    for shard, source, block, doc_id, start, word_count in rows_of(mixture.contents()):
        block_sizes[shard, source, block] += word_count
        usage_counts.update(
            (doc_id, position) for position in range(start, start + word_count)
        )
    assert block_sizes == {
        (shard, source, block): 13
        for shard, source, start, block_count in rows_of(mixture.quotas)
        for block in range(start, start + block_count)
    }
    assert len(block_sizes) == 60 and all(
        position < doc_id for doc_id, position in usage_counts
    )
    assert {
        count for (doc_id, _), count in usage_counts.items() if doc_id % 3 == 0
    } == {2, 3}


def test_mixing_preserves_whole_documents(spark):
    sources = ["big"] * 60 + ["small"] * 4 + [None] * 16 + ["unweighted"] * 20
    rows = [(n, generate_text(n, 10), None, source) for n, source in enumerate(sources)]
    documents = add_conflicting_columns(
        make_df(spark, [*rows, (100, None, None, "small")])
    )
    weights = [("big", 1), ("small", 9), (None, 1), ("absent", 5)]
    weights = spark.createDataFrame(weights, "source string, weight int")
    mixed = mix_documents(documents, weights, Recipe(block_words=4))
    assert mixed.columns == documents.columns
    copy_counts = Counter(rows_of(mixed, "doc_id", "text", "lang", "source"))
    assert copy_counts.keys() <= set(rows)
    assert Counter((row[3], count) for row, count in copy_counts.items()) == {
        ("big", 1): 44,
        ("small", 3): 4,
        (None, 3): 12,
        (None, 2): 4,
    }
