import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from standpipe.operators.chains import resolve_chains
from standpipe.operators.fuzzy import find_fuzzy_matches
from standpipe.operators.joins import join_on, filter_by_keys, recode
from standpipe.operators.knapsack import choose_within_budget
from standpipe.operators.neighbours import find_nearest_neighbours
from standpipe.operators.ordering import (
    SLICE_COLUMN,
    SlicedOrder,
    WindowOrder,
    partition_into_slices,
)
from standpipe.operators.reshape import collect_bounded, expand_by_dimension
from standpipe.operators.series import mean_change, collect_points, with_lag_changes
from standpipe.operators.skew import Salting, split_hot_groups
from standpipe.workspace import materialize
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, rows_of
from tests.support.faults import simulate_shuffle_loss
from tests.support.naive_search import edit_distance, find_nearest_peers


def test_recode_preserves_unmapped_codes(spark):
    df = make_df(spark, [("a",), ("b",), ("c",), (None,)], "name string")
    labels = make_df(spark, [("a", "b"), ("b", None)], "code string, label string")
    assert_same_rows(
        rows_of(recode(df, "name", labels)), [("b",), ("b",), ("c",), (None,)]
    )
    assert_same_rows(
        rows_of(recode(df, "name", labels, listed_only=True)), [("b",), ("b",)]
    )


def test_duplicate_filter_keys_do_not_duplicate_rows(spark):
    df = make_df(spark, [("a",), ("a",), ("b",)], "name string")
    assert rows_of(filter_by_keys(df, df.filter("name = 'a'"), ["name"])) == [
        ("a",),
        ("a",),
    ]


@pytest.mark.parametrize("inline_limit", [2, 10])
def test_expand_by_dimension_is_complete_above_and_below_inline_limit(
    spark, inline_limit
):
    years = make_df(spark, [(1,), (2,), (2,), (3,), (None,)], "year int")
    result = expand_by_dimension(spark.range(2), years, inline_limit)
    assert_same_rows(rows_of(result), itertools.product([0, 1], [1, 2, 3, None]))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 ids"):
        collect_bounded(spark.range(4), "ids", limit=3)


def test_mean_change_matches_average_of_lag_changes(spark):
    rng = random.Random(1)
    points = [
        (k, year, rng.random())
        for k in range(9)
        for year in rng.sample(range(30), k + 1)
    ]
    df = make_df(spark, points, "key int, year int, value double")
    actual = df.groupBy("key").agg(mean_change(collect_points("value")))
    expected = with_lag_changes(df, ["key"]).groupBy("key").avg("step")
    assert_same_rows(rows_of(actual), rows_of(expected))


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_order_matches_window_order(spark, as_if_large, keys):
    rng = random.Random(2)
    names = ["hot"] * 6 + ["a", "z", None]
    values = [None, None, 1, 2, 7, -3]
    data = [(rng.choice(names), n, rng.choice(values)) for n in range(150)]

    def apply_window_ops(order: WindowOrder):
        value = F.col("value")
        return (
            make_df(spark, data, "key string, n int, value int")
            .transform(order.running, "total", value)
            .transform(order.running, "record", value, F.max, inclusive=False)
            .transform(order.numbered, "number")
            .transform(order.previous, "before", value)
            .transform(order.following, "after", value)
            .transform(order.overall, "size", F.count("*"))
        )

    sliced, windowed = (
        apply_window_ops(cls(keys, ["n"])) for cls in (SlicedOrder, WindowOrder)
    )
    assert sliced.dtypes == windowed.dtypes
    assert_same_rows(rows_of(sliced), rows_of(windowed))


def test_hot_key_is_distributed_across_all_slices(spark, as_if_large):
    df = spark.range(8000).withColumn("key", F.lit("hot"))
    sizes = rows_of(
        partition_into_slices(df, ["key", "id"]).groupBy(SLICE_COLUMN).count(), "count"
    )
    assert len(sizes) == 8 and max(sizes) < (2000,)


def test_row_numbers_are_stable_after_executor_loss(spark, as_if_large):
    numbered = SlicedOrder([], ["id"]).numbered(
        spark.range(1, 20_001).repartition(5), "number"
    )
    counts_df = numbered.select(
        F.count("*"), F.count_if(F.col("id") != F.col("number"))
    )
    for _ in range(2):
        simulate_shuffle_loss(spark)
        assert counts_df.collect() == [(20_000, 0)]


def test_only_hot_groups_are_split_off(spark, as_if_large):
    df = make_df(spark, zip(["a", "a", None, None, None, "b"]), "key string")
    regular_df, hot_df = split_hot_groups(df, ["key"])
    assert_same_rows(rows_of(regular_df), zip("aab"))
    assert rows_of(hot_df) == [(None,)] * 3
    assert split_hot_groups(regular_df, ["key"])[1] is None


def test_resolve_chains_handles_long_chains_cycles_and_paths_into_cycles(spark):
    chain = [(f"n{n}", f"n{n + 1}") for n in range(40)]
    cyclic = [("a", "b"), ("b", "c"), ("c", "a"), ("way in", "a")]
    terminating = [("end", None), ("x", "end")]
    edges_df = make_df(spark, chain + cyclic + terminating, "node string, next string")
    expected = [(f"n{n}", "n40", 40 - n) for n in range(40)]
    expected += [(node, None, None) for node, _ in cyclic] + [
        ("end", "end", 0),
        ("x", "end", 1),
    ]
    assert_same_rows(rows_of(resolve_chains(edges_df)), expected)


@pytest.mark.parametrize("alphabet, length", [("ab", 7), ("aé😀 ", 12), ("ab", 60)])
def test_fuzzy_match_finds_all_pairs_within_two_edits(spark, alphabet, length):
    rng = random.Random(length)

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    right = {
        "".join(rng.choices(alphabet, k=rng.randint(0, length))) for _ in range(120)
    }
    left = {add_typos(word) for word in sorted(right)}
    distances = [(a, b, edit_distance(a, b)) for a in left for b in right]
    input_dfs = [make_df(spark, zip(words), "text string") for words in (left, right)]
    matches = find_fuzzy_matches(*input_dfs)
    assert_same_rows(rows_of(matches), [pair for pair in distances if pair[2] <= 2])


def test_fuzzy_match_does_not_truncate_long_strings(spark):
    long_text = "".join(random.Random(1).choices("abc😀\n", k=32_000))
    left = make_df(spark, [(long_text,), (long_text * 2,), ("Arden",)], "text string")
    right = make_df(spark, [(long_text[:-1] + "!",), ("Ardn",)], "text string")
    matches = find_fuzzy_matches(left, right)
    assert_same_rows(
        rows_of(matches, "left", "distance"), [(long_text, 1), ("Arden", 1)]
    )


def test_nearest_neighbours_are_exact(spark, as_if_large):
    rng = np.random.default_rng(3)
    uniform = rng.uniform(0, 100, (150, 4))
    clustered = 50 + rng.normal(0, 1e-4, (100, 4))
    grid_aligned = rng.integers(0, 3, (100, 4)) * 50.0
    identical = np.full((120, 4), 100.0)
    positions = np.vstack([uniform, clustered, grid_aligned, identical]).tolist()
    points = [("many", f"p{n}", position) for n, position in enumerate(positions)]
    points += [
        ("few", "a", [0.0] * 4),
        ("few", "b", [100.0] * 4),
        ("alone", "a", [1.0] * 4),
    ]
    df = make_df(spark, points, "key string, name string, position array<double>")
    neighbours = find_nearest_neighbours(df, ["key"], count=5, dimensions=4, extent=100)
    assert_same_rows(rows_of(neighbours), find_nearest_peers(points, 5))


@pytest.mark.parametrize(
    "value_of, budget",
    [
        (lambda cost, rng: rng.uniform(0.1, 9), 150),
        (lambda cost, rng: 2.0 * cost, 150),
        (lambda cost, rng: math.sqrt(cost), 5000),
        (lambda cost, rng: 1.0, 0),
    ],
    ids=["mixed", "all tied", "ample budget", "no budget"],
)
def test_knapsack_selection_is_within_one_option_of_optimal(spark, value_of, budget):
    rng = random.Random(4)
    costs = [
        (key, n, rng.randint(1, 12)) for key in range(60) for n in range(1 + key % 5)
    ]
    options = [(key, n, float(cost), value_of(cost, rng)) for key, n, cost in costs]

    best = np.zeros(budget + 1)
    for _, group in itertools.groupby(options, lambda option: option[0]):
        prev_best = best.copy()
        for _, _, cost, value in group:
            best[int(cost) :] = np.maximum(
                best[int(cost) :], prev_best[: -int(cost)] + value
            )

    df = materialize(
        make_df(spark, options, "key int, n int, cost double, value double")
    )
    selected = rows_of(choose_within_budget(df, ["key"], "cost", "value", budget))
    assert set(selected) <= set(options)
    assert len({option[0] for option in selected}) == len(selected)
    assert sum(option[2] for option in selected) <= budget
    assert sum(option[3] for option in selected) >= best[-1] - max(
        option[3] for option in options
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, as_if_large, how
):
    left = spark.range(4000).selectExpr("id", "if(id % 8 = 0, id % 200, null) AS key")
    right = make_df(
        spark, [(None, "hot"), (None, "again"), (8, "rare")], "key bigint, label string"
    )
    salting = Salting.measure(left, ["key"])
    joined = salting.join(left, right, F.hash("id"), how)
    assert salting.salts.count() == 1 and Salting.measure(left, ["id"]).salts is None
    assert_same_rows(rows_of(joined), rows_of(join_on(left, right, ["key"], how)))
    partition_sizes = joined.groupBy(F.spark_partition_id().alias("task")).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 7000 / 2
