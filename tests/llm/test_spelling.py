from collections import Counter
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from standpipe.llm.permuterm import (
    RANGE_KEY,
    MAX_LITERAL_PREFIX_LENGTH,
    find_edit_neighbours,
    generate_rotations,
)
from standpipe.llm.spelling import group_spellings, word_occurrences
from standpipe.llm.tables import read_corpus_table
from standpipe.sql import expand_subqueries
from tests.llm.support import assert_matches_sql_text, make_df, add_conflicting_columns
from tests.support.compare import assert_same_rows, rows_of
from tests.support.naive_search import edit_distance


def numbered(spark, words):
    return spark.createDataFrame(list(enumerate(words)), "id bigint, word string")


def are_one_edit_apart(left: str, right: str) -> bool:
    common_len = len(commonprefix([left, right]))
    left = left[common_len:][::-1]
    right = right[common_len:][::-1]
    common_len = len(commonprefix([left, right]))
    return (
        max(len(left), len(right)) <= common_len + 1
        and edit_distance(left[common_len:], right[common_len:]) == 1
    )


def test_edit_neighbours_match_brute_force(spark, as_if_large):
    rng, alphabet = Random(3), "ab$😀"
    words = {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(400)}
    # Generate edit chains that cross the length threshold at which rotations are hashed.
    for _ in range(10):
        word = "".join(rng.choices(alphabet, k=MAX_LITERAL_PREFIX_LENGTH))
        for _ in range(30):
            position = rng.choice([0, 1, 30, len(word) - 1, len(word)])
            insertion = rng.choice(["", "", *alphabet])
            word = word[:position] + insertion + word[position + rng.randrange(2) :]
            words.add(word)
    words = sorted(words)
    neighbours = [
        [n for n, other in enumerate(words) if are_one_edit_apart(word, other)]
        for word in words
    ]
    expected = [(n, len(ids), ids[0]) for n, ids in enumerate(neighbours) if ids]
    assert_same_rows(rows_of(find_edit_neighbours(numbered(spark, words))), expected)


def test_range_and_rotation_sizes_are_bounded_for_shared_prefixes_and_long_words(spark):
    words = [f"international{n:04d}" for n in range(3000)] + [
        "a" * 30_000,
        "a" * 30_001,
    ]
    rotations = generate_rotations(numbered(spark, words))
    assert rotations.groupBy(*RANGE_KEY).count().agg(F.max("count")).first()[0] == 10
    assert (
        rotations.agg(F.max(F.octet_length("prefix"))).first()[0]
        <= MAX_LITERAL_PREFIX_LENGTH
    )
    result = find_edit_neighbours(numbered(spark, words)).filter(
        "id in (0, 3000, 3001)"
    )
    assert_same_rows(rows_of(result), [(0, 29, 1), (3000, 1, 3001), (3001, 1, 3000)])


def test_variants_resolve_to_root_through_dominant_spellings(spark):
    # The misspellings are intentional test data.
    counts = {
        "separate": 200,
        "seperate": 20,
        "seperat": 2,
        "separatte": 21,
        "separete": 1,
    }
    counts |= {
        "bétterly": 30,
        "butterly": 30,
        "btterly": 3,
        "utterl": 900,
        "lonesome": 2,
        None: 5,
    }
    occurrences = spark.createDataFrame(
        [(word,) for word in Counter(counts).elements()], "word string"
    )
    assert_same_rows(
        rows_of(
            group_spellings(
                occurrences.selectExpr("*", "1 AS n", "2 AS id", "3 AS form")
            )
        ),
        [
            ("separate", None, "separate", 200, 2, None),
            ("seperate", "separate", "separate", 20, 2, 200),
            ("seperat", "seperate", "separate", 2, 1, 20),
            ("separatte", None, "separatte", 21, 1, None),
            ("bétterly", None, "bétterly", 30, 2, None),
            ("butterly", None, "butterly", 30, 2, None),
            ("btterly", "butterly", "butterly", 3, 2, 30),
            ("lonesome", None, "lonesome", 2, 0, None),
        ],
    )
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(occurrences, dominance=1)


def test_tokenization_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [(1, "ÉCOLIERS, Shorty LONGEST2longer_straße×ÿ"), (None, "abcdefgœhij")]
    rows += [(3, None), (4, "")]
    result = word_occurrences(add_conflicting_columns(make_df(spark, [*rows, rows[1]])))
    expected = [
        (1, "Écoliers"),
        (1, "longest"),
        (1, "straße×ÿ"),
        *[(None, "abcdefg")] * 2,
    ]
    assert_same_rows(rows_of(result), expected)


def test_groups_match_reference_sql(spark, corpus_dir):
    groups = group_spellings(word_occurrences(read_corpus_table(spark, corpus_dir)))
    statement = expand_subqueries(
        "WITH occurrences AS ${word_occurrences} FROM ${spelling_groups}"
    )
    assert_matches_sql_text(groups, corpus_dir, statement)
