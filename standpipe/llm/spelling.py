"""Group likely misspellings in a corpus under their more frequent canonical spellings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.llm.permuterm import find_edit_neighbours
from standpipe.llm.rows import spill
from standpipe.operators.chains import resolve_chains
from standpipe.operators.joins import join_on
from standpipe.workspace import scratch_scope

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10


def word_occurrences(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    letter_pattern: str = LETTER_PATTERN,
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters.

    ``letter_pattern`` is a regex character class. Words are ASCII-lowercased. Null and empty texts
    yield no rows, and there is no limit on text length. Duplicate rows are counted each time,
    regardless of id, and extra columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    words_df = documents.select("doc_id", F.explode(matches).alias("word"))
    # lower() is much faster than translate() on ASCII, but would also lowercase non-ASCII letters.
    is_ascii = F.length("word") == F.octet_length("word")
    translated = F.translate("word", ascii_uppercase, ascii_lowercase)
    return words_df.withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(translated)
    )


def group_spellings(
    occurrences_df: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Map each word to its canonical spelling, returning one row per ``word``.

    ``occurrences_df`` has one row per occurrence of a ``word``, and ``n`` is their count. Only
    words with at least ``min_length`` code points and ``min_count`` occurrences are included.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is the neighbour count. The most frequent neighbour, with ties broken by code point
    order, becomes the word's ``form`` if its count ``form_n`` is at least ``dominance`` times
    ``n``; otherwise both columns are null. Following ``form`` links transitively gives the
    ``root``, which identifies the group.

    Null words and extra columns are ignored, and empty input yields no rows. Words may be any
    length: the cost is linear in word length, not quadratic.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    with scratch_scope() as scope:
        counts_df = occurrences_df.groupBy("word").agg(F.count("*").alias("n"))
        counts_df = spill(counts_df.filter(F.col("n") >= min_count)).filter(
            F.length("word") >= min_length
        )
        # Assign ids in rank order, so the neighbour with the minimum id is the best candidate.
        ranked_df = counts_df.orderBy(F.desc("n"), "word")
        words_df = spill(ranked_df.withColumn("id", F.monotonically_increasing_id()))

        candidates_df = words_df.select(
            F.col("id").alias("least"), F.struct("word", "n").alias("best")
        )
        neighbours_df = words_df.join(
            join_on(find_edit_neighbours(words_df), candidates_df, ["least"]),
            "id",
            "left",
        )
        dominant_form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
        forms_df = neighbours_df.select(
            "word",
            dominant_form["word"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            dominant_form["n"].alias("form_n"),
        )
        with scope.outside():
            forms_df = spill(forms_df)

    edges_df = forms_df.select(
        F.col("word").alias("node"), F.col("form").alias("next")
    ).dropna()
    roots_df = resolve_chains(edges_df).select(F.col("node").alias("word"), "end")
    return forms_df.join(roots_df, "word", "left").select(
        "word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n"
    )
