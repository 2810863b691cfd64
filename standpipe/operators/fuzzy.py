"""Exact similarity join for strings within edit distance 2, without a cross join.

Two such strings become equal after deleting up to two characters from each, so their deletion
variants can serve as join keys. Generating every variant would produce millions of keys for a long
string, but few are needed: the first edit is at the end of the common prefix, and the last is at
the start of the common suffix. Deletions are therefore limited to *branch positions*, where a
string diverges from another with the same prefix or suffix.

Keys omit at most two characters, so sharing a long prefix or footnote is not enough to form a
candidate pair. Hash collisions can only add candidates, and every candidate is verified.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standpipe.operators.joins import join_on, filter_by_keys
from standpipe.operators.reshape import unpivot_measures
from standpipe.workspace import materialize, get_partition_count

MAX_EDITS = 2


def find_fuzzy_matches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all ``left`` and ``right`` string pairs with a Levenshtein ``distance`` of at most 2.

    Both inputs need a ``text`` column. Nulls are dropped and each input is deduplicated, so every
    pair is returned once.
    """
    tagged_dfs = [
        df.select("text", F.lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    ]
    distinct_df = tagged_dfs[0].union(tagged_dfs[1]).dropna().distinct()
    derived_cols = {"id": F.xxhash64("text"), "length": F.length("text")}
    texts_df = materialize(distinct_df.withColumns(derived_cols))
    partitioned_df = _filter_by_length(texts_df).repartition(
        get_partition_count(texts_df.sparkSession), "id"
    )
    keys_df = _build_deletion_keys(
        partitioned_df.join(_find_branch_positions(partitioned_df), "id", "left")
    )

    def select_side(df: DataFrame, side: str, column: Column) -> DataFrame:
        side_df = df.filter(F.col("is_left") == (side == "left"))
        return side_df.select(F.col("id").alias(f"{side}_id"), column)

    pairs_df = join_on(
        select_side(keys_df, "left", F.col("key")),
        select_side(keys_df, "right", F.col("key")),
        ["key"],
    )
    pairs_df = pairs_df.drop("key").distinct()
    for side in ("left", "right"):
        pairs_df = join_on(
            pairs_df,
            select_side(texts_df, side, F.col("text").alias(side)),
            [f"{side}_id"],
        )
    distance = F.levenshtein("left", "right", MAX_EDITS).alias("distance")
    return pairs_df.select("left", "right", distance).filter(F.col("distance") >= 0)


def _filter_by_length(texts_df: DataFrame) -> DataFrame:
    """Keep strings whose length is within ``MAX_EDITS`` of a string on the other side."""
    length_range = F.sequence(F.col("length") - MAX_EDITS, F.col("length") + MAX_EDITS)
    lengths_df = texts_df.select("is_left", "length").distinct()
    allowed_df = lengths_df.withColumns(
        {"is_left": ~F.col("is_left"), "length": F.explode(length_range)}
    )
    return filter_by_keys(texts_df, allowed_df, ["is_left", "length"])


def _find_branch_positions(texts_df: DataFrame) -> DataFrame:
    """Return the 1-based prefix (``front``) and suffix (``back``) branch positions per text id."""
    directions = {"front": F.col("text"), "back": F.reverse("text")}
    length = F.col("length")
    prefix_len = F.col("shared")
    char = F.col("letter")
    position = F.when(F.col("view") == "front", prefix_len + 1).otherwise(
        length - prefix_len
    )
    # Append an end-of-string sentinel, which is treated as a separate character.
    chars = F.array_append(F.regexp_extract_all("word", F.lit("(?s)."), 0), "")
    # Hash prefixes cumulatively to keep the cost linear in the string length.
    prefix_window = Window.partitionBy("id", "is_left", "view").orderBy(prefix_len)
    prefix_hash = F.bit_xor(F.xxhash64(prefix_len, char)).over(
        prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefixes_df = (
        unpivot_measures(texts_df, "view", "word", directions)
        .select(
            "id",
            "is_left",
            "view",
            length,
            F.posexplode(chars).alias("shared", "letter"),
        )
        .select(
            "id",
            "is_left",
            "view",
            F.xxhash64("view", prefix_hash).alias("stem"),
            F.when(prefix_len < length, F.ascii(char)).otherwise(-1).alias("letter"),
            F.when(prefix_len < length, position).alias("position"),
        )
    )
    is_on_both_sides = F.min("is_left") != F.max("is_left")
    branches_df = (
        prefixes_df.groupBy("stem")
        .agg((is_on_both_sides & (F.min(char) != F.max(char))).alias("forks"))
        .filter("forks")
    )
    position_aggs = [
        F.collect_set(F.when(F.col("view") == direction, F.col("position"))).alias(
            direction
        )
        for direction in directions
    ]
    return (
        join_on(prefixes_df, branches_df, ["stem"], "left_semi")
        .groupBy("id")
        .agg(*position_aggs)
    )


def _build_deletion_keys(texts_df: DataFrame) -> DataFrame:
    """Build join keys by hashing each string without the characters at ``first`` and ``last``.

    A position just outside the string means no deletion. Two adjacent characters may also be
    deleted at a prefix branch position, because a two-character insertion can end anywhere in a
    repetitive string.
    """
    first = F.col("first")
    last = F.col("last")
    past_end = F.length("text") + 1
    first_positions = F.array_union(F.array(F.lit(0)), F.coalesce("front", F.array()))
    last_positions = F.array_union(
        F.array(past_end, F.when(first > 0, first + 1)), F.coalesce("back", F.array())
    )
    deletion_variant = F.concat(
        F.substr("text", F.lit(1), first - 1),
        F.substr("text", first + 1, last - first - 1),
        F.substr("text", last + 1),
    )
    return (
        texts_df.withColumn("first", F.explode(first_positions))
        .withColumn("last", F.explode(last_positions))
        .filter(last > first)
        .select("id", "is_left", F.xxhash64(deletion_variant).alias("key"))
    )
