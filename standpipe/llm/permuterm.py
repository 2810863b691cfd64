"""Search for words at edit distance 1 using a permuterm index of sorted word rotations.

Each word is given a terminator and rotated so that each character comes last once: ``cart$`` gives
``art$c``, ``rt$ca``, ``t$car`` and so on. The rotations that extend a prefix by one character form
its *range*: for ``t$ca`` these might be ``t$car`` and ``t$cas``. Their words differ only in that
character. If the prefix is itself a rotation, here of ``cat``, its word is the result of deleting
the character. Every neighbour therefore shares a range, so no pairwise comparison is needed.

A range has at most one rotation per character of the alphabet, however similar the words are.
Rotations can therefore be partitioned by range before sorting, with no skew from hot keys.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERMINATOR = "$"
# Materialising a word's rotations is quadratic in its length, so longer prefixes are hashed.
MAX_LITERAL_PREFIX_LENGTH = 64
DIGEST_BYTES = 16
ROWS_PER_BATCH = 50_000

# ``cut`` is the terminator's position, which distinguishes it from a literal "$" in a word.
RANGE_KEY = ("prefix", "cut")
ROTATION_SCHEMA = "id bigint, prefix binary, cut int, edited string, doubled boolean"
ROTATION_TYPES = (pa.int64(), pa.binary(), pa.int32(), pa.string(), pa.bool_())


def generate_rotations(words: DataFrame) -> DataFrame:
    """Return every rotation of each ``word`` with its ``id``, once for each range it belongs to.

    One row uses the full rotation as ``prefix`` and has a null ``edited``; this is the range's
    head. Unless the rotation ends in the terminator, a second row moves its last character from
    ``prefix`` to ``edited``. ``doubled`` is true if that character repeats the previous one, in
    which case deleting either gives the same word.
    """
    length = F.col("length")
    start = F.col("start")
    n_skipped = F.col("skips")
    words = words.select("id", "word", F.length("word").alias("length"))
    prefix_length = length + 1 - n_skipped
    prefix = F.substr(F.concat_ws(TERMINATOR, "word", "word"), start + 1, prefix_length)
    char, prev_char = (
        F.substr("word", position, F.lit(1)) for position in (start, start - 1)
    )
    literal_rotations = (
        words.filter(length <= MAX_LITERAL_PREFIX_LENGTH)
        .withColumn("skips", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter((prefix_length <= MAX_LITERAL_PREFIX_LENGTH) & (n_skipped <= length))
        .withColumn("start", F.explode(F.sequence(n_skipped, length)))
        .select(
            "id",
            prefix.cast("binary").alias("prefix"),
            (length - start).alias("cut"),
            F.when(n_skipped == 1, char).alias("edited"),
            ((start > 1) & (char == prev_char)).alias("doubled"),
        )
    )
    column_names = literal_rotations.columns

    def generate_hashed_rotations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        long_words = (row for batch in batches for row in batch.to_pylist())
        rows = (
            rotation
            for row in long_words
            for rotation in _hash_long_rotations(row["id"], row["word"])
        )
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch_rows), ROTATION_TYPES)), column_names
            )

    hashed_rotations = words.filter(length >= MAX_LITERAL_PREFIX_LENGTH).mapInArrow(
        generate_hashed_rotations, ROTATION_SCHEMA
    )
    return literal_rotations.union(hashed_rotations)


def find_edit_neighbours(words: DataFrame) -> DataFrame:
    """Return the count (``n_near``) and minimum id (``least``) of each word's one-edit neighbours.

    ``words`` must have a distinct ``word`` for each ``id``. Words without neighbours are omitted.
    An edit inserts, deletes or substitutes one code point. Each range is aggregated in a single
    scan, without generating pairs.
    """
    range_window = Window.partitionBy(*RANGE_KEY).orderBy("edited")
    range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_id = F.col("id")
    is_edited = F.col("edited").isNotNull()
    not_doubled = ~F.col("doubled")
    aggregates = {
        "members": F.count("edited"),
        "insertions": F.count_if(is_edited & not_doubled),
        "first": F.min(F.when(is_edited, word_id)),
        "head": F.min(F.when(~is_edited, word_id)),
    }
    second_min_id = F.min(
        F.when(is_edited & (word_id != F.col("first")), word_id)
    ).over(range_window)
    has_head = F.col("head").isNotNull()

    substitutions_and_deletion = (
        F.col("members") - 1 + (has_head & not_doubled).cast("int")
    )
    n_neighbours = F.when(is_edited, substitutions_and_deletion).otherwise(
        F.col("insertions")
    )
    min_other_id = F.when(word_id == F.col("first"), second_min_id).otherwise(
        F.col("first")
    )
    min_neighbour_id = F.least(min_other_id, F.when(is_edited, F.col("head")))
    return (
        generate_rotations(words)
        .withColumns(
            {
                name: aggregate.over(range_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.col("members") + has_head.cast("int") > 1)
        .select("id", n_neighbours.alias("n_near"), min_neighbour_id.alias("least"))
        .groupBy("id")
        .agg(F.sum("n_near").alias("n_near"), F.min("least").alias("least"))
    )


def _hash_long_rotations(word_id: int, word: str) -> Iterator[tuple]:
    """Yield the ``generate_rotations`` rows whose prefix is too long to store literally.

    The text on each side of the terminator is replaced by its digest. ``cut`` is negative so that
    these keys never collide with literal prefixes.
    """
    prefix_digests = _prefix_digests(word)
    suffix_digests = _prefix_digests(reversed(word))
    for start in range(len(word) + 1):
        suffix_length = len(word) - start
        yield word_id, suffix_digests[suffix_length] + prefix_digests[
            start
        ], -1 - suffix_length, None, False
        if start and len(word) > MAX_LITERAL_PREFIX_LENGTH:
            is_doubled = start > 1 and word[start - 1] == word[start - 2]
            yield word_id, suffix_digests[suffix_length] + prefix_digests[
                start - 1
            ], -1 - suffix_length, word[start - 1], is_doubled


def _prefix_digests(chars: Iterable[str]) -> list[bytes]:
    hasher = hashlib.sha256()
    digests = [hasher.digest()[:DIGEST_BYTES]]
    for char in chars:
        hasher.update(char.encode())
        digests.append(hasher.digest()[:DIGEST_BYTES])
    return digests
