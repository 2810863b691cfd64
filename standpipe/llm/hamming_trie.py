"""Link 64-bit fingerprints within a Hamming distance using a self-join of binary tries.

A single trie of all fingerprints is too large for one task. If the bits are split into
``max_distance + 1`` blocks, the pigeonhole principle guarantees that near-duplicate fingerprints
match on at least one block. Fingerprints can therefore be partitioned by each block's value into
subtries that are joined independently. Oversized subtries are partitioned again on their free
bits. Because fingerprints are distinct, the number of free bits bounds the number of leaves.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.llm.components import union_sets
from standpipe.llm.rows import assign_batch_id, spill
from standpipe.llm.texts import run_start_mask
from standpipe.workspace import get_partition_count

BITS = 64
SUBTRIE_KEY = ["fixed", "path"]
BATCH_LEAVES = 1 << 14
FRONTIER_PAIRS = 1 << 16


def link_near_duplicates(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized, with a distinct ``fingerprint`` per row. Each self-join
    covers a subtrie of at most ``max_leaves`` leaves and returns at most one edge per leaf.
    """
    if not 0 <= max_distance < BITS or max_leaves < 1:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and trie_leaves positive"
        )

    def self_join_batch(batch: pa.Table) -> pa.Table:
        fixed_masks, paths, leaves = (
            batch[name].to_numpy() for name in (*SUBTRIE_KEY, "fingerprint")
        )
        order = np.lexsort((leaves.view(np.uint64), paths, fixed_masks))
        is_trie_start = run_start_mask(fixed_masks[order], paths[order])
        has_candidates = ~(is_trie_start & np.roll(is_trie_start, -1))
        leaves = leaves[order][has_candidates]
        is_trie_start = is_trie_start[has_candidates]
        roots = leaf_indices = np.arange(len(leaves))
        for left, right in find_close_leaf_pairs(
            leaves, np.flatnonzero(is_trie_start), max_distance
        ):
            roots = union_sets(roots, left, right)
        return pa.table(
            {
                "left": leaves[roots != leaf_indices],
                "right": leaves[roots[roots != leaf_indices]],
            }
        )

    leaves_df = _assign_subtries(fingerprints, max_distance + 1, max_leaves)
    estimated_leaves = fingerprints.count() * (max_distance + 1)
    return (
        leaves_df.withColumn(
            "batch",
            assign_batch_id(leaves_df, SUBTRIE_KEY, estimated_leaves, BATCH_LEAVES),
        )
        .repartition(get_partition_count(leaves_df.sparkSession), "batch")
        .groupBy("batch")
        .applyInArrow(self_join_batch, "left bigint, right bigint")
    )


def _assign_subtries(
    fingerprints: DataFrame, num_blocks: int, max_leaves: int
) -> DataFrame:
    """Assign fingerprints to subtries, keyed by bitmask (``fixed``) and masked value (``path``)."""
    # A subtrie with fewer free bits than blocks cannot be split further.
    max_leaves = max(max_leaves, 1 << (num_blocks - 1))
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("fixed")
    )
    masks, completed_dfs = [0], []
    while True:
        mask_pairs = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _extend_fixed_mask(mask, num_blocks)
        ]
        pairs_array = F.array(
            *(F.lit(list(pair)).cast("array<bigint>") for pair in mask_pairs)
        )
        matching_pairs = F.filter(pairs_array, lambda pair: pair[0] == F.col("fixed"))
        leaves_df = pending_df.select(
            "fingerprint", F.explode(matching_pairs).alias("pair")
        ).select(
            "fingerprint",
            F.col("pair")[1].alias("fixed"),
            F.col("pair")[1].bitwiseAND(F.col("fingerprint")).alias("path"),
        )
        oversized_df = spill(
            leaves_df.groupBy(*SUBTRIE_KEY).count().filter(F.col("count") > max_leaves)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, leaves_df)
        masks = oversized_df.agg(F.collect_set("fixed")).first()[0]
        completed_dfs.append(leaves_df.join(oversized_df, SUBTRIE_KEY, "left_anti"))
        pending_df = spill(leaves_df.join(oversized_df, SUBTRIE_KEY, "left_semi"))


def _extend_fixed_mask(fixed_mask: int, num_blocks: int) -> list[int]:
    """Return ``num_blocks`` signed masks, each adding one block of free bits to ``fixed_mask``."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << (BITS - 1))]
    free_bits = [value for value in bit_values if not fixed_mask & value]
    return [
        fixed_mask + sum(free_bits[block::num_blocks]) for block in range(num_blocks)
    ]


def find_close_leaf_pairs(
    leaves: np.ndarray, trie_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of leaves in the same trie within Hamming distance ``max_distance``.

    Each trie's leaves must be distinct and sorted as unsigned integers, so that a node is a
    contiguous range. Node pairs are traversed together, counting mismatched bits, and are pruned
    once the count exceeds ``max_distance``. A large frontier is halved and processed depth first.
    """
    if len(leaves) == 0:
        return
    bit_prefix_sums = np.zeros((BITS, len(leaves) + 1), np.int32)
    for level in range(BITS):
        bit_prefix_sums[level, 1:] = np.cumsum(leaves >> (BITS - 1 - level) & 1)

    def split_nodes(level: int, start: np.ndarray, end: np.ndarray) -> list[tuple]:
        split = end - (bit_prefix_sums[level, end] - bit_prefix_sums[level, start])
        return [(0, start, split), (1, split, end)]

    root_ranges = [trie_starts, np.append(trie_starts[1:], len(leaves))]
    stack = [(0, np.array([*root_ranges, *root_ranges, np.zeros_like(trie_starts)]))]
    while stack:
        level, pairs = stack.pop()
        if level == BITS:
            yield pairs[0], pairs[2]
        elif pairs.shape[1] > FRONTIER_PAIRS:
            stack += [(level, half) for half in np.array_split(pairs, 2, axis=1)]
        elif pairs.size:
            children = [
                [a_start, a_end, b_start, b_end, pairs[4] + (a_bit != b_bit)]
                for a_bit, a_start, a_end in split_nodes(level, pairs[0], pairs[1])
                for b_bit, b_start, b_end in split_nodes(level, pairs[2], pairs[3])
            ]
            a_start, a_end, b_start, b_end, distances = pairs = np.concatenate(
                children, axis=1
            )
            # The last condition drops symmetric duplicates and single leaves paired with themselves.
            is_valid = (a_start < a_end) & (b_start < b_end) & (a_start < b_end - 1)
            stack.append((level + 1, pairs[:, is_valid & (distances <= max_distance)]))
