"""A K2-treap (Brisaboa et al., 2014) with top-k search over weighted column sums.

The treap is a quadtree over a sparse matrix. Each node stores the maximum point in its cell and
passes the remaining points to its four quadrants, so a node's value is an upper bound for its
subtree and every point is stored once. The layout is pointerless: nodes are stored in level order
with a four-bit mask of non-empty quadrants. Positions are relative to the node's cell and values
are delta-encoded against the parent, so both get smaller towards the leaves.

Positions are Morton (Z-order) codes, which interleave the row and column bits.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from standpipe.llm.texts import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)

LEVEL_TYPE = pa.struct(
    {
        "nodes": pa.int64(),
        "quadrants": pa.binary(),
        "places": pa.binary(),
        "drops": pa.binary(),
    }
)
COMPRESSED_TREAP_TYPE = pa.struct(
    {"height": pa.int64(), "top": pa.int64(), "levels": pa.list_(LEVEL_TYPE)}
)

ROW_BIT_MASK = 0x2AAAAAAAAAAAAAAA
QUADRANT_COUNTS = np.array([quadrants.bit_count() for quadrants in range(16)], np.uint8)
# Each search step expands the top quarter of each query's ranges so the work can be vectorized.
STEP_SHARE = 4


class K2Treap(NamedTuple):
    """A treap over a square matrix of side ``2 ** height`` with maximum value ``top``.

    For each node, ``quadrants`` holds its child bitmask, ``places`` its point's position, and
    ``drops`` its parent's value minus its own. ``first_child`` is the rank directory of
    ``quadrants``.
    """

    height: int
    top: int
    quadrants: np.ndarray
    places: np.ndarray
    drops: np.ndarray
    first_child: np.ndarray

    @classmethod
    def load(cls, compressed: dict) -> Self:
        """Deserialize the output of ``compress_treap`` into a searchable treap."""

        def unpack_field(field: str, kind: str) -> np.ndarray:
            return np.concatenate(
                [
                    _unpack_byte_planes(level[field], level["nodes"], kind)
                    for level in levels
                ]
            )

        def unpack_quadrants(level: dict) -> np.ndarray:
            packed = np.frombuffer(level["quadrants"], np.uint8)
            return np.column_stack([packed & 15, packed >> 4]).ravel()[: level["nodes"]]

        levels = compressed["levels"]
        quadrants = np.concatenate([unpack_quadrants(level) for level in levels])
        first_child = 1 + lengths_to_offsets(QUADRANT_COUNTS[quadrants])[:-1]
        positions = unpack_field("places", "<i8")
        deltas = unpack_field("drops", "<i4")
        return cls(
            compressed["height"],
            compressed["top"],
            quadrants,
            positions,
            deltas,
            first_child,
        )


def compress_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> dict:
    """Build a compressed treap matching ``COMPRESSED_TREAP_TYPE``.

    Requires at least one point. All coordinates and values must be in [0, 2^31).
    """
    height = max(int(rows.max()), int(columns.max()), 1).bit_length()
    codes = _interleave_zero_bits(rows) << 1 | _interleave_zero_bits(columns)
    order = np.argsort(codes)
    codes, values, max_value = (
        codes[order],
        values[order].astype(np.int64),
        int(values.max()),
    )

    levels = []
    cell_starts = np.zeros(1, np.int64)
    parent_values = max_value
    for bits in range(2 * height, -1, -2):
        max_indices = (
            np.maximum.reduceat(values << 32 | np.arange(len(values)), cell_starts)
            & 0xFFFFFFFF
        )
        node_codes = codes[max_indices]
        node_values = values[max_indices]
        codes = np.delete(codes, max_indices)
        values = np.delete(values, max_indices)

        cells = codes >> max(bits - 2, 0)
        cell_starts = np.flatnonzero(run_start_mask(cells))
        parents = np.searchsorted(node_codes >> bits, cells[cell_starts] >> 2)
        padded_length = len(max_indices) + len(max_indices) % 2
        quadrants = np.bincount(
            parents, 1 << (cells[cell_starts] & 3), padded_length
        ).astype(np.uint8)
        levels.append(
            {
                "nodes": len(max_indices),
                "quadrants": (quadrants[::2] | quadrants[1::2] << 4).tobytes(),
                "places": _pack_byte_planes(node_codes & (1 << bits) - 1),
                "drops": _pack_byte_planes(parent_values - node_values),
            }
        )
        if not len(codes):
            break
        parent_values = node_values[parents]
    return {"height": height, "top": max_value, "levels": levels}


class QueryTerms(NamedTuple):
    """The matrix ``row`` and ``weight`` of each term in a query batch, sorted by ``query``."""

    query: np.ndarray
    row: np.ndarray
    weight: np.ndarray


class ColumnRanges(NamedTuple):
    """Ranges of ``2 ** level`` columns starting at ``first``, with scores of at most ``bound``."""

    query: np.ndarray
    first: np.ndarray
    level: np.ndarray
    bound: np.ndarray
    paths: np.ndarray


class TermPaths(NamedTuple):
    """Traversal state for each ``term`` in a column range, ordered by range and then by term.

    If ``is_open`` is set, the path is at the ``node`` whose cell covers its row and range, and
    ``value`` is an upper bound. Otherwise it has ended at a node whose point lies in its row.
    """

    term: np.ndarray
    node: np.ndarray
    value: np.ndarray
    is_open: np.ndarray


def find_top_k_columns(
    treap: K2Treap, terms: QueryTerms, min_scores: np.ndarray, count: int
) -> ColumnRanges:
    """Return each query's top ``count`` columns by weighted sum over the rows of its terms.

    Results are single-column ranges whose ``bound`` is the exact score. Ties go to the lower
    column index, and scores below the query's entry in ``min_scores`` are excluded.

    Uses best-first branch and bound, traversing all of a query's rows together. A range is pruned
    only when the results so far prove that it cannot contain a better column.
    """
    row_codes = _interleave_zero_bits(terms.row) << 1
    cutoff_scores = min_scores.copy()
    cutoff_columns = np.full(len(min_scores), 1 << treap.height)
    frontier, paths = _init_frontier(treap, terms)
    top_k = _take(frontier, slice(0))
    while len(frontier.query):
        cutoff = cutoff_scores[frontier.query]
        wins_tie = (frontier.bound == cutoff) & (
            frontier.first < cutoff_columns[frontier.query]
        )
        is_candidate = (frontier.bound > cutoff) | wins_tie

        top_k = _concatenate(
            top_k, _take(frontier, is_candidate & (frontier.level == 0))
        )
        order, ranks, _ = _rank_ranges(top_k)
        top_k, kth_best = _take(top_k, order[ranks < count]), _take(
            top_k, order[ranks == count - 1]
        )
        cutoff_scores[kth_best.query], cutoff_columns[kth_best.query] = (
            kth_best.bound,
            kth_best.first,
        )

        pending = np.flatnonzero(is_candidate & (frontier.level > 0))
        order, ranks, range_counts = _rank_ranges(_take(frontier, pending))
        should_expand = ranks < np.maximum(range_counts // STEP_SHARE, count)
        selected, deferred = (
            _select_ranges(frontier, paths, pending[order[mask]])
            for mask in (should_expand, ~should_expand)
        )
        parts = deferred, *_halves(treap, row_codes, terms.weight, *selected)
        frontier, paths = (_concatenate(*tables) for tables in zip(*parts))
    return top_k


def _init_frontier(treap: K2Treap, terms: QueryTerms) -> tuple[ColumnRanges, TermPaths]:
    queries, starts, lengths = np.unique(
        terms.query, return_index=True, return_counts=True
    )
    bounds = treap.top * np.add.reduceat(terms.weight, starts)
    zeros = np.zeros(len(queries), np.int64)
    term_indices = np.arange(len(terms.query))
    paths = TermPaths(
        term_indices,
        0 * term_indices,
        np.full(len(term_indices), treap.top),
        term_indices >= 0,
    )
    return ColumnRanges(queries, zeros, zeros + treap.height, bounds, lengths), paths


def _halves(
    treap: K2Treap,
    row_codes: np.ndarray,
    weights: np.ndarray,
    whole: ColumnRanges,
    paths: TermPaths,
) -> list[tuple[ColumnRanges, TermPaths]]:
    """Split ranges into left and right halves, omitting halves that no path reaches."""
    range_indices = lengths_to_parent_indices(whole.paths)
    bits = 2 * (whole.level[range_indices] - 1)
    row_code = row_codes[paths.term]
    position = treap.places[paths.node]
    has_point = ~paths.is_open | (
        (position ^ row_code) & ROW_BIT_MASK & (4 << bits) - 1 == 0
    )
    quadrants = treap.quadrants[paths.node] * paths.is_open

    def build_half(side: int) -> tuple[ColumnRanges, TermPaths]:
        quadrant = row_code >> bits & 2 | side
        path_masks = [
            has_point & (position >> bits & 1 == side),
            quadrants >> quadrant & 1 == 1,
        ]
        source, descends = np.divmod(np.flatnonzero(np.column_stack(path_masks)), 2)
        child_offset = QUADRANT_COUNTS[quadrants[source] & (1 << quadrant[source]) - 1]
        node = paths.node[source]
        term = paths.term[source]
        parent_range = range_indices[source]
        node = np.where(descends, treap.first_child[node] + child_offset, node)
        value = paths.value[source] - descends * treap.drops[node]

        term_starts = np.flatnonzero(run_start_mask(parent_range, term))
        term_bounds = (
            np.maximum.reduceat(value, term_starts) * weights[term[term_starts]]
        )
        range_starts = np.flatnonzero(run_start_mask(parent_range[term_starts]))
        path_starts = term_starts[range_starts]
        query, first_column, level, _, _ = _take(whole, parent_range[path_starts])
        bounds = np.add.reduceat(term_bounds, range_starts)
        lengths = np.diff(path_starts, append=len(source))
        child_ranges = ColumnRanges(
            query, first_column + (side << level - 1), level - 1, bounds, lengths
        )
        return child_ranges, TermPaths(term, node, value, descends == 1)

    return [build_half(0), build_half(1)]


def _rank_ranges(ranges: ColumnRanges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank ranges within each query by descending bound, then by first column.

    Returns the sort indices and, in that order, each range's rank and its query's range count.
    """
    order = np.lexsort((ranges.first, -ranges.bound, ranges.query))
    range_counts = np.bincount(ranges.query)
    return (
        order,
        concat_ranges(0 * range_counts, range_counts),
        np.repeat(range_counts, range_counts),
    )


def _select_ranges(
    frontier: ColumnRanges, paths: TermPaths, indices: np.ndarray
) -> tuple[ColumnRanges, TermPaths]:
    path_indices = concat_ranges(
        lengths_to_offsets(frontier.paths)[indices], frontier.paths[indices]
    )
    return _take(frontier, indices), _take(paths, path_indices)


def _take(table, rows):
    return type(table)(*[column[rows] for column in table])


def _concatenate(*tables):
    return type(tables[0])(*map(np.concatenate, zip(*tables)))


def _interleave_zero_bits(values: np.ndarray) -> np.ndarray:
    """Insert a zero before each bit of each value, for Morton encoding."""
    spread = values.astype(np.int64)
    for shift in (16, 8, 4, 2, 1):
        spread = (spread | spread << shift) & ((1 << 64) - 1) // ((1 << shift) + 1)
    return spread


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Pack integers into the fewest byte planes that fit the maximum, least significant first."""
    width = (int(values.max()).bit_length() + 7) // 8
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack_byte_planes(packed: bytes, count: int, kind: str) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(len(packed) // count, count)
    padded = np.zeros((count, np.dtype(kind).itemsize), np.uint8)
    padded[:, : len(planes)] = planes.T
    return padded.view(kind).ravel()
