"""Multi-pattern byte string matching (Wu and Manber, 1994).

A window as long as the shortest pattern slides over the text. The block of bytes at its end is
looked up in the *shift table*, which gives how far the window can move without missing a match.
Where the shift is zero, the hashes of the window's last and first blocks select a bucket of
candidate patterns to verify.

Patterns generated from the same template all share a bucket, so each bucket is sorted in byte
order and binary searched.
"""

from bisect import bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from standpipe.llm.texts import sliding_uint64, run_start_mask, mix_bits

MAX_WINDOW = 64
MAX_TABLE_BITS = 25
# The text is split into lanes with one window each, so one vectorized operation advances them all.
LANE_BYTES = 256


class PatternSet:
    """A matcher for the patterns ``source[start:end]``, which must be distinct and non-empty.

    A single short pattern would limit every shift, so patterns are grouped into tables by length.
    """

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self.source = source
        self.starts = starts
        self.ends = ends
        blocks = sliding_uint64(np.frombuffer(source, np.uint8))
        lengths = ends - starts
        patterns = map(self.pattern, range(len(starts)))
        sorted_ids = (
            pc.sort_indices(pa.array(patterns, pa.large_binary()))
            .cast("int64")
            .to_numpy()
        )
        length_classes = np.frexp(np.minimum(lengths[sorted_ids], MAX_WINDOW // 2))[1]
        self.tables = []
        for length_class in np.unique(length_classes):
            pattern_ids = sorted_ids[length_classes == length_class]
            self.tables.append(
                ShiftTable(
                    blocks, starts[pattern_ids], lengths[pattern_ids], pattern_ids
                )
            )

    def pattern(self, pattern_id: int) -> bytes:
        """Return the bytes of the given pattern."""
        return self.source[self.starts[pattern_id] : self.ends[pattern_id]]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern id of every match, including overlapping matches."""
        text = data.tobytes()
        blocks = sliding_uint64(data)
        matches = [
            (position, pattern_id)
            for table in self.tables
            for position, max_length, bucket in table.candidates(blocks, len(data))
            for pattern_id in self._prefixes(
                text[position : position + max_length], bucket
            )
        ]
        positions, pattern_ids = np.array(matches, np.int64).reshape(-1, 2).T
        return positions, pattern_ids

    def _prefixes(self, text: bytes, bucket: np.ndarray) -> Iterator[int]:
        """Yield the ids of the patterns in ``bucket`` that are prefixes of ``text``.

        Each match is either the last pattern that sorts at or before ``text``, or a prefix of the
        common prefix of that pattern and ``text``.
        """
        upper_bound = len(bucket)
        while upper_bound := bisect_right(
            bucket, text, hi=upper_bound, key=self.pattern
        ):
            upper_bound -= 1
            candidate = self.pattern(bucket[upper_bound])
            if text.startswith(candidate):
                yield bucket[upper_bound]
            else:
                text = commonprefix([text, candidate])


class ShiftTable:
    """Shifts and hash buckets for the first ``window`` bytes of patterns sorted in byte order."""

    def __init__(
        self,
        blocks: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        window_size = min(int(lengths.min()), MAX_WINDOW)
        block_size = min(8, window_size // 2 + 1)
        self.window = window_size
        self.last_block = window_size - block_size
        self.block_mask = np.uint64((1 << 8 * block_size) - 1)
        self.bits = min((8 * len(starts) * window_size).bit_length(), MAX_TABLE_BITS)

        self.shifts = np.full(1 << self.bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._hash(blocks[starts + offset])] = self.last_block - offset

        buckets = self._bucket(blocks, starts)
        order = np.argsort(buckets, kind="stable")
        self.buckets = buckets[order]
        self.numbers = pattern_ids[order]
        bucket_starts = np.flatnonzero(run_start_mask(self.buckets))
        self.longest = np.zeros(len(order), np.int32)
        self.longest[bucket_starts] = np.maximum.reduceat(lengths[order], bucket_starts)

    def candidates(
        self, blocks: np.ndarray, size: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (position, max pattern length, pattern ids) for each candidate in ``size`` bytes."""
        positions = self.stops(blocks, size)
        buckets = self._bucket(blocks, positions)
        lower, upper = (
            np.searchsorted(self.buckets, buckets, side) for side in ("left", "right")
        )
        for i in np.flatnonzero(lower < upper):
            yield positions[i], self.longest[lower[i]], self.numbers[
                lower[i] : upper[i]
            ]

    def stops(self, blocks: np.ndarray, size: int) -> np.ndarray:
        """Scan the text and return the window positions where the shift is zero."""
        end = size - self.window + 1
        positions = np.arange(0, end, LANE_BYTES)
        lane_ends = np.minimum(positions + LANE_BYTES, end)
        zero_shift_positions = [positions[:0]]
        while len(positions):
            shifts = self.shifts[self._hash(blocks[positions + self.last_block])]
            zero_shift_positions.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            is_active = positions < lane_ends
            positions = positions[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(zero_shift_positions)

    def _bucket(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hash = self._hash(blocks[starts + self.last_block])
        prefix_hash = self._hash(blocks[starts])
        return suffix_hash << self.bits | prefix_hash

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return (mix_bits(blocks & self.block_mask) >> np.uint64(64 - self.bits)).view(
            np.int64
        )
