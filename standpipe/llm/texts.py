"""Text batches stored as flat byte arrays for vectorised processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = 0x20
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays use tens of bytes per byte of text. At this chunk size they fit in the CPU
# cache, and a task's memory usage depends only on its longest text.
CHUNK_BYTES = 1 << 16

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Copy the given ranges of ``data`` into a new batch with one text per range."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator["Texts"]:
        """Yield one or more chunks of roughly ``chunk_bytes`` each, without splitting any text."""
        boundaries = np.flatnonzero(np.diff(self.offsets[:-1] // chunk_bytes)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(self)]):
            offsets = self.offsets[start : end + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """ASCII-lowercased texts, normalised to a single space before, between and after words.

    ``spaces`` holds the byte offset of every space, and ``first`` holds the index into ``spaces``
    of each text's leading space. A text with no words is stored as a single space.
    """

    texts: Texts
    spaces: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes = WHITESPACE) -> Self:
        """Split texts into words on runs of ``separators``."""
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        padded = Texts.of(
            pc.binary_join_element_wise(space, texts.to_arrow(), space, empty)
        )
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(
            padded.data.tobytes().translate(translation_table), np.uint8
        )

        is_space = data == SPACE
        is_extra_space = is_space & np.roll(is_space, 1)
        is_extra_space[padded.offsets[:-1]] = False
        offsets = padded.offsets - np.searchsorted(
            np.flatnonzero(is_extra_space), padded.offsets
        )
        data = data[~is_extra_space]
        spaces = np.flatnonzero(data == SPACE)
        return cls(Texts(data, offsets), spaces, np.searchsorted(spaces, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first) - 1

    def flat(self) -> Texts:
        """Flatten into a batch with one text per word, preserving order."""
        lengths = np.delete(np.diff(self.spaces, append=0) - 1, self.first[1:] - 1)
        return Texts(
            self.texts.data[self.texts.data != SPACE], lengths_to_offsets(lengths)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and left and right space offsets of each ``width``-word window.

        A text with at least one but fewer than ``width`` words produces a single window.
        """
        widths = np.minimum(self.counts, width)
        window_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        text_indices = lengths_to_parent_indices(window_counts)
        start_indices = concat_ranges(self.first[:-1], window_counts)
        return (
            text_indices,
            self.spaces[start_indices],
            self.spaces[start_indices + widths[text_indices]],
        )


def make_text_udf(
    chunk_fn: Callable[[Texts], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``chunk_fn``, which must return one value per text in a chunk."""

    def apply_in_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [chunk_fn(chunk) for chunk in Texts.of(column).chunks()]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of ``keys`` changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that every input bit affects the high bits."""
    values = values * np.uint64(HASH_MULTIPLIER)
    values ^= values >> np.uint64(32)
    values *= np.uint64(HASH_MULTIPLIER)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each short, non-empty span using its length and its first and last eight bytes."""
    blocks = sliding_uint64(data)
    lengths = (ends - starts).astype(np.uint64)
    unused_bits = np.uint64(64) - np.uint64(8) * np.minimum(lengths, 8)
    prefixes = blocks[starts] << unused_bits
    suffixes = blocks[np.maximum(ends - 8, starts)] << unused_bits
    return mix_bits(mix_bits(prefixes.byteswap() + lengths) + suffixes.byteswap())


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window of ``width`` symbols.

    Hashes of adjacent windows are combined to double the window width, so this takes a few
    vectorised passes over the array instead of one step per position.
    """
    if len(symbols) < width:
        return np.zeros(0, np.uint64)
    hashes = symbols.astype(np.uint64)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        combined = hashes[:-current_width] * np.uint64(
            pow(HASH_MULTIPLIER, current_width, 1 << 64)
        )
        combined += hashes[current_width:]
        hashes = combined
        current_width = 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_MULTIPLIER) + symbols[current_width:]
            current_width += 1
    return mix_bits(hashes)
