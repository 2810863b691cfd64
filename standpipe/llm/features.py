"""Vectorize valid UTF-8 texts as sparse rows of binary n-gram features."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from standpipe.llm.texts import (
    CHUNK_BYTES,
    NOT_ALPHANUMERIC,
    WHITESPACE,
    Texts,
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    mix_bits,
)

GAP, WORD, MARK = range(3)
BYTE_KINDS = bytes(
    GAP if code in WHITESPACE else MARK if code in NOT_ALPHANUMERIC else WORD
    for code in range(256)
)
# Unicode major categories for separators, punctuation and symbols.
CATEGORY_KINDS = {"Z": GAP, "P": MARK, "S": MARK}

# A token may be a whole phrase if it exceeds this length or uses a script with three-byte
# characters, as scripts written without spaces do. Such tokens also produce character n-grams.
LONG_TOKEN_BYTES = 24
CHARACTER_NGRAMS = (1, 2, 3, 4)

# Long texts are split into pieces that overlap by this many words. No feature may span more.
OVERLAP_WORDS = 65
PIECE_BYTES = 4 * CHUNK_BYTES

# An extractor yields (text indices, feature hashes) array pairs.
Extractor = Callable[[Texts], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Tokens:
    """The alphanumeric and punctuation tokens in a batch of texts."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_word: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        """Tokenize ``texts`` at whitespace and at boundaries between words and punctuation."""
        kinds = classify_bytes(texts.data)
        is_run_start = run_start_mask(kinds)
        is_run_start[texts.offsets[:-1][texts.lengths > 0]] = True
        boundaries = np.append(np.flatnonzero(is_run_start), len(kinds))
        token_runs = np.flatnonzero(kinds[boundaries[:-1]] != GAP)
        starts = boundaries[token_runs]
        ends = boundaries[token_runs + 1]
        text_indices = lengths_to_parent_indices(
            np.diff(np.searchsorted(starts, texts.offsets))
        )
        hashes = hash_tokens(texts.data, starts, ends)
        return cls(text_indices, starts, ends, kinds[starts] == WORD, hashes)

    def character_ngrams(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text indices and character n-gram hashes for words that may be whole phrases."""
        is_phrase = self.ends - self.starts > LONG_TOKEN_BYTES
        wide_char_starts = np.flatnonzero(data >= 0xE0)
        candidate_tokens = np.searchsorted(self.starts, wide_char_starts, "right") - 1
        is_phrase[
            candidate_tokens[
                wide_char_starts < np.append(self.ends, 0)[candidate_tokens]
            ]
        ] = True
        phrases = np.flatnonzero(is_phrase & self.is_word)

        lengths = (self.ends - self.starts)[phrases]
        positions = concat_ranges(self.starts[phrases], lengths)
        token_indices = np.repeat(phrases, lengths)
        is_lead_byte = data[positions] >> 6 != 2
        code_points = _decode_code_points(data, positions[is_lead_byte])[0].astype(
            np.uint64
        )
        for length in CHARACTER_NGRAMS:
            ngram_tokens, hashes = hash_ngrams(
                token_indices[is_lead_byte], code_points, length
            )
            yield self.owners[ngram_tokens], hashes


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each byte as ``GAP``, ``WORD`` or ``MARK`` by the character it belongs to."""
    kinds = np.frombuffer(bytearray(data).translate(BYTE_KINDS), np.uint8)
    char_starts = np.flatnonzero(data >= 0xC0)
    code_points, lengths = _decode_code_points(data, char_starts)
    unique_codes, inverse = np.unique(code_points, return_inverse=True)
    categories = (unicodedata.category(chr(code)) for code in unique_codes.tolist())
    char_kinds = np.array(
        [CATEGORY_KINDS.get(name[0], WORD) for name in categories], np.uint8
    )[inverse]
    is_non_word = char_kinds != WORD
    kinds[concat_ranges(char_starts[is_non_word], lengths[is_non_word])] = np.repeat(
        char_kinds[is_non_word], lengths[is_non_word]
    )
    return kinds


def hash_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte range. Ranges must be non-empty."""
    blocks = sliding_uint64(data)
    lengths = ends - starts

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        token_bits = blocks[positions] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        ).astype(np.uint64)
        return mix_bits(
            mix_bits(token_bits.byteswap()) + remaining_bytes.astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_tokens = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_tokens] - 1) // 8
    token_indices = np.repeat(long_tokens, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(long_tokens), extra_blocks)
    np.add.at(
        hashes,
        token_indices,
        hash_blocks(starts[token_indices] + offsets, lengths[token_indices] - offsets),
    )
    return hashes


def _decode_code_points(
    data: np.ndarray, char_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and byte lengths of the UTF-8 characters at ``char_starts``."""
    code_points = data[char_starts].astype(np.int64)
    lengths = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], code_points, "right")
    code_points &= 0xFF >> lengths
    for offset in range(1, lengths.max(initial=1)):
        pending = np.flatnonzero(lengths > offset)
        code_points[pending] = (
            code_points[pending] << 6 | data[char_starts[pending] + offset] & 0x3F
        )
    return code_points, lengths


def lower_case(texts: Texts) -> Texts:
    """Lowercase valid UTF-8 texts."""
    return Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))


def hash_ngrams(
    parent_indices: np.ndarray, symbols: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent index and hash of each n-gram whose ``length`` symbols share a parent."""
    hashes = rolling_hashes(symbols, length)
    same_parent = parent_indices[: len(hashes)] == parent_indices[length - 1 :]
    return parent_indices[: len(hashes)][same_parent], hashes[same_parent]


@dataclass(frozen=True)
class Indicators:
    """A binary CSR matrix: row ``i`` has ones at ``columns[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, texts: Texts, extractor: Extractor) -> Self:
        """Build a matrix with one row per text and one column per 32-bit feature hash."""
        lengths, columns = [], []
        for chunk in texts.chunks():
            parts = [
                _encode_text_features(piece, extractor) + (first_row << 32)
                for first_row, piece in _split_chunk(chunk)
            ]
            cells = parts[0] if len(parts) == 1 else _sorted_unique(parts)
            lengths.append(
                np.diff(np.searchsorted(cells, np.arange(len(chunk) + 1) << 32))
            )
            columns.append(cells.astype(np.uint32))
        return cls(lengths_to_offsets(np.concatenate(lengths)), np.concatenate(columns))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.columns[self.offsets[row] : self.offsets[row + 1]]

    def take(self, rows: np.ndarray) -> "Indicators":
        """Select the given rows, in the given order."""
        lengths = np.diff(self.offsets)[rows]
        return Indicators(
            lengths_to_offsets(lengths),
            self.columns[concat_ranges(self.offsets[rows], lengths)],
        )

    def folded(self, width: int) -> "Indicators":
        """Reduce column indices modulo ``width``, merging columns that collide."""
        if self.columns.max(initial=0) < width:
            return self
        cells = _sorted_unique(
            [
                lengths_to_parent_indices(np.diff(self.offsets)) * width
                + self.columns % width
            ]
        )
        offsets = np.searchsorted(cells, np.arange(len(self) + 1) * width)
        return Indicators(offsets, (cells % width).astype(np.int32))

    def renumbered(self, number: Callable[[np.ndarray], np.ndarray]) -> "Indicators":
        """Remap column indices with the ``number`` function, dropping those mapped to -1."""
        lengths, columns = [], []
        for _, block in self.blocks():
            new_columns = number(block.columns)
            valid_indices = np.flatnonzero(new_columns >= 0)
            lengths.append(np.diff(np.searchsorted(valid_indices, block.offsets)))
            columns.append(new_columns[valid_indices].astype(np.int32))
        return Indicators(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(columns)
        )

    def blocks(self, cells: int = 1 << 18) -> Iterable[tuple[slice, "Indicators"]]:
        """Yield row blocks of about ``cells`` nonzero entries to keep working arrays small."""
        boundaries = np.flatnonzero(np.diff(self.offsets[:-1] // cells)) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(self)]):
            offsets = self.offsets[start : end + 1]
            columns = self.columns[offsets[0] : offsets[-1]]
            yield slice(start, end), Indicators(offsets - offsets[0], columns)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Compute ``matrix @ values``, where ``values`` has one entry per column."""
        sums = np.zeros(len(self))
        for rows, block in self.blocks():
            is_nonempty = np.diff(block.offsets) > 0
            sums[rows][is_nonempty] = np.add.reduceat(
                values[block.columns], block.offsets[:-1][is_nonempty]
            )
        return sums

    def column_sums(self, values: np.ndarray, width: int) -> np.ndarray:
        """Compute ``values @ matrix``, where ``values`` has one entry per row."""
        sums = np.zeros(width)
        for rows, block in self.blocks():
            np.add.at(
                sums, block.columns, np.repeat(values[rows], np.diff(block.offsets))
            )
        return sums


class Vocabulary:
    """A mapping from a model's feature hashes to zero-based indices."""

    def __init__(self, hashes: np.ndarray):
        self.index = pd.Index(hashes)

    @classmethod
    def of(cls, features: Indicators) -> Self:
        """Build a vocabulary from the distinct hashes in ``features``."""
        # Process one hash range at a time to avoid making a sorted copy of the whole matrix.
        hashes = [
            _sorted_unique(
                [
                    block.columns[block.columns >> 29 == top_bits]
                    for _, block in features.blocks()
                ]
            )
            for top_bits in range(8)
        ]
        return cls(np.concatenate(hashes))

    def __len__(self) -> int:
        return len(self.index)

    def encode(self, features: Indicators) -> Indicators:
        """Map feature hashes to vocabulary indices, dropping out-of-vocabulary features."""
        return features.renumbered(self.index.get_indexer)


def _split_chunk(chunk: Texts) -> Iterator[tuple[int, Texts]]:
    """Yield the pieces of a chunk, each with the index of its first text.

    Only the last text in a chunk can be oversized, so only that text is split.
    """
    last_index = len(chunk) - 1
    if len(chunk.data) <= PIECE_BYTES:
        yield 0, chunk
        return
    start, size = chunk.offsets[last_index], PIECE_BYTES
    yield 0, Texts(chunk.data[:start], chunk.offsets[:-1])

    def slice_text(end: int) -> Texts:
        return Texts(chunk.data[start:end], np.array([0, end - start]))

    while (end := start + size) < len(chunk.data):
        while chunk.data[end] >> 6 == 2:
            end -= 1
        tokens = Tokens.of(slice_text(end))
        word_starts = start + tokens.starts[tokens.is_word]
        if len(word_starts) > 2 * OVERLAP_WORDS:
            yield last_index, slice_text(word_starts[-1])
            start, size = word_starts[-1 - OVERLAP_WORDS], PIECE_BYTES
        else:
            size *= 2
    yield last_index, slice_text(len(chunk.data))


def _encode_text_features(texts: Texts, extractor: Extractor) -> np.ndarray:
    """Pack (text index, 32-bit feature hash) pairs into sorted, deduplicated 64-bit keys."""
    features = extractor(texts)
    return _sorted_unique(
        [
            text_indices << 32 | (hashes >> np.uint64(32)).view(np.int64)
            for text_indices, hashes in features
        ]
    )


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(arrays)
    values.sort()
    return values[run_start_mask(values)]
