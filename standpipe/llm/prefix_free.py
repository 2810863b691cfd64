"""Prefix-free parsing and suffix sorting based on it (Boucher et al., 2019).

A *trigger* is a short string whose rolling hash is below a threshold. A *phrase* runs from one
trigger through the next, so identical passages split into identical phrases regardless of position.
The distinct phrases form the *dictionary*, and a text's sequence of phrases is its *parse*.

No phrase suffix longer than a trigger is a proper prefix of another. Two text suffixes can
therefore be compared by their phrase suffixes, with ties broken by the parse suffixes that follow.
For repetitive text, both the dictionary and the parse are far shorter than the text itself.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from standpipe.llm.texts import (
    Texts,
    sliding_uint64,
    lengths_to_parent_indices,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts at ``window``-byte triggers, which occur every ``modulus`` bytes on average."""

    window: int = 12
    modulus: int = 24

    def closed_phrases(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and fingerprint of each phrase with a trigger at both ends."""
        hashes = rolling_hashes(texts.data, self.window)
        triggers = self._triggers(texts, hashes)
        is_closed = np.diff(texts.owners(triggers)) == 0
        fingerprints = np.add.reduceat(hashes, triggers)[:-1] + hashes[triggers[1:]]
        return (
            triggers[:-1][is_closed],
            triggers[1:][is_closed] + self.window,
            fingerprints[is_closed],
        )

    def phrases(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of every phrase, including the first and last of each text."""
        triggers = self._triggers(texts, rolling_hashes(texts.data, self.window))
        starts = np.union1d(triggers, texts.offsets[:-1][texts.lengths > 0])
        next_starts = np.append(starts[1:], len(texts.data))
        return starts, np.minimum(
            next_starts + self.window, texts.offsets[texts.owners(starts) + 1]
        )

    def _triggers(self, texts: Texts, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            hashes <= np.uint64(((1 << 64) - 1) // self.modulus)
        )
        return candidates[
            candidates + self.window <= texts.offsets[texts.owners(candidates) + 1]
        ]


def sort_suffixes(
    texts: Texts, depth: int, parser: PrefixFreeParser
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of at least ``depth`` bytes by their first ``depth`` bytes.

    Returns their positions in sorted order, and a mask of which adjacent pairs share their first
    ``depth`` bytes. Suffixes do not cross text boundaries.
    """
    starts, ends = parser.phrases(texts)
    text_indices = texts.owners(starts)
    text_ends = texts.offsets[text_indices + 1]

    encoded = texts.spans(starts, ends).to_arrow().dictionary_encode()
    dictionary = Texts.of(encoded.dictionary)
    entry_offsets = dictionary.offsets[encoded.indices.to_numpy()]
    dictionary_ranks = _dictionary_ranks(dictionary, depth)

    remaining_phrases = np.searchsorted(
        text_indices, text_indices, side="right"
    ) - np.arange(len(starts))
    parse_order = np.argsort(
        _suffix_ranks(dictionary_ranks[entry_offsets], remaining_phrases, 1, depth)
    )
    next_parse_ranks = np.roll(np.argsort(parse_order), -1)
    lcp = _common_prefix_lengths(
        texts.data, starts[parse_order], text_ends[parse_order], depth
    )

    next_starts = np.append(starts[1:], len(texts.data))
    suffix_counts = np.maximum(
        np.minimum(next_starts, text_ends - depth + 1) - starts, 0
    )
    phrase_suffix_ranks = dictionary_ranks[concat_ranges(entry_offsets, suffix_counts)]
    phrase_indices = lengths_to_parent_indices(suffix_counts)
    order = np.argsort(
        phrase_suffix_ranks * len(starts) + next_parse_ranks[phrase_indices]
    )
    positions = concat_ranges(starts, suffix_counts)[order]
    phrase_indices = phrase_indices[order]

    matches_next = ~run_start_mask(phrase_suffix_ranks[order])[1:]
    unresolved = np.flatnonzero(
        matches_next & (ends[phrase_indices] - positions < depth)[:-1]
    )
    left_phrases = phrase_indices[unresolved]
    right_phrases = phrase_indices[unresolved + 1]
    continuation_lcp = _range_minima(
        lcp, next_parse_ranks[left_phrases], next_parse_ranks[right_phrases]
    )
    matches_next[unresolved] = (
        next_starts[left_phrases] - positions[unresolved] + continuation_lcp >= depth
    )
    return positions, matches_next


def _dictionary_ranks(dictionary: Texts, depth: int) -> np.ndarray:
    """Rank every phrase suffix in the dictionary. The first pass sorts by up to seven bytes."""
    size = len(dictionary.data)
    suffix_lengths = np.repeat(dictionary.offsets[1:], dictionary.lengths) - np.arange(
        size
    )
    prefix_length = min(7, depth)
    key_lengths = np.minimum(suffix_lengths, prefix_length).astype(np.uint64)
    unused_bits = np.uint64(64) - np.uint64(8) * key_lengths
    keys = (
        sliding_uint64(dictionary.data)[:size].byteswap() >> unused_bits << unused_bits
        | key_lengths
    )
    return _suffix_ranks(keys, suffix_lengths, prefix_length, depth)


def _suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, prefix_length: int, depth: int
) -> np.ndarray:
    """Build an inverse suffix array by prefix doubling, comparing up to ``depth`` symbols.

    ``keys`` order the suffixes by their first ``prefix_length`` symbols. Each pass sorts only the
    suffixes that are still tied. Those that share their first ``depth`` symbols get the same rank.
    """
    size = len(keys)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    sort_positions = np.arange(1, size + 1)
    while True:
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(sort_positions * is_run_start)
        is_unresolved = ~(is_run_start & np.roll(is_run_start, -1)) & (
            suffix_lengths[tied] >= prefix_length
        )
        if prefix_length >= depth or not is_unresolved.any():
            return ranks[:size]
        tied = tied[is_unresolved]
        sort_positions = sort_positions[is_unresolved]
        step = min(prefix_length, depth - prefix_length)
        keys = (
            ranks[tied] * (size + 1)
            + ranks[np.where(suffix_lengths[tied] > step, tied + step, size)]
        )
        prefix_length += step


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int
) -> np.ndarray:
    """Return longest common prefix (LCP) lengths of adjacent ranges, capped at ``depth`` bytes."""
    prefixes = sliding_window_view(
        np.append(data, np.zeros(depth, np.uint8)), depth + 1
    )[starts]
    mismatches = prefixes[1:] != prefixes[:-1]
    mismatches[:, depth] = True
    lengths = ends - starts
    return np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]`` using a sparse table."""
    table = np.tile(values, (max(len(values).bit_length(), 1), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    levels = np.frexp(ends - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
