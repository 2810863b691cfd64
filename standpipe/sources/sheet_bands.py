"""Divide a worksheet's XML into *splits* of rows that tasks parse in parallel.

A zip entry can only be read from its start, but decompression is tens of times faster than parsing.
Each task therefore decompresses up to the end of its own split and parses only that split. All
tasks find the same boundaries without coordination, and no XML is shuffled.

A boundary falls just before a row with an explicit number, so no split depends on earlier rows.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple

# A sheet is read in blocks of this size, and each block has at most one boundary.
BLOCK_BYTES = 1 << 16
# With more splits, the last task would spend longer skipping rows than parsing its own.
MAX_SPLITS = 32

# Matches everything before the first row, unless it has a comment, CDATA or processing instruction.
SHEET_PREAMBLE_PATTERN = re.compile(
    rb"(?:\xef\xbb\xbf)?(?:<\?xml\s[^<>]*>)?\s*<(?P<root>[\w.:-]++)[^<]*+(?:<[^!?<][^<]*+)*?"
    rb"<(?P<prefix>(?:[\w.-]++:)?)sheetData\s*>"
)


class SheetSplit(NamedTuple):
    """The rows whose preceding boundary lies in the byte range ``[start, end)``."""

    start: int
    end: int


def plan_splits(size: int, split_bytes: int) -> list[SheetSplit]:
    """Divide a sheet evenly into splits of at most ``split_bytes``, capped at ``MAX_SPLITS``."""
    num_splits = min(size // split_bytes + 1, MAX_SPLITS)
    offsets = [(size + 1) * index // num_splits for index in range(num_splits + 1)]
    return [SheetSplit(*bounds) for bounds in pairwise(offsets)]


def iter_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over a stream in blocks of ``BLOCK_BYTES``."""
    return iter(partial(stream.read, BLOCK_BYTES), b"")


def iter_split_xml(stream: BinaryIO, split: SheetSplit) -> Iterator[bytes]:
    """Yield the sheet's XML with only the rows in ``split``. Each row is in exactly one split.

    An unsplittable sheet, such as one in UTF-16, belongs entirely to its first split. If a sheet is
    malformed, so is at least one of its splits.
    """
    first_block = stream.read(BLOCK_BYTES)
    preamble = SHEET_PREAMBLE_PATTERN.match(first_block)
    if preamble is None:
        yield from (
            chain([first_block], iter_blocks(stream))
            if split.start == 0
            else [b"<worksheet/>"]
        )
        return

    yield preamble[0]
    body = chain([first_block[preamble.end() :]], iter_blocks(stream))
    for boundary, fragment in _iter_fragments(body, preamble.end(), preamble["prefix"]):
        if boundary >= split.end:
            break
        if boundary >= split.start:
            yield fragment
    # Only the split with the last boundary contains the sheet's original closing tags.
    if not split.start <= boundary < split.end:
        yield b"</%ssheetData></%s>" % (preamble["prefix"], preamble["root"])


def _iter_fragments(
    blocks: Iterator[bytes], position: int, prefix: bytes
) -> Iterator[tuple[int, bytes]]:
    """Yield fragments from ``position`` onwards, each with the offset of its preceding boundary.

    A row tag match may be a false positive inside a comment, CDATA or processing instruction, or
    after the last row. Splitting stops at the first of these.
    """
    row_pattern = re.compile(rb"<%srow\s+r\s*=" % re.escape(prefix))
    stop_markers = (b"<!", b"<?", b"</%ssheetData" % prefix)
    boundary, buffer, can_split = 0, b"", True
    for block in blocks:
        buffer = buffer[-len(stop_markers[-1]) :] + block
        can_split = can_split and not any(marker in buffer for marker in stop_markers)
        if can_split and (row_match := row_pattern.search(block)):
            yield boundary, block[: row_match.start()]
            boundary = position + row_match.start()
            yield boundary, block[row_match.start() :]
        else:
            yield boundary, block
        position += len(block)
