"""Split large CSV files in parallel, with each task reading one byte range.

A range can start anywhere: in the middle of a very wide record, or inside quotes, where commas and
line breaks are not delimiters. A task cannot determine this locally. The first pass therefore
summarises each range for both quote states, window functions over the summaries resolve its actual
quote state, record and column, and a second pass splits it into fragments. A cell belongs to the
range containing its preceding delimiter, so each task reads ahead to the end of its last cell.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standpipe.sources.folders import (
    separate_failed_files,
    repartition_round_robin,
    flat_map_rows,
    get_passthrough_columns,
)
from standpipe.storage import UnusableFileError, OpenFile, reading

QUOTE, COMMA, LF, CR = b'",\n\r'
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Close to Spark's maximum string size. A cell this large usually indicates an unbalanced quote.
MAX_CELL_BYTES = 1024**3
OVERSIZED_CELL = "oversized_cell"
READ_AHEAD_BYTES = 64 * 1024

SUMMARY_SCHEMA = """
    quotes bigint,
    cases array<struct<records bigint, commas bigint, leading bigint, trailing bigint,
        widest bigint>>,
    error string"""
FRAGMENT_SCHEMA = "row_no int, col_no int, text binary, is_whole boolean, error string"
FRAGMENT_TYPES = (pa.int32(), pa.int32(), pa.binary(), pa.bool_(), pa.string())


class SplitFiles(NamedTuple):
    """Record fragments (``pieces``) and files that are blank or have an ``error`` (``barren``).

    Each fragment carries its file's passthrough columns, ``location``, number of ``records`` and
    ``last_column``. Its ``text`` holds consecutive complete cells of record ``row_no`` starting at
    ``col_no``, each with its preceding comma. ``is_whole`` is true if it is the entire record.
    """

    pieces: DataFrame
    barren: DataFrame


class RangeCounts(NamedTuple):
    """Record and delimiter counts for a byte range.

    Attributes:
        records: Number of records that start in the range.
        commas: Total number of unquoted commas.
        leading: Commas before the first line break.
        trailing: Commas after the last line break, or None if the range has no line break.
        widest: Maximum number of commas in any line that starts in the range.
    """

    records: int
    commas: int
    leading: int
    trailing: int | None
    widest: int


class ByteRange:
    """An index of the commas and line breaks in a byte range, with the quote parity at each.

    The file is treated as if it had a leading and a trailing line break.
    """

    def __init__(self, file: OpenFile, start: int, length: int):
        data = file.read_at(start, length + 2)
        self.text = data[:length]
        self.end = min(start + length, file.size)
        if start == 0:
            self.text = b"\n" + self.text.removeprefix(BYTE_ORDER_MARK)
        self._bytes = np.frombuffer(self.text + data[length:] + b"\r\n", np.uint8)
        self._marks, self._odd, self.quotes = _find_delimiters(self.text)

    def delimiters(self, in_quotes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unquoted delimiter offsets, with masks for line breaks and record starts."""
        offsets = self._marks[self._odd == in_quotes]
        is_newline = self._bytes[offsets] == LF
        next_byte = self._bytes[offsets + 1]
        second_byte = self._bytes[offsets + 2]
        return (
            offsets,
            is_newline,
            is_newline & (next_byte != LF) & ((next_byte != CR) | (second_byte != LF)),
        )

    def counts(self, in_quotes: int) -> RangeCounts:
        """Count the range's records and commas for the given initial quote state."""
        offsets, is_newline, is_record_start = self.delimiters(in_quotes)
        line_bounds = np.concatenate([[-1], np.flatnonzero(is_newline), [len(offsets)]])
        commas = np.diff(line_bounds) - 1
        trailing = int(commas[-1]) if len(commas) > 1 else None
        max_commas = int(commas[1:].max(initial=0))
        return RangeCounts(
            int(is_record_start.sum()),
            int(commas.sum()),
            int(commas[0]),
            trailing,
            max_commas,
        )


def split_files(
    listing_df: DataFrame, range_bytes: int, fragment_width: int | None
) -> SplitFiles:
    """Split files into fragments at record and byte range boundaries.

    If ``fragment_width`` is set, also split every ``fragment_width`` columns starting at column 1.
    Column 0 then forms its own fragment, even if empty. A file that is deleted or modified while
    its ranges are being read produces no fragments.
    """
    file_cols = [*get_passthrough_columns(listing_df), "location"]
    range_bytes = max(range_bytes, len(BYTE_ORDER_MARK))

    def summarise_range(range_info: dict) -> Iterator[list[pa.Array]]:
        try:
            with reading(range_info["location"], range_info["stamp"]) as file:
                byte_range = ByteRange(file, range_info["start"], range_bytes)
            summary = (
                byte_range.quotes,
                [byte_range.counts(0), byte_range.counts(1)],
                None,
            )
        except UnusableFileError as exc:
            summary = 0, None, str(exc)
        cases_type = pa.list_(
            pa.struct([(name, pa.int64()) for name in RangeCounts._fields])
        )
        yield list(map(pa.array, zip(summary), (pa.int64(), cases_type, pa.string())))

    def split_range(range_info: dict) -> Iterator[list[pa.Array]]:
        error, fragments = range_info["error"], None
        if error is None and range_info["records"]:
            try:
                with reading(range_info["location"], range_info["stamp"]) as file:
                    fragments = _read_fragments(
                        file, range_info, range_bytes, fragment_width
                    )
            except UnusableFileError as exc:
                error, fragments = str(exc), None
        yield fragments or list(
            map(pa.array, zip([None] * 4 + [error]), FRAGMENT_TYPES)
        )

    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(range_bytes)
    )
    ranges_df = listing_df.select(
        *file_cols, "stamp", F.explode(start_offsets).alias("start")
    )
    range_index = F.floor(F.col("start") / range_bytes)
    summaries_df = flat_map_rows(
        repartition_round_robin(ranges_df, range_index),
        ranges_df.columns,
        summarise_range,
        SUMMARY_SCHEMA,
    )
    resolved_df = repartition_round_robin(
        _resolve_range_positions(summaries_df), range_index
    )
    results_df = flat_map_rows(
        resolved_df,
        [*file_cols, "records", "last_column"],
        split_range,
        FRAGMENT_SCHEMA,
    )

    valid_df, failed_df = separate_failed_files(results_df, file_cols)
    blank_df = (
        valid_df.filter(F.col("row_no").isNull()).select(*failed_df.columns).distinct()
    )
    fragments_df = valid_df.filter(F.col("row_no").isNotNull()).drop("error")
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return SplitFiles(
        fragments_df.withColumn("text", text),
        failed_df.union(blank_df).drop("location"),
    )


def _resolve_range_positions(summaries_df: DataFrame) -> DataFrame:
    """Compute each range's initial quote state (``quoted``), record index and column index."""
    file_window = Window.partitionBy("location")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(count_col: str) -> Column:
        return F.coalesce(F.sum(count_col).over(preceding_window), F.lit(0))

    # Cumulative comma count from the start of the file to the range's last line break.
    commas_at_last_newline = (
        F.col("commas_before") + F.col("own.commas") - F.col("own.trailing")
    )
    start_column = F.col("commas_before") - F.coalesce(
        F.max(commas_at_last_newline).over(preceding_window), F.lit(0)
    )
    max_column = F.greatest(F.col("in_column") + F.col("own.leading"), "own.widest")
    file_aggs = {
        "records": F.sum("own.records"),
        "last_column": F.max(max_column),
        "error": F.min("error"),
    }
    return (
        summaries_df.withColumn("quoted", (sum_preceding("quotes") % 2).cast("int"))
        .withColumn("own", F.get("cases", "quoted"))
        .withColumn("in_record", sum_preceding("own.records") - 1)
        .withColumn("commas_before", sum_preceding("own.commas"))
        .withColumn("in_column", start_column)
        .withColumns({name: agg.over(file_window) for name, agg in file_aggs.items()})
        .drop("quotes", "cases", "own", "commas_before")
    )


def _read_fragments(
    file: OpenFile, range_info: dict, range_bytes: int, fragment_width: int | None
) -> list[pa.Array]:
    byte_range = ByteRange(file, range_info["start"], range_bytes)
    offsets, is_newline, is_record_start = byte_range.delimiters(range_info["quoted"])
    if not len(offsets):
        return [pa.array([], dtype) for dtype in FRAGMENT_TYPES]
    remainder = _read_cell_remainder(
        file, byte_range.end, (range_info["quoted"] + byte_range.quotes) % 2
    )
    text = np.frombuffer(byte_range.text + remainder, np.uint8)

    indices = np.arange(len(offsets))
    rows = range_info["in_record"] + np.cumsum(is_record_start)
    columns = indices - np.maximum.accumulate(
        np.where(is_newline, indices, -1 - range_info["in_column"])
    )
    is_chunk_start = fragment_width is not None and (columns - 1) % fragment_width == 0
    split_indices = np.flatnonzero(is_newline | (indices == 0) | is_chunk_start)
    starts = offsets[split_indices] + is_newline[split_indices]
    ends = np.append(offsets[split_indices[1:]], len(text) - 1)
    is_whole = is_newline[split_indices] & (text[ends] == LF)
    ends -= (ends > starts) & (text[ends] == LF) & (text[ends - 1] == CR)

    # Each even-indexed slice is either a fragment or an empty line; empty lines are dropped.
    valid_indices = np.flatnonzero(
        is_record_start[split_indices] | ~is_newline[split_indices]
    )
    bounds = np.column_stack([starts, ends]).ravel().astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(text)]
    slices = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    row_no, col_no = (
        pa.array(values[split_indices[valid_indices]], pa.int32())
        for values in (rows, columns)
    )
    null_errors = pa.nulls(len(valid_indices), pa.string())
    return [
        row_no,
        col_no,
        slices.take(2 * valid_indices),
        pa.array(is_whole[valid_indices]),
        null_errors,
    ]


def _read_cell_remainder(file: OpenFile, start: int, in_quotes: int) -> bytes:
    """Read from ``start`` through the next unquoted delimiter, using a sentinel comma at EOF."""
    for offset in range(start, file.size, READ_AHEAD_BYTES):
        if offset - start >= MAX_CELL_BYTES:
            raise UnusableFileError(OVERSIZED_CELL)
        delimiter_offsets, quote_parity, quote_count = _find_delimiters(
            file.read_at(offset, READ_AHEAD_BYTES)
        )
        if len(unquoted_offsets := delimiter_offsets[quote_parity == in_quotes]):
            return file.read_at(start, offset - start + int(unquoted_offsets[0]) + 1)
        in_quotes = (in_quotes + quote_count) % 2
    return file.read_at(start, file.size) + b","


def _find_delimiters(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    data = np.frombuffer(text, np.uint8)
    delimiter_offsets = np.flatnonzero((data == COMMA) | (data == LF))
    quote_offsets = np.flatnonzero(data == QUOTE)
    return (
        delimiter_offsets,
        np.searchsorted(quote_offsets, delimiter_offsets) % 2,
        len(quote_offsets),
    )
