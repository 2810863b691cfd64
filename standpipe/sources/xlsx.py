"""Decode XLSX workbooks into rows of cell text.

Spark has no XLSX reader, so each task unzips its workbooks in Python and returns Arrow batches.
Values are not interpreted here: header parsing, cleaning and type casting are done in Spark.

A small workbook is read and decoded by a single task. For a large one, a planning task reads only
the zip directory and the sheet list. Each sheet, or each split of a large sheet, is then decoded
by a task that reads only the bytes it needs.
"""

import io
import posixpath
import re
import zlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, nullcontext
from itertools import chain, islice
from xml.etree import ElementTree
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.sources.folders import (
    separate_failed_files,
    read_file_content,
    repartition_round_robin,
    flat_map_rows,
    is_listing,
    get_large_file_threshold,
    get_passthrough_columns,
    split_by_size,
)
from standpipe.sources.sheet_bands import (
    SheetSplit,
    iter_split_xml,
    plan_splits,
    iter_blocks,
)
from standpipe.storage import UnusableFileError, reading
from standpipe.workspace import repartition_evenly

ROW_SCHEMA = "sheet string, row_no int, cells array<string>, numeric array<boolean>, error string"
ROW_TYPES = (
    pa.string(),
    pa.int32(),
    pa.list_(pa.string()),
    pa.list_(pa.bool_()),
    pa.string(),
)
WORK_UNIT_SCHEMA = (
    "unit_no bigint, sheet string, part string, band array<bigint>, error string"
)
WORK_UNIT_TYPES = (
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.list_(pa.int64()),
    pa.string(),
)
ROWS_PER_BATCH = 10_000
# Approximate ratio of a workbook's uncompressed size to its file size.
COMPRESSION_RATIO = 8

# Maximum sheet dimensions in the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Exceptions raised for missing, truncated, encrypted or malformed files.
DECODE_ERRORS = (
    UnusableFileError,
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)

# Characters that are invalid in XML are escaped as _xHHHH_, using a surrogate pair above U+FFFF.
# An unpaired surrogate is not a valid character, so it is left escaped.
ESCAPE_PATTERN = re.compile(
    r"_x([Dd][89ABab][0-9A-Fa-f]{2})__x([Dd][C-Fc-f][0-9A-Fa-f]{2})_"
    r"|_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_"
)


class Workbook:
    """An open XLSX package. Only part and sheet metadata is read until rows are requested."""

    def __init__(self, package: ZipFile):
        self._package = package
        self._main = dict(_read_relationships(package, "").values())["officeDocument"]
        self._parts = _read_relationships(package, self._main)

    def sheets(self, sheet_names: Collection[str] | None) -> list[tuple[str, str]]:
        """Return the name and part path of each requested sheet."""
        selected = []
        for sheet in _iter_elements(self._package, self._main, "sheet"):
            name = _unescape(sheet.attrib["name"])
            if sheet_names is None or name in sheet_names:
                (rel_id,) = [
                    value for key, value in sheet.items() if key.endswith("}id")
                ]
                selected.append((name, self._parts[rel_id][1]))
        return selected

    def bands(self, part: str, split_bytes: int) -> list[SheetSplit]:
        """Plan a sheet's splits from its uncompressed size in the zip directory."""
        return plan_splits(self._package.getinfo(part).file_size, split_bytes)

    def rows(
        self, sheets: Iterable[tuple[str, str]], split: SheetSplit | None = None
    ) -> Iterator[tuple]:
        """Yield the rows of the given sheets, or of one split, as ``ROW_SCHEMA`` tuples."""
        shared_strings = [
            _concat_text_runs(item)
            for rel_type, path in self._parts.values()
            if rel_type == "sharedStrings"
            for item in _iter_elements(self._package, path, "si")
        ]
        for name, part in sheets:
            if split is None or split.start == 0:
                yield name, None, None, None, None
            for row in _parse_sheet_rows(
                _iter_elements(self._package, part, "row", split), shared_strings
            ):
                yield name, *row, None


def decode_workbooks(
    files: DataFrame, sheet_names: Collection[str] | None = None
) -> DataFrame:
    """Return one row per non-empty sheet row, along with the file's passthrough columns.

    ``cells`` holds the row's text from column A on, with nulls for empty cells. ``numeric`` flags
    the cells stored as numbers. ``sheet_names`` selects the sheets to decode (default: all).

    So that nothing is silently dropped, each sheet also emits a marker row with a null ``row_no``,
    and each workbook a status row with a null ``sheet``. If a workbook is unreadable or a selected
    sheet is corrupt, only its status row is returned, with ``error`` set.
    """
    small_files, large_files = split_by_size(
        files, get_large_file_threshold(files.sparkSession) // COMPRESSION_RATIO
    )
    rows = _decode_whole(small_files, sheet_names)
    if large_files is None:
        return rows
    valid_rows, error_rows = separate_failed_files(
        _decode_by_sheet(large_files, sheet_names), get_passthrough_columns(files)
    )
    return rows.unionByName(valid_rows).unionByName(
        error_rows, allowMissingColumns=True
    )


def _decode_whole(files: DataFrame, sheet_names: Collection[str] | None) -> DataFrame:
    def decode_file(file: dict) -> list[list[pa.Array]]:
        # Buffer the workbook's rows, since corruption may only be detected at the end.
        try:
            with _open_workbook({"content": read_file_content(file)}) as workbook:
                rows = workbook.rows(workbook.sheets(sheet_names))
                return list(
                    _to_arrow_batches(chain(rows, [_make_workbook_status_row()]))
                )
        except DECODE_ERRORS as exc:
            return list(
                _to_arrow_batches([_make_workbook_status_row(_format_error(exc))])
            )

    if not is_listing(files):
        files = repartition_evenly(files, "file_name")
    return flat_map_rows(files, get_passthrough_columns(files), decode_file, ROW_SCHEMA)


def _decode_by_sheet(
    files: DataFrame, sheet_names: Collection[str] | None
) -> DataFrame:
    """Stream each split's rows from a separate task. An error row may follow partial output.

    Sheets of archived workbooks are not split, since each split would need a copy of the file.
    """
    split_bytes = (
        get_large_file_threshold(files.sparkSession) if is_listing(files) else None
    )

    def plan_work_units(file: dict) -> list[list[pa.Array]]:
        units, error = [], None
        try:
            with _open_workbook(file) as workbook:
                for name, part in workbook.sheets(sheet_names):
                    splits = (
                        workbook.bands(part, split_bytes) if split_bytes else [None]
                    )
                    units += [(name, part, split, None) for split in splits]
        except DECODE_ERRORS as exc:
            units, error = [], _format_error(exc)
        units.append((None, None, None, error))
        return [list(map(pa.array, [range(len(units)), *zip(*units)], WORK_UNIT_TYPES))]

    def decode_work_unit(unit: dict) -> Iterator[list[pa.Array]]:
        if unit["part"] is None:
            yield from _to_arrow_batches([_make_workbook_status_row(unit["error"])])
            return
        split = SheetSplit(*unit["band"]) if unit["band"] else None
        try:
            with _open_workbook(unit) as workbook:
                yield from _to_arrow_batches(
                    workbook.rows([(unit["sheet"], unit["part"])], split)
                )
        except DECODE_ERRORS as exc:
            yield from _to_arrow_batches(
                [_make_workbook_status_row(_format_error(exc))]
            )

    units = flat_map_rows(
        files, files.drop("error").columns, plan_work_units, WORK_UNIT_SCHEMA
    )
    return flat_map_rows(
        repartition_round_robin(units, F.col("unit_no")),
        get_passthrough_columns(files),
        decode_work_unit,
        ROW_SCHEMA,
    )


@contextmanager
def _open_workbook(file: dict) -> Iterator[Workbook]:
    if "content" in file:
        source = nullcontext(io.BytesIO(file["content"]))
    else:
        source = reading(file["location"], file["stamp"])
    with source as stream, ZipFile(stream) as package:
        yield Workbook(package)


def _make_workbook_status_row(error: str | None = None) -> tuple:
    return None, None, None, None, error


def _format_error(exc: Exception) -> str:
    if isinstance(exc, ElementTree.ParseError):
        # Omit the line and column, which would be relative to the split rather than the sheet.
        return f"ParseError: {expat.ErrorString(exc.code)}"
    return (
        str(exc)
        if isinstance(exc, UnusableFileError)
        else f"{type(exc).__name__}: {exc}"
    )


def _to_arrow_batches(rows: Iterable[tuple]) -> Iterator[list[pa.Array]]:
    """Convert rows to batches of Arrow arrays, which use far less memory than tuples."""
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield list(map(pa.array, zip(*chunk), ROW_TYPES))


def _read_relationships(package: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by its id."""
    folder, name = posixpath.split(part)
    relationships = _iter_elements(
        package, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _iter_elements(
    package: ZipFile, path: str, tag: str, split: SheetSplit | None = None
) -> Iterator[ElementTree.Element]:
    """Stream the ``tag`` elements of a part or one of its splits, clearing each after use."""
    suffix = "}" + tag
    parser = ElementTree.XMLPullParser()

    def iter_parsed_elements() -> Iterator[ElementTree.Element]:
        for _, element in parser.read_events():
            if element.tag.endswith(suffix):
                yield element
                element.clear()

    with package.open(path) as stream:
        for block in (
            iter_blocks(stream) if split is None else iter_split_xml(stream, split)
        ):
            parser.feed(block)
            yield from iter_parsed_elements()
    parser.close()
    yield from iter_parsed_elements()


def _parse_sheet_rows(
    rows: Iterable[ElementTree.Element], shared_strings: list[str]
) -> Iterator[tuple]:
    # A row or cell without an address directly follows the previous one.
    row_no, column_index_cache = -1, {}
    for row in rows:
        row_no = int(row.get("r", row_no + 2)) - 1
        if not 0 <= row_no < MAX_ROWS:
            raise ValueError(f"row {row_no + 1} lies outside the sheet")
        namespace = row.tag.removesuffix("row")
        cells, col_no = {}, -1
        for cell in row.findall(namespace + "c"):
            if address := cell.get("r"):
                letters = address.rstrip("0123456789")
                if letters not in column_index_cache:
                    column_index_cache[letters] = _parse_column_index(letters)
                col_no = column_index_cache[letters]
            else:
                col_no += 1
            text = _get_cell_text(cell, namespace, shared_strings)
            if text:
                cells[col_no] = (text, cell.get("t", "n") == "n")
        if cells:
            yield row_no, *zip(
                *(cells.get(i, (None, False)) for i in range(max(cells) + 1))
            )


def _parse_column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"column {letters!r} lies outside the sheet")
    return number - 1


def _get_cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(map(_concat_text_runs, cell.findall(namespace + "is")))
    raw_value = cell.findtext(namespace + "v")
    if not raw_value:
        return None
    return shared_strings[int(raw_value)] if cell_type == "s" else _unescape(raw_value)


def _concat_text_runs(item: ElementTree.Element) -> str:
    """Concatenate the text runs of a string item, skipping phonetic annotations."""
    runs = []
    for child in item:
        if child.tag.endswith("}t"):
            runs.append(_unescape(child.text or ""))
        elif child.tag.endswith("}r"):
            runs.append(_concat_text_runs(child))
    return "".join(runs)


def _unescape(text: str) -> str:
    def decode_escape(match: re.Match) -> str:
        return bytes.fromhex("".join(match.groups(""))).decode("utf-16-be")

    return ESCAPE_PATTERN.sub(decode_escape, text) if "_x" in text else text
