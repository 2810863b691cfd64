"""Pure-Python reference implementations of the workbook jobs, using fully parsed XML."""

import io
import re
from xml.etree.ElementTree import fromstring
from zipfile import BadZipFile, ZipFile

from standpipe.sources.workbooks import REQUIRED_COLUMNS
from tests.support.builders import RELATIONSHIP_NAMESPACE
from tests.support.compare import read_stored_rows
from tests.support.naive_exports import number, parse_year

SHEET_NAMES = ("Water", "Sanitation")
REQUIRED_HEADERS = list(REQUIRED_COLUMNS.values())


def open_workbook(content: bytes) -> dict | None:
    """Return {sheet name: {(row, column): (text, is_numeric)}}, or None for an invalid ZIP file."""
    try:
        package = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None

    def parse_part(target):
        return fromstring(package.read("xl/" + target.removeprefix("/xl/")))

    relationships = {
        rel.get("Id"): rel for rel in parse_part("_rels/workbook.xml.rels")
    }
    shared_strings = [
        "".join(item.itertext())
        for rel in relationships.values()
        if rel.get("Type").endswith("sharedStrings")
        for item in parse_part(rel.get("Target"))
    ]
    sheets = {}
    for sheet in parse_part("workbook.xml").findall(".//{*}sheet"):
        sheet_xml = parse_part(
            relationships[sheet.get(f"{{{RELATIONSHIP_NAMESPACE}}}id")].get("Target")
        )
        cells = sheets[sheet.get("name")] = {}
        for row_index, row in enumerate(sheet_xml.findall(".//{*}row")):
            for col_index, cell in enumerate(row):
                position = (
                    _place(cell.get("r")) if cell.get("r") else (row_index, col_index)
                )
                inline_text = "".join(run.text or "" for run in cell.findall(".//{*}t"))
                text = cell.findtext("{*}v") or inline_text
                text = shared_strings[int(text)] if cell.get("t") == "s" else text
                if text:
                    cells[position] = (text, cell.get("t") is None)
    return sheets


def workbooks(data_dir):
    files = read_stored_rows(data_dir, "survey_workbooks")
    return [(file, open_workbook(file["content"])) for file in files]


def clean(text):
    return None if text in (None, "-") else re.sub("^[<>]", "", text)


class Sheet:
    def __init__(self, cells: dict, fill: bool):
        grid = {}
        for (row, col), (text, _) in sorted(cells.items()):
            grid.setdefault(row, {})[col] = text
        self.rows = {row: row_cells for row, row_cells in grid.items() if row >= 2}
        self.headers = {}
        self.columns = {}
        last_header = None
        for col in range(max((col for _, col in cells), default=-1) + 1):
            header, subheader = (clean(grid.get(row, {}).get(col)) for row in (0, 1))
            last_header = last_header if header is None else header
            header = last_header if fill and subheader is not None else header
            self.headers[col] = (header, subheader)
            if header is not None:
                self.columns.setdefault(
                    header if subheader is None else f"{header} - {subheader}", col
                )
        self.missing = [name for name in REQUIRED_HEADERS if name not in self.columns]

    def required(self, row: int) -> list:
        return [self.rows[row].get(self.columns.get(name)) for name in REQUIRED_HEADERS]

    def typed(self, row: int) -> tuple:
        """Parse a row into (country, year, total_safe, total_basic, rate_safe, rate_basic)."""
        country, year, *totals = map(clean, self.required(row))
        return country, parse_year(year), *map(number, totals)


def iter_valid_sheets(data_dir, fill: bool = False):
    for file, workbook in workbooks(data_dir):
        sheets = {
            name: Sheet((workbook or {}).get(name, {}), fill) for name in SHEET_NAMES
        }
        if not any(sheet.missing for sheet in sheets.values()):
            yield from ((file, name, sheet) for name, sheet in sheets.items())


def cells(data_dir) -> list[tuple]:
    return [
        (file["file_name"], name, *position, *cell)
        for file, workbook in workbooks(data_dir)
        for name, sheet in (workbook or {}).items()
        for position, cell in sheet.items()
    ]


def history(data_dir, corrected: bool = False) -> list[tuple]:
    results = []
    for file, name, sheet in iter_valid_sheets(data_dir, corrected):
        rows = [(row_no, *sheet.typed(row_no)) for row_no in sheet.rows]
        if corrected:
            rows.sort(key=lambda row: row[2] or 0)
        previous_totals = {}
        for row_no, country, year, *totals in rows:
            deltas = [None, None]
            if country is not None and not (corrected and year is None):
                pairs = zip(totals, previous_totals.get(country, deltas))
                deltas = [None if None in pair else pair[0] - pair[1] for pair in pairs]
                previous_totals[country] = totals[:2]
            rounded = [
                None if x is None else round(x * 10) / 10 for x in totals + deltas
            ]
            results.append((file["file_name"], name, row_no, country, year, *rounded))
    return results


def validation(data_dir) -> list[tuple]:
    def validate_sheet(workbook, name):
        if workbook is None or name not in workbook:
            return "unreadable" if workbook is None else "missing_sheet", *[None] * 5
        sheet = Sheet(workbook[name], fill=False)
        if sheet.missing:
            return "missing_column", len(sheet.missing), *[None] * 4
        totals = [
            cell for row in sheet.rows for cell in sheet.required(row)[2:] if cell
        ]
        null_key_count = sum(None in sheet.typed(row)[:2] for row in sheet.rows)
        non_numeric_count = sum(
            clean(cell) is not None and number(clean(cell)) is None for cell in totals
        )
        return (
            None,
            0,
            len(sheet.rows),
            null_key_count,
            non_numeric_count,
            sum(cell[0] in "<>" for cell in totals),
        )

    results = []
    for file, workbook in workbooks(data_dir):
        checks = {name: validate_sheet(workbook, name) for name in SHEET_NAMES}
        accepted = not any(error for error, *_ in checks.values())
        results += [
            (file["file_name"], name, *result, accepted)
            for name, result in checks.items()
        ]
    return results


def all_measures(data_dir) -> list[tuple]:
    results = []
    for file, workbook in workbooks(data_dir):
        for name in set(SHEET_NAMES) & set(workbook or ()):
            sheet = Sheet(workbook[name], fill=True)
            if set(REQUIRED_HEADERS[:2]) & set(sheet.missing):
                continue
            for row_no, row_cells in sheet.rows.items():
                keys = sheet.typed(row_no)[:2]
                for col_no, text in row_cells.items():
                    (area, measure), value = sheet.headers[col_no], number(clean(text))
                    if measure is not None and value is not None:
                        bound = text[0] if text[0] in "<>" else None
                        cell_key = file["file_name"], name, row_no, col_no
                        results.append((*cell_key, *keys, area, measure, value, bound))
    return results


def newest_coverage(data_dir) -> list[tuple]:
    latest_by_key = {}
    sorted_sheets = sorted(
        iter_valid_sheets(data_dir),
        key=lambda entry: (entry[0]["arrived_at"], entry[0]["file_name"]),
    )
    for file, name, sheet in sorted_sheets:
        for row_no in sheet.rows:
            country, year, total_safe, total_basic, _, _ = sheet.typed(row_no)
            if country is not None and year is not None:
                source = file["file_name"], row_no, file["arrived_at"]
                latest_by_key[country, name, year] = (total_basic, total_safe, *source)
    return [key + values for key, values in latest_by_key.items()]


def _place(cell_ref: str) -> tuple[int, int]:
    letters, digits = re.fullmatch(r"([A-Z]+)([0-9]+)", cell_ref).groups()
    column = sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )
    return int(digits) - 1, column - 1
