"""Pure-Python reference implementations of the export and lookup jobs, using ``csv.reader``."""

import csv
import io
import math
import re
from collections import Counter, defaultdict

from standpipe.plans.dashboard.fact_table import FACT_COLUMNS
from standpipe.sources.lookups import LOOKUP_HEADERS
from standpipe.vocabulary import CUMULATIVE_INDICATORS, SERIES_YEAR_KEY
from tests.support.compare import read_stored_rows


def parse_grid(content: str) -> list[list]:
    reader = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    return [[cell or None for cell in record] for record in reader if record]


def at(cells, index):
    return cells[index] if cells and index < len(cells) else None


def number(text):
    if text is None or set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_year(text):
    return int(text[:4]) if text and re.fullmatch(r"[0-9]{4}(\.0)?", text) else None


def plain(text):
    return text and text.replace(";", "")


def select_columns(rows, columns) -> list[tuple]:
    return [tuple(row[column] for column in columns) for row in rows]


def layout(grid):
    """Return the data column headers by column index and the valid years by row index."""
    width = max(map(len, grid), default=0)
    headers_by_col = {
        col: [at(at(grid, row), col) for row in (0, 1, 2, 4, 5)]
        for col in range(1, width)
    }
    columns = {
        col: headers
        for col, headers in headers_by_col.items()
        if headers[0] and headers[1] and headers[4]
    }
    years = {row: parse_year(grid[row][0]) for row in range(6, len(grid))}
    return columns, {row: year for row, year in years.items() if year is not None}


def exports(data_dir):
    files = read_stored_rows(data_dir, "export_files")
    csv_files = [file for file in files if file["file_name"].endswith(".csv")]
    return [(file, parse_grid(file["content"])) for file in csv_files]


def records(data_dir) -> list[tuple]:
    return [
        (file["file_name"], row_no, len(cells), cells)
        for file, grid in exports(data_dir)
        for row_no, cells in enumerate(grid)
    ]


def points(data_dir) -> list[dict]:
    rows = []
    for file, grid in exports(data_dir):
        columns, years = layout(grid)
        for row_no, year in years.items():
            for col_no, (code, country, status, unit, scenario_code) in columns.items():
                cell = plain(at(grid[row_no], col_no)) or ""
                unparsed_state = "junk" if cell.strip(" ") else "empty"
                rows.append(
                    {
                        "file_name": file["file_name"],
                        "arrived_at": file["arrived_at"],
                        "row_no": row_no,
                        "col_no": col_no,
                        "year": year,
                        "indicator_code": re.sub(r"\[[0-9]+]", "", code),
                        "country": country,
                        "status": status,
                        "unit": unit,
                        "scenario_code": scenario_code,
                        "value": number(cell),
                        "cell_state": (
                            unparsed_state if number(cell) is None else "number"
                        ),
                    }
                )
    return rows


def series_catalog(data_dir) -> list[tuple]:
    rows = []
    for file, grid in exports(data_dir):
        columns, years = layout(grid)
        year_stats = (
            len(years),
            min(years.values(), default=None),
            max(years.values(), default=None),
        )
        for col_no, (code, *other_headers) in columns.items():
            subscript = at(re.findall(r"\[([0-9]+)]", code), 0)
            code = re.sub(r"\[[0-9]+]", "", code)
            rows.append(
                (
                    file["file_name"],
                    col_no,
                    code,
                    subscript,
                    *other_headers,
                    *year_stats,
                )
            )
    series_keys = select_columns(rows, (2, 4, 5, 7))
    key_counts = Counter(series_keys)
    return [(*row, key_counts[key]) for row, key in zip(rows, series_keys)]


def validation(data_dir) -> list[tuple]:
    files = read_stored_rows(data_dir, "export_files")
    rows = []
    for file in files:
        name, grid = file["file_name"], parse_grid(file["content"])
        columns, years = layout(grid)
        populated_cols = {
            col for record in grid for col, cell in enumerate(record) if col and cell
        }
        error_counts = (
            len(populated_cols - columns.keys()),
            sum(any(record) for record in grid[6:]) - len(years),
            sum(len(record) != len(grid[0]) for record in grid),
            len(years) - len(set(years.values())),
        )
        canonical_name = min(
            other["file_name"] for other in files if other["content"] == file["content"]
        )
        status = "flawed" if any(error_counts) else "ok"
        status = status if columns and years else "unusable"
        status = status if name.endswith(".csv") else "ignored"
        counts = len(grid), len(columns), len(years)
        rows.append(
            (
                name,
                *counts,
                *error_counts,
                None if canonical_name == name else canonical_name,
                status,
            )
        )
    return rows


def unusable_parts(data_dir) -> list[tuple]:
    def count_non_null(cells):
        return sum(cell is not None for cell in cells)

    rows = []
    for file, grid in exports(data_dir):
        name, (columns, years) = file["file_name"], layout(grid)
        if not (columns and years):
            reason = (
                "no_year_record" if columns else "no_data_column" if grid else "empty"
            )
            rows.append((name, "file", None, reason, sum(map(count_non_null, grid))))
            continue
        for col_no in set(range(1, max(map(len, grid)))) - columns.keys():
            cells = [at(record, col_no) for record in grid]
            reason = (
                "no_indicator"
                if not cells[0]
                else "no_scenario" if cells[1] else "no_country"
            )
            rows += [(name, "column", col_no, reason, count_non_null(cells))] * any(
                cells
            )
        for row_no in set(range(6, len(grid))) - years.keys():
            reason = "bad_year" if grid[row_no][0] else "no_year"
            rows += [
                (name, "record", row_no, reason, count_non_null(grid[row_no]))
            ] * any(grid[row_no])
    return rows


def labels(data_dir, kind: str, trim: bool = False) -> dict:
    lookup_rows = sorted(
        tuple(row.values()) for row in read_stored_rows(data_dir, f"{kind}_lookup")
    )
    return {
        code: label.strip(" ") if trim and label else label
        for _, code, label in lookup_rows
        if code is not None
    }


def build_labelled_points(
    data_dir, corrected: bool = False, lookups: dict | None = None
) -> list[dict]:
    """Return facts in source order, before zero filling, deduplication and running totals."""
    lookups = lookups or {
        kind: labels(data_dir, kind, corrected) for kind in LOOKUP_HEADERS
    }

    def resolve_label(kind, code):
        return lookups[kind].get(code) or code

    def classify(text, default, patterns):
        return next(
            (name for name, pattern in patterns if re.search(pattern, text)), default
        )

    sector_patterns = [
        ("Water + Sanitation", "WS"),
        ("Water", "WI|FW|Water"),
        ("Sanitation", "SI|FS|Sanitation"),
    ]
    level_patterns = [("ALB", "ALB|BS"), ("SM", "SM"), ("Base", "Base")]
    facts = []
    for point in points(data_dir):
        code = plain(point["scenario_code"]) if corrected else point["scenario_code"]
        indicator = resolve_label("indicator", point["indicator_code"])
        scenario = plain(resolve_label("scenario", plain(code)))
        sector = classify(code, "Base", sector_patterns)
        is_sector_specific = (
            "water" in indicator.lower() or "sanitation" in indicator.lower()
        )
        sector_mismatch = (
            is_sector_specific and code != "Base" and sector not in indicator
        )
        if (
            point["country"] in lookups["country"]
            and point["year"] <= 2051
            and not sector_mismatch
        ):
            derived_fields = {
                "indicator": plain(indicator),
                "unit": plain(point["unit"]) or None,
                "status": plain(point["status"]) or None,
                "country": plain(resolve_label("country", point["country"])),
                "scenario": scenario,
                "sector": sector,
                "access_level": classify(code, "Unknown", level_patterns),
                "horizon": classify(scenario, None, [(2050, "2050"), (2030, "2030")]),
                "scenario_code": code,
                "yearly_value": point["value"],
            }
            facts.append(point | derived_fields)
    return sorted(
        facts, key=lambda row: (row["file_name"], row["row_no"], row["col_no"])
    )


def build_fact_rows(
    data_dir, corrected: bool = False, lookups: dict | None = None
) -> list[dict]:
    facts = build_labelled_points(data_dir, corrected, lookups)
    key_cols = (
        "country",
        "indicator",
        *(("status", "scenario_code") if corrected else ("scenario",)),
    )
    if corrected:
        facts.sort(key=lambda row: (row["value"] is not None, row["arrived_at"]))
        latest_by_key = dict(zip(select_columns(facts, (*key_cols, "year")), facts))
        facts = sorted(latest_by_key.values(), key=lambda row: row["year"])
    else:
        for row in facts:
            row["value"] = row["yearly_value"] = row["value"] or 0.0
    running_totals = defaultdict(float)
    for key, row in zip(select_columns(facts, key_cols), facts):
        if row["indicator"] in CUMULATIVE_INDICATORS and row["value"] is not None:
            running_totals[key] += row["value"]
            row["value"] = running_totals[key]
    return facts


def build_yearly_facts(data_dir) -> list[tuple]:
    zero_filled = [
        row | {"value": row["value"] or 0.0} for row in build_labelled_points(data_dir)
    ]
    return select_columns(zero_filled, FACT_COLUMNS)


def correction_impact(data_dir) -> list[tuple]:
    old, new = (
        dict(zip(select_columns(facts, ("file_name", "row_no", "col_no")), facts))
        for facts in (
            build_fact_rows(data_dir),
            build_fact_rows(data_dir, corrected=True),
        )
    )
    deltas_by_key = defaultdict(list)
    for cell_key, row in (old | new).items():
        delta = None
        if cell_key not in old or cell_key not in new:
            effect = "dropped" if cell_key in old else "added"
        elif row["value"] is None:
            effect = "blanked"
        elif math.isclose(row["value"], old[cell_key]["value"]):
            effect = "unchanged"
        else:
            effect = "revalued"
            delta = abs(row["value"] - old[cell_key]["value"])
        deltas_by_key[
            row["country"].strip(" "), row["indicator"].strip(" "), effect
        ].append(delta)
    return [
        (*key, len(deltas), deltas[0] and max(deltas))
        for key, deltas in deltas_by_key.items()
    ]


def merged_facts(data_dir) -> list[tuple]:
    def get_latest_values(rows, timestamp_col):
        rows = sorted(
            (row for row in rows if row["value"] is not None),
            key=lambda r: r[timestamp_col],
        )
        return dict(
            zip(
                select_columns(rows, SERIES_YEAR_KEY),
                select_columns(rows, ("value", timestamp_col)),
            )
        )

    stored_facts = sorted(
        read_stored_rows(data_dir, "forecast_facts"), key=lambda row: row["fact_id"]
    )
    old = get_latest_values(stored_facts, "exported_at")
    new = get_latest_values(build_labelled_points(data_dir), "arrived_at")
    merged = {key: ("kept", value, value, as_of) for key, (value, as_of) in old.items()}
    for key, (value, as_of) in new.items():
        if key not in old:
            merged[key] = ("inserted", value, None, as_of)
        elif as_of > old[key][1]:
            merged[key] = ("updated", value, old[key][0], as_of)
        else:
            merged[key] = ("stale", *merged[key][1:])
    return [key + values for key, values in merged.items()]


def lookup_edits(data_dir) -> list[tuple]:
    """Return the lookup edits in the order they are applied."""
    files = read_stored_rows(data_dir, "lookup_files")
    edits = []
    for file in sorted(files, key=lambda row: (row["arrived_at"], row["file_name"])):
        header, *body = parse_grid(file["content"]) or [[]]
        kinds = [
            kind
            for kind, columns in LOOKUP_HEADERS.items()
            if set(columns) <= set(header)
        ]
        if kinds:
            code_idx, label_idx = map(header.index, LOOKUP_HEADERS[kinds[0]])
            counts = Counter(at(cells, code_idx) for cells in body)
            last_by_code = {
                at(cells, code_idx): (at(cells, label_idx), n)
                for n, cells in enumerate(body, 1)
            }
            edits += [
                (file["file_name"], code, kinds[0], *last_by_code[code], counts[code])
                for code in last_by_code.keys() - {None}
            ]
    return edits


def merged_lookups(data_dir) -> list[tuple]:
    stored = {
        (kind, code): label
        for kind in LOOKUP_HEADERS
        for code, label in labels(data_dir, kind).items()
    }
    merged = {key: (label, label, None, "unchanged") for key, label in stored.items()}
    for file_name, code, kind, label, _, _ in lookup_edits(data_dir):
        previous_label = stored.get((kind, code))
        action = "unchanged" if label == previous_label else "updated"
        action = action if (kind, code) in stored else "inserted"
        merged[kind, code] = (label, previous_label, file_name, action)
    return [key + values for key, values in merged.items()]


def restatement(data_dir) -> list[tuple]:
    updated_lookups = {kind: {} for kind in LOOKUP_HEADERS}
    for kind, code, label, *_ in merged_lookups(data_dir):
        updated_lookups[kind][code] = label
    before, after = (
        dict(zip(select_columns(facts, ("file_name", "row_no", "col_no")), facts))
        for facts in (
            build_fact_rows(data_dir),
            build_fact_rows(data_dir, lookups=updated_lookups),
        )
    )
    rows = []
    label_cols = ("country", "indicator", "scenario")
    for cell_key, fact in (before | after).items():
        old = before.get(cell_key, {})
        new = after.get(cell_key, {})
        if not (old and new):
            action = "added" if new else "dropped"
        elif select_columns([old], label_cols) != select_columns([new], label_cols):
            action = "relabelled"
        else:
            action = "revalued" if abs(old["value"] - new["value"]) > 1e-7 else "kept"
        new_values = map(new.get, (*label_cols, "horizon", "value"))
        old_values = map(old.get, (*label_cols, "value"))
        rows.append((*cell_key, action, fact["year"], *new_values, *old_values))
    return rows
