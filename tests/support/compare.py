"""Helpers for order-insensitive result comparison and for reading job output."""

import csv
import json
import math
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from standpipe.sources.tables import SCHEMAS
from standpipe.sql import load_sql


def to_arrow_table(result):
    return result.toArrow() if hasattr(result, "toArrow") else result


def rows_of(result, *columns) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, optionally selecting only ``columns``."""
    table = (
        to_arrow_table(result).select(list(columns))
        if columns
        else to_arrow_table(result)
    )
    return list(zip(*[column.to_pylist() for column in table.columns]))


def read_stored_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_sql(data_dir, query: str):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result, data_dir, query_name: str) -> None:
    actual = to_arrow_table(result)
    expected = run_sql(data_dir, load_sql(query_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = _group_by_exact_values(actual)
    expected = _group_by_exact_values(expected)
    assert not (
        extra := actual.keys() - expected.keys()
    ), f"unexpected: {list(extra)[:3]}"
    assert not (
        missing := expected.keys() - actual.keys()
    ), f"missing: {list(missing)[:3]}"
    for key, expected_group in expected.items():
        assert len(actual[key]) == len(
            expected_group
        ), f"{key}: {actual[key]} instead of {expected_group}"
        for actual_floats, expected_floats in zip(
            sorted(actual[key]), sorted(expected_group)
        ):
            assert all(
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                for a, b in zip(actual_floats, expected_floats)
            ), f"{key}: {actual_floats} instead of {expected_floats}"


def edition(output_dir, name: str) -> Path:
    """Resolve an output's current version from ``current.json``, as a non-Spark reader would."""
    return Path(
        output_dir,
        name,
        json.loads(Path(output_dir, name, "current.json").read_text())["edition"],
    )


def read_report(report_dir) -> tuple[list[str], list[list[str]]]:
    """Read a CSV report without Spark and return its header and rows in file order."""
    headers, rows = [], []
    for part_file in sorted(Path(report_dir).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        headers.append(header)
        rows += body
    assert headers and all(header == headers[0] for header in headers)
    return headers[0], rows


def _group_by_exact_values(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        exact_values = [float if isinstance(cell, float) else cell for cell in row]
        key = tuple(
            tuple(cell) if isinstance(cell, list) else cell for cell in exact_values
        )
        groups[key].append([cell for cell in row if isinstance(cell, float)])
    return groups
