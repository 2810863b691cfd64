"""Reader for wide forecast exports: six header records, one record per year, one column per series.

A *data column* is a column at index 1 or above that has indicator, country and scenario headers.
A *year record* is a record below the headers with a year in column 0. A *point* is the cell at the
intersection of the two.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arrays import evaluate_once, collect_array_union
from standpipe.functions.text import to_year
from standpipe.operators.joins import join_on
from standpipe.sources.csv_grid import build_grid_chunks, parse_numbered_records
from standpipe.sources.folders import list_folder, get_passthrough_columns
from standpipe.workspace import materialize

EXPORT_SUFFIX = ".csv"
EXPORT_PATTERN = f"*{EXPORT_SUFFIX}"

# Index of the header record for each series attribute. Record 3 is a free-text comment.
HEADER_RECORDS = {
    "indicator_code": 0,
    "country": 1,
    "status": 2,
    "unit": 4,
    "scenario_code": 5,
}
FIRST_BODY_RECORD = 6

# Headers required of a data column, mapped to the rejection reason used when they are missing.
REQUIRED_HEADERS = {
    "indicator_code": "no_indicator",
    "country": "no_country",
    "scenario_code": "no_scenario",
}

SERIES_SCHEMA = """
    file_name string, arrived_at timestamp, col_no int, indicator_code string, country string,
    status string, unit string, scenario_code string,
    points array<struct<row_no int, year int, cell string>>"""
REJECTED_PARTS_SCHEMA = (
    "file_name string, part string, position int, reason string, cells bigint"
)


class ParsedExports(NamedTuple):
    """The results of ``parse_export_series`` and ``unusable_parts``."""

    series: DataFrame
    unusable: DataFrame


def is_export() -> Column:
    """Return whether ``file_name`` has the export suffix."""
    return F.col("file_name").endswith(EXPORT_SUFFIX)


def scan_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of exports as numbered records, each with its cell count.

    Unreadable files produce no records and are reported by ``find_rejected_parts``.
    """
    records = parse_numbered_records(
        list_folder(spark, folder, EXPORT_PATTERN).filter(is_export())
    )
    return records.select(
        "file_name", "row_no", F.size("cells").alias("cell_count"), "cells"
    )


def parse_export_series(files: DataFrame) -> DataFrame:
    """Return one row per data column, with its raw headers and its ``points``.

    A point has ``row_no``, ``year`` and ``cell``. Keeping a series in one row lets filters and
    lookups run once per series instead of once per value. A column's points span multiple rows
    only when a large file with hundreds of records is read from a folder.
    """
    chunks = _build_chunks_with_time_axis(files.filter(is_export()))
    return chunks.select("file_name", "arrived_at", F.inline(_extract_chunk_series()))


def unusable_parts(files: DataFrame) -> DataFrame:
    """Return rejected parts as ``file_name``, ``part``, ``position``, ``reason`` and ``cells``.

    An export with no points is reported as a single ``file`` part. Otherwise, a part is a
    ``column`` missing a header or a ``record`` missing a year. ``cells`` counts the part's non-null
    cells; entirely blank columns and records are omitted. A file that is ``missing``,
    ``unreadable`` or ``changed`` during the read is reported with that reason and no cells.
    """
    chunks = _build_chunks_with_time_axis(files.filter(is_export()))
    return _aggregate_rejected_parts(
        materialize(chunks.select("file_name", _find_chunk_errors().alias("faults")))
    )


def parse_exports(files: DataFrame) -> ParsedExports:
    """Return both the series and the rejected parts, reading and parsing each file only once."""
    chunks = materialize(
        _build_chunks_with_time_axis(files.filter(is_export())).select(
            "file_name",
            "arrived_at",
            _extract_chunk_series().alias("series"),
            _find_chunk_errors().alias("faults"),
        )
    )
    series = chunks.select("file_name", "arrived_at", F.inline("series"))
    return ParsedExports(series, _aggregate_rejected_parts(chunks))


def find_rejected_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files, columns and records that a run over an export folder would reject."""
    return unusable_parts(list_folder(spark, folder, EXPORT_PATTERN))


def unpivot_series(series: DataFrame) -> DataFrame:
    """Explode each series into one row per point, keeping its other columns."""
    return series.select("*", F.inline("points")).drop("points")


def summarize_file_layouts(files: DataFrame) -> DataFrame:
    """Return one summary row per file, parsing each as an export regardless of its name.

    Passthrough columns are preserved. ``records`` and ``data_columns`` are counts, and ``years``
    lists the year of each year record. Three arrays give error positions: ``bad_columns`` are
    non-empty but lack a required header, ``bad_records`` are non-empty but lack a year, and
    ``ragged_records`` differ in width from record 0.
    """

    def is_invalid_column(column: Column) -> Column:
        has_values = F.exists("grid", lambda cells: F.get(cells, column).isNotNull())
        return ~_has_required_headers(column) & has_values

    def is_invalid_record(cells: Column, row_no: Column) -> Column:
        return _is_missing_year(cells, row_no) & F.exists(
            cells, lambda cell: cell.isNotNull()
        )

    def is_ragged(cells: Column, _: Column) -> Column:
        return F.size(cells) != F.size(F.col("grid")[0])

    error_positions = {
        "bad_columns": F.transform(
            _find_column_positions(is_invalid_column), _to_file_col_no
        ),
        "bad_records": F.transform(
            _find_record_positions(is_invalid_record), _to_file_row_no
        ),
        "ragged_records": F.transform(
            _find_record_positions(is_ragged), _to_file_row_no
        ),
    }
    column_count = F.when(
        F.col("skipped") == 0, F.size(_find_column_positions(_has_required_headers))
    )
    years = F.when(F.col("offset") == 0, F.col("time_axis.year"))
    chunks_by_file = _build_chunks_with_time_axis(files).groupBy(
        *get_passthrough_columns(files)
    )
    return chunks_by_file.agg(
        F.max(F.col("skipped") + F.size("grid")).alias("records"),
        F.sum(column_count).cast("int").alias("data_columns"),
        F.flatten(F.collect_list(years)).alias("years"),
        *[
            collect_array_union(positions).alias(name)
            for name, positions in error_positions.items()
        ],
    )


def _extract_chunk_series() -> Column:
    def build_series(column: Column) -> Column:
        def build_point(entry: Column) -> Column:
            cell = F.get(F.col("grid")[entry["row_no"]], column).alias("cell")
            return F.struct(
                _to_file_row_no(entry["row_no"]).alias("row_no"),
                entry["year"].alias("year"),
                cell,
            )

        return F.struct(
            _to_file_col_no(column).alias("col_no"),
            *[_get_header(name, column).alias(name) for name in HEADER_RECORDS],
            F.transform("time_axis", build_point).alias("points"),
        )

    return F.transform(_find_column_positions(_has_required_headers), build_series)


def _find_chunk_errors() -> Column:
    """Summarize a chunk's errors. Cells shared by several chunks are counted only in the first."""
    body = F.slice("grid", FIRST_BODY_RECORD + 1, F.size("grid"))
    owned_records = F.when(F.col("skipped") > 0, body).otherwise(F.col("grid"))

    def count_non_null(cells: Column) -> Column:
        return F.size(F.array_compact(cells))

    def count_owned_cells(cells: Column) -> Column:
        return count_non_null(cells) - (
            (F.col("offset") > 0) & cells[0].isNotNull()
        ).cast("int")

    def build_part(
        kind: str, position: Column, reason: Column, cells: Column
    ) -> Column:
        fields = {
            "part": F.lit(kind),
            "position": position,
            "reason": reason,
            "cells": cells,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def build_rejected_column(column: Column) -> Column:
        reasons = [
            F.when(_get_header(header, column).isNull(), reason)
            for header, reason in REQUIRED_HEADERS.items()
        ]
        cell_count = count_non_null(
            F.transform(owned_records, lambda cells: F.get(cells, column))
        )
        return build_part(
            "column", _to_file_col_no(column), F.coalesce(*reasons), cell_count
        )

    def build_rejected_record(row_no: Column) -> Column:
        cells = F.col("grid")[row_no]
        reason = F.when(cells[0].isNull(), "no_year").otherwise("bad_year")
        return build_part(
            "record", _to_file_row_no(row_no), reason, count_owned_cells(cells)
        )

    rejected_parts = F.concat(
        F.transform(
            _find_column_positions(lambda column: ~_has_required_headers(column)),
            build_rejected_column,
        ),
        F.transform(_find_record_positions(_is_missing_year), build_rejected_record),
    )
    total_cells = F.aggregate(
        owned_records, F.lit(0), lambda acc, cells: acc + count_owned_cells(cells)
    )
    return F.struct(
        "error",
        (F.size("grid") > 0).alias("has_records"),
        (F.size(_find_column_positions(_has_required_headers)) > 0).alias(
            "has_columns"
        ),
        (F.size("time_axis") > 0).alias("has_years"),
        total_cells.alias("cells"),
        F.filter(rejected_parts, lambda part: part["cells"] > 0).alias("parts"),
    )


def _aggregate_rejected_parts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk-level ``faults`` per file, without collecting them in a single task."""
    rejection_reason = (
        F.when(
            ~F.max("faults.has_records"),
            F.coalesce(F.max("faults.error"), F.lit("empty")),
        )
        .when(~F.max("faults.has_columns"), "no_data_column")
        .when(~F.max("faults.has_years"), "no_year_record")
    )
    rejected_files = (
        chunks.groupBy("file_name", F.lit("file").alias("part"))
        .agg(rejection_reason.alias("reason"), F.sum("faults.cells").alias("cells"))
        .filter(F.col("reason").isNotNull())
    )
    rejected_parts = (
        chunks.select("file_name", F.inline("faults.parts"))
        .groupBy("file_name", "part", "position", "reason")
        .agg(F.sum("cells").alias("cells"))
    )
    parts_in_valid_files = join_on(
        rejected_parts, rejected_files.select("file_name"), ["file_name"], "left_anti"
    )
    return parts_in_valid_files.unionByName(rejected_files, allowMissingColumns=True)


def _build_chunks_with_time_axis(files: DataFrame) -> DataFrame:
    """Chunk the files and add ``time_axis``: the ``row_no`` and ``year`` of each year record."""
    row_years = F.transform(
        "grid",
        lambda cells, row_no: F.struct(
            row_no.alias("row_no"), to_year(cells[0]).alias("year")
        ),
    )
    time_axis = F.filter(
        row_years,
        lambda entry: (entry["row_no"] >= FIRST_BODY_RECORD)
        & entry["year"].isNotNull(),
    )
    return build_grid_chunks(files, FIRST_BODY_RECORD).withColumn(
        "time_axis", evaluate_once(time_axis)
    )


def _find_column_positions(predicate: Callable[[Column], Column]) -> Column:
    """Return the chunk-relative indices of columns matching ``predicate``, excluding column 0."""
    width = F.coalesce(
        F.array_max(F.transform("grid", lambda cells: F.size(cells))), F.lit(1)
    )
    return F.filter(
        F.sequence(F.lit(0), width - 1), lambda column: (column > 0) & predicate(column)
    )


def _find_record_positions(predicate: Callable[[Column, Column], Column]) -> Column:
    """Return the chunk-relative indices of records matching ``predicate(cells, row_no)``."""
    positions = F.transform(
        "grid", lambda cells, row_no: F.when(predicate(cells, row_no), row_no)
    )
    return F.array_compact(positions)


def _to_file_col_no(column: Column) -> Column:
    return F.col("offset") + column


def _to_file_row_no(record: Column) -> Column:
    return F.when(record < FIRST_BODY_RECORD, record).otherwise(
        F.col("skipped") + record
    )


def _get_header(name: str, column: Column) -> Column:
    return F.get(F.get("grid", HEADER_RECORDS[name]), column)


def _has_required_headers(column: Column) -> Column:
    indicator, country, scenario = (
        _get_header(name, column) for name in REQUIRED_HEADERS
    )
    return indicator.isNotNull() & country.isNotNull() & scenario.isNotNull()


def _is_missing_year(cells: Column, row_no: Column) -> Column:
    return (row_no >= FIRST_BODY_RECORD) & to_year(cells[0]).isNull()
