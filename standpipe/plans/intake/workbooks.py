"""Extract and validate the contents of delivered survey workbooks."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import zero_fill
from standpipe.functions.text import bound_marker, clean_survey_cell, survey_reading
from standpipe.sinks.csv_report import publish_listing
from standpipe.sinks.publish import publish_table
from standpipe.sources.folders import list_folder
from standpipe.sources.tables import read_table
from standpipe.sources.workbooks import (
    SHEET_KEY,
    TOTAL_COLUMNS,
    data_rows,
    find_rejected_sheets,
    get_required_cell,
    parse_sheet_headers,
    decode_survey_sheets,
)
from standpipe.sources.xlsx import decode_workbooks
from standpipe.workspace import materialize, resolve_output_folder

UNREADABLE_WORKBOOKS = "unreadable_workbooks"
QUARANTINE_TABLE = "quarantined_workbooks"


def extract_workbook_cells(rows: DataFrame) -> DataFrame:
    """Explode decoded workbooks into one row per non-empty cell, with its address and raw text."""
    cells = rows.select(
        *SHEET_KEY,
        "row_no",
        "numeric",
        F.posexplode("cells").alias("col_no", "cell_text"),
    )
    return (
        cells.filter(F.col("cell_text").isNotNull())
        .withColumn("is_numeric", F.get("numeric", "col_no"))
        .drop("numeric")
    )


def scan_workbook_folder(
    spark: SparkSession, workbook_dir: str, output_dir: str
) -> DataFrame:
    """Read all cells from a folder of workbooks and publish a list of unreadable files."""
    files = list_folder(spark, workbook_dir).drop("arrived_at")
    rows = materialize(decode_workbooks(files))
    unreadable_files = rows.filter(F.col("error").isNotNull()).select(
        "file_name", F.col("error").alias("problem")
    )
    publish_listing(unreadable_files, output_dir, UNREADABLE_WORKBOOKS)
    return extract_workbook_cells(rows)


def workbook_validation(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the validation error or data quality metrics for each workbook and expected sheet."""

    def count_matching_totals(predicate: Callable[[Column], Column]) -> Column:
        return reduce(
            add,
            [F.count_if(predicate(get_required_cell(name))) for name in TOTAL_COLUMNS],
        )

    def is_unparseable(cell: Column) -> Column:
        return clean_survey_cell(cell).isNotNull() & survey_reading(cell).isNull()

    count_exprs = {
        "data_rows": F.count("*"),
        "keyless_rows": F.count_if(F.col("country").isNull() | F.col("year").isNull()),
        "junk_cells": count_matching_totals(is_unparseable),
        "bounded_cells": count_matching_totals(
            lambda cell: bound_marker(cell).isNotNull()
        ),
    }
    is_valid = F.col("problem").isNull()
    quality_metrics = (
        data_rows(rows, headers.filter(is_valid))
        .groupBy(*SHEET_KEY)
        .agg(*[expr.cast("int").alias(name) for name, expr in count_exprs.items()])
    )
    return headers.join(quality_metrics, list(SHEET_KEY), "left").select(
        *SHEET_KEY,
        "problem",
        F.array_size("missing").alias("missing_columns"),
        *[F.when(is_valid, zero_fill(F.col(name))).alias(name) for name in count_exprs],
        "accepted",
    )


def survey_all_measures(files: DataFrame) -> DataFrame:
    """Unpivot numeric cells to long format, with ``area`` and ``measure`` from the two-row header.

    Only the country and year columns are required. ``bound`` holds any leading ``<`` or ``>``.
    """
    rows = decode_survey_sheets(files)
    has_key_columns = (F.col("at.country") >= 0) & (F.col("at.year") >= 0)
    cells = data_rows(
        rows, parse_sheet_headers(rows, fill_merged=True).filter(has_key_columns)
    ).select(
        *SHEET_KEY,
        *("row_no", "country", "year", "tops", "bottoms"),
        F.posexplode("cells").alias("col_no", "cell"),
    )
    measures = cells.select(
        *SHEET_KEY,
        *("row_no", "col_no", "country", "year"),
        F.get("tops", "col_no").alias("area"),
        F.get("bottoms", "col_no").alias("measure"),
        survey_reading(F.col("cell")).alias("value"),
        bound_marker(F.col("cell")).alias("bound"),
    )
    return measures.dropna(subset=["measure", "value"])


def run_workbook_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archived workbooks and copy rejects, with reasons, to a quarantine table."""
    files = read_table(spark, data_dir, "survey_workbooks")
    rows = decode_survey_sheets(files)
    headers = materialize(parse_sheet_headers(rows))
    reasons = F.sort_array(F.collect_list(F.struct("sheet", "problem", "detail")))
    rejected = (
        find_rejected_sheets(headers).groupBy("file_name").agg(reasons.alias("reasons"))
    )
    publish_table(
        rejected.join(files, "file_name"),
        resolve_output_folder(spark, output_dir),
        QUARANTINE_TABLE,
    )
    return workbook_validation(rows, headers)


def run_survey_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all measures from the archived workbooks."""
    return survey_all_measures(read_table(spark, data_dir, "survey_workbooks"))
