"""Reader for survey workbooks: a water sheet and a sanitation sheet, each with two header rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standpipe.functions.arrays import evaluate_once
from standpipe.functions.text import clean_survey_cell, survey_reading, to_year
from standpipe.operators.joins import join_on
from standpipe.operators.reshape import replicate
from standpipe.sources.xlsx import decode_workbooks
from standpipe.vocabulary import SINGLE_SECTORS
from standpipe.workspace import materialize

SHEET_KEY = ("file_name", "sheet")
HEADER_ROWS = 2

# Columns required in every sheet, as a mapping from output name to source header.
KEY_COLUMNS = {"country": "COUNTRY, AREA OR TERRITORY", "year": "Year"}
TOTAL_COLUMNS = {
    "total_safe": "TOTAL - Safely managed",
    "total_basic": "TOTAL - At least basic",
    "rate_safe": "TOTAL - Annual rate of change in safely managed",
    "rate_basic": "TOTAL - Annual rate of change in \nat least basic",
}
REQUIRED_COLUMNS = KEY_COLUMNS | TOTAL_COLUMNS


def decode_survey_sheets(files: DataFrame) -> DataFrame:
    """Decode the water and sanitation sheets, materializing the rows so decoding runs only once."""
    return materialize(decode_workbooks(files, SINGLE_SECTORS).drop("numeric"))


def parse_sheet_headers(rows: DataFrame, fill_merged: bool = False) -> DataFrame:
    """Parse and validate headers, returning one row per expected sheet even if it is missing.

    ``tops``, ``bottoms`` and ``names`` hold each column's cleaned headers and its name, which is
    ``top - bottom`` or just the top header. A merged header is stored only in its first column; the
    others have no name unless ``fill_merged`` is set. ``at`` gives the index of each required
    column, ``missing`` lists those that are absent, and ``problem`` is the rejection reason.
    A workbook is ``accepted`` if neither sheet has a problem.
    """
    header_rows = rows.filter(
        F.col("row_no").isNull() | (F.col("row_no") < HEADER_ROWS)
    )
    is_same_sheet = F.col("found_in") == F.col("sheet")

    def get_header_cells(row_no: int) -> Column:
        cells = F.max(
            F.when(is_same_sheet & (F.col("row_no") == row_no), F.col("cells"))
        )
        return F.transform(F.coalesce(cells, F.array()), clean_survey_cell)

    sheets = (
        replicate(
            header_rows.withColumnRenamed("sheet", "found_in"), "sheet", SINGLE_SECTORS
        )
        .repartition("file_name")
        .groupBy(*SHEET_KEY)
        .agg(
            F.max("error").alias("error"),
            (F.count_if(is_same_sheet) > 0).alias("present"),
            get_header_cells(0).alias("tops"),
            get_header_cells(1).alias("bottoms"),
        )
        .withColumn("pairs", evaluate_once(F.arrays_zip("tops", "bottoms")))
    )
    top_headers = (
        F.transform("pairs", _forward_fill_top_header)
        if fill_merged
        else F.col("pairs.tops")
    )
    column_names = F.zip_with(
        "tops",
        "bottoms",
        lambda top, bottom: F.when(top.isNotNull(), F.concat_ws(" - ", top, bottom)),
    )
    column_indices = [
        (F.array_position("names", header) - 1).cast("int").alias(name)
        for name, header in REQUIRED_COLUMNS.items()
    ]
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS.values())), "names")
    problem = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(~F.col("present"), "missing_sheet")
        .when(F.size("missing") > 0, "missing_column")
    )
    return (
        sheets.withColumns({"tops": top_headers, "bottoms": F.col("pairs.bottoms")})
        .withColumn("names", evaluate_once(column_names))
        .withColumns(
            {
                "at": F.struct(*column_indices),
                "missing": F.when(F.col("present"), missing_columns),
            }
        )
        .withColumn("problem", problem)
        .withColumn(
            "accepted", F.count("problem").over(Window.partitionBy("file_name")) == 0
        )
        .drop("pairs", "present")
    )


def data_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data rows of the sheets in ``headers``, with cleaned ``country`` and ``year``."""
    body = rows.filter(F.col("row_no") >= HEADER_ROWS).drop("error")
    return join_on(body, headers, SHEET_KEY).withColumns(
        {
            "country": clean_survey_cell(get_required_cell("country")),
            "year": to_year(clean_survey_cell(get_required_cell("year"))),
        }
    )


def extract_accepted_readings(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data rows of accepted workbooks, parsing the four national totals as numbers."""
    readings = {name: survey_reading(get_required_cell(name)) for name in TOTAL_COLUMNS}
    return data_rows(rows, headers.filter("accepted")).withColumns(readings)


def get_required_cell(name: str) -> Column:
    """Return a data row's raw value for the required column ``name``."""
    return F.get("cells", F.col("at")[name])


def find_rejected_sheets(headers: DataFrame) -> DataFrame:
    """Return each rejected sheet's ``problem``, with the error or missing columns in ``detail``."""
    detail = F.coalesce("error", F.array_join("missing", " | "))
    rejected_sheets = headers.filter(F.col("problem").isNotNull())
    return rejected_sheets.select(*SHEET_KEY, "problem", detail.alias("detail"))


def _forward_fill_top_header(pair: Column, index: Column) -> Column:
    preceding_headers = F.array_compact(F.slice(F.col("pairs.tops"), 1, index))
    fill_value = F.when(
        pair["bottoms"].isNotNull(), F.try_element_at(preceding_headers, F.lit(-1))
    )
    return F.coalesce(pair["tops"], fill_value)
