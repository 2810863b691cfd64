"""Survey pipeline that builds a single history of observed coverage from workbooks."""

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.functions.arithmetic import round_scaled
from standpipe.functions.text import (
    MISSING_VALUE_TOKEN,
    display_missing,
    survey_reading,
)
from standpipe.settings import FAITHFUL, Settings
from standpipe.sinks.csv_files import (
    MAX_FILE_BYTES,
    WrittenFile,
    get_checksums,
    write_files,
)
from standpipe.sinks.csv_report import format_csv_line, write_listing
from standpipe.sinks.publish import new_edition
from standpipe.sources.folders import resolve_source_files
from standpipe.sources.workbooks import (
    KEY_COLUMNS,
    SHEET_KEY,
    TOTAL_COLUMNS,
    extract_accepted_readings,
    find_rejected_sheets,
    parse_sheet_headers,
    decode_survey_sheets,
)
from standpipe.vocabulary import SINGLE_SECTORS
from standpipe.workspace import (
    materialize,
    scratch_scope,
    run_concurrently,
    store,
    get_partition_count,
)

HISTORY_REPORT = "survey_history_report"
REJECTED_WORKBOOKS = "rejected_workbooks"
TYPED_HISTORY = "typed_history"

# Maps each derived change column to its source total column and its report header.
CHANGE_COLUMNS = {
    "change_safe": (
        "total_safe",
        "TOTAL - Annual rate of change SM, manual calculation",
    ),
    "change_basic": (
        "total_basic",
        "TOTAL - Annual rate of change ALB, manual calculation",
    ),
}
HISTORY_COLUMNS = (*SHEET_KEY, "row_no", *KEY_COLUMNS, *TOTAL_COLUMNS, *CHANGE_COLUMNS)


class WrittenHistory(NamedTuple):
    """The survey history rows, with the header and output files of the written report."""

    rows: DataFrame
    header: list[str]
    files: list[WrittenFile]


def build_survey_history(
    spark: SparkSession,
    workbooks: DataFrame | str,
    output_dir: str,
    settings: Settings = FAITHFUL,
) -> DataFrame:
    """Publish one coverage report from a folder or archive of workbooks and return its rows.

    Workbooks that are unreadable, or lack a sheet or a required column, are listed with their
    rejection reason in the same edition. The edition also stores the rows as Parquet.
    """
    metadata = {}
    with scratch_scope(), new_edition(
        spark, output_dir, HISTORY_REPORT, metadata
    ) as edition_dir:
        result = write_survey_history(
            delivered_sheets(spark, workbooks), edition_dir, settings
        )
        metadata["sha256"] = get_checksums(result.files)
        return result.rows


def delivered_sheets(spark: SparkSession, workbooks: DataFrame | str) -> DataFrame:
    """Read a folder or archive of workbooks and decode it with ``decode_survey_sheets``."""
    return decode_survey_sheets(
        resolve_source_files(spark, workbooks).drop("arrived_at")
    )


def write_survey_history(
    sheets_df: DataFrame,
    folder: str,
    settings: Settings = FAITHFUL,
    name: str = HISTORY_REPORT,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> WrittenHistory:
    """Write the report for decoded sheets as ``name.csv``, with side outputs in subfolders."""
    headers = materialize(parse_sheet_headers(sheets_df, settings.fill_merged_headers))
    parquet_path = filesystem.join(folder, TYPED_HISTORY)

    history_df, measures, _ = run_concurrently(
        sheets_df.sparkSession,
        partial(
            store, compute_survey_history(sheets_df, headers, settings), parquet_path
        ),
        partial(measure_headers, headers),
        partial(
            write_listing,
            find_rejected_sheets(headers),
            filesystem.join(folder, REJECTED_WORKBOOKS),
        ),
    )
    value_headers = [*measures, *(header for _, header in CHANGE_COLUMNS.values())]
    header = [*KEY_COLUMNS.values(), "Type", *value_headers]
    report_df = history_df.select("*", _sheet_no())
    order = ["file_name", "sheet_no", "row_no"]
    files = write_files(
        report_df, _line(value_headers), header, order, folder, name, max_file_bytes
    )
    return WrittenHistory(history_df.select(*HISTORY_COLUMNS), header, files)


def compute_survey_history(
    sheets_df: DataFrame, headers: DataFrame, settings: Settings = FAITHFUL
) -> DataFrame:
    """Return accepted workbooks' data rows, with each total's change from the country's prior row.

    Changes are computed within a sheet, so a window partition holds at most one sheet's rows. They
    use unrounded values. ``extras`` maps each optional measure header in a row's sheet to its value.
    """
    is_comparable = F.col("country").isNotNull()
    order = ["row_no"]
    if settings.changes_by_year:
        is_comparable &= F.col("year").isNotNull()
        order = ["year", "row_no"]
    window = Window.partitionBy(*SHEET_KEY, "country", is_comparable).orderBy(*order)

    measures = {name: F.col(name) for name in TOTAL_COLUMNS}
    for name, (total_col, _) in CHANGE_COLUMNS.items():
        measures[name] = F.when(
            is_comparable, F.col(total_col) - F.lag(total_col).over(window)
        )
    measures = {name: round_scaled(measure, 1) for name, measure in measures.items()}

    def parse_optional_measure(header: Column) -> Column:
        cell_index = (F.array_position("names", header) - 1).cast("int")
        reading = survey_reading(F.get("cells", cell_index))
        return round_scaled(reading, 1) if settings.round_extra_columns else reading

    optional_headers = F.array_except(
        F.filter("names", _is_measure_header), F.lit(list(TOTAL_COLUMNS.values()))
    )
    rounded_cols = [measure.alias(name) for name, measure in measures.items()]
    return (
        extract_accepted_readings(
            sheets_df, headers.withColumn("optional", optional_headers)
        )
        .withColumn(
            "extras",
            F.map_from_arrays(
                "optional", F.transform("optional", parse_optional_measure)
            ),
        )
        .repartition(get_partition_count(sheets_df.sparkSession), *SHEET_KEY, "country")
        .select(*SHEET_KEY, "row_no", *KEY_COLUMNS, *rounded_cols, "extras")
    )


def measure_headers(headers: DataFrame) -> list[str]:
    """Return the report's measure headers in order of first appearance.

    Measures are the required totals plus any column whose header contains a total's header. The
    collected list is bounded by the report's header row, and only the writer needs it.
    """
    first_seen_df = (
        headers.filter("accepted")
        .select(*SHEET_KEY, F.posexplode("names").alias("col_no", "name"))
        .filter(_is_measure_header(F.col("name")))
        .groupBy("name")
        .agg(F.min(F.struct("file_name", _sheet_no(), "col_no")).alias("place"))
    )
    sorted_rows = sorted(first_seen_df.collect(), key=lambda row: row.place)
    return list(
        dict.fromkeys([*(row.name for row in sorted_rows), *TOTAL_COLUMNS.values()])
    )


def _is_measure_header(header: Column) -> Column:
    return F.greatest(*map(header.contains, TOTAL_COLUMNS.values()))


def _sheet_no() -> Column:
    return F.array_position(F.lit(list(SINGLE_SECTORS)), F.col("sheet")).alias(
        "sheet_no"
    )


def _line(value_headers: list[str]) -> Column:
    """Format a report row as a CSV line. The query plan does not grow with ``value_headers``."""
    required_headers = TOTAL_COLUMNS | {
        name: header for name, (_, header) in CHANGE_COLUMNS.items()
    }
    required_values = F.map_from_arrays(
        F.lit(list(required_headers.values())), F.array(*required_headers)
    )

    def format_value(header: Column) -> Column:
        value = F.coalesce(
            F.try_element_at(required_values, header),
            F.try_element_at("extras", header),
        )
        return display_missing(value, MISSING_VALUE_TOKEN)

    key_fields = format_csv_line(
        [
            display_missing(F.col(name), MISSING_VALUE_TOKEN)
            for name in (*KEY_COLUMNS, "sheet")
        ]
    )
    headers = F.from_json(F.lit(json.dumps(value_headers)), "array<string>")
    return F.concat_ws(",", key_fields, F.transform(headers, format_value))
