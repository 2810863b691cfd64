"""Streaming ingestion of exports, cells and survey workbooks."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from standpipe import filesystem
from standpipe.functions.text import forecast_value, strip_subscripts, to_year
from standpipe.operators.grouping import last_per_key
from standpipe.plans.dashboard.fact_table import label_series, explode_yearly_facts
from standpipe.plans.intake.cells import CELL_KEYS, layout_error_reason
from standpipe.settings import FAITHFUL, Settings
from standpipe.sinks.merge_table import MergeTable
from standpipe.sources import workbooks
from standpipe.sources.exports import (
    EXPORT_PATTERN,
    REJECTED_PARTS_SCHEMA,
    parse_exports,
)
from standpipe.sources.folders import (
    FILES_PER_BATCH,
    is_listing,
    record_new_files,
    watch_folder,
)
from standpipe.sources.lookups import Lookups
from standpipe.sources.tables import watch_table
from standpipe.streaming.runner import for_each_batch
from standpipe.workspace import materialize, hide_size_estimate, resolve_output_folder

ARRIVED_EXPORTS = "arrived_exports"
STREAMED_FACTS = "streamed_facts"
REJECTED_PARTS = "unusable_export_parts"
CELLS = "cells"
ACCEPTED = "accepted"
LATEST_COVERAGE = "newest_coverage"
REJECTED_SHEETS = "rejected_sheets"

# Maximum number of file id ranges to scan in the stored cells when deduplicating a batch.
FILE_RANGES = 32


def streamed_facts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of facts parsed from streamed exports.

    Regardless of settings, values stay yearly and duplicates are kept, since changing either
    would require all files.
    """
    return MergeTable(
        spark,
        filesystem.join(output_dir, STREAMED_FACTS),
        """file_name string, row_no int, col_no int, value double, year int, indicator string,
        unit string, status string, country string, scenario string, sector string,
        access_level string, horizon int""",
    )


def rejected_parts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of rejected export files, columns and records, with rejection reasons."""
    return MergeTable(
        spark, filesystem.join(output_dir, REJECTED_PARTS), REJECTED_PARTS_SCHEMA
    )


def start_export_ingest(
    files: DataFrame,
    lookups: Lookups,
    output_dir: str,
    interval: str | None = None,
    settings: Settings = FAITHFUL,
) -> StreamingQuery:
    """Parse each new export once and append its facts and rejected parts to separate tables.

    A file that is missing or unreadable when its batch runs is recorded as rejected.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> bool:
        spark = batch.sparkSession
        files = hide_size_estimate(batch)
        series, rejected_parts = parse_exports(
            materialize(files) if is_listing(files) else files
        )
        facts = explode_yearly_facts(label_series(series, lookups, settings), settings)
        rejected_parts_table(spark, output_dir).merge(batch_id, rejected_parts)
        return streamed_facts_table(spark, output_dir).merge(batch_id, facts)

    return for_each_batch(files, output_dir, STREAMED_FACTS, interval, append_batch)


def ingest_export_folder(
    spark: SparkSession,
    export_dir: str,
    lookups: Lookups,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the exports that have arrived since the last call and return all facts so far."""
    journal = filesystem.join(output_dir, ARRIVED_EXPORTS)
    record_new_files(spark, export_dir, journal, EXPORT_PATTERN, files_per_batch)
    files = watch_folder(spark, export_dir, journal)
    start_export_ingest(files, lookups, output_dir).awaitTermination()
    return streamed_facts_table(spark, output_dir).read()


def cells_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of deduplicated, typed cells.

    The ``outcome`` column holds either ``accepted`` or the quarantine reason.
    """
    return MergeTable(
        spark,
        filesystem.join(output_dir, CELLS),
        """file_id bigint, row_no int, col_no int, year int, indicator_code string, country string,
        status string, unit string, scenario_code string, value double, outcome string,
        delivered struct<year_text string, cell string>""",
    )


def cast_cells(cells: DataFrame) -> DataFrame:
    """Cast cells for storage. Quarantined ones keep raw values in ``delivered`` for repair."""
    error_reason = layout_error_reason()
    return cells.withColumns(
        {
            "year": to_year(F.col("year_text")),
            "indicator_code": strip_subscripts(F.col("indicator_code")),
            "value": forecast_value(F.col("cell")),
            "outcome": F.coalesce(error_reason, F.lit(ACCEPTED)),
            "delivered": F.when(
                error_reason.isNotNull(), F.struct("year_text", "cell")
            ),
        }
    )


def deduplicate_new_cells(batch: DataFrame, stored_cells: DataFrame) -> DataFrame:
    """Return the distinct cells in a batch that aren't already stored.

    Deduplicates against the table because streaming state would have to keep every cell forever
    and would shuffle all duplicates of a cell to one task. Only a few narrow file id ranges are
    read, so retrying an old file doesn't trigger a scan of every later file.
    """
    cells = batch.drop("arrived_at")
    file_id = F.col("file_id")
    min_id, max_id = cells.agg(F.min(file_id), F.max(file_id)).first()
    if min_id is None:
        return cells
    id_bucket = F.floor(file_id / ((max_id - min_id) // (FILE_RANGES - 1) + 1))
    id_ranges = cells.groupBy(id_bucket).agg(F.min(file_id), F.max(file_id)).collect()
    stored_in_range = stored_cells.filter(
        reduce(or_, [file_id.between(low, high) for _, low, high in id_ranges])
    )
    return cells.distinct().join(
        stored_in_range.select(*CELL_KEYS), list(CELL_KEYS), "left_anti"
    )


def start_cell_dedup(
    cells: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each batch's new cells, both accepted and quarantined, in a single write."""

    def append_batch(batch: DataFrame, batch_id: int) -> bool:
        table = cells_table(batch.sparkSession, output_dir)
        return table.merge(
            batch_id, cast_cells(deduplicate_new_cells(batch, table.read()))
        )

    return for_each_batch(cells, output_dir, CELLS, interval, append_batch)


def latest_coverage_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of the latest coverage row per country, sheet and year, by arrival time."""
    return MergeTable(
        spark,
        filesystem.join(output_dir, LATEST_COVERAGE),
        """country string, sheet string, year int, total_basic double, total_safe double,
        file_name string, row_no int, arrived_at timestamp""",
        reduce=partial(
            last_per_key,
            keys=["country", "sheet", "year"],
            order=["arrived_at", "file_name", "row_no"],
        ),
    )


def rejected_sheets_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of sheets that caused streamed workbooks to be rejected, with reasons."""
    return MergeTable(
        spark,
        filesystem.join(output_dir, REJECTED_SHEETS),
        "file_name string, sheet string, problem string, detail string",
    )


def start_workbook_ingest(
    files: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch of workbooks into the latest coverage table and record rejections."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> bool:
        spark = batch.sparkSession
        rows = workbooks.decode_survey_sheets(batch)
        headers = materialize(workbooks.parse_sheet_headers(rows))
        readings = workbooks.extract_accepted_readings(rows, headers).dropna(
            subset=["country", "year"]
        )
        rejected_sheets_table(spark, output_dir).merge(
            batch_id, workbooks.find_rejected_sheets(headers)
        )
        return latest_coverage_table(spark, output_dir).merge(batch_id, readings)

    return for_each_batch(files, output_dir, LATEST_COVERAGE, interval, upsert_batch)


def run_stream_cell_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available cells and return those accepted so far."""
    output_dir = resolve_output_folder(spark, output_dir)
    cells = watch_table(spark, data_dir, "forecast_cells")
    start_cell_dedup(cells, output_dir).awaitTermination()
    stored_cells = cells_table(spark, output_dir).read()
    return stored_cells.filter(F.col("outcome") == ACCEPTED).drop(
        "outcome", "delivered"
    )


def run_stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available archived workbooks and return the latest observed coverage."""
    output_dir = resolve_output_folder(spark, output_dir)
    files = watch_table(spark, data_dir, "survey_workbooks")
    start_workbook_ingest(files, output_dir).awaitTermination()
    return latest_coverage_table(spark, output_dir).read()
