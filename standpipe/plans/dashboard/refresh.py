"""Incrementally ingest exports, workbooks and lookup edits, and refresh the published dashboard.

A refresh has two atomic steps. It first ingests new files into the *state* store, which holds all
parsed exports, decoded workbooks and merged lookups, so no file is read twice. It then publishes
an edition using only that state. Series are stored with their raw codes, so lookup edits also
relabel earlier exports, and a newly listed country has its history backfilled.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standpipe.functions.dates import utc_day
from standpipe.operators.grouping import last_per_key
from standpipe.operators.joins import join_on
from standpipe.plans.dashboard.publication import Publisher, describe_publication
from standpipe.settings import FAITHFUL, Settings
from standpipe.sinks.csv_files import MAX_FILE_BYTES
from standpipe.sinks.layered_store import LayeredStore, Replacement, Update
from standpipe.sources.exports import (
    EXPORT_PATTERN,
    SERIES_SCHEMA,
    REJECTED_PARTS_SCHEMA,
    ParsedExports,
    parse_exports,
)
from standpipe.sources.folders import resolve_source_files, is_listing
from standpipe.sources.lookups import (
    Lookups,
    resolve_lookups,
    parse_lookup_lines,
    read_lookup_tables,
    unusable_lookup_files,
)
from standpipe.sources.tables import read_table
from standpipe.sources.workbooks import decode_survey_sheets
from standpipe.workspace import (
    materialize,
    create_empty_df,
    resolve_output_folder,
    scratch_scope,
    repartition_evenly,
    run_concurrently,
    stash,
)

INGESTED_STORE = "received"
SERIES = "series"
SHEETS = "sheets"
LOOKUPS = "lookups"
UNUSABLE_EXPORTS = "unusable_export_parts"
UNUSABLE_LOOKUPS = "unusable_lookup_files"
EXPORT_LEDGER = "export_files"
WORKBOOK_LEDGER = "survey_workbooks"
EDIT_LEDGER = "lookup_files"
LEDGERS = (EXPORT_LEDGER, WORKBOOK_LEDGER, EDIT_LEDGER)

SCHEMAS = {
    **dict.fromkeys(LEDGERS, "file_name string, arrived_at timestamp"),
    SERIES: SERIES_SCHEMA,
    UNUSABLE_EXPORTS: REJECTED_PARTS_SCHEMA,
    SHEETS: "file_name string, sheet string, row_no int, cells array<string>, error string",
    LOOKUPS: """
        kind string, code string, label string, arrived_at timestamp, file_name string,
        row_no int""",
    UNUSABLE_LOOKUPS: "file_name string, problem string",
}
HISTORY_SCHEMA = (
    "quarter_start date, report string, row_count bigint, measure_total double"
)

TableChanges = dict[str, Update | Replacement]


class IncomingFiles(NamedTuple):
    """New files by source type, each given as a folder, an archive table, or None."""

    exports: DataFrame | str | None = None
    workbooks: DataFrame | str | None = None
    lookup_edits: DataFrame | str | None = None


def refresh_dashboard(
    spark: SparkSession,
    batch: IncomingFiles,
    state_dir: str,
    output_dir: str,
    first_lookups: Lookups | str | None = None,
    settings: Settings = FAITHFUL,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Ingest new files, publish reports from all ingested data, and return a summary.

    ``first_lookups`` seeds the lookup tables and is only read on the first refresh. Each edition
    lists the rejected exports, workbooks and lookup files. An interrupted refresh is safe to
    retry, and the output doesn't depend on how the files were batched.
    """
    state = ingest_files(spark, batch, state_dir, first_lookups)
    Publisher(spark, output_dir, settings, max_file_bytes).publish(
        ParsedExports(state.read(SERIES), state.read(UNUSABLE_EXPORTS)),
        partial(state.read, SHEETS),
        Lookups.of(state.read(LOOKUPS), line_no=F.col("code")),
        **{UNUSABLE_LOOKUPS: state.read(UNUSABLE_LOOKUPS)},
    )
    return describe_publication(spark, output_dir)


def ingest_files(
    spark: SparkSession,
    batch: IncomingFiles,
    state_dir: str,
    first_lookups: Lookups | str | None = None,
) -> LayeredStore:
    """Ingest a batch of files into the state store and return the updated store.

    Files are keyed by name, so a renamed copy is ingested as a new file. A redelivered export or
    workbook replaces the stored version unless the stored version has a later arrival time. For
    each lookup code, the edit with the latest arrival time applies, regardless of ingestion order.
    """
    state = LayeredStore(spark, state_dir, INGESTED_STORE, SCHEMAS)

    def read_exports(files: DataFrame) -> dict[str, DataFrame]:
        return dict(zip((SERIES, UNUSABLE_EXPORTS), parse_exports(files)))

    def read_workbooks(files: DataFrame) -> dict[str, DataFrame]:
        return {SHEETS: decode_survey_sheets(files.drop("arrived_at"))}

    with scratch_scope():
        results = run_concurrently(
            spark,
            partial(
                _ingest_source,
                state,
                EXPORT_LEDGER,
                batch.exports,
                read_exports,
                EXPORT_PATTERN,
            ),
            partial(
                _ingest_source, state, WORKBOOK_LEDGER, batch.workbooks, read_workbooks
            ),
            partial(_apply_lookup_edits, state, batch.lookup_edits, first_lookups),
        )
        changes = {
            table: change for result in results for table, change in result.items()
        }
        return state.commit(changes) if changes else state


def run_dashboard_live_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = FAITHFUL,
) -> DataFrame:
    """Replay the archives into a new dashboard in quarterly batches and summarize each edition."""
    output_dir = resolve_output_folder(spark, output_dir)
    lookups = read_lookup_tables(spark, data_dir)
    archives = [read_table(spark, data_dir, name) for name in LEDGERS]
    quarters = reduce(
        DataFrame.union, [files.select(_arrival_quarter()) for files in archives]
    )

    history = create_empty_df(spark, StructType.fromDDL(HISTORY_SCHEMA))
    for (quarter_start,) in sorted(quarters.distinct().collect()):
        batch = IncomingFiles(
            *[files.filter(_arrival_quarter() == quarter_start) for files in archives]
        )
        summary = refresh_dashboard(
            spark, batch, output_dir, output_dir, lookups, settings
        )
        history = history.union(
            summary.select(F.lit(quarter_start), *history.columns[1:])
        )
    return history


def _arrival_quarter() -> Column:
    return F.trunc(utc_day(F.col("arrived_at")), "quarter")


def _ingest_source(
    state: LayeredStore,
    ledger: str,
    source: DataFrame | str | None,
    read: Callable[[DataFrame], dict[str, DataFrame]],
    pattern: str = "*",
) -> TableChanges:
    """Build upserts by file name for the ledger and the tables from ``read``; skip stale files."""
    if source is None:
        return {}
    files, replaced_files = resolve_source_files(state.spark, source, pattern), None
    stored_files = state.read(ledger).withColumnRenamed("arrived_at", "stored_at")
    redelivered = stash(
        files.select("file_name", "arrived_at").join(stored_files, "file_name")
    )
    if not redelivered.isEmpty():
        is_stale = F.col("arrived_at") < F.col("stored_at")
        replaced_files = redelivered.filter(~is_stale).select("file_name")
        files = join_on(files, redelivered.filter(is_stale), ["file_name"], "left_anti")
        if is_listing(files):
            files = repartition_evenly(files, "file_name")
    return {
        table: Update(df, replaced_files)
        for table, df in {ledger: files, **read(files)}.items()
    }


def _apply_lookup_edits(
    state: LayeredStore,
    source: DataFrame | str | None,
    first_lookups: Lookups | str | None,
) -> TableChanges:
    """Build the changes that merge in lookup edits, keeping the latest row per kind and code.

    Each row retains its arrival time. Rows seeded from ``first_lookups`` have none.
    """
    spark, changes, lookup_dfs = state.spark, {}, []
    if first_lookups is not None and not state.exists:
        lookup_dfs.append(
            resolve_lookups(spark, first_lookups).in_force().drop("line_no")
        )
    if source is not None:
        files = resolve_source_files(spark, source)
        edits = materialize(parse_lookup_lines(files))
        lookup_dfs.append(edits.filter(F.col("code").isNotNull()).drop("error"))

        def find_rejected_files(current_files: DataFrame) -> dict[str, DataFrame]:
            rejected = unusable_lookup_files(edits).join(
                current_files, "file_name", "left_semi"
            )
            return {UNUSABLE_LOOKUPS: rejected}

        changes = _ingest_source(state, EDIT_LEDGER, files, find_rejected_files)
    if lookup_dfs:
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        merged_df = reduce(union_by_name, lookup_dfs, state.read(LOOKUPS))
        latest_df = last_per_key(
            merged_df, ["kind", "code"], ["arrived_at", "file_name", "row_no"]
        )
        changes[LOOKUPS] = Replacement(latest_df)
    return changes
