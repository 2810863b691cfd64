"""Main pipeline: build the dashboard's five reports from exports and lookups.

Exports are passed as a directory or an archive table, and lookups as a directory or ``Lookups``.
Only the published edition outlives a run. Parsed exports are released once the facts are stored.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.functions.arithmetic import is_finite, zero_fill
from standpipe.plans.dashboard.differences import (
    DIFFERENCE_REPORT,
    scenario_difference_report,
)
from standpipe.plans.dashboard.fact_table import FACT_COLUMNS, FACT_REPORT, fact_table
from standpipe.plans.dashboard.full_access import (
    FULL_ACCESS_REPORT,
    full_access_year_report,
)
from standpipe.plans.dashboard.progress import (
    FACTOR_REPORT,
    progress_factor_report,
    progress_rate_report,
    get_rate_report_layout,
)
from standpipe.settings import CORRECTED, FAITHFUL, Settings
from standpipe.sinks.csv_report import Report, write_listing
from standpipe.sinks.publish import new_edition
from standpipe.sources.exports import EXPORT_PATTERN, ParsedExports, parse_exports
from standpipe.sources.folders import resolve_source_files
from standpipe.sources.lookups import Lookups, resolve_lookups
from standpipe.workspace import (
    materialize_locally,
    materialize,
    scratch_scope,
    new_scratch_path,
    run_concurrently,
    store,
)

DASHBOARD_OUTPUT = "dashboard"
TYPED_FACTS_TABLE = "typed_facts"
REJECTED_INPUT = "unusable_input"
SUPERSEDED_ROWS = "superseded_rows"

Written = TypeVar("Written")


class ReportData(NamedTuple):
    """A report's layout, its rows, and the measure column used for control totals."""

    layout: Report
    rows: DataFrame
    measure: str


def build_dashboard(
    spark: SparkSession,
    exports: DataFrame | str,
    lookups: Lookups | str,
    output_dir: str,
    settings: Settings = FAITHFUL,
) -> DataFrame:
    """Build the fact table once and publish it with four reports as a ``dashboard`` edition.

    The edition also lists rejected input. A failed run leaves the published output unchanged.
    ``settings`` defines the years and selects the faithful or corrected figures.

    Returns control totals computed from the written files: each report's ``row_count``, and the
    ``measure_count`` and absolute ``measure_total`` of the finite values in its measure column.
    """

    def write_report(report: ReportData) -> DataFrame:
        layout, report_df, measure_col = report
        path = filesystem.join(edition_dir, layout.name)
        layout.write(report_df, path)
        written_df = layout.read(spark, path, report_df.schema)
        totals_df = written_df.select(
            F.lit(layout.name).alias("report"), *build_control_totals(measure_col)
        )
        return materialize_locally(totals_df)

    with scratch_scope(), new_edition(
        spark, output_dir, DASHBOARD_OUTPUT
    ) as edition_dir:
        facts_df, lookups = load_facts(spark, exports, lookups, edition_dir, settings)
        control_totals = write_forecast_reports(
            facts_df, lookups, settings, write_report
        )
    return reduce(DataFrame.unionByName, control_totals)


def build_fact_report(
    spark: SparkSession,
    exports: DataFrame | str,
    lookups: Lookups | str,
    output_dir: str,
    settings: Settings = FAITHFUL,
) -> DataFrame:
    """Publish only the fact table, as a CSV report in source order and as Parquet; return it."""
    with scratch_scope(), new_edition(
        spark, output_dir, FACT_REPORT.name
    ) as edition_dir:
        path = filesystem.join(edition_dir, TYPED_FACTS_TABLE)
        facts_df, _ = load_facts(spark, exports, lookups, edition_dir, settings, path)
        FACT_REPORT.write(facts_df, filesystem.join(edition_dir, FACT_REPORT.name))
    return facts_df.select(*FACT_COLUMNS)


def build_typed_facts(
    spark: SparkSession,
    exports: DataFrame | str,
    lookups: Lookups | str,
    output_dir: str,
    settings: Settings = CORRECTED,
) -> DataFrame:
    """Publish the fact table as Parquet, with scenario codes and yearly values, and return it."""
    with scratch_scope(), new_edition(
        spark, output_dir, TYPED_FACTS_TABLE
    ) as edition_dir:
        path = filesystem.join(edition_dir, TYPED_FACTS_TABLE)
        return load_facts(spark, exports, lookups, edition_dir, settings, path)[0]


def load_facts(
    spark: SparkSession,
    exports: ParsedExports | DataFrame | str,
    lookups: Lookups | str,
    edition_dir: str,
    settings: Settings,
    path: str | None = None,
) -> tuple[DataFrame, Lookups]:
    """Build and store the fact table, and return it with the lookups used to label it.

    ``path`` defaults to a shared scratch location. Rejected input and superseded rows are
    written to ``edition_dir``.
    """
    path = path or new_scratch_path(spark)

    def load_exports() -> ParsedExports:
        if isinstance(exports, ParsedExports):
            return exports
        return parse_exports(resolve_source_files(spark, exports, EXPORT_PATTERN))

    def load_lookups() -> Lookups:
        with parse_scope.outside():
            return resolve_lookups(spark, lookups)

    def build_facts() -> DataFrame:
        facts_df, superseded_df = fact_table(series_df, resolved_lookups, settings)
        if superseded_df is not None:
            superseded_df.write.parquet(filesystem.join(edition_dir, SUPERSEDED_ROWS))
        return store(facts_df, path)

    with scratch_scope() as parse_scope:
        (series_df, rejected_df), resolved_lookups = run_concurrently(
            spark, load_exports, load_lookups
        )
        write_rejected = partial(
            write_listing, rejected_df, filesystem.join(edition_dir, REJECTED_INPUT)
        )
        return run_concurrently(spark, build_facts, write_rejected)[0], resolved_lookups


def write_forecast_reports(
    facts_df: DataFrame,
    lookups: Lookups,
    settings: Settings,
    write: Callable[[ReportData], Written],
) -> list[Written]:
    """Call ``write`` concurrently for the fact table and the four reports derived from it."""
    spark = facts_df.sparkSession

    def write_full_access() -> Written:
        report_df = full_access_year_report(facts_df, lookups.country, settings)
        return write(ReportData(FULL_ACCESS_REPORT, report_df, "year_text"))

    def write_differences() -> Written:
        report_df = scenario_difference_report(facts_df, settings)
        return write(ReportData(DIFFERENCE_REPORT, report_df, "value"))

    def write_progress() -> list[Written]:
        rates_df = materialize(progress_rate_report(facts_df, settings))
        return run_concurrently(
            spark,
            lambda: write(
                ReportData(get_rate_report_layout(settings), rates_df, "progress_rate")
            ),
            lambda: write(
                ReportData(FACTOR_REPORT, progress_factor_report(rates_df), "factor")
            ),
        )

    write_facts = partial(write, ReportData(FACT_REPORT, facts_df, "value"))
    *results, progress_results = run_concurrently(
        spark, write_facts, write_full_access, write_differences, write_progress
    )
    return results + progress_results


def build_control_totals(measure_col: str) -> list[Column]:
    """Build aggregates for the row count, and the count and absolute sum of finite values."""
    numeric_value = F.col(measure_col).try_cast("double")
    finite_abs_value = F.when(is_finite(numeric_value), F.abs(numeric_value))
    return [
        F.count("*").alias("row_count"),
        F.count(finite_abs_value).alias("measure_count"),
        zero_fill(F.sum(finite_abs_value)).alias("measure_total"),
    ]
