"""Publish all dashboard reports as a single edition of CSV files with stable names.

Consumers only need the manifest path, ``publication/current.json``. In the manifest, ``edition``
is the edition's folder. Each entry in ``reports`` lists its ``files`` in row order, their sizes
(``file_bytes``), its ``header`` and the ``measure`` column used for control totals. ``sha256`` maps
each file to its checksum.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.plans.dashboard import differences, keys
from standpipe.plans.dashboard.build import (
    ReportData,
    build_control_totals,
    load_facts,
    write_forecast_reports,
)
from standpipe.plans.survey.history import (
    HISTORY_REPORT,
    delivered_sheets,
    write_survey_history,
)
from standpipe.settings import FAITHFUL, Settings
from standpipe.sinks.csv_files import MAX_FILE_BYTES, WrittenFile, get_checksums
from standpipe.sinks.csv_report import read_column, write_listing
from standpipe.sinks.publish import new_edition, read_manifest
from standpipe.sources.exports import ParsedExports
from standpipe.sources.lookups import Lookups, read_lookup_tables
from standpipe.sources.tables import read_table
from standpipe.sources.workbooks import TOTAL_COLUMNS
from standpipe.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    run_concurrently,
)

PUBLICATION = "publication"

# The file name that the dashboard expects for each report.
FILE_NAMES = {
    "forecast_fact_table": "BasicIndicators_abs",
    "full_access_year_report": "YearFull_access",
    "progress_rate_report": "progressRates_abs",
    "progress_factor_report": "progressRates_dif",
    "scenario_difference_report": "BasicIndicators_dif",
    "survey_history_report": "JMP",
    "country": "KEYCountries",
    "sector": "KEYSectors",
    "commitment": "KEYCommitments",
    "access_level": "KEYAccessLevels",
    "year": "KEYYears",
}


@dataclass(frozen=True)
class Publisher:
    """Writes editions of the eleven reports to ``output_dir``.

    ``file_names`` overrides entries of ``FILE_NAMES``. Reports of ``max_file_bytes`` or larger are
    split into multiple files.
    """

    spark: SparkSession
    output_dir: str
    settings: Settings = FAITHFUL
    max_file_bytes: int = MAX_FILE_BYTES
    file_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        names = self._names
        if names.keys() != FILE_NAMES.keys() or len(set(names.values())) < len(names):
            raise ValueError(
                f"file_names must give distinct names to some of {list(FILE_NAMES)}"
            )

    def publish(
        self,
        exports: ParsedExports | DataFrame | str,
        load_sheets: Callable[[], DataFrame],
        lookups: Lookups | str,
        **listings: DataFrame,
    ) -> None:
        """Publish a new edition.

        ``load_sheets`` returns the decoded workbooks. Each listing is written to its own subfolder.
        """
        spark = self.spark
        settings = self.settings
        reports = {}
        checksums = {}

        def write_report(report: ReportData) -> None:
            layout, df, measure = report
            files = layout.write_files(
                df, edition_dir, self._names[layout.name], self.max_file_bytes
            )
            header = list(layout.headers.values())
            reports[layout.name] = _entry(files, header, layout.headers[measure])
            checksums.update(get_checksums(files))

        def write_forecasts_and_key_tables() -> None:
            facts, labels = load_facts(spark, exports, lookups, edition_dir, settings)

            def write_forecast(report: ReportData) -> None:
                write_report(_apply_publication_order(report, facts, settings))

            run_concurrently(
                spark,
                lambda: write_forecast_reports(facts, labels, settings, write_forecast),
                lambda: run_concurrently(
                    spark,
                    *[
                        partial(write_report, report)
                        for report in _build_key_table_reports(facts)
                    ],
                ),
            )

        def write_survey() -> None:
            file_name = self._names[HISTORY_REPORT]
            max_bytes = self.max_file_bytes
            with scratch_scope():
                _, header, files = write_survey_history(
                    load_sheets(), edition_dir, settings, file_name, max_bytes
                )
            reports[HISTORY_REPORT] = _entry(
                files, header, TOTAL_COLUMNS["total_basic"]
            )
            checksums.update(get_checksums(files))

        metadata = {"reports": reports, "sha256": checksums}
        with scratch_scope(), new_edition(
            spark, self.output_dir, PUBLICATION, metadata
        ) as edition_dir:
            listing_writers = [
                partial(write_listing, df, filesystem.join(edition_dir, name))
                for name, df in listings.items()
            ]
            run_concurrently(
                spark, write_forecasts_and_key_tables, write_survey, *listing_writers
            )

    @property
    def _names(self) -> dict[str, str]:
        return FILE_NAMES | dict(self.file_names)


def publish_dashboard(
    spark: SparkSession,
    exports: DataFrame | str,
    workbooks: DataFrame | str,
    lookups: Lookups | str,
    output_dir: str,
    settings: Settings = FAITHFUL,
    max_file_bytes: int = MAX_FILE_BYTES,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the five forecast reports, the survey history and the five key tables together.

    Each input is a folder or an archive. Rejected exports and workbooks are listed in subfolders
    of the same edition. Returns the summary from ``describe_publication``.
    """
    publisher = Publisher(spark, output_dir, settings, max_file_bytes, file_names or {})
    publisher.publish(exports, partial(delivered_sheets, spark, workbooks), lookups)
    return describe_publication(spark, output_dir)


def describe_publication(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarize the current edition, reading it through the manifest as the dashboard would.

    Returns one row per ``report`` with the ``row_count`` and ``measure_total`` computed from its
    ``files``, and their ``file_bytes``. The result is unaffected by later editions.
    """
    manifest = read_manifest(spark, output_dir, PUBLICATION)
    if manifest is None:
        raise FileNotFoundError(f"nothing has been published in {output_dir}")
    edition_dir = filesystem.join(output_dir, PUBLICATION, manifest["edition"])

    def summarize_report(report: str, entry: dict[str, Any]) -> DataFrame:
        paths = [filesystem.join(edition_dir, name) for name in entry["files"]]
        header = entry["header"]
        return read_column(
            spark, paths, len(header), header.index(entry["measure"])
        ).select(
            F.lit(report).alias("report"),
            *build_control_totals("cell"),
            F.lit(entry["files"]).alias("files"),
            F.lit(entry["file_bytes"]).cast("array<bigint>").alias("file_bytes"),
        )

    summaries = [summarize_report(*item) for item in manifest["reports"].items()]
    return reduce(DataFrame.unionByName, summaries).drop("measure_count")


def run_dashboard_publication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = FAITHFUL,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Publish all eleven dashboard reports from the archived files and return a summary."""
    return publish_dashboard(
        spark,
        read_table(spark, data_dir, "export_files"),
        read_table(spark, data_dir, "survey_workbooks"),
        read_lookup_tables(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        settings,
        max_file_bytes,
    )


def _entry(files: list[WrittenFile], header: list[str], measure: str) -> dict[str, Any]:
    names, sizes, _ = zip(*files)
    return {"files": names, "file_bytes": sizes, "header": header, "measure": measure}


def _apply_publication_order(
    report: ReportData, facts: DataFrame, settings: Settings
) -> ReportData:
    """Order the difference report's scenarios by first appearance; leave other reports as is."""
    if report.layout != differences.DIFFERENCE_REPORT:
        return report
    report_df = materialize(
        differences.with_first_appearance(report.rows, facts, settings)
    )
    return ReportData(
        differences.DIFFERENCE_REPORT_BY_APPEARANCE, report_df, report.measure
    )


def _build_key_table_reports(facts: DataFrame) -> list[ReportData]:
    key_tables = materialize(keys.dashboard_key_tables(facts))
    return [
        ReportData(
            keys.get_key_table_layout(name),
            key_tables.filter(F.col("dimension") == name),
            "number",
        )
        for name in keys.LABEL_HEADERS
    ]
