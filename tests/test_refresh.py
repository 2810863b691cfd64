"""Tests that each incremental refresh matches a full publication of all files received so far."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from standpipe import filesystem
from standpipe.cli import main
from standpipe.plans.dashboard.publication import FILE_NAMES, publish_dashboard
from standpipe.plans.dashboard.refresh import (
    LEDGERS,
    IncomingFiles,
    ingest_files,
    refresh_dashboard,
    run_dashboard_live_refresh,
)
from standpipe.plans.dashboard.revisions import edition_changes
from standpipe.plans.intake.lookups import lookup_merge
from standpipe.sources.lookups import LOOKUP_HEADERS, Lookups, read_lookup_tables
from standpipe.sources.tables import SCHEMAS, read_table
from standpipe.sql import load_sql
from tests.support import naive_exports, naive_workbooks
from tests.support.builders import (
    BASE_TIMESTAMP,
    make_arrow_table,
    make_lookup_rows,
    with_ids,
    write_files,
    write_tables,
)
from tests.support.compare import (
    assert_same_rows,
    edition,
    read_report,
    rows_of,
    run_sql,
    read_stored_rows,
)
from tests.support.faults import SimulatedCrash, list_scratch_files, crash_on_call

MEASURES = {
    "full_access_year_report": "first_year",
    "progress_rate_report": "progress_rate",
    "progress_factor_report": "factor",
    "scenario_difference_report": "value",
}


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/Lima",
        }
    )


def make_export_csv(country: str, value: int = 1) -> str:
    return f",POP\n,{country}\n,\n,\n,\n,Base\n2020,{value}"


def read_reports_via_manifest(output_dir: Path) -> dict[str, bytes]:
    """Read each report as a consumer would, locating its files through the current manifest."""
    manifest = json.loads((output_dir / "publication" / "current.json").read_text())
    edition_dir = output_dir / "publication" / manifest["edition"]
    return {
        report: b"".join((edition_dir / name).read_bytes() for name in entry["files"])
        for report, entry in manifest["reports"].items()
    }


def compute_expected_report_totals(data_dir: str, scratch_dir: Path) -> list[tuple]:
    """Compute each report's row count and sum of absolute values using plain Python and SQL."""
    lookups = {kind: {} for kind in LOOKUP_HEADERS}
    for kind, code, label, *_ in naive_exports.merged_lookups(data_dir):
        lookups[kind][code or None] = label or None
    facts = naive_exports.build_fact_rows(data_dir, lookups=lookups)
    countries = make_lookup_rows(lookups["country"].items(), "old_name", "new_name")
    tables_dir = write_tables(
        scratch_dir, forecast_facts=with_ids(facts), country_lookup=countries
    )

    measures = {report: [] for report in FILE_NAMES}
    measures["forecast_fact_table"] = [row["value"] for row in facts]
    measures["survey_history_report"] = [
        row[6] for row in naive_workbooks.history(data_dir)
    ]
    for report, column in MEASURES.items():
        measures[report] = run_sql(tables_dir, load_sql(report))[column].to_pylist()
    key_tables = run_sql(tables_dir, load_sql("dashboard_key_tables"))
    for name, number in rows_of(key_tables, "dimension", "number"):
        measures[name].append(number)
    return [
        (
            report,
            len(values),
            math.fsum(abs(v) for v in values if v and math.isfinite(v)),
        )
        for report, values in measures.items()
    ]


def test_quarterly_refreshes_are_cumulative(spark, odd_dir, tmp_path):
    july = datetime(2025, 7, 1, tzinfo=UTC)
    tables = {name: read_stored_rows(odd_dir, name) for name in SCHEMAS}
    for name in LEDGERS:
        for hour, row in enumerate(tables[name][len(tables[name]) // 2 :]):
            row["arrived_at"] = july + timedelta(hours=hour)
    early = {
        name: [row for row in tables[name] if row["arrived_at"] < july]
        for name in LEDGERS
    }
    dirs_by_quarter = {
        date(2025, 1, 1): write_tables(tmp_path / "early", **tables | early),
        date(2025, 7, 1): write_tables(tmp_path / "all", **tables),
    }
    expected = [
        (quarter_start, *row)
        for quarter_start, data_dir in dirs_by_quarter.items()
        for row in compute_expected_report_totals(data_dir, tmp_path / "built")
    ]
    assert_same_rows(
        rows_of(run_dashboard_live_refresh(spark, str(tmp_path / "all"))), expected
    )


def test_batched_refresh_matches_full_publication_after_crash_and_retry(
    spark, odd_dir, tmp_path
):
    files = IncomingFiles(*[read_table(spark, odd_dir, name) for name in LEDGERS])
    lookups = read_lookup_tables(spark, odd_dir)
    merged = lookup_merge(lookups, files.lookup_edits)
    publish_dashboard(
        spark, *files[:2], Lookups.of(merged, merged.code), str(tmp_path / "at once")
    )

    def refresh(is_late: bool) -> None:
        cutoff = BASE_TIMESTAMP + timedelta(hours=2)
        batch = IncomingFiles(
            *[df.filter((df.arrived_at >= cutoff) == is_late) for df in files]
        )
        refresh_dashboard(
            spark, batch, str(tmp_path / "state"), str(tmp_path / "live"), lookups
        )

    initial_scratch_files = list_scratch_files(spark)
    refresh(is_late=True)
    first_reports = read_reports_via_manifest(tmp_path / "live")
    with pytest.raises(SimulatedCrash), crash_on_call(
        filesystem, "replace_text", call=2
    ):
        refresh(is_late=False)
    assert read_reports_via_manifest(tmp_path / "live") == first_reports
    refresh(is_late=False)
    assert (
        first_reports
        != read_reports_via_manifest(tmp_path / "live")
        == read_reports_via_manifest(tmp_path / "at once")
    )
    assert list_scratch_files(spark) <= initial_scratch_files

    def read_sorted_rows(output: str, report: str) -> list:
        return sorted(
            read_report(edition(tmp_path / output, "publication") / report)[1]
        )

    for report in ("unusable_input", "rejected_workbooks"):
        assert (
            read_sorted_rows("live", report)
            == read_sorted_rows("at once", report)
            != []
        )
    assert [name for name, _ in read_sorted_rows("live", "unusable_lookup_files")] == [
        "d.csv",
        "f.csv",
    ]


def test_ingest_keeps_latest_file_version_by_arrival_time(spark, tmp_path):
    for day, expected_value in [(2, "2"), (1, "2"), (3, "3")]:
        file = {
            "file_name": "a.csv",
            "arrived_at": BASE_TIMESTAMP + timedelta(days=day),
        }
        exports = make_arrow_table(
            "export_files", [file | {"content": make_export_csv("Arden", day)}]
        )
        state = ingest_files(
            spark, IncomingFiles(spark.createDataFrame(exports)), str(tmp_path)
        )
        assert rows_of(state.read("series").select("points.cell")) == [
            ([expected_value],)
        ]


def test_refresh_command_applies_new_lookup_edits_to_earlier_exports(spark, tmp_path):
    exports = write_files(
        tmp_path / "in",
        {"a.csv": make_export_csv("Arden"), "c.csv": make_export_csv("Corvo")},
    )
    old_edits = write_files(
        tmp_path / "first", {"a.csv": "old_name,new_name\nArden,New Arden"}
    )
    ingest_files(spark, IncomingFiles(exports, lookup_edits=old_edits), str(tmp_path))
    new_edits = write_files(tmp_path / "second", {"b.csv": "old_name,new_name\nCorvo,"})
    main(
        [
            "refresh",
            f"--lookup-edits={new_edits}",
            f"--state={tmp_path}",
            f"--output={tmp_path}",
        ]
    )
    countries = (tmp_path / "publication" / "current" / "KEYCountries.csv").read_text()
    assert countries.splitlines()[1:] == ["1,Corvo", "2,New Arden"]


def test_refresh_reports_changes_and_can_be_rolled_back(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "2"})
    folder = str(tmp_path)
    exports = write_files(tmp_path / "in", {"a.csv": make_export_csv("Arden")})
    old_edits = write_files(tmp_path / "first", {"a.csv": "old_name,new_name\nArden,"})
    refresh_dashboard(
        spark, IncomingFiles(exports, lookup_edits=old_edits), folder, folder
    )
    original_reports = read_reports_via_manifest(tmp_path)
    new_edits = write_files(
        tmp_path / "second", {"b.csv": "old_name,new_name\nArden,New Arden"}
    )
    refresh_dashboard(spark, IncomingFiles(lookup_edits=new_edits), folder, folder)

    countries = (
        edition_changes(spark, folder).filter("report = 'country'").orderBy("change")
    )
    changes = [(sorted(row.record.values()), row.change) for row in countries.collect()]
    assert changes == [(["1", "Arden"], -1), (["1", "New Arden"], 1)]
    main(["rollback", "publication", f"--output={folder}"])
    assert read_reports_via_manifest(tmp_path) == original_reports
