"""Test that each incremental sync of a folder of small synthetic exports matches a full rebuild."""

import os
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest

from standpipe import filesystem
from standpipe.cli import main
from standpipe.plans.dashboard.fact_table import FACT_COLUMNS, fact_table
from standpipe.plans.store import folder_sync
from standpipe.plans.store.folder_sync import (
    open_synced_exports,
    sync_export_folder,
    synced_facts,
)
from standpipe.settings import CORRECTED, FAITHFUL, AccumulationMode
from standpipe.sources.exports import parse_export_series
from standpipe.sources.folders import list_folder
from standpipe.sources.lookups import read_lookup_tables
from tests.support.builders import (
    make_file_rows,
    make_lookup_rows,
    write_files,
    write_tables,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, edition, rows_of
from tests.support.faults import SimulatedCrash, list_scratch_files, crash_on_call


def make_export_csv(value: int, country: str = "Arden") -> str:
    return f",GDP (MER),POP\n,{country},{country}\n,\n,\n,\n,Base,Base\n2020,{value},{value}\n"


def listed(*pairs: tuple[str, str | None]) -> list[dict]:
    return make_lookup_rows(
        pairs or [("Arden", None), ("Corvo", None)], "old_name", "new_name"
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    files = {
        "b.csv": make_export_csv(1),
        "d.csv": make_export_csv(2),
        "e.csv": make_export_csv(7, "Corvo"),
    }
    return Path(write_files(tmp_path / "exports", files))


@pytest.fixture
def sync(spark, configure, folder, tmp_path):
    configure({"spark.sql.shuffle.partitions": "2"})

    def sync_and_verify(*countries: tuple[str, str | None]):
        tables_dir = tmp_path / "tables"
        lookups = read_lookup_tables(
            spark, write_tables(tables_dir, country_lookup=listed(*countries))
        )
        result = sync_export_folder(spark, str(folder), lookups, str(tmp_path))
        files = make_file_rows(
            {path.name: path.read_text() for path in folder.iterdir()}
        )
        write_tables(tables_dir, country_lookup=listed(*countries), export_files=files)
        assert_matches_sql(result.after, tables_dir, "fact_table")
        return result

    return sync_and_verify


def test_totals_are_updated_when_files_are_added_modified_or_deleted(
    spark, sync, folder, tmp_path
):
    scratch_before = list_scratch_files(spark)
    sync()
    (folder / "b.csv").unlink()
    write_files(
        folder,
        {"a.csv": make_export_csv(10), "c.csv": "", "notes.txt": make_export_csv(99)},
    )
    result = sync()
    assert (result.files_read, result.files_withdrawn) == (2, 1)
    assert_same_rows(
        rows_of(
            result.changes(),
            "file_name",
            "indicator",
            "action",
            "previous_value",
            "value",
        ),
        [
            ("a.csv", "GDP (MER)", "added", None, 10.0),
            ("a.csv", "POP", "added", None, 10.0),
            ("b.csv", "GDP (MER)", "removed", 1.0, None),
            ("b.csv", "POP", "removed", 1.0, None),
            ("d.csv", "GDP (MER)", "revalued", 3.0, 12.0),
            ("d.csv", "POP", "kept", 2.0, 2.0),
            ("e.csv", "GDP (MER)", "kept", 7.0, 7.0),
            ("e.csv", "POP", "kept", 7.0, 7.0),
        ],
    )
    assert rows_of(result.set_aside, "file_name", "reason") == [("c.csv", "empty")]
    rewritten = spark.read.parquet(
        str(edition(tmp_path, "synced_exports") / "*_facts" / "rows")
    )
    assert sorted(rows_of(rewritten, "file_name")) == [
        ("a.csv",),
        ("a.csv",),
        ("d.csv",),
    ]

    # The edit to a.csv must be detected even though its size and mtime are unchanged.
    mtime_ns = (folder / "a.csv").stat().st_mtime_ns
    write_files(
        folder, {"a.csv": make_export_csv(30, "Corvo"), "c.csv": make_export_csv(4)}
    )
    os.utime(folder / "a.csv", ns=(mtime_ns, mtime_ns))
    assert sync().set_aside.isEmpty()
    assert list_scratch_files(spark) <= scratch_before


def test_failed_or_noop_sync_leaves_store_unchanged(spark, sync, folder, tmp_path):
    initial_rows = rows_of(sync().after)
    (folder / "b.csv").unlink()
    with pytest.raises(SimulatedCrash), crash_on_call(filesystem, "replace_text"):
        sync()
    assert_same_rows(
        rows_of(synced_facts(open_synced_exports(spark, str(tmp_path)))), initial_rows
    )
    sync()
    current_edition = edition(tmp_path, "synced_exports")
    assert (
        sync()[3:] == (0, 0) and edition(tmp_path, "synced_exports") == current_edition
    )


def test_lookup_changes_relabel_facts_without_rereading_files(sync):
    assert sync(("Arden", None)).after.count() == 4
    result = sync(("Arden", "Union"), ("Corvo", "Union"))
    assert (
        result.files_read == 0 and result.after.agg({"value": "max"}).first()[0] == 10
    )


def test_file_deleted_during_sync_is_reported_and_retried(sync, folder):
    def list_then_delete_file(*args):
        listing = list_folder(*args)
        (folder / "b.csv").unlink()
        return listing

    with mock.patch.object(folder_sync, "list_folder", list_then_delete_file):
        assert rows_of(sync().set_aside, "file_name", "reason") == [
            ("b.csv", "missing")
        ]
    write_files(folder, {"b.csv": make_export_csv(1)})
    assert sync().set_aside.isEmpty()


@pytest.mark.parametrize(
    "settings",
    [
        CORRECTED,
        replace(
            FAITHFUL, accumulation=AccumulationMode.BY_SERIES, keep_missing_values=True
        ),
        replace(FAITHFUL, accumulation=AccumulationMode.NONE),
    ],
)
def test_sync_matches_full_rebuild_with_non_default_settings(
    spark, as_if_large, folder, tmp_path, settings
):
    lookups = read_lookup_tables(
        spark, write_tables(tmp_path / "tables", country_lookup=listed())
    )
    sync_export_folder(spark, str(folder), lookups, str(tmp_path), settings)
    (folder / "d.csv").unlink()
    write_files(
        folder, {"a.csv": make_export_csv(5).replace("2020", "2021") + "2019,x,3"}
    )
    synced = sync_export_folder(
        spark, str(folder), lookups, str(tmp_path), settings
    ).after
    rebuilt = fact_table(
        parse_export_series(list_folder(spark, str(folder))), lookups, settings
    ).facts
    assert_same_rows(rows_of(synced), rows_of(rebuilt, *FACT_COLUMNS))


def test_cli_syncs_folder(spark, folder, tmp_path, capsys):
    headers = [
        "old_name,new_name\nArden",
        "Indicator,New_Indicator",
        "Scenario,New_Scenario",
    ]
    lookups = write_files(
        tmp_path / "lookups", {f"{n}.csv": t for n, t in enumerate(headers)}
    )
    main(
        ["sync", f"--exports={folder}", f"--lookups={lookups}", f"--output={tmp_path}"]
    )
    assert capsys.readouterr().out.startswith("3 files read, 0 ")
