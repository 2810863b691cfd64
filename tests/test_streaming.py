"""Streaming tests with out-of-order input parts, a restart after each part, and batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from standpipe.catalog import discover_table_jobs
from standpipe.sources.folders import record_new_files
from standpipe.sources.lookups import read_lookup_tables
from standpipe.sources.tables import watch_table
from standpipe.streaming.deliveries import (
    ARRIVED_EXPORTS,
    cells_table,
    ingest_export_folder,
    rejected_sheets_table,
    rejected_parts_table,
)
from standpipe.streaming.monitoring import export_sessions_table, start_export_sessions
from standpipe.streaming.reports import run_stream_baseline_differences
from tests.support import naive_exports, naive_workbooks
from tests.support.builders import (
    FASTER_VARIANT,
    BASE_TIMESTAMP,
    make_arrow_table,
    make_fact,
    with_ids,
    write_files,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    read_stored_rows,
)
from tests.support.faults import list_scratch_files
from tests.support.jobs import recorded_plans


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def write_input_part(folder: Path, table: str, part: int, rows: list[dict]) -> None:
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    staging_path = folder / "draft.parquet"
    pq.write_table(make_arrow_table(table, rows), staging_path)
    staging_path.rename(folder / f"{table}.parquet" / f"{part}.parquet")


def run_incrementally(spark, job: str, data_dir: str, table: str, folder: Path):
    rows = read_stored_rows(data_dir, table)
    random.Random(5).shuffle(rows)
    for part in range(2):
        delete_last_commit(folder)
        write_input_part(folder, table, part, rows[part::2])
        result = discover_table_jobs()[job](spark, str(folder), str(folder))
    return result


@pytest.mark.parametrize(
    "job",
    [
        "stream_full_access_year",
        "stream_baseline_differences",
        "stream_load_monitor",
        "stream_export_sessions",
    ],
)
def test_fact_streams_match_reference_sql(spark, odd_dir, tmp_path, job):
    assert_matches_sql(
        run_incrementally(spark, job, odd_dir, "forecast_facts", tmp_path), odd_dir, job
    )


def test_each_cell_is_accepted_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    accepted_df = run_incrementally(
        spark, "stream_cell_dedup", odd_dir, "forecast_cells", tmp_path
    )
    assert_matches_sql(accepted_df, odd_dir, "stream_cell_dedup")
    stored_df = cells_table(spark, str(tmp_path)).read()
    key_columns = ("file_id", "row_no", "col_no")
    input_keys = set(
        naive_exports.select_columns(
            read_stored_rows(odd_dir, "forecast_cells"), key_columns
        )
    )
    assert_same_rows(rows_of(stored_df, *key_columns), input_keys)
    assert set(rows_of(stored_df, "outcome")) == {
        ("accepted",),
        ("bad_header",),
        ("bad_year",),
    }


def test_workbook_stream(spark, odd_dir, tmp_path):
    latest_df = run_incrementally(
        spark, "stream_workbook_ingest", odd_dir, "survey_workbooks", tmp_path
    )
    assert_same_rows(rows_of(latest_df), naive_workbooks.newest_coverage(odd_dir))
    rejected_df = rejected_sheets_table(spark, str(tmp_path)).read()
    expected_problems = [
        row[:3] for row in naive_workbooks.validation(odd_dir) if row[2]
    ]
    assert_same_rows(
        rows_of(rejected_df, "file_name", "sheet", "problem"), expected_problems
    )


def test_export_folder_stream(spark, odd_dir, tmp_path):
    files = naive_exports.select_columns(
        read_stored_rows(odd_dir, "export_files"), ("file_name", "content")
    )
    top_level_files = [file for file in files if "/" not in file[0]]
    lookups = read_lookup_tables(spark, odd_dir)
    for part in range(2):
        delete_last_commit(tmp_path)
        folder = write_files(tmp_path / "in", dict(top_level_files[part::2]))
        with recorded_plans() as plans:
            facts = ingest_export_folder(
                spark, folder, lookups, str(tmp_path), files_per_batch=3
            )
    # Expect one parse per new batch, plus one for the replayed batch.
    batch_count = (
        -(-sum(name.endswith(".csv") for name, _ in top_level_files[1::2]) // 3) + 1
    )
    assert sum("FEFF" in plan for plan in plans[None]) == batch_count

    expected = [
        row for row in naive_exports.build_yearly_facts(odd_dir) if "/" not in row[0]
    ]
    assert_same_rows(rows_of(facts), expected)
    rejected_parts = rows_of(rejected_parts_table(spark, str(tmp_path)).read())
    expected = [
        row for row in naive_exports.unusable_parts(odd_dir) if "/" not in row[0]
    ]
    assert_same_rows(rejected_parts, expected)


def test_stream_rejects_file_deleted_after_discovery_and_continues(
    spark, odd_dir, tmp_path
):
    export_csv = ",POP\n,Arden\n,\n,\n,\n,Base\n2020,1"
    folder = write_files(
        tmp_path / "in", dict.fromkeys(["gone.csv", "caf\udce9.csv"], export_csv)
    )
    record_new_files(spark, folder, str(tmp_path / ARRIVED_EXPORTS))
    Path(folder, "gone.csv").unlink()
    lookups = read_lookup_tables(spark, odd_dir)
    initial_scratch_files = list_scratch_files(spark)
    ingest_export_folder(spark, folder, lookups, str(tmp_path))

    delete_last_commit(tmp_path)
    write_files(Path(folder), {"later.csv": export_csv})
    facts = ingest_export_folder(spark, folder, lookups, str(tmp_path))
    assert sorted(rows_of(facts, "file_name")) == [("caf\\xe9.csv",), ("later.csv",)]
    rejected_parts = rows_of(rejected_parts_table(spark, str(tmp_path)).read())
    assert rejected_parts == [("gone.csv", "file", None, "missing", 0)]
    assert list_scratch_files(spark) <= initial_scratch_files


def test_salt_count_is_pinned_by_checkpoint(spark, tmp_path):
    facts = with_ids(
        [make_fact(2030, 50.0), *[make_fact(2030, 60.0, **FASTER_VARIANT)] * 20]
    )
    write_input_part(tmp_path, "forecast_facts", 0, facts[:1])
    run_stream_baseline_differences(spark, str(tmp_path), str(tmp_path), salts=2)
    write_input_part(tmp_path, "forecast_facts", 1, facts[1:])
    with pytest.raises(ValueError, match="started with 2 salts"):
        run_stream_baseline_differences(spark, str(tmp_path), str(tmp_path), salts=5)
    assert (
        run_stream_baseline_differences(spark, str(tmp_path), str(tmp_path)).count()
        == 20
    )


def test_late_fact_merges_two_sessions_in_running_stream(spark, tmp_path):
    def make_facts_at(*minutes: int) -> list[dict]:
        timestamps = [
            BASE_TIMESTAMP.replace(hour=minute // 60, minute=minute % 60)
            for minute in minutes
        ]
        return with_ids(
            [make_fact(2020, None, exported_at=timestamp) for timestamp in timestamps]
        )

    def await_session_sizes() -> list[tuple]:
        query.processAllAvailable()
        return sorted(
            rows_of(export_sessions_table(spark, str(tmp_path)).read(), "facts")
        )

    write_input_part(tmp_path, "forecast_facts", 0, make_facts_at(0, 60, 91))
    facts = watch_table(spark, str(tmp_path), "forecast_facts")
    query = start_export_sessions(facts, str(tmp_path), interval="100 milliseconds")
    try:
        assert await_session_sizes() == [(1,), (1,), (1,)]
        write_input_part(tmp_path, "forecast_facts", 1, make_facts_at(30))
        assert await_session_sizes() == [(1,), (3,)]
    finally:
        query.stop()
