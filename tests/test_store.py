"""Tests for idempotency, crash recovery and side outputs of jobs that maintain stored tables."""

import bisect
import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from standpipe import filesystem
from standpipe.cli import main
from standpipe.plans.dashboard.extracts import (
    run_dashboard_scenario_sample,
    scenario_sample,
)
from standpipe.plans.intake.lookups import lookup_merge, run_lookup_merge
from standpipe.plans.store import profile
from standpipe.plans.store.csv_export import run_ordered_fact_csv
from standpipe.plans.store.export_merge import run_export_fact_merge
from standpipe.plans.store.progress_refresh import (
    StoredProgress,
    run_incremental_progress_refresh,
)
from standpipe.plans.store.restatement import (
    lookup_edit_restatement,
    run_lookup_edit_restatement,
)
from standpipe.plans.store.upsert import (
    open_latest_facts_table,
    run_fact_table_upsert,
    upsert_by_month,
)
from standpipe.sources.lookups import read_lookup_folder
from standpipe.sources.lookups import read_lookup_tables
from standpipe.sources.tables import read_table
from standpipe.vocabulary import SERIES_KEY, SERIES_YEAR_KEY, VARIANT_KEY
from tests.support.builders import BASE_TIMESTAMP, make_fact, make_facts_df
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    edition,
    read_report,
    rows_of,
    read_stored_rows,
)
from tests.support.faults import SimulatedCrash, crash_on_call
from tests.support.naive_exports import select_columns, restatement

MONTH = timedelta(days=31)


def test_upsert_resumes_after_crash(spark, odd_dir, tmp_path):
    table = open_latest_facts_table(spark, str(tmp_path))
    with pytest.raises(SimulatedCrash), crash_on_call(filesystem, "touch", call=3):
        upsert_by_month(read_table(spark, odd_dir, "forecast_facts"), table)
    commits_before_crash = table.commits()
    assert len(commits_before_crash) == 2

    resumed_df = run_fact_table_upsert(spark, odd_dir, tmp_path)
    assert_matches_sql(resumed_df, odd_dir, "fact_table_upsert")
    assert table.commits()[:2] == commits_before_crash
    null_count = sum(
        row["value"] is None for row in read_stored_rows(odd_dir, "forecast_facts")
    )
    assert (
        spark.read.parquet(str(edition(tmp_path, "rejected_facts"))).count()
        == null_count
    )


def test_upsert_handles_out_of_order_months_and_late_facts(spark, tmp_path):
    facts = make_facts_df(
        spark,
        [
            make_fact(
                2020,
                1.0,
                loaded_at=BASE_TIMESTAMP + MONTH,
                exported_at=BASE_TIMESTAMP - MONTH,
            ),
            make_fact(2020, 2.0),
            make_fact(2021, 3.0),
        ],
    )
    table = open_latest_facts_table(spark, str(tmp_path))
    for max_id in (1, 2, 3, 3):
        upsert_by_month(facts.filter(f"fact_id <= {max_id}"), table)
    assert len(table.commits()) == 3
    assert rows_of(spark.read.parquet(table.commits()[-1].path), "fact_id") == [(3,)]
    stored_rows = rows_of(table.read(), "year", "value", "first_loaded_at")
    assert_same_rows(
        stored_rows, [(2020, 2.0, BASE_TIMESTAMP), (2021, 3.0, BASE_TIMESTAMP)]
    )


def test_refresh_needs_only_new_facts_and_writes_only_affected_rows(spark, tmp_path):
    report = StoredProgress(spark, str(tmp_path))
    assert report.refresh(
        make_facts_df(
            spark, [make_fact(2020, 1.0), make_fact(2020, 5.0, country="Corvo")]
        )
    )
    new_facts = make_facts_df(
        spark, [make_fact(2022, 4.0, loaded_at=BASE_TIMESTAMP + MONTH)]
    )
    assert report.refresh(new_facts)
    assert not report.refresh(new_facts)

    (commit_path,) = tmp_path.glob("0000000001.*")
    assert rows_of(spark.read.parquet(str(commit_path)), "country") == [("Arden",)]
    rows = rows_of(
        report.changes_since(BASE_TIMESTAMP + MONTH),
        "country",
        "progress_rate",
        "action",
    )
    assert_same_rows(rows, [("Arden", 3.0, "refreshed"), ("Corvo", None, "kept")])


def test_facts_sharing_the_last_load_timestamp_are_processed_once(spark, tmp_path):
    report = StoredProgress(spark, str(tmp_path))
    facts = make_facts_df(
        spark, [make_fact(2020, 1.0), make_fact(2021, 3.0), make_fact(2021, 4.0)]
    )
    refreshed = [
        report.refresh(facts.filter(f"fact_id <= {max_id}")) for max_id in (1, 2, 3, 3)
    ]
    assert refreshed == [True, True, True, False]
    assert rows_of(report.read(), "progress_rate", "previous_rate") == [(6.0, 2.0)]


def test_restatement_resumes_after_crash_and_is_idempotent(spark, odd_dir, tmp_path):
    with pytest.raises(SimulatedCrash), crash_on_call(
        filesystem, "replace_text", call=2
    ):
        run_lookup_edit_restatement(spark, odd_dir, tmp_path)
    resumed_df, rerun_df = (
        run_lookup_edit_restatement(spark, odd_dir, tmp_path) for _ in range(2)
    )
    assert_same_rows(rows_of(resumed_df), restatement(odd_dir))
    assert set(rows_of(rerun_df, "action")) == {("kept",)}


def test_restatements_are_cumulative(spark, odd_dir, tmp_path):
    exports, edits = (
        read_table(spark, odd_dir, name) for name in ("export_files", "lookup_files")
    )
    lookups = read_lookup_tables(spark, odd_dir)
    first_actions, second_actions = (
        set(
            rows_of(
                lookup_edit_restatement(exports, lookups, files, str(tmp_path)),
                "action",
            )
        )
        for files in (edits, edits.limit(0))
    )
    assert first_actions != {("kept",)} == second_actions


def test_refresh_resumes_after_crash_and_is_idempotent(spark, odd_dir, tmp_path):
    with pytest.raises(SimulatedCrash), crash_on_call(filesystem, "touch", call=2):
        run_incremental_progress_refresh(spark, odd_dir, tmp_path)
    for _ in range(2):
        report = run_incremental_progress_refresh(spark, odd_dir, tmp_path)
        assert_matches_sql(report, odd_dir, "incremental_progress_refresh")


def test_export_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        run_export_fact_merge(spark, odd_dir, tmp_path).toArrow() for _ in range(2)
    )
    columns = (*SERIES_YEAR_KEY, "value", "as_of")
    assert_same_rows(rows_of(second_run, *columns), rows_of(first_run, *columns))
    assert set(first_run["action"].to_pylist()) == {
        "inserted",
        "updated",
        "stale",
        "kept",
    }
    assert set(second_run["action"].to_pylist()) == {"stale", "kept"}


def test_lookup_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run = run_lookup_merge(spark, odd_dir, tmp_path)
    published_lookups = read_lookup_folder(spark, str(edition(tmp_path, "lookups")))
    second_run = lookup_merge(
        published_lookups, read_table(spark, odd_dir, "lookup_files")
    )
    expected = [
        (*row, "unchanged") for row in rows_of(first_run, "kind", "code", "label")
    ]
    assert_same_rows(rows_of(second_run, "kind", "code", "label", "action"), expected)


def test_ordered_export_respects_size_limit_and_replaces_all_files(
    spark, odd_dir, tmp_path
):
    def get_file_sizes():
        return [
            path.stat().st_size
            for path in edition(tmp_path, "fact_export").glob("*.csv")
        ]

    exported_df = run_ordered_fact_csv(spark, odd_dir, tmp_path, max_file_bytes=10_000)
    assert_matches_sql(exported_df, odd_dir, "ordered_fact_csv")
    small_file_sizes = get_file_sizes()
    assert len(small_file_sizes) > 20 and max(small_file_sizes) < 10_000
    assert_matches_sql(
        run_ordered_fact_csv(spark, odd_dir, tmp_path), odd_dir, "ordered_fact_csv"
    )
    assert len(get_file_sizes()) < len(small_file_sizes)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in read_stored_rows(data_dir, "forecast_facts"):
        if row["value"] is not None:
            groups[row["indicator"], row["status"], row["year"]].append(row["value"])
    estimates = rows_of(profile.run_approx_value_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row[:3]])
        assert row[3:6] == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[6:]):
            assert estimate in values
            assert (
                bisect.bisect_left(values, estimate)
                <= (quantile + 0.01) * len(values) + 1
            )
            assert (
                bisect.bisect_right(values, estimate)
                >= (quantile - 0.01) * len(values) - 1
            )


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in read_stored_rows(data_dir, "forecast_facts"):
        month = row["loaded_at"].date().replace(day=1)
        for key in (row["indicator"], month), (row["indicator"], None), (None, None):
            groups[key].append(row)
    estimates = rows_of(profile.run_approx_panel_cardinality(spark, data_dir))
    assert len(estimates) == len(groups)
    for indicator, month, fact_count, *distinct_counts in estimates:
        assert fact_count == len(groups[indicator, month])
        for estimate, columns in zip(
            distinct_counts, (["country"], VARIANT_KEY, SERIES_KEY)
        ):
            exact = len(set(select_columns(groups[indicator, month], columns)))
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sample_contains_complete_scenarios_and_their_baselines(
    spark, data_dir, tmp_path
):
    fact_counts = Counter(
        select_columns(
            read_stored_rows(data_dir, "forecast_facts"), ("country", *VARIANT_KEY)
        )
    )
    rows = rows_of(run_dashboard_scenario_sample(spark, data_dir, tmp_path))
    sampled_keys = {row[:4] for row in rows if row[1:4] != ("Base",) * 3}
    scenario_count = sum(key[1:] != ("Base",) * 3 for key in fact_counts)
    assert (
        abs(len(sampled_keys) - scenario_count / 10)
        <= 1.2 * math.sqrt(scenario_count) + 1
    )
    expected_keys = (
        sampled_keys | {(key[0], *("Base",) * 3) for key in sampled_keys}
    ) & fact_counts.keys()
    assert_same_rows(rows, [(*key, fact_counts[key]) for key in expected_keys])
    assert len(read_report(edition(tmp_path, "scenario_sample"))[1]) == sum(
        row[4] for row in rows
    )


def test_scenarios_are_sampled_independently_at_ten_percent(spark):
    scenario_count = 5000
    facts = make_facts_df(
        spark,
        [make_fact(2020, 1.0, scenario=f"sweep {n}") for n in range(scenario_count)],
    )
    sampled_ids = set(rows_of(scenario_sample(facts), "fact_id"))
    assert (
        abs(len(sampled_ids) - scenario_count / 10)
        <= 1.2 * math.sqrt(scenario_count) + 1
    )
    subset_sample = scenario_sample(facts.filter("fact_id > 999").repartition(3))
    assert set(rows_of(subset_sample, "fact_id")) == {
        row for row in sampled_ids if row[0] > 999
    }
