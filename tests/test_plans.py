"""Tests that query plans stay scalable and that jobs handle empty input tables."""

import re

import pytest
from pyspark.sql import functions as F

from standpipe.catalog import discover_table_jobs
from standpipe.plans.dashboard.progress import progress_rate_report
from standpipe.plans.forecast.comparison import compute_years_ahead_of_baseline
from standpipe.plans.forecast.portfolio import find_top_countries_by_gain
from standpipe.plans.intake.exports import unpivot_exports
from standpipe.plans.measures import coverage
from standpipe.plans.survey.history import build_survey_history
from standpipe.sources.folders import load_contents, list_folder
from standpipe.sources.tables import read_facts, read_table
from tests.support.builders import (
    FASTER_VARIANT,
    SURVEY_HEADERS,
    make_fact,
    make_facts_df,
    write_files,
    xlsx,
)
from tests.support.jobs import get_executed_plan, recorded_plans, run_selected_jobs

# Jobs that return rows even for empty input: key tables, reports, and the overall count.
EMPTY_INPUT_ROW_COUNTS = {
    "dashboard_key_tables": 104,
    "dashboard_publication": 11,
    "approx_panel_cardinality": 1,
}


@pytest.fixture
def facts(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return read_facts(spark, odd_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark, empty_dir):
    settings = {"spark.sql.shuffle.partitions": "2"}
    with recorded_plans() as plans:
        return run_selected_jobs(request, spark, empty_dir, settings, plans)


@pytest.mark.parametrize("job", sorted(discover_table_jobs()))
def test_job_handles_empty_tables(outcomes, job):
    table, plans = outcomes[job].result()
    assert table.num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)
    assert plans
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "\n".join(plans)
    )


def test_progress_report_uses_one_pruned_scan_and_one_shuffle(facts):
    plan = get_executed_plan(progress_rate_report(facts))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(year,2020)" in plan and "In(status" in plan
    assert "exported_at" not in plan


def test_coverage_uses_partial_aggregation_before_single_shuffle(facts):
    plan = get_executed_plan(coverage(facts))
    assert plan.count("Exchange") == 1 and "partial_" in plan and "In(indicator" in plan
    assert "Sort" not in plan


def test_exports_are_parsed_once_and_shuffled_only_as_text(spark, odd_dir):
    plan = get_executed_plan(
        unpivot_exports(read_table(spark, odd_dir, "export_files"))
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert plan.count("FEFF") == before_shuffle.count("FEFF") == 1
    assert plan.count("split(") == after_shuffle.count("split(") == 1


def test_file_contents_of_unknown_size_are_not_broadcast(spark, tmp_path):
    sheet = [*SURVEY_HEADERS, ["Arden", 2020, 1, 2]]
    folder = write_files(
        tmp_path / "in", {"a.xlsx": xlsx({"Water": sheet, "Sanitation": sheet})}
    )
    names_df = spark.range(1000).select(F.col("id").cast("string").alias("file_name"))
    assert "BuildRight" in get_executed_plan(
        load_contents(list_folder(spark, folder)).join(names_df, "file_name")
    )
    with recorded_plans() as plans:
        assert build_survey_history(spark, folder, str(tmp_path / "out")).count() == 2
    assert "Broadcast" not in "".join(plans[None])


def test_ranking_applies_window_group_limit_before_shuffle(facts):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(find_top_countries_by_gain(facts)),
    )


def test_baseline_join_uses_aqe_skew_join_for_hot_country(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    scenarios = F.explode(F.sequence(F.lit(1), F.lit(20_000)).cast("array<string>"))
    hot_df = make_facts_df(spark, [make_fact(2020, 1.0, **FASTER_VARIANT)]).withColumn(
        "scenario", scenarios
    )
    result = compute_years_ahead_of_baseline(
        hot_df.unionByName(make_facts_df(spark, [make_fact(2020, 1.0)]))
    )
    assert len(result.collect()) == 20_000
    assert "skew=true" in get_executed_plan(result)
