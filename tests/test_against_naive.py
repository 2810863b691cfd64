"""Compare file-parsing jobs against plain Python reference implementations."""

import pytest

from standpipe.plans.dashboard.fact_table import FACT_COLUMNS, fact_table
from standpipe.plans.intake.exports import run_export_unpivot
from standpipe.plans.survey.history import compute_survey_history
from standpipe.settings import PRESETS
from standpipe.sources.exports import parse_exports
from standpipe.sources.lookups import read_lookup_tables
from standpipe.sources.tables import read_table
from standpipe.sources.workbooks import parse_sheet_headers, decode_survey_sheets
from tests.support import naive_exports, naive_workbooks
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.support.jobs import run_selected_jobs

NAIVE_IMPLEMENTATIONS = {
    "export_series_catalog": naive_exports.series_catalog,
    "export_file_validation": naive_exports.validation,
    "export_fact_merge": naive_exports.merged_facts,
    "correction_impact": naive_exports.correction_impact,
    "lookup_merge": naive_exports.merged_lookups,
    "lookup_edit_restatement": naive_exports.restatement,
    "workbook_validation": naive_workbooks.validation,
    "survey_all_measures": naive_workbooks.all_measures,
    "stream_workbook_ingest": naive_workbooks.newest_coverage,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, dataset):
    return run_selected_jobs(request, spark, *dataset)


@pytest.mark.parametrize("job", NAIVE_IMPLEMENTATIONS)
def test_job_matches_naive_implementation(outcomes, dataset, job):
    assert_same_rows(
        rows_of(outcomes[job].result().table), NAIVE_IMPLEMENTATIONS[job](dataset[0])
    )


def test_export_unpivot(spark, data_dir):
    points = run_export_unpivot(spark, data_dir)
    expected = naive_exports.select_columns(
        naive_exports.points(data_dir), points.columns
    )
    assert_same_rows(rows_of(points), expected)


@pytest.mark.parametrize("preset", PRESETS)
def test_fact_table(spark, data_dir, preset):
    series, unusable = parse_exports(read_table(spark, data_dir, "export_files"))
    assert_same_rows(rows_of(unusable), naive_exports.unusable_parts(data_dir))
    facts = fact_table(
        series, read_lookup_tables(spark, data_dir), PRESETS[preset]
    ).facts
    expected = naive_exports.build_fact_rows(data_dir, corrected=preset == "corrected")
    assert_same_rows(
        rows_of(facts), naive_exports.select_columns(expected, facts.columns)
    )
    if preset == "faithful":
        assert_matches_sql(unusable, data_dir, "unusable_parts")
        assert_matches_sql(facts.select(*FACT_COLUMNS), data_dir, "fact_table")


@pytest.mark.parametrize("preset", PRESETS)
def test_survey_history(spark, data_dir, preset):
    settings = PRESETS[preset]
    rows = decode_survey_sheets(read_table(spark, data_dir, "survey_workbooks"))
    history = compute_survey_history(
        rows, parse_sheet_headers(rows, settings.fill_merged_headers), settings
    )
    expected = naive_workbooks.history(data_dir, preset == "corrected")
    assert_same_rows(rows_of(history.drop("extras")), expected)
