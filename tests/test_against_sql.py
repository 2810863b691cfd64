"""Compare each job against its reference SQL query, where one exists."""

from pathlib import Path

import pytest

import standpipe
from standpipe.catalog import discover_table_jobs
from standpipe.operators.skew import GROUP_LIMIT_SETTING
from tests.support.compare import assert_matches_sql
from tests.support.jobs import run_selected_jobs

JOBS = discover_table_jobs()
JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(standpipe.__file__).parent.rglob("*.sql")} & set(JOBS)
)


@pytest.fixture(scope="module")
def outcomes(request, spark, dataset):
    return run_selected_jobs(request, spark, *dataset)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, dataset, job):
    assert_matches_sql(outcomes[job].result().table, dataset[0], job)


@pytest.mark.parametrize(
    "name", ["yearly_scenario_differences", "fact_revision_history"]
)
def test_handles_mix_of_skewed_and_regular_groups(spark, odd_dir, configure, name):
    configure({GROUP_LIMIT_SETTING: "10"})
    assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, name)
