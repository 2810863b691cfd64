"""Run small jobs concurrently, since each spends most of its time waiting on query planning."""

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from standpipe.catalog import discover_table_jobs

JOB_SETTING = "spark.standpipe.test.job"
ACTIONS = {
    DataFrame: ("checkpoint", "collect", "count", "isEmpty", "toArrow"),
    DataFrameWriter: ("csv", "parquet", "text"),
}


class JobResult(NamedTuple):
    table: pa.Table
    plans: list[str]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[dict[str | None, list[str]]]:
    """Record each action's physical plan, keyed by its session's job name (None if unset)."""
    plans = defaultdict(list)

    def wrap_action(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans[df.sparkSession.conf.get(JOB_SETTING, None)].append(
                get_executed_plan(df)
            )
            return action(instance, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for cls, method_names in ACTIONS.items():
            for name in method_names:
                patches.enter_context(
                    mock.patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield plans


def run_selected_jobs(
    request,
    spark,
    data_dir: str | dict[str, str],
    settings: dict,
    plans: dict | None = None,
) -> dict[str, Future]:
    """Run each ``job`` that parametrizes the module's selected tests in its own Spark session.

    ``data_dir`` is a shared directory or a per-job mapping. ``plans`` comes from ``recorded_plans``.
    """
    jobs = discover_table_jobs()

    def run_job(name: str) -> JobResult:
        session = spark.newSession()
        for key, value in (settings | {JOB_SETTING: name}).items():
            session.conf.set(key, value)
        input_dir = data_dir if isinstance(data_dir, str) else data_dir[name]
        return JobResult(
            jobs[name](session, input_dir).toArrow(), (plans or {}).get(name, [])
        )

    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}
