"""Tests that larger inputs produce more tasks rather than larger ones, with minimal shuffling."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from standpipe.operators.ordering import apply_to_ordered_groups
from standpipe.operators.skew import GROUP_LIMIT_SETTING, TASK_ROWS_SETTING
from standpipe.plans.forecast.comparison import compute_combined_scenario_synergy
from standpipe.plans.measures import pick_current_facts
from standpipe.plans.store import audits
from standpipe.plans.store.csv_export import read_ordered_facts, write_ordered_facts
from standpipe.plans.store.upsert import open_latest_facts_table, upsert_by_month
from standpipe.sinks.csv_report import Report
from tests.support import builders, jobs
from tests.support.compare import rows_of

TASK_ROWS = 100
COUNTRY_COUNT = 600


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({TASK_ROWS_SETTING: str(TASK_ROWS)})


def replicate_across_countries(spark, facts: list[dict]):
    copies = [
        row | {"country": f"c{number:03d}"}
        for number in range(COUNTRY_COUNT)
        for row in facts
    ]
    return builders.make_facts_df(spark, copies)


@pytest.fixture
def facts(spark):
    points = {2020: 2.0, 2021: 0.0, 2023: 8.0}
    return replicate_across_countries(
        spark, [builders.make_fact(*point) for point in points.items()]
    )


def assert_bounded_task_sizes(
    result, columns: list[str], expected_per_country: list[tuple], facts_per_country=3
):
    """Assert that each country has the expected rows and no task exceeds 2 * TASK_ROWS facts."""
    table = result.withColumn("task", F.spark_partition_id()).toArrow()
    assert sorted(rows_of(table, *columns)) == sorted(
        expected_per_country * COUNTRY_COUNT
    )
    countries_per_task = table.group_by("task").aggregate(
        [("country", "count_distinct")]
    )
    assert (
        max(countries_per_task["country_count_distinct"].to_pylist())
        * facts_per_country
        <= 2 * TASK_ROWS
    )


def assert_facts_buffered_once(result):
    """Assert that the executed plan buffers facts in a single sort, with no hash aggregation."""
    assert re.findall(r"HashAggregate|\bSort\b", jobs.get_executed_plan(result)) == [
        "Sort"
    ]


def test_duplicate_key_audit_has_bounded_task_sizes(spark):
    facts = replicate_across_countries(
        spark, [builders.make_fact(2020, value) for value in (None, 1.0, 2.0)]
    )
    columns = ["row_count", "null_count", "first_fact_value", "kind"]
    assert_bounded_task_sizes(
        audits.audit_duplicate_keys(facts), columns, [(3, 1, None, "conflict")]
    )


def test_skewed_group_does_not_inflate_task_sizes_of_other_groups(
    spark, facts, configure
):
    configure({GROUP_LIMIT_SETTING: "3"})
    skewed_df = builders.make_facts_df(
        spark, [builders.make_fact(year, 1.0) for year in range(2000, 2010)]
    )
    numbered_df = apply_to_ordered_groups(
        facts.union(skewed_df),
        ["country"],
        ["year"],
        lambda df, ordering: ordering.numbered(df, "n"),
    )
    expected = [(2020, 1), (2021, 2), (2023, 3)]
    assert_bounded_task_sizes(
        numbered_df.filter("year >= 2020"), ["year", "n"], expected
    )


def test_suspect_zero_audit_has_bounded_task_sizes(facts):
    columns = ["previous_year", "year", "next_year", "repaired_value"]
    assert_bounded_task_sizes(
        audits.find_suspect_zeros(facts), columns, [(2020, 2021, 2023, 4.0)]
    )


def test_suspect_zero_audit_uses_single_sort(facts):
    assert_facts_buffered_once(audits.find_suspect_zeros(facts))


def test_skewed_series_is_aggregated_before_sorting(spark, facts, configure):
    configure({GROUP_LIMIT_SETTING: "3"})
    points = [(2020, 1.0), *[(2021, 7.0)] * 10, (2021, 0.0), (2022, 3.0)]
    skewed_df = builders.make_facts_df(
        spark, [builders.make_fact(*point) for point in points]
    )
    suspect_zeros = audits.find_suspect_zeros(facts.union(skewed_df))
    partial_agg_pattern = r"Exchange hashpartitioning.*\n\W*(\w+).*partial_max_by"
    assert re.findall(partial_agg_pattern, jobs.get_executed_plan(suspect_zeros)) == [
        "HashAggregate"
    ]
    assert (
        sorted(rows_of(suspect_zeros, "repaired_value"))
        == [(2.0,)] + [(4.0,)] * COUNTRY_COUNT
    )


@pytest.mark.parametrize("by_sorting", [False, True])
def test_sort_and_hash_deduplication_select_the_same_facts(spark, by_sorting):
    later = builders.BASE_TIMESTAMP + timedelta(microseconds=1)
    candidates = [
        builders.make_fact(2020, 1.0, exported_at=later),
        builders.make_fact(2020, 2.0),
        builders.make_fact(2021, 3.0, fact_id=2**63 - 1),
        builders.make_fact(2021, 4.0, fact_id=-(2**63)),
        builders.make_fact(2022, 5.0),
        builders.make_fact(2022, None, exported_at=later),
        builders.make_fact(2022, 6.0, exported_at=later, fact_id=None),
        builders.make_fact(2023, 7.0, exported_at=None),
    ]
    current_facts = pick_current_facts(
        builders.make_facts_df(spark, candidates), by_sorting=by_sorting
    )
    expected = [(2020, 1.0), (2021, 3.0), (2022, 5.0), (2023, None)]
    assert sorted(rows_of(current_facts, "year", "value")) == expected


def test_upsert_partitions_by_series_without_shuffling_by_year(spark, tmp_path):
    later = builders.BASE_TIMESTAMP + timedelta(days=31)
    initial_facts = [builders.make_fact(2020, 1.0), builders.make_fact(2021, 2.0)]
    facts = replicate_across_countries(
        spark, [*initial_facts, builders.make_fact(2020, 3.0, loaded_at=later)]
    )
    table = open_latest_facts_table(spark, str(tmp_path))
    with jobs.recorded_plans() as plans:
        upsert_by_month(facts, table)
        assert_bounded_task_sizes(
            table.read(), ["year", "value"], [(2020, 3.0), (2021, 2.0)]
        )
    assert len(table.commits()) == 2
    assert not re.search(r"Exchange hashpartitioning\(.*year", "\n".join(plans[None]))


def test_synergy_avoids_partial_aggregation_before_shuffle(spark):
    values = {"Water": 3.0, "Sanitation": 4.0, "Water + Sanitation": 10.0}
    scenarios = [
        builders.make_fact(2020, value, **builders.FASTER_VARIANT | {"sector": sector})
        for sector, value in values.items()
    ]
    facts = replicate_across_countries(
        spark, [builders.make_fact(2020, 1.0), *scenarios]
    )
    result = compute_combined_scenario_synergy(facts)
    plan = jobs.get_executed_plan(result)
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert not re.search(r"Exchange hashpartitioning.*\n.*partial_max_by", plan)
    assert rows_of(result, "combined_effect", "synergy") == [(9.0, 4.0)] * COUNTRY_COUNT


def test_ordered_export_shuffles_facts_once(spark, facts, tmp_path):
    with jobs.recorded_plans() as plans:
        write_ordered_facts(facts, str(tmp_path), 50_000)
    shuffles = re.findall(r"Exchange (.*), REPARTITION", "\n".join(plans[None]))
    assert len(shuffles) == 2 and "fact_id" in shuffles[0] and "_file" in shuffles[1]
    positions = rows_of(read_ordered_facts(spark, str(tmp_path)), "fact_id", "position")
    assert sorted(positions) == [
        (number, number) for number in range(1, 3 * COUNTRY_COUNT + 1)
    ]


@pytest.mark.parametrize(
    "longest, max_file_bytes", [(20, 900), (850, 900), (850, 50_000)]
)
def test_output_files_do_not_depend_on_task_sizes(
    spark, configure, tmp_path, longest, max_file_bytes
):
    label = F.repeat(
        F.lit("x"), F.when(F.col("id") == 77, longest).otherwise(F.col("id") % 20)
    )
    df = spark.range(400).select(
        (F.col("id") % 50).alias("tied"), "id", label.alias("label")
    )
    report = Report.plain("labels", df, ["-tied"])

    def write_report(task_rows: str, batch_rows: str):
        batch_setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
        configure({TASK_ROWS_SETTING: task_rows, batch_setting: batch_rows})
        return report.write_files(
            df, str(tmp_path / task_rows), "labels", max_file_bytes
        )

    assert write_report("30", "7") == write_report("1000", "1000")


def test_large_report_is_formatted_once_and_sorted_once(spark, tmp_path):
    df = spark.range(1000)
    with jobs.recorded_plans() as plans:
        files = Report.plain("ids", df, ["-id"]).write_files(
            df, str(tmp_path), "ids", 1000
        )
    assert sum("to_csv" in plan for plan in plans[None]) == 1
    assert not any("Window" in plan for plan in plans[None])
    lines = [
        line
        for file in files
        for line in (tmp_path / file.name).read_text().split()[1:]
    ]
    assert lines == [str(number) for number in reversed(range(1000))]
