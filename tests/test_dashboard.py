"""Test the dashboard pipeline on two small synthetic exports with hand-computed results."""

import re
from dataclasses import replace
from functools import partial

import pytest

from standpipe import vocabulary as labels
from standpipe.cli import main
from standpipe.plans.dashboard import keys
from standpipe.plans.dashboard.build import (
    build_dashboard,
    build_fact_report,
    build_typed_facts,
)
from standpipe.plans.dashboard.lineage import LINEAGE_TABLE
from standpipe.plans.dashboard.progress import (
    progress_rate_report,
    run_progress_rate_report,
)
from standpipe.plans.dashboard.publication import publish_dashboard
from standpipe.settings import CORRECTED, FAITHFUL
from standpipe.sinks.csv_report import Report
from standpipe.sinks.publish import read_published
from standpipe.workspace import run_concurrently
from tests.support.builders import (
    FASTER_VARIANT,
    SURVEY_HEADERS,
    make_arrow_table,
    make_csv_text,
    make_fact,
    make_facts_df,
    make_file_rows,
    with_ids,
    write_files,
    write_tables,
    xlsx,
)
from tests.support.compare import assert_same_rows, edition, read_report, rows_of
from tests.support.faults import SimulatedCrash, list_scratch_files, crash_on_call
from tests.support.jobs import recorded_plans

EXPORTS = {
    "a_access.csv": """\
,TAP[1],TAP[2],TAP[3],TAP[2],TAP[3],TAP[2],TAP[2],TAP[2],TAP[3],TAP[3]
,Arden,Arden,Arden,Arden,Arden,Arden,Arden,Dray,Belmar; Rep. of,Belmar; Rep. of
,Limited,Basic,SafelyManaged,Basic,SafelyManaged,Basic,Basic,Basic,SafelyManaged,SafelyManaged
,,,,,,,,,,
,Percent,Percent,Percent,Percent,Percent,Percent,Percent,Percent,Percent,Percent;
,Base,Base,Base,FW-ALB,FW-ALB,FS-SM,FWS-SM,Base,Base,WI-SM;
2020,10,50,40,50,40,1,1,1,99.5,99.5;
2021,1,49,50,45,55,1,1,1,99.5,x
2030,0.5,39.5,60,30,70,1,1,1,99.5,100;
2052,0,0,100,0,100,1,1,1,100,100;
""",
    "b_outcomes.csv": """\
,PIPES,PIPES,PIPES,OUTPUT,PEOPLE,PEOPLE,HUNGER,HUNGER,HUNGER,RISK,RISK,
,Arden,Arden,Arden,Arden,Arden,Arden,Arden,Arden,Arden,Arden,Arden,
,Basic,Basic,Basic,,,,,,,,,
,,,,,,,,,,,,a stray note
,Billion $,Billion $,Billion $,Billion $,Million,Million,Percent,Percent,Percent,Index,Index,
,Base,FW-ALB,FW-SM,Base,Base,FW-ALB,Base,FW-ALB,FW-SM,Base,FW-ALB,
2029,1,10,100,5,10,10,20,20,20,0,0,
2030,2,20,200,6,10,12,20,15,18,0,1,
Mean,1.5
""",
    "c_empty.csv": "",
}
LOOKUPS = {
    "countries.csv": "old_name,new_name\nCorvo,Corvo\nArden,Arden\nBelmar; Rep. of,Belmar",
    "indicators.csv": make_csv_text(
        [
            ("Indicator", "New_Indicator"),
            ("TAP", labels.WATER_ACCESS),
            ("PIPES", labels.WATER_CAPITAL),
            ("OUTPUT", "GDP (MER) "),
            ("PEOPLE", labels.POPULATION),
            ("HUNGER", labels.MALNUTRITION),
        ]
    ),
    "scenarios.csv": "Scenario,New_Scenario,,\nFW-ALB,by 2030,,\nFW-SM,by 2030,,\nWI-SM,twice,,",
}
FACTS = "forecast_fact_table"
FULL_ACCESS = "full_access_year_report"
RATES = "progress_rate_report"
FACTORS = "progress_factor_report"
DIFFERENCES = "scenario_difference_report"
UNUSABLE = "unusable_input"


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    root = tmp_path_factory.mktemp("input")
    return write_files(root / "exports", EXPORTS), write_files(
        root / "lookups", LOOKUPS
    )


@pytest.fixture(scope="module")
def faithful(spark, folders, tmp_path_factory):
    output = tmp_path_factory.mktemp("faithful")
    with recorded_plans() as plans:
        return (
            output,
            rows_of(build_dashboard(spark, *folders, str(output))),
            plans[None],
        )


@pytest.fixture(scope="module")
def corrected(spark, folders, tmp_path_factory):
    output = tmp_path_factory.mktemp("corrected")
    path_args = [
        f"--exports={folders[0]}",
        f"--lookups={folders[1]}",
        f"--output={output}",
    ]
    main(["dashboard", *path_args, "--settings=corrected"])
    return output, None


def read_report_column(run, report: str, column: str, **where: str) -> list[str]:
    """Return a report column's values for rows matching `where`, in file order."""
    header, lines = read_report(edition(run[0], "dashboard") / report)
    rows = [dict(zip(header, line)) for line in lines]
    return [row[column] for row in rows if where.items() <= row.items()]


def test_report_headers_match_dashboard_schema(faithful):
    common_headers = "Value Year Indicator Unit Status Country Scenario Type"
    years = " ".join(map(str, range(2020, 2031)))
    expected = {
        FACTS: f"{common_headers} Scenario_type Year_filter",
        FULL_ACCESS: "Country Indicator YearOf99PctAccess Type",
        RATES: f"Country Indicator Scenario Type ProgressRate Scenario_type {years} Year_filter",
        FACTORS: "Country Indicator Scenario Type Year_filter Scenario_type Factor_Difference",
        DIFFERENCES: f"{common_headers} Year_filter Scenario_type Change_(Pct_or_Abs)",
        UNUSABLE: "file_name part position reason cells",
    }
    reports = edition(faithful[0], "dashboard").iterdir()
    actual = {path.name: read_report(path)[0] for path in reports}
    assert actual == {name: headers.split() for name, headers in expected.items()}


def test_control_totals(faithful):
    assert_same_rows(
        faithful[1],
        [
            (FACTS, 43, 43, 1839.0),
            (FULL_ACCESS, 6, 1, 2030.0),
            (RATES, 4, 4, 10.0),
            (FACTORS, 2, 2, 3.55),
            (DIFFERENCES, 18, 16, 15766.6),
        ],
    )


def test_facts_are_in_source_order(faithful):
    assert (
        read_report_column(faithful, FACTS, "Value")[:8]
        == "10.0 50.0 40.0 50.0 40.0 99.5 99.5 1.0".split()
    )


def test_access_levels_share_a_running_total_unless_corrected(faithful, corrected):
    capital_filter = {"Indicator": labels.WATER_CAPITAL, "Scenario": "by 2030"}
    assert read_report_column(faithful, FACTS, "Value", **capital_filter) == [
        "10.0",
        "110.0",
        "130.0",
        "330.0",
    ]
    assert read_report_column(corrected, FACTS, "Value", **capital_filter) == [
        "10.0",
        "100.0",
        "30.0",
        "300.0",
    ]


def test_label_with_trailing_space_is_accumulated_only_if_corrected(
    faithful, corrected
):
    assert read_report_column(faithful, FACTS, "Value", Indicator="GDP (MER) ") == [
        "5.0",
        "6.0",
    ]
    assert read_report_column(corrected, FACTS, "Value", Indicator="GDP (MER)") == [
        "5.0",
        "11.0",
    ]


def test_non_numeric_values_default_to_zero_unless_corrected(faithful, corrected):
    assert read_report_column(faithful, FACTS, "Value", Scenario="twice") == [
        "99.5",
        "0.0",
        "100.0",
    ]
    assert read_report_column(corrected, FACTS, "Value", Scenario="twice") == [
        "99.5",
        "",
        "100.0",
    ]


def test_renamed_country_reaches_full_access_only_if_corrected(faithful, corrected):
    assert read_report_column(faithful, FULL_ACCESS, "Country", Type="Water") == [
        "Corvo",
        "Arden",
        "Belmar",
    ]
    years = [
        read_report_column(run, FULL_ACCESS, "YearOf99PctAccess", Type="Water")
        for run in (faithful, corrected)
    ]
    assert years == [
        ["after 2100", "2030", "after 2100"],
        ["after 2051", "2030", "2020"],
    ]


def test_year_gaps_inflate_rates_unless_corrected(faithful, corrected):
    assert read_report_column(faithful, RATES, "ProgressRate") == [
        "4.75",
        "5.0",
        "0.0",
        "0.25",
    ]
    assert read_report_column(faithful, FACTORS, "Factor_Difference") == ["1.05", "2.5"]
    assert read_report_column(corrected, RATES, "ProgressRate") == [
        "0.95",
        "1.0",
        "0.0",
        "0.05",
    ]
    assert read_report_column(corrected, FACTORS, "Factor_Difference") == [
        "1.05",
        "0.5",
    ]
    assert set(read_report_column(faithful, RATES, "Type")) == {"Water"}


def test_zero_baselines_and_weights(faithful, corrected):
    assert read_report_column(faithful, DIFFERENCES, "Value", Indicator="RISK") == [
        "Infinity",
        "1.0",
    ]
    assert read_report_column(corrected, DIFFERENCES, "Value", Indicator="RISK") == [
        "",
        "1.0",
    ]
    malnutrition_filter = {"Indicator": labels.MALNUTRITION}
    assert read_report_column(
        faithful, DIFFERENCES, "Value", **malnutrition_filter
    ) == ["-25.0", "-10.0", "-60.0", ""]
    assert read_report_column(
        corrected, DIFFERENCES, "Value", **malnutrition_filter
    ) == ["-25.0", "-10.0", "-0.6", ""]


def test_differences_are_grouped_by_scenario_with_percentages_first(faithful):
    change_types = read_report_column(faithful, DIFFERENCES, "Change_(Pct_or_Abs)")
    assert change_types == ["percentual"] * 8 + ["absolute"] * 8 + [
        "percentual",
        "absolute",
    ]


def test_unusable_input_is_reported(faithful):
    assert sorted(read_report(edition(faithful[0], "dashboard") / UNUSABLE)[1]) == [
        ["b_outcomes.csv", "column", "12", "no_indicator", "1"],
        ["b_outcomes.csv", "record", "8", "bad_year", "2"],
        ["c_empty.csv", "file", "", "empty", "0"],
    ]


def test_exports_are_read_and_split_once_for_facts_and_rejects(faithful):
    assert (
        sum(len(re.findall(r"Exchange .*strip_no", plan)) for plan in faithful[2]) == 1
    )


def test_published_files_have_stable_names_and_respect_size_limit(
    spark, folders, faithful, tmp_path
):
    sheet = [*SURVEY_HEADERS, ["Arden", 2020, 40, 80.5]]
    workbook_rows = make_file_rows(
        {"a.xlsx": xlsx({"Water": sheet, "Sanitation": sheet}), "cut.xlsx": b""}
    )
    workbooks = spark.createDataFrame(
        make_arrow_table("survey_workbooks", workbook_rows)
    )
    # Relabel the second scenario so that alphabetical order differs from source order.
    renamed = LOOKUPS | {
        "scenarios.csv": LOOKUPS["scenarios.csv"].replace("twice", "again")
    }
    lookups = write_files(tmp_path / "lookups", renamed)
    summary = publish_dashboard(
        spark,
        folders[0],
        workbooks,
        lookups,
        str(tmp_path),
        FAITHFUL,
        2500,
        {FACTORS: "factors"},
    ).collect()

    assert_same_rows(
        [row[:3] for row in summary],
        [(name, row_count, total) for name, row_count, _, total in faithful[1]]
        + [("survey_history_report", 2, 161.0), ("country", 2, 3.0), ("sector", 2, 3.0)]
        + [("commitment", 3, 6.0), ("access_level", 3, 6.0), ("year", 101, 5151.0)],
    )
    files = {row.report: row.files for row in summary}
    assert files[FACTS] == [
        "BasicIndicators_abs.csv",
        "BasicIndicators_abs_0000000002.csv",
    ]
    assert (files[FACTORS], files["year"]) == (["factors.csv"], ["KEYYears.csv"])

    published_dir = edition(tmp_path, "publication")
    sizes = {path.name: path.stat().st_size for path in published_dir.glob("*.csv")}
    assert sizes == {name: size for row in summary for name, size in zip(*row[3:])}
    assert max(sizes.values()) < 2500
    differences = (published_dir / "BasicIndicators_dif.csv").read_text()
    assert differences.rindex("by 2030") < differences.index("again")
    assert len(read_report(published_dir / UNUSABLE)[1]) == 3
    assert len(read_report(published_dir / "rejected_workbooks")[1]) == 2


def test_failed_run_leaves_reports_unchanged_and_rerun_is_idempotent(
    spark, folders, faithful
):
    output, totals, _ = faithful

    def read_published_reports():
        return {
            path.name: read_report(path)
            for path in edition(output, "dashboard").iterdir()
        }

    reports_before = read_published_reports()
    scratch_before = list_scratch_files(spark)
    with pytest.raises(SimulatedCrash), crash_on_call(Report, "write", call=4):
        build_dashboard(spark, *folders, str(output), CORRECTED)
    assert read_published_reports() == reports_before
    assert_same_rows(rows_of(build_dashboard(spark, *folders, str(output))), totals)
    assert read_published_reports() == reports_before
    assert list_scratch_files(spark) <= scratch_before


def test_concurrent_runs_clean_up_intermediate_tables_and_keep_results(
    spark, folders, tmp_path
):
    scratch_before = list_scratch_files(spark)
    runs = [
        partial(build_fact_report, spark, *folders, str(tmp_path / str(n)))
        for n in range(10)
    ]
    results = run_concurrently(spark, *runs)
    assert list_scratch_files(spark) <= scratch_before
    assert len({facts.count() for facts in results}) == 1


def test_lineage_traces_report_values_to_source_cells(spark, folders, tmp_path):
    main(
        [
            "trace",
            f"--exports={folders[0]}",
            f"--lookups={folders[1]}",
            f"--output={tmp_path}",
        ]
    )
    lineage = read_published(spark, str(tmp_path), LINEAGE_TABLE).collect()

    def get_source_cells(report: str, role: str, **filters) -> list[tuple]:
        criteria = {"report": report, "role": role, "country": "Arden"} | filters
        matches = [row for row in lineage if criteria.items() <= row.asDict().items()]
        return sorted((row.row_no, row.col_no, row.cell_value) for row in matches)

    baseline_cells = [
        (6, 2, 50),
        (6, 3, 40),
        (7, 2, 49),
        (7, 3, 50),
        (8, 2, 39.5),
        (8, 3, 60),
    ]
    assert (
        get_source_cells(FULL_ACCESS, "own")
        == get_source_cells(FACTORS, "baseline", scenario="by 2030")
        == baseline_cells
    )
    assert get_source_cells(FULL_ACCESS, "own", country="Belmar") == []
    scenario_cells = [(6, 10, 99.5), (7, 10, None), (8, 10, 100)]
    assert (
        get_source_cells(RATES, "own", country="Belmar", scenario="twice")
        == scenario_cells
    )

    capital_filter = {
        "indicator": labels.WATER_CAPITAL,
        "access_level": "ALB",
        "year": 2030,
    }
    assert get_source_cells(DIFFERENCES, "own", **capital_filter) == [
        (6, 2, 10),
        (6, 3, 100),
        (7, 2, 20),
    ]
    assert get_source_cells(DIFFERENCES, "baseline", **capital_filter) == [
        (6, 1, 1),
        (7, 1, 2),
    ]
    assert get_source_cells(DIFFERENCES, "weight") == [(7, 6, 12)]


def test_duplicate_exports_are_kept_in_report_and_deduplicated_in_typed_facts(
    spark, folders, tmp_path
):
    header = ",PEOPLE\n,Arden\n,\n,\n,\n,Base\n"
    files = {"1.csv": header + "2020,1\n2021,1", "2.csv": header + "2020,2\n2021,junk"}
    paths = write_files(tmp_path / "in", files), folders[1], str(tmp_path)
    assert build_fact_report(spark, *paths).count() == 4
    assert len(read_report(edition(tmp_path, FACTS) / FACTS)[1]) == 4

    deduplicated = build_typed_facts(spark, *paths)
    superseded = spark.read.parquet(
        str(edition(tmp_path, "typed_facts") / "superseded_rows")
    )
    assert_same_rows(rows_of(deduplicated, "year", "value"), [(2020, 2.0), (2021, 1.0)])
    assert_same_rows(
        rows_of(superseded, "file_name", "year"), [("1.csv", 2020), ("2.csv", 2021)]
    )


def test_year_columns_match_configured_range_only_if_corrected(spark):
    facts = make_facts_df(
        spark, [make_fact(2029, 1.0), make_fact(2030, 2.0), make_fact(2032, 8.0)]
    )
    faithful_row, corrected_row = (
        progress_rate_report(
            facts, replace(preset, progress_years=(2030, 2032))
        ).first()
        for preset in (FAITHFUL, CORRECTED)
    )
    assert (faithful_row.progress_rate, faithful_row.y2029, faithful_row.y2030) == (
        6.0,
        None,
        2.0,
    )
    assert tuple(corrected_row)[-4:] == (3.0, 2.0, None, 8.0)


def test_duplicate_stored_facts_are_summed_unless_corrected(spark, tmp_path):
    facts = with_ids(
        [make_fact(2020, 10.0), make_fact(2021, 11.0), make_fact(2021, 12.0)]
    )
    data_dir = write_tables(tmp_path, forecast_facts=facts)
    reports = [
        run_progress_rate_report(spark, data_dir, settings=s)
        for s in (FAITHFUL, CORRECTED)
    ]
    assert [report.first().progress_rate for report in reports] == [13.0, 2.0]


def test_star_schema_publishes_key_tables_and_counts_null_keys(spark, tmp_path):
    facts = [
        make_fact(1999, 1.0, country="b"),
        make_fact(2001, 1.0, country="C", **FASTER_VARIANT),
        make_fact(2001, None),
    ]
    data_dir = write_tables(tmp_path / "in", forecast_facts=with_ids(facts))
    keyed_facts = keys.run_dashboard_star_schema(spark, data_dir, tmp_path)
    star_schema_dir = edition(tmp_path, "star_schema")
    countries = [["1", "Arden"], ["2", "b"], ["3", "C"]]
    assert read_report(star_schema_dir / "country") == (
        ["Number", "Country"],
        countries,
    )
    assert read_report(star_schema_dir / "access_level")[1][2] == [
        "3",
        "At Least Basic",
    ]
    assert read_report(star_schema_dir / "year")[1][-1] == ["101", "2100"]
    assert read_report(star_schema_dir / "null_keys")[1] == [
        ["2", "1", "0", "0", "0", "0", "1"]
    ]

    key_tables = keys.run_dashboard_key_tables(spark, data_dir, tmp_path)
    assert read_report(edition(tmp_path, "key_tables") / "country")[1] == countries
    with pytest.raises(ValueError, match="country key 3"):
        keys.validate_foreign_keys(keyed_facts, key_tables.filter("label != 'C'"))
