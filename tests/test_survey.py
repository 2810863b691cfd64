import pytest

from standpipe.cli import main
from standpipe.plans.survey.history import build_survey_history
from standpipe.plans.survey.linking import run_country_name_matching
from tests.support.builders import SURVEY_HEADERS, write_files, xlsx
from tests.support.compare import (
    assert_same_rows,
    edition,
    read_report,
    rows_of,
    read_stored_rows,
)
from tests.support.naive_exports import labels
from tests.support.naive_search import edit_distance


@pytest.mark.parametrize(
    "preset, estimate", [("faithful", "1.26"), ("corrected", "1.3")]
)
def test_survey_command_writes_history_report(spark, tmp_path, preset, estimate):
    top_headers, subheaders = SURVEY_HEADERS
    water_sheet = [
        [*top_headers, "RURAL", "TOTAL", "TOTAL"],
        [
            *subheaders,
            "At least basic",
            "At least basic (est.)",
            "At least basic (Est.)",
        ],
        ["Arden", 2020, 40.04, ">99", 0.5, "-", 7, 1.26, 2],
        ["Arden", 2021, 40.16, 98.5],
        ["Arden", 2022, "-", "<1"],
        ["Arden", 2023, 41.25, 2],
    ]
    files = {
        "a.xlsx": xlsx(
            {
                "Sanitation": [*SURVEY_HEADERS, ["Arden", None, 1, 2]],
                "Water": water_sheet,
            }
        ),
        "b.xlsx": xlsx({"Water": [row[:5] for row in water_sheet]}),
    }
    workbook_dir = write_files(tmp_path / "in", files)
    main(
        [
            "survey",
            f"--workbooks={workbook_dir}",
            f"--output={tmp_path}",
            f"--settings={preset}",
        ]
    )

    report_dir = edition(tmp_path, "survey_history_report")
    header, rows = read_report(report_dir)
    assert header == [
        "COUNTRY, AREA OR TERRITORY",
        "Year",
        "Type",
        *[f"TOTAL - {subheader}" for subheader in subheaders[2:]],
        "TOTAL - At least basic (est.)",
        "TOTAL - At least basic (Est.)",
        "TOTAL - Annual rate of change SM, manual calculation",
        "TOTAL - Annual rate of change ALB, manual calculation",
    ]
    assert [" ".join(row) for row in rows] == [
        f"Arden 2020 Water 40.0 99.0 0.5 - {estimate} 2.0 - -",
        "Arden 2021 Water 40.2 98.5 - - - - 0.1 -0.5",
        "Arden 2022 Water - 1.0 - - - - - -97.5",
        "Arden 2023 Water 41.2 2.0 - - - - - 1.0",
        "Arden - Sanitation 1.0 2.0 - - - - - -",
    ]
    assert sorted(read_report(report_dir / "rejected_workbooks")[1]) == [
        ["b.xlsx", "Sanitation", "missing_sheet", ""],
        [
            "b.xlsx",
            "Water",
            "missing_column",
            "TOTAL - Annual rate of change in safely managed",
        ],
    ]


def test_history_preserves_all_columns_of_wide_workbook(spark, tmp_path):
    top_headers, subheaders = SURVEY_HEADERS
    extra_headers = [f"At least basic {number}" for number in range(1200)]
    wide_sheet = [[*top_headers, *["TOTAL"] * 1200], [*subheaders, *extra_headers]]
    wide_sheet.append(["Arden", 2020, 1, 2, 3, 4, *range(1200)])
    narrow_sheet = [*SURVEY_HEADERS, ['Bel, "mar"', 2020, 1, 2, 3, 4]]
    files = {
        "a.xlsx": xlsx({"Water": wide_sheet, "Sanitation": narrow_sheet}),
        "b.xlsx": xlsx({"Water": narrow_sheet, "Sanitation": narrow_sheet}),
    }
    history = build_survey_history(
        spark, write_files(tmp_path / "in", files), str(tmp_path)
    )
    header, rows = read_report(edition(tmp_path, "survey_history_report"))
    assert history.count() == len(rows) == 4
    assert header[7:-2] == [f"TOTAL - {name}" for name in extra_headers]
    assert rows[0][7:-2] == [f"{number}.0" for number in range(1200)]
    assert rows[3][0] == 'Bel, "mar"' and set(rows[3][7:]) == {"-"}


def test_country_name_matching_agrees_with_brute_force(spark, data_dir):
    candidates = {label or code for code, label in labels(data_dir, "country").items()}
    expected = []
    for name in {
        row["country"] for row in read_stored_rows(data_dir, "survey_rows")
    } - {None}:
        ranked = sorted(
            (
                edit_distance(name.strip(" ").lower(), candidate.strip(" ").lower()),
                candidate != name,
                candidate,
            )
            for candidate in candidates
        )
        distance, _, match = ranked[0]
        ties = sum(candidate[0] == distance for candidate in ranked)
        expected.append(
            (name, match, distance, ties) if distance <= 2 else (name, None, None, 0)
        )
    assert_same_rows(rows_of(run_country_name_matching(spark, data_dir)), expected)
