import csv
import io
import os
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from standpipe.plans.intake.exports import run_export_file_validation
from standpipe.plans.intake.lookups import load_lookup_files
from standpipe.plans.intake.workbooks import (
    run_workbook_validation,
    scan_workbook_folder,
)
from standpipe.sources.csv_grid import parse_numbered_records
from standpipe.sources.exports import (
    parse_export_series,
    find_rejected_parts,
    scan_export_folder,
    unpivot_series,
)
from standpipe.sources.folders import (
    DELIVERY_LOG,
    DELIVERY_LOG_SCHEMA,
    load_contents,
    list_folder,
)
from standpipe.sources.lookups import read_lookup_folder
from tests.support.builders import (
    BASE_TIMESTAMP,
    EDGE_CASE_LOOKUP_FILES,
    make_arrow_table,
    make_csv_text,
    make_file_rows,
    make_df,
    write_files,
    make_xlsx_package,
)
from tests.support.compare import assert_same_rows, edition, read_report, rows_of


def make_export_df(spark, files: dict[str, str]):
    return spark.createDataFrame(
        make_arrow_table("export_files", make_file_rows(files))
    )


GRIDS = st.lists(
    st.lists(st.text('a ;,"\r\né😀\\', max_size=4), min_size=2, max_size=4), max_size=4
)
QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(GRIDS, min_size=20, max_size=20), QUOTING)
def test_csv_parser_round_trips_arbitrary_grids(spark, grids, quoting):
    files, expected = {}, []
    for index, grid in enumerate(grids):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(grid)
        files[str(index)] = buffer.getvalue()
        expected += [
            (str(index), n, [cell or None for cell in row])
            for n, row in enumerate(grid)
        ]
    records = parse_numbered_records(make_export_df(spark, files))
    assert_same_rows(rows_of(records, "file_name", "row_no", "cells"), expected)


def test_wide_export_is_fully_unpivoted_in_parallel(spark):
    width = 20_000
    headers = ["POP", 'Bel, "mar"', None, None, "Million", "Base"]
    grid = [[None, *[header] * width] for header in headers]
    grid += [[year, *range(1, width + 1)] for year in (2020, 2021)]
    unpivoted_df = unpivot_series(
        parse_export_series(make_export_df(spark, {"wide.csv": make_csv_text(grid)}))
    )
    aligned_df = unpivoted_df.filter("cell = string(col_no) and year = 2014 + row_no")
    partition_counts = (
        aligned_df.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 2 * width
    assert len(partition_counts) >= min(8, spark.sparkContext.defaultParallelism)


def test_folder_scan_preserves_field_count_per_record(spark, tmp_path):
    files = {
        "a b+%41é[1].csv": '\ufeffx,"y\nz"\r\n\r\n,,\nlast',
        "n.csv": "1",
        "o.CSV": "2",
    }
    folder = write_files(tmp_path, files)
    write_files(tmp_path / "below", {"deep.csv": "3"})
    name = next(iter(files))
    expected = [
        (name, 0, 2, ["x", "y\nz"]),
        (name, 1, 3, [None] * 3),
        (name, 2, 1, ["last"]),
    ]
    expected.append(("n.csv", 0, 1, ["1"]))
    assert_same_rows(rows_of(scan_export_folder(spark, folder)), expected)


def test_files_are_read_regardless_of_name_or_size(spark, tmp_path):
    files = {
        "_a.csv": b"1",
        ".b.csv": b"2",
        "c 10:30.csv": b"3",
        "d.gz": b"4",
        "e+ 1.csv": b"",
    }
    folder = write_files(
        tmp_path / "in [é]%41", files | {"_SUCCESS": "", ".d.gz.crc": "0"}
    )
    contents_df = load_contents(list_folder(spark, folder))
    assert_same_rows(rows_of(contents_df, "file_name", "content"), files.items())


def test_rejected_parts_are_counted_once_across_column_chunks(spark, tmp_path):
    width = 600
    headers = ["PEOPLE[1]", "Arden", None, None, None, "Base"]
    grid = [[None, *[header] * width] for header in headers]
    grid[1][200] = grid[5][599] = None
    body = [["Mean", *[1] * width], [None] * width + [" "], [None, None]]
    files = {
        "wide.csv": make_csv_text([*grid, [2020, *[1] * width, "note"], *body]),
        "undated.csv": make_csv_text(grid + body),
        "_blank.csv": "\n\n",
        "notes.csv": "a,b\n;",
    }
    assert_same_rows(
        rows_of(find_rejected_parts(spark, write_files(tmp_path, files))),
        [
            ("wide.csv", "column", 200, "no_country", 4),
            ("wide.csv", "column", 599, "no_scenario", 4),
            ("wide.csv", "column", 601, "no_indicator", 1),
            ("wide.csv", "record", 7, "bad_year", 601),
            ("wide.csv", "record", 8, "no_year", 1),
            ("undated.csv", "file", None, "no_year_record", 2400),
            ("_blank.csv", "file", None, "empty", 0),
            ("notes.csv", "file", None, "no_data_column", 3),
        ],
    )


def test_delivery_log_overrides_file_name_and_arrival_time(spark, tmp_path):
    folder = write_files(tmp_path, {"1.csv": "a", "2.csv": "b"})
    os.utime(tmp_path / "2.csv", (86_400, 86_400))
    entries = [
        ("1.csv", "_first: a/b.csv", BASE_TIMESTAMP),
        ("withdrawn.csv", "w.csv", BASE_TIMESTAMP),
    ]
    log_df = make_df(spark, entries, DELIVERY_LOG_SCHEMA)
    log_df.write.parquet(str(tmp_path / DELIVERY_LOG))
    modified_at = datetime(1970, 1, 2, tzinfo=UTC)
    expected = [
        ("_first: a/b.csv", BASE_TIMESTAMP, b"a", None),
        ("2.csv", modified_at, b"b", None),
    ]
    assert_same_rows(rows_of(load_contents(list_folder(spark, folder))), expected)


@pytest.mark.parametrize("logged", [False, True])
def test_files_are_distributed_across_all_partitions(spark, tmp_path, logged):
    folder = write_files(tmp_path, {f"{number}.csv": "a" for number in range(200)})
    if logged:
        log_df = make_df(
            spark, [("1.csv", "first.csv", BASE_TIMESTAMP)], DELIVERY_LOG_SCHEMA
        )
        log_df.write.parquet(str(tmp_path / DELIVERY_LOG))
    partition_ids = load_contents(list_folder(spark, folder)).selectExpr(
        "spark_partition_id()"
    )
    assert partition_ids.distinct().count() == 8


def test_lookup_files_are_read_by_header(spark, tmp_path):
    edits = load_lookup_files(
        spark, write_files(tmp_path / "in", EDGE_CASE_LOOKUP_FILES), str(tmp_path)
    )
    assert_same_rows(
        rows_of(edits),
        [
            ("a.csv", "Arden", "country", None, 3, 2),
            ("a.csv", "N, ew", "country", "N ", 2, 1),
            ("a.csv", "Short", "country", None, 5, 1),
            ("b.txt", "Base", "scenario", "Base", 1, 1),
            ("b.txt", "FW-SM", "scenario", "new", 2, 1),
            ("c.csv", "Arden", "country", "Later", 1, 1),
        ],
    )
    _, unknown_files = read_report(edition(tmp_path, "unknown_lookup_files"))
    assert sorted(unknown_files) == [
        ["d.csv", "unknown_header"],
        ["f.csv", "unknown_header"],
    ]


def test_missing_lookup_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="New_Indicator"):
        read_lookup_folder(
            spark, write_files(tmp_path, {"countries.csv": "old_name,new_name\n"})
        )


def test_workbook_scan_returns_raw_cell_values(spark, tmp_path):
    rich_text_runs = (
        "<r><t>a </t></r><r><t>&lt;b_x000A__x005F_x0041_ _xD83D__xDE00_ _xD83D_</t></r>"
    )
    shared_strings = f"<si>{rich_text_runs}<rPh><t>hint</t></rPh></si>"
    sheet_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c r="AA3"><f>1+1</f><v>2.50</v></c>'
        '<c t="b"><v>1</v></c><c r="AD3" s="4"/></row>'
        '<row><c t="e"><v>#N/A</v></c><c t="str"><v>7</v></c>'
        '<c t="inlineStr"><is><t/></is></c></row>'
    )
    # The last two workbooks are intentionally corrupt.
    files = {
        "good.xlsx": make_xlsx_package({"R&D": sheet_xml, "Blank": ""}, shared_strings),
        "half.xlsx": make_xlsx_package(
            {"Fine": sheet_xml, "Torn": "<row>"}, shared_strings
        ),
        "text.xlsx": b"not a workbook",
    }
    cells = scan_workbook_folder(
        spark, write_files(tmp_path / "in", files), str(tmp_path)
    )
    expected = [
        (2, 1, "a <b\n_x0041_ 😀 _xD83D_", False),
        (2, 26, "2.50", True),
        (2, 27, "1", False),
        (3, 0, "#N/A", False),
        (3, 1, "7", False),
    ]
    assert_same_rows(rows_of(cells), [("good.xlsx", "R&D", *cell) for cell in expected])
    _, unreadable_files = read_report(edition(tmp_path, "unreadable_workbooks"))
    assert sorted(name for name, _ in unreadable_files) == ["half.xlsx", "text.xlsx"]


def test_failed_exports_are_quarantined_with_their_content(spark, odd_dir, tmp_path):
    results = rows_of(
        run_export_file_validation(spark, odd_dir, tmp_path), "file_name", "verdict"
    )
    quarantine_df = spark.read.parquet(str(edition(tmp_path, "quarantined_exports")))
    failed = [row for row in results if row[1] in ("unusable", "flawed")]
    assert_same_rows(rows_of(quarantine_df, "file_name", "verdict"), failed)
    assert ("cut.csv", ",H2O\n,Arden\n,Ba") in rows_of(
        quarantine_df, "file_name", "content"
    )


def test_rejected_workbooks_are_quarantined_with_their_reasons(
    spark, odd_dir, tmp_path
):
    run_workbook_validation(spark, odd_dir, tmp_path)
    quarantine_df = spark.read.parquet(str(edition(tmp_path, "quarantined_workbooks")))
    reasons = dict(rows_of(quarantine_df, "file_name", "reasons"))
    assert reasons.keys() == {
        "merged.xlsx",
        "blank sheet.xlsx",
        "misnamed.xlsx",
        "cut.xlsx",
    }
    (reason,) = reasons["merged.xlsx"]
    assert (reason["sheet"], reason["problem"]) == ("Water", "missing_column")
    assert reason["detail"].startswith("TOTAL - At least basic | ")
