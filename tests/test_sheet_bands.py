"""Tests that parsing a sheet in splits returns the same rows as parsing it whole."""

import io
from unittest import mock
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from standpipe.sources import sheet_bands
from standpipe.sources.folders import LARGE_FILE_SETTING, list_folder
from standpipe.sources.sheet_bands import MAX_SPLITS, iter_split_xml, plan_splits
from standpipe.sources.xlsx import _decode_by_sheet, _parse_sheet_rows, decode_workbooks
from tests.support.builders import MAIN_NAMESPACE, write_files, make_xlsx_package
from tests.support.compare import assert_same_rows, rows_of

# XML fragments that can appear inside <sheetData>. "~" is a placeholder for the namespace prefix.
BODY_PARTS = [
    *['<~row r="{n}"><~c r="B{n}"><~v>{n}</~v></~c></~row>'] * 12,
    *["<~row><~c><~v>é{n}😀</~v></~c></~row>"] * 4,
    "<~row\n r = '{n}'/>",
    '<~row spans="1:2" r="{n}"><~c><~v>&lt;~row r="1"&gt;</~v></~c></~row>',
    "\n  ",
    '<!-- <~row r="1"><~c><~v>0</~v></~c></~row> <~row r="2"> -->',
    '<~row r="{n}"><~c><~v><![CDATA[</~row><~row r="1"></~sheetData>]]></~v></~c></~row>',
    '<?note <~row r="1"> ?>',
]


def build_sheet_xml(parts: list[str], prefix: str = "", prolog: str = "") -> str:
    body = "".join(part.format(n=3 * n) for n, part in enumerate(parts, 1))
    xmlns_attr = f"xmlns:{prefix[:-1]}" if prefix else "xmlns"
    return (
        f'{prolog}<~worksheet {xmlns_attr}="{MAIN_NAMESPACE}"><~dimension ref="A1"/>'
        f"<~sheetData>{body}</~sheetData><~extLst>{' ' * 300}</~extLst></~worksheet>"
    ).replace("~", prefix)


def parse_rows(xml: bytes) -> list[tuple]:
    return list(
        _parse_sheet_rows(ElementTree.fromstring(xml).iterfind(".//{*}row"), [])
    )


def parse_rows_in_bands(
    xml: bytes, split_bytes: int, block_bytes: int = 200
) -> list[list[tuple]]:
    with mock.patch.object(sheet_bands, "BLOCK_BYTES", block_bytes):
        splits = plan_splits(len(xml), split_bytes)
        return [
            parse_rows(b"".join(iter_split_xml(io.BytesIO(xml), split)))
            for split in splits
        ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(BODY_PARTS), max_size=60),
    st.sampled_from(["", "x:"]),
    st.sampled_from(
        ["", "\ufeff", '<?xml version="1.0"?>\r\n', "<!-- <sheetData> -->"]
    ),
    st.integers(1, 900),
    st.integers(130, 330),
)
def test_each_row_is_parsed_once_for_any_split_size(
    parts, prefix, prolog, split_bytes, block_bytes
):
    xml = build_sheet_xml([*BODY_PARTS[8:16], *parts], prefix, prolog).encode()
    assert sum(parse_rows_in_bands(xml, split_bytes, block_bytes), []) == parse_rows(
        xml
    )


@pytest.mark.parametrize("prefix", ["", "x:"])
def test_numbered_rows_are_balanced_across_splits(prefix):
    xml = build_sheet_xml(
        BODY_PARTS[:1] * 3200, prefix, '<?xml version="1.0"?>\n'
    ).encode()
    sizes = [len(rows) for rows in parse_rows_in_bands(xml, 1)]
    assert len(sizes) == MAX_SPLITS
    assert 80 < min(sizes) <= max(sizes) < 120


def test_utf16_sheet_is_not_split():
    xml = build_sheet_xml(BODY_PARTS[:16]).encode("utf-16")
    first_split, *other_splits = parse_rows_in_bands(xml, 300)
    assert first_split == parse_rows(xml)
    assert other_splits and not any(other_splits)


@pytest.mark.parametrize("kept", [0, 50, 700, -1])
def test_truncated_sheet_raises_parse_error(kept):
    with pytest.raises(ElementTree.ParseError):
        parse_rows_in_bands(build_sheet_xml(BODY_PARTS[:1] * 40).encode()[:kept], 300)


def test_sheet_is_decoded_in_parallel_and_rejected_if_any_split_fails(
    spark, configure, tmp_path
):
    rows = [
        f'<row r="{n}"><c t="s"><v>{n % 2}</v></c><c r="C{n}"><v>{n}</v></c></row>'
        for n in range(1, 12_001)
    ]
    shared_strings = "<si><t>Arden</t></si><si><t>Édra</t></si>"
    # The second workbook is deliberately corrupted in one of its middle splits.
    sheets = {"good.xlsx": rows, "torn.xlsx": [*rows[:6000], "<c>", *rows[6000:]]}
    files = {
        name: make_xlsx_package({"Water": "".join(xml)}, shared_strings)
        for name, xml in sheets.items()
    }
    listing = list_folder(spark, write_files(tmp_path, files))
    unsplit_rows = rows_of(decode_workbooks(listing))
    assert len(unsplit_rows) == len(rows) + 3

    configure({LARGE_FILE_SETTING: "100000"})
    assert_same_rows(rows_of(decode_workbooks(listing)), unsplit_rows)
    decoded = _decode_by_sheet(listing.filter("file_name = 'good.xlsx'"), None)
    partition_sizes = [
        count for _, count in rows_of(decoded.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < len(rows) / 3
