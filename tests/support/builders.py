"""Builders for synthetic test tables, exports and workbooks."""

import csv
import io
import itertools
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from standpipe import vocabulary as labels
from standpipe.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "timestamp": pa.timestamp("us", "UTC"),
}
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
BASELINE_VARIANT = {"scenario": "Base", "sector": "Base", "access_level": "Base"}
FASTER_VARIANT = {"scenario": "faster", "sector": "Water", "access_level": "ALB"}

SURVEY_HEADERS = [
    ["COUNTRY, AREA OR TERRITORY", "Year", "TOTAL", "TOTAL", "TOTAL", "TOTAL"],
    [
        None,
        None,
        "Safely managed",
        "At least basic",
        "Annual rate of change in \nat least basic",
        "Annual rate of change in safely managed",
    ],
]

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIP_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in map(str.split, ddl.split(","))}
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, make_arrow_schema(SCHEMAS[name]))


def make_df(spark, rows, ddl: str):
    schema = make_arrow_schema(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_file_rows(files: dict[str, str | bytes]) -> list[dict]:
    """Build one archive row per file, with arrival times one hour apart."""
    return [
        {
            "file_name": name,
            "arrived_at": BASE_TIMESTAMP + timedelta(hours=hour),
            "content": content,
        }
        for hour, (name, content) in enumerate(files.items())
    ]


def make_fact(year: int, value: float | None, **others) -> dict:
    """Build a fact row, defaulting to baseline basic water access in Arden."""
    defaults = {
        "country": "Arden",
        "indicator": labels.WATER_ACCESS,
        "status": "Basic",
        **BASELINE_VARIANT,
    }
    timestamps = {"exported_at": BASE_TIMESTAMP, "loaded_at": BASE_TIMESTAMP}
    return {**defaults, **timestamps, "year": year, "value": value, **others}


def with_ids(facts: list[dict]) -> list[dict]:
    return [{"fact_id": fact_id, **row} for fact_id, row in enumerate(facts, 1)]


def make_facts_df(spark, facts: list[dict]):
    return spark.createDataFrame(make_arrow_table("forecast_facts", with_ids(facts)))


def make_survey_df(spark, rows: list[dict]):
    defaults = {"workbook_id": 1, "sheet": "Water", "published_at": BASE_TIMESTAMP}
    numbered_rows = [
        {"row_no": row_no, **defaults, **row} for row_no, row in enumerate(rows, 2)
    ]
    return spark.createDataFrame(make_arrow_table("survey_rows", numbered_rows))


def make_lookup_rows(
    pairs, code_col: str = "code", label_col: str = "label"
) -> list[dict]:
    return [
        {"line_no": n, code_col: code, label_col: label}
        for n, (code, label) in enumerate(pairs, 1)
    ]


def make_csv_text(rows) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def make_xlsx_package(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from the inner XML of each ``sheetData`` and the shared string table."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{n}" Type="{RELATIONSHIP_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{PACKAGE_NAMESPACE}">{entries}</Relationships>'

    sheet_entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIP_NAMESPACE}">'
            f"<sheets>{sheet_entries}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *[("worksheet", f"sheets/{n}.xml") for n in range(len(sheets))],
            ("sharedStrings", "/xl/strings.xml"),
        ),
        "xl/strings.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{shared_strings}</sst>',
    }
    for n, data in enumerate(sheets.values()):
        sheet = f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{data}</sheetData></worksheet>'
        parts[f"xl/sheets/{n}.xml"] = sheet
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as package:
        for path, text in parts.items():
            package.writestr(path, text)
    return buffer.getvalue()


def xlsx(sheets: dict[str, list[list]]) -> bytes:
    """Build an XLSX file from grids of strings, numbers and None."""

    def build_cell_xml(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return make_xlsx_package(
        {
            name: "".join(
                f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in grid
            )
            for name, grid in sheets.items()
        }
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, ties, duplicates, near-duplicates and boundary values.

    Numbers are multiples of 0.25, so floating-point sums are exact in any order.
    """
    rng = random.Random(seed)
    return {
        "forecast_facts": _make_edge_case_facts(rng),
        "forecast_cells": _make_edge_case_cells(rng),
        "survey_rows": _make_edge_case_survey_rows(rng),
        "export_files": make_file_rows(_make_edge_case_exports(rng)),
        "survey_workbooks": make_file_rows(_make_edge_case_workbooks(rng)),
        "lookup_files": make_file_rows(EDGE_CASE_LOOKUP_FILES),
        "country_lookup": make_lookup_rows(
            EDGE_CASE_COUNTRY_LINES, "old_name", "new_name"
        ),
        "indicator_lookup": make_lookup_rows(EDGE_CASE_INDICATOR_LINES),
        "scenario_lookup": make_lookup_rows(EDGE_CASE_SCENARIO_LINES),
    }


EDGE_CASE_COUNTRIES = ["Arden", "arden ", 'Bel, "mar"\n', "Édra"]
EDGE_CASE_RAW_COUNTRIES = ["Arden", "Arden", "Ed; ra", "Dray", "ARDEN ", "Corvo", None]
EDGE_CASE_CODES = [
    "H2O[1]",
    "H2O[2][30]",
    "H2O [1]",
    "CAP",
    "CAP[all]",
    "GDP",
    "POP",
    "POV",
    "pop",
    None,
]
EDGE_CASE_SCENARIOS = [
    "Base",
    "Base",
    "Base;",
    "FW-ALB",
    "FW-SM;",
    "FWS-SM",
    "SI-BS",
    "x",
    ";",
    None,
]
EDGE_CASE_NUMBERS = ["1", "99.5", "2.25;", " 3 ", "-4", "0", "1e1"]
EDGE_CASE_CELLS = [*EDGE_CASE_NUMBERS, "NaN", "7d", "1,2", "5\n", " ; ", "", None]
EDGE_CASE_YEAR_TEXTS = [
    "2020",
    "2021.0",
    "2030",
    "2030",
    "2050",
    "2052",
    "2030.5",
    " 2030",
    "Mean",
    None,
]
EDGE_CASE_READINGS = [
    "10",
    "20.5",
    "55.25",
    "80",
    ">99",
    "<1",
    " 7 ",
    "0",
    "120",
    "-",
    "n.a.",
    "<",
    None,
]
EDGE_CASE_COUNTRY_LINES = [
    ("Arden", "Arden (draft)"),
    ("Ed; ra", "Édra"),
    (None, "Nowhere"),
    ("Arden", "Arden"),
    ("Corvo", "Cor;vo "),
    ("Elm", "Fir"),
    ("Fir", "Elm"),
    ("Gum", "Elm"),
    ("Oak", "Ed; ra"),
    ("Yew", "Oak"),
    ("Yew", None),
]
EDGE_CASE_INDICATOR_LINES = [
    ("H2O", "outdated"),
    ("H2O", labels.WATER_ACCESS),
    ("CAP", labels.WATER_CAPITAL),
    ("GDP", "GDP (MER) "),
    ("POP", labels.POPULATION),
    ("POV", labels.POVERTY),
    ("CAP[all]", None),
    (None, "no code"),
]
EDGE_CASE_SCENARIO_LINES = [
    ("Base", "Base"),
    ("FW-ALB", "by 2030"),
    ("FW-SM", "by 2030"),
    ("FWS-SM", "2030; to 2050 "),
    ("SI-BS", None),
]
EDGE_CASE_LOOKUP_FILES = {
    "a.csv": '\ufeffold_name,new_name\r\nArden,A\r\n\r\n"N, ew",N \r\nArden,\r\n,blank\r\nShort',
    "b.txt": ",New_Scenario,Scenario,Scenario\n,Base,Base,other\n,new,FW-SM\n",
    "c.csv": "Scenario,New_Scenario,new_name,old_name\nx,y,Later,Arden\n",
    "d.csv": "Indicator,Label\nPOP,People\n",
    "e.csv": "Indicator,New_Indicator\n",
    "f.csv": "",
}


def _make_edge_case_facts(rng: random.Random) -> list[dict]:
    variants = [
        ("Base", "Base", "Base"),
        ("Base", "Water", "SM"),
        ("base", "Base", "Unknown"),
        ("by 2030", "Water", "ALB"),
        ("by 2030", "Sanitation", "ALB"),
        ("by 2030", "Water + Sanitation", "ALB"),
        ("2030 to 2050", "Water", "SM"),
        ("sweep", "Water", "SM"),
    ]
    percentages = [0, 40, 49.5, 49.5, 50, 50.25, 59, 99, 100.5, -1, None]
    amounts = [0, 0, 1, 1, 2, 4, -2, None]
    measures = [
        *itertools.product(
            labels.ACCESS_INDICATORS, ["Basic", "SafelyManaged"], [percentages]
        ),
        *itertools.product([labels.WATER_ACCESS], ["Limited", None], [amounts]),
        *itertools.product(labels.CAPITAL_INDICATORS, ["Basic", None], [amounts]),
        *itertools.product([labels.POPULATION], [None, "Adult"], [amounts]),
        *itertools.product([labels.POVERTY, "GDP (PPP) "], [None], [amounts]),
        ("Hygiene, Access, percent of population", "Basic", percentages),
    ]
    years = [1999, 2020, 2021, 2030, 2040, 2050, 2052]
    export_offset_hours = [0, 0, 0.5, 1, 1.51, 24 * 31, 24 * 119.5, 24 * 150]
    load_delay_seconds = [0, 0.25, 86_400, 86_400.5, 40 * 86_400, -1.5]
    facts = []
    for country, variant, measure, year in itertools.product(
        EDGE_CASE_COUNTRIES, variants, measures, years
    ):
        include_variant = country != "arden " or variant != variants[0]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4]) * include_variant):
            exported_at = BASE_TIMESTAMP + timedelta(
                hours=rng.choice(export_offset_hours)
            )
            facts.append(
                make_fact(
                    year,
                    rng.choice(measure[2]),
                    country=country,
                    indicator=measure[0],
                    status=measure[1],
                    unit=rng.choice(
                        [None, "", "Thousand Million $", "BILLIONS", " thousand"]
                    ),
                    exported_at=exported_at,
                    loaded_at=exported_at
                    + timedelta(seconds=rng.choice(load_delay_seconds)),
                    **dict(zip(labels.VARIANT_KEY, variant)),
                )
            )
    rng.shuffle(facts)
    return with_ids(facts)


def _make_edge_case_cells(rng: random.Random) -> list[dict]:
    cells = [
        {
            "file_id": file_id,
            "row_no": row_no,
            "col_no": col_no,
            "year_text": rng.choice(EDGE_CASE_YEAR_TEXTS),
            "indicator_code": rng.choice(EDGE_CASE_CODES),
            "country": rng.choice(EDGE_CASE_RAW_COUNTRIES),
            "status": rng.choice(["Basic", None]),
            "scenario_code": rng.choice(EDGE_CASE_SCENARIOS),
            "cell": rng.choice(EDGE_CASE_CELLS),
            "arrived_at": BASE_TIMESTAMP,
        }
        for file_id, row_no, col_no in itertools.product(
            range(4), range(6, 16), range(1, 9)
        )
    ]
    return cells + rng.choices(cells, k=100)


def _make_edge_case_survey_rows(rng: random.Random) -> list[dict]:
    measure_cols = "population_k rural_basic urban_basic total_basic total_safe rate_basic rate_safe"
    rows = [
        {
            "workbook_id": workbook_id,
            "sheet": sheet,
            "row_no": row_no,
            "published_at": BASE_TIMESTAMP - timedelta(days=workbook_id // 2),
            "country": rng.choice([*EDGE_CASE_COUNTRIES, "Ardne", "ELM", "Fim", None]),
            "world_region": rng.choice(["North", "South", None]),
            "year": rng.choice([2000, 2010, 2014, 2015, 2020, 2021, None]),
            **{
                column: rng.choice(EDGE_CASE_READINGS)
                for column in measure_cols.split()
            },
        }
        for workbook_id in range(5)
        for sheet in ("Water", "Sanitation", "Hygiene")
        for row_no in range(2, 22)
    ]
    return rows + rng.choices(rows, k=40)


def _make_edge_case_exports(rng: random.Random) -> dict[str, str]:
    header_choices = [
        EDGE_CASE_CODES,
        EDGE_CASE_RAW_COUNTRIES,
        ["Basic", "SafelyManaged", ";", None],
        ['a "remark",\r\non two lines', None],
        ["Percent;", None],
        EDGE_CASE_SCENARIOS,
    ]
    files = {}
    for file_no, width in enumerate([1, 5, 60, 768, 90]):
        grid = [[None, *rng.choices(choices, k=width)] for choices in header_choices]
        for year in rng.sample(EDGE_CASE_YEAR_TEXTS, 8):
            grid.append(
                [
                    year,
                    *rng.choices(
                        EDGE_CASE_CELLS, k=width + rng.choice([-1, 0, 0, 0, 2])
                    ),
                ]
            )
        files[f"Run {file_no % 3}-{file_no}.csv"] = "\ufeff" * (
            file_no % 2
        ) + make_csv_text(grid)
    valid_csv = ",H2O\n,Arden\n,Basic\n,\n,%\n,Base\n\n2030,99.5"
    return files | {
        "copy.csv": files["Run 2-2.csv"],
        "sound.csv": valid_csv,
        "_odd: name/+%41.csv": valid_csv,
        "sound.CSV": valid_csv,
        "cut.csv": ",H2O\n,Arden\n,Ba",
        "empty.csv": "",
    }


def _make_edge_case_workbooks(rng: random.Random) -> dict[str, bytes]:
    def make_sheet(headers: list[list]) -> list[list]:
        body = [
            [
                rng.choice(["Arden", "Arden", ">Édra ", "-", None]),
                rng.choice([2020, 2021, "2019.0", 2022, "soon", None]),
                *rng.choices(
                    [*EDGE_CASE_READINGS, 40.04, 41.25], k=len(headers[1]) - 2
                ),
            ]
            for _ in range(12)
        ]
        return [*headers, *body[:5], [], *body[5:]]

    top_headers, subheaders = SURVEY_HEADERS
    extra_subheaders = [
        "At least basic",
        "Limited",
        "<Other",
        "At least basic",
        "At least basic (est.)",
    ]
    wide_headers = [
        [*top_headers, "RURAL", None, "-", "TOTAL", "TOTAL"],
        subheaders + extra_subheaders,
    ]
    merged_headers = [[*top_headers[:3], None, None, None], subheaders]
    files = {
        "plain.xlsx": xlsx(
            {
                "Water": make_sheet(SURVEY_HEADERS),
                "Sanitation": make_sheet(SURVEY_HEADERS),
            }
        ),
        "wide.xlsx": xlsx(
            {
                "About": [["x"]],
                "Sanitation": make_sheet(wide_headers),
                "Water": make_sheet(wide_headers),
            }
        ),
        "merged.xlsx": xlsx(
            {
                "Water": make_sheet(merged_headers),
                "Sanitation": make_sheet(SURVEY_HEADERS),
            }
        ),
        "no rows.xlsx": xlsx({"Water": SURVEY_HEADERS, "Sanitation": SURVEY_HEADERS}),
        "blank sheet.xlsx": xlsx(
            {"Water": make_sheet(SURVEY_HEADERS), "Sanitation": []}
        ),
        "misnamed.xlsx": xlsx({"water": make_sheet(SURVEY_HEADERS)}),
    }
    # The last file is intentionally truncated.
    return files | {
        "again.xlsx": files["plain.xlsx"],
        "cut.xlsx": files["plain.xlsx"][:300],
    }
