import math
from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from standpipe.functions import arithmetic, classify, dates, text
from standpipe.vocabulary import POPULATION, WATER_ACCESS


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input, or tuple of inputs, to its expected value."""

    def assert_outputs(function, expected: dict):
        inputs = [case if isinstance(case, tuple) else (case,) for case in expected]
        table = pa.table(
            {f"input_{n}": column for n, column in enumerate(zip(*inputs))}
        )
        result = spark.createDataFrame(table).select(
            function(*map(F.col, table.column_names))
        )
        assert dict(zip(expected, result.toArrow().column(0).to_pylist())) == expected

    return assert_outputs


def test_to_number_accepts_only_finite_ascii_decimals(check):
    valid_cases = {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-2E3": -2000.0}
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "45%",
        "1,204.5",
        "1\n",
        "\t1",
        "٣",
        ".",
    ]
    check(text.to_number, valid_cases | dict.fromkeys([*invalid_inputs, "", None]))


def test_year_parsing(check):
    invalid_cases = dict.fromkeys(["2049.00", " 2049", "2049\n", "204", "20490", None])
    check(text.to_year, {"2049": 2049, "2049.0": 2049} | invalid_cases)


def test_forecast_value_strips_semicolons(check):
    check(text.forecast_value, {";4;.5;": 4.5, ";": None})


def test_subscript_parsing(check):
    check(text.strip_subscripts, {"A[1][22]": "A", "A [1]": "A ", "A[all]": "A[all]"})
    check(text.first_subscript, {"A[x][07][2]": "07", "A[]": None})


def test_survey_cell_parsing(check):
    check(
        text.clean_survey_cell,
        {"-": None, " -": " -", "<-": "-", "<<1": "<1", "-3": "-3"},
    )
    check(
        text.survey_reading,
        {">99": 99.0, "< 1": 1.0, "-3": -3.0, " <1": None, "-": None},
    )
    check(text.bound_marker, {">99": ">", "9>": None})


def test_scenario_codes_are_classified_by_first_match(check):
    combined_sector = "Water + Sanitation"
    check(
        classify.sector_of,
        {
            "FWS_SM": combined_sector,
            "WSI_BS": combined_sector,
            "WI_2x": "Water",
            "FS": "Sanitation",
            "SanInc": "Base",
        },
    )
    check(
        classify.access_level_of,
        {
            "SM_BS": "ALB",
            "FW_ALB": "ALB",
            "Base_SM": "SM",
            "Base;": "Base",
            "base": "Unknown",
        },
    )
    check(classify.horizon_of, {"2030 to 2050": 2050, "by 2030": 2030, "by 2040": None})


def test_unit_multiplier_keyword_precedence(check):
    units = {
        "Thousand Million $": 10**6,
        "BILLIONS": 10**9,
        "thousand": 1000,
        "%": 1,
        None: 1,
    }
    check(classify.unit_multiplier, units)


def test_sector_rule(check):
    cases = {
        (WATER_ACCESS, "FW"): True,
        (WATER_ACCESS, "FS"): False,
        (WATER_ACCESS, "FWS"): False,
        (WATER_ACCESS, "Base"): True,
        (WATER_ACCESS, "Base;"): False,
        ("Deaths from waterborne illness", "FW"): False,
        (POPULATION, "FWS"): True,
    }
    check(classify.fits_sector, cases)
    keep_combined_cases = cases | {(WATER_ACCESS, "FWS"): True}
    check(
        lambda *columns: classify.fits_sector(*columns, keep_combined=True),
        keep_combined_cases,
    )


def test_percent_change_from_zero(check):
    common_cases = {(3.0, 2.0): 50.0, (0.0, 0.0): None, (None, 0.0): None}
    check(arithmetic.percent_change, common_cases | {(1.0, 0.0): None})
    check(
        lambda value, base: arithmetic.percent_change(value, base, infinite=True),
        common_cases | {(1.0, 0.0): math.inf, (-1.0, 0.0): -math.inf},
    )


def test_null_base_rate_is_not_floored(check):
    check(
        arithmetic.floored_ratio,
        {(1.0, 0.5): 2.0, (1.0, -3.0): 10.0, (1.0, None): None},
    )


def test_row_sum_ignores_nulls(check):
    check(arithmetic.row_sum, {(1.0, 2.0): 3.0, (None, 2.0): 2.0, (None, None): None})


@pytest.mark.parametrize("places", [1, 2])
def test_rounding_matches_numpy_and_python(check, places):
    values = [n / 1000 for n in range(-4000, 4001)] + [
        1234567.125,
        1e22,
        1e-9,
        math.inf,
        -math.inf,
    ]
    scaled = {value: float(np.round(value, places)) for value in values}
    exact = {value: round(value, places) for value in values}
    assert scaled != exact
    check(lambda value: arithmetic.round_scaled(value, places), scaled | {None: None})
    check(lambda value: arithmetic.round_exact(value, places), exact | {None: None})


def test_utc_day_and_month_ignore_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    month_end = datetime(2025, 1, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 12, tzinfo=UTC)
    check(
        dates.utc_day, {month_end: date(2025, 1, 31), before_epoch: date(1969, 12, 31)}
    )
    check(dates.utc_month, {month_end: date(2025, 1, 1)})
