"""Extract observed values from published survey rows.

Later releases supersede earlier ones. The *current* row for a country, sheet and year is the most
recently published one; its missing values do not fall back to an older release.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standpipe.functions.text import survey_reading
from standpipe.operators.grouping import last_per_key
from standpipe.operators.reshape import unpivot_measures

SURVEY_SERIES_KEYS = ("country", "sheet")
TEXT_COLUMNS = ("world_region",)
TOTAL_MEASURES = ("total_basic", "total_safe")


def current_readings(survey_df: DataFrame, *columns: str) -> DataFrame:
    """Return the current row per country, sheet and year, parsing non-text columns as numbers."""
    return _get_latest_rows(
        survey_df,
        SURVEY_SERIES_KEYS,
        ["published_at", "workbook_id", "row_no"],
        columns,
    )


def get_release_readings(survey_df: DataFrame, *columns: str) -> DataFrame:
    """Return the last row per workbook, country, sheet and year, including ``published_at``."""
    return _get_latest_rows(
        survey_df,
        ["workbook_id", *SURVEY_SERIES_KEYS],
        ["row_no", "published_at"],
        columns,
    )


def get_basic_readings(survey_df: DataFrame) -> DataFrame:
    """Return the current non-null ``total_basic`` values (share with at least basic service)."""
    return current_readings(survey_df, "total_basic").filter(
        F.col("total_basic").isNotNull()
    )


def get_total_readings(survey_df: DataFrame) -> DataFrame:
    """Unpivot both current national totals into ``measure`` and ``value``, dropping null values."""
    total_cols = {name: F.col(name) for name in TOTAL_MEASURES}
    unpivoted_df = unpivot_measures(
        current_readings(survey_df, *TOTAL_MEASURES), "measure", "value", total_cols
    )
    return unpivoted_df.select(*SURVEY_SERIES_KEYS, "measure", "year", "value").dropna(
        subset="value"
    )


def _get_latest_rows(
    survey_df: DataFrame,
    series_keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    keys = [*series_keys, "year"]
    valid_df = survey_df.filter(
        F.col("country").isNotNull() & F.col("year").isNotNull()
    )
    parsed_cols = {
        name: survey_reading(F.col(name))
        for name in columns
        if name not in TEXT_COLUMNS
    }
    return last_per_key(
        valid_df.select(*keys, *order, *columns).withColumns(parsed_cols), keys, order
    )
