"""Configuration options and two presets for the forecast and survey pipelines.

``FAITHFUL`` preserves the legacy behavior that published dashboards rely on, quirks included,
so that old and new results stay comparable. ``CORRECTED`` fixes those quirks. Use
``dataclasses.replace`` to derive a custom configuration.
"""

from dataclasses import dataclass
from enum import Enum

from standpipe import vocabulary


class AccumulationMode(Enum):
    """How running totals of capital spending and GDP are computed."""

    NONE = "none"
    BY_LABEL = "by_label"
    BY_SERIES = "by_series"


@dataclass(frozen=True)
class Settings:
    """Options that control what a pipeline run computes.

    Attributes:
        end_year: Last forecast year to include.
        progress_years: First and last year over which progress is measured.
        milestone_years: Years in which scenarios are compared with the baseline.
        full_access: Coverage, in percent, that must be exceeded to count as full access.
        weight_indicator: Indicator used to convert a change in a rate into a number of people.
        accumulation: ``BY_LABEL`` keeps one running total per country, indicator and scenario
            label, in file order, so statuses and access levels share it. ``BY_SERIES`` keeps one
            per series, in year order.
        keep_combined_sector: Keep the water and sanitation indicators of scenarios that apply to
            both sectors. Disabled in both presets.
        trim_labels: Trim leading and trailing spaces from lookup labels.
        clean_scenario_codes: Remove semicolons from scenario codes before they are classified,
            so that ``Base;`` counts as the baseline.
        keep_missing_values: Leave unparseable forecast cells null instead of filling them with 0.
        drop_repeated_keys: Deduplicate by series and year, keeping the latest export.
        match_renamed_countries: Look up full-access years by a country's display name.
            Otherwise a renamed country is never reported as reaching full access.
        name_end_year: Report "after <end_year>" instead of "after 2100" when full access is
            not reached.
        rate_per_year: Divide progress by elapsed years instead of by observed steps, and derive
            the report's year columns from ``progress_years``.
        null_on_zero_base: Return null instead of infinity for percent change from a zero baseline.
        weight_as_share: Treat rates as percentages, dividing weighted changes by 100.
        fill_merged_headers: Forward-fill a merged workbook header across the columns it spans.
        changes_by_year: Compute survey changes in year order instead of row order.
        round_extra_columns: Round optional survey columns like the required ones.
    """

    end_year: int = 2051
    progress_years: tuple[int, int] = (2020, 2030)
    milestone_years: tuple[int, ...] = vocabulary.MILESTONE_YEARS
    full_access: float = vocabulary.FULL_ACCESS_THRESHOLD
    weight_indicator: str = vocabulary.POPULATION
    accumulation: AccumulationMode = AccumulationMode.BY_LABEL
    keep_combined_sector: bool = False
    trim_labels: bool = False
    clean_scenario_codes: bool = False
    keep_missing_values: bool = False
    drop_repeated_keys: bool = False
    match_renamed_countries: bool = False
    name_end_year: bool = False
    rate_per_year: bool = False
    null_on_zero_base: bool = False
    weight_as_share: bool = False
    fill_merged_headers: bool = False
    changes_by_year: bool = False
    round_extra_columns: bool = False

    def __post_init__(self) -> None:
        first_year, last_year = self.progress_years
        if first_year > last_year:
            raise ValueError(
                f"progress_years must not run backwards: {first_year} to {last_year}"
            )
        if not self.milestone_years:
            raise ValueError("milestone_years must name at least one year")


FAITHFUL = Settings()

CORRECTED = Settings(
    accumulation=AccumulationMode.BY_SERIES,
    trim_labels=True,
    clean_scenario_codes=True,
    keep_missing_values=True,
    drop_repeated_keys=True,
    match_renamed_countries=True,
    name_end_year=True,
    rate_per_year=True,
    null_on_zero_base=True,
    weight_as_share=True,
    fill_merged_headers=True,
    changes_by_year=True,
    round_extra_columns=True,
)

PRESETS = {"faithful": FAITHFUL, "corrected": CORRECTED}
