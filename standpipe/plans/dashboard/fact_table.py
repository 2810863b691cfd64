"""Transform wide exports into a long fact table with one labelled, classified value per row."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import zero_fill
from standpipe.functions.classify import (
    access_level_of,
    fits_sector,
    horizon_of,
    sector_of,
)
from standpipe.functions.text import (
    forecast_value,
    null_if_token,
    strip_semicolons,
    strip_subscripts,
)
from standpipe.operators.grouping import last_per_key
from standpipe.operators.joins import join_on, recode
from standpipe.operators.ordering import with_running_total
from standpipe.settings import FAITHFUL, AccumulationMode, Settings
from standpipe.sinks.csv_report import Report
from standpipe.sources.exports import unpivot_series
from standpipe.sources.lookups import Lookups, get_latest_labels
from standpipe.vocabulary import CUMULATIVE_INDICATORS
from standpipe.workspace import materialize, stash

SOURCE_ORDER = ("file_name", "row_no", "col_no")
CODED_SERIES_KEYS = ("country", "indicator", "status", "scenario_code")

# Partition keys and sort columns for the running total in each accumulation mode.
RUNNING_TOTAL_SPECS = {
    AccumulationMode.BY_LABEL: (("country", "indicator", "scenario"), SOURCE_ORDER),
    AccumulationMode.BY_SERIES: (CODED_SERIES_KEYS, ("year", *SOURCE_ORDER)),
}

FACT_REPORT = Report(
    "forecast_fact_table",
    {
        "value": "Value",
        "year": "Year",
        "indicator": "Indicator",
        "unit": "Unit",
        "status": "Status",
        "country": "Country",
        "scenario": "Scenario",
        "sector": "Type",
        "access_level": "Scenario_type",
        "horizon": "Year_filter",
    },
    order=SOURCE_ORDER,
)
FACT_COLUMNS = (*SOURCE_ORDER, *FACT_REPORT.headers)


class FactTable(NamedTuple):
    """The facts and, if deduplication is enabled, the rows superseded by a newer export.

    Besides ``FACT_COLUMNS``, the facts include ``scenario_code`` and ``yearly_value``, the value
    before any running total. In superseded rows, ``winner`` is the retained row's source position.
    """

    facts: DataFrame
    superseded: DataFrame | None


def fact_table(
    series_df: DataFrame, lookups: Lookups, settings: Settings = FAITHFUL
) -> FactTable:
    """Build the fact table from exported series, reading the input only once."""
    series_df = materialize(label_series(series_df, lookups, settings))
    facts_df = explode_yearly_facts(series_df, settings)
    superseded_df = None
    if settings.drop_repeated_keys:
        facts_df, superseded_df = _deduplicate_facts(facts_df)
    facts_df = facts_df.select(
        *FACT_COLUMNS, "scenario_code", F.col("value").alias("yearly_value")
    )
    if settings.accumulation is not AccumulationMode.NONE:
        keys, order = RUNNING_TOTAL_SPECS[settings.accumulation]
        facts_df = with_running_total(
            facts_df, keys, order, "value", where=is_cumulative_indicator()
        )
    return FactTable(facts_df, superseded_df)


def is_cumulative_indicator() -> Column:
    """Return whether a fact's indicator is reported as a running total."""
    return F.col("indicator").isin(*CUMULATIVE_INDICATORS)


def label_series(
    series_df: DataFrame, lookups: Lookups, settings: Settings = FAITHFUL
) -> DataFrame:
    """Label and classify the exported series, keeping only countries in the lookup.

    Step order matters: countries are looked up before semicolons are stripped, scenarios are
    classified by their code but looked up without semicolons, and the sector filter uses the
    indicator's label. Empty strings in a lookup are treated as null.
    """
    countries_df, indicators_df, scenarios_df = (
        get_latest_labels(lookup_df, settings.trim_labels)
        for lookup_df in lookups.without_blanks()
    )
    scenario_code = F.col("scenario_code")
    series_df = series_df.withColumns(
        {
            "indicator": strip_subscripts(F.col("indicator_code")),
            "scenario": strip_semicolons(scenario_code),
            "scenario_code": (
                strip_semicolons(scenario_code)
                if settings.clean_scenario_codes
                else scenario_code
            ),
        }
    )
    cleaned_cols = {
        name: strip_semicolons(F.col(name))
        for name in ("country", "indicator", "scenario")
    }
    cleaned_cols |= {
        name: null_if_token(strip_semicolons(F.col(name)), "")
        for name in ("status", "unit")
    }
    return (
        series_df.transform(recode, "indicator", indicators_df)
        .filter(
            fits_sector(
                F.col("indicator"), scenario_code, settings.keep_combined_sector
            )
        )
        .transform(recode, "scenario", scenarios_df)
        .transform(recode, "country", countries_df, listed_only=True)
        .withColumns(cleaned_cols)
        .withColumns(
            {
                "sector": sector_of(scenario_code),
                "access_level": access_level_of(scenario_code),
                "horizon": horizon_of(F.col("scenario")),
            }
        )
        .drop("indicator_code")
    )


def explode_yearly_facts(
    series_df: DataFrame, settings: Settings = FAITHFUL
) -> DataFrame:
    """Unpivot labelled series to one row per point through the end year and parse ``value``."""
    value = forecast_value(F.col("cell"))
    return (
        unpivot_series(series_df)
        .filter(F.col("year") <= settings.end_year)
        .withColumn(
            "value", value if settings.keep_missing_values else zero_fill(value)
        )
        .drop("cell")
    )


def _deduplicate_facts(facts_df: DataFrame) -> FactTable:
    """Keep one row per series and year, preferring non-null values, then the latest arrival."""
    keys = [*CODED_SERIES_KEYS, "year"]
    flagged_df = facts_df.withColumn("has_value", F.col("value").isNotNull())
    priority_cols = ["has_value", "arrived_at", *SOURCE_ORDER]
    deduplicated_df = materialize(
        last_per_key(flagged_df, keys, priority_cols, exports=F.count("*"))
    )

    # Duplicate keys are usually rare, so superseded rows are found without reshuffling the facts.
    source_position = F.struct(*SOURCE_ORDER)
    duplicate_keys_df = stash(
        deduplicated_df.filter(F.col("exports") > 1).select(
            *keys, source_position.alias("winner")
        )
    )
    return FactTable(
        deduplicated_df,
        join_on(facts_df, duplicate_keys_df, keys).filter(
            source_position != F.col("winner")
        ),
    )
