"""Differences between each scenario and the baseline in the milestone years."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import percent_change, round_exact
from standpipe.functions.classify import horizon_of
from standpipe.operators.joins import join_baseline, join_on
from standpipe.operators.reshape import unpivot_measures
from standpipe.plans.dashboard.fact_table import SOURCE_ORDER
from standpipe.plans.measures import get_reportable_facts
from standpipe.settings import CORRECTED, FAITHFUL, Settings
from standpipe.sinks.csv_report import Report
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import (
    BASE,
    BASELINE_JOIN_KEY,
    RATE_INDICATORS,
    TARGET_LEVELS,
    VARIANT_KEY,
)
from standpipe.workspace import materialize, resolve_output_folder

# Columns that identify a fact: its ID in the fact store, or its position in an export.
FACT_ID_COLUMNS = ("fact_id", *SOURCE_ORDER)

DIFFERENCE_REPORT = Report(
    "scenario_difference_report",
    {
        "value": "Value",
        "year": "Year",
        "indicator": "Indicator",
        "unit": "Unit",
        "status": "Status",
        "country": "Country",
        "scenario": "Scenario",
        "sector": "Type",
        "horizon": "Year_filter",
        "access_level": "Scenario_type",
        "change_kind": "Change_(Pct_or_Abs)",
    },
    order=(
        "scenario",
        "-change_kind",
        *BASELINE_JOIN_KEY,
        "sector",
        "access_level",
        "pair_id",
    ),
)
DIFFERENCE_REPORT_BY_APPEARANCE = replace(
    DIFFERENCE_REPORT, order=("first_seen", *DIFFERENCE_REPORT.order)
)


def split_scenario_and_baseline_facts(
    facts_df: DataFrame, settings: Settings = FAITHFUL
) -> tuple[DataFrame, DataFrame]:
    """Split milestone-year facts into scenarios with a target access level and the baseline.

    Both access levels share one baseline, so it does not need to be replicated.
    """
    milestones_df = facts_df.filter(F.col("year").isin(*settings.milestone_years))
    is_base = F.col("scenario") == BASE
    has_target_level = F.col("access_level").isin(*TARGET_LEVELS)
    return milestones_df.filter(~is_base & has_target_level), milestones_df.filter(
        is_base
    )


def scenario_difference_report(
    facts_df: DataFrame, settings: Settings = FAITHFUL
) -> DataFrame:
    """Return a ``percentual`` and an ``absolute`` row for each scenario/baseline fact pair.

    The absolute change in poverty, malnutrition and stunting is weighted by the scenario's own
    population. Join keys are not checked for uniqueness, so duplicate baseline or population facts
    produce duplicate rows. ``pair_id`` distinguishes them, which avoids skew when sorting.
    """
    fact_hash = F.xxhash64(
        *[name for name in FACT_ID_COLUMNS if name in facts_df.columns], "value"
    )
    scenarios_df, baseline_df = split_scenario_and_baseline_facts(
        facts_df.withColumn("origin", fact_hash), settings
    )
    weight_keys = ["country", "year", *VARIANT_KEY]
    weights_df = scenarios_df.filter(
        F.col("indicator") == settings.weight_indicator
    ).select(
        *weight_keys,
        F.col("value").alias("weight"),
        F.col("origin").alias("weight_origin"),
    )
    pairs_df = join_baseline(
        scenarios_df, baseline_df, BASELINE_JOIN_KEY, base="value", base_origin="origin"
    )
    pairs_df = join_on(pairs_df, weights_df, weight_keys, "left")

    value, base = F.col("value"), F.col("base")
    pct_change = percent_change(value, base, infinite=not settings.null_on_zero_base)
    weighted_change = (
        (value - base) * F.col("weight") / (100 if settings.weight_as_share else 1)
    )
    absolute_change = F.when(
        F.col("indicator").isin(*RATE_INDICATORS), weighted_change
    ).otherwise(value - base)
    changes = {
        "percentual": round_exact(pct_change, 1),
        "absolute": round_exact(absolute_change, 2),
    }
    return unpivot_measures(pairs_df, "change_kind", "value", changes).select(
        *("value", "year", "indicator", "unit", "status", "country", *VARIANT_KEY),
        horizon_of(F.col("scenario")).alias("horizon"),
        "change_kind",
        F.xxhash64("origin", "base_origin", "weight_origin").alias("pair_id"),
    )


def with_first_appearance(
    differences_df: DataFrame, facts_df: DataFrame, settings: Settings = FAITHFUL
) -> DataFrame:
    """Add ``first_seen``, the source position of each scenario's first milestone-year fact."""
    milestones_df = facts_df.filter(F.col("year").isin(*settings.milestone_years))
    first_seen_df = milestones_df.groupBy("scenario").agg(
        F.min(F.struct(*SOURCE_ORDER)).alias("first_seen")
    )
    return join_on(differences_df, first_seen_df, ["scenario"])


def run_scenario_difference_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = FAITHFUL,
) -> DataFrame:
    """Publish the fact store's differences from the baseline as a CSV report and return them."""
    facts_df = get_reportable_facts(read_facts(spark, data_dir), settings)
    report_df = materialize(scenario_difference_report(facts_df, settings))
    DIFFERENCE_REPORT.publish(report_df, resolve_output_folder(spark, output_dir))
    return report_df.drop("pair_id")


def run_scenario_difference_report_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the differences of current values, with weighted rates in millions of people."""
    return run_scenario_difference_report(spark, data_dir, output_dir, CORRECTED)
