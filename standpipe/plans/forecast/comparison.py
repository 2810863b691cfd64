"""Compare each country's scenarios with its baseline and with each other."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import floored_ratio, percent_change
from standpipe.functions.classify import is_baseline
from standpipe.operators.joins import join_baseline
from standpipe.operators.ordering import (
    WindowOrder,
    apply_to_ordered_groups,
    percentile_from_row_numbers,
)
from standpipe.operators.reshape import replicate
from standpipe.operators.series import change_per_year, first_year_above, collect_points
from standpipe.plans.measures import (
    coverage,
    pivot_current_values,
    get_current_values,
    aggregate_current_values,
)
from standpipe.sinks.publish import publish_table
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import (
    BOTH_SECTORS,
    BASELINE_JOIN_KEY,
    SANITATION,
    SERIES_KEY,
    TRAJECTORY_KEY,
    WATER,
)
from standpipe.workspace import materialize, resolve_output_folder

DIFFERENCES_TABLE = "yearly_differences"
DECADES = (2020, 2030, 2040)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A series diverges once it differs from the baseline by more than this percentage.
DIVERGENCE_THRESHOLD = 1.0


def yearly_scenario_differences(facts: DataFrame) -> DataFrame:
    """Compute each scenario value's difference from baseline and the year its series diverges."""
    value = F.col("value")
    baseline = F.col("baseline_value")

    def with_baseline_value(df: DataFrame, window: WindowOrder) -> DataFrame:
        baseline_agg = F.max(F.when(is_baseline(), value))
        return window.overall(
            aggregate_current_values(df), "baseline_value", baseline_agg
        )

    divergence_year = first_year_above(F.abs("percent_change"), DIVERGENCE_THRESHOLD)
    return (
        apply_to_ordered_groups(facts, BASELINE_JOIN_KEY, [], with_baseline_value)
        .filter(~is_baseline())
        .withColumns(
            {
                "absolute_change": value - baseline,
                "percent_change": percent_change(value, baseline),
            }
        )
        .withColumn(
            "diverges_in", divergence_year.over(Window.partitionBy(*SERIES_KEY))
        )
    )


def compute_decade_progress_rates(facts: DataFrame) -> DataFrame:
    """Compute each trajectory's annual coverage gain per decade and its ratio to the baseline rate.

    Both the start and end year of a decade are inclusive.
    """
    period_start = F.col("period_start")
    facts_in_range = facts.filter(F.col("year").between(DECADES[0], DECADES[-1] + 10))
    rates = materialize(
        replicate(coverage(facts_in_range), "period_start", DECADES)
        .filter(F.col("year").between(period_start, period_start + 10))
        .groupBy(*TRAJECTORY_KEY, "period_start")
        .agg(
            F.count("*").cast("int").alias("years_observed"),
            change_per_year("coverage").alias("rate"),
        )
        .filter(F.col("years_observed") > 1)
    )
    join_keys = ["country", "indicator", "period_start"]
    joined = join_baseline(
        rates, rates.filter(is_baseline()), join_keys, "left", baseline_rate="rate"
    )
    return joined.withColumn(
        "factor", floored_ratio(F.col("rate"), F.col("baseline_rate"))
    )


def compute_years_ahead_of_baseline(facts: DataFrame) -> DataFrame:
    """For each scenario and year, find the first year the baseline reaches the same coverage."""
    keys = ["country", "indicator"]
    coverage_df = coverage(facts)
    baseline_series = (
        coverage_df.filter(is_baseline())
        .groupBy(*keys)
        .agg(collect_points("coverage").alias("path"))
    )
    points_at_or_above = F.filter(
        "path", lambda point: point["value"] >= F.col("coverage")
    )
    return (
        join_baseline(
            coverage_df.filter(~is_baseline()), baseline_series, keys, path="path"
        )
        .withColumn("baseline_year", F.get(points_at_or_above, 0)["year"])
        .withColumn("years_ahead", F.col("baseline_year") - F.col("year"))
        .drop("path")
    )


def compute_scenario_spread(facts: DataFrame) -> DataFrame:
    """Compute the coverage range and exact quartiles over a country's scenarios, for fan charts."""
    keys = ["country", "indicator", "year"]

    def summarize_coverage(df: DataFrame, window: WindowOrder) -> DataFrame:
        with_group_size = window.overall(df, "size", F.count("*"))
        numbered = window.numbered(with_group_size, "number")
        value = F.col("coverage")
        row_number = F.col("number")
        group_size = F.col("size")
        return numbered.groupBy(*keys).agg(
            F.count("*").alias("variants"),
            F.min(value).alias("low"),
            *[
                percentile_from_row_numbers(
                    value, row_number, group_size, quantile
                ).alias(name)
                for name, quantile in QUARTILES.items()
            ],
            F.max(value).alias("high"),
            F.min(F.struct(-value, "scenario"))["scenario"].alias("best_scenario"),
        )

    coverage_df = materialize(coverage(facts))
    scenarios = coverage_df.filter(~is_baseline()).select(*keys, "scenario", "coverage")
    spread = apply_to_ordered_groups(
        scenarios, keys, ["coverage", "scenario"], summarize_coverage
    )
    baseline = coverage_df.filter(is_baseline())
    return join_baseline(spread, baseline, keys, "left", baseline_coverage="coverage")


def compute_combined_scenario_synergy(facts: DataFrame) -> DataFrame:
    """Compute each scenario's two-sector effect minus the sum of its single-sector effects."""
    keys = ["country", "indicator", "status", "scenario", "access_level", "year"]
    sectors = {"water": WATER, "sanitation": SANITATION, "combined": BOTH_SECTORS}
    pivoted = pivot_current_values(
        facts,
        keys,
        {name: F.col("sector") == sector for name, sector in sectors.items()},
    )
    baseline = get_current_values(facts.filter(is_baseline()))
    joined = join_baseline(
        pivoted.dropna(subset=list(sectors)), baseline, BASELINE_JOIN_KEY, base="value"
    )
    effects = joined.select(
        *keys,
        *[(F.col(name) - F.col("base")).alias(f"{name}_effect") for name in sectors],
    )
    additive_effect = F.col("water_effect") + F.col("sanitation_effect")
    return effects.withColumn("synergy", F.col("combined_effect") - additive_effect)


def run_yearly_scenario_differences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the fact store and publish a table of differences from the baseline for all years."""
    differences = yearly_scenario_differences(read_facts(spark, data_dir))
    return publish_table(
        differences, resolve_output_folder(spark, output_dir), DIFFERENCES_TABLE
    )


def run_decade_progress_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute progress rates by decade from the fact store."""
    return compute_decade_progress_rates(read_facts(spark, data_dir))


def run_years_ahead_of_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many years each scenario in the fact store is ahead of the baseline."""
    return compute_years_ahead_of_baseline(read_facts(spark, data_dir))


def run_scenario_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread of coverage across the scenarios in the fact store."""
    return compute_scenario_spread(read_facts(spark, data_dir))


def run_combined_scenario_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the synergy of each two-sector scenario in the fact store."""
    return compute_combined_scenario_synergy(read_facts(spark, data_dir))
