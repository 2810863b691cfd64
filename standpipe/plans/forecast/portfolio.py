"""Cross-country aggregates per scenario: totals, weighted means and top countries by gain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import clamp_min
from standpipe.operators.ordering import top_per_key
from standpipe.operators.reshape import unpivot_measures
from standpipe.plans.measures import (
    RATE_COLUMNS,
    with_baseline_columns,
    change_from_baseline,
    coverage,
    compute_coverage_with_population,
    indicator_of,
    build_yearly_profile,
)
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import FULL_ACCESS_THRESHOLD, MILESTONE_YEARS, VARIANT_KEY
from standpipe.workspace import materialize

PORTFOLIO_KEYS = ("indicator", *VARIANT_KEY, "year")


def compute_headcount_impact(facts: DataFrame) -> DataFrame:
    """Compute the change from baseline in millions of people affected, per scenario and indicator.

    Rate changes are weighted by the scenario's own total population. Negative means fewer people.
    """
    profile = build_yearly_profile(facts, *RATE_COLUMNS, "population")
    with_baseline = with_baseline_columns(profile, ["country", "year"], *RATE_COLUMNS)
    rate_changes = {
        indicator_of(rate): change_from_baseline(rate) for rate in RATE_COLUMNS
    }
    change = F.col("change")
    return (
        unpivot_measures(with_baseline, "indicator", "change", rate_changes)
        .filter(change.isNotNull())
        .groupBy(*PORTFOLIO_KEYS)
        .agg(
            F.count("*").alias("countries"),
            F.count("population").alias("countries_weighted"),
            F.count_if(change < 0).alias("countries_improved"),
            F.sum(change / 100 * F.col("population")).alias("change_millions"),
        )
    )


def compute_portfolio_coverage(facts: DataFrame) -> DataFrame:
    """Compute mean and population-weighted coverage and people unserved across all countries."""
    coverage_pct = F.col("coverage")
    population = F.when(F.col("population") > 0, F.col("population"))
    return (
        compute_coverage_with_population(facts)
        .groupBy(*PORTFOLIO_KEYS)
        .agg(
            F.count("*").alias("countries"),
            F.count_if(coverage_pct > FULL_ACCESS_THRESHOLD).alias(
                "countries_above_99"
            ),
            F.avg(coverage_pct).alias("mean_coverage"),
            F.sum(population).alias("population_millions"),
            (F.sum(population * coverage_pct) / F.sum(population)).alias(
                "weighted_coverage"
            ),
            F.sum(clamp_min(population * (100 - coverage_pct) / 100, 0)).alias(
                "unserved_millions"
            ),
        )
    )


def find_top_countries_by_gain(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top countries by coverage gain over baseline, per scenario and milestone year."""
    milestone_coverage = materialize(
        coverage(facts.filter(F.col("year").isin(*MILESTONE_YEARS)))
    )
    gains = with_baseline_columns(
        milestone_coverage, ["country", "indicator", "year"], "coverage"
    ).select(*PORTFOLIO_KEYS, "country", change_from_baseline("coverage").alias("gain"))
    top_countries = top_per_key(
        gains, PORTFOLIO_KEYS, [F.desc("gain"), "country"], top_n, "place"
    )
    country_counts = gains.groupBy(*PORTFOLIO_KEYS).agg(
        F.count("gain").alias("countries_ranked")
    )
    return top_countries.join(country_counts, list(PORTFOLIO_KEYS)).select(
        *PORTFOLIO_KEYS, "place", "country", "gain", "countries_ranked"
    )


def run_headcount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headcount impact of each scenario in the fact store."""
    return compute_headcount_impact(read_facts(spark, data_dir))


def run_portfolio_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage across all countries in the fact store."""
    return compute_portfolio_coverage(read_facts(spark, data_dir))


def run_top_countries_by_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three countries by coverage gain for each scenario in the fact store."""
    return find_top_countries_by_gain(read_facts(spark, data_dir))
