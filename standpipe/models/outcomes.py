"""Model the response of poverty, malnutrition and stunting to water or sanitation coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.classify import is_baseline
from standpipe.models.robust_line import fit_robust_lines
from standpipe.operators.reshape import unpivot_measures
from standpipe.plans.measures import (
    COVERAGE_COLUMNS,
    RATE_COLUMNS,
    with_baseline_columns,
    change_from_baseline,
    indicator_of,
    own_sector_coverage,
    build_yearly_profile,
)
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import SINGLE_SECTORS

RESPONSE_KEYS = ("indicator", "sector", "access_level")


def build_training_examples(facts_df: DataFrame) -> DataFrame:
    """Build one training example per country, year, single-sector scenario and outcome rate.

    ``x`` is the scenario's coverage gain over the baseline, and ``y`` is its change in the rate.
    """
    columns = (*COVERAGE_COLUMNS, *RATE_COLUMNS)
    filtered_df = facts_df.filter(is_baseline() | F.col("sector").isin(*SINGLE_SECTORS))
    with_baseline_df = with_baseline_columns(
        build_yearly_profile(filtered_df, *columns), ["country", "year"], *columns
    )
    gains_df = with_baseline_df.withColumn(
        "x", own_sector_coverage() - own_sector_coverage("baseline_")
    )
    rate_changes = {
        indicator_of(rate): change_from_baseline(rate) for rate in RATE_COLUMNS
    }
    return (
        unpivot_measures(gains_df, "indicator", "y", rate_changes)
        .select(*RESPONSE_KEYS, "x", "y")
        .dropna()
    )


def fit_outcome_response_model(facts_df: DataFrame) -> DataFrame:
    """Estimate the rate change per point of coverage for each outcome, sector and access level.

    The fit minimises absolute rather than squared error, so it is robust to spurious zeros and
    factor-of-ten errors in the forecasts.
    """
    return fit_robust_lines(build_training_examples(facts_df), RESPONSE_KEYS)


def run_outcome_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact store and fit the outcome response model."""
    return fit_outcome_response_model(read_facts(spark, data_dir))
