"""Full-access target metrics: year reached, duration, required pace and point-in-time history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import clamp_min, floored_ratio
from standpipe.functions.classify import horizon_of, is_baseline
from standpipe.functions.dates import utc_month
from standpipe.operators.grouping import last_per_key
from standpipe.operators.joins import join_baseline
from standpipe.operators.reshape import expand_by_dimension
from standpipe.operators.series import first_year_above, find_spells_above
from standpipe.plans.measures import (
    RECENCY_ORDER,
    coverage,
    compute_coverage_with_population,
    drop_null_values,
)
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import (
    ACCESS_INDICATORS,
    COVERED_STATUSES,
    FULL_ACCESS_THRESHOLD,
    MILESTONE_YEARS,
    START_YEAR,
    TRAJECTORY_KEY,
)
from standpipe.workspace import materialize

COUNTRY_INDICATOR_KEYS = ("country", "indicator")


def compute_target_year_by_scenario(facts: DataFrame) -> DataFrame:
    """Compare each trajectory's first full-access year with the baseline's and its own horizon."""
    full_access_years = materialize(
        coverage(facts)
        .groupBy(*TRAJECTORY_KEY)
        .agg(
            F.max("year").alias("last_year"),
            first_year_above(F.col("coverage"), FULL_ACCESS_THRESHOLD).alias(
                "first_year"
            ),
        )
    )
    baseline = full_access_years.filter(is_baseline())
    horizon = horizon_of(F.col("scenario"))
    meets_horizon = (F.col("first_year") <= horizon).eqNullSafe(True)
    return join_baseline(
        full_access_years,
        baseline,
        COUNTRY_INDICATOR_KEYS,
        "left",
        baseline_year="first_year",
    ).withColumns(
        {
            "years_gained": F.col("baseline_year") - F.col("first_year"),
            "horizon": horizon,
            "meets_horizon": F.when(horizon.isNotNull(), meets_horizon),
        }
    )


def find_full_access_spells(facts: DataFrame) -> DataFrame:
    """Find each trajectory's contiguous full-access periods, showing whether it is sustained."""
    spells = find_spells_above(
        coverage(facts), TRAJECTORY_KEY, "coverage", FULL_ACCESS_THRESHOLD
    )
    return spells.withColumnRenamed("lowest", "min_coverage")


def compute_required_pace(facts: DataFrame) -> DataFrame:
    """Compute the acceleration over baseline a country needs for full access by each milestone.

    ``shortfall_millions`` is the baseline's gap to full access in that year, in millions of people.
    """
    year = F.col("year")
    coverage_pct = F.col("coverage")
    baseline = facts.filter(is_baseline() & year.isin(START_YEAR, *MILESTONE_YEARS))
    start_coverage = F.max(F.when(year == START_YEAR, coverage_pct)).over(
        Window.partitionBy(*COUNTRY_INDICATOR_KEYS)
    )
    elapsed_years = year - START_YEAR
    baseline_rate = (coverage_pct - F.col("start")) / elapsed_years
    required_rate = clamp_min(
        (FULL_ACCESS_THRESHOLD - F.col("start")) / elapsed_years, 0
    )
    shortfall = (
        clamp_min(FULL_ACCESS_THRESHOLD - coverage_pct, 0) / 100 * F.col("population")
    )
    return (
        compute_coverage_with_population(baseline)
        .withColumn("start", start_coverage)
        .filter(F.col("start").isNotNull() & (year != START_YEAR))
        .select(
            *COUNTRY_INDICATOR_KEYS,
            year.alias("target_year"),
            baseline_rate.alias("baseline_rate"),
            required_rate.alias("required_rate"),
            floored_ratio(required_rate, baseline_rate).alias("acceleration"),
            shortfall.alias("shortfall_millions"),
        )
    )


def compute_full_access_year_as_of(facts: DataFrame) -> DataFrame:
    """Compute the baseline's full-access year as of the end of each load month."""
    load_month = utc_month(F.col("loaded_at"))
    access_shares = (
        drop_null_values(facts)
        .filter(
            is_baseline()
            & F.col("indicator").isin(*ACCESS_INDICATORS)
            & F.col("status").isin(*COVERED_STATUSES)
        )
        .select(
            *COUNTRY_INDICATOR_KEYS,
            "year",
            "status",
            load_month.alias("load_month"),
            *RECENCY_ORDER,
            "value",
        )
    )

    # Deduplication bounds the row count per country and indicator, so all subsequent steps can
    # share a single repartition.
    monthly_latest = last_per_key(
        access_shares,
        [*COUNTRY_INDICATOR_KEYS, "year", "status", "load_month"],
        RECENCY_ORDER,
    )
    monthly_latest = monthly_latest.repartition(*COUNTRY_INDICATOR_KEYS)

    snapshot_keys = ["as_of_month", *COUNTRY_INDICATOR_KEYS]
    month_window = Window.partitionBy(*COUNTRY_INDICATOR_KEYS).orderBy("as_of_month")
    is_unchanged = F.col("first_year").eqNullSafe(
        F.lag("first_year").over(month_window)
    )
    return (
        expand_by_dimension(
            monthly_latest, facts.select(load_month.alias("as_of_month"))
        )
        .filter(F.col("load_month") <= F.col("as_of_month"))
        .groupBy(*snapshot_keys, "year", "status")
        .agg(F.max_by("value", F.struct(*RECENCY_ORDER)).alias("value"))
        .groupBy(*snapshot_keys, "year")
        .agg(F.sum("value").alias("coverage"))
        .groupBy(*snapshot_keys)
        .agg(
            F.count("*").cast("int").alias("years_known"),
            first_year_above(F.col("coverage"), FULL_ACCESS_THRESHOLD).alias(
                "first_year"
            ),
        )
        .withColumn("changed", (F.row_number().over(month_window) > 1) & ~is_unchanged)
    )


def run_target_year_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year each scenario in the fact store reaches full access."""
    return compute_target_year_by_scenario(read_facts(spark, data_dir))


def run_full_access_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods of full access in the fact store."""
    return find_full_access_spells(read_facts(spark, data_dir))


def run_required_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pace each country in the fact store needs to reach full access."""
    return compute_required_pace(read_facts(spark, data_dir))


def run_full_access_year_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly snapshots of the full-access year from the fact store."""
    return compute_full_access_year_as_of(read_facts(spark, data_dir))
