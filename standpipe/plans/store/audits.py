"""Data quality checks for duplicate keys, missing data, invalid shares and suspect zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import interpolate, zero_fill
from standpipe.functions.arrays import collect_array_union
from standpipe.functions.classify import is_baseline
from standpipe.functions.text import strip_semicolons
from standpipe.operators.reshape import expand_by_dimension
from standpipe.operators.series import window_by_year, year_value_struct
from standpipe.operators.skew import apply_per_group
from standpipe.plans.measures import (
    with_baseline_columns,
    apply_series_windows,
    get_current_values,
    pick_current_facts,
    drop_null_values,
)
from standpipe.sources.lookups import Lookups, get_latest_labels, read_lookup_tables
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import (
    ACCESS_INDICATORS,
    COVERED_STATUSES,
    SERIES_KEY,
    SERIES_YEAR_KEY,
    TRAJECTORY_KEY,
    VARIANT_KEY,
)
from standpipe.workspace import materialize

# Inclusive year range of a complete baseline.
EXPECTED_YEARS = (2019, 2050)

# Shares may sum to slightly more than 100 because of rounding.
MAX_SHARE_TOTAL = 100.5


def audit_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Find duplicate series-year keys and classify each as a ``repeat`` or a value ``conflict``."""

    def compute_key_stats(df: DataFrame) -> DataFrame:
        value_counts = df.groupBy(*SERIES_YEAR_KEY, "value").agg(
            F.count("*").alias("rows"), F.min("fact_id").alias("fact_id")
        )
        return value_counts.groupBy(*SERIES_YEAR_KEY).agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("fact_id").alias("first_fact_id"),
            F.min_by("value", "fact_id").alias("first_fact_value"),
        )

    duplicates = apply_per_group(facts, SERIES_KEY, compute_key_stats).filter(
        F.col("row_count") > 1
    )
    kind = F.when(F.col("distinct_values") > 1, "conflict").otherwise("repeat")
    return duplicates.withColumn("kind", kind)


def audit_panel_completeness(
    facts: DataFrame, lookups: Lookups, expected_years: tuple[int, int] = EXPECTED_YEARS
) -> DataFrame:
    """Report completeness for every country and labelled indicator in the lookups.

    ``orphan_values`` counts scenario values with no matching baseline value.
    """
    keys = ["country", "indicator"]
    display_name = strip_semicolons(F.coalesce("label", "code")).alias("country")
    countries = get_latest_labels(lookups.country).select(display_name).distinct()
    indicators = get_latest_labels(lookups.indicator).select(
        F.col("label").alias("indicator")
    )

    series = materialize(
        drop_null_values(facts)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_set("year").alias("years"))
    )
    years_across_statuses = collect_array_union(F.col("years")).alias("years")
    baseline = series.filter(is_baseline()).groupBy(*keys).agg(years_across_statuses)
    orphan_count = F.size(
        F.array_except("years", F.coalesce("baseline_years", F.array()))
    )
    scenarios = (
        with_baseline_columns(series, [*keys, "status"], "years", how="left")
        .groupBy(*keys)
        .agg(
            F.count_distinct(*VARIANT_KEY).alias("variants"),
            F.sum(orphan_count).alias("orphans"),
        )
    )

    year_range = F.sequence(*map(F.lit, expected_years))
    missing_years = F.array_except(year_range, F.coalesce("years", F.array()))
    return (
        expand_by_dimension(countries, indicators.dropna())
        .join(baseline, keys, "left")
        .join(scenarios, keys, "left")
        .select(
            *keys,
            (F.size(year_range) - F.size(missing_years)).alias("baseline_years"),
            F.array_min(missing_years).alias("first_missing_year"),
            zero_fill(F.col("variants")).alias("variants"),
            zero_fill(F.col("orphans")).alias("orphan_values"),
        )
    )


def check_status_shares(facts: DataFrame) -> DataFrame:
    """Find access shares that are invalid or missing a status, reporting the first ``problem``."""
    shares = get_current_values(
        facts.filter(F.col("indicator").isin(*ACCESS_INDICATORS))
    )
    covered_status_count = F.count_if(F.col("status").isin(*COVERED_STATUSES))
    problem = (
        F.when((F.min("value") < 0) | (F.max("value") > 100), "out_of_range")
        .when(F.sum("value") > MAX_SHARE_TOTAL, "over_total")
        .when(covered_status_count < len(COVERED_STATUSES), "missing_status")
    )
    check_results = shares.groupBy(*TRAJECTORY_KEY, "year").agg(
        problem.alias("problem"),
        F.count("*").cast("int").alias("statuses"),
        F.sum("value").alias("total"),
        F.max("value").alias("max_value"),
    )
    return check_results.filter(F.col("problem").isNotNull())


def find_suspect_zeros(facts: DataFrame) -> DataFrame:
    """Find zeros between two values of the same sign and suggest an interpolated replacement.

    These zeros probably come from cells that could not be parsed.
    """
    adjacent_points = {
        "before": F.lag(year_value_struct("value")).over(window_by_year(SERIES_KEY)),
        "after": F.lead(year_value_struct("value")).over(window_by_year(SERIES_KEY)),
    }
    previous_point = F.col("before")
    next_point = F.col("after")
    same_sign = F.signum(previous_point["value"]) * F.signum(next_point["value"]) > 0
    return (
        apply_series_windows(
            facts, pick_current_facts, lambda df: df.withColumns(adjacent_points)
        )
        .filter((F.col("value") == 0) & same_sign)
        .select(
            "fact_id",
            *SERIES_YEAR_KEY,
            previous_point["year"].alias("previous_year"),
            next_point["year"].alias("next_year"),
            interpolate(F.col("year"), previous_point, next_point).alias(
                "repaired_value"
            ),
        )
    )


def run_duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact store's duplicate keys."""
    return audit_duplicate_keys(read_facts(spark, data_dir))


def run_panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fact store's completeness against the stored lookups."""
    return audit_panel_completeness(
        read_facts(spark, data_dir), read_lookup_tables(spark, data_dir)
    )


def run_status_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact store's invalid access shares."""
    return check_status_shares(read_facts(spark, data_dir))


def run_zero_fill_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fact store's suspect zeros."""
    return find_suspect_zeros(read_facts(spark, data_dir))
