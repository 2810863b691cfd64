"""Trends in observed coverage by country and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import clamp, round_scaled, zero_fill
from standpipe.operators.ordering import rank_descending
from standpipe.operators.reshape import expand_by_dimension
from standpipe.operators.series import (
    window_by_year,
    change_per_year,
    collect_points,
    with_lag_changes,
)
from standpipe.plans.survey.readings import (
    SURVEY_SERIES_KEYS,
    current_readings,
    get_total_readings,
)
from standpipe.sources.tables import read_survey_rows
from standpipe.vocabulary import FULL_ACCESS_THRESHOLD
from standpipe.workspace import materialize

MEASURE_SERIES_KEYS = (*SURVEY_SERIES_KEYS, "measure")
GOAL_YEAR = 2030


def compute_yearly_changes(survey_df: DataFrame) -> DataFrame:
    """Compute the annualized change between consecutive readings and a five-year rolling mean."""
    five_year_window = window_by_year(MEASURE_SERIES_KEYS).rangeBetween(-4, 0)
    return with_lag_changes(get_total_readings(survey_df), MEASURE_SERIES_KEYS).select(
        *MEASURE_SERIES_KEYS,
        "year",
        "value",
        "previous_year",
        F.col("step_per_year").alias("change_per_year"),
        F.avg("value").over(five_year_window).alias("mean_5y"),
    )


def forward_fill_coverage(survey_df: DataFrame) -> DataFrame:
    """Forward-fill the readings for each country and sheet across all surveyed years."""
    year_col_by_total = {"total_basic": "basic_year", "total_safe": "safe_year"}
    series_df = (
        current_readings(survey_df, *year_col_by_total)
        .groupBy(*SURVEY_SERIES_KEYS)
        .agg(
            *[
                collect_points(total_col).alias(total_col)
                for total_col in year_col_by_total
            ]
        )
    )
    years_df = survey_df.filter(F.col("country").isNotNull()).select("year").dropna()
    filled_cols = []
    for total_col, year_col in year_col_by_total.items():
        points_to_date = F.filter(
            total_col, lambda point: point["year"] <= F.col("year")
        )
        latest_point = F.try_element_at(points_to_date, F.lit(-1))
        filled_cols += [
            latest_point["value"].alias(total_col),
            latest_point["year"].alias(year_col),
        ]
    return expand_by_dimension(series_df, years_df).select(
        *SURVEY_SERIES_KEYS, "year", *filled_cols
    )


def project_survey_trends(survey_df: DataFrame) -> DataFrame:
    """Extrapolate each series' least-squares trend to 2030 and flag those reaching full access."""
    years_from_goal = F.col("year") - GOAL_YEAR
    trends_df = (
        get_total_readings(survey_df)
        .groupBy(*MEASURE_SERIES_KEYS)
        .agg(
            F.count("*").cast("int").alias("observations"),
            F.regr_slope("value", years_from_goal).alias("slope"),
            clamp(F.regr_intercept("value", years_from_goal), 0, 100).alias(
                "projected_2030"
            ),
        )
        .filter(F.col("observations") > 1)
    )
    # Survey values are capped at ">99", which parses as 99, so the threshold is inclusive here.
    return trends_df.withColumn(
        "on_track", round_scaled(F.col("projected_2030"), 6) >= FULL_ACCESS_THRESHOLD
    )


def compute_rural_urban_gap(survey_df: DataFrame) -> DataFrame:
    """Rank countries by their latest urban-rural access gap and compute its change per year."""
    gaps_df = (
        current_readings(survey_df, "urban_basic", "rural_basic")
        .withColumn("gap", F.col("urban_basic") - F.col("rural_basic"))
        .filter(F.col("gap").isNotNull())
        .groupBy(*SURVEY_SERIES_KEYS)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max_by("gap", "year").alias("last_gap"),
            change_per_year("gap").alias("gap_change_per_year"),
        )
    )
    return rank_descending(materialize(gaps_df), ["sheet"], "last_gap", "gap_rank")


def compute_regional_coverage(survey_df: DataFrame) -> DataFrame:
    """Compute population-weighted coverage per region and for the world.

    ``safe_population_share`` is the share of the population with data on safely managed service.
    """
    population = F.col("population_k")
    basic = F.col("total_basic")
    safe = F.col("total_safe")
    readings_df = current_readings(
        survey_df, "world_region", "population_k", "total_basic", "total_safe"
    )
    population_with_safe_data = F.sum(F.when(safe.isNotNull(), population))
    grouping_sets = [["sheet", "year", "world_region"], ["sheet", "year"]]
    measures = {
        "countries": F.count("*"),
        "population_k": F.sum(population),
        "basic_coverage": F.sum(population * basic) / F.sum(population),
        "safe_coverage": F.sum(population * safe) / population_with_safe_data,
        "safe_population_share": zero_fill(
            population_with_safe_data / F.sum(population)
        ),
    }
    level = F.when(F.grouping("world_region") == 1, "world").otherwise("region")
    return (
        readings_df.filter(basic.isNotNull() & (population > 0))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("sheet", "year", "level", "world_region", *measures)
    )


def run_survey_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly changes from the stored surveys."""
    return compute_yearly_changes(read_survey_rows(spark, data_dir))


def run_survey_coverage_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the stored surveys' coverage across all surveyed years."""
    return forward_fill_coverage(read_survey_rows(spark, data_dir))


def run_survey_trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate the stored surveys' trends to 2030."""
    return project_survey_trends(read_survey_rows(spark, data_dir))


def run_survey_rural_urban_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute urban-rural access gaps from the stored surveys."""
    return compute_rural_urban_gap(read_survey_rows(spark, data_dir))


def run_survey_regional_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional and world coverage from the stored surveys."""
    return compute_regional_coverage(read_survey_rows(spark, data_dir))
