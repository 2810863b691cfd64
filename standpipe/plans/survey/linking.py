"""Link surveys to forecasts: match country names, compare values and build combined timelines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import clamp, zero_fill
from standpipe.functions.classify import is_baseline, sector_of
from standpipe.functions.text import fold
from standpipe.operators.fuzzy import find_fuzzy_matches
from standpipe.operators.grouping import align_by_key
from standpipe.operators.joins import join_on
from standpipe.plans.measures import coverage
from standpipe.plans.survey.readings import SURVEY_SERIES_KEYS, get_basic_readings
from standpipe.sources.lookups import get_latest_labels, read_lookup_table
from standpipe.sources.tables import read_facts, read_survey_rows
from standpipe.vocabulary import SINGLE_SECTORS
from standpipe.workspace import materialize


def match_country_names(survey_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Match each survey country to the closest display name within edit distance 2, ignoring case.

    Ties prefer an identical name, then the first in sort order; ``tied_candidates`` counts the
    tied names. Only names without a match at distance 0 go through fuzzy matching.
    """
    survey_names_df = survey_df.select(
        F.col("country").alias("name"), F.lit(True).alias("surveyed")
    ).dropna()
    lookup_names_df = get_latest_labels(countries_df).select(
        F.coalesce("label", "code").alias("name"), F.lit(True).alias("listed")
    )
    names_df = materialize(
        align_by_key(survey_names_df, lookup_names_df, ["name"]).withColumn(
            "text", fold(F.col("name"))
        )
    )

    candidates_df = (
        names_df.filter("listed")
        .groupBy("text")
        .agg(F.min("name").alias("least"), F.count("*").alias("ties"))
    )
    unmatched_df = (
        names_df.filter("surveyed")
        .select("text")
        .join(candidates_df, "text", "left_anti")
    )
    fuzzy_matches_df = find_fuzzy_matches(unmatched_df, candidates_df.select("text"))
    best_matches_df = (
        join_on(
            fuzzy_matches_df,
            candidates_df.withColumnRenamed("text", "right"),
            ["right"],
        )
        .groupBy(F.col("left").alias("text"), "distance")
        .agg(F.min("least").alias("least"), F.sum("ties").alias("ties"))
        .unionByName(candidates_df.withColumn("distance", F.lit(0)))
        .groupBy("text")
        .agg(F.min(F.struct("distance", "least", "ties")).alias("best"))
    )
    return join_on(
        names_df.filter("surveyed"), best_matches_df, ["text"], "left"
    ).select(
        F.col("name").alias("country"),
        F.when(F.col("listed"), F.col("name"))
        .otherwise(F.col("best.least"))
        .alias("matched_name"),
        F.col("best.distance").alias("distance"),
        zero_fill(F.col("best.ties")).alias("tied_candidates"),
    )


def align_observed_and_forecast(survey_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return ``observed`` and baseline ``forecast`` coverage per country, sheet and year."""
    observed_df = get_basic_readings(
        survey_df.filter(F.col("sheet").isin(*SINGLE_SECTORS))
    ).select(*SURVEY_SERIES_KEYS, "year", F.col("total_basic").alias("observed"))
    forecast_df = coverage(facts_df.filter(is_baseline())).select(
        "country",
        sector_of(F.col("indicator")).alias("sheet"),
        "year",
        F.col("coverage").alias("forecast"),
    )
    # Both sides already have one row per year, so later steps can reuse one shuffle by series key.
    return align_by_key(
        observed_df,
        forecast_df,
        [*SURVEY_SERIES_KEYS, "year"],
        partition_by=SURVEY_SERIES_KEYS,
    )


def compute_survey_forecast_gap(survey_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Compute error metrics for each baseline forecast over the years that have observations."""
    error = F.col("forecast") - F.col("observed")
    return (
        align_observed_and_forecast(survey_df, facts_df)
        .filter(error.isNotNull())
        .groupBy(*SURVEY_SERIES_KEYS)
        .agg(
            F.count("*").cast("int").alias("years_compared"),
            F.avg(error).alias("bias"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.min_by("year", F.struct(-F.abs(error), "year")).alias("worst_year"),
        )
    )


def build_history_forecast_timeline(
    survey_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    """Build a time series per country and sector: observed values, then the baseline forecast.

    ``aligned_value`` offsets the forecast by its error in the last overlapping year, to avoid a
    discontinuity between the observed and forecast values.
    """
    series_window = Window.partitionBy(*SURVEY_SERIES_KEYS)
    observed = F.col("observed")
    forecast = F.col("forecast")
    year = F.col("year")
    residual = observed - forecast
    timeline_df = align_observed_and_forecast(survey_df, facts_df).withColumns(
        {
            "last_observed": F.max(F.when(observed.isNotNull(), year)).over(
                series_window
            ),
            "offset": F.max_by(residual, F.when(residual.isNotNull(), year)).over(
                series_window
            ),
        }
    )
    is_forecast_period = F.col("last_observed").isNull() | (
        year > F.col("last_observed")
    )
    aligned_forecast = clamp(forecast + zero_fill(F.col("offset")), 0, 100)
    return timeline_df.filter(observed.isNotNull() | is_forecast_period).select(
        "country",
        F.col("sheet").alias("sector"),
        "year",
        F.when(observed.isNotNull(), "observed").otherwise("forecast").alias("source"),
        F.coalesce(observed, forecast).alias("value"),
        F.coalesce(observed, aligned_forecast).alias("aligned_value"),
    )


def run_country_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match country names in the stored surveys against the country lookup table."""
    countries_df = read_lookup_table(spark, data_dir, "country")
    return match_country_names(read_survey_rows(spark, data_dir), countries_df)


def run_survey_forecast_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fact store's baseline forecasts with the stored surveys."""
    return compute_survey_forecast_gap(
        read_survey_rows(spark, data_dir), read_facts(spark, data_dir)
    )


def run_history_forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the stored surveys and the fact store's baseline forecasts into timelines."""
    return build_history_forecast_timeline(
        read_survey_rows(spark, data_dir), read_facts(spark, data_dir)
    )
