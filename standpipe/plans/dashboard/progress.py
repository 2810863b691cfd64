"""Report access growth rates per scenario and their ratios to the baseline rate."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import floored_ratio, round_scaled, zero_fill
from standpipe.functions.classify import horizon_of, sector_of
from standpipe.operators.grouping import first_per_key, pivot_sum
from standpipe.operators.joins import join_baseline
from standpipe.operators.series import mean_change
from standpipe.plans.measures import get_reportable_facts
from standpipe.settings import CORRECTED, FAITHFUL, Settings
from standpipe.sinks.csv_report import Report
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import (
    ACCESS_LABEL_SUBSTRING,
    BASE,
    COVERED_STATUSES,
    TRAJECTORY_KEY,
)
from standpipe.workspace import materialize, resolve_output_folder

FACTOR_REPORT = Report(
    "progress_factor_report",
    {
        "country": "Country",
        "indicator": "Indicator",
        "scenario": "Scenario",
        "indicator_sector": "Type",
        "horizon": "Year_filter",
        "access_level": "Scenario_type",
        "factor": "Factor_Difference",
    },
    order=TRAJECTORY_KEY,
)


def get_rate_report_layout(settings: Settings = FAITHFUL) -> Report:
    """Return the rate report layout, with year columns determined by ``settings``."""
    headers = {
        "country": "Country",
        "indicator": "Indicator",
        "scenario": "Scenario",
        "indicator_sector": "Type",
        "progress_rate": "ProgressRate",
        "access_level": "Scenario_type",
        **{
            column: str(year)
            for column, year in _get_report_year_columns(settings).items()
        },
        "horizon": "Year_filter",
    }
    return Report("progress_rate_report", headers, order=TRAJECTORY_KEY)


def get_year_columns(settings: Settings = FAITHFUL) -> dict[str, int]:
    """Map column names to the years over which progress is measured."""
    start_year, end_year = settings.progress_years
    return {f"y{year}": year for year in range(start_year, end_year + 1)}


def filter_progress_facts(facts: DataFrame, settings: Settings = FAITHFUL) -> DataFrame:
    """Return the access facts used to calculate progress rates."""
    access_df = facts.filter(
        F.col("indicator").contains(ACCESS_LABEL_SUBSTRING)
        & F.col("status").isin(*COVERED_STATUSES)
        & F.col("year").between(*settings.progress_years)
    )
    return (
        access_df.filter(F.col("value").isNotNull())
        if settings.keep_missing_values
        else access_df
    )


def pivot_yearly_totals(facts: DataFrame, settings: Settings = FAITHFUL) -> DataFrame:
    """Sum basic and safely managed shares per trajectory into one unrounded column per year.

    Duplicate facts are summed, so totals are additive across separate loads.
    """
    access_df = filter_progress_facts(facts, settings)
    return pivot_sum(
        access_df,
        TRAJECTORY_KEY,
        "year",
        get_year_columns(settings),
        zero_fill(F.col("value")),
    )


def with_progress_rate(totals: DataFrame, settings: Settings = FAITHFUL) -> DataFrame:
    """Add ``progress_rate``: the mean percentage-point change in yearly totals, to two decimals."""
    data_points = [
        F.when(
            F.col(column).isNotNull(),
            F.struct(F.lit(year).alias("year"), F.col(column).alias("value")),
        )
        for column, year in get_year_columns(settings).items()
    ]
    rate = round_scaled(mean_change(F.col("_path"), settings.rate_per_year), 2)
    series_df = totals.withColumn("_path", F.array_compact(F.array(*data_points)))
    return series_df.withColumn("progress_rate", rate).drop("_path")


def progress_rate_report(facts: DataFrame, settings: Settings = FAITHFUL) -> DataFrame:
    """Return each trajectory's progress rate and yearly access totals."""
    measured_columns = get_year_columns(settings)
    year_columns = [
        round_scaled(
            F.col(column) if column in measured_columns else F.lit(None), 2
        ).alias(column)
        for column in _get_report_year_columns(settings)
    ]
    return with_progress_rate(pivot_yearly_totals(facts, settings), settings).select(
        *TRAJECTORY_KEY,
        sector_of(F.col("indicator")).alias("indicator_sector"),
        horizon_of(F.col("scenario")).alias("horizon"),
        "progress_rate",
        *year_columns,
    )


def progress_factor_report(rates: DataFrame) -> DataFrame:
    """Return each scenario's rate as a multiple of its baseline rate, dropping unmatched rows."""
    join_keys = ["country", "indicator"]
    is_base = F.col("scenario") == BASE
    baseline = first_per_key(
        rates.filter(is_base).select(*TRAJECTORY_KEY, "progress_rate"),
        join_keys,
        ["sector", "access_level"],
    )
    factor = round_scaled(floored_ratio(F.col("progress_rate"), F.col("base_rate")), 2)
    joined_df = join_baseline(
        rates.filter(~is_base), baseline, join_keys, base_rate="progress_rate"
    )
    return joined_df.select(
        *TRAJECTORY_KEY, "indicator_sector", "horizon", factor.alias("factor")
    )


def run_progress_rate_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = FAITHFUL,
) -> DataFrame:
    """Publish progress rates from the fact store for the configured years and return them."""
    facts = get_reportable_facts(read_facts(spark, data_dir), settings)
    report_df = materialize(progress_rate_report(facts, settings))
    get_rate_report_layout(settings).publish(
        report_df, resolve_output_folder(spark, output_dir)
    )
    return report_df


def run_progress_rate_report_corrected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_years: tuple[int, int] = (2030, 2050),
) -> DataFrame:
    """Publish annualized progress rates from current facts over ``progress_years``."""
    settings = replace(CORRECTED, progress_years=progress_years)
    return run_progress_rate_report(spark, data_dir, output_dir, settings)


def run_progress_factor_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = FAITHFUL,
) -> DataFrame:
    """Publish the progress factor CSV report from the fact store and return its rows."""
    facts = get_reportable_facts(read_facts(spark, data_dir), settings)
    rates = materialize(progress_rate_report(facts, settings))
    report_df = materialize(progress_factor_report(rates))
    FACTOR_REPORT.publish(report_df, resolve_output_folder(spark, output_dir))
    return report_df


def _get_report_year_columns(settings: Settings) -> dict[str, int]:
    return get_year_columns(settings if settings.rate_per_year else FAITHFUL)
