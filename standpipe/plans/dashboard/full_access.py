"""Report the year each listed country reaches full access under the baseline scenario."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import row_sum
from standpipe.functions.classify import sector_of
from standpipe.functions.text import display_missing, strip_semicolons
from standpipe.operators.grouping import pivot_sum
from standpipe.operators.joins import join_on, recode
from standpipe.operators.reshape import replicate
from standpipe.operators.series import first_year_above
from standpipe.plans.measures import get_reportable_facts
from standpipe.settings import CORRECTED, FAITHFUL, Settings
from standpipe.sinks.csv_report import Report
from standpipe.sources.lookups import (
    get_latest_labels,
    read_lookup_table,
    without_blanks,
)
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import (
    ACCESS_INDICATORS,
    BASE,
    COVERED_STATUSES,
    DASHBOARD_YEARS,
)
from standpipe.workspace import materialize, resolve_output_folder

FULL_ACCESS_REPORT = Report(
    "full_access_year_report",
    {
        "country": "Country",
        "indicator": "Indicator",
        "year_text": "YearOf99PctAccess",
        "sector": "Type",
    },
    order=("line_no", "indicator"),
)


def filter_baseline_access(
    facts: DataFrame, settings: Settings = FAITHFUL
) -> DataFrame:
    """Return the facts that contribute to baseline coverage, up to the end year."""
    return facts.filter(
        (F.col("scenario") == BASE)
        & F.col("indicator").isin(*ACCESS_INDICATORS)
        & F.col("status").isin(*COVERED_STATUSES)
        & (F.col("year") <= settings.end_year)
    )


def find_first_full_access_years(
    facts: DataFrame, settings: Settings = FAITHFUL
) -> DataFrame:
    """Return the baseline's ``first_year`` of full access (or null) per country and indicator."""
    status_columns = {status: status for status in COVERED_STATUSES}
    total_coverage = row_sum(*map(F.col, status_columns))
    baseline = filter_baseline_access(facts, settings)
    group_keys = ["country", "indicator"]
    return (
        pivot_sum(
            baseline, [*group_keys, "year"], "status", status_columns, F.col("value")
        )
        .groupBy(*group_keys)
        .agg(first_year_above(total_coverage, settings.full_access).alias("first_year"))
    )


def full_access_year_report(
    facts: DataFrame, countries: DataFrame, settings: Settings = FAITHFUL
) -> DataFrame:
    """Return the baseline's first year of full access per country lookup row and sector.

    Countries without facts are included. Facts are not deduplicated, so duplicates are summed.
    """
    first_years = find_first_full_access_years(facts, settings).withColumnRenamed(
        "country", "stored_as"
    )
    if settings.trim_labels:
        countries = without_blanks(countries)
    country_codes = countries.filter(F.col("code").isNotNull()).withColumn(
        "country", F.col("code")
    )
    labeled = recode(
        country_codes, "country", get_latest_labels(countries, settings.trim_labels)
    )
    country_label = strip_semicolons(F.col("country"))
    join_key = country_label if settings.match_renamed_countries else F.col("code")
    spine = replicate(
        labeled.withColumn("stored_as", join_key), "indicator", ACCESS_INDICATORS
    )

    last_year = settings.end_year if settings.name_end_year else DASHBOARD_YEARS[1]
    return join_on(spine, first_years, ["stored_as", "indicator"], "left").select(
        "line_no",
        "indicator",
        "country",
        "first_year",
        display_missing(F.col("first_year"), f"after {last_year}").alias("year_text"),
        sector_of(F.col("indicator")).alias("sector"),
    )


def run_full_access_year_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = FAITHFUL,
) -> DataFrame:
    """Publish the full-access year CSV report from the fact store and return its rows."""
    countries = read_lookup_table(spark, data_dir, "country")
    facts = get_reportable_facts(read_facts(spark, data_dir), settings)
    report_df = materialize(full_access_year_report(facts, countries, settings))
    FULL_ACCESS_REPORT.publish(report_df, resolve_output_folder(spark, output_dir))
    return report_df


def run_full_access_year_report_corrected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_year: int = CORRECTED.end_year,
) -> DataFrame:
    """Publish the full-access year report from current facts, also matching renamed countries."""
    settings = replace(CORRECTED, end_year=end_year)
    return run_full_access_year_report(spark, data_dir, output_dir, settings)
