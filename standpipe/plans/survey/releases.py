"""Check survey releases for revisions and internal consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.operators.ordering import WindowOrder, apply_to_ordered_groups
from standpipe.operators.reshape import unpivot_measures
from standpipe.operators.series import change_per_year, collect_points
from standpipe.plans.survey.readings import SURVEY_SERIES_KEYS, get_release_readings
from standpipe.sources.tables import read_survey_rows

# Maximum difference, in percentage points per year, at which two rates still count as equal.
RATE_TOLERANCE = 0.1


def find_release_revisions(survey_df: DataFrame) -> DataFrame:
    """Return the basic-service values that each workbook added, withdrew or revised.

    A workbook is compared with the previous one that has the same country and sheet.
    """

    def with_previous_release(df: DataFrame, release_order: WindowOrder) -> DataFrame:
        return (
            get_release_readings(df, "total_basic")
            .groupBy(*SURVEY_SERIES_KEYS, "workbook_id")
            .agg(
                F.max("published_at").alias("published_at"),
                F.map_from_entries(collect_points("total_basic")).alias("figures"),
            )
            .transform(
                release_order.previous, "previous", F.struct("workbook_id", "figures")
            )
        )

    valid_df = survey_df.filter(F.col("country").isNotNull())
    release_pairs_df = apply_to_ordered_groups(
        valid_df,
        SURVEY_SERIES_KEYS,
        ["published_at", "workbook_id"],
        with_previous_release,
    )
    years = F.array_union(F.map_keys("previous.figures"), F.map_keys("figures"))
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return (
        release_pairs_df.withColumn("year", F.explode(years))
        .withColumns(
            {
                "old_value": F.try_element_at("previous.figures", F.col("year")),
                "new_value": F.try_element_at("figures", F.col("year")),
            }
        )
        .filter(~old_value.eqNullSafe(new_value))
        .select(
            *SURVEY_SERIES_KEYS,
            "workbook_id",
            "year",
            F.col("previous.workbook_id").alias("previous_workbook_id"),
            change_type.alias("kind"),
            old_value,
            new_value,
            (new_value - old_value).alias("revision"),
        )
    )


def check_reported_rates(survey_df: DataFrame) -> DataFrame:
    """Compare each reported rate of change with the rate computed from its workbook's values."""
    measures = {
        name: F.struct(
            F.col(f"total_{name}").alias("total"), F.col(f"rate_{name}").alias("rate")
        )
        for name in ("basic", "safe")
    }
    readings_df = get_release_readings(
        survey_df, "total_basic", "rate_basic", "total_safe", "rate_safe"
    )
    reported_year = F.when(F.col("rate").isNotNull(), F.col("year"))
    computed_rate = F.col("computed_rate")
    reported_rate = F.col("reported_rate")
    check_result = (
        F.when(reported_rate.isNull(), "unreported")
        .when(F.abs(computed_rate - reported_rate) > RATE_TOLERANCE, "differs")
        .otherwise("agrees")
    )
    return (
        unpivot_measures(readings_df, "measure", "pair", measures)
        .select("*", "pair.*")
        .groupBy("workbook_id", "sheet", "country", "measure")
        .agg(
            change_per_year("total").alias("computed_rate"),
            F.max_by("rate", reported_year).alias("reported_rate"),
        )
        .filter(computed_rate.isNotNull())
        .withColumn("verdict", check_result)
    )


def run_survey_release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revisions made by each stored survey release."""
    return find_release_revisions(read_survey_rows(spark, data_dir))


def run_survey_reported_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rates of change in the stored survey releases."""
    return check_reported_rates(read_survey_rows(spark, data_dir))
