"""Revision history (SCD Type 2) of forecast values across exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.operators.ordering import WindowOrder, apply_to_ordered_groups
from standpipe.plans.measures import drop_null_values
from standpipe.sinks.publish import publish_table
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import SERIES_KEY, SERIES_YEAR_KEY
from standpipe.workspace import resolve_output_folder

HISTORY_TABLE = "fact_history"


def fact_revision_history(facts: DataFrame) -> DataFrame:
    """Return one row per version of each series-year value, valid until the next version's export.

    An export with an unchanged value does not create a new version.
    """
    return apply_to_ordered_groups(
        drop_null_values(facts),
        SERIES_YEAR_KEY,
        ["exported_at"],
        _build_versions,
        sized_by=SERIES_KEY,
    )


def run_fact_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact store's revision history as a table and return it."""
    history = fact_revision_history(read_facts(spark, data_dir))
    return publish_table(
        history, resolve_output_folder(spark, output_dir), HISTORY_TABLE
    )


def _build_versions(facts: DataFrame, in_time: WindowOrder) -> DataFrame:
    value = F.col("value")
    previous_value = F.col("before")
    return (
        facts.groupBy(*SERIES_YEAR_KEY, "exported_at")
        .agg(F.max_by(value, "fact_id").alias("value"))
        .transform(in_time.previous, "before", value)
        .filter(~value.eqNullSafe(previous_value))
        .transform(in_time.numbered, "version_no")
        .transform(in_time.following, "valid_to", F.col("exported_at"))
        .select(
            *SERIES_YEAR_KEY,
            F.col("version_no").cast("int"),
            "value",
            F.col("exported_at").alias("valid_from"),
            "valid_to",
            (value - previous_value).alias("revision"),
        )
    )
