"""Merge newly delivered exports into the stored facts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.plans.dashboard.fact_table import (
    SOURCE_ORDER,
    label_series,
    explode_yearly_facts,
)
from standpipe.plans.measures import drop_null_values
from standpipe.settings import FAITHFUL
from standpipe.sinks.publish import publish_table, read_published
from standpipe.sources.exports import parse_export_series
from standpipe.sources.lookups import Lookups, read_lookup_tables
from standpipe.sources.tables import read_facts, read_table
from standpipe.vocabulary import SERIES_YEAR_KEY
from standpipe.workspace import resolve_output_folder

MERGED_FACTS_TABLE = "merged_facts"


def export_fact_merge(
    stored_facts: DataFrame, export_files: DataFrame, lookups: Lookups
) -> DataFrame:
    """Merge stored and exported facts into one row per series and year with its current value.

    An export's timestamp is its file's arrival time. ``action`` is ``inserted`` for a new key,
    ``updated`` if the export is newer than the stored value, ``stale`` if it isn't, and ``kept``
    for keys that weren't exported. Unparseable cells never overwrite a value.

    Deduplicating both sides and matching them takes a single shuffle.
    """
    settings = replace(FAITHFUL, keep_missing_values=True)
    exported_facts = explode_yearly_facts(
        label_series(parse_export_series(export_files), lookups, settings), settings
    )

    def to_merge_input(
        df: DataFrame, alias: str, timestamp_column: str, *tiebreakers: str
    ) -> DataFrame:
        record = F.struct(F.col(timestamp_column).alias("as_of"), *tiebreakers, "value")
        return drop_null_values(df).select(*SERIES_YEAR_KEY, record.alias(alias))

    combined = to_merge_input(
        stored_facts, "old", "exported_at", "fact_id"
    ).unionByName(
        to_merge_input(exported_facts, "new", "arrived_at", *SOURCE_ORDER),
        allowMissingColumns=True,
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new["as_of"] > old["as_of"], "updated")
        .otherwise("stale")
    )
    is_upserted = F.col("action").isin("inserted", "updated")
    return (
        combined.groupBy(*SERIES_YEAR_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .withColumn("action", action)
        .select(
            *SERIES_YEAR_KEY,
            "action",
            F.when(is_upserted, new["value"]).otherwise(old["value"]).alias("value"),
            old["value"].alias("previous_value"),
            F.when(is_upserted, new["as_of"]).otherwise(old["as_of"]).alias("as_of"),
        )
    )


def run_export_fact_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the archived exports into the fact store, publish the merged table and return it.

    Results of previous runs in the same output directory are treated as stored facts.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    stored_facts = read_facts(spark, data_dir)
    previous_output = read_published(spark, output_dir, MERGED_FACTS_TABLE)
    if previous_output is not None:
        previous_facts = previous_output.withColumnRenamed("as_of", "exported_at")
        stored_facts = stored_facts.unionByName(
            previous_facts, allowMissingColumns=True
        )
    export_files = read_table(spark, data_dir, "export_files")
    merged = export_fact_merge(
        stored_facts, export_files, read_lookup_tables(spark, data_dir)
    )
    return publish_table(merged, output_dir, MERGED_FACTS_TABLE)
