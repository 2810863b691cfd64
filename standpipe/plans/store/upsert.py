"""Incrementally upsert facts into a table of the latest value per series and year."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe import filesystem
from standpipe.functions.dates import utc_month
from standpipe.operators.grouping import last_per_key
from standpipe.operators.joins import join_on
from standpipe.operators.skew import reduce_groups
from standpipe.plans.measures import RECENCY_ORDER, drop_null_values
from standpipe.session import session_defaults
from standpipe.sinks.merge_table import MergeTable
from standpipe.sinks.publish import publish_table
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import SERIES_KEY, SERIES_YEAR_KEY
from standpipe.workspace import (
    resolve_output_folder,
    new_scratch_path,
    run_concurrently,
)

LATEST_FACTS_TABLE = "newest_facts"
REJECTED_FACTS = "rejected_facts"
SCHEMA = """
    country string, indicator string, status string, scenario string, sector string,
    access_level string, year int, fact_id bigint, unit string, value double,
    exported_at timestamp, first_loaded_at timestamp"""

# One concurrent writer per month lets tasks skip the sort before the partitioned write.
STAGING_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 24}


def open_latest_facts_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Open the table that keeps the latest export for each key, regardless of load order."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, SERIES_YEAR_KEY, RECENCY_ORDER, first_loaded_at=F.min("first_loaded_at")
        )

    # Rows of a series share the same labels, so co-locating them improves compression.
    deduplicate_by_series = partial(
        reduce_groups, keys=SERIES_KEY, aggregate=deduplicate
    )
    return MergeTable(
        spark,
        filesystem.join(output_dir, LATEST_FACTS_TABLE),
        SCHEMA,
        deduplicate_by_series,
    )


def get_facts_to_upsert(facts: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return the facts that would change the table: new keys, later exports or earlier loads."""
    recency = F.struct(*RECENCY_ORDER)
    stored_versions = stored_facts.select(
        *SERIES_YEAR_KEY, recency.alias("stored_recency"), "first_loaded_at"
    )
    needs_upsert = (
        F.col("stored_recency").isNull()
        | (recency > F.col("stored_recency"))
        | (F.col("loaded_at") < F.col("first_loaded_at"))
    )
    return (
        join_on(drop_null_values(facts), stored_versions, SERIES_YEAR_KEY, "left")
        .filter(needs_upsert)
        .select(*facts.columns)
    )


def upsert_by_month(facts: DataFrame, table: MergeTable) -> None:
    """Upsert the pending facts in one batch per load month.

    The facts are staged in a single pass, partitioned by month. Already merged facts are skipped,
    so a rerun or resumed run writes only the keys that still need updating.
    """
    spark = facts.sparkSession
    pending = get_facts_to_upsert(facts, table.read()).withColumnRenamed(
        "loaded_at", "first_loaded_at"
    )
    staging_dir = new_scratch_path(spark)
    pending_with_month = pending.withColumn(
        "month", utc_month(F.col("first_loaded_at"))
    )
    with session_defaults(spark, STAGING_SETTINGS):
        pending_with_month.write.partitionBy("month").parquet(staging_dir)
    for name in filesystem.list_folder(spark, staging_dir):
        if month := name.partition("month=")[2]:
            path = filesystem.escape_glob(filesystem.join(staging_dir, name))
            batch = spark.read.schema(pending.schema).parquet(path)
            table.merge(f"{month}_{uuid.uuid4().hex[:12]}", batch)


def run_fact_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the latest facts table, publishing null-valued facts as rejected."""
    output_dir = resolve_output_folder(spark, output_dir)
    facts = read_facts(spark, data_dir)
    table = open_latest_facts_table(spark, output_dir)
    run_concurrently(
        spark,
        partial(upsert_by_month, facts, table),
        partial(
            publish_table,
            facts.filter(F.col("value").isNull()),
            output_dir,
            REJECTED_FACTS,
        ),
    )
    return table.read()
