"""Fact ingestion monitoring: daily volume, load latency and export sessions per country."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from standpipe import filesystem
from standpipe.functions.classify import is_baseline
from standpipe.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    utc_day,
    floor_periods,
)
from standpipe.operators.grouping import last_per_key
from standpipe.sinks.merge_table import MergeTable
from standpipe.sources.tables import watch_table
from standpipe.streaming.runner import for_each_batch
from standpipe.workspace import resolve_output_folder

DAILY_LOADS = "daily_loads"
EXPORT_SESSIONS = "export_sessions"

# An inactivity gap longer than this ends a session.
SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND


def daily_loads(facts: DataFrame) -> DataFrame:
    """Aggregate fact counts, null and zero counts, and latency by UTC export day and indicator."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("exported_at")
    return facts.groupBy(
        utc_day(F.col("exported_at")).alias("export_day"), "indicator"
    ).agg(
        F.count("*").alias("facts"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value") == 0).alias("zero_values"),
        F.count_if(delay > MICROS_PER_DAY).alias("late_facts"),
        F.max(floor_periods(delay, MICROS_PER_SECOND)).alias("max_delay_seconds"),
    )


def daily_loads_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the ``daily_loads`` table. Counts only grow, so the highest per key is the latest."""
    return MergeTable(
        spark,
        filesystem.join(output_dir, DAILY_LOADS),
        """export_day date, indicator string, facts bigint, null_values bigint, zero_values bigint,
        late_facts bigint, max_delay_seconds bigint""",
        reduce=partial(last_per_key, keys=["export_day", "indicator"], order=["facts"]),
    )


def start_load_monitor(
    facts: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate daily load metrics in streaming state and upsert each batch's updated rows."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> bool:
        return daily_loads_table(updates.sparkSession, output_dir).merge(
            batch_id, updates
        )

    return for_each_batch(
        daily_loads(facts), output_dir, DAILY_LOADS, interval, upsert_batch
    )


def aggregate_export_windows(facts: DataFrame) -> DataFrame:
    """Pre-aggregate each country's facts into 30-minute tumbling windows.

    All facts in a window belong to the same session. This leaves at most 48 rows per country and
    day, regardless of export volume.
    """
    half_hour = floor_periods(F.unix_micros("exported_at"), SESSION_GAP_MICROS).alias(
        "half_hour"
    )
    windows = facts.groupBy("country", half_hour).agg(
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
        F.count("*").alias("facts"),
        F.count_if(is_baseline()).alias("baseline_facts"),
    )
    return windows.drop("half_hour")


def join_sessions(spans: DataFrame) -> DataFrame:
    """Merge each country's windows or sessions that overlap or are at most 30 minutes apart."""
    country_window = Window.partitionBy("country").orderBy("first_export")
    previous_end = F.max("last_export").over(
        country_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_micros("first_export") - F.unix_micros(previous_end)
    return (
        spans.withColumn("starts", gap > SESSION_GAP_MICROS)
        .withColumn("session", F.count_if("starts").over(country_window))
        .groupBy("country", "session")
        .agg(
            F.min("first_export").alias("first_export"),
            F.max("last_export").alias("last_export"),
            F.sum("facts").alias("facts"),
            F.sum("baseline_facts").alias("baseline_facts"),
        )
        .drop("session")
    )


def export_sessions_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of export sessions.

    Sessions are merged in the table because, without a watermark, a session window would have to
    re-emit all sessions after every batch.
    """
    return MergeTable(
        spark,
        filesystem.join(output_dir, EXPORT_SESSIONS),
        """country string, first_export timestamp, last_export timestamp, facts bigint,
        baseline_facts bigint""",
        reduce=join_sessions,
    )


def start_export_sessions(
    facts: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch into the stored sessions. A late-arriving fact may bridge two sessions."""

    def merge_batch(batch: DataFrame, batch_id: int) -> bool:
        sessions = export_sessions_table(batch.sparkSession, output_dir)
        return sessions.merge(batch_id, aggregate_export_windows(batch))

    projected_facts = facts.select(
        "country", "scenario", "sector", "access_level", "exported_at"
    )
    return for_each_batch(
        projected_facts, output_dir, EXPORT_SESSIONS, interval, merge_batch
    )


def run_stream_load_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available facts and return daily volume, data quality and latency metrics."""
    output_dir = resolve_output_folder(spark, output_dir)
    facts = watch_table(spark, data_dir, "forecast_facts")
    start_load_monitor(facts, output_dir).awaitTermination()
    return daily_loads_table(spark, output_dir).read()


def run_stream_export_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available facts and return each country's export sessions."""
    output_dir = resolve_output_folder(spark, output_dir)
    facts = watch_table(spark, data_dir, "forecast_facts")
    start_export_sessions(facts, output_dir).awaitTermination()
    return export_sessions_table(spark, output_dir).read()
