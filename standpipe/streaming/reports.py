"""Full-access years and baseline differences, updated incrementally from the fact stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from standpipe import filesystem
from standpipe.functions.arithmetic import percent_change
from standpipe.operators.joins import join_baseline
from standpipe.operators.reshape import replicate
from standpipe.operators.series import first_year_above
from standpipe.plans.dashboard.differences import split_scenario_and_baseline_facts
from standpipe.plans.measures import coverage, drop_null_values
from standpipe.sinks.merge_table import MergeTable
from standpipe.sources.tables import watch_table
from standpipe.streaming.runner import (
    CHECKPOINTS,
    append_to_table,
    for_each_batch,
    read_committed_rows,
)
from standpipe.vocabulary import (
    FULL_ACCESS_THRESHOLD,
    BASELINE_JOIN_KEY,
    SERIES_YEAR_KEY,
    TRAJECTORY_KEY,
)
from standpipe.workspace import resolve_output_folder

FULL_ACCESS_YEARS = "full_access_years"
BASELINE_DIFFERENCES = "baseline_differences"

# Default number of salt buckets for spreading one baseline key's scenario facts across tasks.
DEFAULT_SALT_BUCKETS = 8


def full_access_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of each trajectory's first year of full access.

    Each row keeps its underlying yearly coverage in ``path``, so that revising one year can move
    the result earlier or later, or retract it.
    """

    def merge_trajectories(rows: DataFrame) -> DataFrame:
        latest_coverage = (
            rows.repartition(*TRAJECTORY_KEY)
            .select(*TRAJECTORY_KEY, F.inline("path"))
            .groupBy(*TRAJECTORY_KEY, "year")
            .agg(
                F.max_by("coverage", "batch").alias("coverage"),
                F.max("batch").alias("batch"),
            )
        )
        return _aggregate_full_access(latest_coverage)

    schema = """
        country string, indicator string, scenario string, sector string, access_level string,
        years_known int, first_year int, coverage double,
        path array<struct<year int, coverage double, batch bigint>>"""
    return MergeTable(
        spark,
        filesystem.join(output_dir, FULL_ACCESS_YEARS),
        schema,
        merge_trajectories,
    )


def start_full_access_year(
    facts: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Track current coverage in streaming state and upsert the years updated by each batch."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> bool:
        rows = _aggregate_full_access(
            updates.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        return full_access_table(updates.sparkSession, output_dir).merge(batch_id, rows)

    return for_each_batch(
        coverage(facts), output_dir, FULL_ACCESS_YEARS, interval, upsert_batch
    )


def baseline_differences(
    facts: DataFrame, salts: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Join scenario facts to baseline facts in milestone years and compute each pair's difference.

    Adaptive query execution can't split a hot key in a streaming join, so the join key is salted:
    each scenario fact is hashed to one of ``salts`` buckets, and baseline facts are replicated to
    all of them.
    """
    scenarios, baseline = split_scenario_and_baseline_facts(
        drop_null_values(facts).select("fact_id", *SERIES_YEAR_KEY, "value")
    )
    pairs = join_baseline(
        scenarios.withColumn("salt", F.pmod(F.hash("fact_id"), F.lit(salts))),
        replicate(baseline, "salt", range(salts)),
        [*BASELINE_JOIN_KEY, "salt"],
        base_fact_id="fact_id",
        base="value",
    )
    value = F.col("value")
    baseline_value = F.col("base")
    return pairs.select(
        "fact_id",
        "base_fact_id",
        *SERIES_YEAR_KEY,
        (value - baseline_value).alias("absolute_change"),
        percent_change(value, baseline_value).alias("percent_change"),
    )


def start_baseline_differences(
    facts: DataFrame,
    output_dir: str,
    interval: str | None = None,
    salts: int | None = None,
) -> StreamingQuery:
    """Append each scenario-baseline pair to a table as soon as both facts have arrived.

    The join state depends on ``salts``, so the first run persists it alongside the checkpoint.
    Restarts reuse that value and raise ``ValueError`` if given a different one.
    """
    pairs = baseline_differences(
        facts, _load_or_init_salt_count(facts.sparkSession, output_dir, salts)
    )
    return append_to_table(pairs, output_dir, BASELINE_DIFFERENCES, interval)


def run_stream_full_access_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available facts and return each scenario's first year of full access."""
    output_dir = resolve_output_folder(spark, output_dir)
    facts = watch_table(spark, data_dir, "forecast_facts")
    start_full_access_year(facts, output_dir).awaitTermination()
    return full_access_table(spark, output_dir).read().drop("path")


def run_stream_baseline_differences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Process all available facts and return all baseline differences so far."""
    output_dir = resolve_output_folder(spark, output_dir)
    facts = watch_table(spark, data_dir, "forecast_facts")
    start_baseline_differences(facts, output_dir, salts=salts).awaitTermination()
    return read_committed_rows(
        baseline_differences(facts), output_dir, BASELINE_DIFFERENCES
    )


def _load_or_init_salt_count(
    spark: SparkSession, output_dir: str, requested_salts: int | None
) -> int:
    if requested_salts is not None and requested_salts < 1:
        raise ValueError("salts must be positive")
    # Store the count as the name of an empty marker file, so it can't be partially written.
    folder = filesystem.join(output_dir, CHECKPOINTS, BASELINE_DIFFERENCES, "salts")
    if not filesystem.list_folder(spark, folder):
        filesystem.touch(
            spark, filesystem.join(folder, str(requested_salts or DEFAULT_SALT_BUCKETS))
        )
    (stored_salts,) = map(int, filesystem.list_folder(spark, folder))
    if requested_salts not in (None, stored_salts):
        raise ValueError(
            f"this stream was started with {stored_salts} salts; use a fresh output folder"
        )
    return stored_salts


def _aggregate_full_access(yearly_coverage: DataFrame) -> DataFrame:
    coverage_col = F.col("coverage")
    return yearly_coverage.groupBy(*TRAJECTORY_KEY).agg(
        F.count("*").cast("int").alias("years_known"),
        first_year_above(coverage_col, FULL_ACCESS_THRESHOLD).alias("first_year"),
        F.min_by(
            coverage_col, F.when(coverage_col > FULL_ACCESS_THRESHOLD, F.col("year"))
        ).alias("coverage"),
        F.collect_list(F.struct("year", "coverage", "batch")).alias("path"),
    )
