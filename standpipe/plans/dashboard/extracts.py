"""Presentation views of the fact store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.classify import is_baseline, unit_multiplier
from standpipe.operators.joins import filter_by_keys
from standpipe.sinks.csv_report import publish_listing
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import BASE, TARGET_LEVELS, VARIANT_KEY
from standpipe.workspace import materialize, resolve_output_folder

SAMPLE_REPORT = "scenario_sample"


def scale_to_base_units(facts_df: DataFrame) -> DataFrame:
    """Convert fact values from thousands, millions or billions to base units."""
    return facts_df.withColumn("multiplier", unit_multiplier(F.col("unit"))).select(
        "fact_id",
        "indicator",
        "unit",
        "multiplier",
        (F.col("value") * F.col("multiplier")).alias("scaled_value"),
    )


def fan_out_baseline(facts_df: DataFrame) -> DataFrame:
    """Return all facts, replicating the baseline per access level so either filter shows it."""
    is_copy = F.col("scenario") == BASE
    access_levels = F.when(is_copy, F.lit(list(TARGET_LEVELS))).otherwise(
        F.array("access_level")
    )
    return facts_df.select(
        "fact_id",
        F.explode(access_levels).alias("access_level"),
        is_copy.alias("is_copy"),
        *("country", "indicator", "status", "scenario", "sector", "year", "value"),
    )


def scenario_sample(
    facts_df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all facts for about ``fraction`` of the country scenarios, plus their baselines.

    Row-level sampling would leave gaps in the charts, so whole scenarios are sampled. Sampling
    uses a hash of the key, so it is deterministic across runs and stable as the store grows.
    """
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "country", *VARIANT_KEY), 11)
        / 2.0**53
    )
    sampled_df = facts_df.filter(~is_baseline() & (normalized_hash < fraction))
    return sampled_df.unionByName(
        filter_by_keys(facts_df.filter(is_baseline()), sampled_df, ["country"])
    )


def run_unit_scaled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact store and convert its values to base units."""
    return scale_to_base_units(read_facts(spark, data_dir))


def run_baseline_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact store and replicate its baseline for both access levels."""
    return fan_out_baseline(read_facts(spark, data_dir))


def run_dashboard_scenario_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Publish a sample of whole scenarios as CSV and return row counts per country and variant."""
    sampled_df = materialize(scenario_sample(read_facts(spark, data_dir), fraction))
    publish_listing(sampled_df, resolve_output_folder(spark, output_dir), SAMPLE_REPORT)
    return sampled_df.groupBy("country", *VARIANT_KEY).agg(F.count("*").alias("facts"))
