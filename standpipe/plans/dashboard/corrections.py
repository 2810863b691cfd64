"""Impact analysis for switching a dashboard from the faithful to the corrected settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.plans.dashboard.fact_table import SOURCE_ORDER, fact_table
from standpipe.settings import CORRECTED, FAITHFUL, Settings
from standpipe.sources.exports import parse_export_series
from standpipe.sources.lookups import Lookups, read_lookup_tables
from standpipe.sources.tables import read_table
from standpipe.workspace import materialize, run_concurrently

# Relative tolerance for floating-point error when comparing running totals.
EPSILON = 1e-9


def correction_impact(
    files_df: DataFrame,
    lookups: Lookups,
    before: Settings = FAITHFUL,
    after: Settings = CORRECTED,
) -> DataFrame:
    """Count the facts affected by a settings change, per country, indicator and ``effect``.

    Facts are joined on their source cell. A fact is ``added``, ``dropped``, ``blanked`` (a
    zero-filled value becomes null), ``revalued`` or ``unchanged``. ``largest_change`` is the
    maximum absolute change among revalued facts.
    """
    series_df = materialize(parse_export_series(files_df))

    def build_facts(settings: Settings, alias: str) -> DataFrame:
        facts_df = fact_table(series_df, lookups, settings).facts
        return facts_df.select(
            *SOURCE_ORDER, F.struct("country", "indicator", "value").alias(alias)
        )

    old_facts_df, new_facts_df = run_concurrently(
        files_df.sparkSession,
        lambda: build_facts(before, "old"),
        lambda: build_facts(after, "new"),
    )
    old_value = F.col("old.value")
    new_value = F.col("new.value")
    is_unchanged = old_value.eqNullSafe(new_value) | (
        F.abs(new_value - old_value) <= EPSILON * F.abs(old_value)
    )
    effect = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "dropped")
        .when(is_unchanged, "unchanged")
        .when(new_value.isNull(), "blanked")
        .otherwise("revalued")
    )
    # Some settings trim labels, so group by trimmed labels to list each country and indicator once.
    coalesced_fact = F.coalesce("new", "old")
    labels = [
        F.trim(coalesced_fact[name]).alias(name) for name in ("country", "indicator")
    ]
    return (
        old_facts_df.join(new_facts_df, list(SOURCE_ORDER), "full")
        .groupBy(*labels, effect.alias("effect"))
        .agg(
            F.count("*").alias("facts"),
            F.max(F.when(~is_unchanged, F.abs(new_value - old_value))).alias(
                "largest_change"
            ),
        )
    )


def run_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts in the archived exports that the corrected settings would change."""
    files_df = read_table(spark, data_dir, "export_files")
    return correction_impact(files_df, read_lookup_tables(spark, data_dir))
