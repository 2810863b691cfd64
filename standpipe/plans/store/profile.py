"""Approximate quantiles and cardinalities of the fact store, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import zero_fill
from standpipe.functions.dates import utc_month
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import SERIES_KEY, VARIANT_KEY

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
CARDINALITY_KEYS = {
    "countries": ("country",),
    "variants": VARIANT_KEY,
    "series_count": SERIES_KEY,
}


def estimate_value_quantiles(facts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate quantiles per indicator, status and year, for axis scales and outlier thresholds.

    Each percentile has a relative rank error of at most about ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("value", list(PERCENTILES.values()), accuracy)
    return (
        facts.filter(F.col("value").isNotNull())
        .groupBy("indicator", "status", "year")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def approx_panel_cardinality(facts: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct countries, variants and series with HyperLogLog sketches.

    Sketches are built once per indicator and month, then merged for the per-indicator and overall
    counts. Each uses ``2 ** precision`` registers; a precision of 14 gives a 0.8% standard error.
    """
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*key), precision).alias(name)
        for name, key in CARDINALITY_KEYS.items()
    ]
    monthly = facts.groupBy(
        "indicator", utc_month(F.col("loaded_at")).alias("load_month")
    ).agg(F.count("*").alias("facts"), *sketches)
    totals = [
        zero_fill(F.sum("facts")).alias("facts"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in CARDINALITY_KEYS
        ],
    ]
    grouping_sets = [["indicator", "load_month"], ["indicator"]]
    # Aggregate the grand total separately, because a rollup would omit it for an empty store.
    by_indicator = monthly.groupingSets(grouping_sets, "indicator", "load_month").agg(
        *totals
    )
    return by_indicator.unionByName(monthly.agg(*totals), allowMissingColumns=True)


def run_approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distributions of the fact store's values."""
    return estimate_value_quantiles(read_facts(spark, data_dir))


def run_approx_panel_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct countries, variants and series in the fact store."""
    return approx_panel_cardinality(read_facts(spark, data_dir))
