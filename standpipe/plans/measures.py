"""Current values from the fact store, and the coverage and population measures derived from them.

The store is append-only, so a series and year can have many rows. Its *current* value is the most
recently exported non-null one, with ties broken by the highest ``fact_id``. *Coverage* is the sum
of the current basic and safely managed shares; if one is missing, it is treated as 0.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe import vocabulary
from standpipe.functions.arithmetic import row_sum
from standpipe.functions.classify import is_baseline
from standpipe.operators.joins import join_baseline
from standpipe.operators.reshape import unpivot_measures
from standpipe.operators.skew import reduce_groups, apply_per_group
from standpipe.settings import Settings
from standpipe.vocabulary import (
    ACCESS_INDICATORS,
    COVERED_STATUSES,
    SERIES_KEY,
    SERIES_YEAR_KEY,
    TRAJECTORY_KEY,
    VARIANT_KEY,
)

# Sort columns that order the facts of one series and year from oldest to latest.
RECENCY_ORDER = ("exported_at", "fact_id")

# Maps each column supported by `build_yearly_profile` to its indicator and the statuses to sum.
PROFILE_COLUMNS = {
    "water": (vocabulary.WATER_ACCESS, COVERED_STATUSES),
    "sanitation": (vocabulary.SANITATION_ACCESS, COVERED_STATUSES),
    "population": (vocabulary.POPULATION, (None,)),
    "poverty": (vocabulary.POVERTY, (None,)),
    "malnutrition": (vocabulary.MALNUTRITION, (None,)),
    "stunting": (vocabulary.STUNTING, (None,)),
}
COVERAGE_COLUMNS = ("water", "sanitation")
RATE_COLUMNS = ("poverty", "malnutrition", "stunting")


def drop_null_values(facts: DataFrame) -> DataFrame:
    """Drop facts with a null ``value``."""
    return facts.filter(F.col("value").isNotNull())


def get_current_facts(facts: DataFrame, *also: str) -> DataFrame:
    """Return the current fact for each series and year.

    The result has the key columns, ``RECENCY_ORDER``, ``value`` and any columns in ``also``.
    """
    return reduce_groups(facts, SERIES_KEY, lambda df: pick_current_facts(df, *also))


def pick_current_facts(
    facts: DataFrame, *also: str, by_sorting: bool = False
) -> DataFrame:
    """Run only the ``get_current_facts`` aggregation, leaving partitioning to the caller.

    ``by_sorting`` uses a sort aggregate, which avoids a hash table and leaves each series sorted
    by year.
    """
    latest_aggs = [
        F.max_by(name, "recency").alias(name)
        for name in (*RECENCY_ORDER, "value", *also)
    ]
    return _with_recency(facts, by_sorting).groupBy(*SERIES_YEAR_KEY).agg(*latest_aggs)


def get_reportable_facts(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return the facts for dashboard reports: all, or only the current ones if deduplicating."""
    return get_current_facts(facts, "unit") if settings.drop_repeated_keys else facts


def get_current_values(facts: DataFrame) -> DataFrame:
    """Return one row per series and year with only its current ``value``."""
    return get_current_facts(facts).drop(*RECENCY_ORDER)


def aggregate_current_values(facts: DataFrame, by_sorting: bool = False) -> DataFrame:
    """Run only the ``get_current_values`` aggregation, leaving partitioning to the caller."""
    return pick_current_facts(facts, by_sorting=by_sorting).drop(*RECENCY_ORDER)


def apply_series_windows(
    facts: DataFrame,
    aggregate_fn: Callable[..., DataFrame],
    window_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate with ``aggregate_fn``, then apply ``window_by_year`` windows with ``window_fn``.

    ``aggregate_fn`` is either ``pick_current_facts`` or ``aggregate_current_values``.

    The windows already require each partition to be sorted. Sharing that sort holds the facts in
    memory once, whereas hash aggregation would need two more copies. A skewed series has many facts
    but few years, so its hash table is small and it uses hash aggregation.
    """
    return apply_per_group(
        facts,
        SERIES_KEY,
        lambda partitioned_df: window_fn(aggregate_fn(partitioned_df, by_sorting=True)),
        lambda skewed_df: window_fn(aggregate_fn(skewed_df)),
    )


def pivot_current_values(
    facts: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Pivot current values into columns in a single shuffle.

    ``conditions`` maps each output column to a filter on the facts. Together with ``keys``, each
    filter must identify a single series and year.
    """
    pivot_aggs = [
        F.max_by("value", F.when(condition, F.col("recency"))).alias(name)
        for name, condition in conditions.items()
    ]
    matching_facts = drop_null_values(facts).filter(reduce(or_, conditions.values()))
    series_keys = [key for key in keys if key != "year"] or keys
    return reduce_groups(
        matching_facts,
        series_keys,
        lambda df: _with_recency(df).groupBy(*keys).agg(*pivot_aggs),
    )


def pivot_access_shares(facts: DataFrame, statuses: Mapping[str, str]) -> DataFrame:
    """Pivot access indicators to one row per trajectory and year, with a column per given status."""
    access_facts = facts.filter(F.col("indicator").isin(*ACCESS_INDICATORS))
    conditions = {name: F.col("status") == status for name, status in statuses.items()}
    return pivot_current_values(access_facts, [*TRAJECTORY_KEY, "year"], conditions)


def coverage(facts: DataFrame) -> DataFrame:
    """Compute ``coverage`` per country, access indicator, variant and year, where available."""
    shares = pivot_access_shares(facts, {status: status for status in COVERED_STATUSES})
    total = row_sum(*map(F.col, COVERED_STATUSES))
    return shares.select(*TRAJECTORY_KEY, "year", total.alias("coverage"))


def build_yearly_profile(facts: DataFrame, *columns: str) -> DataFrame:
    """Compute the requested ``PROFILE_COLUMNS`` per country, variant and year; null if missing."""
    conditions, totals = {}, []
    for column in columns:
        indicator, statuses = PROFILE_COLUMNS[column]
        matches_indicator = F.col("indicator") == indicator
        status_conditions = {
            f"{column}_{status}": matches_indicator & F.col("status").eqNullSafe(status)
            for status in statuses
        }
        conditions |= status_conditions
        totals.append(row_sum(*map(F.col, status_conditions)).alias(column))
    keys = ["country", *VARIANT_KEY, "year"]
    return pivot_current_values(facts, keys, conditions).select(*keys, *totals)


def compute_coverage_with_population(facts: DataFrame) -> DataFrame:
    """Return the ``coverage`` rows with the ``population`` for each variant and year, if any."""
    profile = build_yearly_profile(facts, *COVERAGE_COLUMNS, "population")
    coverage_by_indicator = {
        indicator_of(column): F.col(column) for column in COVERAGE_COLUMNS
    }
    unpivoted = unpivot_measures(
        profile, "indicator", "coverage", coverage_by_indicator
    ).drop(*COVERAGE_COLUMNS)
    return unpivoted.filter(F.col("coverage").isNotNull())


def own_sector_coverage(prefix: str = "") -> Column:
    """Select the water or sanitation coverage column based on the scenario's target sector."""
    return F.when(F.col("sector") == vocabulary.WATER, F.col(f"{prefix}water")).when(
        F.col("sector") == vocabulary.SANITATION, F.col(f"{prefix}sanitation")
    )


def indicator_of(profile_column: str) -> str:
    """Return the source indicator for a ``build_yearly_profile`` column."""
    return PROFILE_COLUMNS[profile_column][0]


def with_baseline_columns(
    df: DataFrame, keys: Sequence[str], *columns: str, how: str = "inner"
) -> DataFrame:
    """Join non-baseline rows to baseline rows on ``keys``, adding ``baseline_<column>`` columns."""
    scenarios = df.filter(~is_baseline())
    baseline = df.filter(is_baseline())
    baseline_columns = {f"baseline_{column}": column for column in columns}
    return join_baseline(scenarios, baseline, keys, how, **baseline_columns)


def change_from_baseline(column: str) -> Column:
    """Return a column minus its baseline, for use on the output of ``with_baseline_columns``."""
    return F.col(column) - F.col(f"baseline_{column}")


def _with_recency(facts: DataFrame, by_sorting: bool = False) -> DataFrame:
    """Drop null values and add a single ``recency`` sort key equivalent to ``RECENCY_ORDER``.

    Spark uses a hash aggregate when the key is a decimal and a sort aggregate when it is a struct.
    Both forms are null if any component is null.
    """
    if by_sorting:
        has_recency = F.col("exported_at").isNotNull() & F.col("fact_id").isNotNull()
        recency = F.when(has_recency, F.struct(*RECENCY_ORDER))
    else:
        export_time = F.unix_micros("exported_at").cast("decimal(18, 0)")
        recency = export_time * F.expr(f"{2**64}BD") + F.col("fact_id")
    return drop_null_values(facts).withColumn("recency", recency)
