"""Cost-effectiveness analysis and budget allocation for scenarios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import round_scaled
from standpipe.functions.classify import is_baseline, sector_of
from standpipe.operators.knapsack import choose_within_budget
from standpipe.operators.ordering import WindowOrder, apply_to_ordered_groups
from standpipe.operators.reshape import replicate
from standpipe.plans.measures import (
    COVERAGE_COLUMNS,
    with_baseline_columns,
    change_from_baseline,
    get_current_facts,
    indicator_of,
    own_sector_coverage,
    build_yearly_profile,
)
from standpipe.sources.tables import read_facts
from standpipe.vocabulary import (
    CAPITAL_INDICATORS,
    MILESTONE_YEARS,
    BASELINE_JOIN_KEY,
    SINGLE_SECTORS,
    START_YEAR,
    VARIANT_KEY,
)
from standpipe.workspace import materialize

# Amounts below this, in millions of people or billions of dollars, are treated as zero.
EPSILON = 1e-6

# Compare options at this precision so that floating-point error doesn't break ties.
COMPARISON_DECIMALS = 8


def cost_per_person_served(
    facts: DataFrame, target_years: Sequence[int] = MILESTONE_YEARS
) -> DataFrame:
    """Compute extra capital cost since 2020 and extra people served per single-sector scenario."""
    option_keys = ["country", *VARIANT_KEY, "target_year"]
    year = F.col("year")
    columns = (*COVERAGE_COLUMNS, "population")
    is_coverage_or_population = F.col("indicator").isin(
        *map(indicator_of, columns)
    ) & year.isin(*target_years)
    is_capital_spending = (
        F.col("indicator").isin(*CAPITAL_INDICATORS)
        & year.between(START_YEAR, max(target_years))
        & (is_baseline() | (F.col("sector") == sector_of(F.col("indicator"))))
    )
    is_in_scope = is_baseline() | F.col("sector").isin(*SINGLE_SECTORS)
    current_facts = materialize(
        get_current_facts(
            facts.filter(
                is_in_scope & (is_coverage_or_population | is_capital_spending)
            )
        )
    )

    profile = build_yearly_profile(current_facts, *columns)
    scenario_served, baseline_served = (
        own_sector_coverage(prefix) / 100 * F.col(f"{prefix}population")
        for prefix in ("", "baseline_")
    )
    extra_served = (
        with_baseline_columns(profile, ["country", "year"], *columns)
        .withColumnRenamed("year", "target_year")
        .select(
            *option_keys, (scenario_served - baseline_served).alias("extra_millions")
        )
        .filter(F.col("extra_millions").isNotNull())
    )

    extra_spending = (
        with_baseline_columns(
            current_facts.filter(is_capital_spending), BASELINE_JOIN_KEY, "value"
        )
        .transform(replicate, "target_year", target_years)
        .filter(year <= F.col("target_year"))
        .groupBy(*option_keys)
        .agg(F.sum(change_from_baseline("value")).alias("extra_billions"))
    )

    extra_millions = F.col("extra_millions")
    dollars_per_person = F.when(
        extra_millions >= EPSILON, 1000 * F.col("extra_billions") / extra_millions
    )
    return extra_served.join(extra_spending, option_keys, "left").withColumn(
        "dollars_per_person", dollars_per_person
    )


def compute_cost_coverage_frontier(options: DataFrame) -> DataFrame:
    """Return the ``cost_per_person_served`` options on the cost/people-served Pareto frontier.

    Options are grouped by country, sector and target year, and sorted by ascending cost. An option
    is dropped if an earlier one serves more people, or as many for less. No self-join is needed.
    """

    def filter_to_frontier(df: DataFrame, window: WindowOrder) -> DataFrame:
        score = F.struct(
            (-F.col("fewer_people")).alias("people"), (-F.col("cost")).alias("thrift")
        )
        previous_best = F.col("best_before")
        is_new_rank = previous_best.isNull() | (score > previous_best)
        return (
            window.running(df, "best_before", score, F.max, inclusive=False)
            .filter(previous_best.isNull() | (score >= previous_best))
            .transform(window.running, "frontier_rank", is_new_rank.cast("int"))
            .select(
                *(
                    "country",
                    *VARIANT_KEY,
                    "target_year",
                    "extra_billions",
                    "extra_millions",
                ),
                F.col("frontier_rank").cast("int"),
            )
        )

    options_with_cost = options.filter(F.col("extra_billions").isNotNull()).withColumns(
        {
            "cost": round_scaled(F.col("extra_billions"), COMPARISON_DECIMALS),
            "fewer_people": round_scaled(-F.col("extra_millions"), COMPARISON_DECIMALS),
        }
    )
    keys = ["country", "sector", "target_year"]
    order_by = ["cost", "fewer_people", "scenario", "access_level"]
    return apply_to_ordered_groups(
        materialize(options_with_cost), keys, order_by, filter_to_frontier
    )


def allocate_budget(options: DataFrame, budget_share: float = 0.25) -> DataFrame:
    """Select at most one option per country and sector to maximize extra people served on a budget.

    The budget is ``budget_share`` of the total cost of the most expensive option in each country
    and sector. The result is approximate: people served is within one option's gain of the optimum.
    """
    keys = ["country", "sector"]
    candidates = materialize(
        options.filter(
            (F.col("extra_billions") >= EPSILON) & (F.col("extra_millions") >= EPSILON)
        ).select(*keys, "scenario", "access_level", "extra_billions", "extra_millions")
    )
    max_costs = candidates.groupBy(*keys).agg(F.max("extra_billions").alias("cost"))
    budget = budget_share * (max_costs.agg(F.sum("cost")).first()[0] or 0.0)
    return choose_within_budget(
        candidates, keys, "extra_billions", "extra_millions", budget
    )


def run_cost_per_person_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per person served for the scenarios in the fact store."""
    return cost_per_person_served(read_facts(spark, data_dir))


def run_cost_coverage_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto frontier of cost and people served from the fact store."""
    return compute_cost_coverage_frontier(
        cost_per_person_served(read_facts(spark, data_dir))
    )


def run_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 25% of the maximum budget across the fact store's scenarios for 2050."""
    options = cost_per_person_served(read_facts(spark, data_dir), MILESTONE_YEARS[-1:])
    return allocate_budget(options)
