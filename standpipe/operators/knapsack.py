"""Approximate the multiple-choice knapsack problem using Lagrangian relaxation.

At a given shadow price per unit of cost, each group selects the option with the highest net value,
or none. This is an aggregation, so it scales to groups of any size. Total cost falls as the price
rises, and the price at which it meets the budget gives a solution within one option of the optimum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import zero_fill
from standpipe.operators.ordering import SlicedOrder
from standpipe.operators.reshape import replicate

PRICES_PER_PASS = 48

# Floating-point sums vary slightly between runs. Reserve this fraction of the budget so that
# rounding error can neither cause overspending nor break an exact tie.
BUDGET_MARGIN = 1e-12


def choose_within_budget(
    options_df: DataFrame,
    keys: Sequence[str],
    cost_col: str,
    value_col: str,
    budget: float,
) -> DataFrame:
    """Select at most one option per key, keeping the total cost within ``budget``.

    Costs and values must be positive. The optimality gap is at most the largest single value.
    ``options_df`` is scanned several times, so it should be materialized.
    """
    max_ratio, max_value = options_df.agg(
        F.max(F.col(value_col) / F.col(cost_col)), F.max(value_col)
    ).first()
    if max_ratio is None:
        return options_df
    budget *= 1 - BUDGET_MARGIN

    def select_best_option(price: Column, *extra_cols: Column) -> Column:
        net_value = F.col(value_col) - price * F.col(cost_col)
        return F.max(
            F.when(
                net_value > 0,
                F.struct(net_value, (-F.col(cost_col)).alias("saving"), *extra_cols),
            )
        )

    def compute_total_costs(prices: list[float]) -> dict[float, float]:
        grouped = replicate(options_df, "price", prices).groupBy(*keys, "price")
        costs_df = grouped.agg(
            zero_fill(-select_best_option(F.col("price"))["saving"]).alias("spent")
        )
        return dict(costs_df.groupBy("price").sum("spent").collect())

    # Total cost is within budget at the high price and over budget at the low price. Each iteration
    # at least halves the interval, so one of the two stopping conditions is eventually met.
    low, high, remaining_budget = 0.0, 2 * max_ratio, budget
    while True:
        cost_by_price = compute_total_costs(_generate_candidate_prices(low, high))
        high = min(
            (price for price, cost in cost_by_price.items() if cost <= budget),
            default=high,
        )
        low = max((price for price in cost_by_price if price < high), default=high)
        remaining_budget = budget - cost_by_price[high]
        # The optimality gap at the high price is at most that price times the remaining budget.
        # If many options tie at one price, converging on it and spending the remainder on upgrades
        # gives the same guarantee.
        if high * remaining_budget <= max_value or high - low <= high * BUDGET_MARGIN:
            break

    option = F.struct(*[name for name in options_df.columns if name not in keys]).alias(
        "option"
    )
    choices_df = options_df.groupBy(*keys).agg(
        select_best_option(F.lit(high), option)["option"].alias("sure"),
        select_best_option(F.lit(low), option)["option"].alias("upgrade"),
    )
    base_option = F.col("sure")
    upgrade_option = F.col("upgrade")
    incremental_cost = zero_fill(upgrade_option[cost_col]) - zero_fill(
        base_option[cost_col]
    )
    cumulative_df = SlicedOrder([], keys).running(choices_df, "extra", incremental_cost)
    selected_option = (
        F.when(F.col("extra") <= remaining_budget, upgrade_option)
        .otherwise(base_option)
        .alias("chosen")
    )
    selected_df = cumulative_df.select(*keys, selected_option).filter(
        F.col("chosen").isNotNull()
    )
    return selected_df.select(*keys, "chosen.*").select(*options_df.columns)


def _generate_candidate_prices(low: float, high: float) -> list[float]:
    """Return prices spanning [low, high], log-spaced if ``low`` is 0 and linear otherwise."""
    steps = range(1, PRICES_PER_PASS)
    if low == 0:
        return sorted({low, high, *(high / 2**step for step in steps)})
    return sorted(
        {low, high, *(low + (high - low) * step / PRICES_PER_PASS for step in steps)}
    )
