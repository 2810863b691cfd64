"""Fit a logistic curve to each country's observed coverage, so projections never exceed 100%."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standpipe.functions.arithmetic import clamp, logistic
from standpipe.operators.series import collect_points
from standpipe.plans.survey.readings import SURVEY_SERIES_KEYS, get_basic_readings
from standpipe.sources.tables import read_survey_rows
from standpipe.vocabulary import MILESTONE_YEARS, START_YEAR

MAX_STEPS = 200
CONVERGENCE_TOLERANCE = 1e-11


def coverage_curve_fit(rows: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood logistic curve to each series with readings in three or more years.

    ``intercept`` is the log-odds of coverage in 2020 and ``slope`` is the change in log-odds per
    year. Readings are clamped to [1, 99], the range that surveys report. A fit that doesn't
    converge is null.
    """
    fit_udf = F.pandas_udf(_fit_curves, "intercept double, slope double")
    year_offsets = F.transform("path.year", lambda year: year - START_YEAR)
    curves = (
        get_basic_readings(rows)
        .withColumn("share", clamp(F.col("total_basic"), 1, 99) / 100)
        .groupBy(*SURVEY_SERIES_KEYS)
        .agg(
            F.count("*").cast("int").alias("observations"),
            collect_points("share").alias("path"),
        )
        .where(F.col("observations") >= 3)
        .withColumn("curve", fit_udf(year_offsets, "path.value"))
        .select(*SURVEY_SERIES_KEYS, "observations", "curve.*")
    )
    log_odds = {
        year: F.col("intercept") + F.col("slope") * (year - START_YEAR)
        for year in MILESTONE_YEARS
    }
    return curves.withColumns(
        {f"coverage_{y}": 100 * logistic(z) for y, z in log_odds.items()}
    )


def run_coverage_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic curves to the stored surveys."""
    return coverage_curve_fit(read_survey_rows(spark, data_dir))


def _fit_curves(years: pd.Series, shares: pd.Series) -> pd.DataFrame:
    """Fit logistic curves with Newton's method, vectorized over a batch of series."""
    sizes = years.map(len).to_numpy()
    starts = np.cumsum(sizes) - sizes
    series_ids = np.repeat(np.arange(len(sizes)), sizes)

    def sum_by_series(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)

    year = np.concatenate(years.to_list()).astype(float)
    share = np.concatenate(shares.to_list())
    intercept = np.zeros(len(sizes))
    slope = np.zeros(len(sizes))
    for _ in range(MAX_STEPS):
        fitted = 1 / (1 + np.exp(-intercept[series_ids] - slope[series_ids] * year))
        weight = fitted * (1 - fitted)
        residual = share - fitted
        # Centering on the weighted mean year makes the level and slope updates independent.
        mean_year = sum_by_series(weight * year) / sum_by_series(weight)
        centered_year = year - mean_year[series_ids]
        level_step = sum_by_series(residual) / sum_by_series(weight)
        slope_step = sum_by_series(residual * centered_year) / sum_by_series(
            weight * centered_year**2
        )
        # A step that changes each log-odds value by at most 1 always increases the likelihood.
        log_odds_deltas = np.abs(
            level_step[series_ids] + slope_step[series_ids] * centered_year
        )
        max_delta = np.maximum.reduceat(log_odds_deltas, starts)
        damping = np.maximum(max_delta, 1)
        intercept += (level_step - slope_step * mean_year) / damping
        slope += slope_step / damping
        if max_delta.max() < CONVERGENCE_TOLERANCE:
            break
    not_converged = ~(max_delta < CONVERGENCE_TOLERANCE)
    intercept[not_converged] = slope[not_converged] = np.nan
    return pd.DataFrame({"intercept": intercept, "slope": slope})
