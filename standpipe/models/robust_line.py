"""Least absolute deviations (LAD) linear regression for groups of any size.

Each iteration bins a group's examples by ``x`` and by residual from the current fit, using a log
scale to keep the number of bins small. The bin means provide:

* the exact error of the current fit, because no bin mixes positive and negative residuals;
* a lower bound on the error of any fit, because binning never increases absolute error;
* the fit that attains this bound, which initializes the next iteration.

A fit is accepted once its error is provably close to the optimum.
"""

import math
import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standpipe.operators.joins import join_on
from standpipe.workspace import materialize, stash

# Number of bins per factor of e in each iteration.
RESOLUTIONS = (8, 8, 16, 16, 32, 32, 64, 64, 128, 128)

# Numerical tolerance: absolute for errors, and relative to the range of x for distances.
EPSILON = 1e-7

FIT_COLUMNS = ("examples", "centre", "range", "intercept", "slope")


def fit_robust_lines(
    examples_df: DataFrame, keys: Sequence[str], rel_tol: float = 0.005
) -> DataFrame:
    """Regress ``y`` on ``x`` per key, returning ``intercept``, ``slope`` and ``mean_abs_error``.

    The error is within the relative tolerance ``rel_tol`` of the optimum. All three columns are
    null if ``x`` is constant or the fit does not converge; the latter also emits a warning.
    The ``examples`` column holds the row count per key.
    """
    examples_df = materialize(examples_df)
    x_varies = F.min("x") < F.max("x")
    fits_df = examples_df.groupBy(*keys).agg(
        F.count("*").alias("examples"),
        F.percentile_approx("x", 0.5, 100).alias("centre"),
        (F.max("x") - F.min("x")).alias("range"),
        F.when(x_varies, F.percentile_approx("y", 0.5, 100)).alias("intercept"),
        F.when(x_varies, 0.0).alias("slope"),
        F.lit(None).cast("double").alias("mean_abs_error"),
    )
    is_unconverged = F.col("slope").isNotNull() & F.col("mean_abs_error").isNull()
    fits_df = stash(fits_df)
    for resolution in RESOLUTIONS:
        bins_df = _bin_examples(
            join_on(examples_df, fits_df.where(is_unconverged), keys), keys, resolution
        )
        refined_df = bins_df.groupBy(*keys).applyInPandas(
            lambda group: _refine_fit(group, keys, rel_tol), fits_df.schema
        )
        fits_df = stash(fits_df.where(~is_unconverged).unionByName(refined_df))
        if fits_df.where(is_unconverged).isEmpty():
            return fits_df.drop("centre", "range")
    warnings.warn(
        f"a line is not within {rel_tol:.1%} of the best", RuntimeWarning, stacklevel=2
    )
    converged_coefs = {
        name: F.when(~is_unconverged, F.col(name)) for name in ("intercept", "slope")
    }
    return fits_df.withColumns(converged_coefs).drop("centre", "range")


def _bin_examples(
    examples_df: DataFrame, keys: Sequence[str], resolution: int
) -> DataFrame:
    def to_log_bin(offset: Column) -> Column:
        return F.floor(F.signum(offset) * F.log1p(F.abs(offset) / EPSILON) * resolution)

    residual = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    return examples_df.groupBy(
        *keys,
        *FIT_COLUMNS,
        to_log_bin((F.col("x") - F.col("centre")) / F.col("range")).alias("x_cell"),
        to_log_bin(residual).alias("residual_cell"),
    ).agg(F.count("*").alias("weight"), F.avg("x").alias("x"), F.avg("y").alias("y"))


def _refine_fit(
    cells: pd.DataFrame, keys: Sequence[str], rel_tol: float
) -> pd.DataFrame:
    x, y, weights = (cells[name].to_numpy(dtype=float) for name in ("x", "y", "weight"))
    current_fit = cells[[*keys, *FIT_COLUMNS]].head(1)
    residuals = y - current_fit["intercept"].item() - current_fit["slope"].item() * x
    error = np.average(np.abs(residuals), weights=weights)
    lower_bound, intercept, slope = _fit_weighted_lad(x, y, weights)
    if error <= lower_bound * (1 + rel_tol) + EPSILON:
        return current_fit.assign(mean_abs_error=error)
    return current_fit.assign(intercept=intercept, slope=slope, mean_abs_error=np.nan)


def _fit_weighted_lad(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the minimum weighted mean absolute error and the corresponding intercept and slope.

    For a given slope, the optimal intercept is a weighted median. The error is unimodal in the
    line's angle, so a golden-section search finds the minimum.
    """
    slope_scale = np.ptp(y) / np.ptp(x) if np.ptp(x) > 0 else 0.0

    def fit_at_angle(angle: float) -> tuple[float, float, float]:
        slope = slope_scale * math.tan(angle)
        offsets = y - slope * x
        order = np.argsort(offsets)
        median = offsets[
            order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
        ]
        return np.average(np.abs(offsets - median), weights=weights), median, slope

    golden_section = (3 - math.sqrt(5)) / 2
    near_bound, far_bound = -math.pi / 2, math.pi / 2
    angle = near_bound + golden_section * (far_bound - near_bound)
    best_fit = fit_at_angle(angle)
    while abs(far_bound - near_bound) > 1e-13:
        probe_angle = angle + golden_section * (far_bound - angle)
        probe_fit = fit_at_angle(probe_angle)
        if probe_fit < best_fit:
            near_bound, angle, best_fit = angle, probe_angle, probe_fit
        else:
            near_bound, far_bound = probe_angle, near_bound
    return best_fit
