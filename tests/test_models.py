import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from standpipe.models import (
    backtest,
    curves,
    imputation,
    outcomes,
    paths,
    robust_line,
    year_effects,
)
from standpipe.models.kmeans import cluster_points
from standpipe.models.robust_line import fit_robust_lines
from standpipe.plans.forecast.cost import run_budget_allocation
from standpipe.sources.tables import read_facts, read_survey_rows
from standpipe.sql import load_sql
from standpipe.vocabulary import RATE_INDICATORS
from tests.support.builders import make_df, make_survey_df
from tests.support.compare import (
    assert_same_rows,
    edition,
    read_report,
    rows_of,
    run_sql,
)
from tests.support.naive_search import find_nearest_peers


def run_reference_sql(data_dir, name: str) -> pd.DataFrame:
    return run_sql(data_dir, load_sql(name)).to_pandas()


def load_basic_readings(data_dir) -> pd.DataFrame:
    return run_reference_sql(data_dir, "current_readings").dropna(subset="total_basic")


def load_baseline_paths(data_dir) -> list[tuple]:
    baseline = run_reference_sql(data_dir, "coverage").query("is_baseline")
    wide = baseline.pivot(
        index=["indicator", "country"], columns="year", values="coverage"
    )
    complete = wide[list(paths.TRAJECTORY_YEARS)].dropna().clip(0, 100)
    return [(*key, trajectory.tolist()) for key, trajectory in complete.iterrows()]


def min_mean_abs_error(x: np.ndarray, y: np.ndarray) -> float:
    def mae(slope):
        return np.abs(y - slope * x - np.median(y - slope * x)).mean()

    low, high = -1e4, 1e4
    for _ in range(150):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if mae(left) < mae(right) else (left, high)
    return mae(low)


def test_peer_countries_match_brute_force_search(spark, data_dir):
    expected = find_nearest_peers(load_baseline_paths(data_dir), 5)
    assert_same_rows(rows_of(paths.run_peer_countries(spark, data_dir)), expected)


def test_clusters_converge_and_outperform_quantile_bins(spark, data_dir):
    trajectories = {
        (indicator, country): values
        for indicator, country, values in load_baseline_paths(data_dir)
    }
    clusters = paths.run_trajectory_clusters(spark, data_dir).toArrow().to_pandas()
    assert len(clusters) == len(trajectories)
    for indicator, group in clusters.groupby("indicator"):
        points = np.array(
            [trajectories[indicator, country] for country in group.country]
        )
        centroids = np.stack(group.groupby("cluster").centre.first())
        assert set(group.cluster) == set(
            range(1, min(5, len(np.unique(points, axis=0))) + 1)
        )
        assert (np.diff(centroids.sum(axis=1)) >= 0).all()
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        np.testing.assert_allclose(group.distance, distances.min(axis=1), atol=1e-9)
        for cluster_id, centroid in enumerate(centroids, 1):
            assert (
                np.abs(
                    points[group.cluster == cluster_id].mean(axis=0) - centroid
                ).max()
                <= 0.5
            )
        if len(points) >= 30:
            bins = np.array_split(points[np.argsort(points.sum(axis=1))], 5)
            assert (group.distance**2).sum() <= sum(
                len(b) * b.var(axis=0).sum() for b in bins
            )


def test_clusters_do_not_depend_on_partitioning(spark, data_root, configure):
    facts = read_facts(spark, str(data_root / "sf0.01"))
    expected = rows_of(paths.cluster_trajectories(facts))
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert sorted(rows_of(paths.cluster_trajectories(facts.repartition(5)))) == sorted(
        expected
    )


def test_no_cluster_is_empty_when_most_points_coincide(spark):
    coords = {
        "six": [0.0] * 40 + [0.1, 0.2, 50.0, 50.1, 99.0],
        "two": [10.0] * 20 + [20.0],
        "noise": [0.3] * 9 + [0.1 + 0.2],
        "underflow": [0.0, 1e-200, 30.0],
    }
    points = [
        (key, str(n), [x, x]) for key in coords for n, x in enumerate(coords[key])
    ]
    df = make_df(spark, points, "key string, name string, position array<double>")
    counts_df = (
        cluster_points(df, "key", 5, 2).groupBy("key").agg(F.count_distinct("cluster"))
    )
    assert dict(rows_of(counts_df)) == {"six": 5, "two": 2, "noise": 2, "underflow": 2}


def test_allocation_is_within_budget_and_near_optimal(spark, data_dir):
    options = run_reference_sql(data_dir, "cost_per_person_served").query(
        "target_year == 2050 and extra_billions >= 1e-6 and extra_millions >= 1e-6"
    )
    group_keys = [options.country, options.sector]
    budget = options.extra_billions.groupby(group_keys).max().sum() / 4
    selected = run_budget_allocation(spark, data_dir).toArrow().to_pandas()
    assert not selected.duplicated(["country", "sector"]).any()
    assert len(selected.merge(options, on=list(selected.columns[:4]))) == len(selected)
    assert selected.extra_billions.sum() <= budget

    def lagrangian_bound(multiplier: float) -> float:
        net_value = options.extra_millions - multiplier * options.extra_billions
        return (
            net_value.groupby(group_keys).max().clip(lower=0).sum()
            + multiplier * budget
        )

    upper_bound = min(map(lagrangian_bound, np.geomspace(1e-3, 1e3, 600)))
    assert selected.extra_millions.sum() >= upper_bound - options.extra_millions.max()


def test_curves_maximise_the_likelihood(spark, data_dir):
    fits = rows_of(curves.run_coverage_curve_fit(spark, data_dir))
    series = dict(iter(load_basic_readings(data_dir).groupby(["country", "sheet"])))
    expected_counts = [
        (*key, len(group)) for key, group in series.items() if len(group) >= 3
    ]
    assert_same_rows([fit[:3] for fit in fits], expected_counts)
    for country, sheet, _, intercept, slope, coverage_2030, _ in fits:
        group = series[country, sheet]
        years = group.year - 2020
        residuals = group.total_basic.clip(1, 99) / 100 - 1 / (
            1 + np.exp(-intercept - slope * years)
        )
        assert abs(residuals.sum()) < 1e-9 and abs((residuals * years).sum()) < 1e-8
        assert coverage_2030 == pytest.approx(
            100 / (1 + math.exp(-intercept - 10 * slope))
        )


def test_year_effects_match_dense_regression(spark, data_dir):
    expected = []
    for sheet, group in load_basic_readings(data_dir).groupby("sheet"):
        years = pd.get_dummies(group.year, drop_first=True)
        countries = pd.get_dummies(group.country)
        coefs = np.linalg.lstsq(
            np.hstack([years, countries]).astype(float), group.total_basic
        )[0]
        effects = dict(zip(years.columns, coefs))
        for year, readings in group.groupby("year").total_basic:
            expected.append(
                (sheet, year, len(readings), readings.mean(), effects.get(year, 0.0))
            )
    assert_same_rows(
        rows_of(year_effects.run_survey_year_effects(spark, data_dir)), expected, 1e-7
    )


def test_year_effects_start_at_zero_in_each_connected_component(spark):
    readings = [
        ("a", 2000, "1"),
        ("a", 2002, "4"),
        ("b", 2001, "50"),
        ("b", 2003, "40"),
    ]
    readings += [("c", 2004, "9"), ("d", 2003, "0"), ("d", 2005, "1")]
    df = make_survey_df(
        spark, [dict(zip(("country", "year", "total_basic"), r)) for r in readings]
    )
    effects = rows_of(
        year_effects.estimate_survey_year_effects(df), "year", "year_effect"
    )
    assert_same_rows(
        effects, zip(itertools.count(2000), [0.0, 0.0, 3.0, -10.0, 0.0, -9.0])
    )


def test_imputation_outperforms_mean_baseline_on_held_out_countries(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    result = (
        imputation.run_safely_managed_imputation(spark, data_dir, tmp_path)
        .toArrow()
        .to_pandas()
    )
    assert len(result) == len(load_basic_readings(data_dir))
    assert result.estimate.between(0, result.total_basic.clip(lower=0)).all()
    assert (result.groupby("country").held_out.nunique() == 1).all()

    labelled = result.dropna(subset="total_safe")
    assert 0.1 <= labelled.groupby("country").held_out.first().mean() <= 0.3
    holdout = labelled[labelled.held_out]
    mae = (holdout.estimate - holdout.total_safe).abs().mean()
    baseline_mae = (
        (labelled[~labelled.held_out].total_safe.mean() - holdout.total_safe)
        .abs()
        .mean()
    )
    assert mae <= 0.6 * baseline_mae
    (reported,) = read_report(edition(tmp_path, "safely_managed_error"))[1]
    assert list(map(float, reported)) == pytest.approx(
        [len(holdout), mae, baseline_mae]
    )


@pytest.mark.parametrize(
    "total_safe, estimates", [("-", [0.0, 0.0]), ("20", [20.0, 0.0])]
)
def test_imputation_with_little_or_no_training_data(spark, total_safe, estimates):
    readings = [
        {"country": "a", "year": 2000, "total_basic": "80", "total_safe": total_safe},
        {"country": "b", "year": 2000, "total_basic": "-5"},
    ]
    features = imputation.build_imputation_features(make_survey_df(spark, readings))
    scored = imputation.estimate_safely_managed(
        features, imputation.train_share_model(features)
    )
    assert_same_rows(rows_of(scored, "country", "estimate"), zip("ab", estimates))


def test_outcome_regressions_have_near_optimal_mae(spark, data_dir):
    keys = ["country", "scenario", "sector", "access_level", "year"]
    coverage = run_reference_sql(data_dir, "coverage")
    baseline = coverage.query("is_baseline")[["country", "service", "year", "coverage"]]
    gains = coverage.query("sector == service").merge(
        baseline, on=["country", "service", "year"]
    )
    changes = run_reference_sql(data_dir, "yearly_scenario_differences").dropna(
        subset="absolute_change"
    )
    changes = changes[changes.indicator.isin(RATE_INDICATORS) & changes.status.isna()]
    examples = changes.merge(
        gains[keys].assign(x=gains.coverage_x - gains.coverage_y), on=keys
    )
    groups = dict(iter(examples.groupby(["indicator", "sector", "access_level"])))

    fits = rows_of(outcomes.run_outcome_response_model(spark, data_dir))
    assert_same_rows(
        [fit[:4] for fit in fits], [(*key, len(g)) for key, g in groups.items()]
    )
    for *key, _, intercept, slope, mae in fits:
        x, y = groups[tuple(key)][["x", "absolute_change"]].to_numpy().T
        assert mae == pytest.approx(np.abs(y - intercept - slope * x).mean())
        assert mae <= 1.02 * min_mean_abs_error(x, y) + 1e-6


def test_robust_regression_handles_outliers_and_degenerate_groups(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(0, 30, 3000)
    outlier_scale = np.where(rng.random(3000) < 0.05, 10, 1)
    groups = {
        "exact": (x, 3 - 0.25 * x),
        "slips in y": (x, (2 + x + rng.normal(0, 0.1, 3000)) * outlier_scale),
        "slips in x": (x * outlier_scale, x + rng.normal(0, 0.1, 3000)),
        "two lumps": (1e3 * (x > 15) + x / 1e3, rng.standard_cauchy(3000)),
        "x is only noise": (rng.integers(-1, 2, 3000) * 1e-14, x),
        "whole numbers": (np.floor(x / 10), np.floor(rng.normal(x / 10, 0.6))),
        "mostly zeros": (
            x * (outlier_scale > 1),
            rng.normal(x, 1) * (outlier_scale > 1),
        ),
        "two points": (x[:2], x[2:4]),
    }
    rows = [
        (key, *point)
        for key, xy in groups.items()
        for point in np.transpose(xy).tolist()
    ]
    rows += [("upright", 1.0, 1.0), ("upright", 1.0, 2.0)]
    fits_df = fit_robust_lines(
        make_df(spark, rows, "key string, x double, y double"), ["key"]
    )
    fits_by_key = {key: fit for key, _, *fit in rows_of(fits_df)}
    assert fits_by_key.pop("upright") == [None, None, None]
    for key, (x, y) in groups.items():
        intercept, slope, mae = fits_by_key[key]
        assert mae == pytest.approx(np.abs(y - intercept - slope * x).mean(), abs=1e-9)
        assert mae <= 1.02 * min_mean_abs_error(x, y) + 1e-6


def test_forecast_halves_error_of_carry_forward_baseline(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    result = backtest.run_survey_coverage_backtest(spark, data_dir, tmp_path).toArrow()
    expected = []
    for key, df in (
        load_basic_readings(data_dir).sort_values("year").groupby(["country", "sheet"])
    ):
        train, test = df[df.year <= 2015].total_basic, df[df.year > 2015]
        if len(train) >= 3:
            expected += [
                (*key, r.year, r.total_basic, train.iloc[-1]) for r in test.itertuples()
            ]
    assert_same_rows(rows_of(result.drop_columns("predicted")), expected)

    df = result.to_pandas()
    errors = df[["predicted", "carried"]].sub(df.actual, axis=0).abs()
    assert df.predicted.between(0, 100).all()
    assert errors.predicted.mean() <= errors.carried.mean() / 2
    reported = np.array(
        read_report(edition(tmp_path, "backtest_errors"))[1], dtype=float
    )
    np.testing.assert_allclose(reported[:, 2:], errors.groupby(df.year).mean())


def test_holdout_readings_do_not_leak_into_forecast(spark, data_dir):
    df = read_survey_rows(spark, data_dir)
    is_holdout = (F.col("year") > 2015) & F.col("total_basic").rlike(r"^\d+\.?\d*$")
    altered = df.withColumn(
        "total_basic", F.when(is_holdout, "3").otherwise(F.col("total_basic"))
    )
    forecasts = [
        backtest.survey_coverage_backtest(data).drop("actual") for data in (df, altered)
    ]
    original_rows, altered_rows = map(rows_of, forecasts)
    assert original_rows and sorted(original_rows) == sorted(altered_rows)


def test_unconverged_curve_is_null_without_affecting_other_groups(spark, monkeypatch):
    monkeypatch.setattr(curves, "MAX_STEPS", 2)
    readings = {"flat": ("50", "50", "50"), "steep": ("1", "60", "99")}
    rows = [
        {"country": country, "year": year, "total_basic": cell}
        for country, cells in readings.items()
        for year, cell in enumerate(cells, 2000)
    ]
    fits = curves.coverage_curve_fit(make_survey_df(spark, rows))
    assert_same_rows(
        rows_of(fits, "country", "coverage_2030"), [("flat", 50.0), ("steep", None)]
    )


def test_robust_fit_outside_tolerance_is_null_without_affecting_other_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(robust_line, "RESOLUTIONS", (8,))
    rows = [
        (key, x, slope * x)
        for key, slope in [("flat", 0), ("steep", 5)]
        for x in range(9)
    ]
    with pytest.warns(RuntimeWarning, match="not within"):
        fits = fit_robust_lines(
            make_df(spark, rows, "key string, x double, y double"), ["key"]
        )
    assert_same_rows(rows_of(fits, "key", "slope"), [("flat", 0.0), ("steep", None)])
