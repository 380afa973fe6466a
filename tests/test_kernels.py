"""Test the NumPy kernels against brute-force implementations and known simulation parameters."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitide.models.kernels import arma, trees


def brute_force_tree(train_features, target, query_features, depth):
    """Fit a regression tree by exhaustive split search and predict on `query_features`."""
    splits = [
        (
            sum(target[mask].var() * mask.sum() for mask in (left, ~left)),
            column,
            threshold,
        )
        for column, values in enumerate(map(np.unique, train_features.T))
        for threshold in (values[1:] + values[:-1]) / 2
        for left in [train_features[:, column] <= threshold]
    ]
    if depth == 0 or not splits:
        return np.full(len(query_features), target.mean())
    _, column, threshold = min(splits)
    left = train_features[:, column] <= threshold
    left_pred, right_pred = (
        brute_force_tree(train_features[mask], target[mask], query_features, depth - 1)
        for mask in (left, ~left)
    )
    return np.where(query_features[:, column] <= threshold, left_pred, right_pred)


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10**6), rows=st.integers(1, 40), depth=st.integers(1, 5))
def test_trees_match_brute_force_on_bootstrap_samples(seed, rows, depth):
    rng = np.random.default_rng(seed)
    features = rng.integers(6, size=(rows, 3)).astype(float)
    target = rng.normal(size=rows)
    bootstrap_samples = rng.integers(rows, size=(3, rows))
    tree_predictions, gains = trees.grow_trees(
        features, target, bootstrap_samples, depth, rng
    )
    expected_gain = 0.0
    for predictions, sample in zip(tree_predictions, bootstrap_samples, strict=True):
        expected = brute_force_tree(
            features[sample], target[sample], features[sample], depth
        )
        assert predictions[sample] == pytest.approx(expected)
        expected_gain += expected.var() * rows
    assert gains.sum() == pytest.approx(expected_gain)


def test_unseen_rows_are_split_at_midpoints_of_training_values():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(90, 1))
    target = rng.normal(size=40)
    (predictions,), _ = trees.grow_trees(
        features, target, np.arange(40)[None, :], 4, rng
    )
    assert predictions == pytest.approx(
        brute_force_tree(features[:40], target, features, 4)
    )


def test_boosting_adds_trees_scaled_by_learning_rate_to_mean():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 1))
    target = rng.normal(size=30)
    expected = np.full(40, target.mean())
    for _ in range(10):
        expected += 0.1 * brute_force_tree(
            features[:30], target - expected[:30], features, 2
        )
    assert trees.fit_boosted_trees(features, target, 10, 2, 0.1, rng)[
        0
    ] == pytest.approx(expected[30:])


def test_forest_shares_importance_between_identical_features():
    rng = np.random.default_rng(0)
    signal, noise = rng.normal(size=(2, 200))
    features = np.column_stack([signal, signal, noise, np.ones(200)])
    predictions, gains = trees.fit_bagged_trees(features, signal[:180], 100, 8, rng)
    assert gains / gains.sum() == pytest.approx([0.5, 0.5, 0, 0], abs=0.1)
    assert np.abs(predictions - signal[180:]).mean() < 0.1


def test_constant_target_produces_no_splits():
    rng = np.random.default_rng(0)
    predictions, gains = trees.fit_bagged_trees(
        rng.normal(size=(12, 2)), np.full(10, 0.7), 5, 8, rng
    )
    assert predictions == pytest.approx(0.7)
    assert not gains.any()


def simulate_arma_errors(innovations, ar, seasonal_ar, ma):
    errors = np.zeros((len(innovations) + 13, innovations.shape[1]))
    for t, innovation in enumerate(innovations):
        seasonal_term = seasonal_ar * (errors[t + 1] - ar * errors[t])
        errors[t + 13] = (
            ar * errors[t + 12]
            + seasonal_term
            + innovation
            + (ma * innovations[t - 1] if t else 0)
        )
    return errors[13:]


@pytest.mark.parametrize(
    "planted", [(0.8, -0.4, -0.3), (-0.5, 0.3, -0.2), (0.2, -0.6, 0.6)]
)
def test_arma_fit_recovers_true_coefficients(planted):
    rng = np.random.default_rng(0)
    regressors = rng.normal(size=(300, 50, 2))
    series = simulate_arma_errors(rng.normal(size=(300, 50)), *planted) + regressors @ [
        0.5,
        -2.0,
    ]
    assert arma.fit(series, regressors).mean(axis=0) == pytest.approx(
        [*planted, 0.5, -2], abs=0.04
    )


def test_forecast_assumes_zero_future_innovations():
    innovations = np.random.default_rng(0).normal(size=(72, 1))
    innovations[60:] = 0
    series = simulate_arma_errors(innovations, 0.7, -0.4, 0.3)
    forecast = arma.extend(
        series[:60], np.zeros((72, 1, 0)), np.array([[0.7, -0.4, 0.3]])
    )
    assert forecast == pytest.approx(series[60:])


def test_periodic_series_is_forecast_exactly():
    annual_cycle = np.array([0, 3, 9, 27, 14, 5, 1, 0, 0, 0, 2, 7])
    (forecast,) = arma.forecast_counts([np.tile(annual_cycle, 4)], [np.array([])], 0)
    assert forecast.tolist() == annual_cycle.tolist()


def test_extreme_regressors_in_one_series_do_not_fail_batch():
    rng = np.random.default_rng(0)
    history = rng.poisson(20, size=60)
    valid_exog = rng.normal(size=72 * 2)
    regressors = [
        valid_exog,
        valid_exog * 1e200,
        np.sign(valid_exog) * 1.7e308,
        valid_exog * np.nan,
        valid_exog * 0,
    ]
    batch_forecasts = arma.forecast_counts([history] * len(regressors), regressors, 2)
    assert batch_forecasts[0] == pytest.approx(
        arma.forecast_counts([history], [valid_exog], 2)[0]
    )
    assert np.isfinite(batch_forecasts[3:]).all()


def test_batched_series_are_forecast_independently():
    rng = np.random.default_rng(0)
    histories = [rng.poisson(20, size=length) for length in (40, 288, 100, 3)]
    batch_forecasts = arma.forecast_counts(histories, [np.array([])] * 4, 0)
    for history, forecast in zip(histories[:3], batch_forecasts, strict=False):
        assert arma.forecast_counts([history], [np.array([])], 0)[0] == pytest.approx(
            forecast, 1e-9
        )
