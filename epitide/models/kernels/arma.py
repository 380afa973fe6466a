"""Regression with seasonal ARMA errors, by conditional least squares (Box and Jenkins, 1976).

With B the backshift operator and u the regression errors, the model is
``(1 - ar B)(1 - seasonal_ar B^12) u = (1 + ma B) innovation``.

Arrays are indexed by month, series and regressor, so fitting is vectorised over a block of series.
Presample values are assumed to be 0, so shorter series can be left-padded with zeros and each
series is fitted independently of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SEASONAL_PERIOD = 12
NUM_ARMA_TERMS = 3

_MAX_ARMA_COEFFICIENT = 0.99
_ITERATIONS = 30


def _lag(values: np.ndarray, steps: int) -> np.ndarray:
    return np.concatenate([np.zeros_like(values[:steps]), values[:-steps]])


def _subtract_lag(values: np.ndarray, weight: np.ndarray, steps: int) -> np.ndarray:
    return values - weight * _lag(values, steps)


def _invert_moving_average(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    for month in range(1, len(values)):
        values[month] -= ma * values[month - 1]
    return values


def _split_coefficients(coefficients: np.ndarray) -> list[np.ndarray]:
    return np.split(coefficients, [1, 2, NUM_ARMA_TERMS], axis=1)


def _errors_and_innovations(
    series: np.ndarray, regressors: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ar, seasonal_ar, ma, slopes = _split_coefficients(coefficients)
    errors = (series - (regressors * slopes).sum(axis=2))[..., None]
    return errors, _invert_moving_average(
        _subtract_lag(_subtract_lag(errors, seasonal_ar, SEASONAL_PERIOD), ar, 1), ma
    )


def fit(series: np.ndarray, regressors: np.ndarray) -> np.ndarray:
    """Estimate each series' ar, seasonal_ar, ma and regression slopes by damped Gauss-Newton."""
    _, num_series, num_regressors = regressors.shape
    coefficients = np.zeros((num_series, NUM_ARMA_TERMS + num_regressors))
    # Initialise ar to the lag-1 autocorrelation to avoid the spurious optimum where ar cancels ma.
    coefficients[:, 0] = (series * _lag(series, 1)).sum(axis=0) / (
        (series**2).sum(axis=0) + 1e-9
    )
    damping = np.full((num_series, 1, 1), 0.01)
    identity = np.eye(NUM_ARMA_TERMS + num_regressors)
    errors, innovations = _errors_and_innovations(series, regressors, coefficients)
    for _ in range(_ITERATIONS):
        ar, seasonal_ar, ma, _ = _split_coefficients(coefficients)
        jacobian_terms = [
            _lag(_subtract_lag(errors, seasonal_ar, SEASONAL_PERIOD), 1),
            _lag(_subtract_lag(errors, ar, 1), SEASONAL_PERIOD),
            _lag(innovations, 1),
            _subtract_lag(
                _subtract_lag(regressors, seasonal_ar, SEASONAL_PERIOD), ar, 1
            ),
        ]
        jacobian = _invert_moving_average(
            np.concatenate(jacobian_terms, axis=2), ma
        ).transpose(1, 2, 0)
        hessian = jacobian @ jacobian.transpose(0, 2, 1)
        hessian += identity * (damping * hessian + 1e-9)
        step = np.linalg.solve(hessian, jacobian @ innovations.transpose(1, 0, 2))
        trial = coefficients + step[..., 0]
        trial[:, :NUM_ARMA_TERMS] = trial[:, :NUM_ARMA_TERMS].clip(
            -_MAX_ARMA_COEFFICIENT, _MAX_ARMA_COEFFICIENT
        )

        trial_errors, trial_innovations = _errors_and_innovations(
            series, regressors, trial
        )
        improved = (trial_innovations**2).sum(axis=0) < (innovations**2).sum(
            axis=0
        ) * (1 - 1e-10)
        coefficients = np.where(improved, trial, coefficients)
        errors = np.where(improved, trial_errors, errors)
        innovations = np.where(improved, trial_innovations, innovations)
        damping = np.maximum(damping * np.where(improved, 0.3, 5.0)[..., None], 1e-6)
    return coefficients


def extend(
    series: np.ndarray, regressors: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Forecast each series ``len(regressors) - len(series)`` months ahead."""
    num_train = len(series)
    ar, seasonal_ar, ma, slopes = _split_coefficients(coefficients)
    errors, innovations = _errors_and_innovations(
        series, regressors[:num_train], coefficients
    )
    error_path = list(errors)
    ma_term = ma * innovations[-1]
    for _ in range(num_train, len(regressors)):
        error_path.append(
            ar * error_path[-1]
            + seasonal_ar
            * (error_path[-SEASONAL_PERIOD] - ar * error_path[-SEASONAL_PERIOD - 1])
            + ma_term
        )
        ma_term = 0.0
    return np.array(error_path)[num_train:, :, 0] + (
        regressors[num_train:] * slopes
    ).sum(axis=2)


def forecast_counts(
    histories: Sequence[np.ndarray],
    regressor_values: Sequence[np.ndarray],
    num_regressors: int,
) -> np.ndarray:
    """Forecast 12 months of each count series from the seasonal differences of ``ln(1 + count)``.

    ``regressor_values`` holds one flat array per series, with ``num_regressors`` values for each
    month of its history and for the forecast months that follow.
    """
    num_train = max(2 * SEASONAL_PERIOD + 1, *map(len, histories))
    counts = np.full((num_train, len(histories)), np.nan)
    regressors = np.full(
        (num_train + SEASONAL_PERIOD, len(histories), num_regressors), np.nan
    )
    for index, (history, values) in enumerate(
        zip(histories, regressor_values, strict=True)
    ):
        start = num_train - len(history)
        counts[start:, index] = history
        if num_regressors:
            regressors[start : start + len(values) // num_regressors, index] = (
                values.reshape(-1, num_regressors)
            )

    with np.errstate(all="ignore"):
        log_diffs, regressor_diffs = (
            np.nan_to_num(values[SEASONAL_PERIOD:] - values[:-SEASONAL_PERIOD])
            for values in (np.log1p(counts), regressors)
        )
        forecast_diffs = extend(
            log_diffs,
            regressor_diffs,
            fit(log_diffs, regressor_diffs[: len(log_diffs)]),
        )
        return ((1 + counts[-SEASONAL_PERIOD:]) * np.exp(forecast_diffs) - 1).T
