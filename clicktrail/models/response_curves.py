"""Response curve fitting, run by each media mix model task on its own resample of the days."""

from itertools import product
from typing import NamedTuple

import numpy as np

# Search grids for the daily adstock carry-over rate and the half-saturation point (the spend that
# yields half of a channel's maximum effect, as a multiple of its mean daily spend).
CARRY_OVERS = (0.0, 0.2, 0.4, 0.6, 0.8)
HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0, 8.0)

# Each channel's return on ad spend (ROAS) has a half-normal prior, scaled to the ROAS at which ads
# would explain this share of revenue. This avoids attributing large effects to small budgets.
PLAUSIBLE_PAID_SHARE = 0.3

TREND_KNOT_DAYS = 28
SEARCH_SWEEPS = 3
DESCENT_SWEEPS = 40


class ResponseCurveFit(NamedTuple):
    """Curve parameters and total incremental revenue per channel, and predicted daily revenue."""

    carry_over: np.ndarray
    half_saturation: np.ndarray
    incremental_revenue: np.ndarray
    predicted: np.ndarray


def response(
    spend: np.ndarray, carry_over: float, half_saturation: np.ndarray
) -> np.ndarray:
    """Apply geometric adstock and saturation to a (days, channels) spend matrix.

    The result is rescaled to each channel's total spend, so its regression coefficient is a ROAS.
    """
    adstock = (1 - carry_over) * spend
    for day in range(1, len(adstock)):
        adstock[day] += carry_over * adstock[day - 1]
    effect = _safe_divide(adstock, adstock + half_saturation)
    return effect * _safe_divide(spend.sum(axis=0), effect.sum(axis=0))


def fit_response_curves(
    spend: np.ndarray, demand: np.ndarray, revenue: np.ndarray, weights: np.ndarray
) -> ResponseCurveFit:
    """Fit a weighted regression of daily revenue on a baseline and increasing channel curves."""
    param_grid = np.array(list(product(CARRY_OVERS, HALF_SATURATIONS)))
    curves = np.array(
        [
            response(spend, rate, half_sat * spend.mean(axis=0))
            for rate, half_sat in param_grid
        ]
    )

    # Residualize against the baseline once, so the search only has to solve small regressions.
    sqrt_weights = np.sqrt(weights)[:, None]
    baseline = _build_baseline_regressors(demand)
    baseline_pinv = np.linalg.pinv(sqrt_weights * baseline, rcond=1e-8) * sqrt_weights.T
    residual_curves = sqrt_weights * (curves - baseline @ (baseline_pinv @ curves))
    residual_revenue = sqrt_weights[:, 0] * (
        revenue - baseline @ (baseline_pinv @ revenue)
    )

    prior_precision = (
        _safe_divide(spend.sum(), PLAUSIBLE_PAID_SHARE * revenue.sum()) ** 2
    )
    channels = np.arange(spend.shape[1])
    selected = np.full(len(channels), len(param_grid) // 2)
    roas = np.zeros(len(channels))
    noise_var = _safe_divide(residual_revenue @ residual_revenue, weights.sum())
    for _, channel in product(range(SEARCH_SWEEPS), channels):
        trials = np.tile(selected, (len(param_grid), 1))
        trials[:, channel] = np.arange(len(param_grid))
        designs = residual_curves[trials, :, channels]
        coefs, errors = _fit_non_negative_ridge(
            designs, residual_revenue, noise_var * prior_precision
        )
        best = errors.argmin()
        selected = trials[best]
        roas = coefs[best]
        noise_var = _safe_divide(errors[best], weights.sum())

    paid_revenue = roas @ curves[selected, :, channels]
    return ResponseCurveFit(
        carry_over=param_grid[selected, 0],
        half_saturation=param_grid[selected, 1] * spend.mean(axis=0),
        incremental_revenue=roas * spend.sum(axis=0),
        predicted=paid_revenue + baseline @ (baseline_pinv @ (revenue - paid_revenue)),
    )


def _build_baseline_regressors(demand: np.ndarray) -> np.ndarray:
    """Build regressors for non-ad revenue: demand, day of week and a piecewise linear trend."""
    time = np.arange(len(demand))
    knots = np.linspace(0, len(time), len(time) // TREND_KNOT_DAYS + 2)
    trend = [np.interp(time, knots, knot_values) for knot_values in np.eye(len(knots))]
    return np.column_stack(
        [_safe_divide(demand, demand.mean()), np.eye(7)[time % 7], *trend]
    )


def _fit_non_negative_ridge(
    designs: np.ndarray, target: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative ridge coefficients and squared error per (regressors, days) design."""
    gram = designs @ designs.transpose(0, 2, 1)
    moments = designs @ target
    gram += np.eye(gram.shape[1]) * (penalty + 1e-9)
    coefs = np.zeros_like(moments)
    for _, column in product(range(DESCENT_SWEEPS), range(coefs.shape[1])):
        neg_gradient = moments[:, column] - (gram[:, column] * coefs).sum(axis=1)
        coefs[:, column] = np.maximum(
            0, coefs[:, column] + neg_gradient / gram[:, column, column]
        )
    residuals = target - (coefs[:, :, None] * designs).sum(axis=1)
    return coefs, (residuals**2).sum(axis=1)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive."""
    return numerator / np.where(denominator > 0, denominator, np.inf)
