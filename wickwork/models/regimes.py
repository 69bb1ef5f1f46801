"""Volatility regime detection with a two-state hidden Markov model per symbol, fitted by Baum-Welch.

Fitting is vectorised across symbols, using matrices with one row per day and one column per symbol.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.models.series import by_day, collect_daily_series, fit_in_batches

# Both regimes use Student's t emissions, so that a single bad tick is not fitted as its own regime.
DEGREES_OF_FREEDOM = 8.0

# Pseudocounts added to the observed transitions, encoding a prior that regimes last a few weeks.
PRIOR_STAYS, PRIOR_SWITCHES = 19.0, 1.0

# Regimes whose volatilities differ by less than this factor are merged.
LEAST_CONTRAST = 1.3
LEAST_SCALE_SHARE = 1e-3
MAX_ITERATIONS = 200
TOLERANCE = 1e-3


def _forward_backward(
    likelihood_ratios: np.ndarray, p_enter: np.ndarray, p_exit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior probability of high volatility for each day, and jointly for consecutive pairs of days.

    ``likelihood_ratios`` holds each return's likelihood under high volatility relative to low volatility. Past the
    end of a series it is padded with 1, which is uninformative and does not affect earlier days.
    """
    filtered = np.empty_like(likelihood_ratios)
    predicted = p_enter / (p_enter + p_exit)
    for day, ratio in enumerate(likelihood_ratios):
        filtered[day] = predicted * ratio / (predicted * (ratio - 1) + 1)
        predicted = filtered[day] * (1 - p_exit - p_enter) + p_enter
    predicted = filtered * (1 - p_exit - p_enter) + p_enter
    given_next_high = filtered * (1 - p_exit) / predicted
    given_next_low = filtered * p_exit / (1 - predicted)
    smoothed = filtered.copy()
    slope = given_next_high - given_next_low
    for day in range(len(likelihood_ratios) - 2, -1, -1):
        smoothed[day] = given_next_low[day] + slope[day] * smoothed[day + 1]
    return np.clip(smoothed, 0, 1), given_next_high[:-1] * smoothed[1:]


def _baum_welch(
    series: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit squared-return series and return high-volatility probabilities, regime scales and convergence flags."""
    lengths = np.array([len(values) for values in series])
    observed = np.arange(lengths.max())[:, None] < lengths
    squares, p_high = np.zeros((2, *observed.shape))
    squares.T[observed.T] = np.concatenate(series)
    medians = np.array([np.median(values[values > 0]) for values in series])
    scales = medians * np.array([[1.0], [5.0]])
    p_switch = np.full_like(scales, PRIOR_SWITCHES / (PRIOR_STAYS + PRIOR_SWITCHES))
    active = np.arange(len(series))
    for _ in range(MAX_ITERATIONS):
        mask = observed[:, active]
        scale = scales[:, None, active]
        t_denominator = DEGREES_OF_FREEDOM + squares[:, active] / scale
        log_density = -0.5 * (
            np.log(scale) + (DEGREES_OF_FREEDOM + 1) * np.log(t_denominator)
        )
        posterior, joint_posterior = _forward_backward(
            np.exp((log_density[1] - log_density[0]) * mask), *p_switch[:, active]
        )
        unconverged = (np.abs(posterior - p_high[:, active]) * mask).max(
            axis=0
        ) >= TOLERANCE
        p_high[:, active] = posterior

        state_weights = (
            np.stack([1 - posterior, posterior]) * mask + np.finfo(float).tiny
        )
        new_scales = np.average(
            squares[:, active] * (DEGREES_OF_FREEDOM + 1) / t_denominator,
            axis=1,
            weights=state_weights,
        )
        state_counts = (state_weights[:, :-1] * mask[1:]).sum(axis=1)
        switch_counts = np.stack(
            [state_weights[1, 1:].sum(axis=0), state_counts[1]]
        ) - (joint_posterior * mask[1:]).sum(axis=0)
        active = active[unconverged]
        scales[:, active] = np.maximum(
            new_scales[:, unconverged], LEAST_SCALE_SHARE * medians[active]
        )
        p_switch[:, active] = (
            (switch_counts + PRIOR_SWITCHES)
            / (state_counts + PRIOR_STAYS + PRIOR_SWITCHES)
        )[:, unconverged]
        if not len(active):
            break
    return p_high.T, scales.T, ~np.isin(np.arange(len(series)), active)


def _fit_regimes(batch: Sequence[np.ndarray]) -> list[tuple]:
    squares = [returns**2 for returns in batch]
    fits = [
        (np.zeros(len(values)), np.sqrt(values.mean()), np.nan, True)
        for values in squares
    ]
    non_constant = [index for index, values in enumerate(squares) if np.ptp(values) > 0]
    if not non_constant:
        return fits
    for index, p_high, scales, converged in zip(
        non_constant, *_baum_welch([squares[index] for index in non_constant])
    ):
        p_high = p_high[: len(squares[index])]
        low_vol, high_vol = np.sqrt(
            scales * DEGREES_OF_FREEDOM / (DEGREES_OF_FREEDOM - 2)
        )
        if max(low_vol, high_vol) < LEAST_CONTRAST * min(low_vol, high_vol):
            fits[index] = (*fits[index][:3], converged)
        else:
            fits[index] = (
                (p_high, low_vol, high_vol, converged)
                if low_vol <= high_vol
                else (1 - p_high, high_vol, low_vol, converged)
            )
    return fits


def volatility_regimes(returns: DataFrame) -> DataFrame:
    """Label each return 'calm' or 'stormy', with the high-volatility probability and the regime's daily volatility.

    Labels use the full history, including later days, so they are descriptive and must not be used as forecasts.
    ``converged`` is false for a symbol whose fit did not converge within ``MAX_ITERATIONS``.
    """
    result_schema = {
        "chances": "array<double>",
        "calm_volatility": "double",
        "stormy_volatility": "double",
    }
    result_schema["converged"] = "boolean"
    fitted = fit_in_batches(
        collect_daily_series(returns, "log_return"), _fit_regimes, result_schema
    )
    daily_rows = by_day(fitted, log_return="values", stormy_probability="chances")
    is_high_vol = F.col("stormy_probability") > 0.5
    return daily_rows.select(
        "symbol",
        "d",
        "log_return",
        F.when(is_high_vol, "stormy").otherwise("calm").alias("regime"),
        "stormy_probability",
        F.when(is_high_vol, F.col("stormy_volatility"))
        .otherwise(F.col("calm_volatility"))
        .alias("regime_volatility"),
        "converged",
    )
