"""EWMA, sigma-clipped and GARCH volatility estimates from each symbol's daily log returns."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.prices import annualize_volatility
from wickwork.models.series import by_day, collect_daily_series, fit_per_symbol

EWMA_DECAY = 0.94
CLIP_DEVIATIONS = 3.0

# Slightly below 0.99, so that floating-point error cannot push alpha + beta above it.
MAX_PERSISTENCE = 0.99 - 1e-12
GRID_POINTS = 33
PEAKS_REFINED = 3
REFINEMENT_STEPS = 4


def _ewma_variances(returns: Column, decay: float) -> Column:
    """Compute EWMA variances as a prefix scan: each pass adds a decayed, lagged term and then doubles the lag."""
    terms = F.transform(
        returns,
        lambda value, day: value * value * F.when(day == 0, 1.0).otherwise(1 - decay),
    )
    passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(returns))).cast("int"))
    lags = F.transform(passes, lambda exponent: F.pow(F.lit(2), exponent).cast("int"))

    def add_lagged_terms(sums: Column, lag: Column) -> Column:
        weight = F.pow(F.lit(decay), lag)
        return F.transform(
            sums,
            lambda total, day: total
            + F.coalesce(weight * F.get(sums, day - lag), F.lit(0.0)),
        )

    return F.aggregate(lags, terms, add_lagged_terms)


def ewma_volatility(returns: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute annualised volatility per symbol and date from an EWMA of squared returns with factor ``decay``."""
    fitted = collect_daily_series(returns, "log_return").withColumn(
        "variances", _ewma_variances(F.col("values"), decay)
    )
    daily_rows = by_day(fitted, variance="variances")
    return daily_rows.select(
        "symbol", "d", annualize_volatility(F.sqrt("variance")).alias("volatility")
    )


def _sigma_clip(returns: np.ndarray, deviations: float) -> tuple:
    inliers, iterations = returns, 0
    while True:
        mean, stddev = inliers.mean(), inliers.std(ddof=1)
        is_outlier = np.abs(inliers - mean) > deviations * stddev
        if not is_outlier.any():
            return len(returns), len(returns) - len(inliers), iterations, mean, stddev
        inliers = inliers[~is_outlier]
        iterations = iterations + 1


def clipped_volatility(
    returns: DataFrame, deviations: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Compute each symbol's mean return and volatility after sigma clipping until no outliers remain."""
    if deviations < 1:
        raise ValueError(
            "Clipping at less than one deviation could remove every return"
        )
    result_schema = {
        "return_count": "bigint",
        "removed_count": "bigint",
        "rounds": "int",
        "mean_return": "double",
        "daily_volatility": "double",
    }
    series = collect_daily_series(returns, "log_return", min_length=2)
    return fit_per_symbol(
        series, partial(_sigma_clip, deviations=deviations), result_schema
    ).select("symbol", *result_schema)


def _evaluate_garch_grid(
    squares: np.ndarray, beta_coords: np.ndarray, alpha_coords: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the log-likelihood, alpha, beta and next-day variance on a grid over the unit square.

    The square maps onto all feasible (beta, alpha), sampled more densely near the boundaries, where peaks are narrow.
    For a given beta the variance is linear in alpha, so the recursion runs once per beta.
    """
    betas = MAX_PERSISTENCE * np.sin(beta_coords * np.pi / 2) ** 2
    alphas = np.outer(MAX_PERSISTENCE - betas, np.sin(alpha_coords * np.pi / 2) ** 2)
    long_run_variance = squares.mean()
    decayed_shocks = np.zeros((len(squares) + 1, len(betas)))
    for day, shock in enumerate(squares - long_run_variance):
        decayed_shocks[day + 1] = shock + betas * decayed_shocks[day]
    variances = long_run_variance + decayed_shocks[:, :, None] * alphas
    losses = (
        np.log(2 * np.pi * variances[:-1]) + squares[:, None, None] / variances[:-1]
    )
    return (
        -0.5 * losses.sum(axis=0),
        alphas,
        np.broadcast_to(betas[:, None], alphas.shape),
        variances[-1],
    )


def _find_top_local_maxima(surface: np.ndarray) -> np.ndarray:
    """Return the grid indices of the highest local maxima. Equal maxima, such as a plateau, count once."""
    neighbourhoods = np.lib.stride_tricks.sliding_window_view(
        np.pad(surface, 1, mode="edge"), (3, 3)
    )
    is_peak = surface >= neighbourhoods.max(axis=(2, 3))
    _, unique_indices = np.unique(-surface[is_peak], return_index=True)
    return np.argwhere(is_peak)[unique_indices[:PEAKS_REFINED]]


def _fit_garch(returns: np.ndarray) -> tuple:
    """Run a coarse grid search and refine the top peaks, since bad ticks make the likelihood multimodal."""
    squares = returns**2
    grid = np.linspace(0, 1, GRID_POINTS)
    fits = []
    for peak in _find_top_local_maxima(_evaluate_garch_grid(squares, grid, grid)[0]):
        centre, radius = grid[peak], 2 * grid[1]
        for _ in range(REFINEMENT_STEPS):
            beta_coords, alpha_coords = np.clip(
                centre[:, None] + np.linspace(-radius, radius, 9), 0, 1
            )
            surfaces = _evaluate_garch_grid(squares, beta_coords, alpha_coords)
            best_index = np.unravel_index(surfaces[0].argmax(), surfaces[0].shape)
            centre = np.array([beta_coords[best_index[0]], alpha_coords[best_index[1]]])
            radius = radius / 3
        fits.append(tuple(surface[best_index] for surface in surfaces))
    log_likelihood, alpha, beta, next_variance = max(fits)
    return (
        len(returns),
        squares.mean(),
        alpha,
        beta,
        log_likelihood,
        np.sqrt(next_variance),
    )


def fit_garch(returns: DataFrame, min_returns: int = 50) -> DataFrame:
    """Fit GARCH(1,1) with variance targeting for each symbol and forecast the next day's volatility."""
    result_schema = {"return_count": "bigint"} | dict.fromkeys(
        ("long_run_variance", "alpha", "beta", "log_likelihood", "next_volatility"),
        "double",
    )
    series = collect_daily_series(returns, "log_return", min_returns).filter(
        F.exists("values", lambda value: value != 0)
    )
    return fit_per_symbol(series, _fit_garch, result_schema).select(
        "symbol", *result_schema
    )
