"""Test the models against brute-force solutions or synthetic series with known ground truth."""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import (
    FIRST_DAY,
    HALF_HOUR,
    at,
    make_daily_series_df,
    candle,
    flat_prices,
    make_df,
    to_sorted_tuples,
)
from tests.comparing import assert_same_table, run_sql
from wickwork.functions.calendar import SEASONS
from wickwork.models import (
    anomalies,
    calendar_effects,
    clusters,
    correlation,
    factor,
    ranges,
    regimes,
    volatility,
)
from wickwork.queries import models, models_sql
from wickwork.queries.inputs import read_daily_returns

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "sf0.01"])


def load_returns(data_dir: str) -> pd.DataFrame:
    returns = run_sql(data_dir, models_sql.RETURNS_IN_DATE_ORDER).to_pandas()
    return returns.pivot(index="d", columns="symbol", values="r")


def load_bars(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, models_sql.STORED_BARS_IN_DATE_ORDER).to_pandas()


def make_bars_df(spark, column: str, series: dict):
    return make_daily_series_df(spark, column, series).withColumn("open", F.lit(1.0))


def garch_likelihood(returns: np.ndarray, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance = long_run_variance + 0 * alpha
    log_likelihood = 0
    for value in returns:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(2 * np.pi * variance) + value**2 / variance
        )
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * value**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def assert_optimal_garch_fits(fits_df, series: dict) -> None:
    grid = np.concatenate(
        [
            np.linspace(0, 1, 101),
            np.geomspace(1e-5, 0.01, 15),
            1 - np.geomspace(1e-5, 0.01, 15),
        ]
    )
    persistence, alpha_share = np.meshgrid(0.99 * grid, grid)
    fits_by_symbol = {row.symbol: row for row in fits_df.collect()}
    assert set(fits_by_symbol) == {
        symbol
        for symbol, returns in series.items()
        if len(returns) >= 50 and returns.any()
    }
    for symbol, fit in fits_by_symbol.items():
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.99
        expected = garch_likelihood(series[symbol], fit.alpha, fit.beta)
        assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(expected)
        grid_max = garch_likelihood(
            series[symbol], persistence * alpha_share, persistence * (1 - alpha_share)
        )[0].max()
        assert fit.log_likelihood >= grid_max - 0.05


@parametrize_datasets
def test_garch_fits_reach_grid_search_optimum(spark, data_dirs, data):
    series = {
        symbol: values.dropna().to_numpy()
        for symbol, values in load_returns(data_dirs[data]).items()
    }
    assert_optimal_garch_fits(
        models.garch_volatility_fit(spark, data_dirs[data]), series
    )


def test_garch_fits_handle_bad_ticks_and_zero_return_periods(spark):
    rng = np.random.default_rng(7)
    series = {"short": np.ones(49), "idle": np.zeros(60), "steady": np.full(60, 0.01)}
    for index in range(40):
        values = rng.standard_t(3, rng.integers(50, 400)) * 0.01
        for day in rng.integers(0, len(values) - 1, index % 4):
            values[day : day + 2] = np.array([1, -1 * (index % 3 > 0)]) * rng.uniform(
                0.2, 9
            )
        values[10 : 10 + 8 * (index % 5)] = 0
        series[f"wild{index}"] = values
    assert_optimal_garch_fits(
        volatility.fit_garch(make_daily_series_df(spark, "log_return", series)), series
    )


@parametrize_datasets
def test_correlation_peers_and_groups_match_all_pairs_with_small_blocks(
    spark, data_dirs, data
):
    returns = read_daily_returns(spark, data_dirs[data])
    peers = correlation.find_correlated_peers(returns, block_symbols=2)
    assert_same_table(
        peers.toArrow(), run_sql(data_dirs[data], models_sql.CORRELATED_PEERS)
    )
    groups = correlation.find_correlation_groups(returns, block_symbols=3)
    assert_same_table(
        groups.toArrow(), run_sql(data_dirs[data], models_sql.CORRELATION_GROUPS)
    )


def test_series_constant_on_overlapping_dates_has_no_correlation(spark):
    noise = np.random.default_rng(8).normal(size=40)
    series = {
        "moving": noise,
        "still": [0.1] * 40 + [9.0],
        "faint": [*(0.1 + noise * 1e-9), None, 9.0],
    }
    peers = correlation.find_correlated_peers(
        make_daily_series_df(spark, "log_return", series)
    )
    assert to_sorted_tuples(peers, "symbol", "peer", "correlation") == [
        ("faint", "moving", pytest.approx(1)),
        ("moving", "faint", pytest.approx(1)),
    ]


@pytest.mark.parametrize(
    ("data", "block_width"), [("awkward", 64), ("sf0.01", 1000), ("sf0.01", 4)]
)
def test_leading_factor_matches_top_eigenvector(spark, data_dirs, data, block_width):
    returns = load_returns(data_dirs[data])
    returns = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    z_scores = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    loadings = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    actual = factor.fit_leading_factor(
        read_daily_returns(spark, data_dirs[data]), block_width=block_width
    ).collect()
    assert {row.symbol: row.loading for row in actual} == pytest.approx(
        dict(zip(returns.columns, loadings)), abs=1e-9
    )
    assert [row.explained_share for row in actual] == pytest.approx(
        [eigenvalues[-1] / eigenvalues.sum()] * len(actual)
    )


@parametrize_datasets
def test_range_forecasts_solve_normal_equations(spark, data_dirs, data):
    expected = {}
    for symbol, daily_ranges in load_bars(data_dirs[data]).groupby("symbol")[
        "daily_range"
    ]:
        if len(daily_ranges) < 60:
            continue
        features = np.column_stack(
            [
                daily_ranges * 0 + 1,
                *(daily_ranges.rolling(window).mean() for window in (1, 7, 30)),
            ]
        )[29:]
        x_train = features[:-1]
        y_train = daily_ranges.to_numpy()[30:]
        expected[symbol] = (len(y_train), *[None] * 6)
        if daily_ranges.nunique() > 1:
            weights = np.linalg.solve(x_train.T @ x_train, x_train.T @ y_train)
            fit_values = [
                *weights,
                np.sqrt(np.mean((x_train @ weights - y_train) ** 2)),
                features[-1] @ weights,
            ]
            expected[symbol] = pytest.approx((len(y_train), *fit_values), rel=1e-6)
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(models.range_forecast(spark, data_dirs[data]))
    } == expected


@parametrize_datasets
def test_calendar_effects_match_regression_with_symbol_dummies(spark, data_dirs, data):
    bars = load_bars(data_dirs[data])
    days = pd.to_datetime(bars["d"]).dt
    bars = bars.assign(
        weekday=days.day_name(),
        season=[SEASONS[month % 12 // 3] for month in days.month],
    )
    design = pd.get_dummies(bars[["symbol", "weekday", "season"]], dtype=float)
    weights = pd.Series(
        np.linalg.lstsq(design, bars["intraday_return"], rcond=None)[0], design.columns
    )
    expected = {}
    for name in ("weekday", "season"):
        effects = weights.filter(regex=f"^{name}_")
        for column, effect in (effects - effects.mean()).items():
            expected[tuple(column.split("_"))] = pytest.approx(
                (design[column].sum(), effect), abs=1e-10
            )
    assert {
        row[:2]: row[2:]
        for row in to_sorted_tuples(
            models.calendar_effects_model(spark, data_dirs[data])
        )
    } == expected


def test_calendar_effects_are_null_when_season_and_symbol_are_collinear(spark):
    series = {
        "winter only": np.arange(14),
        "summer only": [None] * 180 + list(range(14)),
    }
    effects = calendar_effects.fit_calendar_effects(
        make_bars_df(spark, "intraday_return", series)
    )
    assert to_sorted_tuples(effects, "effect") == [(None,)] * 9
    single_day_effects = calendar_effects.fit_calendar_effects(
        make_bars_df(spark, "intraday_return", {"one day": [0.5]})
    )
    assert to_sorted_tuples(single_day_effects) == [
        ("season", "Winter", 1, 0.0),
        ("weekday", "Monday", 1, 0.0),
    ]


def best_clustering_cost(points: np.ndarray) -> float:
    """Return the lowest k-means inertia, by exhaustive search for small inputs or 300 random restarts otherwise."""

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    if len(points) <= 7:
        return min(
            compute_inertia(np.array(labels))
            for labels in product(range(4), repeat=len(points))
        )
    rng, inertias = np.random.default_rng(9), []
    for _ in range(300):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(compute_inertia(labels))
    return min(inertias)


@pytest.mark.parametrize("data", ["awkward", "sf0.01", "sf0.1"])
def test_risk_clusters_are_converged_near_optimal_and_ordered_by_volatility(
    spark, data_dirs, data
):
    by_symbol = (
        load_bars(data_dirs[data])
        .groupby("symbol")
        .filter(lambda group: len(group) >= 30)
        .groupby("symbol")
    )
    profiles = by_symbol.agg(
        {"intraday_return": ["mean", "std"], "daily_range": "mean"}
    )
    actual = (
        models.risk_profile_clusters(spark, data_dirs[data])
        .toArrow()
        .to_pandas()
        .set_index("symbol")
        .sort_index()
    )
    np.testing.assert_allclose(actual[list(clusters.FEATURES)], profiles, atol=1e-12)

    points = ((profiles - profiles.mean()) / profiles.std()).to_numpy()
    labels = actual["cluster_id"].to_numpy() - 1
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
    assert ((points - centroids[labels]) ** 2).sum() <= 1.2 * best_clustering_cost(
        points
    )
    assert (
        actual.groupby("cluster_id")["return_volatility"].mean().is_monotonic_increasing
    )


def test_few_distinct_profiles_each_get_a_cluster(spark):
    series = {
        "wild": [0.5, -0.5] * 15,
        "calm": [0.25, -0.25] * 15,
        "calm twin": [0.25, -0.25] * 15,
        "new": [0.1],
    }
    bars = make_bars_df(spark, "intraday_return", series).withColumn(
        "daily_range", F.lit(0.1)
    )
    actual = to_sorted_tuples(
        clusters.risk_profile_clusters(bars), "symbol", "cluster_id"
    )
    assert actual == [("calm", 1), ("calm twin", 1), ("wild", 2)]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_wide_day_classifier_reaches_baseline_auc_on_holdout(spark, data_dirs):
    bars = load_bars(data_dirs["sf0.1"])
    lagged_ranges = (
        bars.groupby("symbol")["daily_range"].shift().groupby(bars["symbol"])
    )
    weekly_mean, monthly_mean = (
        lagged_ranges.rolling(window).mean().droplevel(0) for window in (7, 30)
    )
    bars = bars.assign(
        rule=weekly_mean / monthly_mean, truth=bars["daily_range"] > monthly_mean
    )
    holdout = bars[(monthly_mean > 0) & (bars["d"] >= models.FIRST_UNSEEN_DAY)]
    predictions = (
        models.wide_day_classifier(spark, data_dirs["sf0.1"]).toArrow().to_pandas()
    )
    joined = holdout.merge(predictions, on=["symbol", "d"])
    assert len(joined) == len(holdout) == len(predictions) > 1000
    assert (joined["is_wide"] == joined["truth"]).all() and joined[
        "probability"
    ].between(0, 1).all()
    assert (
        roc_auc(joined["probability"], joined["truth"])
        >= roc_auc(joined["rule"], joined["truth"]) - 0.01
    )


def test_wide_day_classifier_has_no_lookahead_bias(spark):
    daily_ranges = np.random.default_rng(10).uniform(0.01, 0.05, 200)

    def predict(series: np.ndarray, cutoff_days: int) -> list[float]:
        bars = make_bars_df(spark, "daily_range", {"abc": series})
        predictions = ranges.predict_wide_range_days(
            bars, FIRST_DAY + timedelta(cutoff_days)
        )
        return [
            probability
            for _, probability in to_sorted_tuples(predictions, "d", "probability")
        ]

    baseline = predict(daily_ranges, 150)
    perturbed = predict(
        np.concatenate([daily_ranges[:160], daily_ranges[160:] * 9]), 150
    )
    assert perturbed[:11] == pytest.approx(baseline[:11]) and perturbed[
        11
    ] != pytest.approx(baseline[11])
    assert set(predict(daily_ranges, 31)) == {0.5}


def test_regimes_recover_high_volatility_periods_despite_bad_tick(spark):
    is_high_volatility = np.arange(600) // 60 % 3 == 1
    clean_returns = np.random.default_rng(11).normal(size=600) * np.where(
        is_high_volatility, 0.04, 0.01
    )
    bad_tick_returns = np.concatenate(
        [clean_returns[:20], [6.9, -6.9], clean_returns[22:]]
    )
    series = {
        "clean": clean_returns,
        "ticked": bad_tick_returns,
        "pegged": np.zeros(40),
        "new": [0.1],
        "mostly idle": [0] * 50 + [0.1],
    }
    series["even"] = clean_returns[~is_high_volatility]
    actual = (
        regimes.volatility_regimes(make_daily_series_df(spark, "log_return", series))
        .toArrow()
        .to_pandas()
    )
    by_symbol = dict(list(actual.sort_values("d").groupby("symbol")))
    assert {symbol: len(rows) for symbol, rows in by_symbol.items()} == {
        name: len(rows) for name, rows in series.items()
    }
    assert (
        actual["stormy_probability"].between(0, 1).all() and actual["converged"].all()
    )
    for symbol in ("clean", "ticked"):
        assert (
            (by_symbol[symbol]["regime"] == "stormy") == is_high_volatility
        ).mean() > 0.93
        regime_volatility = (
            by_symbol[symbol].groupby("regime")["regime_volatility"].mean()
        )
        assert regime_volatility.to_dict() == pytest.approx(
            {"calm": 0.01, "stormy": 0.04}, rel=0.25
        )
    assert all(
        set(by_symbol[symbol]["regime"]) == {"calm"}
        for symbol in ("pegged", "new", "even")
    )


def test_regime_fit_is_batch_independent_and_reports_non_convergence(monkeypatch):
    rng = np.random.default_rng(13)
    batch = [
        rng.normal(size=size) * np.where(np.arange(size) // 30 % 2, 0.04, 0.01)
        for size in (90, 400, 2)
    ]
    for returns, batched_fit in zip(batch, regimes._fit_regimes(batch)):
        (single_fit,) = regimes._fit_regimes([returns])
        np.testing.assert_allclose(
            np.hstack(single_fit), np.hstack(batched_fit), atol=1e-9
        )
    monkeypatch.setattr(regimes, "MAX_ITERATIONS", 1)
    assert [fit[-1] for fit in regimes._fit_regimes([batch[0], np.zeros(5)])] == [
        False,
        True,
    ]


def normal_candles() -> list[dict]:
    rng, rows = np.random.default_rng(12), []
    for slot in range(600):
        open_price, close = 100 * np.exp(rng.normal(0, 0.002, 2))
        prices = {
            "open": open_price,
            "close": close,
            "high": max(open_price, close) + 0.1,
            "low": min(open_price, close) - 0.1,
        }
        trade_stats = {
            "volume": rng.lognormal(3, 0.3),
            "num_trades": int(rng.integers(20, 60)),
        }
        rows.append(
            candle(at("2024-01-01") + slot * HALF_HOUR, **prices, **trade_stats)
        )
    return rows


def test_spikes_at_week_boundary_or_off_grid_do_not_flag_other_candles(spark):
    times = [at("2024-01-04 00:30"), at("2024-01-09 00:37")]
    spikes = [
        candle(
            time, **flat_prices(1000), volume=20, num_trades=40, row_id=10**9 + time.day
        )
        for time in times
    ]
    scores = anomalies.score_anomalies(
        make_df(spark, "candles", normal_candles() + spikes)
    )
    assert to_sorted_tuples(
        scores.where("is_anomaly"), "open_time", "oddest_trait"
    ) == [(time, "spike") for time in times]


def test_only_injected_anomalies_are_flagged(spark):
    rows = normal_candles()
    injected = {
        50: flat_prices(1000),
        150: {"high": 150},
        250: {"volume": 1e9, "num_trades": 4000},
        350: flat_prices(0),
    }
    benign = {
        400: flat_prices(100) | {"volume": 0, "num_trades": 0},
        450: {"close": None},
        500: {"high": float("inf")},
    }
    for slot, overrides in (injected | benign).items():
        rows[slot] |= overrides
    scores = anomalies.score_anomalies(
        make_df(spark, "candles", [*rows, candle("2024-01-01", "lone")])
    ).collect()
    assert len(scores) == 599
    assert {row.row_id: row.oddest_trait for row in scores if row.is_anomaly} == {
        rows[slot]["row_id"]: feature
        for slot, feature in zip(injected, ["spike", "range", "volume", "spike"])
    }
