"""Queries that fit statistical models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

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
from wickwork.plans.reports import read_reporting_view
from wickwork.queries.inputs import read_daily_returns, read_panel

FIRST_UNSEEN_DAY = date(2023, 10, 1)


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised, exponentially weighted volatility for every date with a return."""
    return volatility.ewma_volatility(read_daily_returns(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility after sigma clipping to remove outliers such as bad ticks."""
    return volatility.clipped_volatility(read_daily_returns(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast next-day volatility."""
    return volatility.fit_garch(read_daily_returns(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each daily return to a low- or high-volatility regime."""
    return regimes.volatility_regimes(read_daily_returns(spark, data_dir))


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top three peers by daily return correlation."""
    return correlation.find_correlated_peers(read_daily_returns(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of strongly correlated symbols to identify concentration risk."""
    return correlation.find_correlation_groups(read_daily_returns(spark, data_dir))


def leading_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the leading common factor in daily returns."""
    return factor.fit_leading_factor(read_daily_returns(spark, data_dir))


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next daily range from its trailing day, week and month."""
    return ranges.range_forecast(read_reporting_view(spark, data_dir))


def wide_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an unusually wide range for days from October 2023, training on earlier days."""
    return ranges.predict_wide_range_days(
        read_reporting_view(spark, data_dir), FIRST_UNSEEN_DAY
    )


def calendar_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weekday and season effects on intraday returns jointly across all symbols."""
    return calendar_effects.fit_calendar_effects(read_reporting_view(spark, data_dir))


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four risk profiles, ordered from least to most volatile."""
    return clusters.risk_profile_clusters(read_reporting_view(spark, data_dir))


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly score and type for each valid 30-minute candle, relative to its symbol."""
    return anomalies.score_anomalies(read_panel(spark, data_dir))
