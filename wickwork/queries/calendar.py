"""Seasonal, weekday and hourly queries over the archive's 30-minute candles."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import intraday, seasonality
from wickwork.operators.bars import daily_bars
from wickwork.plans import reports
from wickwork.queries.inputs import read_panel
from wickwork.sources.scratch import new_scratch_path


def seasonal_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar report and return the mean intraday return and range per symbol and season."""
    return reports.analyse_seasons(
        spark, data_dir, new_scratch_path(spark, "calendar")
    )["seasons"]


def daily_bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars with intraday return, range and calendar attributes."""
    return daily_bars(read_panel(spark, data_dir))


def weekday_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean intraday return, Monday to Sunday. Use ``pivot_symbols`` for wide format."""
    return seasonality.summarise_weekday_returns(daily_bar_metrics(spark, data_dir))


def calendar_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's highest-return weekday, widest-range season and seasons with a negative mean return."""
    return seasonality.calendar_extremes(daily_bar_metrics(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and volatility of hourly returns per symbol and hour of the day."""
    return intraday.hour_of_day_profile(read_panel(spark, data_dir))
