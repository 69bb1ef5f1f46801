"""Dashboard queries over the daily fact table."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import returns, seasonality, star
from wickwork.plans import reports
from wickwork.plans.reports import read_reporting_view
from wickwork.schemas import DAILY_KEY
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.tables import read_table


def trend_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the trend dashboard and return close and quote volume per date and symbol."""
    return reports.refresh_trend_dashboard(
        spark, data_dir, new_scratch_path(spark, "trends")
    )["trends"]


def seasonality_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the seasonality dashboard and report mean return and range per season and symbol, ranking seasons by range."""
    return reports.refresh_seasonality_dashboard(
        spark, data_dir, new_scratch_path(spark, "seasons")
    )["seasonal_risk_return"]


def daily_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily facts joined to the symbol, date and season dimensions, with intraday return and range."""
    return read_reporting_view(spark, data_dir, with_seasons=True)


def daily_facts_by_hour_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily facts for dates that have a ``dim_datetime`` row at or after 22:00."""
    daily_facts, dim_datetime = (
        read_table(spark, data_dir, name)
        for name in ("fact_ohlcv_daily", "dim_datetime")
    )
    filtered_facts = star.filter_days_by_hours(
        daily_facts, dim_datetime, first_hour=22, last_hour=23
    )
    return filtered_facts.select("daily_id", *DAILY_KEY, "close", "quote_asset_volume")


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple returns between each symbol's successive stored daily closes."""
    return returns.simple_returns(read_reporting_view(spark, data_dir))


def weekday_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and volatility of intraday returns per symbol and day of the week."""
    return seasonality.summarise_risk_and_return(
        read_reporting_view(spark, data_dir), "weekday"
    )


def monthly_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and volatility of intraday returns per symbol and month of the year."""
    return seasonality.summarise_risk_and_return(
        read_reporting_view(spark, data_dir), "month"
    )


def monthly_volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five symbols by quote volume per month and quote asset."""
    return star.monthly_volume_leaders(read_reporting_view(spark, data_dir))
