"""Growth, volatility and downside risk queries over the archived 30-minute candles."""

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import intraday, returns, risk
from wickwork.operators.bars import get_daily_closes
from wickwork.plans import reports
from wickwork.queries.inputs import read_aligned_closes, read_daily_returns, read_panel
from wickwork.sources.scratch import new_scratch_path


def risk_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk report and return each symbol's growth, volatility and mean/min/max return on common dates."""
    return reports.analyse_risk(spark, data_dir, new_scratch_path(spark, "risk"))[
        "risk_summary"
    ]


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last finite close per symbol and day."""
    return get_daily_closes(read_panel(spark, data_dir))


def close_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect all symbols' closes for each common date. Use ``pivot_symbols`` for wide format."""
    return returns.collect_closes_by_date(read_aligned_closes(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase closes to 1.0 on the first common date so that growth is comparable across symbols."""
    return returns.price_index(read_aligned_closes(spark, data_dir))


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns between consecutive common dates."""
    return returns.log_returns(read_aligned_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility per symbol over a rolling window of 30 returns on common dates."""
    return risk.rolling_volatility(log_returns(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each symbol's returns on common dates, using 55 equal-width bins."""
    return risk.return_histogram(log_returns(spark, data_dir))


def compare_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by growth and by volatility over their common dates."""
    return risk.compare_assets(risk.risk_summary(read_aligned_closes(spark, data_dir)))


def risk_summary_own_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise growth and risk over each symbol's full history, so a new listing does not truncate other series."""
    return risk.risk_summary(daily_close(spark, data_dir)).drop(
        "first_close", "last_close"
    )


def alignment_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days dropped per symbol by date alignment and identify the symbols that cause the loss."""
    return returns.compute_alignment_loss(read_panel(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return risk.max_drawdown(daily_close(spark, data_dir))


def tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical value at risk (VaR) and expected shortfall at 95% and 99% confidence."""
    return risk.tail_risk(read_daily_returns(spark, data_dir))


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's breaches of a daily VaR threshold derived from its rolling volatility."""
    return risk.backtest_value_at_risk(read_daily_returns(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the equal-weighted market."""
    return risk.market_beta(read_daily_returns(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility from intraday 30-minute returns."""
    return intraday.realized_volatility(read_panel(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the tail quantiles and median of each symbol's candle returns."""
    return intraday.approx_return_quantiles(read_panel(spark, data_dir))
