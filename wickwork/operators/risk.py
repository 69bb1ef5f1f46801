"""Growth, volatility and loss metrics from daily closes and daily log returns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import integer_divide
from wickwork.functions.prices import DAYS_PER_YEAR, annualize_volatility
from wickwork.operators.ordering import descending_ranks
from wickwork.operators.returns import history, with_log_returns
from wickwork.session import run_concurrently
from wickwork.sources.scratch import pin

VOLATILITY_WINDOW = 30
HISTOGRAM_BINS = 55

# One-tailed z-score for 95% value at risk, assuming normally distributed returns with zero mean.
VAR_Z_SCORE = 1.645

ENDPOINT_COLUMNS = ("first_date", "first_close", "last_date", "last_close")
RISK_METRICS = (
    "ending_price_index",
    "return_count",
    "mean_daily_log_return",
    "daily_volatility",
    "annualized_volatility",
    "worst_daily_log_return",
    "best_daily_log_return",
)


def risk_summary(closes: DataFrame, days_per_year: int = DAYS_PER_YEAR) -> DataFrame:
    """Return one row per symbol with its ``ENDPOINT_COLUMNS`` and ``RISK_METRICS``."""
    return summarise_returns(with_log_returns(closes), days_per_year)


def summarise_returns(
    closes: DataFrame, days_per_year: int = DAYS_PER_YEAR
) -> DataFrame:
    """Compute :func:`risk_summary` for closes that already have a ``log_return`` column."""
    first_close = F.min_by("close", "d")
    last_close = F.max_by("close", "d")
    volatility = F.stddev_samp("log_return")
    return closes.groupBy("symbol").agg(
        F.min("d").alias("first_date"),
        first_close.alias("first_close"),
        F.max("d").alias("last_date"),
        last_close.alias("last_close"),
        F.try_divide(last_close, first_close).alias("ending_price_index"),
        F.count("log_return").alias("return_count"),
        F.avg("log_return").alias("mean_daily_log_return"),
        volatility.alias("daily_volatility"),
        annualize_volatility(volatility, days_per_year).alias("annualized_volatility"),
        F.min("log_return").alias("worst_daily_log_return"),
        F.max("log_return").alias("best_daily_log_return"),
    )


def compare_assets(summary: DataFrame) -> DataFrame:
    """Rank the symbols in a risk summary by growth and by volatility, with metrics formatted for a report."""
    growth = "ending_price_index"
    volatility = "daily_volatility"
    metrics = pin(summary.select("symbol", *ENDPOINT_COLUMNS, growth, volatility))
    growth_ranks, volatility_ranks = run_concurrently(
        summary.sparkSession,
        partial(descending_ranks, metrics, growth, "growth_rank"),
        partial(descending_ranks, metrics, volatility, "volatility_rank"),
    )

    def format_label(pattern: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.format_string(pattern, value))

    return (
        metrics.join(growth_ranks, growth, "left")
        .join(volatility_ranks, volatility, "left")
        .select(
            "symbol",
            *ENDPOINT_COLUMNS,
            "growth_rank",
            "volatility_rank",
            format_label("%.2fx", F.col(growth)).alias("growth_label"),
            format_label("%.2f%%", F.col(volatility) * 100).alias("volatility_label"),
        )
    )


def _trailing_stddev(window: int, skip: int = 0) -> Column:
    """Return the sample standard deviation of ``window`` returns ending ``skip`` rows back; null until the window is full."""
    frame = history().rowsBetween(1 - window - skip, -skip)
    return F.when(
        F.row_number().over(history()) >= window + skip,
        F.stddev_samp("log_return").over(frame),
    )


def rolling_volatility(
    returns: DataFrame,
    window: int = VOLATILITY_WINDOW,
    days_per_year: int = DAYS_PER_YEAR,
) -> DataFrame:
    """Compute annualized volatility over each symbol's trailing ``window`` returns, regardless of date gaps."""
    return returns.select(
        "symbol",
        "d",
        annualize_volatility(_trailing_stddev(window), days_per_year).alias(
            "volatility"
        ),
    )


def current_volatility(closes: DataFrame, window: int = VOLATILITY_WINDOW) -> DataFrame:
    """Return each symbol's latest close and the annualized volatility of its latest one-day returns.

    ``window_start`` is the date of the oldest close that the metrics depend on.
    """
    one_day_return = F.when(F.datediff("d", "previous_d") == 1, F.col("log_return"))
    recency_rank = F.count("log_return").over(
        Window.partitionBy("symbol").orderBy(F.desc("d"))
    )
    is_window_full = F.count("recent") == window
    window_start = F.min(F.when(F.isnotnull("recent"), F.col("previous_d")))
    return (
        with_log_returns(closes)
        .withColumn("log_return", one_day_return)
        .withColumn("recent", F.when(recency_rank <= window, F.col("log_return")))
        .groupBy("symbol")
        .agg(
            F.max("d").alias("last_date"),
            F.max_by("close", "d").alias("last_close"),
            F.count("recent").alias("return_count"),
            F.when(is_window_full, annualize_volatility(F.stddev_samp("recent"))).alias(
                "volatility"
            ),
            F.when(is_window_full, window_start)
            .otherwise(F.min("d"))
            .alias("window_start"),
        )
    )


def return_histogram(returns: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count each symbol's returns in equal-width bins over its own range, including empty bins.

    The last bin includes its upper edge. A zero-width range is padded by 0.5 on each side.
    """
    value = F.col("log_return")
    low = F.col("low")
    high = F.col("high")
    min_return, max_return = (
        agg_func(value).over(Window.partitionBy("symbol"))
        for agg_func in (F.min, F.max)
    )
    padding = F.when(min_return == max_return, 0.5).otherwise(0.0)

    def get_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(
            low + index * ((high - low) / bins)
        )

    # Floating-point division can be off by one bin at an edge, so check the estimate against the reported edges.
    estimated_bin = F.least(
        F.floor((value - low) / (high - low) * bins), F.lit(bins - 1)
    ).cast("int")
    reaches_next_edge = (estimated_bin + 1 < bins) & (
        value >= get_edge(estimated_bin + 1)
    )
    assigned_bin = (
        estimated_bin
        + (value >= get_edge(estimated_bin)).cast("int")
        + reaches_next_edge.cast("int")
    )
    counts = (
        returns.withColumns({"low": min_return - padding, "high": max_return + padding})
        .groupBy("symbol", "low", "high", assigned_bin.alias("bin"))
        .count()
        .groupBy("symbol", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    bin_number = F.col("bin")
    return counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        "symbol",
        "bin",
        get_edge(bin_number - 1).alias("lower_edge"),
        get_edge(bin_number).alias("upper_edge"),
        F.coalesce(F.try_element_at("counts", bin_number), F.lit(0)).alias(
            "return_count"
        ),
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown over its positive closes, with peak, trough and recovery dates.

    The recovery date is the first day after the trough on which the close reaches or exceeds the prior peak.
    """
    close = F.col("close")
    peak = F.col("peak")
    day = F.col("d")
    descending_window = Window.partitionBy("symbol").orderBy(day.desc())
    closes_with_peaks = (
        closes.filter(close > 0)
        .withColumns(
            {
                "peak": F.max(close).over(history()),
                "peak_date": F.min(F.struct(-close, day)).over(history())["d"],
            }
        )
        .withColumn(
            "recovery_date", F.min(F.when(close == peak, day)).over(descending_window)
        )
    )
    drawdown = 1 - close / peak
    dates = F.struct("peak_date", day.alias("trough_date"), "recovery_date")
    max_drawdowns = closes_with_peaks.groupBy("symbol").agg(
        F.max(drawdown).alias("max_drawdown"),
        F.min_by(dates, F.when(drawdown > 0, F.struct(-drawdown, day))).alias("dates"),
    )
    return max_drawdowns.select("symbol", "max_drawdown", "dates.*")


def tail_risk(
    returns: DataFrame, confidence_levels: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute historical value at risk and expected shortfall, as positive losses, without interpolation."""
    worst_first = Window.partitionBy("symbol").orderBy("log_return")
    ranked = returns.withColumns(
        {
            "place": F.row_number().over(worst_first),
            "return_count": F.count("*").over(Window.partitionBy("symbol")),
        }
    )
    tail_size = integer_divide(
        F.col("return_count") * (100 - F.col("confidence")) + 99, 100
    )
    return (
        ranked.withColumn("confidence", F.explode(F.lit(list(confidence_levels))))
        .filter(F.col("place") <= tail_size)
        .groupBy("symbol", "confidence", "return_count")
        .agg(
            F.count("*").alias("tail_count"),
            (0 - F.max("log_return")).alias("value_at_risk"),
            (0 - F.least(F.avg("log_return"), F.max("log_return"))).alias(
                "expected_shortfall"
            ),
        )
    )


def backtest_value_at_risk(
    returns: DataFrame, window: int = VOLATILITY_WINDOW, deviations: float = VAR_Z_SCORE
) -> DataFrame:
    """Count VaR breaches and the longest breach streak, estimating VaR from the preceding ``window`` returns."""
    breach = F.col("breach")
    row_number = F.col("place")
    tested = returns.withColumns(
        {
            "breach": F.col("log_return")
            < -deviations * _trailing_stddev(window, skip=1),
            "place": F.row_number().over(history()) - window,
        }
    ).filter(row_number > 0)
    last_non_breach_row = F.max(F.when(breach, 0).otherwise(row_number)).over(history())
    return (
        tested.withColumn("run", row_number - last_non_breach_row)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tested_days"),
            F.count_if(breach).alias("breaches"),
            (F.count_if(breach) / F.count("*")).alias("breach_rate"),
            F.max("run").cast("bigint").alias("longest_breach_run"),
            F.max(F.when(breach, F.col("d"))).alias("last_breach_date"),
        )
    )


def market_beta(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Regress each symbol's returns on the equal-weighted market return, which is broadcast as one row per date."""
    returns = pin(returns)
    asset_return = F.col("log_return")
    market_return = F.col("market_return")
    market_by_date = returns.groupBy("d").agg(
        F.avg(asset_return).alias("market_return")
    )
    market_varies, asset_varies = (
        F.min(column) < F.max(column) for column in (market_return, asset_return)
    )
    covariance = F.covar_pop(asset_return, market_return)
    beta = F.when(market_varies, F.try_divide(covariance, F.var_pop(market_return)))
    correlation = F.try_divide(
        covariance, F.stddev_pop(asset_return) * F.stddev_pop(market_return)
    )
    return (
        returns.join(F.broadcast(market_by_date), "d")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            beta.alias("beta"),
            (F.avg(asset_return) - beta * F.avg(market_return)).alias("alpha"),
            F.when(market_varies & asset_varies, correlation).alias("correlation"),
        )
        .filter(F.col("return_count") >= min_returns)
    )
