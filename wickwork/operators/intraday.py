"""Risk metrics computed from intraday returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import is_finite, floor_to_multiple
from wickwork.functions.prices import (
    annualize_volatility,
    intraday_return,
    log_return,
    simple_return,
)
from wickwork.functions.times import (
    DAY_US,
    HOUR_US,
    epoch_micros,
    from_epoch_micros,
    interval_to_micros,
)
from wickwork.operators.ordering import latest_rows
from wickwork.schemas import BASE_INTERVAL

# A quantile's rank error is at most the number of returns divided by this value.
QUANTILE_ACCURACY = 2000


def _pair_consecutive_closes(closes: DataFrame, step_us: int) -> DataFrame:
    """Pair each positive close at ``at`` with the close exactly one step earlier, as ``previous_close``.

    Only timestamps with the same phase (offset within the step) can be paired. Rows are partitioned by ``day``,
    symbol and phase, and a close needed by a later day is copied into that day's partition, so partition size
    is bounded by the number of steps in a day.
    """
    time_us = F.col("at")
    current_day = floor_to_multiple(time_us, DAY_US)
    next_step_day = floor_to_multiple(time_us + step_us, DAY_US)
    days = F.when(current_day == next_step_day, F.array(current_day)).otherwise(
        F.array(current_day, next_step_day)
    )
    phase_window = Window.partitionBy("day", "symbol", "phase").orderBy(time_us)
    return (
        closes.filter(is_finite("close") & (F.col("close") > 0))
        .select(
            "symbol",
            "at",
            "close",
            F.pmod(time_us, F.lit(step_us)).alias("phase"),
            F.explode(days).alias("day"),
        )
        .withColumns(
            {
                "previous_at": F.lag(time_us).over(phase_window),
                "previous_close": F.lag("close").over(phase_window),
            }
        )
        .filter(
            (F.col("day") == current_day) & (F.col("previous_at") == time_us - step_us)
        )
    )


def realized_volatility(panel: DataFrame, interval: str = BASE_INTERVAL) -> DataFrame:
    """Compute the square root of each day's sum of squared close-to-close log returns, excluding those across gaps."""
    candles = panel.withColumn("at", epoch_micros(F.col("open_time")))
    pairs = _pair_consecutive_closes(
        latest_rows(candles, ["symbol", "at"], ["row_id"], ["close"]),
        interval_to_micros(interval),
    )
    candle_return = log_return(F.col("previous_close"), F.col("close"))
    volatility = F.col("realized_volatility")
    return (
        pairs.groupBy("day", "symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.sqrt(F.sum(F.pow(candle_return, 2))).alias("realized_volatility"),
        )
        .select(
            "symbol",
            from_epoch_micros(F.col("day")).cast("date").alias("d"),
            "return_count",
            volatility,
            annualize_volatility(volatility).alias("annualized_volatility"),
        )
    )


def hour_of_day_profile(panel: DataFrame) -> DataFrame:
    """Compute the mean and volatility of hourly close-to-close returns per symbol and hour of day."""
    hour_start = floor_to_multiple(epoch_micros(F.col("open_time")), HOUR_US).alias(
        "at"
    )
    last_close = F.max_by("close", F.struct("open_time", "row_id")).alias("close")
    hourly_closes = (
        panel.filter(is_finite("close")).groupBy(hour_start, "symbol").agg(last_close)
    )
    pairs = _pair_consecutive_closes(hourly_closes, HOUR_US)
    hourly_return = simple_return(F.col("previous_close"), F.col("close"))
    return pairs.groupBy(
        "symbol", F.hour(from_epoch_micros(F.col("at"))).alias("hour")
    ).agg(
        F.count("*").alias("return_count"),
        F.avg(hourly_return).alias("mean_return"),
        F.stddev_samp(hourly_return).alias("return_volatility"),
    )


def approx_return_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of open-to-close candle returns per symbol, using sketches merged across tasks."""
    valid_candles = panel.filter(
        is_finite("open") & is_finite("close") & (F.least("open", "close") > 0)
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(intraday_return(), probabilities, QUANTILE_ACCURACY)
    estimate_rows = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("percentile", "estimate")
    return (
        valid_candles.groupBy("symbol")
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .select("symbol", "return_count", estimate_rows)
        .select("symbol", "percentile", "return_count", "estimate")
    )
