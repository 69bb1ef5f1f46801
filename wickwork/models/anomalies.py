"""Anomaly scoring for candles that pass validation but may still be bad data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import first_reason, has_valid_measures
from wickwork.functions.times import epoch_micros, interval_to_micros
from wickwork.operators.joins import lookup_join
from wickwork.operators.ordering import latest_rows, with_previous
from wickwork.schemas import BASE_INTERVAL, MEASURES, PRICES
from wickwork.sources.scratch import pin

# Real candles are fat-tailed and occasionally reach ten standard deviations; bad data scores far higher.
ANOMALY_THRESHOLD = 20.0
QUANTILE_ACCURACY = 1000
SCORED_COLUMNS = (*PRICES, "volume", "num_trades")

# Interdecile range (10th to 90th percentile) of a normal distribution, in standard deviations.
DECILE_SPAN = 2.563

# Standard deviation floor per feature, so that a pegged or inactive symbol's first tick is not flagged.
MIN_DEVIATIONS = {
    "move": 1e-4,
    "range": 1e-4,
    "spike": 1e-4,
    "volume": 0.1,
    "trades": 0.1,
    "trade_size": 0.1,
}


def _bounded_relative_difference(left: Column, right: Column) -> Column:
    """Return the difference of two prices relative to their mean. The result is bounded and handles zero prices."""
    return F.when(left == right, 0.0).otherwise(
        F.try_divide(left - right, left / 2 + right / 2)
    )


def _extract_features(candles: DataFrame, step_us: int) -> DataFrame:
    """Compute the anomaly features of each candle. Candles without trades are normal and get null volume features.

    A spike is far from both neighbours, while a real move stays close to the next candle. Price changes
    scale with the square root of time, so the distance to a neighbour across a gap is scaled down accordingly.
    Neighbours are the symbol's adjacent candles in time, grid-aligned or not. Its first and last have only one.
    """
    time_us, close = F.col("at"), F.col("close")

    def scaled_distance(neighbour: str) -> Column:
        steps = F.greatest(
            F.abs(time_us - F.col(f"{neighbour}.at")) / step_us, F.lit(1.0)
        )
        return F.abs(
            _bounded_relative_difference(close, F.col(f"{neighbour}.close"))
        ) / F.sqrt(steps)

    open_time_us = epoch_micros(F.col("open_time"))
    with_neighbours = candles.withColumns(
        {"at": open_time_us, "backwards": -open_time_us}
    )
    for order_col, neighbour in (("at", "before"), ("backwards", "after")):
        with_neighbours = with_previous(
            pin(with_neighbours), ["symbol"], [order_col], ["at", "close"]
        )
        with_neighbours = with_neighbours.withColumnRenamed("previous", neighbour)
    return with_neighbours.select(
        "row_id",
        "symbol",
        "open_time",
        _bounded_relative_difference(close, F.col("open")).alias("move"),
        _bounded_relative_difference(F.col("high"), F.col("low")).alias("range"),
        F.least(scaled_distance("before"), scaled_distance("after")).alias("spike"),
        F.log("volume").alias("volume"),
        F.log("num_trades").alias("trades"),
        (F.log("volume") - F.log("num_trades")).alias("trade_size"),
    )


def score_anomalies(
    panel: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    interval: str = BASE_INTERVAL,
) -> DataFrame:
    """Score the latest version of each candle, if valid, against its symbol's baseline.

    The features are price move, range, spike relative to neighbouring candles, volume, trade count and
    trade size. ``score`` is the largest absolute robust z-score among them: the distance from the symbol's
    median, in standard deviations estimated from deciles so that the anomalies do not inflate them.
    """
    valid_candles = latest_rows(
        panel, ["symbol", "open_time"], ["row_id"], MEASURES
    ).filter(has_valid_measures())
    features = pin(
        _extract_features(
            valid_candles.select("row_id", "symbol", "open_time", *SCORED_COLUMNS),
            interval_to_micros(interval),
        )
    )
    baseline_aggs = []
    for name, min_stddev in MIN_DEVIATIONS.items():
        deciles = F.percentile_approx(name, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
        stddev = F.greatest((deciles[2] - deciles[0]) / DECILE_SPAN, F.lit(min_stddev))
        baseline_aggs += [
            deciles[1].alias(f"{name}_median"),
            stddev.alias(f"{name}_deviation"),
        ]
    z_scores = {
        name: F.abs(F.col(name) - F.col(f"{name}_median")) / F.col(f"{name}_deviation")
        for name in MIN_DEVIATIONS
    }
    score = F.greatest(*z_scores)
    return (
        lookup_join(
            features, pin(features.groupBy("symbol").agg(*baseline_aggs)), ["symbol"]
        )
        .withColumns(z_scores)
        .select(
            "row_id",
            "symbol",
            "open_time",
            score.alias("score"),
            first_reason({name: F.col(name) == score for name in z_scores}).alias(
                "oddest_trait"
            ),
            (score >= threshold).alias("is_anomaly"),
        )
    )
