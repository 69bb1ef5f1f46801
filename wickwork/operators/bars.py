"""Aggregation of candles into longer-interval bars.

A *partial bar* holds a row count, a high, a low, and its ``opening`` and ``closing`` as structs of
(open_time, row_id, price). Partial bars can be merged in any order, so they work for both batch and streaming.
Prices that are null, NaN or infinite are skipped.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.calendar import season_name, weekday_name
from wickwork.functions.faults import has_valid_measures
from wickwork.functions.numbers import finite_or_null, is_finite, floor_to_multiple
from wickwork.functions.prices import bar_ratios
from wickwork.functions.times import (
    DAY_US,
    epoch_micros,
    from_epoch_micros,
    interval_to_micros,
)
from wickwork.operators.ordering import latest_rows
from wickwork.schemas import DAILY_VOLUMES, MEASURES, PRICES

# The time of day needs 37 bits, leaving this many in a long for the low bits of the row id.
ROW_ID_BITS = 26
FIRST_MONDAY_US = 4 * DAY_US


def _day() -> Column:
    return F.col("open_time").cast("date")


def _quote(price: str, col_fn: Callable[[str], Column] = F.col) -> Column:
    quote = F.struct(
        col_fn("open_time").alias("open_time"),
        col_fn("row_id").alias("row_id"),
        col_fn(price).alias("price"),
    )
    return F.when(is_finite(col_fn(price)), quote)


def aggregate_partial_bars(panel: DataFrame) -> DataFrame:
    """Pre-aggregate candles into a few partial bars per symbol and date ``d``.

    Ordering by the pair (open_time, row_id) would make Spark sort every candle. For rows whose ids share
    their high bits, the pair can be packed into one long, so this first pass is a plain hash aggregation.
    """
    time_of_day = F.pmod(epoch_micros(F.col("open_time")), F.lit(DAY_US))
    sort_key = F.shiftleft(time_of_day, ROW_ID_BITS) + F.col("row_id").bitwiseAND(
        2**ROW_ID_BITS - 1
    )
    keyed = panel.withColumn("place", sort_key).withColumns(
        {
            f"{price}_place": F.when(is_finite(price), F.col("place"))
            for price in ("open", "close")
        }
    )
    id_block = F.shiftright("row_id", ROW_ID_BITS).alias("id_block")
    return (
        keyed.groupBy("symbol", _day().alias("d"), id_block)
        .agg(
            F.count("*").alias("row_count"),
            _quote("open", lambda name: F.min_by(name, "open_place")).alias("opening"),
            F.max(finite_or_null(F.col("high"))).alias("high"),
            F.min(finite_or_null(F.col("low"))).alias("low"),
            _quote("close", lambda name: F.max_by(name, "close_place")).alias(
                "closing"
            ),
        )
        .drop("id_block")
    )


def merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars into one per symbol and date."""
    return partial_bars.groupBy("symbol", "d").agg(
        F.sum("row_count").alias("row_count"),
        F.min("opening").alias("opening"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("closing").alias("closing"),
    )


def finalise_bars(merged_bars: DataFrame) -> DataFrame:
    """Extract OHLC prices from merged daily bars, dropping days with any price missing."""
    bars = merged_bars.withColumns(
        {"open": F.col("opening.price"), "close": F.col("closing.price")}
    )
    return bars.select("symbol", "d", "row_count", *PRICES).dropna(subset=list(PRICES))


def finalise_closes(merged_bars: DataFrame) -> DataFrame:
    """Extract each merged daily bar's close and its source candle's open time, or nulls if it has no close."""
    return merged_bars.select(
        "symbol",
        "d",
        F.col("closing.price").alias("close"),
        F.col("closing.open_time").alias("close_open_time"),
    )


def get_observed_days(panel: DataFrame) -> DataFrame:
    """Return one row per symbol and date that has a candle, with its last finite close or null."""
    return finalise_closes(merge_partial_bars(aggregate_partial_bars(panel)))


def get_daily_closes(panel: DataFrame) -> DataFrame:
    """Return the last finite close for each symbol and date that has one."""
    return get_observed_days(panel.filter(is_finite("close")))


def daily_bars(panel: DataFrame) -> DataFrame:
    """Build daily bars with intraday return, daily range, month, weekday and season."""
    day = F.col("d")
    labels = {
        "month": F.month(day),
        "weekday": weekday_name(F.weekday(day)),
        "season": season_name(F.month(day)),
    }
    return (
        finalise_bars(merge_partial_bars(aggregate_partial_bars(panel)))
        .drop("row_count")
        .withColumns(bar_ratios() | labels)
    )


def _roll_up(
    bars: DataFrame, interval_us: Column | int, *group_columns: str
) -> DataFrame:
    start = (
        floor_to_multiple(F.col("at") - FIRST_MONDAY_US, interval_us) + FIRST_MONDAY_US
    )
    return (
        bars.groupBy("symbol", *group_columns, start.alias("start"))
        .agg(
            F.sum("candle_count").alias("candle_count"),
            F.min_by("open", "at").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "at").alias("close"),
            *[F.try_sum(name).alias(name) for name in (*DAILY_VOLUMES, "num_trades")],
        )
        .withColumnRenamed("start", "at")
    )


def resample(panel: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Resample to several intervals, using the latest version of each candle if that version is valid.

    Bars are aligned to midnight on a Monday. Candles are aggregated once, to the greatest common divisor
    of the intervals, and every interval is built from that much smaller table.
    """
    durations_us = {interval: interval_to_micros(interval) for interval in intervals}
    valid_candles = latest_rows(
        panel, ["symbol", "open_time"], ["row_id"], MEASURES
    ).filter(has_valid_measures())
    input_bars = valid_candles.withColumns(
        {"at": epoch_micros(F.col("open_time")), "candle_count": F.lit(1)}
    )
    base_bars = _roll_up(input_bars, math.gcd(*durations_us.values()))
    interval_rows = F.explode(
        F.create_map(*[F.lit(part) for entry in durations_us.items() for part in entry])
    )
    bars = _roll_up(
        base_bars.select("*", interval_rows.alias("bar_interval", "length")),
        F.col("length"),
        "bar_interval",
    )
    output_columns = {
        "at": from_epoch_micros(F.col("at")),
        "vwap": F.try_divide("quote_asset_volume", "volume"),
    }
    return bars.withColumns(output_columns).withColumnRenamed("at", "bar_start")
