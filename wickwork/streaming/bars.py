"""Daily bars and volatility from a stream of candles."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickwork.functions.numbers import is_finite
from wickwork.functions.prices import bar_ratios
from wickwork.functions.times import DAY_US, MAX_INTERVAL_US, epoch_micros, month_key
from wickwork.operators.bars import (
    aggregate_partial_bars,
    finalise_bars,
    finalise_closes,
    merge_partial_bars,
)
from wickwork.operators.panel import build_market_panel
from wickwork.operators.risk import VOLATILITY_WINDOW, current_volatility
from wickwork.schemas import BASE_INTERVAL, PRICES
from wickwork.session import run_concurrently
from wickwork.sources.scratch import pin
from wickwork.sources.table_set import TableSet, collect_partition_values
from wickwork.streaming.runner import build_exactly_once_writer

DAY_KEY = ("symbol", "d")
ALLOWED_LATENESS_DAYS = 7

# Spark does not prune columns through foreachBatch, so select these on the stream itself.
BAR_INPUT_COLUMNS = ("symbol", "open_time", "row_id", *PRICES)


def _merge_partial_bars(
    tables: TableSet, name: str, incoming_bars: DataFrame
) -> DataFrame:
    """Merge materialised partial bars into a table and return the rewritten monthly partitions."""
    month = month_key(F.col("d"))
    tables.declare(name, dict(incoming_bars.dtypes))
    existing_bars = tables.read(name, collect_partition_values(incoming_bars, month))
    return tables.replace_partitions(
        name,
        merge_partial_bars(existing_bars.unionByName(incoming_bars)),
        month,
        DAY_KEY,
    )


def keep_daily_bars(
    candles: DataFrame, location: str, interval: str = BASE_INTERVAL
) -> DataStreamWriter:
    """Incrementally update ``daily_bars``, accepting arbitrarily late candles.

    Uses no Spark state store. Each micro-batch is merged into ``partial_bars``, rewriting only the affected months.
    """

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        bars = finalise_bars(
            _merge_partial_bars(
                tables, "partial_bars", pin(aggregate_partial_bars(batch))
            )
        ).withColumns(bar_ratios())
        tables.replace_partitions("daily_bars", bars, month_key(F.col("d")), DAY_KEY)

    return build_exactly_once_writer(
        build_market_panel(candles, interval).select(*BAR_INPUT_COLUMNS),
        location,
        "daily_bars",
        process_batch,
    )


def _recompute_volatility(
    tables: TableSet, changed_bars: DataFrame, window: int
) -> DataFrame:
    """Recompute volatility for symbols with changed closes, reading only the history their windows require."""
    closes = finalise_closes(tables.read("priced_days"))
    if "current_volatility" not in tables:
        return pin(current_volatility(closes, window))
    earliest_changes = changed_bars.groupBy("symbol").agg(F.min("d").alias("d"))
    affected_symbols = earliest_changes.join(
        tables.read("current_volatility"), "symbol", "left"
    )
    has_full_window = F.col("return_count") == window
    lookback_start = F.when(has_full_window, F.col("window_start")).otherwise(
        F.least("d", "window_start")
    )
    start_date = F.date_from_unix_date(
        F.lit(affected_symbols.agg(F.unix_date(F.min(lookback_start))).first()[0])
    )

    close_history = closes.join(earliest_changes, "symbol", "left_semi")
    volatility = pin(
        current_volatility(close_history.filter(F.col("d") >= start_date), window)
    )
    if (
        volatility.filter(~has_full_window)
        .join(affected_symbols.filter(has_full_window), "symbol", "left_semi")
        .isEmpty()
    ):
        return volatility
    # A correction invalidated some returns, so use the full history to refill the window with older ones.
    return pin(current_volatility(close_history, window))


def keep_current_volatility(
    candles: DataFrame,
    location: str,
    window: int = VOLATILITY_WINDOW,
    interval: str = BASE_INTERVAL,
) -> DataStreamWriter:
    """Maintain one row per symbol in ``current_volatility``, computed from the partial bars in ``priced_days``."""

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        incoming_bars = pin(aggregate_partial_bars(batch))
        _merge_partial_bars(tables, "priced_days", incoming_bars)
        tables.upsert(
            "current_volatility",
            _recompute_volatility(tables, incoming_bars, window),
            ["symbol"],
        )

    valid_candles = build_market_panel(candles, interval).filter(is_finite("close"))
    return build_exactly_once_writer(
        valid_candles.select(*BAR_INPUT_COLUMNS),
        location,
        "current_volatility",
        process_batch,
    )


def seal_days(
    candles: DataFrame,
    location: str,
    wait_days: int = ALLOWED_LATENESS_DAYS,
    interval: str = BASE_INTERVAL,
) -> DataStreamWriter:
    """Append each finalised daily bar to ``sealed_bars`` exactly once, ``wait_days`` after its day ends.

    Time advances with the maximum ``fetched_at`` (ingestion time), while days use ``open_time`` (event time). A Spark
    watermark cannot span both and would silently drop late rows, so pending days are stored in ``open_days``
    and evicted once finalised. Rows that arrive after their day's deadline go to ``late_candles``.
    """
    deadline_us = (F.unix_date("d").cast("bigint") + 1 + wait_days) * DAY_US
    arrival_us = epoch_micros(F.col("fetched_at"))

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        previous_cutoff_us = tables.notes.get("clock_us", -MAX_INTERVAL_US)
        cutoff_us = tables.notes["clock_us"] = batch.agg(
            F.greatest(F.max(arrival_us), F.lit(previous_cutoff_us))
        ).first()[0]
        rows = build_market_panel(batch, interval).withColumn(
            "d", F.col("open_time").cast("date")
        )
        is_on_time = F.greatest(arrival_us, F.lit(previous_cutoff_us)) < deadline_us
        incoming_bars = aggregate_partial_bars(rows.filter(is_on_time))
        tables.declare("open_days", dict(incoming_bars.dtypes))
        merged_bars = pin(
            merge_partial_bars(tables.read("open_days").unionByName(incoming_bars))
        )
        run_concurrently(
            tables.spark,
            partial(
                tables.append,
                "sealed_bars",
                finalise_bars(merged_bars.filter(deadline_us <= cutoff_us)),
            ),
            partial(
                tables.replace, "open_days", merged_bars.filter(deadline_us > cutoff_us)
            ),
            partial(tables.append, "late_candles", rows.filter(~is_on_time)),
        )

    return build_exactly_once_writer(candles, location, "seal_days", process_batch)
