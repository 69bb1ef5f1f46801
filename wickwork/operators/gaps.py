"""Continuity checks for candle series: gaps, spacing, outages and completeness. Gaps are never filled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import integer_divide, floor_to_multiple
from wickwork.functions.slots import MASK_SLOTS, mask_bit, mask_origin, run_length
from wickwork.functions.times import (
    DAY_US,
    WEEK_US,
    epoch_micros,
    from_epoch_micros,
    interval_micros,
    micros_between,
    interval_to_micros,
)
from wickwork.operators.ordering import with_previous
from wickwork.schemas import BASE_INTERVAL, CANDLE_KEY, SERIES_KEY
from wickwork.sources.scratch import pin

GAP_COLUMNS = ("gap_start", "gap_end", "missing_candles")

# Each series is sorted in time buckets of this many steps. Buckets hold whole bitmasks, so no span crosses buckets.
BUCKET_STEPS = 16 * MASK_SLOTS


def _select_epoch_micros(candles: DataFrame, *columns: Column | str) -> DataFrame:
    return candles.filter(F.isnotnull("open_time")).select(
        *columns, epoch_micros(F.col("open_time")).alias("at")
    )


def compute_covered_spans(
    candles: DataFrame, series_key: Sequence[str], step_us: Column | int
) -> DataFrame:
    """Compress open times into gap-free spans (``from_us``, ``to_us``). Spans may overlap.

    Step-aligned timestamps are shuffled as bitmasks, and the rest as the minimum and maximum within their step. A
    series thus yields at most two spans per step of its time range, regardless of row count, and usually far fewer.
    """
    time_us = F.col("at")
    step = F.col("step_us")
    slot = F.col("slot")
    is_aligned = time_us % step == 0
    group_columns = [
        F.when(is_aligned, mask_origin(time_us, step)).alias("origin"),
        F.when(~is_aligned, floor_to_multiple(time_us, step)),
    ]
    aggregated = (
        _select_epoch_micros(
            candles, *series_key, F.lit(step_us).cast("bigint").alias("step_us")
        )
        .groupBy(*series_key, step, *group_columns)
        .agg(
            F.bit_or(mask_bit(time_us, step)).alias("mask"),
            F.min(time_us).alias("first"),
            F.max(time_us).alias("last"),
        )
    )
    slots = F.when(F.isnull("origin"), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.lit(MASK_SLOTS - 1))
    )
    length = run_length(F.col("mask"), slot)
    run_start = F.col("origin") + slot * step
    return (
        aggregated.withColumn("slot", F.explode(slots))
        .filter(F.isnull("origin") | length.isNotNull())
        .select(
            *series_key,
            F.coalesce(run_start, "first").alias("from_us"),
            F.coalesce(run_start + (length - 1) * step, "last").alias("to_us"),
        )
    )


def _gap_columns(
    gap_start: Column, gap_end: Column, step_us: Column | int
) -> list[Column]:
    values = (
        from_epoch_micros(gap_start),
        from_epoch_micros(gap_end),
        integer_divide(gap_end - gap_start, step_us) - 1,
    )
    return [value.alias(name) for name, value in zip(GAP_COLUMNS, values)]


def _find_gaps_after(
    spans: DataFrame, series_key: Sequence[str], prev_end: Column, step_us: Column | int
) -> DataFrame:
    start = F.col("from_us")
    return spans.filter(start - prev_end > step_us).select(
        *series_key, *_gap_columns(prev_end, start, step_us)
    )


def gaps_between_spans(starts: Column, ends: Column, step_us: int) -> Column:
    """Return the gaps between spans in time order, given arrays of their start and end times.

    Spans may overlap. With both arrays sorted, a gap occurs where a start is more than a step after the previous end.
    """

    def get_gap_before(start: Column, index: Column) -> Column:
        prev_end = F.get(ends, index - 1)
        return F.when(
            start - prev_end > step_us,
            F.struct(*_gap_columns(prev_end, start, step_us)),
        )

    return F.array_compact(F.transform(starts, get_gap_before))


def time_bucket_start(time_us: Column, step_us: Column | int) -> Column:
    """Return the index of the first step in the time bucket that contains a timestamp."""
    return floor_to_multiple(
        integer_divide(floor_to_multiple(time_us, step_us), step_us), BUCKET_STEPS
    )


def find_gaps(
    candles: DataFrame, series_key: Sequence[str], interval: str | None = None
) -> DataFrame:
    """Return one row per pair of consecutive open times in a series that are more than one step apart.

    The step is ``interval`` if given, otherwise each series' own ``bar_interval``, which must then be in
    ``series_key``. A series whose interval has no fixed duration produces no rows.
    """
    step = (
        interval_micros(F.col("bar_interval"))
        if interval is None
        else interval_to_micros(interval)
    )
    start, bucket = F.col("from_us"), F.col("stretch")
    bucket_window = Window.partitionBy(*series_key, bucket).orderBy(start)
    preceding_window, full_window = (
        bucket_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    spans = (
        compute_covered_spans(candles, series_key, step)
        .withColumn("stretch", time_bucket_start(start, step))
        .withColumns(
            {
                "covered_to": F.max("to_us").over(preceding_window),
                "stretch_end": F.max("to_us").over(full_window),
            }
        )
    )
    # Only each bucket's first span needs the previous bucket, so only those spans share a per-series partition.
    is_first_span = F.isnull("covered_to")
    prev_bucket_end = F.lag("stretch_end").over(
        Window.partitionBy(*series_key, F.when(~is_first_span, bucket)).orderBy(start)
    )
    linked_spans = spans.withColumn(
        "covered_to", F.coalesce("covered_to", prev_bucket_end)
    )
    return _find_gaps_after(linked_spans, series_key, F.col("covered_to"), step)


def compute_bucket_coverage(
    spans: DataFrame, series_key: Sequence[str], step_us: int
) -> DataFrame:
    """Return the sorted contiguous ``runs`` (at most one per step) and ``last_us`` per series and bucket (``stretch``).

    Spans that overlap or are at most one step apart form a run. Runs merge with later spans in the same way.
    """
    bucket_window = Window.partitionBy(*series_key, "stretch").orderBy(
        "from_us", "to_us"
    )
    prev_end = F.max("to_us").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.when(
        prev_end.isNull() | (F.col("from_us") - prev_end > step_us), F.col("from_us")
    )
    return (
        spans.withColumn("stretch", time_bucket_start(F.col("from_us"), step_us))
        .withColumn("fresh_start", new_run_start)
        .withColumn("run_start", F.max("fresh_start").over(bucket_window))
        .groupBy(*series_key, "stretch", F.col("run_start").alias("from_us"))
        .agg(F.max("to_us").alias("to_us"))
        .groupBy(*series_key, "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("from_us", "to_us"))).alias("runs"),
            F.max("to_us").alias("last_us"),
        )
    )


def find_gaps_in_buckets(
    coverage: DataFrame, series_key: Sequence[str], step_us: int
) -> DataFrame:
    """Find gaps ending in each :func:`compute_bucket_coverage` bucket, given ``before_us``, the last time before it."""
    run_index = F.col("run")
    runs = coverage.select("*", F.posexplode("runs.from_us").alias("run", "from_us"))
    return _find_gaps_after(
        runs,
        series_key,
        F.coalesce(F.get("runs", run_index - 1)["to_us"], "before_us"),
        step_us,
    )


def gap_warnings(gaps: DataFrame, label_column: str) -> DataFrame:
    """Add a readable ``warning`` to every gap, identifying the series by ``label_column``."""
    start = F.col("gap_start").cast("string")
    end = F.col("gap_end").cast("string")
    message = F.format_string(
        "%s has a gap from %s to %s (%d absent)",
        label_column,
        start,
        end,
        "missing_candles",
    )
    return gaps.withColumn("warning", message)


def unsupported_series(panel: DataFrame) -> DataFrame:
    """Return the series that cannot be checked for gaps because their interval has no fixed duration."""
    unsupported = panel.filter(interval_micros(F.col("bar_interval")).isNull())
    return unsupported.groupBy(*SERIES_KEY).agg(F.count("*").alias("row_count"))


def with_candle_spacing(panel: DataFrame) -> DataFrame:
    """Add the previous open time in each row's series and the time elapsed since it.

    Each week of a series is sorted separately, seeded with a boundary row holding the last open time before that week.
    """
    open_time = F.col("open_time")
    week_key = ["week", *SERIES_KEY]
    candles = panel.select(
        "row_id",
        *CANDLE_KEY,
        floor_to_multiple(epoch_micros(open_time), WEEK_US).alias("week"),
    )
    prev_week_last_open = F.lag(F.max(open_time)).over(
        Window.partitionBy(*SERIES_KEY).orderBy("week")
    )
    boundary_rows = pin(
        candles.groupBy(*week_key).agg(prev_week_last_open.alias("open_time"))
    )
    padded = candles.unionByName(boundary_rows, allowMissingColumns=True)
    prev_open_time = F.col("previous.open_time")
    return (
        with_previous(padded, week_key, ["open_time", "row_id"], ["open_time"])
        .filter(F.isnotnull("row_id"))
        .withColumns(
            {
                "previous_open_time": prev_open_time,
                "spacing_us": micros_between(prev_open_time, open_time),
            }
        )
        .select("row_id", *CANDLE_KEY, "previous_open_time", "spacing_us")
    )


def find_shared_outages(panel: DataFrame, interval: str = BASE_INTERVAL) -> DataFrame:
    """Find identical gaps across multiple symbols, with the number of symbols that traded both before and after."""
    outages = pin(
        find_gaps(panel, ["symbol"], interval)
        .groupBy(*GAP_COLUMNS)
        .agg(F.count("*").alias("symbol_count"))
        .filter("symbol_count > 1")
        .withColumn("day", F.col("gap_start").cast("date"))
    )
    spans_outage = (F.col("first_open") <= F.col("gap_start")) & (
        F.col("last_open") >= F.col("gap_end")
    )
    return (
        outages.join(_count_listings_by_day(panel, outages), "day")
        .filter(spans_outage)
        .groupBy(*GAP_COLUMNS, "symbol_count")
        .agg(F.sum("symbols").alias("active_symbols"))
    )


def _count_listings_by_day(panel: DataFrame, outages: DataFrame) -> DataFrame:
    """Count symbols by trading period for each day on which an outage starts.

    Periods are clipped to the start of that day and the latest end of its outages. Symbols that trade
    throughout then collapse into one row, which avoids comparing each outage with every symbol.
    """
    first_open = F.col("first_open")
    last_open = F.col("last_open")
    periods = (
        panel.groupBy("symbol")
        .agg(
            F.min("open_time").alias("first_open"),
            F.max("open_time").alias("last_open"),
        )
        .groupBy(first_open, last_open)
        .count()
    )
    latest_outage_ends = outages.groupBy("day").agg(F.max("gap_end").alias("reach"))
    return (
        periods.withColumn(
            "day",
            F.explode(F.sequence(first_open.cast("date"), last_open.cast("date"))),
        )
        .join(latest_outage_ends, "day")
        .groupBy(
            "day",
            F.greatest(first_open, F.col("day").cast("timestamp_ntz")).alias(
                "first_open"
            ),
            F.least(last_open, "reach").alias("last_open"),
        )
        .agg(F.sum("count").alias("symbols"))
    )


def _count_slots_per_day(panel: DataFrame, step: int) -> DataFrame:
    """Return the distinct count, minimum and maximum of step-aligned timestamps per symbol and day."""
    time_us = F.col("at")
    time_of_day = F.pmod(time_us, F.lit(DAY_US))
    return (
        _select_epoch_micros(
            panel, "symbol", F.col("open_time").cast("date").alias("d")
        )
        .filter(time_us % step == 0)
        .groupBy("symbol", "d", mask_origin(time_of_day, step))
        .agg(
            F.bit_or(mask_bit(time_of_day, step)).alias("mask"),
            F.min(time_us).alias("first"),
            F.max(time_us).alias("last"),
        )
        .groupBy("symbol", "d")
        .agg(
            F.sum(F.bit_count("mask")).alias("slots"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def compute_monthly_completeness(
    panel: DataFrame, interval: str = BASE_INTERVAL
) -> DataFrame:
    """Count expected, present and missing slots per symbol and month, from the symbol's first to its last candle."""
    step = interval_to_micros(interval)
    if DAY_US % step:
        raise ValueError(f"Candles of {interval} do not divide a day")
    symbol_window = Window.partitionBy("symbol").orderBy("held_month")
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observed_months = (
        _count_slots_per_day(panel, step)
        .groupBy("symbol", F.trunc("d", "month").alias("held_month"))
        .agg(
            F.sum("slots").alias("slots"),
            F.count_if(F.col("slots") == DAY_US // step).alias("full_days"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .withColumns(
            {
                "from_us": F.min("first").over(full_window),
                "until_us": F.max("last").over(full_window) + step,
                "months": F.round(
                    F.months_between(
                        F.lead("held_month").over(symbol_window), "held_month"
                    )
                ),
            }
        )
    )
    # Each observed month also generates rows for the empty months that follow it.
    month_offset = F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col("months").cast("int"), F.lit(1)) - 1)
    )
    month = F.add_months("held_month", F.col("months_on"))
    start, end = (
        epoch_micros(boundary.cast("timestamp_ntz"))
        for boundary in (month, F.add_months(month, 1))
    )
    expected_slots = integer_divide(
        F.least(end, "until_us") - F.greatest(start, "from_us"), step
    )
    is_observed = (F.col("months_on") == 0).cast("int")
    return observed_months.withColumn("months_on", month_offset).select(
        "symbol",
        month.alias("month_start"),
        expected_slots.alias("expected_slots"),
        (is_observed * F.col("slots")).alias("present_slots"),
        (expected_slots - is_observed * F.col("slots")).alias("missing_slots"),
        (is_observed * F.col("full_days")).alias("full_days"),
    )
