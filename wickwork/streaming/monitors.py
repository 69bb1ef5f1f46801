"""Data quality monitoring and gap detection for a stream of candles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickwork.functions.times import (
    HOUR_US,
    epoch_micros,
    micros_between,
    interval_to_micros,
)
from wickwork.operators.gaps import (
    compute_covered_spans,
    find_gaps_in_buckets,
    compute_bucket_coverage,
    time_bucket_start,
)
from wickwork.operators.panel import build_market_panel
from wickwork.operators.quality import row_violation_counts
from wickwork.schemas import BASE_INTERVAL
from wickwork.sources.scratch import pin
from wickwork.sources.table_set import TableSet, collect_partition_values
from wickwork.streaming.runner import build_exactly_once_writer

ALERTING_FAULTS = ("missing_values", "negative_rows", "invalid_ohlc_rows")
LATE_THRESHOLD_HOURS = 24


def count_faults(
    candles: DataFrame, location: str, late_hours: int = LATE_THRESHOLD_HOURS
) -> DataStreamWriter:
    """Maintain ``quality_counters``: counts of quality violations and late rows per fetch date and bar interval."""
    violations = row_violation_counts()
    is_late = (
        micros_between(F.col("open_time"), F.col("fetched_at")) > late_hours * HOUR_US
    )
    counters = candles.groupBy(
        F.col("fetched_at").cast("date").alias("fetch_date"), "bar_interval"
    ).agg(
        F.count("*").alias("row_count"),
        *[F.sum(violations[name]).alias(name) for name in ALERTING_FAULTS],
        F.count_if(is_late).alias("late_rows"),
    )

    def process_batch(tables: TableSet, updated_counters: DataFrame) -> None:
        flagged = pin(
            updated_counters.withColumn("alert", F.greatest(*ALERTING_FAULTS) > 0)
        )
        tables.upsert(
            "quality_counters",
            flagged,
            ["fetch_date", "bar_interval"],
            F.year("fetch_date"),
        )

    return build_exactly_once_writer(counters, location, "count_faults", process_batch)


def watch_gaps(
    candles: DataFrame, location: str, interval: str = BASE_INTERVAL
) -> DataStreamWriter:
    """Incrementally update ``open_gaps``. A late candle splits, shrinks or closes the gap that contains it.

    State is stored in ``coverage`` as contiguous runs rather than individual timestamps. Both tables are partitioned
    into 960-candle time buckets. A micro-batch rewrites the affected buckets and the gaps in the next bucket after each.
    """
    interval_us = interval_to_micros(interval)
    bucket = F.col("stretch")
    symbol_window = Window.partitionBy("symbol").orderBy("stretch")

    def process_batch(tables: TableSet, batch: DataFrame) -> None:
        spans = pin(compute_covered_spans(batch, ["symbol"], interval_us))
        batch_buckets = collect_partition_values(
            spans, time_bucket_start(F.col("from_us"), interval_us)
        )
        if "coverage" in tables:
            spans = spans.unionByName(
                tables.read("coverage", batch_buckets).select(
                    "symbol", F.inline("runs")
                )
            )
        tables.replace_partitions(
            "coverage",
            compute_bucket_coverage(spans, ["symbol"], interval_us),
            bucket,
            ["symbol"],
        )

        lag_columns = {
            "follows": F.lag(bucket).over(symbol_window),
            "before_us": F.lag("last_us").over(symbol_window),
        }
        coverage = tables.read("coverage").withColumns(lag_columns)
        affected = pin(
            coverage.filter(
                bucket.isin(batch_buckets) | F.col("follows").isin(batch_buckets)
            ).drop("runs", "last_us")
        )
        buckets_to_rewrite = collect_partition_values(affected, bucket)
        runs = tables.read("coverage", buckets_to_rewrite).join(
            affected, ["symbol", "stretch"]
        )
        gaps = find_gaps_in_buckets(runs, ["symbol"], interval_us)
        gap_end_bucket = time_bucket_start(epoch_micros(F.col("gap_end")), interval_us)
        tables.declare("open_gaps", dict(gaps.dtypes))
        existing_gaps = tables.read("open_gaps", buckets_to_rewrite).withColumn(
            "stretch", gap_end_bucket
        )
        unaffected_gaps = existing_gaps.join(
            affected, ["symbol", "stretch"], "left_anti"
        ).drop("stretch")
        tables.replace_partitions(
            "open_gaps",
            gaps.unionByName(unaffected_gaps),
            gap_end_bucket,
            ["symbol", "gap_end"],
            buckets_to_rewrite,
        )

    return build_exactly_once_writer(
        build_market_panel(candles, interval).select("symbol", "open_time"),
        location,
        "watch_gaps",
        process_batch,
    )
