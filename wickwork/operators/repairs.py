"""Backfilling gaps in the archive with candles from the source. Values are never imputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import (
    first_reason,
    has_inverted_prices,
    has_negative_measure,
    has_valid_measures,
    count_missing,
)
from wickwork.functions.times import from_epoch_millis
from wickwork.operators.gaps import find_gaps
from wickwork.operators.ordering import latest_rows
from wickwork.schemas import MEASURES

GAP_KEY = ("symbol", "gap_start")


def get_repair_candidates(source: DataFrame, interval: str) -> DataFrame:
    """Return the latest version of each source candle for ``interval``, with a rejection ``reason`` (null if valid)."""
    interval_candles = source.filter(F.col("bar_interval") == interval)
    latest = latest_rows(
        interval_candles, ["symbol", "open_ms"], ["candle_id"], ["close_ms", *MEASURES]
    )
    rules = {
        "missing_value": count_missing(MEASURES) > 0,
        "negative": has_negative_measure(),
        "invalid_ohlc": has_inverted_prices(),
        "infinite": ~has_valid_measures(),
    }
    timestamps = {
        f"{prefix}_time": from_epoch_millis(F.col(f"{prefix}_ms"))
        for prefix in ("open", "close")
    }
    return latest.withColumns(
        {"bar_interval": F.lit(interval), **timestamps, "reason": first_reason(rules)}
    )


def select_candles_in_gaps(candidates: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the candidates that open strictly inside a gap for their symbol, with that gap's ``gap_start``.

    The range join runs as an equi-join on symbol and day, so each candle is compared only with the few
    gaps that overlap its day.
    """
    gap_days = gaps.withColumn(
        "day",
        F.explode(
            F.sequence(
                *[F.col(bound).cast("date") for bound in ("gap_start", "gap_end")]
            )
        ),
    )
    open_time = F.col("open_time")
    joined = candidates.withColumn("day", open_time.cast("date")).join(
        gap_days, ["symbol", "day"]
    )
    return joined.filter(
        (open_time > F.col("gap_start")) & (open_time < F.col("gap_end"))
    ).select(*candidates.columns, "gap_start")


def find_remaining_gaps(
    gaps: DataFrame, recovered: DataFrame, interval: str
) -> DataFrame:
    """Return the gaps that remain after backfilling, with the original gap's start in ``part_of``."""
    boundaries = gaps.select(
        *GAP_KEY, F.explode(F.array("gap_start", "gap_end")).alias("open_time")
    )
    open_times = boundaries.unionByName(
        recovered.select(*boundaries.columns)
    ).withColumnRenamed("gap_start", "part_of")
    return find_gaps(open_times, ["symbol", "part_of"], interval)


def repair_report(
    gaps: DataFrame, candidates: DataFrame, remaining_gaps: DataFrame
) -> DataFrame:
    """Report per gap how many candles were missing before and after repair, and how many were recovered or rejected."""
    counters = {
        "recovered_candles": F.isnull("reason"),
        "rejected_candles": F.isnotnull("reason"),
    }
    counts = candidates.groupBy(*GAP_KEY).agg(
        *[F.count_if(condition).alias(name) for name, condition in counters.items()]
    )
    remaining = remaining_gaps.groupBy(
        "symbol", F.col("part_of").alias("gap_start")
    ).agg(F.sum("missing_candles").alias("left"))
    joined = (
        gaps.join(counts, list(GAP_KEY), "left")
        .join(remaining, list(GAP_KEY), "left")
        .fillna(0, [*counters, "left"])
    )
    missing_before = F.col("missing_candles").alias("missing_before")
    missing_after = F.col("left").alias("missing_after")
    return joined.select(*GAP_KEY, "gap_end", missing_before, *counters, missing_after)
