"""Deduplication and change detection for the archive, which stores one version of a candle per download."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.faults import all_reasons, cell, count_true
from wickwork.operators.ordering import latest_rows, with_previous
from wickwork.schemas import CANDLE_KEY, MEASURES, SERIES_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def get_latest_versions(panel: DataFrame) -> DataFrame:
    """Return the most recently ingested version of each candle, valid or not, with its version count."""
    return latest_rows(
        panel, CANDLE_KEY, ["row_id"], MEASURES, {"version_count": F.count("*")}
    )


def find_revisions(panel: DataFrame) -> DataFrame:
    """Return candle versions that differ from the previous version, with the names of the changed measures."""
    versions = panel.select(
        "row_id", *CANDLE_KEY, *[cell(name).alias(name) for name in MEASURES]
    )
    series_day_key = [*SERIES_KEY, F.col("open_time").cast("date")]
    lagged = with_previous(
        versions,
        ["open_time", *SERIES_KEY],
        ["row_id"],
        ["row_id", *MEASURES],
        series_day_key,
    )
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col(f"previous.{name}")) for name in MEASURES
    }
    return lagged.filter(
        F.isnotnull("previous") & (count_true(change_flags.values()) > 0)
    ).select(
        "row_id",
        *CANDLE_KEY,
        F.col("previous.row_id").alias("previous_row_id"),
        F.col("previous.close").alias("previous_close"),
        "close",
        all_reasons(change_flags).alias("changed_columns"),
    )


def approx_distinct_candles(panel: DataFrame) -> DataFrame:
    """Count rows and estimate distinct candles per fetch month, merging the HLL sketches into an 'all' row."""
    monthly_sketches = panel.groupBy(
        F.trunc(F.col("fetched_at").cast("date"), "month").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*CANDLE_KEY), SKETCH_BITS).alias("sketch"),
    )
    month_label = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    grand_total = monthly_sketches.agg(
        F.lit("all").alias("fetch_month"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        monthly_sketches.select(month_label.alias("fetch_month"), "row_count", "sketch")
        .unionByName(grand_total)
        .select(
            "fetch_month",
            "row_count",
            F.hll_sketch_estimate("sketch").alias("distinct_candles"),
        )
    )
