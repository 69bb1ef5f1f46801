"""Test invariants that must hold across independent operators."""

import pytest
from pyspark.sql import functions as F

from tests.building import to_sorted_tuples
from tests.comparing import assert_same_table
from wickwork.functions.faults import has_valid_measures
from wickwork.functions.slots import BASE_STEP_US
from wickwork.functions.times import epoch_micros, micros_between
from wickwork.operators import bars, gaps, returns, risk
from wickwork.operators.versions import get_latest_versions
from wickwork.queries.inputs import read_panel
from wickwork.schemas import PRICES


@pytest.fixture(scope="module")
def panel(spark, data_dirs):
    return read_panel(spark, data_dirs["sf0.01"])


def time_span_micros():
    return micros_between(F.min("open_time"), F.max("open_time"))


def test_daily_bars_are_invariant_to_row_order_and_partitioning(panel):
    shuffled_df = panel.repartition(7).sortWithinPartitions(F.xxhash64("row_id"))
    assert_same_table(
        bars.daily_bars(shuffled_df).toArrow(), bars.daily_bars(panel).toArrow()
    )


def test_risk_metrics_are_invariant_to_price_scale(panel):
    scaled_df = panel.withColumn("close", F.col("close") * F.length("symbol"))
    summaries = [
        risk.risk_summary(returns.align_closes(prices)) for prices in (scaled_df, panel)
    ]
    assert_same_table(
        *[
            summary.select("symbol", *risk.RISK_METRICS).toArrow()
            for summary in summaries
        ]
    )


def test_log_returns_compound_to_ending_price_index(panel):
    summary = risk.risk_summary(bars.get_daily_closes(panel.filter("close > 0")))
    compounded = F.exp(F.col("mean_daily_log_return") * F.col("return_count"))
    actual, expected = zip(*summary.select(compounded, "ending_price_index").collect())
    assert actual == pytest.approx(expected)


def test_present_and_missing_candles_cover_time_span(panel):
    aligned_df = panel.filter(epoch_micros(F.col("open_time")) % BASE_STEP_US == 0)
    expected_missing = aligned_df.groupBy("symbol").agg(
        time_span_micros() / BASE_STEP_US + 1 - F.count_distinct("open_time")
    )
    assert to_sorted_tuples(
        gaps.find_gaps(aligned_df, ["symbol"], "30m")
        .groupBy("symbol")
        .sum("missing_candles")
    ) == to_sorted_tuples(expected_missing)
    assert to_sorted_tuples(
        gaps.compute_monthly_completeness(panel).groupBy("symbol").sum("missing_slots")
    ) == to_sorted_tuples(expected_missing)


def test_candle_spacings_sum_to_time_span(panel):
    spacing_totals = gaps.with_candle_spacing(panel).groupBy("symbol").sum("spacing_us")
    assert to_sorted_tuples(spacing_totals) == to_sorted_tuples(
        panel.groupBy("symbol").agg(time_span_micros())
    )


def test_resampling_preserves_totals_and_matches_daily_bars(panel):
    valid_df = get_latest_versions(panel).filter(has_valid_measures())
    resampled_df = bars.resample(panel, ["90m", "1d", "2w"])
    totals = (
        resampled_df.groupBy("bar_interval")
        .agg(F.sum("candle_count"), F.sum("num_trades"))
        .drop("bar_interval")
    )
    assert to_sorted_tuples(totals) == 3 * to_sorted_tuples(
        valid_df.agg(F.count("*"), F.sum("num_trades"))
    )
    daily_df = resampled_df.filter("bar_interval = '1d'").withColumn(
        "d", F.col("bar_start").cast("date")
    )
    assert to_sorted_tuples(daily_df, "symbol", "d", *PRICES) == to_sorted_tuples(
        bars.daily_bars(valid_df), "symbol", "d", *PRICES
    )
