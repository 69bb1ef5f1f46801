"""Test streaming-specific failure modes: late and duplicate rows, and restarts between and within micro-batches."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    make_arrow_table,
    at,
    candle,
    datetime_row,
    fact_row,
    flat_prices,
    make_df,
    page,
    page_row,
    symbol_row,
    to_sorted_tuples,
)
from wickwork.sources.table_set import TableSet
from wickwork.sources.warehouse import Warehouse
from wickwork.streaming import bars, monitors, pages, warehouse
from wickwork.streaming.runner import run_available_now, read_landing_stream


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to the landing directory, runs a job until caught up, and returns its tables."""
    landing_dir = Path(tmp_path, "landing")
    landing_dir.mkdir()

    def write_and_run(job, table: str, rows: list[dict]) -> TableSet:
        if rows:
            pq.write_table(
                make_arrow_table(table, rows),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        run_available_now(
            job(
                read_landing_stream(spark, str(landing_dir), table),
                f"{tmp_path}/output",
            )
        )
        return TableSet(spark, f"{tmp_path}/output")

    return write_and_run


def simulate_crash_on_publish(monkeypatch, run_stream, after_publish: bool) -> None:
    """Fail a micro-batch just before or after its tables are published, so that Spark replays it on restart."""
    original_publish = TableSet.publish

    def crash(tables: TableSet) -> None:
        if after_publish:
            original_publish(tables)
        raise RuntimeError("a crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableSet, "publish", crash)
        run_stream()


@pytest.mark.parametrize("after", [False, True])
def test_pages_are_decoded_exactly_once_despite_crashes_and_redelivery(
    deliver, monkeypatch, after
):
    first = page(1, 0, [page_row(0)])
    second = page(1, 1, [page_row(1), page_row(2)])
    malformed = page(1, 3, "{}")
    simulate_crash_on_publish(
        monkeypatch,
        lambda: deliver(pages.decode_pages, "kline_pages", [first, first, malformed]),
        after,
    )
    tables = deliver(pages.decode_pages, "kline_pages", [malformed, second, first])
    expected_positions = [
        (first["page_id"], 0),
        (second["page_id"], 0),
        (second["page_id"], 1),
    ]
    assert (
        to_sorted_tuples(tables.read("decoded_candles"), "page_id", "position")
        == expected_positions
    )
    assert to_sorted_tuples(tables.read("quarantined_pages"), "page_id") == [
        (malformed["page_id"],)
    ]


@pytest.mark.parametrize("after", [False, True])
def test_quality_counters_count_crashed_batch_exactly_once(deliver, monkeypatch, after):
    simulate_crash_on_publish(
        monkeypatch,
        lambda: deliver(monitors.count_faults, "candles", [candle("2024-01-01")]),
        after,
    )
    tables = deliver(
        monitors.count_faults, "candles", [candle("2024-01-01", volume=-1)]
    )
    assert to_sorted_tuples(
        tables.read("quality_counters"), "row_count", "negative_rows", "alert"
    ) == [(2, 1, True)]


def test_stream_with_lost_checkpoint_fails_instead_of_double_counting(
    deliver, tmp_path
):
    def count_with_new_checkpoint(candles, location):
        return monitors.count_faults(candles, location).option(
            "checkpointLocation", f"{tmp_path}/elsewhere"
        )

    deliver(monitors.count_faults, "candles", [candle("2024-01-01")])
    with pytest.raises(StreamingQueryException, match="progress is lost"):
        deliver(count_with_new_checkpoint, "candles", [])


def test_late_candle_completes_bar_but_stale_version_does_not_overwrite(
    deliver, tmp_path
):
    older = candle("2024-01-01 12:00", open=None, close=9)
    newer = candle("2024-01-01 12:00", open=None, close=12)
    assert (
        deliver(bars.keep_daily_bars, "candles", [newer]).read("daily_bars").isEmpty()
    )
    tables = deliver(
        bars.keep_daily_bars, "candles", [older, candle("2024-01-01 00:00")]
    )
    assert to_sorted_tuples(
        tables.read("daily_bars"), "row_count", "open", "close"
    ) == [(3, 10, 12)]
    assert not list(tmp_path.rglob("state"))


def test_volatility_falls_back_to_older_returns_when_correction_invalidates_recent_ones(
    deliver,
):
    def job(candles, location):
        return bars.keep_current_volatility(candles, location, window=2)

    closes = [100, 110, 100, 100, 100]
    tables = deliver(
        job,
        "candles",
        [
            candle(f"2024-01-0{day}", **flat_prices(close))
            for day, close in enumerate(closes, 1)
        ],
    )
    assert to_sorted_tuples(tables.read("current_volatility"), "volatility") == [(0,)]
    tables = deliver(job, "candles", [candle("2024-01-04", **flat_prices(0))])
    expected = (date(2024, 1, 5), 100, 2, pytest.approx(2.575139), date(2024, 1, 1))
    assert to_sorted_tuples(tables.read("current_volatility")) == [
        ("ABCVELD", *expected)
    ]


def test_sealed_day_is_immutable_and_evicted_from_state(deliver):
    def make_fetched_candle(open_time: str, fetched_at: str, **overrides) -> dict:
        return candle(open_time, fetched_at=at(fetched_at), **overrides)

    tables = deliver(
        bars.seal_days,
        "candles",
        [make_fetched_candle("2024-01-01", "2024-01-08 23:59:59.999999")],
    )
    assert tables.read("sealed_bars").isEmpty()
    at_deadline = make_fetched_candle("2024-01-01 01:00", "2024-01-09", close=12)
    deliver(
        bars.seal_days,
        "candles",
        [at_deadline, make_fetched_candle("2030-01-01", "2024-01-09")],
    )
    out_of_order = make_fetched_candle("2024-01-01 02:00", "2024-01-02", close=9)
    tables = deliver(bars.seal_days, "candles", [out_of_order])
    assert to_sorted_tuples(tables.read("sealed_bars"), "d", "row_count", "close") == [
        (date(2024, 1, 1), 1, 11)
    ]
    assert to_sorted_tuples(tables.read("late_candles"), "row_id") == [
        (at_deadline["row_id"],),
        (out_of_order["row_id"],),
    ]
    assert to_sorted_tuples(tables.read("open_days"), "d") == [(date(2030, 1, 1),)]


def test_late_candles_split_and_then_close_a_gap(deliver):
    def deliver_and_read_gaps(*times: str) -> list:
        tables = deliver(
            monitors.watch_gaps,
            "candles",
            [candle(f"2024-01-01 {time}") for time in times],
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", count)
            for _, start, end, count in to_sorted_tuples(tables.read("open_gaps"))
        ]

    assert deliver_and_read_gaps("00:00", "02:00") == [("00:00", "02:00", 3)]
    assert deliver_and_read_gaps("01:15", "00:00") == [
        ("00:00", "01:15", 1),
        ("01:15", "02:00", 0),
    ]
    assert deliver_and_read_gaps("00:30", "01:00", "01:30") == []


def test_late_candle_rewrites_only_its_partition_and_next_gap_partition(deliver):
    first = deliver(
        monitors.watch_gaps,
        "candles",
        [candle(f"2024-{month:02}-01") for month in (1, 3, 7, 9)],
    )
    second = deliver(monitors.watch_gaps, "candles", [candle("2024-05-01")])
    months = [
        (start.month, end.month)
        for start, end in to_sorted_tuples(
            second.read("open_gaps"), "gap_start", "gap_end"
        )
    ]
    assert months == [(1, 3), (3, 5), (5, 7), (7, 9)]
    for name, rewritten_count in (("coverage", 1), ("open_gaps", 2)):
        assert (
            len(
                set(second.read(name).inputFiles()) - set(first.read(name).inputFiles())
            )
            == rewritten_count
        )


def test_late_older_file_fills_gaps_without_overwriting_newer_rows(
    spark, deliver, tmp_path
):
    Warehouse.create(spark, f"{tmp_path}/output")
    first = deliver(
        warehouse.load_files,
        "candles",
        [candle("2024-01-01 12:00", file_id=9, close=12)],
    )
    late_file = [
        candle("2024-01-01 12:00", file_id=1, close=9),
        candle("2024-01-01 00:00", file_id=1, open=9),
    ]
    second = deliver(warehouse.load_files, "candles", late_file)
    assert to_sorted_tuples(
        second.read("fact_ohlcv_daily"), "open", "close", "volume"
    ) == [(9, 12, 2)]
    assert to_sorted_tuples(
        second.read("fact_ohlcv_daily"), "daily_id"
    ) == to_sorted_tuples(first.read("fact_ohlcv_daily"), "daily_id")


def test_late_or_duplicate_change_does_not_overwrite_newer_change(
    spark, deliver, tmp_path
):
    existing, older, newer = (
        fact_row(1, "2024-01-01", close=close) for close in (9, 10, 12)
    )
    unknown_symbol_row = fact_row(2, "2024-01-01")
    seed_rows = {
        "dim_symbol": symbol_row(1, "ABCVELD"),
        "dim_datetime": datetime_row("2024-01-01"),
        "fact_ohlcv": existing,
    }
    target_warehouse = Warehouse.create(spark, f"{tmp_path}/output")
    target_warehouse.take_over(
        {name: make_df(spark, name, [row]) for name, row in seed_rows.items()}
    )
    target_warehouse.publish()
    deliver(warehouse.apply_changes, "staged_facts", [newer, unknown_symbol_row])
    tables = deliver(
        warehouse.apply_changes, "staged_facts", [older, unknown_symbol_row]
    )
    assert to_sorted_tuples(tables.read("fact_ohlcv"), "ohlcv_id", "close") == [
        (existing["ohlcv_id"], 12)
    ]
    assert to_sorted_tuples(tables.read("quarantined_changes"), "reason") == [
        ("unknown_symbol",)
    ]
