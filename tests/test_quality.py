import random
from datetime import timedelta

import pytest

from tests.building import (
    HALF_HOUR,
    at,
    candle,
    write_data_folder,
    make_df,
    text_row,
    to_sorted_tuples,
)
from wickwork.functions.times import interval_to_micros
from wickwork.operators import gaps, quality
from wickwork.plans import validation
from wickwork.schemas import REQUIRED_COLUMNS
from wickwork.sources.tables import read_table


def listed(file_id: int, name: str = "abcveld_30m.parquet") -> dict:
    metadata = {
        "folder": "landing",
        "file_name": name,
        "cell_type": "typed",
        "column_names": list(REQUIRED_COLUMNS),
    }
    return {"file_id": file_id, "fetched_at": at("2024-02-01")} | metadata


def test_gap_of_one_and_a_half_intervals_has_no_missing_candles(spark):
    candles = make_df(
        spark,
        "candles",
        [candle(f"2023-02-06 {time}") for time in ("04:00", "04:30", "12:00", "12:45")],
    )
    assert to_sorted_tuples(
        gaps.find_gaps(candles, ["symbol"], "30m"), *gaps.GAP_COLUMNS
    ) == [
        (at("2023-02-06 04:30"), at("2023-02-06 12:00"), 14),
        (at("2023-02-06 12:00"), at("2023-02-06 12:45"), 0),
    ]


def test_gaps_and_duplicates_match_sorted_scan_of_irregular_timestamps(spark):
    rng = random.Random(6)
    rows = []
    expected_gaps = []
    expected_duplicates = []
    for label in ("1m", "30m", "7h", "1w"):
        step = timedelta(microseconds=interval_to_micros(label))
        slots = [
            slot
            for slot in range(-1100, 2100)
            if rng.random() < (0.9 if slot // 200 % 2 else 0.05)
        ]
        slots += rng.sample(slots, 50) + [rng.uniform(-1100, 2100) for _ in range(400)]
        times = sorted(at("1970-01-01") + slot * step for slot in slots)
        rows += [candle(time, bar_interval=label) for time in times]
        pairs = zip(times, times[1:])
        expected_gaps += [
            (label, start, end, (end - start) // step - 1)
            for start, end in pairs
            if end - start > step
        ]
        expected_duplicates.append((label, len(times) - len(set(times))))
    candles = make_df(spark, "candles", rows)
    assert to_sorted_tuples(gaps.find_gaps(candles, ["bar_interval"])) == sorted(
        expected_gaps
    )
    counts = quality.count_violations(candles, "bar_interval")
    assert to_sorted_tuples(counts, "bar_interval", "duplicates") == sorted(
        expected_duplicates
    )


@pytest.mark.parametrize("label", ["1m", "30m", "1w"])
def test_file_report_matches_sorted_scan_of_irregular_timestamps(spark, label):
    rng = random.Random(label)
    step = timedelta(microseconds=interval_to_micros(label))
    slots = [
        slot + offset
        for slot in range(-200, 200)
        for offset in (0, 0.25)
        if rng.random() < 0.7 - 2 * offset
    ]
    slots += [*range(300, 500), *(rng.uniform(-200, 600) for _ in range(100))]
    keys = [
        (at("1970-01-01") + slot * step, rng.choice("ab"))
        for slot in slots + slots[::9]
    ]
    times = sorted(time for time, _ in keys)
    rows = [candle(*key) for key in [*keys, (None, "a"), (None, "a"), (None, "a", 2)]]
    files = make_df(spark, "candle_files", map(listed, (1, 2, 3)))
    irregular, null_times, empty = sorted(
        quality.file_report(files, make_df(spark, "candles", rows), label).collect()
    )

    expected_gaps = [
        (start, end, (end - start) // step - 1)
        for start, end in zip(times, times[1:])
        if end - start > step
    ]
    assert list(map(tuple, irregular.gaps)) == expected_gaps
    assert (irregular.first_open, irregular.last_open) == (times[0], times[-1])
    assert (irregular.row_count, irregular.duplicates) == (
        len(keys) + 2,
        len(keys) - len(set(keys)) + 1,
    )
    assert (
        null_times.row_count,
        null_times.missing_values,
        null_times.first_open,
        null_times.gaps,
    ) == (1, 1, None, [])
    assert (empty.row_count, empty.last_open, empty.gaps, empty.passed) == (
        0,
        None,
        [],
        True,
    )


def test_outage_counts_only_symbols_active_before_and_after(spark):
    days = {
        "a": (1, 2, 9),
        "b": (2, 9, 10),
        "through": (1, 5, 12),
        "inside": (4, 5),
        "early": (1, 5),
        "late": (5, 12),
    }
    rows = [
        candle(f"2024-01-{day:02} 06:00", symbol)
        for symbol, trading_days in days.items()
        for day in trading_days
    ]
    outages = gaps.find_shared_outages(make_df(spark, "candles", rows))
    actual = {
        (row.gap_start.day, row.gap_end.day): (row.symbol_count, row.active_symbols)
        for row in outages.collect()
    }
    assert actual == {(2, 9): (2, 3), (1, 5): (2, 3), (5, 12): (2, 2)}


def test_completeness_includes_empty_months_and_supports_other_intervals(spark):
    times = [at("2024-01-31") + timedelta(minutes=5 * slot) for slot in range(288)] + [
        at("2024-03-01 00:05")
    ]
    candles = make_df(spark, "candles", map(candle, [*times, at("2024-04-01 00:01")]))
    monthly_stats = to_sorted_tuples(
        gaps.compute_monthly_completeness(candles, "5m").drop("symbol")
    )
    assert [(start.month, *rest) for start, *rest in monthly_stats] == [
        (1, 288, 288, 0, 1),
        (2, 29 * 288, 0, 29 * 288, 0),
        (3, 2, 1, 1, 0),
    ]
    with pytest.raises(ValueError, match="divide a day"):
        gaps.compute_monthly_completeness(candles, "7h")


def test_text_file_report_distinguishes_missing_from_unparsable_values(spark):
    # Synthetic rows with deliberately invalid values.
    cases = [
        {},
        {"close": None},
        {"volume": "abc"},
        {"volume": "-1", "num_trades": "-1"},
        {"high": "10.5"},
    ]
    rows = [
        text_row(f"2024-01-01 0{hour}:00:00", **overrides)
        for hour, overrides in enumerate([*cases, {"open": "nan"}])
    ]
    report = quality.build_text_file_report(
        make_df(spark, "candle_text", [*rows, text_row("2024-01-01T00:00:00.0")])
    )
    assert to_sorted_tuples(
        report, "row_count", *quality.VIOLATION_COLUMNS, "passed"
    ) == [(7, 1, 1, 3, 1, 1, False)]


@pytest.fixture(scope="module")
def one_bad_file(tmp_path_factory):
    start = at("2024-01-01")
    candles = [
        candle(start),
        candle(start + 3 * HALF_HOUR),
        candle(start, file_id=2, low=-1),
    ]
    files = [listed(1), listed(2), listed(3), listed(4, "abcveld_1h.parquet")]
    return write_data_folder(
        tmp_path_factory.mktemp("files"), candles=candles, candle_files=files
    )


def test_strict_validation_reports_all_files_before_raising(
    spark, one_bad_file, tmp_path
):
    with pytest.raises(quality.QualityError, match="1 of 3 files failed"):
        validation.validate_files(spark, one_bad_file, str(tmp_path), strict=True)
    report, warnings = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("file_report", "gap_warnings")
    )
    assert to_sorted_tuples(report, "file_id", "row_count", "passed") == [
        (1, 2, True),
        (2, 1, False),
        (3, 0, True),
    ]
    assert to_sorted_tuples(warnings, "warning") == [
        (
            "abcveld_30m.parquet has a gap from 2024-01-01 00:00:00 to 2024-01-01 01:30:00 (2 absent)",
        )
    ]


def test_validation_fails_when_no_file_name_matches(spark, one_bad_file, tmp_path):
    with pytest.raises(FileNotFoundError, match="_4h.parquet"):
        validation.validate_files(spark, one_bad_file, str(tmp_path), interval="4h")


def test_quality_gate_enforces_selected_profile(spark, tmp_path):
    mixed_symbol_rows = [
        candle("2024-01-01 00:00", "abcveld"),
        candle("2024-01-01 00:30", "qiv"),
    ]
    source = write_data_folder(
        tmp_path, candles=mixed_symbol_rows, candle_files=[listed(1)]
    )
    validation.gate_files(spark, source, "audit")
    with pytest.raises(quality.QualityError, match="load rules"):
        validation.gate_files(spark, source, "load")
    with pytest.raises(ValueError, match="Choose a profile"):
        validation.gate_files(spark, source, "lenient")


def test_union_of_valid_and_quarantined_rows_equals_input(spark, data_dirs, tmp_path):
    outputs = validation.quarantine_rows(spark, data_dirs["awkward"], str(tmp_path))
    union_df = outputs["sound_candles"].unionByName(
        outputs["quarantined_candles"].drop("reasons")
    )
    input_df = read_table(spark, data_dirs["awkward"], "candles")
    assert (
        union_df.exceptAll(input_df).isEmpty()
        and input_df.exceptAll(union_df).isEmpty()
    )


def test_gap_report_lists_series_with_unsupported_intervals(spark, data_dirs, tmp_path):
    unsupported = validation.report_gaps(spark, data_dirs["awkward"], str(tmp_path))[
        "unsupported_series"
    ]
    assert {row.bar_interval for row in unsupported.collect()} == {
        "0m",
        "1M",
        "30M",
        "",
        "x_30m",
        "30m\n",
    }
