import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.building import at
from wickwork.functions.calendar import season_id, season_name
from wickwork.functions.names import interval_in_name, split_symbol
from wickwork.functions.numbers import parse_number
from wickwork.functions.prices import log_return, stored_vwap
from wickwork.functions.times import (
    datetime_key,
    from_epoch_millis,
    interval_micros,
    parse_time,
    interval_to_micros,
)
from wickwork.schemas import VOLUME_TYPE
from wickwork.sources.tables import create_literal_table


def assert_maps(spark, column_fn, input_type: str, cases: dict) -> None:
    df = create_literal_table(
        spark, {"given": input_type}, [(value,) for value in cases]
    )
    assert dict(df.select("given", column_fn(F.col("given"))).collect()) == cases


def test_datetime_key_truncates_to_millis_and_ignores_session_timezone(spark):
    cases = {
        at("2023-01-01 04:30:00.123999"): 20230101043000123,
        at("2024-02-29 23:30:59"): 20240229233059000,
        at("2024-03-10 02:30"): 20240310023000000,
        at("1969-12-31 23:59:59.999999"): 19691231235959999,
    }
    assert_maps(spark, datetime_key, "timestamp_ntz", cases)


def test_from_epoch_millis_returns_utc_or_null_when_out_of_range(spark):
    cases = {
        1710037800000: at("2024-03-10 02:30"),
        -1: at("1969-12-31 23:59:59.999"),
        2**62: None,
        None: None,
    }
    assert_maps(spark, from_epoch_millis, "bigint", cases)


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E2": -100.0,
        "007": 7.0,
        "1.7e308": 1.7e308,
    }
    # Synthetic malformed values that should parse to null.
    invalid_inputs = [
        "",
        " ",
        ".",
        "e",
        "1e",
        "--3",
        "1 2",
        "1.2.3",
        "1e400",
        "nan",
        "1d",
        "0x1p3",
        "1,204.50",
        "\t1",
        "1\n",
        "１",
    ]
    assert_maps(
        spark,
        parse_number,
        "string",
        valid_cases | dict.fromkeys([*invalid_inputs, None]),
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid_cases = {"2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000)}
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 23:59:60",
        "2024-1-1 00:00:00",
        "2024-01-01",
    ]
    assert_maps(
        spark, parse_time, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_column_and_python_interval_parsers_agree(spark):
    supported = ["1m", "030m", "4h", "3d", "2w"]
    unsupported = ["1M", "0m", "m", "1s", " 1m", "1.5h", "", "1m\n"]
    cases = (
        {label: interval_to_micros(label) for label in supported}
        | dict.fromkeys(unsupported)
        | {"9" * 30 + "w": 2**63 - 1}
    )
    assert_maps(spark, interval_micros, "string", cases)
    assert interval_to_micros("4h") == 4 * 3600 * 10**6
    for label in unsupported:
        with pytest.raises(ValueError):
            interval_to_micros(label)


def test_seasons_start_in_december(spark):
    assert_maps(
        spark,
        season_id,
        "int",
        dict(zip(range(14), [None, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1, None])),
    )
    assert_maps(
        spark,
        season_name,
        "int",
        {12: "Winter", 3: "Spring", 8: "Summer", 11: "Fall", 0: None},
    )


def test_split_symbol_uses_known_quote_asset_or_last_four_characters(spark):
    default_cases = {
        "ABCVELD": ["ABC", "VELD"],
        "ABCZOL": ["AB", "CZOL"],
        "QIV": ["", "QIV"],
        "": ["", ""],
    }
    assert_maps(
        spark, lambda symbol: F.array(*split_symbol(symbol)), "string", default_cases
    )
    known_quote_cases = {
        "ABCZOL": ["ABC", "ZOL"],
        "ABMARUN": ["AB", "MARUN"],
        "ABCVELD": ["ABC", "VELD"],
    }
    assert_maps(
        spark,
        lambda symbol: F.array(*split_symbol(symbol, ["RUN", "ZOL", "MARUN"])),
        "string",
        known_quote_cases,
    )


def test_interval_is_parsed_from_file_stem_suffix(spark):
    cases = {
        "old_abc_30m.parquet": "30m",
        "abc_30m.parquet.bak": "30m.parquet",
        "plain": "plain",
        "a_.x": "",
    }
    assert_maps(spark, interval_in_name, "string", cases)


def test_log_return_requires_positive_prices_and_does_not_overflow(spark):
    cases = {1e-200: pytest.approx(921.034037), 1e200: 0.0, 0.0: None, -1.0: None}
    assert_maps(
        spark,
        lambda previous_price: log_return(previous_price, F.lit(1e200)),
        "double",
        cases,
    )


def test_vwap_is_rounded_once_half_away_from_zero(spark):
    def compute_expected_vwap(quote_volume: Decimal, volume: Decimal) -> Decimal | None:
        if not volume:
            return None
        ratio = Fraction(quote_volume) / Fraction(volume)
        unscaled_vwap = int(abs(ratio) * 10**8 + Fraction(1, 2))
        return (
            Decimal(unscaled_vwap if ratio > 0 else -unscaled_vwap).scaleb(-8)
            if unscaled_vwap < 10**24
            else None
        )

    rng = random.Random(3)
    unscaled_pairs = [
        (10**6, 2 * 10**14 + 1),
        (1, 2 * 10**8),
        (-1, 2 * 10**8),
        (5, 0),
        (10**24 - 1, 1),
        (10**24 - 1, 10**8),
    ]
    unscaled_pairs += [
        [rng.randrange(10 ** rng.randint(1, 24)) for _ in range(2)] for _ in range(500)
    ]
    volume_pairs = [
        tuple(Decimal(unscaled).scaleb(-8) for unscaled in pair)
        for pair in unscaled_pairs
    ]
    df = create_literal_table(
        spark, {"quote_asset_volume": VOLUME_TYPE, "volume": VOLUME_TYPE}, volume_pairs
    )
    for quote_volume, volume, vwap in df.select("*", stored_vwap()).collect():
        assert vwap == compute_expected_vwap(quote_volume, volume)
