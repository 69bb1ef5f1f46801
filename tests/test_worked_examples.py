"""Test queries on small synthetic tables against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import accumulate

import pytest

from tests.building import (
    FIRST_DAY,
    HALF_HOUR_MS,
    at,
    candle,
    write_data_folder,
    date_row,
    datetime_row,
    fact_row,
    flat_prices,
    to_epoch_millis,
    page,
    page_row,
    request,
    stored_measures,
    symbol_row,
    text_row,
    to_sorted_tuples,
)
from wickwork.queries.catalog import all_queries
from wickwork.schemas import REQUIRED_COLUMNS

LN2 = math.log(2)
ROOT2 = math.sqrt(2)
YEAR = math.sqrt(365)
NAN = float("nan")
NOON = "2024-01-01 12:00"
START = to_epoch_millis("2024-01-01")


def closes(symbol: str, prices) -> list[dict]:
    return [
        candle(f"{FIRST_DAY + timedelta(offset)}", symbol, **flat_prices(price))
        for offset, price in enumerate(prices)
    ]


def candles_from_returns(symbol: str, log_returns: list[float]) -> list[dict]:
    return closes(symbol, map(math.exp, accumulate(log_returns, initial=0)))


def bar(open_price: float, high: float, low: float, close: float) -> dict:
    return {"open": open_price, "high": high, "low": low, "close": close}


def day(
    daily_id: int, symbol_id: int, date_id: int, season_id: int | None = 1, **cells
) -> dict:
    keys = {
        "daily_id": daily_id,
        "symbol_id": symbol_id,
        "date_id": date_id,
        "season_id": season_id,
    }
    return keys | stored_measures(**cells)


def file_listing_row(file_id: int, column_names: list) -> dict:
    return {
        "file_id": file_id,
        "file_name": "a_30m.parquet",
        "cell_type": "typed",
        "column_names": column_names,
    }


# Symbol A has three Mondays (one with a zero open, one in another year) and a Tuesday. Two facts are orphaned.
STAR = {
    "dim_symbol": [symbol_row(1, "A"), symbol_row(2, "B")],
    "dim_date": [
        date_row(date(*parts))
        for parts in ((2023, 1, 2), (2024, 1, 1), (2024, 1, 8), (2024, 4, 2))
    ],
    "dim_season": [
        {"season_id": 1, "season_name": "Winter"},
        {"season_id": 2, "season_name": "Spring"},
    ],
    "dim_datetime": [
        datetime_row(f"2024-01-{time}") for time in ("01 22:00", "01 23:30", "08 21:30")
    ],
    "fact_ohlcv_daily": [
        day(1, 1, 20230102, **bar(10, 11, 10, 11), quote_asset_volume=0),
        day(2, 1, 20240101, None, **flat_prices(0)),
        day(3, 1, 20240108, **bar(10, 13, 10, 13)),
        day(4, 1, 20240402, 2, **bar(10, 10, 5, 6.5), volume=3, quote_asset_volume=7),
        day(5, 2, 20240108, **bar(10, 19, 10, 10)),
        day(6, 9, 20240101),
        day(7, 1, 20240105),
    ],
}

# Maps each query name to (input tables, columns to compare, expected rows).
EXAMPLES = {
    # 21 returns give tail counts of 2 at 95% and 1 at 99%. Tied returns are counted separately.
    "tail_risk": (
        {
            "candles": candles_from_returns("a", [-0.3, -0.1] + [0.01] * 19)
            + closes("b", [4, 2, 1] + [1] * 18)
        },
        "symbol confidence tail_count value_at_risk expected_shortfall",
        [
            ("A", 95, 2, 0.1, 0.2),
            ("A", 99, 1, 0.3, 0.3),
            ("B", 95, 1, LN2, LN2),
            ("B", 99, 1, LN2, LN2),
        ],
    ),
    # After 30 zero returns the VaR threshold is 0, which another zero return does not breach.
    "var_backtest": (
        {
            "candles": candles_from_returns("a", [0] * 31 + [-0.1, -0.2, 0.1, -0.5])
            + candles_from_returns("short", [0] * 30)
        },
        "*",
        [("A", 5, 3, 0.6, 2, date(2024, 2, 5))],
    ),
    # The market return is the mean of r, 2r + 0.03 and 0, which is r + 0.01.
    "market_beta": (
        {
            "candles": candles_from_returns("a", [0.1, -0.1] * 15)
            + candles_from_returns("b", [0.23, -0.17] * 15)
            + candles_from_returns("c", [0] * 30)
        },
        "*",
        [
            ("A", 30, 1.0, -0.01, 1.0),
            ("B", 30, 2.0, 0.01, 1.0),
            ("C", 30, 0.0, 0.0, None),
        ],
    ),
    "compare_assets": (
        {
            "candles": sum(
                map(closes, "abcd", ([1, 2, 4, 99], [2, 2, 8], [0, 1, 1], [4, 4, 4])),
                [],
            )
        },
        "symbol growth_rank volatility_rank growth_label volatility_label",
        [
            ("A", 1, 2, "4.00x", "0.00%"),
            ("B", 1, 1, "4.00x", "98.03%"),
            ("C", *[None] * 4),
            ("D", 3, 2, "1.00x", "0.00%"),
        ],
    ),
    # The midnight return uses the previous day's close. The latest 01:00 candle has a zero close,
    # so its return and the next are null.
    "realized_volatility": (
        {
            "candles": [
                candle(f"2024-01-0{time}", close=close)
                for time, close in zip(
                    ["1 23:30", "2 00:00", "2 00:30", "2 01:00", "2 01:00", "2 01:30"],
                    [1, 2, 1, 5, 0, 9],
                )
            ]
        },
        "*",
        [("ABCVELD", date(2024, 1, 2), 2, LN2 * ROOT2, LN2 * ROOT2 * YEAR)],
    ),
    "ewma_volatility": (
        {"candles": closes("a", [1, 2, 2, 0, 1, 4])},
        "d volatility",
        [
            (date(2024, 1, day_of_month), LN2 * YEAR * math.sqrt(factor))
            for day_of_month, factor in ((2, 1), (3, 0.94), (6, 1.1236))
        ],
    ),
    # The 0.5 return is only detected as an outlier after the first pass removes the 5.
    "clipped_volatility": (
        {
            "candles": candles_from_returns("a", [0.01, -0.01] * 10 + [5, 0.5])
            + closes("one return", [1, 2])
        },
        "*",
        [("A", 22, 2, 2, 0.0, 0.01 * math.sqrt(20 / 19))],
    ),
    "hour_of_day_profile": (
        {
            "candles": [
                candle(f"2024-01-0{time}", close=close)
                for time, close in zip(
                    [
                        "1 23:00",
                        "1 23:30",
                        "2 00:00",
                        "2 00:30",
                        "2 23:30",
                        "3 00:00",
                        "3 01:00",
                    ],
                    [10, NAN, 99, 11, 10, 13, 26],
                )
            ]
        },
        "hour return_count mean_return return_volatility",
        [(0, 2, 0.2, 0.1 * ROOT2), (1, 1, 1.0, None)],
    ),
    # A Monday in winter and a Friday in spring tie on both metrics.
    "calendar_extremes": (
        {
            "candles": [
                *(
                    candle(open_time, **bar(10, 15, 10, 15))
                    for open_time in ("2024-01-01", "2024-03-01")
                ),
                *(
                    candle(open_time, **bar(10, 10, 9, 9))
                    for open_time in ("2024-07-02", "2024-10-02")
                ),
                candle("2024-01-06", **bar(0, 99, 0, 99)),
            ]
        },
        "*",
        [("ABCVELD", "Friday", 0.5, "Spring", 0.5, ["Fall", "Summer"])],
    ),
    "trend_dashboard_job": (
        STAR,
        "symbol close quote_asset_volume",
        [("A", 0, 1), ("A", 6.5, 7), ("A", 11, 0), ("A", 13, 1), ("B", 10, 1)],
    ),
    "daily_star_view": (
        STAR,
        "daily_id season_name intraday_return daily_range",
        [
            (1, "Winter", 0.1, 0.1),
            (2, None, None, None),
            (3, "Winter", 0.3, 0.3),
            (4, "Spring", -0.35, 0.5),
            (5, "Winter", 0, 0.9),
        ],
    ),
    "daily_facts_by_hour_filter": (STAR, "daily_id symbol_id", [(2, 1), (6, 9)]),
    "simple_returns": (
        STAR,
        "close previous_close simple_return",
        [
            (0, 11, -1.0),
            (6.5, 13, -0.5),
            (10, None, None),
            (11, None, None),
            (13, 0, None),
        ],
    ),
    "weekday_risk_return": (
        STAR,
        "*",
        [("A", 0, 3, 0.2, 0.1 * ROOT2), ("A", 1, 1, -0.35, None), ("B", 0, 1, 0, None)],
    ),
    "monthly_risk_return": (
        STAR,
        "*",
        [("A", 1, 3, 0.2, 0.1 * ROOT2), ("A", 4, 1, -0.35, None), ("B", 1, 1, 0, None)],
    ),
    # Winter's pooled mean range is 1.3 / 3, below spring's 0.5. Averaging the per-symbol means would give 0.55.
    "seasonality_dashboard_job": (
        STAR,
        "season_name symbol season_rank",
        [(None, "A", 3), ("Spring", "A", 1), ("Winter", "A", 2), ("Winter", "B", 2)],
    ),
    # The sixth-ranked symbol is excluded from the output but counts towards the volume share denominator.
    "monthly_volume_leaders": (
        {
            "dim_symbol": [
                symbol_row(*pair)
                for pair in enumerate("aZOL BZOL CZOL DZOL EZOL FZOL QIV".split())
            ],
            "dim_date": [date_row(FIRST_DAY)],
            "fact_ohlcv_daily": [
                day(i, i, 20240101, quote_asset_volume=volume)
                for i, volume in enumerate([5, 5, 4, 3, 2, 1, 0])
            ],
        },
        "volume_rank symbol volume_share",
        [
            (1, "BZOL", 0.25),
            (1, "QIV", None),
            (2, "aZOL", 0.25),
            (3, "CZOL", 0.2),
            (4, "DZOL", 0.15),
            (5, "EZOL", 0.1),
        ],
    ),
    "missing_columns": (
        {
            "candle_files": [
                file_listing_row(1, [None, "extra", *reversed(REQUIRED_COLUMNS)]),
                file_listing_row(
                    2,
                    [
                        {"volume": "Volume", "low": "low "}.get(name, name)
                        for name in REQUIRED_COLUMNS
                    ],
                ),
                file_listing_row(3, []),
            ]
        },
        "file_id missing",
        [(2, ["low", "volume"]), (3, sorted(REQUIRED_COLUMNS))],
    ),
    "empty_series": (
        {
            "fetch_requests": [
                *(request(1, " a "), request(2, "a", "1h")),
                *(request(3, "b", start=1, end=5), request(4, "B ")),
            ],
            "candles": [candle(None, "a"), candle(NOON, "b "), candle(NOON, None)],
        },
        "*",
        [
            ("A", "1h", 1, FIRST_DAY, date(2024, 1, 3)),
            ("B", "30m", 2, FIRST_DAY, date(2024, 1, 6)),
        ],
    ),
    "duplicate_keys": (
        {
            "candles": [
                *(candle(NOON, "a", low=low) for low in (None, NAN, None)),
                *(candle(None, None, volume=volume) for volume in (1, 2)),
                *(
                    candle(NOON, "A"),
                    candle(NOON, "a", 2),
                    candle("2024-01-01 12:00:00.000001", "a"),
                ),
            ]
        },
        "symbol duplicates conflicting",
        [(None, 1, True), ("a", 2, False)],
    ),
    "mixed_symbol_files": (
        {
            "candles": [
                candle(NOON, *row)
                for row in (
                    ("a", 1),
                    ("A", 1),
                    (None, 1),
                    ("a", 2),
                    ("a ", 2),
                    (None, 3),
                )
            ],
            "candle_text": [text_row(None, 1, symbol=symbol) for symbol in ("", "b")],
        },
        "*",
        [
            ("text", 1, 2, ["", "B"], 2),
            ("typed", 2, 2, ["A", "A "], 2),
            ("typed", 3, 0, [], 1),
        ],
    ),
    "union_mixed_files": (
        {
            "candles": [candle(NOON, " a", open=float("inf"), num_trades=3)],
            "candle_text": [
                text_row("2024-01-01T12:00:00", open=" +1e1 ", num_trades="2.5"),
                text_row("2024-02-30 00:00:00", symbol=None, open="1d"),
            ],
        },
        "cell_type symbol bar_interval open_time open num_trades",
        [
            ("text", None, None, None, None, 1),
            ("text", "ABCVELD", None, at(NOON), 10, 2.5),
            ("typed", " A", "30m", at(NOON), None, 3),
        ],
    ),
    "candle_revisions": (
        {
            "candles": [
                candle(NOON, "a", row_id=1, close=None),
                candle(NOON, "A", row_id=2, close=NAN),
                candle(NOON, "a", row_id=3, close=5, bar_interval="1h"),
                candle(NOON, "a", row_id=4, num_trades=2, volume=2),
            ]
        },
        "row_id previous_row_id previous_close close changed_columns",
        [(4, 2, None, 11, ["close", "volume", "num_trades"])],
    ),
    "extract_requested_ranges": (
        {
            "fetch_requests": [request(1, " a "), request(2, "A", end=1)],
            "candles": [
                *(
                    candle(time, "a")
                    for time in ("2024-01-01", "2024-01-01", "2024-01-03")
                ),
                candle("2023-12-31 23:59:59.999999", "a"),
                *(candle(NOON, "a "), candle(NOON, "a", bar_interval="1h")),
            ],
        },
        "symbol open_time",
        [("A", at("2024-01-01"))] * 2,
    ),
    "endpoint_health": (
        {
            "kline_pages": [
                page(
                    request_id,
                    0,
                    content,
                    http_status=status,
                    page_id=page_id,
                    fetched_at=at(NOON),
                )
                for page_id, request_id, status, content in [
                    *[(1, 1, 200, [page_row(0), page_row(1)])] * 2,
                    *(
                        (2, 1, 200, []),
                        (3, 2, None, None),
                        (4, 2, 200, "{}"),
                        (5, 3, 200, [[1]]),
                    ),
                ]
            ]
        },
        "outcome http_status page_count request_count candle_count",
        [
            ("field_count", 200, 1, 1, 0),
            ("good", 200, 2, 1, 2),
            ("http", None, 1, 1, 0),
            ("not_an_array", 200, 1, 1, 0),
        ],
    ),
    "rank_in_day": (
        {
            "dim_datetime": [
                datetime_row(f"2024-01-0{time}")
                for time in ("1 00:00", "1 09:00", "2 00:00")
            ],
            "fact_ohlcv": [
                fact_row(
                    1,
                    f"2024-01-0{time}",
                    ohlcv_id=i,
                    bar_interval="30m" if i < 4 else "1h",
                )
                for i, time in enumerate(
                    ["1 09:00", "1 05:00", "1 00:00", "2 00:00", "1 00:00"]
                )
            ],
        },
        "ohlcv_id row_first row_last",
        [(0, 2, 1), (2, 1, 2), (3, 1, 1)],
    ),
    "reconcile_archive_with_warehouse": (
        {
            "dim_symbol": [symbol_row(1, "ABCVELD")],
            "fact_ohlcv": [
                fact_row(1, f"2024-01-01 0{hour}:00") for hour in range(1, 5)
            ],
            "candles": [
                candle(f"2024-01-01 0{hour}:00:00.0005", close=close)
                for hour, close in (
                    (0, 11),
                    (1, 99),
                    (1, 10.9999995),
                    (2, 11.0000005),
                    (3, None),
                )
            ],
        },
        "*",
        [("ABCVELD", 20240101, 1, 1, 1, 2)],
    ),
    "stale_daily_facts": (
        {
            "dim_date": [date_row(FIRST_DAY)],
            "dim_datetime": [datetime_row(NOON)],
            "fact_ohlcv": [fact_row(symbol_id, NOON) for symbol_id in (1, 2, 3)],
            "fact_ohlcv_daily": [
                day(1, 1, 20240101),
                day(2, 2, 20240101, None, low=8),
                day(4, 4, 20240101),
            ],
        },
        "symbol_id state",
        [(2, "outdated"), (3, "absent")],
    ),
    # The later page's invalid OHLC row does not replace the earlier valid row. The second day's volume overflows.
    "pages_to_daily_facts_run": (
        {
            "kline_pages": [
                page(
                    1,
                    0,
                    [page_row(START, open="9.0000005"), page_row(START + HALF_HOUR_MS)],
                ),
                page(1, 1, [page_row(START, high="1")]),
                page(
                    1,
                    1,
                    [
                        page_row(START + HALF_HOUR_MS, close=close)
                        for close in ("10", "12")
                    ],
                ),
                page(1, 2, [page_row(START + 2 * HALF_HOUR_MS, num_trades="-0.6")]),
                page(
                    1,
                    3,
                    [
                        page_row(START + offset * HALF_HOUR_MS, volume="9e15")
                        for offset in (48, 49)
                    ],
                ),
                page(2, 0, [page_row(START)], symbol="x" * 21),
            ]
        },
        "symbol date_id candle_count close volume",
        [("ABCVELD", 20240101, 2, 12, 2), ("ABCVELD", 20240102, 2, 11, None)],
    ),
    # File 2 corrects the first day, and file 3 is rejected entirely.
    "files_to_report_run": (
        {
            "candles": [
                candle("2024-01-01", file_id=2, **bar(10, 13, 10, 13)),
                *(
                    candle(open_time, **bar(10, 11, 10, 11))
                    for open_time in ("2024-01-01", "2023-01-01")
                ),
                candle("2024-01-02", **flat_prices(0)),
                *(
                    candle("2024-02-01", file_id=3),
                    candle("2024-02-02", file_id=3, volume=-1),
                ),
            ]
        },
        "*",
        [("ABCVELD", 1, 3, 0.2, 0.1 * ROOT2, 0.2)],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield a future per query. Queries run concurrently because small jobs leave most cores idle."""

    def run_query(name: str, data_dir) -> list[tuple]:
        tables, columns, _ = EXAMPLES[name]
        return to_sorted_tuples(
            all_queries()[name](spark, write_data_folder(data_dir, **tables)),
            *columns.split(),
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in EXAMPLES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    rows = answers[name].result()
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]
    assert approx_rows == EXAMPLES[name][2]
