"""A small dataset of edge cases. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

from tests.building import (
    HALF_HOUR,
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
)
from wickwork.schemas import REQUIRED_COLUMNS

EDGE_CASE_SYMBOLS = (
    "abcveld",
    "twinveld",
    "ötaveld",
    " pad/=*_%",
    "",
    "qiv",
    "a" * 90,
    "pegveld",
)
NUM_DAYS = 90
NAN, INF = math.nan, math.inf
MAX_VOLUME = "9999999999999999.99999999"


def _random_walk_candles() -> list[dict]:
    """Generate valid candles: random walks with a market factor, one duplicated series and one pegged symbol."""
    rng, rows = random.Random(1), []
    prices = dict.fromkeys(EDGE_CASE_SYMBOLS, 100.0)
    for day in range(NUM_DAYS):
        market_return = rng.gauss(0, 0.02)
        for index, symbol in enumerate(EDGE_CASE_SYMBOLS):
            prev_close = prices[symbol]
            next_price = round(
                prev_close
                * math.exp(market_return * (index % 3 != 2) + rng.gauss(0, 0.012)),
                7,
            )
            prices[symbol] = close = {
                "twinveld": prices["abcveld"],
                "pegveld": prev_close,
            }.get(symbol, next_price)
            if (symbol, day) in {("qiv", 0), ("qiv", 40), ("", 40), ("", 41)}:
                continue
            for slot in (0, 1, 2, 5, 47):
                open_time = at("2023-12-20") + timedelta(day) + slot * HALF_HOUR
                ohlc = {
                    "open": prev_close,
                    "high": max(prev_close, close),
                    "low": min(prev_close, close),
                    "close": close,
                }
                fetched_at = open_time + timedelta(day % 10)
                rows.append(
                    candle(
                        open_time,
                        symbol,
                        10 * index + day // 30,
                        fetched_at=fetched_at,
                        **ohlc,
                    )
                )
    return rows


def _candle_rows() -> list[dict]:
    valid_candles = _random_walk_candles()
    edge_case_files = [
        [
            candle("2024-01-05 23:30", "ABCveld", close=11.0000005),
            candle("2024-01-05 23:30", "abcveld"),
        ],
        [
            candle("2024-01-06 01:00:00.000900", close=10),
            candle("2024-01-06 01:00:00.000100", close=12),
        ],
        [
            candle("2024-01-07 23:30", row_id=row_id, **flat_prices(row_id % 97))
            for row_id in (-(2**63), -5, 2**26, 2**63 - 1)
        ],
        [candle("2024-01-08 00:30", "qiv", close=9 + i // 50 % 3) for i in range(900)],
        [
            candle("2024-01-09 23:45", "qiv", **flat_prices(price))
            for price in (5, NAN, INF, None, -INF)
        ],
        [
            candle("2024-01-10 23:45", "qiv", **flat_prices(0)),
            candle("2024-01-11 00:00", "qiv", **flat_prices(0)),
        ],
        [candle("2024-01-12 23:59:59.999999", "ötaveld", close=-3, low=-3)],
        [
            candle(None),
            candle(None, volume=NAN),
            candle("2024-01-13", None),
            candle("2024-01-13", None),
        ],
        [
            candle("2024-01-14 04:00", volume=NAN),
            candle("2024-01-14 04:00", volume=None),
        ],
        [
            candle("2024-01-14 05:00", volume=0.0),
            candle("2024-01-14 05:00", volume=-0.0),
        ],
        [candle("2024-01-15 04:00", high=1e12)],
        [candle("2024-01-15 05:00", num_trades=2**31)],
        [
            candle(f"2024-01-16 0{hour}:00", volume=9.5e15, num_trades=2**31 - 1)
            for hour in (4, 5)
        ],
        [
            candle("2024-01-17 04:00", volume=1e-8, quote_asset_volume=1e15),
            candle("2024-01-17 05:00", volume=1e-9),
        ],
        [candle("2024-01-18 04:00", taker_buy_base=-1e-12)],
        [candle("2024-01-18 05:00", high=10.9999999999)],
        [candle("2024-01-19 04:00"), candle("2024-01-19 04:00", "qiv")],
        [candle("2024-01-19 05:00", close_time=None)],
        [
            candle(time, bar_interval="1h")
            for time in ("1969-12-31 23:10", "1970-01-01 00:50", "2024-12-30")
        ],
        *(
            [
                candle(time, bar_interval=interval)
                for time in ("2024-01-01", "2024-01-01 00:45", "2024-03-01")
            ]
            for interval in (
                "030m",
                "0m",
                "1M",
                "30M",
                "",
                "x_30m",
                "30m\n",
                "1w",
                "1m",
            )
        ),
    ]
    return valid_candles + [
        row | {"file_id": 100 + index}
        for index, rows in enumerate(edge_case_files)
        for row in rows
    ]


def _file_rows(candles: list[dict]) -> list[dict]:
    file_names = ["abc_30m.parquet"] * 5 + [
        "old_abc_30m.parquet.bak",
        "abc_30M.parquet",
        "plain",
        ".hidden",
        "a.b_c.",
        "",
    ]
    column_lists = [list(REQUIRED_COLUMNS)] * 4 + [
        [],
        [None, "Volume", "open", "open"],
        [*REQUIRED_COLUMNS, "extra"],
    ]
    typed_file_ids = [*sorted({row["file_id"] for row in candles})[1:], 498, 499]
    return [
        {
            "file_id": file_id,
            "folder": "landing",
            "file_name": (
                file_names[0]
                if 100 <= file_id < 500
                else file_names[index % len(file_names)]
            ),
            "cell_type": "typed" if file_id in typed_file_ids else "text",
            "column_names": column_lists[index % len(column_lists)],
            "fetched_at": at("2024-04-01"),
        }
        for index, file_id in enumerate([*typed_file_ids, *range(500, 520)])
    ]


def _text_rows() -> list[dict]:
    numbers = [
        " 1.5 ",
        "+.5",
        "5.",
        "-1E2",
        "007",
        "1e400",
        "1e-400",
        "\t1",
        "1\n",
        "",
        "inf",
        "1d",
        "１２",
        "1_0",
        None,
    ]
    times = [
        "2024-03-10 02:30:00",
        "2024-01-01T00:00:00.5",
        "2024-01-01 00:00:00.1234567",
        "2023-02-29 00:00:00",
    ]
    times += [
        "2024-01-01 24:00:00",
        "2024-01-01",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00Z",
        "",
        None,
    ]
    rows = [
        text_row("2024-01-01 00:00:00", 500 + index, close=value, volume=value)
        for index, value in enumerate(numbers)
    ]
    rows += [text_row(time, 515 + index // 2) for index, time in enumerate(times)]
    return rows + [
        text_row(times[0], 600, symbol=symbol)
        for symbol in (" öta ", "ÖTA", "öta", "", None)
    ]


def _download_rows() -> tuple[list[dict], list[dict]]:
    start = to_epoch_millis("2024-01-01")
    row = page_row(start)
    valid_json = json.dumps([page_row(start)])
    overrides = [{"high": "1"}, {"volume": "-1"}, {"high": "1e12"}]
    overrides += [
        {"close": 1.1e1, "num_trades": "3.9", "volume": "1234567890123.123456785"}
    ]
    overrides += [{"open": value} for value in ("1e400", True, None, "1,2")]
    first_payloads = [
        [row],
        [],
        [row, row],
        [page_row(start - 1)],
        *([page_row(start, **fields)] for fields in overrides),
    ]
    first_payloads += [
        [row[:11]],
        [row, None],
        [row, 5],
        [[*row[:11], None]],
        "{}",
        "null",
        "",
        None,
    ]
    first_payloads += [
        valid_json + " x",
        valid_json + ",[]",
        valid_json[:-1],
        valid_json.replace('"', "'"),
        f" {valid_json}\n",
    ]
    requests = [
        request(index, f" Sym{index % 7} ") for index in range(len(first_payloads))
    ]
    pages = []
    for index, payload in enumerate(first_payloads):
        pages += [
            page(index, start, None, http_status=None),
            page(index, start, payload, symbol=f"Sym{index}"),
        ]
        pages += [page(index, start + 1, [])]

    # A long pagination chain to the end date, an orphan branch that merges into it, and a chain with a missing page.
    for request_id in (100, 101):
        cursor = start
        for step in range(97):
            if (request_id, step) != (101, 37):
                pages.append(
                    page(request_id, cursor, [page_row(start + step * HALF_HOUR_MS)])
                )
            cursor = start + step * HALF_HOUR_MS + 1
    pages += [
        page(100, start + 7, [page_row(start + 9)]),
        page(100, start + 10, [page_row(start + 5 * HALF_HOUR_MS)]),
    ]
    pages += [page(102, start, [row]), page(102, start, [row], http_status=429)]
    for request_id in (103, 104):
        pages.append(
            page(
                request_id,
                start,
                [
                    page_row(start + 3 * HALF_HOUR_MS),
                    row,
                    page_row(to_epoch_millis("2024-01-03")),
                ],
            )
        )
    pages += [pages[1]] * 30
    requests += [
        request(100),
        request(101),
        request(102),
        request(103, interval="1M"),
        request(104, "QIV", "1h"),
    ]
    requests += [
        request(105, start=1, end=9),
        request(106, start=3, end=4),
        request(107, start=20, end=20),
    ]
    return [
        *requests,
        request(108, start=30, end=25),
        request(109, "", start=9, end=11),
    ], pages


def _warehouse_rows() -> dict[str, list[dict]]:
    rng = random.Random(2)
    times = [at("2023-12-31 22:00") + step * HALF_HOUR for step in range(60)]
    daily_facts = []
    for symbol_id in (1, 2, 5, 6, 7, 8, 9):
        for offset in range(130):
            day = date(2023, 7, 1) + timedelta(offset)
            amplitude = round(rng.uniform(0.1, symbol_id), 4)
            prices = {
                "high": 10 + amplitude,
                "low": 9,
                "close": round(10 + rng.uniform(-1, 1) * amplitude / 9, 4),
            }
            prices = {5: {}, 6: flat_prices(0) if offset % 9 == 0 else prices}.get(
                symbol_id, prices
            )
            keys = {
                "daily_id": 3 * len(daily_facts),
                "symbol_id": symbol_id,
                "date_id": int(f"{day:%Y%m%d}"),
            }
            rounded_prices = {name: round(price, 4) for name, price in prices.items()}
            daily_facts.append(
                keys
                | stored_measures(**rounded_prices)
                | {"season_id": [3, 4, None, 77][offset % 4]}
            )
    daily_facts.append(
        {"daily_id": 9000, "symbol_id": 1, "date_id": 20240101, "season_id": None}
        | stored_measures()
    )
    facts = [
        fact_row(symbol_id, times[index], close=9 + index % 4)
        for symbol_id in (1, 9)
        for index in range(20)
    ]
    facts += [fact_row(2, time, volume=MAX_VOLUME) for time in times[4:6]]
    facts += [
        fact_row(1, times[4], bar_interval="1h"),
        fact_row(1, "2001-01-01"),
        fact_row(1, times[0], datetime_id=-7),
    ]
    facts += [fact_row(symbol_id, times[4]) for symbol_id in range(10, 140)]
    latest_change = fact_row(
        1, times[4], close=12, change_id=10**9, staged_at=at("2024-01-20")
    )
    staged = [
        latest_change,
        latest_change,
        fact_row(1, times[4], close=9),
        fact_row(1, times[4], close=None, change_id=10**9 + 1),
    ]
    staged += [
        fact_row(1, times[2]),
        fact_row(9, times[5]),
        fact_row(None, times[5]),
        fact_row(1, "2001-01-01"),
        fact_row(2, times[6]),
    ]
    staged += [
        fact_row(1, times[3], bar_interval=interval)
        for interval in ("30M", "thirty mins", "ten chars.")
    ]
    staged += [
        fact_row(
            5, times[8], volume=-3, quote_asset_volume=2, staged_at=at("2024-03-01")
        )
    ]
    staged += [
        fact_row(6, times[9], volume="2000000.00000001", quote_asset_volume="0.01"),
        fact_row(5, times[55], volume=0),
    ]
    symbols = {
        1: "ABCVELD",
        2: "QIV",
        5: "FLATVELD",
        6: "ÖTAVELD",
        7: "B" * 21,
        8: "lower",
    }
    return {
        "dim_symbol": [symbol_row(*pair) for pair in symbols.items()],
        "dim_date": [
            date_row(date(2023, 7, 2) + timedelta(offset)) for offset in range(184)
        ]
        + [date_row(date(2024, 2, 1)) | {"date_id": 20240202}],
        "dim_datetime": [
            datetime_row(time) | ({"date_id": 20240101} if time == times[3] else {})
            for time in times
        ],
        "dim_season": [
            {"season_id": 3, "season_name": "Dry"},
            {"season_id": 4, "season_name": "Fall"},
        ]
        + [{"season_id": 9, "season_name": "Dry"}],
        "fact_ohlcv": facts,
        "fact_ohlcv_daily": daily_facts,
        "staged_facts": staged,
    }


def write_edge_case_tables(folder: Path) -> str:
    """Write the edge-case tables to ``folder`` and return its path."""
    candles, (requests, pages) = _candle_rows(), _download_rows()
    candle_tables = {
        "candles": candles,
        "candle_files": _file_rows(candles),
        "candle_text": _text_rows(),
    }
    return write_data_folder(
        folder,
        fetch_requests=requests,
        kline_pages=pages,
        **candle_tables,
        **_warehouse_rows(),
    )
