"""Helpers for building small test tables. All symbols, prices and payloads are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickwork.schemas import FACT_MEASURES, MEASURES, PRICES, TABLES, to_ddl
from wickwork.sources.tables import create_literal_table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(24,8)": pa.decimal128(24, 8),
    "array<string>": pa.list_(pa.string()),
}
VALID_MEASURES = dict.fromkeys(MEASURES, 1) | {
    "open": 10,
    "high": 12,
    "low": 9,
    "close": 11,
}
HALF_HOUR = timedelta(minutes=30)
HALF_HOUR_MS = 1_800_000
FIRST_DAY = date(2024, 1, 1)

_row_ids = count(1)


def at(time: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def to_epoch_millis(time: str | datetime) -> int:
    return (at(time) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def time_key(time: str | datetime) -> int:
    return int(at(time).strftime("%Y%m%d%H%M%S%f")) // 1000


def flat_prices(price: float) -> dict:
    return dict.fromkeys(PRICES, price)


def candle(
    open_time: str | datetime | None,
    symbol: str | None = "abcveld",
    file_id: int = 1,
    **cells,
) -> dict:
    """Build a valid 30-minute archive row. ``row_id`` increases with each call and defines the arrival order."""
    open_ts = at(open_time)
    row = {
        "row_id": next(_row_ids),
        "file_id": file_id,
        "symbol": symbol,
        "bar_interval": "30m",
    }
    times = {
        "open_time": open_ts,
        "close_time": open_ts and open_ts + HALF_HOUR,
        "fetched_at": open_ts or at("2024-01-01"),
    }
    return row | times | VALID_MEASURES | {"ignore_field": "0"} | cells


def text_row(open_time: str | None, file_id: int = 1, **cells) -> dict:
    measures = {name: str(value) for name, value in VALID_MEASURES.items()}
    key = {
        "row_id": next(_row_ids),
        "file_id": file_id,
        "symbol": "abcveld",
        "open_time": open_time,
    }
    return key | measures | cells


def page_row(open_time_ms: int, **cells) -> list:
    values = {name: str(value) for name, value in VALID_MEASURES.items()} | cells
    measures = [values[name] for name in MEASURES]
    return [
        open_time_ms,
        *measures[:5],
        open_time_ms + HALF_HOUR_MS - 1,
        *measures[5:],
        "0",
    ]


def page(request_id: int, cursor_ms: int, payload: list | str | None, **cells) -> dict:
    """Build an API response fetched later than all previous ones. A list payload is serialized as JSON."""
    page_id = next(_row_ids)
    return {
        "page_id": page_id,
        "request_id": request_id,
        "symbol": "ABCVELD",
        "bar_interval": "30m",
        "cursor_ms": cursor_ms,
        "http_status": 200,
        "payload": json.dumps(payload) if isinstance(payload, list) else payload,
        "fetched_at": at("2024-02-01") + timedelta(seconds=page_id),
    } | cells


def request(
    request_id: int,
    symbol: str = "abcveld",
    interval: str = "30m",
    start: int = 0,
    end: int = 2,
) -> dict:
    """Build a fetch request. ``start`` and ``end`` are day offsets from 2024-01-01."""
    dates = {
        "start_date": FIRST_DAY + timedelta(start),
        "end_date": FIRST_DAY + timedelta(end),
    }
    return {
        "request_id": request_id,
        "symbol": symbol,
        "bar_interval": interval,
    } | dates


def stored_measures(**cells) -> dict:
    values = VALID_MEASURES | cells
    decimal_columns = {
        name
        for name, dtype in FACT_MEASURES.items()
        if dtype != "int" and values[name] is not None
    }
    return {
        name: Decimal(str(value)) if name in decimal_columns else value
        for name, value in values.items()
    }


def fact_row(symbol_id: int | None, time: str | datetime, **cells) -> dict:
    """Build a row usable as either a stored fact or a staged change."""
    row_id = next(_row_ids)
    key = {"symbol_id": symbol_id, "datetime_id": time_key(time), "bar_interval": "30m"}
    return (
        key
        | {"ohlcv_id": row_id, "change_id": row_id, "staged_at": at("2024-02-01")}
        | stored_measures(**cells)
    )


def symbol_row(symbol_id: int, symbol: str) -> dict:
    attributes = {
        "base_asset": symbol[:2],
        "quote_asset": symbol[-3:],
        "exchange": "Old Venue",
    }
    return {
        "symbol_id": symbol_id,
        "symbol": symbol,
        "launch_date": date(2020, 1, 1),
    } | attributes


def date_row(day: date) -> dict:
    parts = {
        "year": day.year,
        "month": day.month,
        "day": day.day,
        "weekday": day.weekday(),
    }
    return {
        "date_id": int(f"{day:%Y%m%d}"),
        "d": day,
        "week_of_year": day.isocalendar().week,
    } | parts


def datetime_row(time: str | datetime) -> dict:
    time = at(time)
    parts = {"hour": time.hour, "minute": time.minute, "second": time.second}
    return {
        "datetime_id": time_key(time),
        "dt": time,
        "date_id": int(f"{time:%Y%m%d}"),
    } | parts


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLES[table_name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table as Parquet; tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_daily_series_df(
    spark: SparkSession, column: str, series: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build a DataFrame with one row per symbol and consecutive day. A None value skips that day."""
    rows = [
        (symbol, FIRST_DAY + timedelta(offset), float(value))
        for symbol, values in series.items()
        for offset, value in enumerate(values)
        if value is not None
    ]
    return create_literal_table(
        spark, {"symbol": "string", "d": "date", column: "double"}, rows
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
