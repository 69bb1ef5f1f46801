"""Column names and types for every table that the library reads or writes."""

from collections.abc import Mapping

BASE_INTERVAL = "30m"

PRICES = ("open", "high", "low", "close")
DAILY_VOLUMES = ("volume", "quote_asset_volume")
MEASURES = (*PRICES, *DAILY_VOLUMES, "num_trades", "taker_buy_base", "taker_buy_quote")
REQUIRED_COLUMNS = ("symbol", "open_time", *MEASURES)

SERIES_KEY = ("symbol", "bar_interval")
CANDLE_KEY = (*SERIES_KEY, "open_time")
FACT_KEY = ("symbol_id", "datetime_id", "bar_interval")
DAILY_KEY = ("symbol_id", "date_id")

PRICE_TYPE = "decimal(18,6)"
VOLUME_TYPE = "decimal(24,8)"

# Fields of a row in an endpoint page, in payload order.
PAGE_FIELDS = {
    "open_time": "timestamp_ntz",
    **dict.fromkeys(PRICES, "double"),
    "volume": "double",
    "close_time": "timestamp_ntz",
    "quote_asset_volume": "double",
    "num_trades": "bigint",
    "taker_buy_base": "double",
    "taker_buy_quote": "double",
    "ignore_field": "string",
}

# Warehouse column types for the nine measures.
FACT_MEASURES = {
    **dict.fromkeys(PRICES, PRICE_TYPE),
    **dict.fromkeys(DAILY_VOLUMES, VOLUME_TYPE),
    "num_trades": "int",
    "taker_buy_base": VOLUME_TYPE,
    "taker_buy_quote": VOLUME_TYPE,
}

TABLES = {
    "fetch_requests": {
        "request_id": "bigint",
        "symbol": "string",
        "bar_interval": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "kline_pages": {
        "page_id": "bigint",
        "request_id": "bigint",
        "symbol": "string",
        "bar_interval": "string",
        "cursor_ms": "bigint",
        "http_status": "int",
        "payload": "string",
        "fetched_at": "timestamp_ntz",
    },
    "candle_files": {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "cell_type": "string",
        "column_names": "array<string>",
        "fetched_at": "timestamp_ntz",
    },
    "candles": {
        "row_id": "bigint",
        "file_id": "bigint",
        "symbol": "string",
        "bar_interval": "string",
        **PAGE_FIELDS,
        "fetched_at": "timestamp_ntz",
    },
    "candle_text": {
        "row_id": "bigint",
        "file_id": "bigint",
        **dict.fromkeys(REQUIRED_COLUMNS, "string"),
    },
    "dim_symbol": {
        "symbol_id": "bigint",
        "symbol": "string",
        "base_asset": "string",
        "quote_asset": "string",
        "exchange": "string",
        "launch_date": "date",
    },
    "dim_date": {
        "date_id": "bigint",
        "d": "date",
        **dict.fromkeys(("year", "month", "day", "weekday", "week_of_year"), "int"),
    },
    "dim_datetime": {
        "datetime_id": "bigint",
        "dt": "timestamp_ntz",
        "date_id": "bigint",
        **dict.fromkeys(("hour", "minute", "second"), "int"),
    },
    "dim_season": {"season_id": "bigint", "season_name": "string"},
    "fact_ohlcv": {
        "ohlcv_id": "bigint",
        "symbol_id": "bigint",
        "datetime_id": "bigint",
        "bar_interval": "string",
        **FACT_MEASURES,
    },
    "fact_ohlcv_daily": {
        "daily_id": "bigint",
        "symbol_id": "bigint",
        "date_id": "bigint",
        **dict.fromkeys(PRICES, PRICE_TYPE),
        **dict.fromkeys(DAILY_VOLUMES, VOLUME_TYPE),
        "season_id": "bigint",
    },
    "staged_facts": {
        "change_id": "bigint",
        "symbol_id": "bigint",
        "datetime_id": "bigint",
        "bar_interval": "string",
        **FACT_MEASURES,
        "staged_at": "timestamp_ntz",
    },
    "endpoint_candles": {
        "candle_id": "bigint",
        "symbol": "string",
        "bar_interval": "string",
        "open_ms": "bigint",
        "close_ms": "bigint",
        **{name: PAGE_FIELDS[name] for name in MEASURES},
        "refusal": "string",
    },
}

DIMENSIONS = ("dim_symbol", "dim_date", "dim_datetime", "dim_season")
FACTS = ("fact_ohlcv", "fact_ohlcv_daily")
STAR_TABLES = (*DIMENSIONS, *FACTS)

# Star schema constraints. Parquet does not support them, so loads enforce them and audits verify them.
NATURAL_KEYS = {
    "dim_symbol": ("symbol",),
    "dim_date": ("d",),
    "dim_datetime": ("dt",),
    "dim_season": ("season_name",),
    "fact_ohlcv": FACT_KEY,
    "fact_ohlcv_daily": DAILY_KEY,
    "staged_facts": FACT_KEY,
}
FOREIGN_KEYS = {
    "dim_datetime": ("date_id",),
    "fact_ohlcv": ("symbol_id", "datetime_id"),
    "fact_ohlcv_daily": ("symbol_id", "date_id", "season_id"),
    "staged_facts": ("symbol_id", "datetime_id"),
}
OPTIONAL_COLUMNS = {"dim_symbol": ("launch_date",), "fact_ohlcv_daily": ("season_id",)}
TEXT_LIMITS = {
    "symbol": 20,
    "base_asset": 20,
    "quote_asset": 20,
    "exchange": 30,
    "season_name": 20,
    "bar_interval": 10,
}


def primary_key(table: str) -> str:
    """Return the table's primary key, which is always its first column."""
    return next(iter(TABLES[table]))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
