"""DuckDB SQL fragments shared by the ``*_sql`` modules. Most are common table expressions."""

from collections.abc import Iterable

from wickwork.schemas import FACT_MEASURES, MEASURES


def for_each_column(
    template: str, columns: Iterable[str] = MEASURES, between: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``$`` with its name, and join the results with ``between``."""
    return between.join(template.replace("$", name) for name in columns)


def null_cells(columns: Iterable[str]) -> str:
    """Build a SQL expression that counts a row's null values across ``columns``."""
    return "(" + for_each_column('("$" IS NULL)::INT', columns, " + ") + ")"


def gaps(relation: str, series_key: str, step_us: str = "1800000000") -> str:
    """Build a query that finds the gaps in each series of ``relation``."""
    return f"""
    SELECT {series_key}, gap_start, gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) // ({step_us}) - 1 AS missing_candles
    FROM (
        SELECT {series_key}, open_time AS gap_end,
            lag(open_time) OVER (PARTITION BY {series_key} ORDER BY open_time) AS gap_start
        FROM (SELECT DISTINCT {series_key}, open_time FROM {relation} WHERE open_time IS NOT NULL)
    )
    WHERE epoch_us(gap_end) - epoch_us(gap_start) > ({step_us})"""


MEASURE_LIST = for_each_column("$")
HAS_NEGATIVE_MEASURE = (
    "coalesce(" + for_each_column("$ < 0", between=" OR ") + ", false)"
)
INVALID_OHLC = "coalesce(high < open OR high < close OR high < low OR low > open OR low > close, false)"
FACT_MEASURE_CASTS = ", ".join(
    f"try_cast({name}::VARCHAR AS {data_type}) AS {name}"
    for name, data_type in FACT_MEASURES.items()
)
DATETIME_ID = "strftime(open_time, '%Y%m%d%H%M%S%g')::BIGINT"
INTRADAY_RETURN = "(close - open)::DOUBLE / nullif(open, 0)::DOUBLE"
DAILY_RANGE = "(high - low)::DOUBLE / nullif(open, 0)::DOUBLE"
NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

STEP_US = """CASE WHEN regexp_full_match(bar_interval, '[0-9]+[mhdw]') THEN
    nullif(try_cast(bar_interval[:-2] AS BIGINT), 0) * 60000000
    * CASE bar_interval[-1] WHEN 'm' THEN 1 WHEN 'h' THEN 60 WHEN 'd' THEN 1440 ELSE 10080 END END"""

SEASON_ID = """CASE WHEN month IN (12, 1, 2) THEN 1 WHEN month BETWEEN 3 AND 11 THEN month // 3 + 1 END::BIGINT"""

# Use integer arithmetic because DuckDB divides decimals as doubles.
_QUOTE, _BASE = (
    f"replace({name}::VARCHAR, '.', '')::HUGEINT"
    for name in ("quote_asset_volume", "volume")
)
VWAP = f"""try_cast(
    (sign({_QUOTE}) * sign({_BASE})
        * ((abs({_QUOTE}) * 200000000 + abs({_BASE})) // nullif(2 * abs({_BASE}), 0)))::DECIMAL(38, 0)
    * 0.00000001 AS DECIMAL(24, 8))"""

VIOLATION_COUNTERS = f"""
    sum({null_cells(MEASURES)})::BIGINT AS numeric_parse_errors,
    count(*) FILTER ({HAS_NEGATIVE_MEASURE}) AS negative_rows,
    count(*) FILTER ({INVALID_OHLC}) AS invalid_ohlc_rows"""

DAILY_AGGREGATES = """
    arg_min(open, datetime_id) AS open, max(high) AS high, min(low) AS low, arg_max(close, datetime_id) AS close,
    try_cast(sum(volume) AS DECIMAL(24, 8)) AS volume,
    try_cast(sum(quote_asset_volume) AS DECIMAL(24, 8)) AS quote_asset_volume"""

# Match NaN as a string: Parquet statistics omit it, so DuckDB may constant-fold isnan() to false.
WITHOUT_NAN = f"""without_nan AS (
    SELECT * REPLACE ({for_each_column("CASE WHEN $::VARCHAR NOT LIKE '%nan' THEN $ END AS $")}) FROM candles
)"""

ALL_SERIES = """all_series AS (
    SELECT * REPLACE (upper(symbol) AS symbol) FROM candles WHERE symbol IS NOT NULL AND open_time IS NOT NULL
)"""

PANEL = f"{ALL_SERIES}, panel AS (SELECT *, open_time::DATE AS d FROM all_series WHERE bar_interval = '30m')"

_PARSE_NUMBER = f"CASE WHEN regexp_full_match($, {NUMBER_PATTERN}) AND isfinite(try_cast($ AS DOUBLE)) THEN try_cast($ AS DOUBLE) END"
_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'"
PARSED_TEXT = f"""parsed_text AS (
    SELECT row_id, file_id, symbol,
        CASE WHEN regexp_full_match(open_time, {_TIMESTAMP_PATTERN}) AND open_time >= '0001'
            THEN try_cast(open_time AS TIMESTAMP) END AS open_time,
        {for_each_column(_PARSE_NUMBER + " AS $")}
    FROM candle_text
)"""

CLOSES = f"""{PANEL}, closes AS (
    SELECT symbol, d, close, open_time AS close_open_time FROM panel WHERE isfinite(close)
    QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY open_time DESC, row_id DESC) = 1
)"""

DAILY_RETURNS = f"""{CLOSES}, daily_returns AS (
    SELECT today.symbol, today.d, ln(today.close / yesterday.close) AS r
    FROM closes today JOIN closes yesterday ON today.symbol = yesterday.symbol AND today.d = yesterday.d + 1
    WHERE today.close > 0 AND yesterday.close > 0
)"""

STAR = f"""star AS (
    SELECT *, {INTRADAY_RETURN} AS intraday_return, {DAILY_RANGE} AS daily_range
    FROM fact_ohlcv_daily JOIN dim_symbol USING (symbol_id) JOIN dim_date USING (date_id)
)"""


def daily_bars(relation: str) -> str:
    """Build a query for daily bars with non-null OHLC values. ``relation`` must have the ``panel`` schema."""
    return f"""
    SELECT * FROM (
        SELECT symbol, d, count(*) AS row_count,
            first(open ORDER BY open_time, row_id) FILTER (isfinite(open)) AS open,
            max(high) FILTER (isfinite(high)) AS high,
            min(low) FILTER (isfinite(low)) AS low,
            last(close ORDER BY open_time, row_id) FILTER (isfinite(close)) AS close
        FROM {relation} GROUP BY symbol, d
    ) WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""
