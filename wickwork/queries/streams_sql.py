"""DuckDB SQL reference implementations that compute the streaming queries' final results in a single batch."""

from wickwork.queries.downloads_sql import DECODE_PAGES
from wickwork.queries.inputs_sql import (
    DAILY_RANGE,
    DAILY_RETURNS,
    INTRADAY_RETURN,
    INVALID_OHLC,
    MEASURE_LIST,
    HAS_NEGATIVE_MEASURE,
    PANEL,
    SEASON_ID,
    WITHOUT_NAN,
    daily_bars,
    gaps,
    null_cells,
)
from wickwork.queries.warehouse_sql import (
    LOADED_CANDLES_CTE,
    LOADED_DAYS_CTE,
    MERGED_FACTS_CTE,
)
from wickwork.schemas import REQUIRED_COLUMNS

STREAM_DECODE_PAGES = f"SELECT * EXCLUDE (ignore_field) FROM ({DECODE_PAGES})"

STREAM_WAREHOUSE_LOAD = f"""
WITH {LOADED_CANDLES_CTE}, {LOADED_DAYS_CTE} SELECT * EXCLUDE (month, candle_count), {SEASON_ID} AS season_id FROM loaded_days"""

STREAM_FACT_UPSERT = f"""
WITH {MERGED_FACTS_CTE} SELECT symbol_id, datetime_id, bar_interval, {MEASURE_LIST}, change_id FROM merged"""

STREAM_DAILY_BARS = f"""
WITH {PANEL} SELECT *, {INTRADAY_RETURN} AS intraday_return, {DAILY_RANGE} AS daily_range
FROM ({daily_bars("panel")})"""

STREAM_SEALED_DAYS = f"""
WITH {PANEL}, on_time AS (FROM panel WHERE fetched_at < d + 8 AND d + 8 <= (SELECT max(fetched_at) FROM candles))
{daily_bars("on_time")}"""

STREAM_CURRENT_VOLATILITY = f"""
WITH {DAILY_RETURNS}, latest AS (
    SELECT symbol, max(d) AS last_date, arg_max(close, d) AS last_close FROM closes GROUP BY symbol
), recent AS (FROM daily_returns QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY d DESC) <= 30)
SELECT latest.*, count(r) AS return_count, CASE WHEN count(r) = 30 THEN stddev_samp(r) * sqrt(365) END AS volatility
FROM latest LEFT JOIN recent USING (symbol) GROUP BY ALL"""

STREAM_QUALITY_COUNTERS = f"""
WITH {WITHOUT_NAN}
SELECT fetched_at::DATE AS fetch_date, bar_interval, count(*) AS row_count,
    sum({null_cells(REQUIRED_COLUMNS)})::BIGINT AS missing_values, count(*) FILTER ({HAS_NEGATIVE_MEASURE}) AS negative_rows,
    count(*) FILTER ({INVALID_OHLC}) AS invalid_ohlc_rows,
    count(*) FILTER (fetched_at > open_time + INTERVAL 24 HOUR) AS late_rows,
    missing_values + negative_rows + invalid_ohlc_rows > 0 AS alert
FROM without_nan GROUP BY 1, 2"""

STREAM_GAP_MONITOR = f"""WITH {PANEL} {gaps("panel", "symbol")}"""
