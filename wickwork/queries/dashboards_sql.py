"""DuckDB reference SQL for the dashboard queries."""

from wickwork.queries.inputs_sql import STAR

_RISK_RETURN = """count(*) AS day_count, avg(intraday_return) AS mean_intraday_return,
    stddev_samp(intraday_return) AS return_volatility"""

TREND_DASHBOARD_JOB = f"""
WITH {STAR}
SELECT d, symbol, sum(close)::DECIMAL(18, 6) AS close, sum(quote_asset_volume)::DECIMAL(24, 8) AS quote_asset_volume
FROM star GROUP BY d, symbol"""

SEASONALITY_DASHBOARD_JOB = f"""
WITH {STAR}, named AS (
    SELECT *, avg(daily_range) OVER (PARTITION BY season_name) AS pooled
    FROM star LEFT JOIN dim_season USING (season_id)
)
SELECT season_name, symbol, count(*) AS day_count, avg(intraday_return) AS mean_intraday_return,
    avg(daily_range) AS mean_daily_range,
    (dense_rank() OVER (ORDER BY pooled DESC NULLS LAST, season_name NULLS LAST))::INT AS season_rank
FROM named GROUP BY season_name, symbol, pooled"""

DAILY_STAR_VIEW = f"""
WITH {STAR}
SELECT daily_id, symbol, base_asset, quote_asset, exchange, d, year, month, weekday, week_of_year, season_name,
    open, high, low, close, volume, quote_asset_volume, intraday_return, daily_range
FROM star LEFT JOIN dim_season USING (season_id)"""

DAILY_FACTS_BY_HOUR_FILTER = """
SELECT daily_id, symbol_id, date_id, close, quote_asset_volume FROM fact_ohlcv_daily
WHERE date_id IN (SELECT date_id FROM dim_datetime WHERE hour BETWEEN 22 AND 23)"""

SIMPLE_RETURNS = f"""
WITH {STAR}
SELECT symbol, d, close, lag(close) OVER (PARTITION BY symbol ORDER BY d) AS previous_close,
    (close - previous_close)::DOUBLE / nullif(previous_close, 0)::DOUBLE AS simple_return
FROM star"""

WEEKDAY_RISK_RETURN = f"WITH {STAR} SELECT symbol, weekday, {_RISK_RETURN} FROM star GROUP BY symbol, weekday"

MONTHLY_RISK_RETURN = (
    f"WITH {STAR} SELECT symbol, month, {_RISK_RETURN} FROM star GROUP BY symbol, month"
)

MONTHLY_VOLUME_LEADERS = f"""
WITH {STAR}, traded AS (
    SELECT quote_asset, year, month, symbol, sum(quote_asset_volume) AS amount FROM star GROUP BY ALL
)
SELECT quote_asset, year, month, (row_number() OVER (market ORDER BY amount DESC, symbol))::INT AS volume_rank,
    symbol, amount::DECIMAL(34, 8) AS quote_asset_volume,
    amount::DOUBLE / nullif(sum(amount) OVER market, 0)::DOUBLE AS volume_share
FROM traded WINDOW market AS (PARTITION BY quote_asset, year, month) QUALIFY volume_rank <= 5"""
