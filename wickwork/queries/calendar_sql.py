"""DuckDB reference SQL for the calendar queries."""

from wickwork.queries.inputs_sql import (
    DAILY_RANGE,
    INTRADAY_RETURN,
    PANEL,
    SEASON_ID,
    daily_bars,
)

_BARS = f"""{PANEL}, bars AS (
    SELECT * EXCLUDE (row_count), {INTRADAY_RETURN} AS intraday_return, {DAILY_RANGE} AS daily_range,
        month(d)::INT AS month, dayname(d) AS weekday, ['Winter', 'Spring', 'Summer', 'Fall'][{SEASON_ID}] AS season
    FROM ({daily_bars("panel")})
)"""

DAILY_BAR_METRICS = f"WITH {_BARS} SELECT * FROM bars"

SEASONAL_ANALYSIS_JOB = f"""
WITH {_BARS}
SELECT symbol, season, count(*) AS day_count, avg(intraday_return) AS mean_intraday_return,
    avg(daily_range) AS mean_daily_range
FROM bars GROUP BY symbol, season"""

WEEKDAY_RETURN_MATRIX = f"""
WITH {_BARS}, weeks AS (
    SELECT symbol, "position", dayname(DATE '2023-12-31' + "position") AS weekday
    FROM (SELECT symbol, unnest(range(1, 8))::INT AS "position" FROM bars GROUP BY symbol)
)
SELECT symbol, "position", weekday, count(intraday_return) AS day_count, avg(intraday_return) AS mean_intraday_return
FROM weeks LEFT JOIN bars USING (symbol, weekday) GROUP BY ALL"""

CALENDAR_EXTREMES = f"""
WITH {_BARS}, weekdays AS (
    SELECT symbol, weekday AS best_weekday, avg(intraday_return) AS best_weekday_return
    FROM bars WHERE open != 0 GROUP BY symbol, weekday
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY best_weekday_return DESC, weekday) = 1
), seasons AS (
    SELECT symbol, season, avg(intraday_return) AS gain, avg(daily_range) AS width
    FROM bars WHERE open != 0 GROUP BY symbol, season
)
SELECT weekdays.*, first(season ORDER BY width DESC, season) AS widest_season, max(width) AS widest_season_range,
    coalesce(list(season ORDER BY season) FILTER (gain < 0), []) AS negative_seasons
FROM weekdays JOIN seasons USING (symbol) GROUP BY ALL"""

HOUR_OF_DAY_PROFILE = f"""
WITH {PANEL}, hourly AS (
    SELECT symbol, date_trunc('hour', open_time) AS clock, last(close ORDER BY open_time, row_id) AS close
    FROM panel WHERE isfinite(close) GROUP BY symbol, clock
)
SELECT a.symbol, hour(a.clock)::INT AS hour, count(*) AS return_count,
    avg((a.close - b.close) / b.close) AS mean_return, stddev_samp((a.close - b.close) / b.close) AS return_volatility
FROM hourly a JOIN hourly b ON a.symbol = b.symbol AND a.clock = b.clock + INTERVAL 1 HOUR
WHERE a.close > 0 AND b.close > 0 GROUP BY 1, 2"""
