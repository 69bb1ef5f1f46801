"""DuckDB SQL reference implementations of the risk queries."""

from wickwork.queries.inputs_sql import CLOSES, DAILY_RETURNS, INTRADAY_RETURN, PANEL

_ALIGNED_CLOSES_CTE = f"""{CLOSES}, chosen AS (
    SELECT * FROM closes QUALIFY count(*) OVER (PARTITION BY d) = (SELECT count(DISTINCT symbol) FROM panel)
)"""

_RETURNS_CTE = """steps AS (
    SELECT symbol, d, close, lag(d) OVER history AS previous_d, lag(close) OVER history AS previous_close,
        CASE WHEN close > 0 AND previous_close > 0 THEN ln(close / previous_close) END AS r
    FROM chosen WINDOW history AS (PARTITION BY symbol ORDER BY d)
), moves AS (FROM steps WHERE r IS NOT NULL)"""

_RISK_METRICS = """
    arg_max(close, d) / nullif(arg_min(close, d), 0) AS ending_price_index, count(r) AS return_count,
    avg(r) AS mean_daily_log_return, stddev_samp(r) AS daily_volatility,
    stddev_samp(r) * sqrt(365) AS annualized_volatility, min(r) AS worst_daily_log_return,
    max(r) AS best_daily_log_return"""

RISK_ANALYSIS_JOB = f"WITH {_ALIGNED_CLOSES_CTE}, {_RETURNS_CTE} SELECT symbol, {_RISK_METRICS} FROM steps GROUP BY symbol"

DAILY_CLOSE = f"WITH {CLOSES} SELECT * FROM closes"

CLOSE_MATRIX = f"""
WITH {_ALIGNED_CLOSES_CTE} SELECT d, list(struct_pack(symbol, close) ORDER BY symbol) AS closes FROM chosen GROUP BY d"""

PRICE_INDEX = f"""
WITH {_ALIGNED_CLOSES_CTE}
SELECT symbol, d, close, close / nullif(arg_min(close, d) OVER (PARTITION BY symbol), 0) AS price_index
FROM chosen"""

LOG_RETURNS = f"WITH {_ALIGNED_CLOSES_CTE}, {_RETURNS_CTE} SELECT symbol, d, previous_d, r AS log_return FROM moves"

ROLLING_VOLATILITY = f"""
WITH {_ALIGNED_CLOSES_CTE}, {_RETURNS_CTE}
SELECT symbol, d, CASE WHEN count(*) OVER recent = 30 THEN stddev_samp(r) OVER recent * sqrt(365) END AS volatility
FROM moves WINDOW recent AS (PARTITION BY symbol ORDER BY d ROWS 29 PRECEDING)"""

RETURN_HISTOGRAM = f"""
WITH {_ALIGNED_CLOSES_CTE}, {_RETURNS_CTE}, spans AS (
    SELECT symbol, CASE WHEN min(r) = max(r) THEN 0.5 ELSE 0 END AS margin, min(r) - margin AS lo,
        max(r) + margin AS hi, unnest(range(1, 56))::INT AS bin
    FROM moves GROUP BY symbol
), bins AS (
    SELECT symbol, bin, lo + (hi - lo) / 55 * (bin - 1) AS lower_edge, lo + (hi - lo) / 55 * bin AS upper_edge
    FROM spans
)
SELECT bins.*, count(r) AS return_count
FROM bins LEFT JOIN moves ON bins.symbol = moves.symbol AND r >= lower_edge AND (r < upper_edge OR bin = 55)
GROUP BY ALL"""

COMPARE_ASSETS = f"""
WITH {_ALIGNED_CLOSES_CTE}, {_RETURNS_CTE}, assets AS (
    SELECT symbol, min(d) AS first_date, arg_min(close, d) AS first_close, max(d) AS last_date,
        arg_max(close, d) AS last_close, last_close / nullif(first_close, 0) AS growth, stddev_samp(r) AS risk
    FROM steps GROUP BY symbol
)
SELECT * EXCLUDE (growth, risk),
    CASE WHEN growth IS NOT NULL THEN rank() OVER (ORDER BY growth DESC NULLS LAST) END::INT AS growth_rank,
    CASE WHEN risk IS NOT NULL THEN rank() OVER (ORDER BY risk DESC NULLS LAST) END::INT AS volatility_rank,
    printf('%.2fx', growth) AS growth_label, printf('%.2f%%', risk * 100) AS volatility_label
FROM assets"""

RISK_SUMMARY_OWN_HISTORY = f"""
WITH {CLOSES}, chosen AS (FROM closes), {_RETURNS_CTE}
SELECT symbol, min(d) AS first_date, max(d) AS last_date, {_RISK_METRICS} FROM steps GROUP BY symbol"""

ALIGNMENT_LOSS = f"""
WITH {CLOSES}, symbols AS (SELECT DISTINCT symbol FROM panel), dates AS (
    SELECT d, list(symbol) AS present, (SELECT count(*) FROM symbols) - count(*) AS absent FROM closes GROUP BY d
)
SELECT symbol,
    (SELECT count(*) FROM dates WHERE list_contains(present, symbol)) AS own_days,
    (SELECT count(*) FROM dates WHERE list_contains(present, symbol) AND absent > 0) AS lost_days,
    (SELECT count(*) FROM dates WHERE NOT list_contains(present, symbol)) AS absent_days,
    (SELECT count(*) FROM dates WHERE NOT list_contains(present, symbol) AND absent = 1) AS sole_absent_days
FROM symbols"""

MAX_DRAWDOWN = f"""
WITH {CLOSES}, falls AS (
    SELECT symbol, d, close, max(close) OVER (PARTITION BY symbol ORDER BY d) AS peak, 1 - close / peak AS depth
    FROM closes WHERE close > 0
), worst AS (FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth DESC, d) = 1)
SELECT symbol, depth AS max_drawdown,
    (SELECT min(f.d) FROM falls f WHERE f.symbol = w.symbol AND f.close = w.peak AND w.depth > 0) AS peak_date,
    CASE WHEN depth > 0 THEN d END AS trough_date,
    (SELECT min(f.d) FROM falls f WHERE f.symbol = w.symbol AND f.close >= w.peak AND f.d > w.d AND w.depth > 0)
        AS recovery_date
FROM worst w"""

TAIL_RISK = f"""
WITH {DAILY_RETURNS}, ordered AS (
    SELECT symbol, list(r ORDER BY r) AS worst_first, unnest([95, 99]) AS confidence
    FROM daily_returns GROUP BY symbol
)
SELECT symbol, confidence, len(worst_first) AS return_count,
    ceil(return_count * (100 - confidence) / 100)::BIGINT AS tail_count,
    -worst_first[tail_count] AS value_at_risk, -list_avg(worst_first[:tail_count]) AS expected_shortfall
FROM ordered"""

VAR_BACKTEST = f"""
WITH {DAILY_RETURNS}, tested AS (
    SELECT symbol, d, r < -1.645 * stddev_samp(r) OVER earlier AS breach FROM daily_returns
    WINDOW earlier AS (PARTITION BY symbol ORDER BY d ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 30
), spells AS (SELECT *, sum((NOT breach)::INT) OVER (PARTITION BY symbol ORDER BY d) AS spell FROM tested)
SELECT symbol, count(*) AS tested_days, count(*) FILTER (breach) AS breaches, breaches / tested_days AS breach_rate,
    max(run)::BIGINT AS longest_breach_run, max(d) FILTER (breach) AS last_breach_date
FROM (SELECT *, sum(breach::INT) OVER (PARTITION BY symbol, spell) AS run FROM spells) GROUP BY symbol"""

MARKET_BETA = f"""
WITH {DAILY_RETURNS}
SELECT symbol, count(*) AS return_count,
    CASE WHEN min(market) < max(market) THEN regr_slope(r, market) END AS beta,
    CASE WHEN min(market) < max(market) THEN regr_intercept(r, market) END AS alpha,
    CASE WHEN min(market) < max(market) AND min(r) < max(r) THEN corr(r, market) END AS correlation
FROM (SELECT *, avg(r) OVER (PARTITION BY d) AS market FROM daily_returns) GROUP BY symbol HAVING count(*) >= 30"""

REALIZED_VOLATILITY = f"""
WITH {PANEL}, usable AS (
    FROM panel QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, open_time) AND isfinite(close) AND close > 0
)
SELECT a.symbol, a.d, count(*) AS return_count, sqrt(sum(ln(a.close / b.close) ** 2)) AS realized_volatility,
    realized_volatility * sqrt(365) AS annualized_volatility
FROM usable a JOIN usable b ON a.symbol = b.symbol AND a.open_time = b.open_time + INTERVAL 30 MINUTE
GROUP BY a.symbol, a.d"""

# The exact sorted returns from which approx_return_quantiles selects its estimates.
SORTED_CANDLE_RETURNS = f"""
WITH {PANEL}
SELECT symbol, list_sort(list({INTRADAY_RETURN})) AS returns FROM panel
WHERE isfinite(open) AND isfinite(close) AND open > 0 AND close > 0 GROUP BY symbol"""
