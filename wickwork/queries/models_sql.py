"""The results and inputs of the model queries, stated in DuckDB SQL."""

from wickwork.queries.inputs_sql import DAILY_RETURNS, STAR

# Every pair is listed here, which is fine for checking small tables and is what the library avoids.
_PAIRS = f"""{DAILY_RETURNS}, pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, round(corr(a.r, b.r), 12) AS correlation
    FROM daily_returns a JOIN daily_returns b ON a.d = b.d AND a.symbol != b.symbol
    GROUP BY a.symbol, b.symbol HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)"""

EWMA_VOLATILITY = f"""
WITH {DAILY_RETURNS}
SELECT symbol, d, sqrt(365 * list_reduce(squares, lambda earlier, square: 0.94 * earlier + 0.06 * square)) AS volatility
FROM (SELECT symbol, d, list(r * r) OVER (PARTITION BY symbol ORDER BY d) AS squares FROM daily_returns)"""

CLIPPED_VOLATILITY = f"""
WITH RECURSIVE {DAILY_RETURNS}, clipping AS (
    SELECT symbol, count(*) AS return_count, 0 AS rounds, list(r) AS kept
    FROM daily_returns GROUP BY symbol HAVING count(*) >= 2
    UNION ALL
    SELECT symbol, return_count, rounds + 1, list_filter(kept, lambda r: abs(r - mean) <= 3 * deviation) AS rest
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipping)
    WHERE len(rest) < len(kept) AND deviation > 0
)
SELECT symbol, return_count, return_count - len(kept) AS removed_count, rounds, list_avg(kept) AS mean_return,
    list_stddev_samp(kept) AS daily_volatility
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)"""

CORRELATED_PEERS = f"""
WITH {_PAIRS}
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer))::INT AS peer_rank,
    peer, common_days, correlation
FROM pairs QUALIFY peer_rank <= 3"""

CORRELATION_GROUPS = f"""
WITH RECURSIVE {_PAIRS}, links AS (SELECT symbol, peer FROM pairs WHERE correlation >= 0.5), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM daily_returns
    UNION
    SELECT reach.symbol, peer FROM reach JOIN links ON member = links.symbol
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach GROUP BY symbol"""

# The inputs of the models whose fits SQL cannot state.
RETURNS_IN_DATE_ORDER = (
    f"WITH {DAILY_RETURNS} SELECT * FROM daily_returns ORDER BY symbol, d"
)

STORED_BARS_IN_DATE_ORDER = f"""
WITH {STAR} SELECT symbol, d, intraday_return, daily_range FROM star WHERE open > 0 ORDER BY symbol, d"""
