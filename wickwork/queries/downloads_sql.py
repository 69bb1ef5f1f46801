"""DuckDB reference SQL for the download queries."""

from wickwork.queries.inputs_sql import (
    INVALID_OHLC,
    HAS_NEGATIVE_MEASURE,
    NUMBER_PATTERN,
    STEP_US,
    for_each_column,
    gaps,
)

PAGES = f"""
page_log AS (
    SELECT *, CASE WHEN json_valid(payload) THEN try(from_json(payload, '[["VARCHAR"]]')) END AS cells
    FROM (SELECT DISTINCT * FROM kline_pages)
), judged_pages AS (
    SELECT *, coalesce(http_status = 200 AND len(cells) = len(list_filter(cells, lambda fields:
        len(fields) = 12 AND 11 = len(list_filter(fields[1:11], lambda field:
            regexp_full_match(field, {NUMBER_PATTERN}) AND isfinite(try_cast(field AS DOUBLE)))))), false) AS good
    FROM page_log
), page_text AS (
    SELECT page_id, "position", symbol, bar_interval, epoch_ms(trunc(f[1]::DOUBLE)::BIGINT) AS open_time,
        f[2] AS open, f[3] AS high, f[4] AS low, f[5] AS close, f[6] AS volume,
        epoch_ms(trunc(f[7]::DOUBLE)::BIGINT) AS close_time, f[8] AS quote_asset_volume,
        f[9] AS num_trades, f[10] AS taker_buy_base, f[11] AS taker_buy_quote,
        f[12] AS ignore_field
    FROM (
        SELECT page_id, symbol, bar_interval, unnest(cells) AS f, unnest(range(len(cells)))::INT AS "position"
        FROM judged_pages WHERE good
    )
), page_candles AS (
    SELECT * REPLACE (lower(symbol) AS symbol, {for_each_column("$::DOUBLE AS $")}) FROM page_text
)"""

PAGINATION_CTES = f"""{PAGES}, answers AS (
    SELECT request_id, cursor_ms, page_id, len(cells) AS size,
        trunc(try_cast(cells[-1][1] AS DOUBLE))::BIGINT + 1 AS next_ms,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http' WHEN NOT good THEN 'payload'
            WHEN size = 0 THEN 'end' WHEN next_ms <= cursor_ms THEN 'stuck' ELSE 'kept' END AS outcome
    FROM judged_pages QUALIFY page_id = max(page_id) OVER (PARTITION BY request_id, cursor_ms)
), walks AS (
    SELECT request_id, epoch_ms(start_date::TIMESTAMP) AS cursor_ms, epoch_ms(end_date::TIMESTAMP) AS end_ms,
        NULL::BIGINT AS kept_page, 0::BIGINT AS pages_kept, 0::BIGINT AS rows_kept
    FROM fetch_requests
    UNION ALL
    SELECT request_id, next_ms, end_ms, page_id, pages_kept + 1, rows_kept + size
    FROM walks JOIN answers USING (request_id, cursor_ms) WHERE cursor_ms < end_ms AND outcome = 'kept'
), endings AS (
    SELECT request_id, cursor_ms, pages_kept, rows_kept,
        CASE WHEN cursor_ms < end_ms THEN nullif(coalesce(outcome, 'stopped'), 'end') END AS failure
    FROM walks LEFT JOIN answers USING (request_id, cursor_ms)
    QUALIFY pages_kept = max(pages_kept) OVER (PARTITION BY request_id)
)"""

DECODE_PAGES = f"WITH {PAGES} SELECT * REPLACE (trunc(num_trades)::BIGINT AS num_trades) FROM page_candles"

DOWNLOAD_RESUME_POINTS = f"""
WITH RECURSIVE {PAGINATION_CTES}
SELECT request_id,
    CASE WHEN failure IS NULL THEN 'complete' WHEN failure = 'stopped' THEN 'pending' ELSE 'retry' END AS state,
    CASE WHEN failure IS NOT NULL THEN cursor_ms END AS resume_cursor_ms, pages_kept, rows_kept
FROM endings"""

DOWNLOAD_JOB = f"""
WITH RECURSIVE {PAGINATION_CTES}, collected AS (
    SELECT request_id, r.bar_interval, c.* EXCLUDE (bar_interval)
    FROM walks JOIN page_candles c ON kept_page = page_id JOIN fetch_requests r USING (request_id)
), totals AS (
    SELECT request_id, count(*) AS row_count, min(open_time) AS first_open, max(open_time) AS last_open,
        CASE WHEN count(DISTINCT open_time) < count(*) THEN 'duplicate' WHEN bool_or({INVALID_OHLC}) THEN 'ohlc'
            WHEN bool_or({HAS_NEGATIVE_MEASURE}) THEN 'negative' END AS fault
    FROM collected GROUP BY request_id
), holes AS ({gaps("collected", "request_id, bar_interval", STEP_US)}
), judged AS (
    SELECT *, (SELECT count(*) FROM holes WHERE holes.request_id = r.request_id) AS gap_count,
        coalesce(failure, CASE WHEN row_count IS NULL THEN 'empty' END, fault,
            CASE WHEN {STEP_US} IS NULL THEN 'interval' END, 'ok') AS status
    FROM fetch_requests r JOIN endings USING (request_id) LEFT JOIN totals USING (request_id)
)
SELECT request_id, lower(trim(symbol, ' ')) AS symbol, bar_interval, status,
    {for_each_column("CASE WHEN status = 'ok' THEN $ END AS $", ["row_count", "first_open", "last_open", "gap_count"])}
FROM judged"""

ENDPOINT_HEALTH = f"""
WITH {PAGES}
SELECT fetched_at::DATE AS fetch_date, http_status,
    CASE WHEN good THEN 'good' WHEN http_status IS DISTINCT FROM 200 THEN 'http'
        WHEN cells IS NULL OR NOT list_has_all(['ARRAY', 'NULL'], json_type(payload, '$[*]')) THEN 'not_an_array'
        WHEN len(list_filter(cells, lambda fields: len(fields) = 12)) < len(cells) THEN 'field_count'
        ELSE 'not_a_number' END AS outcome,
    count(*) AS page_count, count(DISTINCT request_id) AS request_count,
    coalesce(sum(len(cells)) FILTER (good), 0)::BIGINT AS candle_count
FROM judged_pages GROUP BY 1, 2, 3"""

DOWNLOAD_TO_AUDIT_RUN = f"""
SELECT symbol || '_30m.parquet' AS file_name, row_count, first_open, last_open, gap_count, true AS passed
FROM ({DOWNLOAD_JOB}) WHERE status = 'ok' AND bar_interval = '30m'
QUALIFY request_id = max(request_id) OVER (PARTITION BY symbol)"""
