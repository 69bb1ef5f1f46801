"""DuckDB reference SQL for the archive queries."""

from wickwork.queries.inputs_sql import (
    ALL_SERIES,
    INVALID_OHLC,
    MEASURE_LIST,
    PANEL,
    PARSED_TEXT,
    WITHOUT_NAN,
    for_each_column,
    gaps,
)
from wickwork.schemas import MEASURES

REPLACE_SERIES_FILES = """
SELECT symbol, symbol || '_30m.parquet' AS file_name, file_id, count(*) AS row_count,
    min(open_time) AS first_open, max(open_time) AS last_open
FROM (SELECT * REPLACE (lower(symbol) AS symbol) FROM candles WHERE bar_interval = '30m' AND symbol IS NOT NULL)
GROUP BY symbol, file_id QUALIFY file_id = max(file_id) OVER (PARTITION BY symbol)"""

GAP_REPAIR_RUN = f"""
WITH {PANEL}, holes AS ({gaps("panel", "symbol")}
), offered AS (
    SELECT symbol, epoch_ms(open_ms) AS open_time,
        coalesce({for_each_column("$ >= 0 AND $::VARCHAR NOT IN ('inf', 'nan', '-nan')", between=" AND ")}, false)
            AND NOT {INVALID_OHLC} AS sound
    FROM endpoint_candles WHERE bar_interval = '30m'
    QUALIFY candle_id = max(candle_id) OVER (PARTITION BY symbol, open_ms)
), found AS (
    FROM holes JOIN offered USING (symbol) WHERE open_time > gap_start AND open_time < gap_end
), mended AS (
    SELECT symbol, gap_start AS part_of, unnest([gap_start, gap_end]) AS open_time FROM holes
    UNION ALL SELECT symbol, gap_start, open_time FROM found WHERE sound
), remaining AS (
    SELECT symbol, part_of AS gap_start, sum(missing_candles) AS missing
    FROM ({gaps("mended", "symbol, part_of")}) GROUP BY symbol, part_of
)
SELECT symbol, gap_start, holes.gap_end, holes.missing_candles AS missing_before,
    count(*) FILTER (sound) AS recovered_candles, count(*) FILTER (NOT sound) AS rejected_candles,
    coalesce(missing, 0)::BIGINT AS missing_after
FROM holes LEFT JOIN found USING (symbol, gap_start) LEFT JOIN remaining USING (symbol, gap_start) GROUP BY ALL"""

COMPACT_ARCHIVE = f"""
WITH {ALL_SERIES}
SELECT symbol, bar_interval, open_time, row_id, {MEASURE_LIST}, count(*) OVER candle AS version_count
FROM all_series WINDOW candle AS (PARTITION BY symbol, bar_interval, open_time)
QUALIFY row_id = max(row_id) OVER candle"""

FILE_LINEAGE = """
SELECT row_id, file_id, folder, file_name,
    string_split(CASE WHEN contains(file_name, '.') THEN array_to_string(string_split(file_name, '.')[:-2], '.')
        ELSE file_name END, '_')[-1] AS name_interval,
    coalesce(ends_with(file_name, '_30m.parquet'), false) AS is_scanned
FROM candle_text LEFT JOIN candle_files USING (file_id)"""

PARSE_TEXT_LENIENT = f"WITH {PARSED_TEXT} SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol) FROM parsed_text"

_BAD_CELL = "CASE WHEN t.$ IS NOT NULL AND p.$ IS NULL THEN ['$', t.$] END"
PARSE_TEXT_STRICT = f"""
WITH {PARSED_TEXT}, checked AS (
    SELECT t.file_id, row_id,
        list_filter([{for_each_column(_BAD_CELL, ["open_time", *MEASURES])}], lambda cell: cell IS NOT NULL) AS bad
    FROM candle_text t JOIN parsed_text p USING (row_id)
)
SELECT file_id, count(*) AS row_count, sum(len(bad))::BIGINT AS bad_cells, bad_cells = 0 AS converted,
    min(row_id) FILTER (len(bad) > 0) AS first_bad_row_id,
    arg_min(bad[1][1], row_id) FILTER (len(bad) > 0) AS first_bad_column,
    arg_min(bad[1][2], row_id) FILTER (len(bad) > 0) AS first_bad_text
FROM checked GROUP BY file_id"""

UNION_MIXED_FILES = f"""
WITH {PARSED_TEXT}
SELECT 'typed' AS cell_type, row_id, file_id, upper(symbol) AS symbol, bar_interval, open_time, close_time,
    {for_each_column("CASE WHEN isfinite($) THEN $::DOUBLE END AS $")}
FROM candles
UNION ALL
SELECT 'text', row_id, file_id, upper(symbol), NULL, open_time, NULL, {MEASURE_LIST} FROM parsed_text"""

EXTRACT_REQUESTED_RANGES = f"""
WITH {ALL_SERIES}
SELECT row_id, symbol, bar_interval, open_time, {MEASURE_LIST} FROM all_series c
WHERE EXISTS (
    SELECT 1 FROM fetch_requests r
    WHERE upper(trim(r.symbol, ' ')) = c.symbol AND r.bar_interval = c.bar_interval
        AND c.open_time >= r.start_date AND c.open_time < r.end_date
)"""

SORT_MARKET_PANEL = """
SELECT row_number() OVER (ORDER BY upper(symbol) NULLS LAST, open_time NULLS LAST, row_id) AS "position",
    upper(symbol) AS symbol, open_time, row_id, close
FROM candles WHERE bar_interval = '30m'"""

RESAMPLE_BARS = f"""
WITH {PANEL}, latest AS (
    SELECT * FROM panel QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, open_time)
), sized AS (
    SELECT * EXCLUDE (bar_interval), unnest(['4h', '1d', '1w']) AS bar_interval,
        unnest([d + to_hours(hour(open_time) // 4 * 4), d::TIMESTAMP, date_trunc('week', open_time)]) AS bar_start
    FROM latest WHERE {for_each_column("isfinite($) AND $ >= 0", between=" AND ")} AND NOT {INVALID_OHLC}
)
SELECT symbol, bar_interval, bar_start, count(*) AS candle_count, arg_min(open, open_time) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, open_time) AS close, sum(volume) AS volume,
    sum(quote_asset_volume) AS quote_asset_volume, sum(num_trades)::BIGINT AS num_trades,
    sum(quote_asset_volume) / nullif(sum(volume), 0) AS vwap
FROM sized GROUP BY symbol, bar_interval, bar_start"""

_CHANGED = "CASE WHEN $ IS DISTINCT FROM lag($) OVER versions THEN '$' END"
CANDLE_REVISIONS = f"""
WITH {WITHOUT_NAN}
SELECT row_id, upper(symbol) AS symbol, bar_interval, open_time, lag(row_id) OVER versions AS previous_row_id,
    lag(close) OVER versions AS previous_close, close,
    list_filter([{for_each_column(_CHANGED)}], lambda name: name IS NOT NULL) AS changed_columns
FROM without_nan WHERE symbol IS NOT NULL AND open_time IS NOT NULL
WINDOW versions AS (PARTITION BY upper(symbol), bar_interval, open_time ORDER BY row_id)
QUALIFY previous_row_id IS NOT NULL AND len(changed_columns) > 0"""

# Exact counts for the values that approx_distinct_candles estimates.
EXACT_DISTINCT_CANDLES = f"""
WITH {ALL_SERIES}
SELECT coalesce(month, 'all') AS fetch_month, count(*) AS row_count,
    count(DISTINCT (symbol, bar_interval, open_time)) AS distinct_candles
FROM (SELECT *, strftime(fetched_at, '%Y-%m') AS month FROM all_series) GROUP BY ROLLUP (month)"""
