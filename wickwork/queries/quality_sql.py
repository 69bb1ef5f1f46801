"""DuckDB SQL reference implementations of the data quality queries."""

from wickwork.queries.inputs_sql import (
    ALL_SERIES,
    FACT_MEASURE_CASTS,
    VIOLATION_COUNTERS,
    INVALID_OHLC,
    MEASURE_LIST,
    HAS_NEGATIVE_MEASURE,
    PANEL,
    PARSED_TEXT,
    STEP_US,
    WITHOUT_NAN,
    for_each_column,
    gaps,
    null_cells,
)
from wickwork.schemas import MEASURES, PAGE_FIELDS, REQUIRED_COLUMNS

_VIOLATION_COLUMNS = [
    "duplicates",
    "missing_values",
    "numeric_parse_errors",
    "negative_rows",
    "invalid_ohlc_rows",
]
_COVERAGE = (
    "count(*) AS row_count, min(open_time) AS first_open, max(open_time) AS last_open"
)
_DUPLICATES = "count(*) - count(DISTINCT (symbol, open_time))"
_MISSING_REQUIRED_COLUMNS = f"list_filter({sorted(REQUIRED_COLUMNS)}, lambda name: NOT list_contains(column_names, name))"

VALIDATE_FILES_JOB = f"""
WITH {WITHOUT_NAN}, counts AS (
    SELECT file_id, {_COVERAGE}, {_DUPLICATES} AS duplicates,
        sum({null_cells(REQUIRED_COLUMNS)})::BIGINT AS missing_values, {VIOLATION_COUNTERS}
    FROM without_nan GROUP BY file_id
), holes AS (
    SELECT file_id, list(struct_pack(gap_start, gap_end, missing_candles) ORDER BY gap_start) AS gaps
    FROM ({gaps("candles", "file_id")}) GROUP BY file_id
)
SELECT file_id, file_name, coalesce(row_count, 0) AS row_count, first_open, last_open,
    {for_each_column("coalesce($, 0) AS $", _VIOLATION_COLUMNS)}, coalesce(gaps, []) AS gaps,
    coalesce({for_each_column("$", _VIOLATION_COLUMNS, " + ")}, 0) = 0 AND len({_MISSING_REQUIRED_COLUMNS}) = 0 AS passed
FROM candle_files LEFT JOIN counts USING (file_id) LEFT JOIN holes USING (file_id)
WHERE cell_type = 'typed' AND ends_with(file_name, '_30m.parquet')"""

MARKET_REVIEW_JOB = f"""
WITH {WITHOUT_NAN}, market AS (
    SELECT * REPLACE (upper(symbol) AS symbol) FROM without_nan WHERE bar_interval = '30m' AND symbol IS NOT NULL
), counts AS (
    SELECT symbol, {_COVERAGE}, {_DUPLICATES} AS duplicates,
        sum({null_cells(PAGE_FIELDS)})::BIGINT AS missing_values, {VIOLATION_COUNTERS}
    FROM market GROUP BY symbol
)
SELECT counts.*, count(gap_start) AS gap_count, coalesce(sum(missing_candles), 0)::BIGINT AS missing_candles
FROM counts LEFT JOIN ({gaps("market", "symbol")}) USING (symbol) GROUP BY ALL"""

MISSING_COLUMNS = f"SELECT file_id, file_name, {_MISSING_REQUIRED_COLUMNS} AS missing FROM candle_files WHERE len(missing) > 0"

EMPTY_SERIES = """
SELECT upper(trim(symbol, ' ')) AS symbol, bar_interval, count(*) AS request_count,
    min(start_date) AS first_start, max(end_date) AS last_end
FROM fetch_requests r
WHERE NOT EXISTS (
    SELECT 1 FROM candles c WHERE upper(c.symbol) = upper(trim(r.symbol, ' ')) AND c.bar_interval = r.bar_interval
)
GROUP BY 1, 2"""

DUPLICATE_KEYS = f"""
WITH {WITHOUT_NAN}
SELECT file_id, symbol, open_time, count(*) - 1 AS duplicates, min(row_id) AS first_row_id,
    max(row_id) AS last_row_id, count(DISTINCT ({MEASURE_LIST})) > 1 AS conflicting
FROM without_nan GROUP BY file_id, symbol, open_time HAVING count(*) > 1"""

TEXT_FILE_QUALITY = f"""
WITH {PARSED_TEXT}, raw AS (
    SELECT row_id, open_time AS time_text, {null_cells(REQUIRED_COLUMNS)} AS null_cells FROM candle_text
)
SELECT file_id, count(*) AS row_count, {_DUPLICATES} AS duplicates, sum(null_cells)::BIGINT AS missing_values,
    {VIOLATION_COUNTERS}, count(time_text) - count(open_time) AS time_parse_errors,
    {for_each_column("$", _VIOLATION_COLUMNS, " + ")} + time_parse_errors = 0 AS passed
FROM parsed_text JOIN raw USING (row_id) GROUP BY file_id"""

QUARANTINE_BAD_ROWS = f"""
WITH {WITHOUT_NAN}
SELECT row_id, file_id, symbol, open_time, list_filter([
    CASE WHEN symbol IS NULL OR open_time IS NULL THEN 'missing_key' END,
    CASE WHEN {null_cells(MEASURES)} > 0 THEN 'missing_measure' END,
    CASE WHEN {HAS_NEGATIVE_MEASURE} THEN 'negative' END,
    CASE WHEN {INVALID_OHLC} THEN 'invalid_ohlc' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM without_nan WHERE len(reasons) > 0"""

MIXED_SYMBOL_FILES = """
SELECT cell_type, file_id, count(DISTINCT symbol) AS symbol_count,
    list_sort(list_distinct(list(symbol))) AS symbols, count(*) AS row_count
FROM (
    SELECT 'typed' AS cell_type, file_id, upper(symbol) AS symbol FROM candles
    UNION ALL SELECT 'text', file_id, upper(symbol) FROM candle_text
)
GROUP BY cell_type, file_id HAVING symbol_count != 1"""

QUALITY_GATE_PROFILES = f"""
WITH {WITHOUT_NAN}, findings AS (
    SELECT file_id,
        bool_or({null_cells(["open_time", *MEASURES])} > 0 OR {HAS_NEGATIVE_MEASURE} OR {INVALID_OHLC}) AS bad_rows,
        bad_rows OR count(DISTINCT open_time) < count(*) OR count(close_time) < count(*) AS bad_download,
        bad_rows OR count(symbol) < count(*) OR {_DUPLICATES} > 0 AS bad_audit,
        bad_audit OR count(DISTINCT upper(symbol)) > 1 AS bad_load
    FROM without_nan GROUP BY file_id
)
SELECT file_id,
    CASE WHEN NOT bad_download THEN 'pass' ELSE 'fail' END AS download_verdict,
    CASE WHEN bad_audit THEN 'fail' ELSE 'pass' END AS audit_verdict,
    CASE WHEN bad_load THEN 'fail' WHEN NOT bad_load THEN 'pass' ELSE 'skip' END AS load_verdict
FROM candle_files LEFT JOIN findings USING (file_id) WHERE cell_type = 'typed'"""

LOAD_REJECTIONS = f"""
WITH {WITHOUT_NAN}, marked AS (
    SELECT file_id, symbol, open_time, {null_cells(REQUIRED_COLUMNS)} > 0 AS incomplete, {HAS_NEGATIVE_MEASURE} AS negative,
        {INVALID_OHLC} AS inverted, {FACT_MEASURE_CASTS}
    FROM without_nan WHERE bar_interval = '30m'
)
SELECT file_id, count(*) AS row_count,
    CASE WHEN bool_or(incomplete) THEN 'missing_value' WHEN count(DISTINCT upper(symbol)) > 1 THEN 'mixed_symbols'
        WHEN max(length(upper(symbol))) > 20 THEN 'symbol_too_long' WHEN {_DUPLICATES} > 0 THEN 'duplicate'
        WHEN bool_or(negative) THEN 'negative' WHEN sum({null_cells(MEASURES)}) > 0 THEN 'overflow'
        WHEN bool_or(inverted) THEN 'invalid_ohlc' END AS reason
FROM marked GROUP BY file_id HAVING reason IS NOT NULL"""

FIND_GAPS = (
    f"""WITH {ALL_SERIES} {gaps("all_series", "symbol, bar_interval", STEP_US)}"""
)

CANDLE_SPACING = f"""
WITH {ALL_SERIES}
SELECT row_id, symbol, bar_interval, open_time,
    lag(open_time) OVER (PARTITION BY symbol, bar_interval ORDER BY open_time, row_id) AS previous_open_time,
    epoch_us(open_time) - epoch_us(previous_open_time) AS spacing_us
FROM all_series"""

SHARED_OUTAGES = f"""
WITH {PANEL}, listings AS (SELECT symbol, {_COVERAGE} FROM panel GROUP BY symbol)
SELECT gap_start, gap_end, missing_candles, count(*) AS symbol_count,
    (SELECT count(*) FROM listings WHERE first_open <= gap_start AND last_open >= gap_end) AS active_symbols
FROM ({gaps("panel", "symbol")}) GROUP BY gap_start, gap_end, missing_candles HAVING count(*) > 1"""

MONTHLY_COMPLETENESS = f"""
WITH {PANEL}, present AS (
    SELECT DISTINCT symbol, open_time, true AS held FROM panel WHERE epoch_us(open_time) % 1800000000 = 0
), expected AS (
    SELECT symbol, unnest(generate_series(min(open_time), max(open_time), INTERVAL 30 MINUTE)) AS open_time
    FROM present GROUP BY symbol
), by_day AS (
    SELECT symbol, open_time::DATE AS d, count(*) AS wanted, count(held) AS held
    FROM expected LEFT JOIN present USING (symbol, open_time) GROUP BY ALL
)
SELECT symbol, date_trunc('month', d)::DATE AS month_start, sum(wanted)::BIGINT AS expected_slots,
    sum(held)::BIGINT AS present_slots, sum(wanted - held)::BIGINT AS missing_slots,
    count(*) FILTER (held = 48) AS full_days
FROM by_day GROUP BY ALL"""
