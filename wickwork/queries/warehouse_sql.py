"""DuckDB SQL reference implementations of the warehouse queries. New surrogate keys are arbitrary and left null."""

from wickwork.queries.downloads_sql import PAGES
from wickwork.queries.inputs_sql import (
    FACT_MEASURE_CASTS,
    DAILY_AGGREGATES,
    DAILY_RANGE,
    DATETIME_ID,
    INTRADAY_RETURN,
    INVALID_OHLC,
    MEASURE_LIST,
    HAS_NEGATIVE_MEASURE,
    PANEL,
    SEASON_ID,
    VWAP,
    for_each_column,
    null_cells,
)
from wickwork.schemas import (
    DAILY_VOLUMES,
    FOREIGN_KEYS,
    MEASURES,
    NATURAL_KEYS,
    PRICES,
    STAR_TABLES,
    TABLES,
    primary_key,
)

_DAILY_VALUE_COLUMNS = [*PRICES, *DAILY_VOLUMES, "season_id"]

LOADED_CANDLES_CTE = f"""
file_rows AS (
    SELECT file_id, row_id, symbol AS raw_symbol, upper(symbol) AS symbol, bar_interval, open_time,
        {DATETIME_ID} AS datetime_id, {HAS_NEGATIVE_MEASURE} OR {INVALID_OHLC} AS invalid, {FACT_MEASURE_CASTS}
    FROM candles WHERE bar_interval = '30m'
), accepted AS (
    SELECT file_id FROM file_rows GROUP BY file_id
    HAVING NOT bool_or(invalid OR {null_cells(["symbol", "open_time", *MEASURES])} > 0)
        AND count(DISTINCT symbol) = 1 AND max(length(symbol)) <= 20
        AND count(DISTINCT (raw_symbol, open_time)) = count(*)
), loaded AS (
    SELECT * FROM file_rows JOIN accepted USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY symbol, datetime_id ORDER BY file_id DESC, row_id DESC) = 1
)"""

LOADED_DAYS_CTE = f"""loaded_days AS (
    SELECT symbol, datetime_id // 1000000000 AS date_id, month(open_time)::INT AS month,
        count(*) AS candle_count, {DAILY_AGGREGATES}
    FROM loaded GROUP BY 1, 2, 3
)"""

MERGED_FACTS_CTE = f"""
winners AS (
    SELECT * FROM staged_facts
    WHERE {null_cells(TABLES["staged_facts"])} = 0 AND length(bar_interval) <= 10
        AND symbol_id IN (SELECT symbol_id FROM dim_symbol) AND datetime_id IN (SELECT datetime_id FROM dim_datetime)
    QUALIFY row_number() OVER (PARTITION BY symbol_id, datetime_id, bar_interval ORDER BY change_id DESC) = 1
), merged AS (
    SELECT symbol_id, datetime_id, bar_interval, ohlcv_id, {for_each_column("coalesce(w.$, f.$) AS $")}, change_id,
        CASE WHEN ohlcv_id IS NULL THEN 'inserted' WHEN {for_each_column("w.$ != f.$", between=" OR ")} THEN 'updated'
            ELSE 'unchanged' END AS action
    FROM fact_ohlcv f FULL JOIN winners w USING (symbol_id, datetime_id, bar_interval)
)"""

_STORED_FACTS_CTE = (
    "stored AS (SELECT * FROM fact_ohlcv JOIN dim_symbol USING (symbol_id))"
)


def _daily_rollup_sql(fact_table: str, having_condition: str = "true") -> str:
    return f"""
    SELECT symbol_id, date_id, {DAILY_AGGREGATES}, {SEASON_ID} AS season_id
    FROM {fact_table} JOIN dim_datetime USING (datetime_id) JOIN dim_date USING (date_id)
    WHERE bar_interval = '30m' GROUP BY symbol_id, date_id, month HAVING {having_condition}"""


def _table_creation_summary_sql(table: str) -> str:
    columns = [*TABLES[table], *(["vwap"] if table == "fact_ohlcv" else [])]
    seed_row_count, source = (0, table)
    if table == "dim_season":
        seed_row_count = 4
        source = "(SELECT season_id FROM dim_season UNION SELECT unnest([1, 2, 3, 4]))"
    return f"""
    SELECT '{table}' AS table_name, {columns} AS column_names, {seed_row_count}::BIGINT AS rows_when_created,
        count(*) AS rows_after_rerun
    FROM {source}"""


def _control_totals_sql(table: str) -> str:
    close_sum, volume_sum = (
        ("sum(close)", "sum(volume)") if "close" in TABLES[table] else ("NULL", "NULL")
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, sum(#1)::DECIMAL(38, 0) AS id_sum,
        coalesce(sum({null_cells(TABLES[table])}), 0)::BIGINT AS null_cells,
        {close_sum}::DECIMAL(38, 6) AS close_sum, {volume_sum}::DECIMAL(38, 8) AS volume_sum
    FROM {table}"""


def _constraint_violations_sql(table: str) -> str:
    schema = TABLES[table]
    natural_key = NATURAL_KEYS[table]
    nullable_column = "season_id" if table == "fact_ohlcv_daily" else "launch_date"
    max_lengths = {"bar_interval": 10, "exchange": 30}
    length_violation_exprs = [
        f"count(*) FILTER (length({name}) > {max_lengths.get(name, 20)})"
        for name in schema
        if schema[name] == "string"
    ]
    non_null_key_filter = f"FILTER ({null_cells(natural_key)} = 0)"
    return f"""
    SELECT '{table}' AS table_name, unnest(['primary_key', 'unique_key', 'not_null', 'length']) AS rule_name,
        unnest([
            count(*) - count(DISTINCT #1),
            count(*) {non_null_key_filter} - count(DISTINCT ({", ".join(natural_key)})) {non_null_key_filter},
            coalesce(sum({null_cells(name for name in schema if name != nullable_column)}), 0),
            {" + ".join(length_violation_exprs) or 0}
        ])::BIGINT AS violations
    FROM {table}"""


def _orphan_keys_sql(table: str, foreign_key: str) -> str:
    return f"""
    SELECT '{table}' AS child_table, '{foreign_key}' AS child_column, {foreign_key} AS missing_id, count(*) AS row_count
    FROM {table} ANTI JOIN dim_{foreign_key.removesuffix("_id")} USING ({foreign_key})
    WHERE {foreign_key} IS NOT NULL GROUP BY {foreign_key}"""


def _published(
    sync_round: int,
    table: str,
    source: str,
    insert_condition: str,
    update_condition: str = "false",
) -> str:
    close_sum, volume_sum = (
        ("sum(close)", "sum(volume)") if "close" in TABLES[table] else ("NULL", "NULL")
    )
    return f"""
    SELECT {sync_round} AS sync_round, '{table}' AS table_name, count(*) FILTER ({insert_condition}) AS inserted_rows,
        count(*) FILTER ({update_condition}) AS updated_rows, count(*) AS row_count,
        {close_sum}::DECIMAL(38, 6) AS close_sum, {volume_sum}::DECIMAL(38, 8) AS volume_sum
    FROM {source} WHERE {_publishable_predicate(table)}"""


def _publishable_predicate(table: str) -> str:
    parent_tables = {
        key: f"dim_{key.removesuffix('_id')}" for key in FOREIGN_KEYS.get(table, ())
    }
    foreign_key_checks = [
        f"({key} IS NULL OR {key} IN (SELECT {key} FROM {parent} WHERE {_publishable_predicate(parent)}))"
        for key, parent in parent_tables.items()
    ]
    pk_column = primary_key(table)
    natural_key = ", ".join(NATURAL_KEYS[table])
    return " AND ".join(
        [
            *foreign_key_checks,
            f"({pk_column} IS NULL OR {pk_column} IN (SELECT min({pk_column}) FROM {table} GROUP BY {natural_key}))",
        ]
    )


_VALID_DAILY_ROLLUP = (
    f"FROM ({_daily_rollup_sql('fact_ohlcv')}) WHERE {null_cells(DAILY_VOLUMES)} = 0"
)

DATABASE_INCREMENTAL_SYNC = f"WITH {MERGED_FACTS_CTE}" + " UNION ALL ".join(
    [
        *(_published(1, table, table, "true") for table in STAR_TABLES),
        *(
            _published(sync_round, name, name, "false")
            for sync_round in (2, 3)
            for name in STAR_TABLES
            if name != "fact_ohlcv"
        ),
        _published(
            2, "fact_ohlcv", "merged", "action = 'inserted'", "action = 'updated'"
        ),
        _published(3, "fact_ohlcv", "merged", "false"),
    ]
)

CREATE_WAREHOUSE_JOB = " UNION ALL ".join(map(_table_creation_summary_sql, STAR_TABLES))

DATABASE_EXPORT_ROUND_TRIP = " UNION ALL ".join(map(_control_totals_sql, STAR_TABLES))

CONSTRAINT_AUDIT = " UNION ALL ".join(map(_constraint_violations_sql, NATURAL_KEYS))

ORPHAN_KEY_AUDIT = " UNION ALL ".join(
    _orphan_keys_sql(table, key) for table, keys in FOREIGN_KEYS.items() for key in keys
)

LOAD_WAREHOUSE_JOB = f"""
WITH {LOADED_CANDLES_CTE}, {_STORED_FACTS_CTE}
SELECT *, {VWAP} AS vwap, ohlcv_id IS NULL AS is_new
FROM (
    SELECT symbol, datetime_id, bar_interval, ohlcv_id, {for_each_column("coalesce(l.$, s.$) AS $")}
    FROM stored s FULL JOIN loaded l USING (symbol, datetime_id, bar_interval)
)"""

LOAD_RESTART_LEDGER = f"""
WITH {LOADED_CANDLES_CTE}, {_STORED_FACTS_CTE}, inserts AS (
    SELECT row_id, true AS inserted
    FROM file_rows JOIN accepted USING (file_id) ANTI JOIN stored USING (symbol, datetime_id, bar_interval)
    QUALIFY row_number() OVER (PARTITION BY symbol, datetime_id ORDER BY file_id, row_id) = 1
)
SELECT file_id, CASE WHEN file_id IN (FROM accepted) THEN 'loaded' ELSE 'rejected' END AS status,
    count(*) AS row_count, count(inserted) AS inserted_rows,
    count(*) FILTER (inserted IS NULL AND file_id IN (FROM accepted)) AS replaced_rows
FROM file_rows LEFT JOIN inserts USING (row_id) GROUP BY file_id"""

DAILY_ROLLUP_JOB = f"""
SELECT symbol_id, date_id, daily_id, {for_each_column("CASE WHEN r.open IS NULL THEN s.$ ELSE r.$ END AS $", _DAILY_VALUE_COLUMNS)},
    daily_id IS NULL AS is_new
FROM fact_ohlcv_daily s FULL JOIN ({_VALID_DAILY_ROLLUP}) r USING (symbol_id, date_id)"""

_CHANGED_COLUMN_TEMPLATE = "CASE WHEN r.$ IS DISTINCT FROM s.$ THEN '$' END"
STALE_DAILY_FACTS = f"""
SELECT symbol_id, date_id, daily_id, CASE WHEN daily_id IS NULL THEN 'absent' ELSE 'outdated' END AS state,
    list_filter([{for_each_column(_CHANGED_COLUMN_TEMPLATE, _DAILY_VALUE_COLUMNS)}], lambda name: name IS NOT NULL) AS differing_columns
FROM ({_VALID_DAILY_ROLLUP}) r LEFT JOIN fact_ohlcv_daily s USING (symbol_id, date_id)
WHERE len(differing_columns) > 0"""

DAILY_INCREMENTAL_REFRESH = f"""
WITH {MERGED_FACTS_CTE}
SELECT r.*, daily_id AS stored_daily_id
FROM ({_daily_rollup_sql("merged", "count(change_id) > 0")}) r LEFT JOIN fact_ohlcv_daily USING (symbol_id, date_id)"""

MERGE_STAGED_FACTS = f"""
WITH {MERGED_FACTS_CTE}
SELECT symbol_id, datetime_id, bar_interval, ohlcv_id, {MEASURE_LIST}, {VWAP} AS vwap, action FROM merged"""

FILES_TO_REPORT_RUN = f"""
WITH {LOADED_CANDLES_CTE}, {LOADED_DAYS_CTE}
SELECT symbol, month, count(*) AS day_count, avg({INTRADAY_RETURN}) AS mean_intraday_return,
    stddev_samp({INTRADAY_RETURN}) AS return_volatility, avg({DAILY_RANGE}) AS mean_daily_range
FROM loaded_days GROUP BY symbol, month"""

PAGES_TO_DAILY_FACTS_RUN = f"""
WITH {PAGES}, valid AS (
    SELECT page_id, "position" FROM page_candles WHERE bar_interval = '30m' AND NOT {HAS_NEGATIVE_MEASURE} AND NOT {INVALID_OHLC}
), loaded AS (
    SELECT * FROM (
        SELECT page_id, "position", upper(symbol) AS symbol, open_time, {DATETIME_ID} AS datetime_id, {FACT_MEASURE_CASTS}
        FROM page_text JOIN valid USING (page_id, "position")
    ) WHERE {null_cells(MEASURES)} = 0 AND length(symbol) <= 20
    QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY page_id DESC, "position" DESC) = 1
), {LOADED_DAYS_CTE}
SELECT * EXCLUDE (month), {SEASON_ID} AS season_id FROM loaded_days"""

DIM_SYMBOL_UPSERT = """
WITH incoming AS (
    SELECT symbol, left(symbol, greatest(length(symbol) - 4, 0)) AS base, right(symbol, 4) AS quote
    FROM (SELECT DISTINCT upper(symbol) AS symbol FROM candles) WHERE length(symbol) <= 20
)
SELECT symbol, symbol_id, coalesce(base, base_asset) AS base_asset, coalesce(quote, quote_asset) AS quote_asset,
    coalesce(exchange, 'Main Venue') AS exchange, launch_date, symbol_id IS NULL AS is_new
FROM dim_symbol FULL JOIN incoming USING (symbol)"""

DIM_DATE_INSERT = """
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT strftime(d, '%Y%m%d')::BIGINT AS id, d, year(d)::INT, month(d)::INT, day(d)::INT, (isodow(d) - 1)::INT,
    week(d)::INT, true
FROM (SELECT DISTINCT open_time::DATE AS d FROM candles WHERE open_time IS NOT NULL)
WHERE d NOT IN (SELECT d FROM dim_date) AND id NOT IN (SELECT date_id FROM dim_date)"""

DIM_DATETIME_INSERT = f"""
SELECT *, false AS is_new FROM dim_datetime
UNION ALL
SELECT id, t, strftime(t, '%Y%m%d')::BIGINT, hour(t)::INT, minute(t)::INT, second(t)::INT, true
FROM (SELECT {DATETIME_ID} AS id, min(open_time) AS t FROM candles WHERE open_time IS NOT NULL GROUP BY id)
WHERE t NOT IN (SELECT dt FROM dim_datetime) AND id NOT IN (SELECT datetime_id FROM dim_datetime)"""

RANK_IN_DAY = """
SELECT ohlcv_id, symbol_id, date_id, datetime_id,
    (rank() OVER (one_day ORDER BY datetime_id))::INT AS row_first,
    (rank() OVER (one_day ORDER BY -datetime_id))::INT AS row_last
FROM fact_ohlcv JOIN dim_datetime USING (datetime_id) WHERE bar_interval = '30m'
WINDOW one_day AS (PARTITION BY symbol_id, date_id)"""

RECONCILE_ARCHIVE_WITH_WAREHOUSE = f"""
WITH {PANEL}, {_STORED_FACTS_CTE}, archived AS (
    SELECT symbol, row_id, {DATETIME_ID} AS datetime_id, {FACT_MEASURE_CASTS}
    FROM panel QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol, datetime_id)
)
SELECT symbol, datetime_id // 1000000000 AS date_id,
    count(*) - count(ohlcv_id) AS only_archive, count(*) - count(row_id) AS only_warehouse,
    count(*) FILTER ({for_each_column("a.$ = s.$", [*PRICES, "volume"], " AND ")}) AS matching,
    count(*) - only_archive - only_warehouse - matching AS differing
FROM archived a FULL JOIN (FROM stored WHERE bar_interval = '30m') s USING (symbol, datetime_id) GROUP BY 1, 2"""
