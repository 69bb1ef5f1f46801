"""Queries that build, update, audit and export the star schema.

Queries that modify data run against a new warehouse seeded with the stored tables they need.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.times import date_key_from_time_key
from wickwork.operators import audits, facts
from wickwork.plans import export, loading, reports
from wickwork.schemas import (
    DAILY_KEY,
    DAILY_VOLUMES,
    FACT_KEY,
    MEASURES,
    PRICES,
    STAR_TABLES,
)
from wickwork.session import run_concurrently
from wickwork.sources.database import in_process_database
from wickwork.sources.scratch import new_scratch_path
from wickwork.sources.tables import read_table, read_tables, create_literal_table
from wickwork.sources.warehouse import Warehouse

DAILY_FIGURES = (*PRICES, *DAILY_VOLUMES, "season_id")
LOADED_TABLES = ("dim_symbol", "dim_date", "dim_datetime", "fact_ohlcv")
MERGED_TABLES = ("dim_symbol", "dim_datetime", "fact_ohlcv")


def copy_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from ``data_dir``."""
    return loading.create_warehouse(
        spark, new_scratch_path(spark, "warehouse"), data_dir, tables
    )


def _flag_new(
    before: Warehouse, after: Warehouse, name: str, surrogate_key: str
) -> DataFrame:
    return after.table(name).withColumn(
        "is_new", F.col(surrogate_key) > before.last_id(surrogate_key)
    )


def _flag_inserted(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    join_key = before_df.columns[0]
    return after_df.join(
        before_df.select(join_key, F.lit(False).alias("is_new")), join_key, "left"
    ).fillna({"is_new": True})


def _describe_tables(warehouse: Warehouse, count_alias: str) -> DataFrame:
    def describe_table(name: str) -> DataFrame:
        df = warehouse.table(name)
        metadata_columns = F.lit(name).alias("table_name"), F.lit(df.columns).alias(
            "column_names"
        )
        return df.agg(*metadata_columns, F.count("*").alias(count_alias))

    return reduce(DataFrame.unionByName, map(describe_table, STAR_TABLES))


def create_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the stored rows and rerun creation; return columns and row counts per table."""
    warehouse = loading.create_warehouse(spark, new_scratch_path(spark, "warehouse"))
    initial_df = _describe_tables(warehouse, "rows_when_created")
    warehouse.take_over(read_tables(spark, data_dir, STAR_TABLES))
    warehouse.publish()
    rerun_df = _describe_tables(
        loading.create_warehouse(spark, warehouse.location), "rows_after_rerun"
    )
    return initial_df.join(rerun_df.drop("column_names"), "table_name")


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid candle files into a copy of the warehouse and return all facts, flagging new rows."""
    before = copy_warehouse(spark, data_dir, LOADED_TABLES)
    after = loading.load_files(spark, data_dir, before.location)
    facts_df = facts.with_symbols(
        _flag_new(before, after, "fact_ohlcv", "ohlcv_id"), after.table("dim_symbol")
    )
    return facts_df.select(
        "symbol", "datetime_id", "bar_interval", "ohlcv_id", *MEASURES, "vwap", "is_new"
    )


def load_restart_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after half the files, restart it and return each file's load status and row counts."""
    warehouse = copy_warehouse(spark, data_dir, LOADED_TABLES)
    next(
        loading.load_in_stages(
            warehouse, read_table(spark, data_dir, "candles"), stages=2
        )
    )
    after_restart = loading.load_files(spark, data_dir, warehouse.location)
    return loading.read_ledger(after_restart).select(
        "file_id", "status", "row_count", "inserted_rows", "replaced_rows"
    )


def daily_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored 30-minute facts to daily grain and return all daily facts, flagging new rows."""
    before = copy_warehouse(
        spark, data_dir, ("dim_date", "dim_datetime", "fact_ohlcv", "fact_ohlcv_daily")
    )
    after = loading.roll_up_days(spark, before.location)
    daily_df = _flag_new(before, after, "fact_ohlcv_daily", "daily_id")
    return daily_df.select(*DAILY_KEY, "daily_id", *DAILY_FIGURES, "is_new")


def daily_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged changes and return the affected daily facts with their existing IDs (null for new rows)."""
    before = copy_warehouse(spark, data_dir, (*LOADED_TABLES, "fact_ohlcv_daily"))
    refreshed_df = loading.refresh_staged_days(spark, data_dir, before.location)[
        "refreshed_days"
    ]
    stored_id = F.when(
        F.col("daily_id") <= before.last_id("daily_id"), F.col("daily_id")
    )
    return refreshed_df.select(
        *DAILY_KEY, *DAILY_FIGURES, stored_id.alias("stored_daily_id")
    )


def merge_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged changes and return all facts, labelled as inserted, updated or unchanged."""
    merge_result = loading.merge_staged(
        spark, data_dir, copy_warehouse(spark, data_dir, MERGED_TABLES).location
    )
    return merge_result["facts"].select(
        *FACT_KEY, "ohlcv_id", *MEASURES, "vwap", "action"
    )


def files_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candle files into an empty warehouse and report risk and return by month of the year."""
    locations = new_scratch_path(spark, "warehouse"), new_scratch_path(spark, "report")
    return reports.files_to_report(spark, data_dir, *locations)["monthly_risk_return"]


def pages_to_daily_facts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily facts from the page log alone and return each with its source candle count."""
    warehouse = loading.load_pages(
        spark, data_dir, new_scratch_path(spark, "warehouse")
    )
    date_key = date_key_from_time_key(F.col("datetime_id")).alias("date_id")
    counts_df = (
        warehouse.table("fact_ohlcv")
        .groupBy("symbol_id", date_key)
        .agg(F.count("*").alias("candle_count"))
    )
    daily_df = facts.with_symbols(
        warehouse.daily_bars().join(counts_df, list(DAILY_KEY)),
        warehouse.table("dim_symbol"),
    )
    return daily_df.select("symbol", "date_id", "candle_count", *DAILY_FIGURES)


def dim_symbol_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's symbols and return the symbol dimension, flagging new rows."""
    before = copy_warehouse(spark, data_dir, ["dim_symbol"])
    symbols_df = _flag_new(
        before,
        loading.load_symbols(spark, data_dir, before.location),
        "dim_symbol",
        "symbol_id",
    )
    return symbols_df.select("symbol", *symbols_df.drop("symbol").columns)


def dim_date_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert any new dates from the archive and return the date dimension, flagging new rows."""
    warehouse = copy_warehouse(spark, data_dir, ["dim_date"])
    existing_df = warehouse.table("dim_date")
    warehouse.add_dates(read_table(spark, data_dir, "candles"))
    warehouse.publish()
    return _flag_inserted(existing_df, warehouse.table("dim_date"))


def dim_datetime_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert any new open times from the archive and return the datetime dimension, flagging new rows."""
    warehouse = copy_warehouse(spark, data_dir, ["dim_datetime"])
    existing_df = warehouse.table("dim_datetime")
    warehouse.add_datetimes(read_table(spark, data_dir, "candles"))
    warehouse.publish()
    return _flag_inserted(existing_df, warehouse.table("dim_datetime"))


def database_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six tables twice to an in-process database and return control totals for the rows read back."""
    with in_process_database(spark) as database:
        export.export_warehouse(spark, data_dir, database)
        return export.export_warehouse(spark, data_dir, database, verify=True)[
            "control_totals"
        ]


def database_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the warehouse to a database with key constraints, then run two rounds of staged merge and resync.

    Return the inserted and updated row counts and the target's control totals per sync round and table.
    """
    location = copy_warehouse(spark, data_dir, MERGED_TABLES).location
    rows = []
    tables = read_tables(spark, data_dir, STAR_TABLES)
    output_path = new_scratch_path(spark, "sync")
    totals_schema = {
        name: export.CONTROL_TOTALS[name]
        for name in ("row_count", "close_sum", "volume_sum")
    }
    with in_process_database(spark) as database:
        for sync_round in (1, 2, 3):
            if sync_round > 1:
                loading.merge_staged(spark, data_dir, location)
            tables["fact_ohlcv"] = Warehouse.open(spark, location).table("fact_ohlcv")
            sync_counts = export.sync_tables(tables, database, output_path)[
                "sent_rows"
            ].collect()
            target_totals = run_concurrently(
                spark,
                *[
                    partial(export.held_totals, spark, database, row.table_name)
                    for row in sync_counts
                ]
            )
            rows += [
                (sync_round, *row, *(totals[name] for name in totals_schema))
                for row, totals in zip(sync_counts, target_totals)
            ]
    return create_literal_table(
        spark, {"sync_round": "int", **export.SENT_ROWS, **totals_schema}, rows
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, not-null and length constraint violations in the warehouse and staged facts."""
    return audits.count_constraint_violations(
        read_tables(spark, data_dir, (*STAR_TABLES, "staged_facts"))
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the warehouse and staged facts that have no matching dimension row."""
    return audits.find_orphan_keys(
        read_tables(spark, data_dir, (*STAR_TABLES, "staged_facts"))
    )


def stale_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily facts that a rollup would insert or update, showing how stale the dashboards are."""
    tables = read_tables(spark, data_dir, STAR_TABLES)
    rebuilt_df = facts.build_daily_facts(
        facts.get_dated_facts(tables["fact_ohlcv"], tables["dim_datetime"]),
        tables["dim_date"],
    )
    return audits.find_stale_days(
        tables["fact_ohlcv_daily"],
        rebuilt_df.filter(~facts.has_daily_volume_overflow()),
    )


def rank_in_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored 30-minute candles per symbol and day in both ascending and descending time order."""
    facts_df, datetime_df = (
        read_table(spark, data_dir, name) for name in ("fact_ohlcv", "dim_datetime")
    )
    return facts.rank_in_day(facts.get_dated_facts(facts_df, datetime_df))


def reconcile_archive_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the stored facts per symbol and day, showing what a load would insert or update."""
    return audits.reconcile(
        *read_tables(spark, data_dir, ("candles", "fact_ohlcv", "dim_symbol")).values()
    )
