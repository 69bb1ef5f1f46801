"""Jobs that load the warehouse from files, pages and staged changes, and build its daily rollups.

The incremental load steps modify a :class:`Warehouse` without committing, so batch and streaming jobs can
compose them. Each job commits dimensions, facts and its own audit records atomically: it can be interrupted
at any point, and a rerun produces the same tables.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.faults import first_reason
from wickwork.operators import facts
from wickwork.operators.dimensions import observed_symbols
from wickwork.operators.joins import filter_by_keys
from wickwork.operators.ordering import split_into_ranges
from wickwork.operators.quality import missing_required_columns, validate_files_for_load
from wickwork.schemas import (
    BASE_INTERVAL,
    DAILY_KEY,
    MEASURES,
    REQUIRED_COLUMNS,
    SERIES_KEY,
    STAR_TABLES,
)
from wickwork.session import run_concurrently
from wickwork.sources.candle_files import (
    is_archive,
    list_matching_files,
    open_candles,
    open_files,
)
from wickwork.sources.file_listing import FILE_IDENTITY_COLUMNS, assign_new_file_ids
from wickwork.sources.pages import (
    get_invalid_pages,
    parse_page_log,
    prepare_warehouse_rows,
)
from wickwork.sources.scratch import pin, new_scratch_path
from wickwork.sources.table_set import collect_partition_values
from wickwork.sources.tables import (
    MissingColumnsError,
    create_empty_table,
    read_table,
    write_table,
)
from wickwork.sources.warehouse import (
    INSERTED_BY,
    MERGE_KEY,
    SYMBOL_BUCKETS,
    Warehouse,
    read_star_tables,
)

LEDGER = "load_ledger"
LEDGER_COLUMNS = {
    "file_id": "bigint",
    "bar_interval": "string",
    "status": "string",
    "reason": "string",
    "row_count": "bigint",
    "inserted_rows": "bigint",
    "replaced_rows": "bigint",
    **FILE_IDENTITY_COLUMNS,
    "missing_columns": "array<string>",
}

# IDs for landed files start above this offset to avoid collisions with archive file IDs.
LANDED_IDS_ABOVE = 2**62


def create_warehouse(
    spark: SparkSession,
    warehouse: str,
    stored: str | None = None,
    tables: Sequence[str] = STAR_TABLES,
    fact_period: str = "month",
    symbol_buckets: int = SYMBOL_BUCKETS,
) -> Warehouse:
    """Create the star schema if it does not exist, and migrate ``tables`` from the ``stored`` path if given."""
    dwh = Warehouse.create(spark, warehouse, fact_period, symbol_buckets)
    if stored is not None:
        dwh.take_over(read_star_tables(spark, stored, tables))
        dwh.publish()
    return dwh


def read_ledger(dwh: Warehouse) -> DataFrame:
    """Return the load status of every processed file. ``path`` is set only for landed files."""
    dwh.tables.declare(LEDGER, LEDGER_COLUMNS)
    return dwh.tables.read(LEDGER, extra_columns=LEDGER_COLUMNS)


def _upsert_candles(
    dwh: Warehouse, candles: DataFrame, symbols: DataFrame, source: str, order: str
) -> DataFrame:
    """Upsert valid candles into the dimension and fact tables, and return the rewritten fact partitions.

    Duplicate keys resolve to the row with the highest ``source``, then ``order``. A single pass over the key
    columns finds the distinct timestamps and symbol-date pairs, which determine the affected partitions. That
    pass needs no surrogate keys, so it runs concurrently with symbol ID assignment.
    """
    candle_keys = candles.select(
        "open_time", "symbol", F.col("open_time").cast("date").alias("d")
    )
    distinct_keys = candle_keys.groupingSets(
        [["open_time"], ["symbol", "d"]], *candle_keys.columns
    ).count()
    distinct_keys, _ = run_concurrently(
        dwh.spark, partial(pin, distinct_keys), partial(dwh.add_symbols, symbols)
    )
    times = distinct_keys.filter(F.isnull("d")).select("open_time")
    dim_symbol = dwh.table("dim_symbol")

    def get_affected_partitions() -> list[int]:
        symbol_days = distinct_keys.select(
            "symbol", F.col("d").cast("timestamp_ntz").alias("open_time")
        ).dropna()
        return collect_partition_values(
            facts.with_fact_keys(symbol_days, dim_symbol), dwh.partition("fact_ohlcv")
        )

    def build_incoming_facts() -> DataFrame:
        keyed_candles = facts.with_fact_keys(candles, dim_symbol)
        return keyed_candles.select(
            *MERGE_KEY, source, order, *MEASURES, F.col(source).alias(INSERTED_BY)
        )

    def merge_facts() -> DataFrame:
        incoming_facts, partitions = run_concurrently(
            dwh.spark, build_incoming_facts, get_affected_partitions
        )
        return dwh.merge_facts(incoming_facts, source, partitions)

    return run_concurrently(
        dwh.spark,
        merge_facts,
        partial(dwh.add_dates, times),
        partial(dwh.add_datetimes, times),
    )[0]


def _load_validated_files(
    dwh: Warehouse, candles: DataFrame, verdicts: DataFrame, source: str, interval: str
) -> DataFrame:
    """Upsert candles from valid files, record all files in the ledger and return the rewritten facts.

    ``verdicts`` holds the validation result for each file; a null ``reason`` means the file is valid.
    """
    is_valid = F.isnull("reason")
    previous_max_id = dwh.last_id("ohlcv_id")
    accepted = filter_by_keys(
        candles, verdicts.filter(is_valid), "file_id"
    ).withColumnRenamed("file_id", source)
    rewritten = _upsert_candles(
        dwh,
        accepted,
        verdicts.filter(is_valid).select("symbol").distinct(),
        source,
        "row_id",
    )

    new_facts = rewritten.filter(F.col("ohlcv_id") > previous_max_id)
    insert_counts = new_facts.groupBy(F.col(INSERTED_BY).alias("file_id")).agg(
        F.count("*").alias("inserted_rows")
    )
    audit_columns = {
        "bar_interval": F.lit(interval),
        "status": F.when(is_valid, "loaded").otherwise("rejected"),
        "replaced_rows": F.when(
            is_valid, F.col("row_count") - F.col("inserted_rows")
        ).otherwise(0),
    }
    entries = (
        verdicts.join(insert_counts, "file_id", "left")
        .fillna({"inserted_rows": 0})
        .withColumns(audit_columns)
    )
    conformed_entries = create_empty_table(dwh.spark, LEDGER_COLUMNS).unionByName(
        entries, allowMissingColumns=True
    )
    dwh.tables.append(LEDGER, conformed_entries.select(*LEDGER_COLUMNS), compact=True)
    return rewritten


def load_new_files(
    dwh: Warehouse, candles: DataFrame, interval: str = BASE_INTERVAL
) -> DataFrame | None:
    """Load or reject each unprocessed archive file as a whole, and record the result in the ledger.

    Returns the facts that may have changed, or None if there are no new files. For the part of the archive
    before the first pending file, only the file IDs are read.
    """
    matches_interval = F.col("bar_interval") == interval
    processed_files = (
        read_ledger(dwh)
        .filter(matches_interval & F.isnull("path"))
        .select("file_id", "status")
    )

    def filter_pending(files: DataFrame) -> DataFrame:
        # Avoid an anti join: Spark would push it below the aggregation and shuffle every candle by file_id.
        return (
            files.join(processed_files, "file_id", "left")
            .filter(F.isnull("status"))
            .drop("status")
        )

    min_pending_id = (
        filter_pending(candles.filter(matches_interval).select("file_id").distinct())
        .agg(F.min("file_id"))
        .first()[0]
    )
    if min_pending_id is None:
        return None
    recent = candles.filter(matches_interval & (F.col("file_id") >= min_pending_id))
    validated_files = pin(filter_pending(validate_files_for_load(recent)))
    return _load_validated_files(
        dwh, recent, validated_files, "file_id", interval
    ).filter(F.col("file_id") >= min_pending_id)


def load_landed_files(
    dwh: Warehouse, folder: str, interval: str = BASE_INTERVAL
) -> DataFrame | None:
    """Load or reject each new file of one interval in a landing folder, and record the result in the ledger.

    Returns the validation results, or None if there are no new files. Files whose path, modification time and
    size are already in the ledger are not opened. New files are read once and staged in the shared scratch
    directory, so validation and loading see the same rows.
    """
    processed_files = read_ledger(dwh).filter(F.isnotnull("path"))
    new_files = assign_new_file_ids(
        list_matching_files(dwh.spark, folder, interval),
        processed_files,
        LANDED_IDS_ABOVE,
    )
    if new_files.isEmpty():
        return None
    landed = open_files(new_files)
    parsed_rows = landed.parsed().select(
        "row_id", "file_id", "bar_interval", "nanos", "damaged", *REQUIRED_COLUMNS
    )
    candles = write_table(parsed_rows, new_scratch_path(dwh.spark, "landed"), "candles")
    failure_checks = {
        "unreadable": ~F.col("readable") | (F.col("reason") == "unreadable"),
        "empty": F.col("row_count") == 0,
        "missing_columns": F.size(missing_required_columns()) > 0,
    }
    file_results = landed.files.join(
        validate_files_for_load(candles).drop("row_count"), "file_id", "left"
    ).fillna({"row_count": 0})
    file_results = file_results.withColumn(
        "reason", F.coalesce(first_reason(failure_checks), "reason")
    )
    missing_columns = F.when(
        F.col("reason") == "missing_columns", missing_required_columns()
    ).otherwise(F.array())
    validated_files = pin(file_results.withColumn("missing_columns", missing_columns))
    _load_validated_files(
        dwh,
        candles.withColumn("num_trades", F.round("num_trades")),
        validated_files,
        "landed_id",
        interval,
    )
    return validated_files


def load_in_stages(
    dwh: Warehouse, candles: DataFrame, stages: int, interval: str = BASE_INTERVAL
) -> Iterator[int]:
    """Load files in batches ordered by file ID, committing each batch and then yielding the warehouse version."""
    for batch in split_into_ranges(
        candles.filter(F.col("bar_interval") == interval), "file_id", stages
    ):
        if load_new_files(dwh, batch, interval) is not None:
            dwh.publish()
        yield dwh.tables.edition


def load_files(
    spark: SparkSession,
    source: str,
    warehouse: str,
    interval: str = BASE_INTERVAL,
    stages: int = 1,
    exchange: str | None = None,
    quote_assets: Sequence[str] | None = None,
    lenient: bool = False,
) -> Warehouse:
    """Validate candle files and upsert them into the warehouse, with later files taking precedence.

    The ledger records the status and any rejection reason for every file, including corrupt ones. Files already
    in the ledger are skipped, so a restart resumes where the last run stopped. A landed file with missing required
    columns does not block other files, but raises ``MissingColumnsError`` after the commit unless ``lenient`` is
    set. For an archive source, more ``stages`` reduce the work lost on interruption but rewrite partitions more
    often.
    """
    dwh = Warehouse.open(spark, warehouse)
    dwh.describe_symbols(exchange, quote_assets)
    if is_archive(spark, source):
        candles = open_candles(spark, source, needed=("file_id", "row_id")).candles
        list(load_in_stages(dwh, candles, stages, interval))
    elif (validated_files := load_landed_files(dwh, source, interval)) is not None:
        dwh.publish()
        if not lenient and (
            file := validated_files.filter("reason = 'missing_columns'")
            .orderBy("path")
            .first()
        ):
            missing_columns = ", ".join(file.missing_columns)
            raise MissingColumnsError(
                f"{file.path} lacks the columns {missing_columns}; {LEDGER} accounts for all files"
            )
    return dwh


def load_symbols(
    spark: SparkSession,
    source: str,
    warehouse: str,
    exchange: str | None = None,
    quote_assets: Sequence[str] | None = None,
) -> Warehouse:
    """Upsert the archive's symbols, routing those that exceed the length limit to ``overlong_symbols``."""
    dwh = Warehouse.open(spark, warehouse)
    dwh.describe_symbols(exchange, quote_assets)
    symbols = pin(observed_symbols(open_candles(spark, source, needed=()).candles))
    run_concurrently(
        spark,
        partial(dwh.add_symbols, symbols.filter(~F.col("too_long"))),
        partial(
            dwh.tables.replace,
            "overlong_symbols",
            symbols.filter("too_long").drop("too_long"),
        ),
    )
    dwh.publish()
    return dwh


def load_pages(
    spark: SparkSession, source: str, warehouse: str, interval: str = BASE_INTERVAL
) -> Warehouse:
    """Load valid candles from the page log, refresh their daily facts, and quarantine invalid pages and rows."""
    dwh = Warehouse.create(spark, warehouse)
    parsed = pin(
        parse_page_log(
            read_table(spark, source, "kline_pages").filter(
                F.col("bar_interval") == interval
            )
        )
    )
    rows = pin(prepare_warehouse_rows(parsed))
    invalid_rows = rows.filter(F.isnotnull("reason")).select(
        "page_id", "position", *SERIES_KEY, "fields", "reason"
    )

    def load_valid_rows() -> None:
        valid_rows = rows.filter(F.isnull("reason"))
        rewritten = _upsert_candles(
            dwh, valid_rows, observed_symbols(valid_rows), "page_id", "position"
        )
        dwh.refresh_days(rewritten.filter(F.isnotnull("page_id")), interval)

    run_concurrently(
        spark,
        load_valid_rows,
        partial(
            dwh.tables.append_new,
            "quarantined_pages",
            get_invalid_pages(parsed),
            ["page_id"],
        ),
        partial(
            dwh.tables.append_new,
            "quarantined_page_rows",
            invalid_rows,
            ["page_id", "position"],
        ),
    )
    dwh.publish()
    return dwh


def apply_staged_changes(dwh: Warehouse, staged_changes: DataFrame) -> DataFrame:
    """Apply the latest valid change to each fact, quarantine invalid changes and return the applied changes."""
    validated_changes = pin(
        facts.validate_changes(
            staged_changes, dwh.table("dim_symbol"), dwh.table("dim_datetime")
        )
    )

    def merge_valid_changes() -> DataFrame:
        latest_changes = pin(facts.get_latest_valid_changes(validated_changes))
        dwh.merge_facts(latest_changes, source="change_id")
        return latest_changes

    def quarantine_invalid_changes() -> None:
        dwh.tables.append_new(
            "quarantined_changes",
            validated_changes.filter(F.isnotnull("reason")),
            ["change_id"],
        )

    return run_concurrently(dwh.spark, merge_valid_changes, quarantine_invalid_changes)[
        0
    ]


def merge_staged(
    spark: SparkSession, source: str, warehouse: str
) -> dict[str, DataFrame]:
    """Merge staged changes into the fact table, and return every fact with the ``action`` applied to it."""
    pre_merge, dwh = (Warehouse.open(spark, warehouse) for _ in range(2))
    applied_changes = apply_staged_changes(
        dwh, read_table(spark, source, "staged_facts")
    )
    dwh.publish()
    affected_partitions = collect_partition_values(
        applied_changes, dwh.partition("fact_ohlcv")
    )
    rewritten = facts.with_change_actions(
        pre_merge.table("fact_ohlcv", affected_partitions),
        dwh.facts_with_sources(affected_partitions),
    )
    unaffected_facts = dwh.table(
        "fact_ohlcv", dwh.tables.partitions("fact_ohlcv") - set(affected_partitions)
    )
    unchanged = unaffected_facts.withColumn("action", F.lit("unchanged"))
    return {
        "facts": rewritten.select(*unchanged.columns).unionByName(unchanged),
        "quarantined_changes": dwh.table("quarantined_changes"),
    }


def refresh_staged_days(
    spark: SparkSession, source: str, warehouse: str, interval: str = BASE_INTERVAL
) -> dict[str, DataFrame]:
    """Merge staged changes and rebuild only the affected daily facts.

    Returns the rebuilt bars, including those excluded from the daily fact table, with ``daily_id`` where one exists.
    """
    dwh = Warehouse.open(spark, warehouse)
    refreshed_days = dwh.refresh_days(
        apply_staged_changes(dwh, read_table(spark, source, "staged_facts")), interval
    )
    dwh.publish()
    daily_ids = dwh.table("fact_ohlcv_daily").select(*DAILY_KEY, "daily_id")
    return {"refreshed_days": refreshed_days.join(daily_ids, list(DAILY_KEY), "left")}


def roll_up_days(
    spark: SparkSession, warehouse: str, interval: str = BASE_INTERVAL
) -> Warehouse:
    """Rebuild the daily facts for all days with stored candles, leaving other daily facts unchanged."""
    dwh = Warehouse.open(spark, warehouse)
    dwh.roll_up(interval)
    dwh.publish()
    return dwh
