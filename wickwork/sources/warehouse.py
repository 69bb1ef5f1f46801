"""The star schema: four dimensions and two fact tables in one directory."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.numbers import integer_divide
from wickwork.functions.prices import stored_vwap
from wickwork.functions.times import date_key_from_time_key
from wickwork.operators import dimensions
from wickwork.operators.facts import (
    build_daily_facts,
    get_dated_facts,
    upsert_rows,
    has_daily_volume_overflow,
)
from wickwork.schemas import (
    BASE_INTERVAL,
    DAILY_KEY,
    FACTS,
    NATURAL_KEYS,
    STAR_TABLES,
    TABLES,
    VOLUME_TYPE,
)
from wickwork.session import run_concurrently
from wickwork.sources.scratch import pin
from wickwork.sources.table_set import TableSet, collect_partition_values
from wickwork.sources.tables import read_tables

WAREHOUSE_SCHEMAS = {name: TABLES[name] for name in STAR_TABLES} | {
    "fact_ohlcv": TABLES["fact_ohlcv"] | {"vwap": VOLUME_TYPE}
}
SURROGATE_IDS = ("symbol_id", "ohlcv_id", "daily_id")

# Lineage columns. Each fact records the source that inserted it, and the latest archive file, landed file, page
# and change that wrote it, so that a stale or replayed source of the same type cannot overwrite it.
FACT_SOURCES = ("file_id", "landed_id", "page_id", "change_id")
INSERTED_BY = "inserted_by"

# The fact key with its highest-cardinality column first, because Spark sorts by a prefix of the first column.
MERGE_KEY = ("datetime_id", "symbol_id", "bar_interval")

# Divisors that convert a yyyyMMdd key to a fact partition period. Daily facts use the next coarser period.
PERIOD_DIVISORS = {"day": 1, "month": 100}
PLAUSIBLE_DATE_KEY_RANGE = (1970_01_01, 2199_12_31)

# A partition value is the period followed by a four-digit symbol bucket.
MAX_BUCKETS = 10_000
SYMBOL_BUCKETS = 4

QUARANTINED_DAYS_TABLE = "set_aside_days"
BAR_COLUMNS = {
    name: dtype
    for name, dtype in TABLES["fact_ohlcv_daily"].items()
    if name != "daily_id"
}


class Warehouse:
    """Read and write access to the star schema. Other readers see no changes until :meth:`publish`.

    Facts are partitioned by period and symbol bucket, and a merge reads and writes only the affected
    partitions. Dimensions are appended to, and the write is skipped when there are no new rows.
    """

    def __init__(self, tables: TableSet):
        if "fact_ohlcv" not in tables:
            raise FileNotFoundError(
                f"No warehouse has been created in {tables.location}"
            )
        self.tables = tables
        self.spark = tables.spark
        self.location = tables.location
        tables.declare(QUARANTINED_DAYS_TABLE, BAR_COLUMNS | {"reason": "string"})

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the latest committed version of the warehouse at ``location``."""
        return cls(TableSet(spark, location))

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        fact_period: str = "month",
        symbol_buckets: int = SYMBOL_BUCKETS,
    ) -> "Warehouse":
        """Create any missing tables and seed the four seasons. Idempotent.

        Even the smallest change rewrites a whole partition, so use ``fact_period='day'`` and many
        ``symbol_buckets`` for a large warehouse. Both are fixed when the warehouse is first created.
        """
        if not 1 <= symbol_buckets <= MAX_BUCKETS:
            raise ValueError(f"Choose 1 to {MAX_BUCKETS} symbol buckets")
        tables = TableSet(spark, location)
        tables.notes.setdefault("period_divisor", PERIOD_DIVISORS[fact_period])
        if "fact_ohlcv" not in tables:
            tables.notes["symbol_buckets"] = symbol_buckets
        for name, columns in WAREHOUSE_SCHEMAS.items():
            tables.declare(name, columns)
        warehouse = cls(tables)
        tables.replace(
            "dim_season",
            dimensions.merge_seasons(warehouse.table("dim_season")).coalesce(1),
        )
        warehouse.publish()
        return warehouse

    def table(self, name: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return a snapshot of a table, unaffected by later changes."""
        return self.tables.read(name, partitions)

    def facts_with_sources(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read facts with the ``FACT_SOURCES`` and ``INSERTED_BY`` lineage columns, null for imported facts."""
        return self.tables.read(
            "fact_ohlcv",
            partitions,
            dict.fromkeys((*FACT_SOURCES, INSERTED_BY), "bigint"),
        )

    def last_id(self, column: str) -> int:
        """Return the maximum id across all tables, so a new symbol never reuses an orphaned fact's foreign key."""
        return max(
            (
                value
                for key, value in dict(self.tables.notes).items()
                if key.endswith(f".{column}")
            ),
            default=0,
        )

    def partition(self, name: str) -> Column:
        """Return a fact table's partition expression. Out-of-range date keys map to period 0."""
        divisor = self.tables.notes["period_divisor"]
        date_id = date_key_from_time_key(F.col("datetime_id"))
        if name == "fact_ohlcv_daily":
            divisor, date_id = divisor * 100, F.col("date_id")
        period = F.when(
            date_id.between(*PLAUSIBLE_DATE_KEY_RANGE), integer_divide(date_id, divisor)
        ).otherwise(0)
        if "symbol_buckets" not in self.tables.notes:
            return period
        return period * MAX_BUCKETS + F.pmod(
            F.xxhash64("symbol_id"), F.lit(self.tables.notes["symbol_buckets"])
        )

    def take_over(self, source_tables: Mapping[str, DataFrame]) -> None:
        """Import rows from external tables, preserving their ids and skipping ids that already exist."""

        def import_table(name: str, rows: DataFrame) -> None:
            if name == "fact_ohlcv":
                rows = rows.withColumn("vwap", stored_vwap())
            new_rows = dimensions.missing_rows(self.table(name), rows, rows.columns[:1])
            if name in FACTS:
                existing = (
                    self.facts_with_sources()
                    if name == "fact_ohlcv"
                    else self.table(name)
                )
                self._write_facts(
                    name, existing.unionByName(new_rows, allowMissingColumns=True)
                )
            else:
                self.tables.append(name, new_rows, compact=True)
                self._note_ids(name, self.table(name))

        run_concurrently(
            self.spark,
            *[
                partial(import_table, name, rows)
                for name, rows in source_tables.items()
            ],
        )

    def describe_symbols(
        self, exchange: str | None = None, quote_assets: Sequence[str] | None = None
    ) -> None:
        """Configure the exchange for new symbols, or the known quote assets, for this and all later loads."""
        if exchange is not None:
            self.tables.notes["exchange"] = exchange
        if quote_assets is not None:
            self.tables.notes["quote_assets"] = list(quote_assets)

    def add_symbols(self, symbols: DataFrame) -> None:
        """Upsert distinct upper-case symbols. The dimension is rewritten only to correct a base/quote split."""
        name = "dim_symbol"
        last_id = self.last_id("symbol_id")
        metadata = self.tables.notes
        settings = metadata.get("exchange", dimensions.DEFAULT_EXCHANGE), metadata.get(
            "quote_assets", ()
        )
        changed = pin(
            dimensions.changed_symbols(self.table(name), symbols, last_id, *settings)
        )
        min_id, max_id = changed.agg(F.min("symbol_id"), F.max("symbol_id")).first()
        if min_id is None:
            return
        if min_id > last_id:
            self.tables.append(name, changed, compact=True)
        else:
            self.tables.upsert(name, changed, ["symbol_id"])
        metadata[f"{name}.symbol_id"] = max(last_id, max_id)

    def add_dates(self, candles: DataFrame) -> None:
        """Insert missing candle open dates into ``dim_date``, leaving existing rows unchanged."""
        self._insert("dim_date", dimensions.new_dates(self.table("dim_date"), candles))

    def add_datetimes(self, candles: DataFrame) -> None:
        """Insert missing candle open times into ``dim_datetime``, leaving existing rows unchanged."""
        self._insert(
            "dim_datetime",
            dimensions.new_datetimes(self.table("dim_datetime"), candles),
        )

    def merge_facts(
        self, incoming: DataFrame, source: str, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Upsert facts and return the rewritten partitions with their lineage columns.

        ``source`` is the ``FACT_SOURCES`` column that sets precedence; the other columns break ties, in order.
        Passing the affected ``partitions`` avoids an extra scan of ``incoming``.
        """
        name = "fact_ohlcv"
        last_id = self.last_id("ohlcv_id")
        if partitions is None:
            partitions = collect_partition_values(incoming, self.partition(name))
        if partitions:
            existing = self.facts_with_sources(partitions)
            changes = incoming.withColumn("vwap", F.lit(None).cast(VOLUME_TYPE))
            merged = upsert_rows(
                existing,
                changes,
                MERGE_KEY,
                last_id,
                source,
                [INSERTED_BY],
                **self._layout(name),
            )
            self._write_merged(
                name, merged.withColumn("vwap", F.coalesce("vwap", stored_vwap()))
            )
        return self.facts_with_sources(partitions)

    def merge_daily(self, bars: DataFrame) -> DataFrame:
        """Upsert daily bars and return them. Their keys must be unique.

        A bar whose volume overflows stays in ``QUARANTINED_DAYS_TABLE`` until corrected; any existing fact is kept.
        """
        name, bars = "fact_ohlcv_daily", pin(bars)
        partitions = set(
            collect_partition_values(
                bars, F.when(~has_daily_volume_overflow(), self.partition(name))
            )
        )
        if partitions - {None}:
            existing = self.table(name, partitions - {None})
            valid_bars = bars.filter(~has_daily_volume_overflow())
            merged = upsert_rows(
                existing,
                valid_bars,
                DAILY_KEY,
                self.last_id("daily_id"),
                **self._layout(name),
            )
            self._write_merged(name, merged)
        quarantined = self.table(QUARANTINED_DAYS_TABLE)
        if (
            None in partitions
            or not quarantined.join(bars, list(DAILY_KEY), "left_semi").isEmpty()
        ):
            overflow_bars = bars.filter(has_daily_volume_overflow()).withColumn(
                "reason", F.lit("overflow")
            )
            self.tables.replace(
                QUARANTINED_DAYS_TABLE,
                quarantined.join(bars, list(DAILY_KEY), "left_anti").unionByName(
                    overflow_bars
                ),
            )
        return bars

    def daily_bars(self) -> DataFrame:
        """Return the latest daily bars. Quarantined bars override daily facts and have a null volume and id."""
        quarantined = self.table(QUARANTINED_DAYS_TABLE).drop("reason")
        valid_bars = self.table("fact_ohlcv_daily").join(
            quarantined, list(DAILY_KEY), "left_anti"
        )
        return valid_bars.unionByName(quarantined, allowMissingColumns=True)

    def roll_up(self, interval: str = BASE_INTERVAL) -> DataFrame:
        """Rebuild and return the daily bars for every day that has facts."""
        dated_facts = get_dated_facts(
            self.table("fact_ohlcv"), self.table("dim_datetime"), interval
        )
        return self.merge_daily(build_daily_facts(dated_facts, self.table("dim_date")))

    def refresh_days(
        self, changed_facts: DataFrame, interval: str = BASE_INTERVAL
    ) -> DataFrame:
        """Rebuild and return only the daily bars affected by ``changed_facts``, using all facts for those days."""
        daily_keys = pin(
            get_dated_facts(changed_facts, self.table("dim_datetime"), interval)
            .select(*DAILY_KEY)
            .distinct()
        )
        # These broadcasts stay small: each has roughly one row per calendar date.
        dates = daily_keys.select("date_id").distinct()
        datetimes = pin(
            self.table("dim_datetime").join(F.broadcast(dates), "date_id", "left_semi")
        )
        by_date = datetimes.groupBy(
            "date_id", date_key_from_time_key(F.col("datetime_id"))
        )
        min_datetime_ids = by_date.agg(F.min("datetime_id").alias("datetime_id"))
        partitions = collect_partition_values(
            daily_keys.join(F.broadcast(min_datetime_ids), "date_id"),
            self.partition("fact_ohlcv"),
        )
        bars = build_daily_facts(
            get_dated_facts(self.table("fact_ohlcv", partitions), datetimes, interval),
            self.table("dim_date"),
        )
        return self.merge_daily(bars.join(daily_keys, list(DAILY_KEY)))

    def publish(self) -> None:
        """Atomically commit the changes to all tables."""
        self.tables.publish()

    def _insert(self, name: str, rows: DataFrame) -> None:
        rows = pin(rows)
        if not rows.isEmpty():
            self.tables.append(name, rows, compact=True)

    def _layout(self, name: str) -> dict:
        return {"partition": self.partition(name), "order": NATURAL_KEYS[name]}

    def _write_facts(self, name: str, rows: DataFrame) -> None:
        self._note_ids(
            name, self.tables.replace_partitions(name, rows, **self._layout(name))
        )

    def _write_merged(self, name: str, merged: DataFrame) -> None:
        self._note_ids(
            name, self.tables.write_partitions(name, merged, NATURAL_KEYS[name])
        )

    def _note_ids(self, name: str, written: DataFrame) -> None:
        id_columns = [column for column in SURROGATE_IDS if column in written.columns]
        if id_columns:
            for column, max_id in zip(
                id_columns, written.agg(*map(F.max, id_columns)).first()
            ):
                metadata_key = f"{name}.{column}"
                self.tables.notes[metadata_key] = max(
                    self.tables.notes.get(metadata_key, 0), max_id or 0
                )


def read_star_tables(
    spark: SparkSession, location: str, names: Sequence[str] = STAR_TABLES
) -> dict[str, DataFrame]:
    """Read tables from a consistent warehouse snapshot, or from a directory of exported Parquet tables."""
    tables = TableSet(spark, location)
    return (
        {name: tables.read(name) for name in names}
        if tables.edition
        else read_tables(spark, location, names)
    )


def register_views(spark: SparkSession, location: str) -> None:
    """Register the six star schema tables as temporary views for ``spark.sql``."""
    for name, rows in read_star_tables(spark, location).items():
        rows.createOrReplaceTempView(name)
