import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import (
    HALF_HOUR_MS,
    candle,
    write_data_folder,
    datetime_row,
    fact_row,
    flat_prices,
    make_df,
    page,
    page_row,
    stored_measures,
    symbol_row,
    to_sorted_tuples,
)
from wickwork.operators.facts import with_symbols
from wickwork.plans import loading, validation
from wickwork.schemas import FACTS, MEASURES, STAR_TABLES
from wickwork.sources.table_set import TableSet
from wickwork.sources.tables import read_table
from wickwork.sources.warehouse import QUARANTINED_DAYS_TABLE, Warehouse, register_views

FIRST_FILE = [
    candle(
        "2023-02-28 23:30",
        open=104,
        high=112,
        low=103,
        close=110,
        volume=3,
        quote_asset_volume=324,
    ),
    candle(
        "2023-02-28 00:00",
        open=100,
        high=106,
        low=98,
        close=104,
        volume=2,
        quote_asset_volume=204,
    ),
    candle("2023-03-01 00:00", **flat_prices(110), volume=0, quote_asset_volume=0),
]
CORRECTION = FIRST_FILE[0] | {
    "file_id": 3,
    "row_id": -1,
    "close": 111,
    "volume": 4,
    "quote_asset_volume": 436,
}
BAD_FILE = [
    candle("2023-03-02", "badveld", 2),
    candle("2023-03-03", "badveld", 2, high=1),
]
ALL_FILES = [
    *FIRST_FILE,
    *BAD_FILE,
    CORRECTION,
    candle("2023-02-28", "qiv", 4),
    candle("2023-02-27", "qiv", 4),
]


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def stop(*_arguments, **_options):
    raise SimulatedCrash


def snapshot_warehouse(spark, location: str) -> dict[str, list]:
    warehouse = Warehouse.open(spark, location)
    return {
        name: to_sorted_tuples(warehouse.table(name))
        for name in (*STAR_TABLES, loading.LEDGER)
        if name in warehouse.tables
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("source"), candles=ALL_FILES)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory) -> Warehouse:
    location = str(tmp_path_factory.mktemp("unbroken"))
    loading.create_warehouse(spark, location)
    return loading.load_files(spark, source, location)


def test_load_raises_when_warehouse_is_missing(spark, source, tmp_path):
    with pytest.raises(FileNotFoundError):
        loading.load_files(spark, source, str(tmp_path))


def test_invalid_file_records_rejection_reason_and_loads_no_rows(loaded):
    ledger_df = loaded.table(loading.LEDGER)
    assert to_sorted_tuples(
        ledger_df.filter("status = 'rejected'"), "file_id", "reason"
    ) == [(2, "invalid_ohlc")]
    assert to_sorted_tuples(loaded.table("dim_symbol"), "symbol") == [
        ("ABCVELD",),
        ("QIV",),
    ]
    assert to_sorted_tuples(loaded.table("dim_date"), "date_id") == [
        (20230227,),
        (20230228,),
        (20230301,),
    ]


def test_loaded_warehouse_passes_audit(spark, loaded, tmp_path):
    audit = validation.audit_warehouse(spark, loaded.location, str(tmp_path))
    assert audit["orphans"].isEmpty() and to_sorted_tuples(
        audit["violations"].select("violations").distinct()
    ) == [(0,)]


def test_create_and_load_are_idempotent(spark, source, loaded):
    before = snapshot_warehouse(spark, loaded.location)
    loading.create_warehouse(spark, loaded.location)
    loading.load_files(spark, source, loaded.location)
    assert snapshot_warehouse(spark, loaded.location) == before


def test_crash_before_publish_exposes_no_rows_and_retry_recovers(
    spark, source, loaded, tmp_path, monkeypatch
):
    location = loading.create_warehouse(spark, str(tmp_path)).location
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableSet, "publish", stop)
        loading.load_files(spark, source, location)
    assert [
        name for name, rows in snapshot_warehouse(spark, location).items() if rows
    ] == ["dim_season"]
    loading.load_files(spark, source, location)
    assert snapshot_warehouse(spark, location) == snapshot_warehouse(
        spark, loaded.location
    )


def test_restart_preserves_ids_and_matches_uninterrupted_load(
    spark, source, loaded, tmp_path
):
    def collect_facts_with_symbols(warehouse: Warehouse) -> list:
        facts_df = with_symbols(
            warehouse.table("fact_ohlcv"), warehouse.table("dim_symbol")
        )
        return to_sorted_tuples(facts_df, "symbol", "datetime_id", *MEASURES)

    def collect_fact_keys(warehouse: Warehouse) -> set:
        return set(
            to_sorted_tuples(
                warehouse.table("fact_ohlcv"), "ohlcv_id", "symbol_id", "datetime_id"
            )
        )

    warehouse = loading.create_warehouse(spark, str(tmp_path))
    next(
        loading.load_in_stages(
            warehouse, read_table(spark, source, "candles"), stages=2
        )
    )
    restarted = loading.load_files(spark, source, warehouse.location)
    assert set() < collect_fact_keys(warehouse) < collect_fact_keys(restarted)
    assert collect_facts_with_symbols(restarted) == collect_facts_with_symbols(loaded)
    assert to_sorted_tuples(restarted.table(loading.LEDGER)) == to_sorted_tuples(
        loaded.table(loading.LEDGER)
    )


def test_incremental_load_processes_only_late_arriving_file(
    spark, source, loaded, tmp_path
):
    location = loading.create_warehouse(spark, str(tmp_path / "warehouse")).location
    loading.load_files(
        spark,
        write_data_folder(tmp_path / "early", candles=ALL_FILES[len(FIRST_FILE) :]),
        location,
    )
    warehouse = loading.load_files(spark, source, location)
    assert to_sorted_tuples(
        warehouse.table(loading.LEDGER), "file_id", "inserted_rows"
    ) == [(1, 2), (2, 0), (3, 1), (4, 2)]
    columns = ("datetime_id", *MEASURES)
    assert to_sorted_tuples(
        warehouse.table("fact_ohlcv"), *columns
    ) == to_sorted_tuples(loaded.table("fact_ohlcv"), *columns)


def test_correction_preserves_ids_and_rewrites_only_affected_partition(spark, tmp_path):
    def load_and_roll_up(name: str, candles: list[dict]) -> Warehouse:
        loading.load_files(
            spark, write_data_folder(tmp_path / name, candles=candles), location
        )
        return loading.roll_up_days(spark, location)

    location = loading.create_warehouse(
        spark, str(tmp_path / "warehouse"), fact_period="day"
    ).location
    initial = load_and_roll_up("first", FIRST_FILE)
    corrected = load_and_roll_up("second", [CORRECTION])
    bar_columns = (
        "date_id",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "quote_asset_volume",
        "season_id",
    )
    zero_volume_bar = (20230301, 110, 110, 110, 110, 0, 0, 2)
    assert to_sorted_tuples(initial.table("fact_ohlcv_daily"), *bar_columns) == [
        (20230228, 100, 112, 98, 110, 5, 528, 1),
        zero_volume_bar,
    ]
    assert to_sorted_tuples(corrected.table("fact_ohlcv_daily"), *bar_columns) == [
        (20230228, 100, 112, 98, 111, 6, 640, 1),
        zero_volume_bar,
    ]
    assert [
        vwap
        for _, vwap in to_sorted_tuples(
            corrected.table("fact_ohlcv"), "datetime_id", "vwap"
        )
    ] == [102, 109, None]
    for name, key_columns in (
        ("fact_ohlcv", ("ohlcv_id", "datetime_id")),
        ("fact_ohlcv_daily", ("daily_id", "date_id")),
    ):
        assert to_sorted_tuples(
            corrected.table(name), *key_columns
        ) == to_sorted_tuples(initial.table(name), *key_columns)
    unaffected_partitions = [max(initial.tables.partitions("fact_ohlcv"))]
    unaffected_files = initial.table("fact_ohlcv", unaffected_partitions).inputFiles()
    assert (
        unaffected_files
        and corrected.table("fact_ohlcv", unaffected_partitions).inputFiles()
        == unaffected_files
    )


def test_refresh_staged_days_is_idempotent_and_preserves_other_days(
    spark, data_dirs, tmp_path
):
    source = data_dirs["awkward"]
    location = str(tmp_path)
    existing_rows = to_sorted_tuples(
        loading.create_warehouse(spark, location, source).table("fact_ohlcv_daily")
    )
    refreshed_keys = to_sorted_tuples(
        loading.refresh_staged_days(spark, source, location)["refreshed_days"],
        "symbol_id",
        "date_id",
    )
    snapshot = snapshot_warehouse(spark, location)
    assert [
        row for row in snapshot["fact_ohlcv_daily"] if row[1:3] not in refreshed_keys
    ] == existing_rows[:-1]
    assert (
        existing_rows[-1][:3] in [row[:3] for row in snapshot["fact_ohlcv_daily"]]
        and existing_rows[-1][1:3] in refreshed_keys
    )

    loading.refresh_staged_days(spark, source, location)
    assert snapshot_warehouse(spark, location) == snapshot
    reason_counts = dict(
        Warehouse.open(spark, location)
        .table("quarantined_changes")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert reason_counts == {
        "interval_too_long": 1,
        "missing_value": 2,
        "unknown_datetime": 1,
        "unknown_symbol": 1,
    }


def test_migration_derives_vwap_and_preserves_default_seasons(
    spark, data_dirs, tmp_path
):
    warehouse = loading.create_warehouse(
        spark, str(tmp_path), data_dirs["awkward"], ["dim_season", "fact_ohlcv"]
    )
    assert to_sorted_tuples(warehouse.table("dim_season")) == [
        (1, "Winter"),
        (2, "Spring"),
        (3, "Summer"),
        (4, "Fall"),
        (9, "Dry"),
    ]
    register_views(spark, warehouse.location)
    assert to_sorted_tuples(spark.sql("SELECT DISTINCT vwap FROM fact_ohlcv")) == [
        (Decimal(0),),
        (Decimal(1),),
    ]


def test_symbols_over_max_length_are_reported_and_not_loaded(spark, tmp_path):
    source = write_data_folder(
        tmp_path / "source",
        candles=[candle(None, symbol) for symbol in ("x" * 21, "abczol", None)],
    )
    location = loading.create_warehouse(spark, str(tmp_path / "warehouse")).location
    warehouse = loading.load_symbols(
        spark, source, location, exchange="Side Venue", quote_assets=["ZOL"]
    )
    assert to_sorted_tuples(
        warehouse.table("dim_symbol"), "base_asset", "quote_asset", "exchange"
    ) == [("ABC", "ZOL", "Side Venue")]
    assert to_sorted_tuples(warehouse.table("overlong_symbols")) == [("X" * 21, 1)]


def test_later_loads_reuse_exchange_and_quote_assets(spark, tmp_path):
    first_source = write_data_folder(
        tmp_path / "first", candles=[candle(None, "abczol")]
    )
    second_source = write_data_folder(
        tmp_path / "second",
        candles=[candle("2024-01-01", "abczol"), candle("2024-01-01", "qzol", 2)],
    )
    location = loading.create_warehouse(spark, str(tmp_path / "warehouse")).location
    loading.load_symbols(
        spark, first_source, location, exchange="Side Venue", quote_assets=["ZOL"]
    )
    symbols_df = loading.load_files(spark, second_source, location).table("dim_symbol")
    assert to_sorted_tuples(symbols_df, "base_asset", "exchange") == [
        ("ABC", "Side Venue"),
        ("Q", "Side Venue"),
    ]


def test_new_candle_writes_one_partition_per_fact_table_and_one_datetime_row(
    spark, tmp_path
):
    def load_and_list_files(name: str, candles: list[dict]) -> dict[str, set]:
        source = write_data_folder(tmp_path / name, candles=candles)
        warehouse.refresh_days(
            loading.load_new_files(warehouse, read_table(spark, source, "candles"))
        )
        return {
            table: set(warehouse.table(table).inputFiles()) for table in STAR_TABLES
        }

    warehouse = loading.create_warehouse(spark, str(tmp_path / "warehouse"))
    days = ("2023-12-01", "2024-01-01", "2024-02-01")
    before = load_and_list_files(
        "history",
        [
            candle(day, f"sym{file_id}veld", file_id)
            for file_id in range(12)
            for day in days
        ],
    )
    after = load_and_list_files(
        "addition", [candle("2024-01-01 00:30", "sym3veld", 99)]
    )
    new_files = {
        table: after[table] - before[table]
        for table in STAR_TABLES
        if after[table] != before[table]
    }
    assert {table: len(files) for table, files in new_files.items()} == dict.fromkeys(
        ("dim_datetime", *FACTS), 1
    )
    assert (
        spark.read.parquet(*new_files["dim_datetime"]).count() == 1
        and before["dim_datetime"] < after["dim_datetime"]
    )
    assert all(
        spark.read.parquet(*new_files[table]).select("symbol_id").distinct().count() < 8
        for table in FACTS
    )


def test_load_shuffles_measures_once(spark, source, tmp_path, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        if "/fact_ohlcv/" in path:
            writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    loading.load_new_files(
        Warehouse.create(spark, str(tmp_path)), read_table(spark, source, "candles")
    )
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if re.search(r"\b(close|change)#", columns)
            ]
        )
        == 1
    )


def test_merge_updates_all_duplicates_and_never_matches_null_keys(spark, tmp_path):
    existing_rows = [
        fact_row(symbol_id, "2024-01-01", close=9) for symbol_id in (1, 1, None)
    ]
    changes = [
        fact_row(symbol_id, "2024-01-01", close=close)
        for symbol_id, close in ((1, 12), (2, 12), (None, 11))
    ]
    warehouse = Warehouse.create(spark, str(tmp_path))
    warehouse.take_over({"fact_ohlcv": make_df(spark, "fact_ohlcv", existing_rows)})
    merged_df = warehouse.merge_facts(
        make_df(spark, "staged_facts", changes).drop("staged_at"), "change_id"
    )
    facts_by_id = {
        row.ohlcv_id: (row.symbol_id, row.close) for row in merged_df.collect()
    }
    assert [facts_by_id.pop(row["ohlcv_id"]) for row in existing_rows] == [
        (1, 12),
        (1, 12),
        (None, 9),
    ]
    assert (
        set(facts_by_id.values()) == {(2, 12), (None, 11)}
        and None not in facts_by_id
        and merged_df.count() == 5
    )


def test_replayed_change_does_not_overwrite_newer_load(spark, tmp_path):
    noon = "2024-01-01 12:00"
    dimensions = {
        "dim_symbol": [symbol_row(1, "ABCVELD")],
        "dim_datetime": [datetime_row(noon)],
    }
    changes = {
        "staged_facts": [fact_row(1, noon, close=10)],
        "candles": [candle(noon, close=12)],
    }
    source = write_data_folder(tmp_path / "source", **dimensions, **changes)
    location = loading.create_warehouse(
        spark, str(tmp_path / "warehouse"), source, list(dimensions)
    ).location
    loading.merge_staged(spark, source, location)
    loading.load_files(spark, source, location)
    assert to_sorted_tuples(
        loading.merge_staged(spark, source, location)["facts"], "close", "action"
    ) == [(12, "unchanged")]


def test_load_pages_quarantines_invalid_data_and_rounds_trade_counts(spark, tmp_path):
    row_overrides = [
        {"num_trades": "7.6"},
        {"num_trades": "-0.4"},
        {"low": "99"},
        {"volume": "1e16"},
    ]
    rows = [
        page_row(index * HALF_HOUR_MS, **overrides)
        for index, overrides in enumerate(row_overrides)
    ]
    pages = [
        page(1, 0, rows),
        page(1, 1, "<html>"),
        page(2, 0, rows[:1], symbol="x" * 21),
    ]
    warehouse = loading.load_pages(
        spark,
        write_data_folder(tmp_path / "source", kline_pages=pages),
        str(tmp_path / "warehouse"),
    )
    assert to_sorted_tuples(warehouse.table("fact_ohlcv"), "num_trades") == [(8,)]
    assert to_sorted_tuples(warehouse.table("quarantined_pages"), "reason") == [
        ("not_an_array",)
    ]
    expected_reasons = [
        (0, "symbol_too_long"),
        (1, "negative"),
        (2, "invalid_ohlc"),
        (3, "overflow"),
    ]
    assert (
        to_sorted_tuples(warehouse.table("quarantined_page_rows"), "position", "reason")
        == expected_reasons
    )


def test_overflowing_daily_bar_is_quarantined_until_corrected(spark, tmp_path):
    def merge_daily_bar(volume: int | None) -> tuple[list, ...]:
        bar = {"symbol_id": 1, "date_id": 20240101, "season_id": 1} | stored_measures(
            volume=volume
        )
        warehouse.merge_daily(
            make_df(spark, "fact_ohlcv_daily", [bar]).drop("daily_id")
        )
        tables = warehouse.table("fact_ohlcv_daily"), warehouse.daily_bars()
        return *(
            to_sorted_tuples(table, "volume") for table in tables
        ), to_sorted_tuples(warehouse.table(QUARANTINED_DAYS_TABLE), "reason")

    warehouse = loading.create_warehouse(spark, str(tmp_path))
    assert merge_daily_bar(5) == ([(5,)], [(5,)], [])
    assert merge_daily_bar(None) == ([(5,)], [(None,)], [("overflow",)])
    assert merge_daily_bar(6) == ([(6,)], [(6,)], [])
