import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import (
    HALF_HOUR,
    make_arrow_table,
    at,
    candle,
    write_data_folder,
    make_df,
    to_epoch_millis,
    text_row,
    to_sorted_tuples,
)
from wickwork.plans import archive, loading, validation
from wickwork.schemas import PAGE_FIELDS, REQUIRED_COLUMNS
from wickwork.sources.candle_files import open_candles, open_files
from wickwork.sources.series_files import read_series, write_series
from wickwork.sources.tables import MissingColumnsError

START = at("2024-03-10")


def make_typed_table(symbol: str, count: int, **overrides) -> pa.Table:
    """Build an Arrow table of candles with nanosecond timestamps, as pandas writes them."""
    table = make_arrow_table(
        "candles",
        [
            candle(START + slot * HALF_HOUR, symbol, **overrides)
            for slot in range(count)
        ],
    )
    table = table.select([*PAGE_FIELDS, "symbol"])
    return table.set_column(0, "open_time", table["open_time"].cast(pa.timestamp("ns")))


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("landing")
    (folder / "second batch").mkdir()
    pq.write_table(
        make_typed_table("abcveld", 10),
        folder / "abcveld_30m.parquet",
        row_group_size=3,
    )
    pq.write_table(
        make_typed_table("abcveld", 2),
        folder / "second batch" / "my_abcveld_1h.parquet",
    )
    pq.write_table(
        make_typed_table("qiv", 2).drop_columns("volume"), folder / "qiv_30m.parquet"
    )
    pq.write_table(make_typed_table("none", 0), folder / "none_30m.parquet")
    # Synthetic bad input: an unparseable value and a file that is not Parquet.
    text_table = make_arrow_table(
        "candle_text",
        [text_row("2024-03-10 02:30:00"), text_row("2024-03-10 03:00:00", low="abc")],
    )
    pq.write_table(text_table.select(REQUIRED_COLUMNS), folder / "export_30m.parquet")
    (folder / "broken_30m.parquet").write_text("not a Parquet file")
    (folder / "notes.txt").write_text("not a candle file")
    return str(folder)


def test_import_files_builds_archive_tables_from_mixed_schemas(
    spark, landing, tmp_path
):
    tables = archive.import_files(spark, landing, str(tmp_path))
    files = {row.file_name: row for row in tables["candle_files"].collect()}
    assert len({row.file_id for row in files.values()}) == len(files) == 6
    assert [name for name, row in files.items() if row.cell_type == "text"] == [
        "export_30m.parquet"
    ]
    assert to_sorted_tuples(tables["candle_text"], "low") == [("9",), ("abc",)]

    file_candles = (
        tables["candles"]
        .where(f"file_id = {files['abcveld_30m.parquet'].file_id}")
        .orderBy("row_id")
    )
    assert (
        file_candles.select(*PAGE_FIELDS, "symbol").toArrow().to_pylist()
        == make_typed_table("abcveld", 10).to_pylist()
    )
    counts = tables["candles"].groupBy("symbol", "bar_interval", "volume").count()
    assert to_sorted_tuples(counts) == [
        ("abcveld", "1h", 1, 2),
        ("abcveld", "30m", 1, 10),
        ("qiv", "30m", None, 2),
    ]
    assert tables["candles"].select("row_id").distinct().count() == 14


def test_landing_files_are_validated_in_place(spark, landing, tmp_path):
    report = validation.validate_files(spark, landing, str(tmp_path))["file_report"]
    assert to_sorted_tuples(
        report, "file_name", "row_count", "numeric_parse_errors", "passed"
    ) == [
        ("abcveld_30m.parquet", 10, 0, True),
        ("broken_30m.parquet", 0, 0, False),
        ("export_30m.parquet", 2, 1, False),
        ("none_30m.parquet", 0, 0, True),
        ("qiv_30m.parquet", 2, 2, False),
    ]


def test_redownloaded_file_replaces_warehouse_rows(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    path = tmp_path / "landing" / "abcveld_30m.parquet"
    warehouse = str(tmp_path / "warehouse")
    loading.create_warehouse(spark, warehouse)
    for mtime, close in ((1_000, 11), (2_000, 12)):
        pq.write_table(make_typed_table("abcveld", 2, close=close), path)
        os.utime(path, (mtime, mtime))
        star_schema = loading.load_files(spark, str(path.parent), warehouse)
    assert to_sorted_tuples(star_schema.table("fact_ohlcv"), "close") == [(12,), (12,)]
    assert to_sorted_tuples(
        star_schema.table(loading.LEDGER), "replaced_rows", "inserted_rows"
    ) == [(0, 2), (2, 0)]


def write_landing_file(folder: Path, name: str, content: pa.Table | bytes) -> None:
    """Write a table or raw bytes to the folder with a fixed modification time."""
    folder.mkdir(exist_ok=True)
    (
        (folder / name).write_bytes(content)
        if isinstance(content, bytes)
        else pq.write_table(content, folder / name)
    )
    os.utime(folder / name, (1_000, 1_000))


def test_incremental_load_opens_only_new_files_regardless_of_name_or_mtime(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "landing"
    warehouse = str(tmp_path / "warehouse")
    opened_files = []

    def open_files_spy(files_df):
        opened_files.append(
            [Path(path).name for (path,) in to_sorted_tuples(files_df, "path")]
        )
        return open_files(files_df)

    monkeypatch.setattr(loading, "open_files", open_files_spy)
    loading.create_warehouse(spark, warehouse)
    write_landing_file(folder, "other_1h.parquet", make_typed_table("other", 2))
    for symbol in ("zzzveld", "aaaveld"):
        write_landing_file(folder, f"{symbol}_30m.parquet", make_typed_table(symbol, 2))
        star_schema = loading.load_files(spark, str(folder), warehouse)
    assert to_sorted_tuples(star_schema.table("dim_symbol"), "symbol") == [
        ("AAAVELD",),
        ("ZZZVELD",),
    ]
    assert (
        to_sorted_tuples(loading.read_ledger(star_schema), "status", "inserted_rows")
        == [("loaded", 2)] * 2
    )
    assert (
        loading.load_files(spark, str(folder), warehouse).tables.edition
        == star_schema.tables.edition
    )
    assert opened_files == [["zzzveld_30m.parquet"], ["aaaveld_30m.parquet"]]


def test_reimport_preserves_existing_file_ids(spark, tmp_path):
    for symbol in ("zzz", "aaa"):
        write_landing_file(
            tmp_path / "landing", f"{symbol}_30m.parquet", make_typed_table(symbol, 1)
        )
        files = archive.import_files(
            spark, f"{tmp_path}/landing", f"{tmp_path}/archive"
        )["candle_files"]
    assert to_sorted_tuples(files, "file_id", "file_name") == [
        (1, "zzz_30m.parquet"),
        (2, "aaa_30m.parquet"),
    ]


def test_load_records_rejection_reasons_and_reports_missing_columns(spark, tmp_path):
    def make_table_with_column(name: str, values: pa.Array) -> pa.Table:
        return (
            make_typed_table("abcveld", 2)
            .drop_columns(name)
            .append_column(name, values)
        )

    folder = tmp_path / "landing"
    warehouse = loading.create_warehouse(spark, str(tmp_path / "warehouse")).location
    write_landing_file(
        folder,
        "rounded_30m.parquet",
        make_table_with_column("num_trades", pa.array([7.5, 7.4])),
    )
    valid_bytes = (folder / "rounded_30m.parquet").read_bytes()
    # Synthetic corrupt and edge-case files, each paired with its expected ledger reason.
    files = {
        "cut": (valid_bytes[:-20], "unreadable"),
        "nothing": (b"", "unreadable"),
        "scrambled": (
            valid_bytes[:4] + b"\xff" * 300 + valid_bytes[304:],
            "unreadable",
        ),
        "rowless": (make_typed_table("abcveld", 0).drop_columns("low"), "empty"),
        "lacking": (
            make_typed_table("abcveld", 2).drop_columns(["volume", "high"]),
            "missing_columns",
        ),
        "negative": (
            make_table_with_column("num_trades", pa.array([1, -0.4])),
            "negative",
        ),
        "a [nanosecond] apart": (
            make_table_with_column(
                "open_time", pa.array([1, 2], pa.timestamp("ns", "UTC"))
            ),
            None,
        ),
    }
    for name, (content, _) in files.items():
        write_landing_file(folder, f"{name}_30m.parquet", content)
    with pytest.raises(
        MissingColumnsError, match="lacking_30m.parquet lacks the columns high, volume"
    ):
        loading.load_files(spark, str(folder), warehouse)
    star_schema = loading.load_files(spark, str(folder), warehouse)
    reasons = {
        Path(path).name[:-12]: reason
        for path, reason in to_sorted_tuples(
            loading.read_ledger(star_schema), "path", "reason"
        )
    }
    assert reasons == {name: reason for name, (_, reason) in files.items()} | {
        "rounded": None
    }
    assert to_sorted_tuples(star_schema.table("fact_ohlcv"), "num_trades") == [
        (1,),
        (7,),
        (8,),
    ]


def test_jobs_reject_compacted_archive_missing_required_columns(spark, tmp_path):
    archive.compact_archive(
        spark,
        write_data_folder(tmp_path / "source", candles=[candle(START)]),
        f"{tmp_path}/compact",
    )
    with pytest.raises(MissingColumnsError, match="file_id"):
        loading.load_files(
            spark,
            f"{tmp_path}/compact",
            loading.create_warehouse(spark, f"{tmp_path}/star").location,
        )
    with pytest.raises(MissingColumnsError, match="close_time"):
        validation.review_market(spark, f"{tmp_path}/compact", f"{tmp_path}/review")


def test_long_series_name_is_reported_without_truncation(spark, tmp_path):
    write_series(
        make_df(spark, "candles", [candle(START, "жёлудьмаякдом")]),
        f"{tmp_path}/series",
    )
    files = open_candles(spark, f"{tmp_path}/series", "30m").files
    assert to_sorted_tuples(files, "file_name") == [("жёлудьмаякдом_30m.parquet",)]


def test_gap_repair_adds_only_valid_candles_and_is_idempotent(spark, tmp_path):
    def make_endpoint_candle(candle_id: int, slot: int, **overrides) -> dict:
        times = {"open_ms": to_epoch_millis(START + slot * HALF_HOUR), "close_ms": 0}
        return candle(None, "ABCVELD", candle_id=candle_id, **times, **overrides)

    def run_repair(name: str, candles: list[dict]) -> dict:
        source = write_data_folder(
            tmp_path / name, candles=candles, endpoint_candles=endpoint_candles
        )
        return archive.repair_gaps(spark, source, source, str(tmp_path / "output"))

    endpoint_candles = [
        make_endpoint_candle(1, 0),
        make_endpoint_candle(2, 1, low=99),
        make_endpoint_candle(3, 1),
    ]
    endpoint_candles += [
        make_endpoint_candle(4, 2),
        make_endpoint_candle(5, 2, volume=-1),
        make_endpoint_candle(6, 4),
    ]
    existing = [candle(START), candle(START + 6 * HALF_HOUR)]
    first_run = run_repair("first", existing)
    metric_columns = (
        "missing_before",
        "recovered_candles",
        "rejected_candles",
        "missing_after",
    )
    assert to_sorted_tuples(first_run["repair_report"], *metric_columns) == [
        (5, 2, 1, 3)
    ]
    assert to_sorted_tuples(first_run["rejected_candles"], "candle_id", "reason") == [
        (5, "negative")
    ]
    recovered = first_run["recovered_candles"].toArrow().to_pylist()
    assert len({row["row_id"] for row in existing + recovered}) == 4
    assert to_sorted_tuples(
        run_repair("second", existing + recovered)["repair_report"], *metric_columns
    ) == [(1, 0, 0, 1), (2, 0, 1, 2)]


def test_open_candles_raises_on_missing_files_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_candles(spark, str(tmp_path))
    pq.write_table(
        make_arrow_table("candles", []).drop_columns(["volume", "high"]),
        tmp_path / "candles.parquet",
    )
    with pytest.raises(MissingColumnsError, match="high, volume"):
        open_candles(spark, str(tmp_path))


def test_each_series_gets_its_own_partition_regardless_of_name(spark, tmp_path):
    symbols = ["abc", "", " a/b=c*+%_", "öta", "x" * 300, ".."]
    rows = [candle(START, symbol) for symbol in symbols] + [
        candle(START, "a", bar_interval="b_30m")
    ]
    archive.publish_series(make_df(spark, "candles", rows), str(tmp_path))
    archive.publish_series(
        make_df(spark, "candles", [candle(START, "ABC", 2), candle(START, "a_b", 2)]),
        str(tmp_path),
    )
    expected = dict.fromkeys(symbols, 1) | {"abc": 2, "a_b": 2}
    assert to_sorted_tuples(
        read_series(spark, str(tmp_path), "30m"), "symbol", "file_id"
    ) == sorted(expected.items())
    assert len(list(tmp_path.glob("series=*"))) == 8
    with pytest.raises(FileNotFoundError):
        read_series(spark, str(tmp_path), "1h")


def test_compaction_quarantines_null_keys_and_is_idempotent(spark, tmp_path):
    rows = [
        candle(START),
        candle(START, "ABCVELD", close=None),
        candle(None),
        candle(START, None),
    ]
    source = write_data_folder(tmp_path / "source", candles=rows)
    for _ in range(2):
        outputs = archive.compact_archive(spark, source, str(tmp_path / "output"))
    assert to_sorted_tuples(outputs["candles"], "row_id", "version_count") == [
        (rows[1]["row_id"], 2)
    ]
    assert to_sorted_tuples(outputs["keyless_candles"], "row_id") == [
        (row["row_id"],) for row in rows[2:]
    ]
    recompacted = archive.compact_archive(
        spark, str(tmp_path / "output"), str(tmp_path / "again")
    )
    assert to_sorted_tuples(
        recompacted["candles"].drop("version_count")
    ) == to_sorted_tuples(outputs["candles"].drop("version_count"))
    with pytest.raises(ValueError, match="must lie outside"):
        archive.compact_archive(spark, source, f"file:{source}/")


def test_large_series_is_split_into_time_ordered_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wickwork.sources.series_files.ROWS_PER_FILE", 50)
    times = [START + slot * HALF_HOUR for slot in range(200)]
    write_series(
        make_df(
            spark, "candles", [*map(candle, reversed(times)), candle(START, "qiv")]
        ),
        str(tmp_path),
    )
    part_files = sorted(tmp_path.glob("series=abcveld_30m.parquet/part-*"))
    assert (
        len(part_files) > 1
        and [
            time
            for part_file in part_files
            for time in pq.read_table(part_file)["open_time"].to_pylist()
        ]
        == times
    )
    assert len(list(tmp_path.glob("series=qiv_30m.parquet/part-*"))) == 1


def test_initial_write_creates_one_file_per_series_and_overwrite_reuses_partitions(
    spark, tmp_path
):
    symbols = ["abc", "", " a/b=c*+%_~", "öta", "x" * 300, "..", None]
    folder = tmp_path / "a b%ö" / "series"

    def write_and_verify(file_id: int) -> list[Path]:
        candles = make_df(
            spark,
            "candles",
            [candle(START, symbol, file_id, close=None) for symbol in symbols],
        )
        write_series(candles, str(folder))
        saved_df = spark.read.parquet(str(folder)).drop("series")
        assert saved_df.dtypes == candles.dtypes and sorted(
            saved_df.collect(), key=str
        ) == sorted(candles.collect(), key=str)
        return sorted(folder.glob("series=*"))

    partition_dirs = write_and_verify(1)
    assert (
        sorted(file.parent for file in tmp_path.rglob("*") if file.is_file())
        == partition_dirs
    )
    assert len(partition_dirs) == len(symbols) and write_and_verify(2) == partition_dirs


def test_initial_write_is_time_ordered_across_tasks_and_arrow_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wickwork.sources.series_files.ROWS_PER_FILE", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    times = [START + slot * HALF_HOUR for slot in range(200)]
    series = {"abcveld": times} | {f"qiv{size}": times[:size] for size in range(1, 20)}
    rows = [
        candle(time, symbol)
        for symbol, open_times in series.items()
        for time in reversed(open_times)
    ]
    write_series(make_df(session, "candles", rows), f"{tmp_path}/new")
    for symbol, open_times in series.items():
        part_files = sorted(tmp_path.glob(f"new/series={symbol}_30m.parquet/part-*"))
        assert [
            time
            for part_file in part_files
            for time in pq.read_table(part_file)["open_time"].to_pylist()
        ] == open_times
        assert (len(part_files) > 1) == (symbol == "abcveld")


def test_sorted_panel_is_globally_ordered_across_part_files(spark, data_dirs, tmp_path):
    archive.sort_panel(spark, data_dirs["sf0.1"], str(tmp_path))
    part_files = sorted(Path(tmp_path, "sorted_panel.parquet").glob("part-*"))
    positions = [
        position
        for part_file in part_files
        for position in pq.read_table(part_file)["position"].to_pylist()
    ]
    assert len(part_files) > 1 and positions == list(range(1, len(positions) + 1))


def test_convert_text_skips_invalid_file_and_converts_the_rest(spark, tmp_path):
    time = "2024-01-01 00:00:00"
    rows = [
        text_row(time, 1, close=" 1e1 "),
        text_row(time, 2),
        text_row(time, 2, volume="1d"),
    ]
    outputs = archive.convert_text(
        spark,
        write_data_folder(tmp_path / "source", candle_text=rows),
        str(tmp_path / "output"),
    )
    assert to_sorted_tuples(
        outputs["converted_candles"], "file_id", "open_time", "close"
    ) == [(1, at(time), 10.0)]
