import json

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_arrow_table,
    candle,
    write_data_folder,
    flat_prices,
    to_epoch_millis,
    page,
    page_row,
    request,
    to_sorted_tuples,
)
from wickwork import cli
from wickwork.sources.endpoint import EndpointResponse
from wickwork.sources.series_files import read_series
from wickwork.sources.table_set import TableSet

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, *args) -> None:
    cli.main([command, *map(str, args)])


def test_options_are_passed_to_the_job(spark, tmp_path, capsys):
    candles = [
        candle(f"2024-01-0{day}", symbol, **flat_prices(day))
        for symbol in "ab"
        for day in range(1, 6)
    ]
    source = write_data_folder(tmp_path / "source", candles=candles)
    run(
        "risk",
        "--source",
        source,
        "--output",
        tmp_path,
        "--symbols",
        "a",
        "--own-history",
        "--end",
        "2024-01-05",
    )
    assert "risk_summary" in capsys.readouterr().out
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/risk_summary.parquet"), "symbol", "return_count"
    ) == [("A", 3)]


def test_invalid_input_exits_with_error_message(data_dirs, tmp_path):
    with pytest.raises(SystemExit, match="No file name"):
        run("validate", "--source", data_dirs["empty"], "--output", tmp_path)
    with pytest.raises(SystemExit, match="There is no folder"):
        run("gaps", "--source", tmp_path / "nowhere", "--output", tmp_path)
    with pytest.raises(SystemExit, match="'1M' is not"):
        run(
            "resample",
            "--source",
            data_dirs["empty"],
            "--output",
            tmp_path,
            "--sizes",
            "1M",
        )


def test_backfill_is_configured_from_options(spark, tmp_path, monkeypatch):
    last_candle = json.dumps([page_row(to_epoch_millis("2024-01-01 23:30"))])
    monkeypatch.setattr(
        cli,
        "HttpTransport",
        lambda url: lambda query: EndpointResponse(200, last_candle),
    )
    date_args = ("--start", "2024-01-01", "--end", "2024-01-02")
    run(
        "backfill",
        "--url",
        "https://venue.invalid",
        "--symbols",
        "ABCVELD",
        "QIV",
        *date_args,
        "--output",
        tmp_path,
    )
    assert to_sorted_tuples(
        read_series(spark, f"{tmp_path}/series", "30m"), "symbol"
    ) == [("abcveld",), ("qiv",)]


@pytest.mark.parametrize(
    ("command", "finding"),
    [("replay-downloads", "stopped"), ("resume-points", "pending")],
)
def test_page_log_commands_report_request_status(tmp_path, capsys, command, finding):
    start = to_epoch_millis("2024-01-01")
    pages = [page(1, start, [page_row(start)])]
    source = write_data_folder(
        tmp_path / "source", fetch_requests=[request(1)], kline_pages=pages
    )
    run(command, "--source", source, "--output", tmp_path / "output")
    assert finding in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    candles = make_arrow_table(
        "candles", [candle("2024-01-01 00:00"), candle("2024-01-01 01:00")]
    )
    pq.write_table(candles, tmp_path / "landing" / "first.parquet")
    run(
        "stream",
        "--job",
        "open-gaps",
        "--source",
        tmp_path / "landing",
        "--output",
        tmp_path / "output",
    )
    assert to_sorted_tuples(
        TableSet(spark, f"{tmp_path}/output").read("open_gaps"), "missing_candles"
    ) == [(1,)]


def test_named_query_runs_and_writes_output(spark, data_dirs, tmp_path):
    run(
        "query",
        "--name",
        "constraint_audit",
        "--source",
        data_dirs["empty"],
        "--output",
        tmp_path,
    )
    assert spark.read.parquet(f"{tmp_path}/constraint_audit.parquet").count() == 28
