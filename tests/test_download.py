import json
import time
from pathlib import Path
from unittest.mock import Mock

from tests.building import (
    HALF_HOUR_MS,
    make_df,
    to_epoch_millis,
    page,
    page_row,
    request,
    to_sorted_tuples,
)
from wickwork.operators import downloads
from wickwork.operators.ordering import latest_rows
from wickwork.plans.download import (
    backfill,
    decode_page_log,
    download,
    plan_resumption,
    series_folder,
)
from wickwork.sources.endpoint import (
    EndpointResponse,
    Endpoint,
    HttpTransport,
    fetch_slices,
)
from wickwork.sources.series_files import read_series

START = to_epoch_millis("2024-01-01")


def completed_pages(request_id: int, slots: list[int], **overrides) -> list[dict]:
    rows = [page_row(START + slot * HALF_HOUR_MS, **overrides) for slot in slots]
    return [page(request_id, START, rows), page(request_id, rows[-1][0] + 1, [])]


def test_download_writes_latest_successful_request_per_series_in_time_order(
    spark, tmp_path
):
    def run_download(requests: list[dict], pages: list[dict]) -> dict:
        return download(
            make_df(spark, "fetch_requests", requests),
            make_df(spark, "kline_pages", pages),
            str(tmp_path),
        )

    run_download(
        [request(1), request(2, "qiv")],
        completed_pages(1, [0, 1, 2, 3, 4]) + completed_pages(2, [0]),
    )
    outputs = run_download(
        [request(3), request(4, " ABCveld "), request(5), request(6, "qiv")],
        completed_pages(3, [0])
        + completed_pages(4, [1, 0, 4])
        + completed_pages(5, [0], volume="-1"),
    )
    assert to_sorted_tuples(outputs["download_report"], "request_id", "status") == [
        (3, "ok"),
        (4, "ok"),
        (5, "negative"),
        (6, "stopped"),
    ]
    assert to_sorted_tuples(
        outputs["gap_warnings"], "request_id", "missing_candles"
    ) == [(4, 2)]
    saved_rows = read_series(spark, series_folder(str(tmp_path)), "30m").collect()
    saved_slots = [
        (
            row.symbol,
            row.file_id,
            (to_epoch_millis(row.open_time) - START) // HALF_HOUR_MS,
        )
        for row in saved_rows
    ]
    assert sorted(saved_slots, key=lambda row: row[0]) == [
        ("abcveld", 4, slot) for slot in (0, 1, 4)
    ] + [("qiv", 2, 0)]


def test_work_list_contains_only_incomplete_requests(spark, tmp_path):
    pages = [
        *completed_pages(1, [0]),
        completed_pages(2, [0])[0],
        page(3, START, None, http_status=503),
    ]
    requests = make_df(spark, "fetch_requests", map(request, (1, 2, 3)))
    work_list = plan_resumption(
        requests, make_df(spark, "kline_pages", pages), str(tmp_path)
    )["work_list"]
    assert to_sorted_tuples(work_list, "request_id", "state", "resume_cursor_ms") == [
        (2, "pending", START + 1),
        (3, "retry", START),
    ]


def test_invalid_pages_are_quarantined_once_with_payload(spark, tmp_path):
    # Synthetic malformed payloads, keyed by expected quarantine reason.
    malformed_payloads = {
        "not_an_array": "[[1,",
        "field_count": "[[1]]",
        "not_a_number": json.dumps([page_row(START, low="n/a")]),
    }
    pages = [page(1, START, payload) for payload in malformed_payloads.values()] + [
        page(1, START, "[]", http_status=500)
    ]
    page_log = make_df(spark, "kline_pages", [*pages, *pages, page(1, START, [])])
    quarantined_df = decode_page_log(page_log, str(tmp_path))["quarantined_pages"]
    assert to_sorted_tuples(quarantined_df, "reason", "payload") == sorted(
        (malformed_payloads | {"http": "[]"}).items()
    )


def make_fake_endpoint(
    call_log: Path, page_rows: int = 1000, down_from: int | None = None
):
    """Build a fake endpoint that logs calls, returns HTTP 429 on each first attempt, and fails for some symbols."""
    template, throttled_calls = page_row(0), set()

    def fake_transport(query: dict) -> EndpointResponse:
        call = (query["symbol"], query["startTime"])
        with call_log.open("a") as log:
            log.write(json.dumps([*call, time.time()]) + "\n")
        if call not in throttled_calls:
            throttled_calls.add(call)
            return EndpointResponse(429, "slow down")
        if down_from is not None and query["startTime"] >= down_from:
            return EndpointResponse(None)
        first_open_ms = -(-query["startTime"] // HALF_HOUR_MS) * HALF_HOUR_MS
        open_times = range(first_open_ms, query["endTime"] + 1, HALF_HOUR_MS)[
            : min(page_rows, query["limit"])
        ]
        open_times = {"STUCK": [0], "UNLISTED": []}.get(query["symbol"], open_times)
        error_responses = {
            "UNKNOWN": EndpointResponse(400, "no such pair"),
            "GARBLED": EndpointResponse(200, "<html>"),
        }
        return error_responses.get(
            query["symbol"],
            EndpointResponse(
                200, json.dumps([[open_ms, *template[1:]] for open_ms in open_times])
            ),
        )

    return Endpoint(
        fake_transport,
        calls_per_second=1000,
        connections=2,
        attempts=3,
        first_backoff_seconds=0.001,
    )


def read_call_log(call_log: Path) -> list[list]:
    return [json.loads(line) for line in call_log.read_text().splitlines()]


def test_resumed_backfill_fetches_only_failed_slices(spark, tmp_path):
    requests = make_df(
        spark, "fetch_requests", [request(1, end=50), request(2, "qiv", end=1)]
    )
    third_slice_start = START + 2000 * HALF_HOUR_MS
    output = str(tmp_path / "output")
    flaky_endpoint = make_fake_endpoint(tmp_path / "first", down_from=third_slice_start)
    report = backfill(requests, flaky_endpoint, output, slices_per_wave=2)[
        "download_report"
    ]
    assert to_sorted_tuples(report, "request_id", "status", "row_count") == [
        (1, "http", None),
        (2, "ok", 48),
    ]

    report = backfill(requests, make_fake_endpoint(tmp_path / "second"), output)[
        "download_report"
    ]
    assert to_sorted_tuples(
        report, "request_id", "status", "row_count", "gap_count"
    ) == [(1, "ok", 2400, 0), (2, "ok", 48, 0)]
    assert {
        (symbol, cursor) for symbol, cursor, _ in read_call_log(tmp_path / "second")
    } == {("ABCVELD", third_slice_start)}
    assert read_series(spark, series_folder(output), "30m").count() == 2448


def test_backfill_deduplicates_only_pages_of_refetched_slices(
    spark, tmp_path, monkeypatch
):
    latest_rows_spy = Mock(wraps=latest_rows)
    output = str(tmp_path / "output")
    monkeypatch.setattr("wickwork.plans.download.latest_rows", latest_rows_spy)
    retried_request = request(2, "qiv", start=5, end=6)
    flaky_endpoint = make_fake_endpoint(tmp_path / "first", down_from=START + 1)
    backfill(
        make_df(
            spark, "fetch_requests", [request(1), retried_request, request(3, "zol")]
        ),
        flaky_endpoint,
        output,
    )
    assert latest_rows_spy.call_args.args[0].isEmpty()

    requests = make_df(
        spark, "fetch_requests", [request(1), retried_request, request(3, "zol", end=1)]
    )
    report = backfill(requests, make_fake_endpoint(tmp_path / "second"), output)[
        "download_report"
    ]
    assert to_sorted_tuples(latest_rows_spy.call_args.args[0], "request_id") == [
        (2,),
        (2,),
    ]
    assert to_sorted_tuples(report, "request_id", "status", "row_count") == [
        (1, "ok", 96),
        (2, "ok", 48),
        (3, "ok", 48),
    ]


def test_slice_ending_in_the_future_is_refetched(spark, tmp_path):
    future_requests = make_df(
        spark, "fetch_requests", [request(1, start=50_000, end=50_001)]
    )
    for call_log in (tmp_path / "first", tmp_path / "second"):
        report = backfill(
            future_requests, make_fake_endpoint(call_log), str(tmp_path / "output")
        )["download_report"]
        assert read_call_log(call_log) and to_sorted_tuples(
            report, "status", "row_count"
        ) == [("ok", 48)]


def test_backfill_paginates_past_partial_pages_and_reports_failure_reasons(
    spark, tmp_path
):
    symbols = ["abcveld", "unknown", "garbled", "stuck", "unlisted"]
    requests = [request(index, symbol) for index, symbol in enumerate(symbols)] + [
        request(9, "monthly", "1M")
    ]
    endpoint = make_fake_endpoint(tmp_path / "calls", page_rows=40)
    report = backfill(
        make_df(spark, "fetch_requests", requests), endpoint, str(tmp_path / "output")
    )["download_report"]
    assert [
        row[1:] for row in to_sorted_tuples(report, "request_id", "status", "row_count")
    ] == [("ok", 96)] + [
        (status, None) for status in ("http", "payload", "stuck", "empty", "interval")
    ]
    called_symbols = [symbol for symbol, _, _ in read_call_log(tmp_path / "calls")]
    assert called_symbols.count("UNKNOWN") == 2 and "MONTHLY" not in called_symbols


def test_responses_stay_aligned_with_slices_when_some_calls_fail(spark):
    def fake_transport(query: dict) -> EndpointResponse:
        return (
            EndpointResponse(200, f"[[{query['startTime']}]]")
            if query["startTime"] // HALF_HOUR_MS % 2
            else EndpointResponse(None)
        )

    windows = downloads.build_download_windows(
        make_df(spark, "fetch_requests", [request(2**60 + 1, end=3)])
    )
    endpoint = Endpoint(
        fake_transport,
        calls_per_second=10_000,
        connections=1,
        attempts=1,
        first_backoff_seconds=0,
    )
    fetched_pages = fetch_slices(downloads.split_into_page_slices(windows, 1), endpoint)
    assert to_sorted_tuples(
        fetched_pages, "request_id", "from_ms", "http_status", "payload"
    ) == [
        (2**60 + 1, start_ms, *fake_transport({"startTime": start_ms})[:2])
        for start_ms in range(START, START + 144 * HALF_HOUR_MS, HALF_HOUR_MS)
    ]


def test_rate_limit_is_enforced_across_connections(spark, tmp_path):
    windows = downloads.build_download_windows(
        make_df(spark, "fetch_requests", [request(1, end=10)])
    )
    transport = make_fake_endpoint(tmp_path / "calls").transport
    endpoint = Endpoint(
        transport, calls_per_second=20, connections=4, first_backoff_seconds=0.001
    )
    assert (
        len(
            fetch_slices(
                downloads.split_into_page_slices(windows, 48), endpoint
            ).collect()
        )
        == 10
    )
    call_times = [called_at for _, _, called_at in read_call_log(tmp_path / "calls")]
    assert len(call_times) == 20
    assert (
        max(call_times) - min(call_times)
        >= 0.95 * (len(call_times) - endpoint.connections) / endpoint.calls_per_second
    )


def test_http_transport_reuses_connection_and_maps_all_outcomes_to_responses(
    monkeypatch,
):
    def make_response(status: int, body: bytes, **headers) -> Mock:
        return Mock(status=status, read=lambda: body, getheader=headers.get)

    connection_cls = Mock()
    outcomes = [
        make_response(200, b"[]"),
        make_response(429, b"Too Many Requests", **{"Retry-After": "7"}),
        TimeoutError(),
    ]
    connection_cls.return_value.getresponse.side_effect = outcomes
    monkeypatch.setattr("http.client.HTTPSConnection", connection_cls)
    transport = HttpTransport("https://venue.invalid/candles")
    responses = [transport({"symbol": "ÖTA VELD", "limit": 1000}) for _ in range(3)]
    assert responses == [
        EndpointResponse(200, "[]"),
        EndpointResponse(429, "Too Many Requests", 7.0),
        EndpointResponse(None),
    ]
    connection_cls.assert_called_once_with("venue.invalid", timeout=30.0)
    connection_cls.return_value.request.assert_called_with(
        "GET", "/candles?symbol=%C3%96TA+VELD&limit=1000"
    )
    connection_cls.return_value.close.assert_called_once()


def test_negative_fractional_trade_count_fails_request(spark, tmp_path):
    requests = make_df(spark, "fetch_requests", [request(1)])
    pages = completed_pages(1, [0], num_trades="-0.6")
    report = download(requests, make_df(spark, "kline_pages", pages), str(tmp_path))[
        "download_report"
    ]
    assert to_sorted_tuples(report, "status") == [("negative",)]
