"""Command-line interface. Each subcommand runs one job and exposes its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.quality import GATE_PROFILES
from wickwork.plans import archive, download, export, loading, reports, validation
from wickwork.queries.catalog import all_queries
from wickwork.schemas import BASE_INTERVAL, STAR_TABLES, TABLES
from wickwork.session import build_session
from wickwork.sources.database import Database
from wickwork.sources.endpoint import Endpoint, HttpTransport
from wickwork.sources.tables import read_table, create_literal_table, write_table
from wickwork.sources.warehouse import PERIOD_DIVISORS, Warehouse
from wickwork.streaming import bars, monitors, pages
from wickwork.streaming import warehouse as live_warehouse
from wickwork.streaming.runner import run_available_now, read_landing_stream

Tables = dict[str, DataFrame]

# Maps each streaming job name to (input table, stream writer builder).
STREAMS = {
    "decode-pages": ("kline_pages", pages.decode_pages),
    "load-files": ("candles", live_warehouse.load_files),
    "apply-changes": ("staged_facts", live_warehouse.apply_changes),
    "daily-bars": ("candles", bars.keep_daily_bars),
    "sealed-days": ("candles", bars.seal_days),
    "current-volatility": ("candles", bars.keep_current_volatility),
    "quality-counters": ("candles", monitors.count_faults),
    "open-gaps": ("candles", monitors.watch_gaps),
}


def _run_backfill(
    spark: SparkSession,
    url: str,
    symbols: Sequence[str],
    start: date,
    end: date,
    output: str,
    interval: str = BASE_INTERVAL,
    calls_per_second: float = Endpoint.calls_per_second,
    connections: int = Endpoint.connections,
) -> Tables:
    """Backfill candle series from a live endpoint; rerun to resume."""
    rows = [
        (request_id, symbol, interval, start, end)
        for request_id, symbol in enumerate(symbols, start=1)
    ]
    endpoint = Endpoint(HttpTransport(url), calls_per_second, connections)
    return download.backfill(
        create_literal_table(spark, TABLES["fetch_requests"], rows), endpoint, output
    )


def _replay_downloads(spark: SparkSession, source: str, output: str) -> Tables:
    """Rebuild the configured series from the page log."""
    requests_df, pages_df = (
        read_table(spark, source, name) for name in ("fetch_requests", "kline_pages")
    )
    return download.download(requests_df, pages_df, output)


def _list_resume_points(spark: SparkSession, source: str, output: str) -> Tables:
    """List incomplete downloads in the page log with their resume cursors."""
    requests_df, pages_df = (
        read_table(spark, source, name) for name in ("fetch_requests", "kline_pages")
    )
    return download.plan_resumption(requests_df, pages_df, output)


def _build_database(url: str, properties: Path | None, connections: int) -> Database:
    return Database(
        url, json.loads(properties.read_text()) if properties else {}, connections
    )


def _run_export(
    spark: SparkSession,
    warehouse: str,
    url: str,
    properties: Path | None = None,
    connections: int = Database.connections,
    tables: Sequence[str] = STAR_TABLES,
    verify: bool = False,
) -> Tables:
    """Upsert new and changed rows into a relational database that enforces only primary keys."""
    return export.export_warehouse(
        spark, warehouse, _build_database(url, properties, connections), tables, verify
    )


def _run_sync(
    spark: SparkSession,
    warehouse: str,
    url: str,
    output: str,
    properties: Path | None = None,
    connections: int = Database.connections,
) -> Tables:
    """Upsert rows into a relational database that enforces all key constraints, and report rows it would reject."""
    return export.sync_warehouse(
        spark, warehouse, _build_database(url, properties, connections), output
    )


def _run_stream(
    spark: SparkSession,
    job: str,
    source: str,
    output: str,
    every_seconds: int | None = None,
) -> Tables:
    """Run a streaming job on files arriving in a landing directory."""
    table, build_writer = STREAMS[job]
    writer = build_writer(read_landing_stream(spark, source, table), output)
    if every_seconds is None:
        run_available_now(writer)
    else:
        writer.trigger(
            processingTime=f"{every_seconds} seconds"
        ).start().awaitTermination()
    return {}


def _run_query(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> Tables:
    """Run a predefined query on a data directory."""
    result_df = all_queries()[name](spark, source)
    return {name: write_table(result_df, output, name) if output else result_df}


COMMANDS = {
    "backfill": _run_backfill,
    "replay-downloads": _replay_downloads,
    "resume-points": _list_resume_points,
    "import-files": archive.import_files,
    "convert-text": archive.convert_text,
    "repair-gaps": archive.repair_gaps,
    "compact": archive.compact_archive,
    "sort": archive.sort_panel,
    "resample": archive.resample,
    "validate": validation.validate_files,
    "gate": validation.gate_files,
    "review": validation.review_market,
    "gaps": validation.report_gaps,
    "quarantine": validation.quarantine_rows,
    "create-warehouse": loading.create_warehouse,
    "load": loading.load_files,
    "load-pages": loading.load_pages,
    "load-symbols": loading.load_symbols,
    "merge-staged": loading.merge_staged,
    "refresh-days": loading.refresh_staged_days,
    "roll-up": loading.roll_up_days,
    "audit-warehouse": validation.audit_warehouse,
    "export": _run_export,
    "sync": _run_sync,
    "risk": reports.analyse_risk,
    "seasons": reports.analyse_seasons,
    "trend-dashboard": reports.refresh_trend_dashboard,
    "seasonality-dashboard": reports.refresh_seasonality_dashboard,
    "calendar-sheets": reports.refresh_calendar_sheets,
    "files-to-report": reports.files_to_report,
    "stream": _run_stream,
    "query": _run_query,
}

OPTIONS = {
    "source": {"help": "folder to read: input tables, or candle files"},
    "output": {"help": "folder to write the results to"},
    "warehouse": {"help": "folder of the warehouse"},
    "stored": {"help": "folder of an older warehouse whose rows are taken over"},
    "tables": {
        "help": "warehouse tables to include",
        "nargs": "+",
        "choices": STAR_TABLES,
        "metavar": "TABLE",
    },
    "fact_period": {
        "help": "time span of one partition of facts",
        "choices": PERIOD_DIVISORS,
    },
    "symbol_buckets": {
        "help": "number of partitions that each period of facts is cut into",
        "type": int,
    },
    "offered": {
        "help": "folder with the table endpoint_candles, the candles that the source has"
    },
    "lenient": {
        "help": "only record files that lack a required column",
        "action": "store_true",
    },
    "verify": {
        "help": "read the tables back and compare them with the warehouse",
        "action": "store_true",
    },
    "stages": {
        "help": "number of parts to load and publish one after another",
        "type": int,
    },
    "interval": {"help": "candle size, such as 30m or 1h"},
    "sizes": {"help": "bar sizes to build", "nargs": "+"},
    "symbols": {"help": "trading pairs", "nargs": "+"},
    "exchange": {"help": "exchange to record for new symbols, now and in later loads"},
    "quote_assets": {
        "help": "quote assets that are not four letters long; later loads keep them",
        "nargs": "+",
    },
    "start": {"help": "first date, as YYYY-MM-DD", "type": date.fromisoformat},
    "end": {"help": "the date after the last one", "type": date.fromisoformat},
    "own_history": {
        "help": "keep each symbol's own dates instead of the common ones",
        "action": "store_true",
    },
    "strict": {"help": "end with an error if any file fails", "action": "store_true"},
    "profile": {
        "help": "end with an error if any file fails these rules",
        "choices": GATE_PROFILES,
    },
    "url": {"help": "address of the endpoint, or JDBC URL of the database"},
    "properties": {
        "help": "JSON file of connection properties, such as user and password",
        "type": Path,
    },
    "calls_per_second": {
        "help": "rate limit for all connections together",
        "type": float,
    },
    "connections": {"help": "number of tasks that connect at once", "type": int},
    "job": {"help": "streaming job to run", "choices": STREAMS},
    "every_seconds": {
        "help": "keep running at this pace, instead of stopping when caught up",
        "type": int,
    },
    "name": {
        "help": "query to run",
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Parameters without defaults become required options."""
    parser = argparse.ArgumentParser(
        prog="wickwork", description="Jobs on market candles."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of each result table, or the resulting warehouse version."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickwork").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = COMMANDS[options.pop("command")](spark, **options)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"wickwork: {exc}") from exc
    if isinstance(result, Warehouse):
        print(f"{result.location} is at edition {result.tables.edition}")
        return
    for name, df in result.items():
        print(name)
        df.show(10, truncate=40)
