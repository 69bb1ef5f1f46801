"""Jobs that build the risk reports, calendar reports and dashboard tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators import returns, risk, seasonality
from wickwork.operators.bars import daily_bars, get_daily_closes
from wickwork.operators.panel import build_market_panel, select_dates, select_symbols
from wickwork.operators.star import join_daily_dimensions, trends
from wickwork.plans import loading
from wickwork.schemas import BASE_INTERVAL
from wickwork.sources.candle_files import open_candles
from wickwork.sources.scratch import pin
from wickwork.sources.tables import write_table, write_tables
from wickwork.sources.warehouse import read_star_tables


def read_reporting_view(
    spark: SparkSession, warehouse: str, with_seasons: bool = False
) -> DataFrame:
    """Read the warehouse's daily facts, joined to only the required dimensions."""
    table_names = [
        "fact_ohlcv_daily",
        "dim_symbol",
        "dim_date",
        *(["dim_season"] if with_seasons else []),
    ]
    return join_daily_dimensions(**read_star_tables(spark, warehouse, table_names))


def analyse_risk(
    spark: SparkSession,
    source: str,
    output: str,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    own_history: bool = False,
    interval: str = BASE_INTERVAL,
) -> dict[str, DataFrame]:
    """Write the close-to-close risk report, scanning the candles once for all output tables.

    Symbols are aligned on their common dates unless ``own_history`` is set, in which case each keeps all its dates.
    If ``symbols`` is given, close prices are also written as a pivot table with one column per symbol.
    """
    candles = select_dates(
        select_symbols(open_candles(spark, source, interval).candles, symbols),
        start,
        end,
    )
    panel = build_market_panel(candles, interval)
    closes = get_daily_closes(panel) if own_history else returns.align_closes(panel)
    closes = pin(returns.with_price_index(returns.with_log_returns(closes)))
    log_returns = closes.select(*returns.RETURN_COLUMNS).dropna(subset="log_return")
    tables = {
        "risk_summary": risk.summarise_returns(closes).select(
            "symbol", *risk.RISK_METRICS
        ),
        "price_index": closes.select(*returns.INDEX_COLUMNS),
        "log_returns": log_returns,
        "rolling_volatility": risk.rolling_volatility(log_returns),
        "return_histogram": risk.return_histogram(log_returns),
    }
    if symbols:
        tables["close_matrix"] = returns.pivot_symbols(closes, ["d"], "close", symbols)
    return write_tables(output, **tables)


def analyse_seasons(
    spark: SparkSession,
    source: str,
    output: str,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    interval: str = BASE_INTERVAL,
) -> dict[str, DataFrame]:
    """Write daily bars, and their mean return and range by season and by weekday.

    If ``symbols`` is given, weekday returns are also written as a pivot table with one column per symbol.
    """
    candles = select_dates(
        select_symbols(open_candles(spark, source, interval).candles, symbols),
        start,
        end,
    )
    bars = write_table(
        daily_bars(build_market_panel(candles, interval)), output, "daily_bars"
    )
    weekday_stats = seasonality.summarise_weekday_returns(bars)
    tables = {
        "seasons": seasonality.summarise_return_and_range(bars, "season"),
        "weekdays": weekday_stats,
    }
    if symbols:
        index_columns = ["position", "weekday"]
        tables["weekday_matrix"] = returns.pivot_symbols(
            weekday_stats, index_columns, "mean_intraday_return", symbols
        )
    return {**write_tables(output, **tables), "daily_bars": bars}


def refresh_trend_dashboard(
    spark: SparkSession, warehouse: str, output: str
) -> dict[str, DataFrame]:
    """Write the daily close price and quote volume for each symbol."""
    daily_trends = pin(trends(read_reporting_view(spark, warehouse)))
    tables = write_tables(
        output,
        close_trend=daily_trends.drop("quote_asset_volume"),
        volume_trend=daily_trends.drop("close"),
    )
    return {"trends": daily_trends, **tables}


def refresh_seasonality_dashboard(
    spark: SparkSession,
    warehouse: str,
    output: str,
    symbols: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Write mean return and range by season. ``symbols`` filters only ``seasonal_range`` and its ranking."""
    reporting_view = read_reporting_view(spark, warehouse, with_seasons=True)
    seasons = seasonality.rank_seasons(reporting_view)
    filtered_seasons = (
        seasons
        if symbols is None
        else seasonality.rank_seasons(select_symbols(reporting_view, symbols))
    )
    return write_tables(
        output,
        seasonal_risk_return=seasons,
        seasonal_return=seasons.select("season_name", "symbol", "mean_intraday_return"),
        seasonal_range=filtered_seasons.select(
            "season_name", "symbol", "mean_daily_range", "season_rank"
        ),
    )


def _write_calendar_tables(
    reporting_view: DataFrame, output: str
) -> dict[str, DataFrame]:
    return write_tables(
        output,
        monthly_risk_return=seasonality.build_calendar_profile(reporting_view, "month"),
        weekday_risk_return=seasonality.build_calendar_profile(
            reporting_view, "weekday"
        ),
    )


def refresh_calendar_sheets(
    spark: SparkSession, warehouse: str, output: str
) -> dict[str, DataFrame]:
    """Write return, volatility and range by month of the year and by day of the week."""
    return _write_calendar_tables(read_reporting_view(spark, warehouse), output)


def files_to_report(
    spark: SparkSession,
    source: str,
    warehouse: str,
    output: str,
    interval: str = BASE_INTERVAL,
) -> dict[str, DataFrame]:
    """Create the warehouse, load the files, build daily rollups and write the report. Each step is idempotent.

    The report uses only prices, so it includes days excluded from the daily fact table because of their volume.
    """
    loading.create_warehouse(spark, warehouse)
    ledger = loading.read_ledger(loading.load_files(spark, source, warehouse, interval))
    dwh = loading.roll_up_days(spark, warehouse, interval)
    reporting_view = join_daily_dimensions(
        dwh.daily_bars(), dwh.table("dim_symbol"), dwh.table("dim_date")
    )
    return {**_write_calendar_tables(reporting_view, output), loading.LEDGER: ledger}
