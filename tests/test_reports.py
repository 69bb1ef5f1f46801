import math
from datetime import date

import pytest

from tests.building import (
    make_daily_series_df,
    candle,
    write_data_folder,
    flat_prices,
    make_df,
    to_sorted_tuples,
)
from wickwork.operators import returns, risk
from wickwork.operators.panel import build_market_panel, select_dates
from wickwork.plans import reports
from wickwork.queries import risk as risk_queries

CLOSES = {"a": [100, 110, 121, 133.1], "b": [50, None, 40, 50]}
CANDLES = [
    candle(f"2024-01-0{day}", symbol, **flat_prices(close))
    for symbol, closes in CLOSES.items()
    for day, close in enumerate(closes, start=1)
]


def approx(*values: float):
    return pytest.approx(values, abs=1e-6)


def test_date_missing_for_one_symbol_is_dropped_for_all(spark, tmp_path):
    outputs = reports.analyse_risk(
        spark,
        write_data_folder(tmp_path / "source", candles=CANDLES),
        str(tmp_path / "report"),
    )
    assert {row[0]: row[1:] for row in to_sorted_tuples(outputs["risk_summary"])} == {
        "A": approx(1.331, 2, 0.142965, 0.067394, 1.287570, 0.095310, 0.190620),
        "B": approx(1.0, 2, 0.0, 0.315573, 6.029007, -0.223144, 0.223144),
    }
    expected_counts = {
        "risk_summary": 2,
        "price_index": 6,
        "log_returns": 4,
        "rolling_volatility": 4,
        "return_histogram": 110,
    }
    assert {name: df.count() for name, df in outputs.items()} == expected_counts


def test_symbol_without_valid_closes_leaves_no_common_dates(spark):
    panel = build_market_panel(
        make_df(spark, "candles", [*CANDLES, candle("2024-01-01", "c", close=math.nan)])
    )
    assert returns.align_closes(panel).isEmpty()
    assert to_sorted_tuples(returns.compute_alignment_loss(panel)) == [
        ("A", 4, 4, 0, 0),
        ("B", 3, 3, 1, 0),
        ("C", 0, 0, 4, 3),
    ]


def test_rolling_volatility_requires_full_window(spark):
    closes = make_daily_series_df(spark, "close", {"a": [100, 110] * 16})
    actual = [
        value
        for _, value in to_sorted_tuples(
            risk.rolling_volatility(returns.log_returns(closes)), "d", "volatility"
        )
    ]
    assert actual[:29] == [None] * 29 and tuple(actual[29:]) == approx(
        1.852027, 1.852027
    )


def test_histogram_includes_maximum_and_widens_range_for_constant_series(spark):
    edges = [index * (0.7 / 55) for index in range(55)] + [0.7]
    series = {"spread": [0, 0.5, 1], "constant": [0.3, 0.3], "on edges": edges}
    non_empty_bins = risk.return_histogram(
        make_daily_series_df(spark, "log_return", series)
    ).filter("return_count > 0")
    edge_bins = [
        ("on edges", bin_number, 1 + (bin_number == 55)) for bin_number in range(1, 56)
    ]
    spread_bins = [("spread", bin_number, 1) for bin_number in (1, 28, 55)]
    assert to_sorted_tuples(non_empty_bins, "symbol", "bin", "return_count") == [
        ("constant", 28, 2),
        *edge_bins,
        *spread_bins,
    ]


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    closes = make_daily_series_df(
        spark,
        "close",
        {"twice": [8, 7, 8, 4, 0, 8, 4], "rising": [1, 1, 2], "down": [2, 1]},
    )
    assert to_sorted_tuples(risk.max_drawdown(closes)) == [
        ("down", 0.5, date(2024, 1, 1), date(2024, 1, 2), None),
        ("rising", 0.0, None, None, None),
        ("twice", 0.5, date(2024, 1, 1), date(2024, 1, 4), date(2024, 1, 6)),
    ]


def test_selected_symbols_are_pivoted_into_columns(spark, tmp_path):
    source = write_data_folder(tmp_path / "source", candles=CANDLES)
    output = str(tmp_path / "report")
    closes = reports.analyse_risk(spark, source, output, symbols=[" b", "a"])[
        "close_matrix"
    ]
    assert closes.columns == ["d", "B", "A"]
    assert [row[1:] for row in to_sorted_tuples(closes)] == [
        (50, 100),
        (40, 121),
        (50, 133.1),
    ]
    weekdays = to_sorted_tuples(
        reports.analyse_seasons(spark, source, output, symbols=["a", "b"])[
            "weekday_matrix"
        ]
    )
    assert (
        len(weekdays) == 7
        and weekdays[1] == (2, "Tuesday", 0, None)
        and weekdays[6] == (7, "Sunday", None, None)
    )


def test_date_range_includes_start_and_excludes_end(spark):
    filtered_df = select_dates(
        make_df(spark, "candles", CANDLES), date(2024, 1, 2), date(2024, 1, 4)
    )
    assert {row.open_time.day for row in filtered_df.collect()} == {2, 3}


def test_symbol_filter_applies_only_to_seasonal_range(spark, data_dirs, tmp_path):
    outputs = reports.refresh_seasonality_dashboard(
        spark, data_dirs["awkward"], str(tmp_path), symbols=[" qiv "]
    )
    assert {row.symbol for row in outputs["seasonal_range"].collect()} == {"QIV"}
    assert outputs["seasonal_return"].select("symbol").distinct().count() == 6


def test_daily_close_uses_column_pruning_and_predicate_pushdown(
    spark, data_dirs, capsys
):
    risk_queries.daily_close(spark, data_dirs["sf0.001"]).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(bar_interval,30m)" in plan
    assert (
        "struct<row_id:bigint,symbol:string,bar_interval:string,open_time:timestamp_ntz,close:double>"
        in plan
    )
