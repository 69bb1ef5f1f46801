"""Compare sketch-based approximate queries with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from tests.building import to_sorted_tuples
from tests.comparing import run_sql
from wickwork.queries import archive, archive_sql, risk, risk_sql

pytestmark = pytest.mark.parametrize("data", ["awkward", "sf0.1"])


def test_approx_distinct_count_is_within_five_percent(spark, data_dirs, data):
    monthly_counts = run_sql(
        data_dirs[data], archive_sql.EXACT_DISTINCT_CANDLES
    ).to_pylist()
    exact_by_month = {row["fetch_month"]: row for row in monthly_counts}
    actual = to_sorted_tuples(archive.approx_distinct_candles(spark, data_dirs[data]))
    assert [month for month, _, _ in actual] == sorted(exact_by_month)
    for month, row_count, distinct_count in actual:
        assert row_count == exact_by_month[month]["row_count"]
        assert distinct_count == pytest.approx(
            exact_by_month[month]["distinct_candles"], rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_returns_within_rank_tolerance(
    spark, data_dirs, data
):
    returns_by_symbol = dict(
        zip(
            *run_sql(data_dirs[data], risk_sql.SORTED_CANDLE_RETURNS)
            .to_pydict()
            .values()
        )
    )
    actual = to_sorted_tuples(risk.approx_return_quantiles(spark, data_dirs[data]))
    assert [row[:2] for row in actual] == [
        (symbol, pct)
        for symbol in sorted(returns_by_symbol)
        for pct in (1, 5, 50, 95, 99)
    ]
    for symbol, percentile, count, estimate in actual:
        min_rank = bisect_left(returns_by_symbol[symbol], estimate) + 1
        max_rank = bisect_right(returns_by_symbol[symbol], estimate)
        rank_tolerance = 0.002 * count + 1
        assert count == len(returns_by_symbol[symbol]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )
