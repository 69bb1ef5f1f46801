"""Check that every query expressible in SQL matches its reference SQL exactly and has a scalable plan."""

import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_sql, get_reference_sql
from wickwork.queries.catalog import all_queries

QUERIES = all_queries()
SQL = {name: get_reference_sql(query) for name, query in QUERIES.items()}
QUERIES_REQUIRING_INPUT = (
    "validate_files_job",
    "replace_series_files",
    "download_to_audit_run",
)

# Approximations and model fits, checked by brute force in test_estimates.py and test_models.py.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_candles",
    "approx_return_quantiles",
    "calendar_effects_model",
    "candle_anomaly_scores",
    "garch_volatility_fit",
    "leading_market_factor",
    "range_forecast",
    "risk_profile_clusters",
    "volatility_regimes",
    "wide_day_classifier",
}
QUERIES_WITH_SQL = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and ordered windows with no partition key.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|windowspecdefinition\(\w+#\w+ (ASC|DESC)"


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def inner_plans(spark):
    """Capture the physical plan of every intermediate DataFrame that the queries checkpoint or write."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(get_physical_plan(get_df(instance)))
            return method(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            with_plan_capture(df_class.checkpoint, lambda df: df),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, data_dirs, inner_plans):
    """Yield a (rows, plan) future per selected case. Cases run concurrently because small jobs leave most cores idle."""

    def run_query(name: str, data: str):
        result_df = QUERIES[name](spark, data_dirs[data])
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        item
        for item in request.session.items
        if "results" in item.fixturenames and hasattr(item, "callspec")
    ]
    case_params = [item.callspec.params for item in cases]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (params["name"], params["data"]): pool.submit(run_query, **params)
        for params in case_params
    }
    pool.shutdown(cancel_futures=True)


def test_only_approximations_and_model_fits_lack_reference_sql():
    assert {name for name, sql in SQL.items() if sql is None} == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_query_matches_reference_sql(results, data_dirs, data, name):
    rows, plan = results[name, data].result()
    assert_matches_sql(name, rows, data_dirs[data], SQL[name])
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_handles_empty_tables(results, data_dirs, data, name):
    if name in QUERIES_REQUIRING_INPUT:
        assert isinstance(results[name, data].exception(), FileNotFoundError)
    elif name in QUERIES_WITHOUT_SQL:
        assert results[name, data].result()[0].num_rows == (
            name == "approx_distinct_candles"
        )
    else:
        assert_matches_sql(
            name, results[name, data].result()[0], data_dirs[data], SQL[name]
        )


def test_intermediate_plans_are_scalable(results, inner_plans):
    wait(results.values())
    assert len(inner_plans) >= len(results) // 2
    assert [
        plan for plan in inner_plans if re.search(UNSCALABLE_PLAN_PATTERN, plan)
    ] == []
