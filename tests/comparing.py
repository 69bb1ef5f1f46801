"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa

# Surrogate keys of new rows are arbitrary, so the reference SQL leaves them null.
GENERATED_ID_COLUMNS = {
    "load_warehouse_job": ("fact_ohlcv", "ohlcv_id"),
    "merge_staged_facts": ("fact_ohlcv", "ohlcv_id"),
    "daily_rollup_job": ("fact_ohlcv_daily", "daily_id"),
    "dim_symbol_upsert": ("dim_symbol", "symbol_id"),
}


def get_reference_sql(query) -> str | None:
    """Look up a query's reference SQL by its uppercased name in the sibling ``_sql`` module."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{_type_name(dtype.value_type)}>"
    if pa.types.is_struct(dtype):
        return str([(field.name, _type_name(field.type)) for field in dtype])
    return str(dtype)


def _same(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(found, dict) and isinstance(expected, dict):
        return _same(list(found.values()), list(expected.values()))
    if isinstance(found, list) and isinstance(expected, list):
        return len(found) == len(expected) and all(map(_same, found, expected))
    return found == expected


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Return the rows sorted by their non-double columns, which always include the result's key."""
    sort_columns = [
        field.name for field in table.schema if "double" not in str(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_columns]
    )


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (found, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows, not {expected.num_rows}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert _same(found_row, expected_row), f"{found_row} != {expected_row}"


def assert_matches_sql(
    query_name: str, found: pa.Table, data_dir: str, sql: str
) -> None:
    """Assert that a result matches its reference SQL. Generated ids must be unique and exceed all existing ids."""
    if query_name in GENERATED_ID_COLUMNS:
        table, column = GENERATED_ID_COLUMNS[query_name]
        max_existing_id = run_sql(
            data_dir, f"SELECT coalesce(max({column}), 0) FROM {table}"
        )[0][0].as_py()
        ids = found[column].to_pylist()
        assert len(set(ids)) == len(ids)
        masked_ids = pa.array(
            [value if value <= max_existing_id else None for value in ids],
            found[column].type,
        )
        found = found.set_column(found.column_names.index(column), column, masked_ids)
    assert_same_table(found, run_sql(data_dir, sql))
