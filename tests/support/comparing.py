"""Compare results ignoring row order, with a tolerance for floating-point summation error."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def run_reference_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignoring: Sequence[str] = ()
) -> None:
    expected = run_reference_sql(sql, data_dir)
    assert expected, "the data does not exercise this query"
    assert_same_rows(collect_rows(df.drop(*ignoring)), expected)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            _values_match(got[name], wanted[name]) for name in wanted
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: dict) -> tuple:
    """Sort by non-float columns first, so that rounding cannot change which rows are paired."""
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float)
    ]
    float_values = [value for value in row.values() if isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in float_values
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return type(got) is type(wanted) and got == wanted
