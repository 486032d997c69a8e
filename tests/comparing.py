"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from talante.plans import plain_sql


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run SQL in DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(plain_sql.expand_includes(sql)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the column names, types and rows match the DuckDB result of `sql`."""
    found = actual.toArrow()
    wanted = run_sql(sql, data_dir)
    assert _column_types(found) == _column_types(
        wanted
    ), f"{_column_types(found)} != {_column_types(wanted)}"
    assert_rows(collect_rows(found), collect_rows(wanted))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("<")[0]) for field in table.schema]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error does not change the order."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
