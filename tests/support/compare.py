"""Order-independent result comparison with floating-point tolerance."""

import duckdb
import numpy as np

from tastegrid.plans.sql import with_shared_ctes
from tastegrid.sources.tables import SCHEMAS
from tests.support.spark import collect_rows, arrow_to_rows


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list, np.ndarray))
    ]
    return exact_values, [
        repr(round(float(value), 6)) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if actual is None or not isinstance(expected, (float, list, np.ndarray)):
        return actual is expected or actual == expected
    same_shape = np.shape(actual) == np.shape(expected)
    return same_shape and np.allclose(
        actual, expected, rtol=1e-9, atol=1e-10, equal_nan=True
    )


def assert_rows_equal(df, expected) -> None:
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def _run_sql(sql: str, data_dir: str):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return arrow_to_rows(_run_sql(with_shared_ctes(sql), data_dir))


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    expected = _run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, arrow_to_rows(expected))
