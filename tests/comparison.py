"""Helpers for comparing Spark results against DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa

from dewline.plans.extract import SCHEMAS
from dewline.plans.statements import statement


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of an extract."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_statement(folder: str, name: str) -> pa.Table:
    return run_sql(folder, statement(name))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a small tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    double_cols = [
        field.name for field in expected.schema if pa.types.is_float64(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in expected.column_names if name not in double_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)

    for name in expected.column_names:
        actual_col, expected_col = (
            actual[name].cast(expected[name].type),
            expected[name],
        )
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        actual_col, expected_col = (
            column.drop_null().to_numpy() for column in (actual_col, expected_col)
        )
        if name in double_cols:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
