"""Helpers to run a query's SQL equivalent in DuckDB and compare results regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa

from waitlake.schemas import INPUT_TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Floating-point values are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        if not matches.all():
            mismatch_index = int(np.argmin(matches))
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()[0]
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{field.name} differs in {np.sum(~matches)} rows, first {actual_row} instead of {expected_row}"
            )
