"""Helpers for comparing Spark results with reference SQL over the same Parquet tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnmart.queries.specification import build_sql
from tests.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL file against the tables in `data_dir`."""
    return run_sql(build_sql(name), data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(table: DataFrame | pa.Table, *ignored_cols: str) -> Counter:
    """Return the rows as a multiset of tuples, excluding the ignored columns."""
    records = (
        collect_records(table) if isinstance(table, DataFrame) else table.to_pylist()
    )
    return Counter(
        tuple(v for name, v in row.items() if name not in ignored_cols)
        for row in records
    )


def index_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Index the rows by key, which must be unique. A single-column key is a scalar, not a tuple."""
    records = (
        collect_records(table) if isinstance(table, DataFrame) else table.to_pylist()
    )
    records_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in records
    }
    assert len(records_by_key) == len(records), f"{key_cols} is not unique"
    return records_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"the columns are {actual_schema} instead of {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_keys = [
        (name, "ascending")
        for name, dtype in sorted(actual_schema, key=lambda c: c[1] == "double")
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in actual_schema:
        left, right = actual[name], expected[name]
        if dtype == "double":
            assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        elif not left.equals(right):
            mismatch_index = next(
                i
                for i, pair in enumerate(zip(left, right))
                if not pair[0].equals(pair[1])
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )
