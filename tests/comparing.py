"""Helpers for comparing Spark results with DuckDB results over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txmetrics.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables present in `data_dir`."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive execution changes if `df` has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    estimated: str | None = None,
) -> None:
    """Assert that column names, types and rows match, ignoring order.

    Floats are compared with a small tolerance. The `estimated` count column allows sketch error.
    """
    actual = _sort_table(actual, estimated)
    expected = _sort_table(expected, estimated)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if name == estimated:
            _assert_close_counts(actual_col, expected_col)
        elif pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next((a, b) for a, b in row_pairs if a[name] != b[name])
            )


def _assert_close_counts(estimates: pa.ChunkedArray, exact: pa.ChunkedArray) -> None:
    """Assert that all approximate distinct counts are within 30%, and 99% of them within 15%."""
    abs_error = np.abs(np.subtract(estimates, exact))
    exact_counts = exact.to_numpy()
    assert (abs_error <= np.maximum(5, 0.30 * exact_counts)).all()
    assert (abs_error > np.maximum(2, 0.15 * exact_counts)).sum() <= 0.01 * len(
        exact_counts
    )
    assert ((estimates.to_numpy() == 0) == (exact_counts == 0)).all()


def _sort_table(data: DataFrame | pa.Table, estimated: str | None) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {name: table[name] for name in sorted(table.schema.names)}
    for name, column in columns.items():
        if pa.types.is_timestamp(column.type):
            columns[name] = column.cast(pa.timestamp("us", "UTC"))
    exact_cols = {n: c for n, c in columns.items() if not pa.types.is_floating(c.type)}
    float32_cols = {
        n: c.cast(pa.float32(), safe=False)
        for n, c in columns.items()
        if n not in exact_cols
    }
    sort_keys = pa.table(
        {n: c for n, c in (exact_cols | float32_cols).items() if n != estimated}
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
    )
    return pa.table(columns).take(indices)
