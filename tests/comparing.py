"""Helpers for comparing Spark results with reference results from DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from driftline.schemas import TABLE_SCHEMAS
from driftline.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in (*TABLE_SCHEMAS, "events"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    exact_cols = [
        name for name, dtype in _column_types(actual) if "double" not in dtype
    ]
    double_cols = [name for name, dtype in _column_types(actual) if dtype == "double"]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_list(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        matches = (
            pc.is_null(actual_col).to_numpy() == pc.is_null(expected_col).to_numpy()
        )
        if name in double_cols:
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches &= pc.fill_null(pc.equal(actual_col, expected_col), True).to_numpy()
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual.take(mismatches[:2]).to_pylist()}"
            f" instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_timestamp(arrow_type):
            return "timestamp" if arrow_type.tz else "timestamp_ntz"
        return (
            f"array<{arrow_type.value_type}>"
            if pa.types.is_list(arrow_type)
            else str(arrow_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]
