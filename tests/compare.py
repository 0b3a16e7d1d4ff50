"""Compare results as multisets of rows, with a small tolerance for floating-point columns."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridspark.sources import schemas
from gridspark.sources.tables import table_path


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a source folder."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual, expected = (
        _sort_table(table, exact_columns, float_columns) for table in (actual, expected)
    )
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_values, expected_values = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_values}\n{expected_values}")
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-10, atol=1e-7, err_msg=name
        )


def _sort_table(
    table: pa.Table, exact_columns: list[str], float_columns: list[str]
) -> pa.Table:
    sort_keys = {name: table[name] for name in exact_columns}
    sort_keys |= {f"{name} is null": table[name].is_null() for name in float_columns}
    sort_keys |= {
        name: np.nan_to_num(table[name].to_numpy(), nan=-1e307)
        for name in float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
