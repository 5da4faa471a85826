"""Helpers for comparing Spark results with the reference SQL definitions and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kilohour.definitions import load_sql_definition

TOLERANCE = 1e-9
SINGLE_PRECISION_TOLERANCE = 1e-6


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    return run_sql(load_sql_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    values = [
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    ]
    if pa.types.is_floating(actual.type):
        if actual.type == pa.float32():
            tolerance = max(tolerance, SINGLE_PRECISION_TOLERANCE)
        np.testing.assert_allclose(
            *values, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(*values, err_msg=name)


def collect_records(df: DataFrame, *order_by: str) -> list[dict[str, object]]:
    return df.toArrow().sort_by([(name, "ascending") for name in order_by]).to_pylist()


def collect_column(df: DataFrame, name: str, *order_by: str) -> list[object]:
    return [record[name] for record in collect_records(df, *(order_by or [name]))]
