"""Helpers for comparing tables regardless of row order, with a tolerance for floating-point columns."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(query).arrow())


def read_part_files(output_dir) -> str:
    """Return the concatenated text of the part files in a Spark output directory."""
    return b"".join(
        part.read_bytes() for part in sorted(output_dir.glob("part-*"))
    ).decode()


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-12):
    """Assert that the DataFrame ``actual`` matches ``expected``, an Arrow table or tuples in column order."""
    actual = actual.toArrow()
    if not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_scalar(field.type)
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], rtol, atol)


def _is_exact_scalar(data_type):
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _assert_same_column(name, actual, expected, rtol, atol):
    if pa.types.is_list(actual.type):
        _assert_same_column(
            f"size({name})",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
            rtol,
            atol,
        )
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), rtol, atol
        )
    elif pa.types.is_floating(actual.type):
        _assert_same_column(
            f"{name} IS NULL", actual.is_null(), expected.is_null(), rtol, atol
        )
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol, atol, err_msg=name
        )
    else:
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert (
            not mismatches
        ), f"{name}: {len(mismatches)} values differ, such as {mismatches[:3]}"
