"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.crosscheck import duckdb_sql

TableLike = DataFrame | pd.DataFrame | pa.Table


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            db.read_parquet(str(files)).create_view(path.stem)
        return db.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named DuckDB reference query and return its result."""
    return run_sql(data_dir, duckdb_sql(name))


def as_arrow(table: TableLike) -> pa.Table:
    """Convert to an Arrow table, casting timestamps to timezone-naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    elif isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def rows(table: TableLike) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first."""
    return [tuple(row.values()) for row in _sorted(as_arrow(table)).to_pylist()]


def to_sorted_pandas(table: TableLike) -> pd.DataFrame:
    """Convert to a pandas DataFrame, sorted by non-float columns first."""
    return _sorted(as_arrow(table)).to_pandas()


def _sorted(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: TableLike, expected: TableLike) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    left = _sorted(as_arrow(actual))
    right = _sorted(as_arrow(expected))
    assert left.column_names == right.column_names
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            left_values = left[name].to_numpy()
            right_values = right[name].cast(pa.float64()).to_numpy()
            matches = np.isclose(
                left_values, right_values, rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= (
                left[name].is_null().to_numpy() == right[name].is_null().to_numpy()
            )
        elif left[name].equals(right[name]):
            continue
        else:
            pairs = zip(left[name].to_pylist(), right[name].to_pylist())
            matches = np.array(
                [left_value == right_value for left_value, right_value in pairs]
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            actual_row = left.slice(first_mismatch, 1).to_pylist()
            expected_row = right.slice(first_mismatch, 1).to_pylist()
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows, like {actual_row} != {expected_row}"
            )
