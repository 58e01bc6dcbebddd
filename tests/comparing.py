"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Register each Parquet table in ``data_dir`` as a DuckDB view and run the query."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the query's schema and rows, ignoring row order."""
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same schema and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert _close(got, wanted), f"{actual.column_names}: {got} != {wanted}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {type_name(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, type_name(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    """Sort rows by non-float columns first, so rounding errors do not misalign the comparison."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return [
        list(row)
        for row in zip(*(column.to_pylist() for column in sorted_table.columns))
    ]


def _close(got: object, wanted: object) -> bool:
    """Compare values, allowing float error from summation order or rounding to 9 decimals."""
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1.1e-9)
    if isinstance(got, datetime) and isinstance(wanted, datetime):
        return got.replace(tzinfo=None) == wanted.replace(tzinfo=None)
    return got == wanted
