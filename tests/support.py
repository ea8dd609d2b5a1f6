"""Helpers for building test inputs and comparing results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillwatch.sources.records import create_small_df
from tillwatch.sources.tables import SCHEMAS

START = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from the start of 2026."""
    return START + timedelta(**offset)


def write_table(
    directory: Path | str,
    table_name: str,
    records: list[tuple],
    file_name: str | None = None,
) -> None:
    """Write records to Parquet using the schema of the named input table."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        f"{directory}/{file_name or table_name}.parquet",
    )


def create_table_df(spark, table_name: str, records: list[tuple]) -> DataFrame:
    """Create a DataFrame from records using the schema of the named input table."""
    return create_small_df(spark, records, SCHEMAS[table_name])


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if Path(f"{data_dir}/{table_name}.parquet").exists():
                connection.sql(
                    f"CREATE TABLE {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


@contextmanager
def in_background[T](
    items: Iterable[T], work: Callable[[T], object]
) -> Iterator[dict[T, Future]]:
    """Submit `work` to a small thread pool for each distinct item and yield the futures keyed by item."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {item: pool.submit(work, item) for item in dict.fromkeys(items)}
    finally:
        pool.shutdown(cancel_futures=True)


def collect_as_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas, optionally sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance only allows for summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            assert not mismatches[
                :5
            ], f"{len(mismatches)} values differ in {field.name}"
