"""Convert small results, such as coefficients or per-fold metrics, between Python records and DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import Annotated, get_args

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_RECORDS = 10_000

# A 32-bit integer; a plain `int` maps to a 64-bit `bigint`.
Int32 = Annotated[int, "int"]

_SQL_TYPES = {
    Int32: "int",
    int: "bigint",
    float: "double",
    bool: "boolean",
    str: "string",
    date: "date",
    datetime: "timestamp_ntz",
    list[int]: "array<bigint>",
    list[float]: "array<double>",
}


def create_small_df(
    spark: SparkSession,
    records: Iterable[Sequence],
    schema: str | StructType | type[tuple],
) -> DataFrame:
    """Create a small DataFrame whose size is known to Catalyst. `schema` may be a `NamedTuple` class."""
    if isinstance(schema, type):
        schema = ", ".join(
            f"{name} {_to_sql_type(annotation)}"
            for name, annotation in schema.__annotations__.items()
        )
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_RECORDS
) -> list[Row]:
    """Collect a DataFrame to the driver, raising `ValueError` instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def _to_sql_type(annotation: object) -> str:
    """Return the Spark SQL type for an annotation of the form `T` or `T | None`."""
    return _SQL_TYPES[
        annotation if annotation in _SQL_TYPES else get_args(annotation)[0]
    ]
