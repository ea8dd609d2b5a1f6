"""Helpers for adding result columns to a DataFrame with arbitrary column names, using only Spark SQL functions."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

ROW_KEY = "row_key"

ResultProjection = Callable[[Column], Mapping[str, Column]]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a non-null join key that is equal for rows with the same id and text. Distinct ids never collide."""
    return F.struct(
        xxhash64("doc_id").alias("id"), xxhash64(text_or_empty()).alias("text")
    ).alias(ROW_KEY)


def row_salt() -> Column:
    """Return a salt that differs even for identical rows. It can change on task retry, so materialise before use."""
    return xxhash64(monotonically_increasing_id())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` lazily and only once, however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that doesn't collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{base_name}_{n}") not in existing_names
    )


def select_fields(*names: str) -> ResultProjection:
    """Return a projection that selects the given struct fields."""
    return lambda struct: {name: struct[name] for name in names}


def with_derived_columns(
    df: DataFrame, value: Column, projection: ResultProjection
) -> DataFrame:
    """Compute `value` once per row and add the columns that `projection` derives from it."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(projection(col(temp_col))))
        .drop(temp_col)
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, projection: ResultProjection
) -> DataFrame:
    """Left join `annotations` and add the columns that `projection` derives from each one (null if unmatched).

    `annotations` must have at most one row per `row_key`. Materialise it first: Spark's skew join only splits
    the partition of a heavily duplicated row if no aggregate feeds the join directly.
    """
    key_col = unique_column_name(docs, "key")
    annotation_col = unique_column_name(docs, "note")
    packed = annotations.select(
        col(ROW_KEY).alias(key_col),
        F.struct(*annotations.drop(ROW_KEY).columns).alias(annotation_col),
    )
    joined = docs.withColumn(key_col, row_key()).join(packed, key_col, "left")
    return joined.withColumns(dict(projection(col(annotation_col)))).drop(
        key_col, annotation_col
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
