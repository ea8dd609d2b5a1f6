"""Input table schemas, readers and schema validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillwatch.functions.clock import from_micros

TRANSACTION_SCHEMA = (
    "txn_id bigint, card_id bigint, ts timestamp_ntz, amount double, is_fraud int"
)

SCHEMAS = {
    "txns": f"{TRANSACTION_SCHEMA}, arrived_at timestamp_ntz",
    "txn_feed": f"delivery_id bigint, {TRANSACTION_SCHEMA}, arrived_at timestamp_ntz",
    "card_file": "line_id bigint, file_name string, line_text string",
    "label_feedback": "feedback_id bigint, txn_id bigint, reported_at timestamp_ntz, is_fraud int",
    "holdout_scores": "row_id bigint, y int, score_a double, score_b double",
    "prediction_log": "txn_id bigint, model_name string, scored_at timestamp_ntz, score double",
    "model_releases": (
        "model_name string, incumbent string, released_at timestamp_ntz, threshold double, "
        "baseline_pr_auc double, baseline_brier double"
    ),
    "saved_model": "term string, fill_value double, center double, spread double, weight double",
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "service_log": "call_id bigint, called_at timestamp_ntz, route string, status_code int, latency_ms double",
    "run_log": "run_id string, logged_at timestamp_ntz, entry_kind string, entry_key string, entry_value string",
}

# Tokenised card numbers are often strings. They are only used in comparisons, so they need no cast.
STRING_ALLOWED_COLUMNS = ("card_id",)


class SchemaError(ValueError):
    """Raised when an input column is missing, ambiguous or of an incompatible type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], source=name
    )


def conform_to_schema(
    df: DataFrame,
    schema: str,
    column_mapping: Mapping[str, str] | None = None,
    source: str = "the input",
) -> DataFrame:
    """Select and cast columns to match `schema`, first applying any source-to-target renames in `column_mapping`."""
    if column_mapping:
        df = df.drop(*(set(column_mapping.values()) - set(column_mapping)))
        df = df.toDF(*(column_mapping.get(name, name) for name in df.columns))
    columns, errors = [], []
    for target_field in StructType.fromDDL(schema):
        source_types = [
            field.dataType for field in df.schema if field.name == target_field.name
        ]
        if len(source_types) != 1:
            errors.append(
                f"column {target_field.name} is {'ambiguous' if source_types else 'missing'}"
            )
        elif (column := _cast_column(target_field, source_types[0])) is None:
            type_mismatch = f"{source_types[0].simpleString()}, not {target_field.dataType.simpleString()}"
            errors.append(f"column {target_field.name} is {type_mismatch}")
        else:
            columns.append(column)
    if errors:
        raise SchemaError(f"{source} does not fit its schema: {'; '.join(errors)}")
    return df.select(*columns)


def _cast_column(target_field: StructField, source_type: DataType) -> Column | None:
    name = target_field.name
    target_type = target_field.dataType
    if source_type == target_type or (
        name in STRING_ALLOWED_COLUMNS and isinstance(source_type, StringType)
    ):
        return col(name)
    match source_type, target_type:
        case TimestampType(), TimestampNTZType():
            return from_micros(unix_micros(name)).alias(name)
        case (
            (DateType(), TimestampNTZType())
            | (IntegralType(), IntegralType())
            | (BooleanType(), IntegerType())
            | (NumericType(), DoubleType())
            | (NullType(), _)
        ):
            return col(name).cast(target_type)
    return None
