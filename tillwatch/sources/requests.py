"""Parse and validate scoring requests, whose JSON bodies must contain the six numeric features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    inline,
    lit,
    rint,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import DECIMAL_PATTERN, finite
from tillwatch.policy import FEATURES
from tillwatch.sources.oversized_json import simplify_if_oversized

INTEGER_FIELDS = ("hour", "txns_prior_lifetime")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_ENVELOPE_SCHEMA = f"items array<struct<{', '.join(f'{name}: string' for name in FEATURES)}, _seal: string>>, broken string"


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Replace `body` with the six submitted feature values and `problems`, an array of (field, problem) structs.

    Supports batch and streaming input. The body is retained as `rejected_body` only for invalid requests.
    """
    # Spark's JSON parser stops after the first value and ignores trailing text. To detect that, parse the body
    # in an array between two sentinels. They hold a hash of the body, so the body cannot forge them.
    body_hash = xxhash64("body").cast("string")
    sentinel = concat(lit('{"_seal":"'), body_hash, lit('"}'))
    envelope_json = concat(
        lit('{"items":['),
        sentinel,
        lit(","),
        "_readable",
        lit(","),
        sentinel,
        lit("]}"),
    )
    items = col("_envelope.items")
    start_sentinel, request, end_sentinel = (get(items, i) for i in range(3))
    sentinels_match = (
        (size(items) == 3)
        & (start_sentinel["_seal"] == body_hash)
        & (end_sentinel["_seal"] == body_hash)
    )
    is_object = sentinels_match & request.isNotNull() & col("_envelope.broken").isNull()
    raw_values = {name: request[name] for name in FEATURES}

    field_problems = array(
        *(
            _problem_struct(name, _field_error(name, raw_values[name]))
            for name in FEATURES
        )
    )
    problems = when(is_object, array_compact(field_problems)).otherwise(
        array(_problem_struct("body", lit("malformed")))
    )
    return (
        requests_df.withColumn("_readable", simplify_if_oversized(col("body")))
        .withColumn(
            "_envelope",
            _evaluate_once(
                from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumns(
            {name: _number(raw_value) for name, raw_value in raw_values.items()}
        )
        .withColumn("problems", _evaluate_once(problems))
        .withColumn("rejected_body", when(~is_valid(), col("body")))
        .drop("_readable", "_envelope", "body")
    )


def parse_distinct_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate and parse requests. Rows with the same ID are assumed to be exact duplicates."""
    return parse_requests(requests_df.distinct())


def is_valid() -> Column:
    """Return a predicate that is true for parsed requests with no validation errors."""
    return size("problems") == 0


def get_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return valid requests with their six feature values."""
    return parsed_df.filter(is_valid()).drop("problems", "rejected_body")


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return invalid requests with their body and a human-readable rejection reason."""
    reasons = transform(
        "problems", lambda entry: concat_ws(": ", entry["field"], entry["problem"])
    )
    return parsed_df.filter(~is_valid()).select(
        "request_id",
        "received_at",
        array_join(reasons, "; ").alias("reason"),
        col("rejected_body").alias("body"),
    )


def explode_request_problems(parsed_df: DataFrame) -> DataFrame:
    """Return one row per request and invalid field."""
    return parsed_df.select("request_id", inline("problems"))


def _evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Catalyst would otherwise inline it into downstream filters."""
    return explode(array(expr))


def _number(raw_value: Column) -> Column:
    return when(
        raw_value.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite(raw_value.try_cast("double"))
    )


def _field_error(name: str, raw_value: Column) -> Column:
    value = col(name)
    error = when(raw_value.isNull(), "missing").when(value.isNull(), "not_a_number")
    return (
        error.when(value != rint(value), "not_whole")
        if name in INTEGER_FIELDS
        else error
    )


def _problem_struct(field: str, error: Column) -> Column:
    return when(
        error.isNotNull(), struct(lit(field).alias("field"), error.alias("problem"))
    )
