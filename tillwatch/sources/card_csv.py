"""Read, validate and write card exports: CSV files with a time offset, 28 anonymised features, an amount and a label."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_csv,
    inline_outer,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    url_decode,
    url_encode,
    when,
)

from tillwatch.functions.clock import timestamp_lit
from tillwatch.functions.numbers import DECIMAL_PATTERN
from tillwatch.operators.ordering import BlockedWindow
from tillwatch.sources import files
from tillwatch.sources.workspace import materialise

# Export format: the fields in order, and the epoch and maximum offset of the Time field.
MEASURES = tuple(f"V{i}" for i in range(1, 29))
FIELDS = ("Time", *MEASURES, "Amount", "Class")
CSV_SCHEMA = ", ".join(f"`{name}` double" for name in FIELDS)
CLOCK_START = datetime(2026, 1, 1)
MAX_SECONDS = 1e9

# Exports have no card ID, so every row is assigned this placeholder.
ANONYMOUS_CARD = 0

VALID = "valid"
SKIPPED = "skipped"
QUARANTINED = "quarantined"

# An export too large for one file is stored as part files in an `export=<URL-encoded name>` directory.
EXPORT_FOLDER = "export"
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "escape": '"',
}
_PADDED_NUMBER = rf" *+(?:{DECIMAL_PATTERN} *+)?+"
_NUMERIC_FIELD = rf'(?> *+"{_PADDED_NUMBER}" *+|{_PADDED_NUMBER})'
_NUMERIC_RECORD = rf"\A{_NUMERIC_FIELD}(?:,{_NUMERIC_FIELD}){{{len(FIELDS) - 1}}}\z"
_HEADER_OR_BLANK = r'\A(?:\s*+\z|\x{FEFF}? *+(?:" *+Time *+"|Time) *+(?:,|\z))'
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as raw lines with columns `line_id`, `file_name` and `line_text`."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no card exports at {path}")
    return assign_line_ids(
        with_source_metadata(spark.read.options(**TEXT_OPTIONS).text(path))
    )


def write_csv_exports(lines_df: DataFrame, path: str) -> None:
    """Write lines as exports in a new directory. Line order and file names round-trip through `read_lines`."""
    export_df = lines_df.select(
        url_encode("file_name").alias(EXPORT_FOLDER), "line_id", "line_text"
    )
    sorted_df = export_df.repartitionByRange(
        EXPORT_FOLDER, "line_id"
    ).sortWithinPartitions(EXPORT_FOLDER, "line_id")
    sorted_df.drop("line_id").write.partitionBy(EXPORT_FOLDER).text(
        path, lineSep="\r\n"
    )


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add the export name, file path and input split to each row of a batch or streaming text source."""
    path = col("_metadata.file_path")
    partition_value = regexp_extract(
        _percent_decode(path), rf"/{EXPORT_FOLDER}=([^/]+)/[^/]+$", 1
    )
    export_name = (
        when(partition_value == "", _percent_decode(col("_metadata.file_name")))
        .when(partition_value == _DEFAULT_PARTITION_NAME, "")
        .otherwise(url_decode(_percent_decode(partition_value)))
    )
    return text_df.select(
        export_name.alias("file_name"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
        path.alias("_path"),
        col("_metadata.file_block_start").alias("_split"),
    )


def assign_line_ids(lines_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign consecutive line IDs ordered by file path, input split and position within the split.

    The input must come directly from `with_source_metadata` so that it is still in read order.
    """
    indexed_df = materialise(
        lines_df.withColumn("_read_order", monotonically_increasing_id())
    )
    split_keys = ["_path", "_split"]
    sizes_df = indexed_df.groupBy(*split_keys).agg(count("*").alias("_size"))
    offsets_df = BlockedWindow.plan(sizes_df, [], *split_keys).running(
        sizes_df, preceding={"_start": col("_size")}
    )
    split_row_number = row_number().over(
        Window.partitionBy(*split_keys).orderBy("_read_order")
    )
    line_id = col("_start") + split_row_number + (first_id - 1)
    return indexed_df.join(offsets_df, split_keys).select(
        line_id.alias("line_id"), "file_name", "line_text"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each line, adding `status`, a quarantine `reason` and the typed fields.

    Spark's CSV reader is lenient (it accepts `1d` or `NaN` as numbers), so a regex also validates the
    number format. Materialise the result before filtering it so that each line is parsed only once.
    """
    line_text = col("line_text")
    flagged_df = lines_df.withColumns(
        {
            "_skip": line_text.rlike(_HEADER_OR_BLANK),
            "_numeric": line_text.rlike(_NUMERIC_RECORD),
        }
    )
    record = from_csv(when(col("_numeric"), line_text), CSV_SCHEMA, _CSV_OPTIONS)
    parsed_df = flagged_df.select("*", inline_outer(array(record)))

    validated_df = parsed_df.withColumn(
        "reason", when(~col("_skip"), _quarantine_reason(line_text))
    ).withColumn(
        "status",
        when(col("_skip"), SKIPPED)
        .when(col("reason").isNull(), VALID)
        .otherwise(QUARANTINED),
    )
    is_valid = col("status") == VALID
    offset = make_dt_interval(secs=col("Time").cast("decimal(18,6)"))
    return validated_df.select(
        "line_id",
        "file_name",
        "status",
        "reason",
        when(col("reason").isNotNull(), line_text).alias("line_text"),
        when(is_valid, timestamp_lit(CLOCK_START) + offset).alias("ts"),
        col("Amount").alias("amount"),
        when(is_valid, col("Class").cast("int")).alias("is_fraud"),
        *(expr(f"{name} AS {name.lower()}") for name in MEASURES),
    )


def transactions(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines in the common transaction schema, followed by the anonymised feature columns."""
    return parsed_df.filter(col("status") == VALID).select(
        col("line_id").alias("txn_id"),
        lit(ANONYMOUS_CARD).cast("long").alias("card_id"),
        "ts",
        "amount",
        "is_fraud",
        *(name.lower() for name in MEASURES),
    )


def quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their source file and quarantine reason."""
    return parsed_df.filter(col("status") == QUARANTINED).select(
        "line_id", "file_name", "reason", "line_text"
    )


def summarize_loads(parsed_df: DataFrame) -> DataFrame:
    """Return line counts by status, the fraud count and the timestamp range for each export."""
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(
            count_if(col("status") == status).alias(f"n_{status}")
            for status in (VALID, SKIPPED, QUARANTINED)
        ),
        count_if(col("is_fraud") == 1).alias("n_fraud"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _quarantine_reason(line_text: Column) -> Column:
    n_fields = regexp_count(regexp_replace(line_text, '"[^"]*+"', ""), lit(",")) + 1
    has_overflow = array_max(
        expr(f"array({', '.join(f'abs(`{name}`)' for name in FIELDS)})")
    ) == float("inf")
    return (
        when(
            ~col("_numeric"),
            when(n_fields != len(FIELDS), "wrong_field_count").otherwise(
                "not_a_number"
            ),
        )
        .when(has_overflow, "not_a_number")
        .when(~coalesce(col("Time").between(0, MAX_SECONDS), lit(False)), "bad_time")
        .when(~coalesce(col("Class").isin(0, 1), lit(False)), "bad_label")
    )


def _percent_decode(uri_text: Column) -> Column:
    """Decode percent-encoded characters, preserving plus signs."""
    return url_decode(replace(uri_text, lit("+"), lit("%2B")))
