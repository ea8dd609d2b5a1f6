"""Single entry point for reading transactions from any supported source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import card_csv, files
from tillwatch.sources.tables import (
    TRANSACTION_SCHEMA,
    conform_to_schema,
    read_table,
    table_path,
)
from tillwatch.sources.workspace import materialise

LEDGER, CARD_FILE = "ledger", "card_file"


def read_ledger(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the ledger and conform it to the transaction schema, renaming columns with `mapping` if given."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, "txns")),
        TRANSACTION_SCHEMA,
        mapping,
        "txns",
    )


def read_card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw card export lines from the `card_file` table, falling back to CSV files in a folder of that name."""
    if files.exists(spark, table_path(data_dir, CARD_FILE)):
        return read_table(spark, data_dir, CARD_FILE)
    return card_csv.read_lines(spark, f"{data_dir}/{CARD_FILE}")


def read_card_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid transactions in the card exports, materialised so that they are parsed only once."""
    return _parse_valid_transactions(read_card_lines(spark, data_dir))


def select_transaction_source(
    spark: SparkSession,
    data_dir: str,
    prefer_file: bool = True,
    mapping: Mapping[str, str] | None = None,
) -> tuple[DataFrame, str]:
    """Return the transactions and their source name: card exports if preferred and non-empty, else the ledger."""
    candidate_paths = (table_path(data_dir, CARD_FILE), f"{data_dir}/{CARD_FILE}")
    if prefer_file and any(files.exists(spark, path) for path in candidate_paths):
        lines_df = read_card_lines(spark, data_dir)
        if not lines_df.isEmpty():
            return (
                conform_to_schema(
                    _parse_valid_transactions(lines_df), TRANSACTION_SCHEMA
                ),
                CARD_FILE,
            )
    return read_ledger(spark, data_dir, mapping), LEDGER


def _parse_valid_transactions(lines_df: DataFrame) -> DataFrame:
    return card_csv.transactions(materialise(card_csv.parse_lines(lines_df)))
