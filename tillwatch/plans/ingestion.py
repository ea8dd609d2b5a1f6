"""Transaction ingestion jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators.ledger import (
    merge_ledger,
    rejected_deliveries,
    latest_valid_deliveries,
)
from tillwatch.sources import card_csv
from tillwatch.sources.store import Outputs
from tillwatch.sources.tables import read_table
from tillwatch.sources.transactions import select_transaction_source, read_card_lines
from tillwatch.sources.workspace import materialise


def load_card_file(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Validate card exports, writing valid records to `transactions` and invalid lines to `quarantine`.

    Reads the CSV files in `csv_dir` if given, otherwise the `card_file` table in `data_dir`.
    """
    outputs = Outputs.at(spark, out_dir, "load_card_file")
    lines_df = (
        card_csv.read_lines(spark, csv_dir)
        if csv_dir
        else read_card_lines(spark, data_dir)
    )
    parsed_df = materialise(card_csv.parse_lines(lines_df))
    outputs.table("quarantine").replace(card_csv.quarantined(parsed_df))
    return outputs.table("transactions").replace(card_csv.transactions(parsed_df))


def load_transactions(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the union of the transactions loaded with and without `prefer_file`, tagged by source.

    `mapping` maps the ledger's column names to the common schema where they differ.
    """

    def load_tagged_transactions(prefer_file: bool) -> DataFrame:
        txns_df, source = select_transaction_source(
            spark, data_dir, prefer_file, mapping
        )
        preference_col = lit(prefer_file).alias("prefer_file")
        source_col = lit(source).alias("data_source")
        return txns_df.select(
            preference_col, "txn_id", source_col, "card_id", "ts", "amount", "is_fraud"
        )

    return load_tagged_transactions(True).union(load_tagged_transactions(False))


def merge_txn_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected transactions into the `ledger` table, and return each row with its merge action.

    The table is initialised from `txns`. Feed records with a null `txn_id`, `card_id` or `ts` go to `quarantine`.
    """
    outputs = Outputs.at(spark, out_dir, "merge_txn_feed")
    feed_df = read_table(spark, data_dir, "txn_feed")
    ledger = outputs.table("ledger", key=["txn_id"])
    existing_df = (
        ledger.read()
        if ledger.exists()
        else ledger.replace(read_table(spark, data_dir, "txns"))
    )
    outputs.table("quarantine").replace(rejected_deliveries(feed_df))
    updates_df = materialise(latest_valid_deliveries(feed_df))
    ledger.add(updates_df)
    return merge_ledger(existing_df, updates_df)
