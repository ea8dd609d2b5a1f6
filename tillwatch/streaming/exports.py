"""Streaming ingestion of card export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.session import run_concurrently
from tillwatch.sources import card_csv
from tillwatch.sources.records import create_small_df
from tillwatch.sources.workspace import materialise
from tillwatch.streaming.job import StreamJob


class ExportLoader(StreamJob):
    """Appends valid rows to `transactions`, invalid lines to `quarantine` and per-file counts to `loads`.

    Line ids are sequential across micro-batches and serve as transaction ids.
    """

    def source(self) -> DataFrame:
        return card_csv.with_source_metadata(
            self.reader()
            .options(**card_csv.TEXT_OPTIONS)
            .text(f"{self.landing}/card_file")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        loads_table = self.outputs.table("loads")
        previous_loads_df = loads_table.read_before(batch_id, like=self._no_loads())
        lines_df = card_csv.assign_line_ids(
            batch_df,
            first_id=(previous_loads_df.agg(F.sum("n_lines")).first()[0] or 0) + 1,
        )
        parsed_df = materialise(card_csv.parse_lines(lines_df))
        run_concurrently(
            self.spark,
            lambda: self.outputs.table("transactions").add(
                card_csv.transactions(parsed_df), batch_id
            ),
            lambda: self.outputs.table("quarantine").add(
                card_csv.quarantined(parsed_df), batch_id
            ),
        )
        loads_table.add(card_csv.summarize_loads(parsed_df), batch_id)

    def result(self) -> DataFrame:
        """Return one load summary per export, aggregating parts ingested in different micro-batches."""
        loads_table = self.outputs.table("loads")
        loads_df = loads_table.read() if loads_table.exists() else self._no_loads()
        count_aggs = [
            F.sum(name).alias(name)
            for name in loads_df.columns
            if name.startswith("n_")
        ]
        time_range_aggs = [
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        ]
        return loads_df.groupBy("file_name").agg(*count_aggs, *time_range_aggs)

    def _no_loads(self) -> DataFrame:
        empty_df = create_small_df(
            self.spark,
            [],
            "file_name string, status string, is_fraud int, ts timestamp_ntz",
        )
        return card_csv.summarize_loads(empty_df)
