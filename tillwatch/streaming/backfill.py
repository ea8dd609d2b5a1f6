"""Replay historical data through a streaming job to backfill its tables or reproduce its decisions.

Rows are written unchanged to the landing folder in a few batches. The job processes each batch and stops,
resuming from its checkpoint for the next. A rerun writes only the rows not yet in the landing folder.
"""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from tillwatch.functions.clock import to_calendar_date
from tillwatch.operators.quantiles import even_levels, exact_quantiles
from tillwatch.session import map_concurrently
from tillwatch.sources import card_csv, files
from tillwatch.sources.store import VersionLog
from tillwatch.sources.workspace import materialise
from tillwatch.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

# Sort keys that define each table's arrival order: a timestamp, then an id as tie-breaker.
ARRIVAL_ORDER_COLUMNS = {
    "txns": ("arrived_at", "txn_id"),
    "score_requests": ("received_at", "request_id"),
    "service_log": ("called_at", "call_id"),
    "prediction_log": ("scored_at", "txn_id"),
    "label_feedback": ("reported_at", "feedback_id"),
}


def backfill(
    job: StreamJob,
    tables: Mapping[str, DataFrame],
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay each table's new rows in arrival order, batched by date range, and return the job's result."""

    def split_new_rows(table_name: str) -> list[DataFrame]:
        df = tables[table_name]
        arrival_day = unix_date(to_calendar_date(ARRIVAL_ORDER_COLUMNS[table_name][0]))
        if files.exists(job.spark, f"{job.landing}/{table_name}"):
            reader = job.spark.read.schema(df.schema).option(
                "recursiveFileLookup", "true"
            )
            df = materialise(
                df.exceptAll(reader.parquet(f"{job.landing}/{table_name}"))
            )
        return _split_by_quantiles(df, arrival_day, df.select(arrival_day), deliveries)

    def write_batch(table_name: str, df: DataFrame) -> None:
        with VersionLog(job.spark, f"{job.landing}/{table_name}").write() as folder:
            if not job.max_files_per_batch:
                df.write.parquet(folder)
                return
            # With a file limit, micro-batches read files by modification time, which must match arrival order.
            df.repartitionByRange(*ARRIVAL_ORDER_COLUMNS[table_name]).write.parquet(
                folder
            )
            files.set_increasing_mtimes(
                job.spark, sorted(files.find(job.spark, folder, "part-*"))
            )

    return _run_batches(
        job,
        dict(
            zip(
                tables, map_concurrently(job.spark, split_new_rows, tables), strict=True
            )
        ),
        write_batch,
    )


def backfill_exports(
    job: StreamJob, lines_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay new card lines as their original exports, each within a single batch, and return the job's result.

    Exports don't contain line ids, so each batch records them in a hidden folder that the stream ignores.
    The exports and their ids are staged together and published in a single move.
    """
    landing_log, staging_log = (
        VersionLog(job.spark, f"{job.landing}/{name}")
        for name in ("card_file", "card_file_drafts")
    )
    if line_id_paths := files.find(
        job.spark, landing_log.path, "*/_delivered/line_ids"
    ):
        existing_ids_df = (
            job.spark.read.schema("line_id bigint")
            .option("recursiveFileLookup", "true")
            .parquet(*line_id_paths)
        )
        lines_df = materialise(lines_df.join(existing_ids_df, "line_id", "left_anti"))

    def write_batch(_: str, df: DataFrame) -> None:
        with staging_log.write() as staging_folder:
            card_csv.write_csv_exports(df, f"{staging_folder}/exports")
            df.select("line_id").write.parquet(
                f"{staging_folder}/exports/_delivered/line_ids"
            )
        with landing_log.write() as folder:
            files.move_folder(job.spark, f"{staging_folder}/exports", folder)

    file_hash = F.hash("file_name")
    return _run_batches(
        job,
        {
            "card_file": _split_by_quantiles(
                lines_df, file_hash, lines_df.select(file_hash).distinct(), deliveries
            )
        },
        write_batch,
    )


def _split_by_quantiles(
    df: DataFrame, split_key: Column, keys_df: DataFrame, num_splits: int
) -> list[DataFrame]:
    """Split `df` into `num_splits` ranges of `split_key`, using the quantiles of `keys_df` as boundaries."""
    boundaries = exact_quantiles(
        keys_df.toDF("turn"), ["turn"], even_levels(num_splits)
    ).get(("turn",), [0] * (num_splits - 1))
    return [
        df.filter((split_key > low) & (split_key <= high))
        for low, high in pairwise([-math.inf, *boundaries, math.inf])
    ]


def _run_batches(
    job: StreamJob,
    batches_by_table: Mapping[str, list[DataFrame]],
    write_batch: Callable[[str, DataFrame], None],
) -> DataFrame:
    for batch_dfs in zip(*batches_by_table.values(), strict=True):
        for table_name, df in zip(batches_by_table, batch_dfs, strict=True):
            write_batch(table_name, df)
        job.catch_up()
    return job.result()
