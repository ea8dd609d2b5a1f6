"""Shared storage, checkpointing and caching for job outputs and intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tillwatch-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and lets later passes benefit from
    column pruning. The scratch folder is deleted when the enclosing `scratch_scope` exits, or
    otherwise when the application does.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, mode="errorifexists")
    files.delete_on_exit(spark, path)
    _scoped_folders.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialised in the block on exit, so that a long-running job doesn't fill the disk."""
    scratch_paths = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            files.delete_scratch_folder(spark, path)


def configure_checkpoint_dir(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared folder, unless one is already set."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse within the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
