"""Hadoop FileSystem helpers for small files such as manifests, commit markers and reports."""

import re
import time

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, glob_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new UTF-8 file by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    folder, name = path.rsplit("/", 1)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.draft-{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def move_folder(spark: SparkSession, own_folder: str, target: str) -> None:
    """Move a directory written by this run to an unused path so that its files become visible atomically."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, own_folder
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {own_folder} to {target}")


def set_increasing_mtimes(spark: SparkSession, own_files: list[str]) -> None:
    """Set strictly increasing modification times, in list order, on files written by this run."""
    for mtime_ms, path in enumerate(own_files, time.time_ns() // 10**6):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.setTimes(hadoop_path, mtime_ms, -1)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def delete_scratch_folder(spark: SparkSession, own_folder: str) -> None:
    """Delete a directory immediately, but only if this run registered it with `delete_on_exit`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
