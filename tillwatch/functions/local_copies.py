"""Cache RDD partitions on executor-local disk for iterative jobs that make hundreds of passes.

Spark's cache lives in the JVM, and transferring it to Python costs more than aggregating it. Spark therefore
caches only each file's path, which gives later tasks data locality. The local cache is only an optimisation: a
task scheduled on another executor gets a cache miss, and the job falls back to reading that partition from the RDD.
"""

import math
import os
import pickle
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import reduce
from itertools import batched
from typing import BinaryIO, Self

from pyspark import RDD, SparkFiles, StorageLevel

# Approximate maximum number of partial aggregates that a single task or the driver merges.
FAN_IN = 64


class LocalPartitionCache:
    """Records pickled to a file in the application's temp directory, so a failed job's files are cleaned up with it."""

    def __init__(self, records: Iterable) -> None:
        self._path = _local_cache_path(uuid.uuid4().hex)
        with open(self._path, "xb") as file:
            for record in records:
                pickle.dump(record, file, pickle.HIGHEST_PROTOCOL)

    @classmethod
    def _of(cls, cache_name: str, partition_id: int) -> Self:
        """Return a handle to a partition of the named cache on this executor. The file may not exist."""
        cache = cls.__new__(cls)
        cache._path = _local_cache_path(f"{cache_name}-{partition_id}")
        return cache

    def exists(self) -> bool:
        """Return whether the cache file exists on this executor."""
        return os.path.exists(self._path)

    def read(self) -> Iterator | None:
        """Return an iterator over the cached records, or None on a cache miss."""
        try:
            return _read_records(open(self._path, "rb"))
        except FileNotFoundError:
            return None

    def rewrite(self, records: Iterable) -> None:
        """Overwrite the cache. Another task attempt sees the old records, the new ones or none, never a mix."""
        staged = LocalPartitionCache(records)
        # Delete first: some file systems flush a file renamed over another, which is wasted on short-lived data.
        self.remove()
        os.replace(staged._path, self._path)

    def remove(self) -> None:
        """Delete the cache file if it exists."""
        with suppress(FileNotFoundError):
            os.remove(self._path)


@contextmanager
def local_copies(records: RDD) -> Iterator[RDD]:
    """Yield an RDD with one `LocalPartitionCache` per partition, valid until the context exits."""
    cache_name = uuid.uuid4().hex

    def cache_partition(
        partition_id: int, partition: Iterable
    ) -> Iterator[LocalPartitionCache]:
        cache = LocalPartitionCache._of(cache_name, partition_id)
        cache.rewrite(partition)
        yield cache

    copies = (
        records.mapPartitionsWithIndex(cache_partition)
        .setName(cache_name)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield copies
        copies.foreach(LocalPartitionCache.remove)
    finally:
        copies.unpersist()


def aggregate_partitions[T](
    records: RDD,
    copies: RDD,
    part: Callable[[Iterable], T],
    combine: Callable[[T, T], T],
    update: Callable[[Iterable], Iterable] | None = None,
) -> T:
    """Apply `part` to each partition and reduce the results with `combine`, in one pass.

    If given, `update` rewrites the cached records first and must not change the result of `part`. A task's input
    can arrive up to 40 ms after it starts, as long as a short pass takes, so the task looks up its cache by name.
    """
    cache_name = copies.name()

    def aggregate_cached(
        partition_id: int, handles: Iterator[LocalPartitionCache]
    ) -> Iterator[bytes]:
        if not (cache := LocalPartitionCache._of(cache_name, partition_id)).exists():
            (cache,) = handles
        if update and (cached := cache.read()):
            cache.rewrite(update(cached))
        yield (
            _serialize_totals([part(cached)], [])
            if (cached := cache.read())
            else _serialize_totals([], [partition_id])
        )
        # Drain the iterator: Spark only reuses Python workers that have consumed all their input.
        list(handles)

    def merge_partials(payloads: Iterable[bytes]) -> tuple[list[T], list[int]]:
        totals, cache_misses = [], []
        for partials, misses in (
            pickle.loads(zlib.decompress(payload)) for payload in payloads
        ):
            totals = [reduce(combine, totals + partials)] if partials else totals
            cache_misses = cache_misses + misses
        return totals, cache_misses

    payloads, n_partitions = (
        copies.mapPartitionsWithIndex(aggregate_cached),
        copies.getNumPartitions(),
    )
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        keyed = payloads.mapPartitionsWithIndex(
            lambda index, items: ((index, payload) for payload in items)
        )
        payloads = (
            keyed.partitionBy(n_partitions, int)
            .values()
            .mapPartitions(lambda items: [_serialize_totals(*merge_partials(items))])
        )
    totals, cache_misses = merge_partials(payloads.collect())
    for partition_ids in batched(cache_misses, FAN_IN):
        totals = [
            reduce(
                combine,
                totals
                + records.context.runJob(
                    records, lambda items: [part(items)], list(partition_ids)
                ),
            )
        ]
    return totals[0]


def _local_cache_path(name: str) -> str:
    return os.path.abspath(
        os.path.join(SparkFiles.getRootDirectory(), f"tillwatch-{name}")
    )


def _serialize_totals(totals: list, cache_misses: list[int]) -> bytes:
    return zlib.compress(
        pickle.dumps((totals, cache_misses), pickle.HIGHEST_PROTOCOL), 1
    )


def _read_records(file: BinaryIO) -> Iterator:
    with file:
        while file.peek(1):
            yield pickle.load(file)
