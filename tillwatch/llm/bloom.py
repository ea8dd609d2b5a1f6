"""A pair of Bloom filters for detecting 64-bit hashes that may be duplicated.

The seen-once filter holds bits set by at least one hash, and the seen-twice filter those set by at least two.
Merging is order-independent, so tasks build partial filters that are then merged per shard. A duplicate hash
always has all its bits in the seen-twice filter; a unique hash matches only as a false positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    broadcast,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillwatch.llm.frames import shuffle_partitions

# Blocked Bloom filter: all bits of a hash fall in one block, so a probe reads a single row of the filter.
BLOCK_BITS = 2**16
BITS_PER_HASH = 3

# Each shard is merged by one task and receives at most about 20 MB of partial filters.
MAX_SHARD_BLOCKS = 256
BATCHES_PER_PARTIAL_FILTER = 200

MAX_BROADCAST_BYTES = 64 * 2**20


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """Dimensions of the two filters. They scale with the input, so they never saturate."""

    n_blocks: int
    shard_blocks: int

    @classmethod
    def sized_for(cls, df: DataFrame, bits_per_row: int = 10) -> Self:
        """Size the filters for one hash per row. 10 bits per row gives a false positive rate of about 2%."""
        n_blocks = df.count() * bits_per_row // BLOCK_BITS + 1
        return cls(
            n_blocks, min(n_blocks // shuffle_partitions(df) + 1, MAX_SHARD_BLOCKS)
        )

    def suspects(
        self,
        df: DataFrame,
        hash_col: Column,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return the rows whose hash may be duplicated. Scans `df` twice.

        The seen-twice filter is broadcast if it is small enough. Otherwise the rows are shuffled by block,
        and Spark's skew join splits any partition skewed by a frequent hash.
        """
        seen_twice = self.twice_seen(df, hash_col)
        if self.n_blocks * BLOCK_BITS // 8 <= max_broadcast_bytes:
            seen_twice = broadcast(seen_twice)
        join_condition = seen_twice["block"] == self._block(hash_col)
        for bit in self._bits(hash_col):
            join_condition &= (
                bit_get(seen_twice["bits"][shiftright(bit, 6)], bit % 64) == 1
            )
        return df.join(seen_twice, join_condition, "left_semi")

    def twice_seen(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Build the seen-twice filter as one row per `block`, with its `bits` packed into 64-bit words."""
        positions = array(
            *(self._block(hash_col) * BLOCK_BITS + bit for bit in self._bits(hash_col))
        )
        partials = df.select(positions.alias("places")).mapInArrow(
            self._fill, "shard bigint, once array<int>, twice array<int>"
        )
        return partials.groupBy("shard").applyInArrow(
            lambda shard: self._merge(shard), "block bigint, bits array<bigint>"
        )

    def _block(self, hash_col: Column) -> Column:
        return pmod(hash_col, lit(self.n_blocks))

    def _bits(self, hash_col: Column) -> list[Column]:
        return [
            pmod(xxhash64(hash_col, lit(seed)), lit(BLOCK_BITS)).cast("int")
            for seed in range(BITS_PER_HASH)
        ]

    def _fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build a task's partial filters. They are sparse, so they are encoded as lists of set bits, one row per shard."""
        for batch_group in batched(batches, BATCHES_PER_PARTIAL_FILTER):
            positions = np.concatenate(
                [batch["places"].flatten().to_numpy() for batch in batch_group]
            )
            positions, counts = np.unique(positions, return_counts=True)
            shard, bit = np.divmod(positions, self.shard_blocks * BLOCK_BITS)
            shards, starts = np.unique(shard, return_index=True)
            offsets = np.append(starts, len(bit))
            bit = bit.astype(np.int32)
            duplicate_indices = np.flatnonzero(counts > 1)
            seen_once = pa.ListArray.from_arrays(offsets, bit)
            seen_twice = pa.ListArray.from_arrays(
                np.searchsorted(duplicate_indices, offsets), bit[duplicate_indices]
            )
            yield pa.record_batch(
                {"shard": shards, "once": seen_once, "twice": seen_twice}
            )

    def _merge(self, partials: pa.Table) -> pa.Table:
        seen_once, seen_twice = np.zeros((2, self.shard_blocks * BLOCK_BITS), bool)
        seen_twice[partials["twice"].combine_chunks().flatten().to_numpy()] = True
        seen_once_partials = partials["once"].combine_chunks()
        set_bits = seen_once_partials.values.to_numpy()
        for start, end in pairwise(seen_once_partials.offsets.to_pylist()):
            bits = set_bits[start:end]
            seen_twice[bits] |= seen_once[bits]
            seen_once[bits] = True
        words = (
            np.packbits(seen_twice, bitorder="little")
            .view("<i8")
            .reshape(self.shard_blocks, -1)
        )
        first_block = partials["shard"][0].as_py() * self.shard_blocks
        return pa.table(
            {"block": first_block + np.arange(self.shard_blocks), "bits": list(words)}
        )
