"""LSH banding: find candidate pairs of sets that collide in a hash table, without enumerating all pairs per bucket.

Each table's key consists of a left and a right half-key. Rows are shuffled by left half-key only, and each
task combines it with the right half-keys, so shuffle size grows with the square root of the number of tables.
Pairs whose parity bitmaps prove them too dissimilar are pruned within the task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.numbers import integer_divide
from tillwatch.llm.minhash import SimilarityConfig
from tillwatch.llm.words import concat_ranges, slice_by_size
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.workspace import materialise

# Buckets are split into blocks of about this many sets, and a task compares at most two blocks at a time.
BLOCK_SETS = 512

# A bucket with more blocks than this outside its largest component is skewed, and is prefiltered before comparison.
CROWDED_BLOCKS = 8

# Three random candidates per set are enough to connect a dense cluster of any size.
INITIAL_CANDIDATES = 3

# Number of bitmap words compared per chunk.
_WORDS_PER_CHUNK = 2**20

_PAIR_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class LshBuckets:
    """Distinct `sets` with a `node` id and a signature, and the `members` of each shared left half-key bucket."""

    sets: DataFrame
    members: DataFrame
    similarity: SimilarityConfig
    block_sets: int

    @classmethod
    def of(
        cls, sets: DataFrame, similarity: SimilarityConfig, block_sets: int = BLOCK_SETS
    ) -> Self:
        """Bucket the sets by left half-key and drop singleton buckets, which eliminates most sets."""
        bucketed = sets.select("node", explode("lefts").alias("bucket"))
        shared_buckets = (
            bucketed.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        )
        return cls(
            sets,
            materialise(
                lookup_join(bucketed, shared_buckets, ["bucket"], "node", "inner")
            ),
            similarity,
            block_sets,
        )

    def first_pairs(self) -> DataFrame:
        """Sample a few pairs `a` < `b` per set in linear time, enough to connect most of each near-duplicate cluster."""
        tile = xxhash64("bucket", self._block_among(self._n_blocks(col("size"))))
        sort_key = xxhash64("node", "bucket")
        rows = self.members.select("node", tile.alias("tile"), sort_key.alias("side"))
        candidates = _in_tiles(
            rows.join(self._signatures.drop("lefts"), "node"),
            _TileBatch.neighbours,
            self.similarity,
        )
        hash_ordered = sort_array(collect_set(struct(xxhash64("a", "b"), "b")))["b"]
        sampled = candidates.groupBy("a").agg(
            explode(F.slice(hash_ordered, 1, INITIAL_CANDIDATES)).alias("b")
        )
        return sampled.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()

    def open_pairs(
        self,
        components: DataFrame,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return all distinct candidate pairs `a` < `b` whose sets are not yet in the same `component`.

        Within each bucket, sets outside the largest component are compared block-wise with all other sets.
        Sets inside the largest component are never compared with each other, regardless of its size.

        A passage quoted by many unrelated texts creates a skewed bucket spanning many components. `prefilter`
        receives the `node` and `side` (component) of the sets in such buckets and returns the nodes to compare.
        """
        side = coalesce("component", "node").alias("side")
        labelled = self.members.join(components, "node", "left").select(
            "node", "bucket", side
        )
        n_outside = col("size") - col("largest.count")
        multi_component_buckets = materialise(
            labelled.groupBy("bucket", "side")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                F.max(struct("count", "side")).alias("largest"),
            )
            .filter(n_outside > 0)
            .select(
                "bucket",
                col("largest.side").alias("largest"),
                self._n_blocks(n_outside).alias("n_outer"),
                self._n_blocks(col("largest.count")).alias("n_inner"),
            )
        )
        rows = lookup_join(
            labelled,
            multi_component_buckets,
            ["bucket"],
            "node",
            "inner",
            like=self.members,
        )
        is_skewed = col("n_outer") > CROWDED_BLOCKS
        if prefilter and not multi_component_buckets.filter(is_skewed).isEmpty():
            rows = materialise(rows)
            skewed = rows.filter(is_skewed)
            retained = skewed.join(
                prefilter(skewed.select("node", "side").distinct()), "node", "left_semi"
            )
            pruned_members = (
                rows.filter(~is_skewed).unionByName(retained).select("node", "bucket")
            )
            return replace(self, members=materialise(pruned_members)).open_pairs(
                components
            )

        n_outer = col("n_outer")
        n_inner = col("n_inner")
        is_inner = col("side") == col("largest")
        block = when(is_inner, n_outer + self._block_among(n_inner)).otherwise(
            self._block_among(n_outer)
        )
        n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + n_inner)
        tiled = (
            rows.select(
                "node",
                "bucket",
                "side",
                block.alias("block"),
                n_paired_blocks.alias("n_met"),
            )
            .join(self._signatures, "node")
            .withColumn("other", explode(sequence(lit(0), col("n_met") - 1)))
            .withColumn(
                "tile",
                xxhash64("bucket", least("block", "other"), greatest("block", "other")),
            )
        )
        return _in_tiles(tiled.drop("n_met"), _TileBatch.crossings, self.similarity)

    @property
    def _signatures(self) -> DataFrame:
        return self.sets.select("node", "n_shingles", "lefts", "rights", "parity")

    def _n_blocks(self, n_sets: Column) -> Column:
        return integer_divide(n_sets - 1, self.block_sets) + 1

    def _block_among(self, n_blocks: Column) -> Column:
        return pmod(xxhash64("bucket", "node"), n_blocks)


class _TileBatch:
    """A batch of complete tiles, sorted by `tile` and `side`. Sets with the same `side` are not compared."""

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig) -> None:
        self.rows, self.similarity = rows, similarity
        self.node, self.side, self.size = (
            rows[name].to_numpy() for name in ("node", "side", "n_shingles")
        )
        self.parity = rows["parity"].values.to_numpy().view(np.uint64)
        offsets = rows["parity"].offsets.to_numpy().astype(np.int64)
        self.parity_start = offsets[:-1]
        self.width = np.diff(offsets)

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield at most one candidate per set, chosen from the sets adjacent to it in any table's bucket."""
        neighbour = np.full(len(self.node), -1)
        for order, keys in self._tables():
            adjacent = np.flatnonzero(keys[1:] == keys[:-1])
            a, b = order[adjacent], order[adjacent + 1]
            has_unmatched = (neighbour[a] < 0) | (neighbour[b] < 0)
            a, b = self._plausible(a[has_unmatched], b[has_unmatched])
            neighbour[a], neighbour[b] = b, a
        matched = np.flatnonzero(neighbour >= 0)
        yield self.node[matched], self.node[neighbour[matched]]

    def crossings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all candidate pairs with different `side` values, each only from the first table it collides in."""
        block, other_block, bucket = (
            self.rows[name].to_numpy() for name in ("block", "other", "bucket")
        )
        left_keys = self._halves("lefts")
        right_keys = self._halves("rights")
        for table_index, (order, keys) in enumerate(self._tables()):
            bucket_start = _run_start_indices(keys)
            n_preceding = (
                np.maximum(bucket_start, _run_start_indices(self.side[order]))
                - bucket_start
            )
            for chunk in slice_by_size(
                n_preceding * self.width[order], _WORDS_PER_CHUNK
            ):
                a = np.repeat(order[chunk], n_preceding[chunk])
                b = order[concat_ranges(bucket_start[chunk], n_preceding[chunk])]
                belongs_to_tile = other_block[a] == block[b]
                a, b = self._plausible(a[belongs_to_tile], b[belongs_to_tile])
                first_left_key = left_keys[
                    a, (left_keys[a] == left_keys[b]).argmax(axis=1)
                ]
                is_first = (first_left_key == bucket[a]) & (
                    (right_keys[a] == right_keys[b]).argmax(axis=1) == table_index
                )
                a = self.node[a[is_first]]
                b = self.node[b[is_first]]
                yield np.minimum(a, b), np.maximum(a, b)

    def _halves(self, column_name: str) -> np.ndarray:
        return self.rows[column_name].flatten().to_numpy().reshape(len(self.node), -1)

    def _tables(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row sort order and sorted table keys for each right half-key. A tile has one left half-key."""
        left_key = _run_start_indices(self.rows["tile"].to_numpy()) << 32
        for right_key in self._halves("rights").view(np.uint32).T:
            keys = left_key | right_key
            order = np.argsort(keys, kind="stable")
            yield order, keys[order]

    def _plausible(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prune dissimilar pairs. Sizes and bitmaps give a lower bound on distance, so there are no false negatives."""
        min_distance = np.abs(self.size[a] - self.size[b])
        width_pairs = self.width[a] << 32 | self.width[b]
        for width_pair in np.unique(width_pairs).tolist():
            indices, (width_a, width_b) = np.flatnonzero(
                width_pairs == width_pair
            ), divmod(width_pair, 2**32)
            width = min(width_a, width_b)
            diff_bits = self._folded(a[indices], width_a, width) ^ self._folded(
                b[indices], width_b, width
            )
            min_distance[indices] = np.maximum(
                min_distance[indices],
                np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64),
            )
        numerator, denominator = self.similarity.ratio
        is_candidate = min_distance * (denominator + numerator) <= (
            self.size[a] + self.size[b]
        ) * (denominator - numerator)
        return a[is_candidate], b[is_candidate]

    def _folded(
        self, rows: np.ndarray, source_width: int, target_width: int
    ) -> np.ndarray:
        bitmaps = np.lib.stride_tricks.sliding_window_view(self.parity, source_width)[
            self.parity_start[rows]
        ]
        return (
            bitmaps
            if source_width == target_width
            else np.bitwise_xor.reduce(
                bitmaps.reshape(len(rows), -1, target_width), axis=1
            )
        )


def _in_tiles(
    rows: DataFrame,
    find: Callable[[_TileBatch], Iterator[tuple]],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Partition by tile and return the pairs from `find`, a `_TileBatch` method. Small tiles are batched per call."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            yield from (
                pa.record_batch({"a": a, "b": b})
                for a, b in find(_TileBatch(batch, similarity))
                if len(a)
            )

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(generate_pairs, _PAIR_SCHEMA)
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile spans a batch boundary."""
    pending = None
    for batch in batches:
        if pending is not None:
            last_tile_start = _run_start_indices(pending["tile"].to_numpy())[-1]
            if last_tile_start:
                yield pending[:last_tile_start]
            batch = pa.concat_batches([pending[last_tile_start:], batch])
        pending = batch
    if pending is not None:
        yield pending


def _run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    indices = np.arange(len(values))
    indices[1:][values[1:] == values[:-1]] = 0
    return np.maximum.accumulate(indices)
