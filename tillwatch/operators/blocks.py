"""Range-partition the sorted rows of skewed keys into contiguous blocks of similar size.

A small sample identifies the keys that are too large for one task and picks their block boundaries. Sampling
only affects load balancing: operators that use blocks return the same exact result for any boundaries.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, size, when
from pyspark.sql.types import TimestampNTZType

from tillwatch.functions.clock import to_micros
from tillwatch.functions.numbers import nested_lit

BLOCK = "_block"

# Approximate maximum rows per block. Blocks are hash-partitioned across tasks, which only balances when each
# core gets many blocks, so smaller inputs are split more finely, down to TRIVIAL_BLOCK_ROWS per block.
BLOCK_ROWS = 1_000_000
TRIVIAL_BLOCK_ROWS = 20_000
BLOCKS_PER_CORE = (4, 32)
SAMPLES_PER_BLOCK = 16

# Caps the size of the sample, the boundary list and any table of block totals, regardless of input size.
MAX_BLOCKS = 2**17

BEFORE, AMONG, AFTER = -1, 0, 1

Value = int | float | str


class BlockBoundary(NamedTuple):
    """A block boundary `BEFORE`, `AMONG` or `AFTER` the rows that share a key hash and an order value."""

    key: int
    order: Value
    side: int
    tie: Value | None = None


@dataclass(frozen=True)
class BlockPartitioner:
    """Assigns rows to blocks, sorted within each key by `order`, then the tiebreaker `tie`. Neither may be null.

    Create one with `plan`. Without boundaries (`cuts`), each key is one block, which suits groups of a known size.
    """

    keys: Sequence[str]
    order: str
    tie: str | None = None
    cuts: Sequence[BlockBoundary] = ()
    n_blocks: int = 1
    n_rows: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        tie: str | None = None,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Self:
        """Choose block boundaries from a sample of `df`. They also suit any DataFrame with a similar distribution.

        To partition the output of a row-wise transformation of `df`, pass it as `derive`; it is applied to the sample.
        """
        n_rows = df.count()
        cores = df.sparkSession.sparkContext.defaultParallelism
        lower_bound, upper_bound = (per_core * cores for per_core in BLOCKS_PER_CORE)
        target_blocks = max(
            lower_bound,
            min(upper_bound, n_rows // TRIVIAL_BLOCK_ROWS),
            n_rows // BLOCK_ROWS,
        )
        n_blocks = max(1, min(target_blocks, math.isqrt(n_rows), MAX_BLOCKS))
        sample_df = derive(
            df.sample(min(1.0, n_blocks * SAMPLES_PER_BLOCK / max(n_rows, 1)), seed=0)
        )
        sort_keys_df = sample_df.select(
            key_hash(keys), _to_sortable(sample_df, order), _to_sortable(sample_df, tie)
        )
        sample = sort_keys_df.toDF("key", "order", "tie").toArrow()
        sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
        quantiles = (
            sample[:: max(1, len(sample) // n_blocks)].to_pylist()
            if len(sample)
            else []
        )
        boundaries = _boundaries_from_samples(quantiles, split_ties=tie is not None)
        if quantiles and not keys and not boundaries:
            boundaries = (
                BlockBoundary(quantiles[0]["key"], quantiles[0]["order"], BEFORE),
            )
        return cls(tuple(keys), order, tie, boundaries, n_blocks, n_rows)

    @cached_property
    def is_split(self) -> Column:
        """Whether a row's key is split across multiple blocks."""
        skewed_keys = ", ".join(
            f"{key}L" for key in sorted({boundary.key for boundary in self.cuts})
        )
        return (
            expr(f"{_key_hash_sql(self.keys)} IN ({skewed_keys})")
            if skewed_keys
            else lit(False)
        )

    def place(self, df: DataFrame, output_col: str = BLOCK) -> DataFrame:
        """Add each row's block ID, which increases with sort order within its key. Unsplit keys get 0.

        A row's ranks among the boundaries' key, order and tiebreaker values are packed into one order-preserving
        sort key. Its block ID is the number of boundaries whose sort key is less than or equal to the row's.
        """
        if not self.cuts:
            return df.withColumn(output_col, lit(0))
        key_scale, order_scale, tie_scale = self._scales
        sortable_df = df.withColumns(
            {"_order": _to_sortable(df, self.order), "_is_split": self.is_split}
        )
        ranked_df = _with_ranks(
            sortable_df,
            {
                "_key_rank": (key_hash(self.keys), key_scale),
                "_order_rank": (col("_order"), order_scale),
                "_tie_rank": (_to_sortable(df, self.tie), tie_scale),
            },
        )
        side, tie_rank = lit(AMONG), lit(0)
        if tie_scale.marks:
            # Ranks use doubles, which can't represent every 64-bit integer, so detect ties on the original values.
            dtype = sortable_df.schema["_order"].dataType.simpleString()
            bound = get(
                nested_lit([None, *order_scale.marks], f"array<{dtype}>"),
                col("_order_rank").cast("int"),
            )
            side = (
                when(col("_order") == bound, AMONG)
                .when(col("_order") > bound, AFTER)
                .otherwise(BEFORE)
            )
            tie_rank = when(side == AMONG, col("_tie_rank")).otherwise(0)
        sort_key = self._number(col("_key_rank"), col("_order_rank"), side, tie_rank)
        bucketed_df = _with_ranks(
            ranked_df, {"_passed": (sort_key, _Scale(self._cut_numbers))}
        )
        block_id = when(col("_is_split"), col("_passed").cast("int")).otherwise(0)
        return bucketed_df.withColumn(output_col, block_id).select(
            *dict.fromkeys([*df.columns, output_col])
        )

    def with_block_count(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the number of blocks that each row's key is split into. Only the key columns are required."""
        if not self.cuts:
            return df.withColumn(output_col, lit(1))
        scale, *_ = self._scales
        boundaries_per_key = Counter(scale.rank(boundary.key) for boundary in self.cuts)
        counts = nested_lit(
            [boundaries_per_key[rank] + 1 for rank in range(scale.n_ranks)],
            "array<int>",
        )
        count = when(self.is_split, counts[col("_key_rank").cast("int")]).otherwise(1)
        return _with_ranks(df, {"_key_rank": (key_hash(self.keys), scale)}).select(
            *df.columns, count.alias(output_col)
        )

    def tier(self, block_col: str = BLOCK) -> Column:
        """Return a rank that increases with the block ID but is equal for blocks that split one tied order value."""
        *_, tie_scale = self._scales
        tiers = list(
            accumulate(
                (sort_key % tie_scale.n_ranks == 0 for sort_key in self._cut_numbers),
                initial=0,
            )
        )
        return get(nested_lit(tiers, "array<int>"), block_col)

    @cached_property
    def _scales(self) -> tuple["_Scale", "_Scale", "_Scale"]:
        key_hashes, order_values, _, tie_values = zip(*self.cuts, strict=True)
        return (
            _Scale(set(key_hashes) - {min(key_hashes)}),
            _Scale(order_values),
            _Scale(set(tie_values) - {None}),
        )

    @cached_property
    def _cut_numbers(self) -> list[int]:
        key_scale, order_scale, tie_scale = self._scales
        sort_keys = (
            self._number(
                key_scale.rank(b.key),
                order_scale.rank(b.order),
                max(b.side, AMONG),
                tie_scale.rank(b.tie),
            )
            for b in self.cuts
        )
        return sorted(set(sort_keys))

    def _number[T: (int, Column)](
        self, key_rank: T, order_rank: T, side: T, tie_rank: T
    ) -> T:
        """Pack the ranks into a sort key. With up to `MAX_BLOCKS` split points it is below 2**53, exact as a double."""
        _, order_scale, tie_scale = self._scales
        return (
            (key_rank * order_scale.n_ranks + order_rank) * 3 + side
        ) * tie_scale.n_ranks + tie_rank


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may be of any type."""
    return expr(_key_hash_sql(keys))


class _Scale:
    """Sorted split points used to rank values. Numbers are compared as doubles, which preserves their order."""

    def __init__(self, split_points: Iterable[Value]) -> None:
        valid_points = sorted(
            point
            for point in split_points
            if isinstance(point, str) or math.isfinite(point)
        )
        points_by_edge = {self._edge(point): point for point in valid_points}
        self.edges = list(points_by_edge)
        self.marks = list(points_by_edge.values())
        self.n_ranks = len(points_by_edge) + 1

    def rank(self, value: Value | None) -> int:
        """Return the number of split points less than or equal to `value`."""
        return 0 if value is None else bisect_right(self.edges, self._edge(value))

    @staticmethod
    def _edge(value: Value) -> float | str:
        return value if isinstance(value, str) else value + 0.0


def _with_ranks(
    df: DataFrame, rank_specs: Mapping[str, tuple[Column, _Scale]]
) -> DataFrame:
    """Add a double column for each entry in `rank_specs`, holding the `_Scale.rank` of its value.

    `Bucketizer` does a binary search in one call per row. The equivalent SQL expression would grow with the number
    of boundaries until the JVM stopped compiling the stage. Strings use a linear scan, so they only suit small inputs.
    """
    columns, splits = {}, {}
    for name, (value, scale) in rank_specs.items():
        if not scale.edges:
            columns[name] = lit(0.0)
        elif isinstance(scale.edges[0], str):
            columns[name] = _text_rank(value, scale.edges)
        else:
            # Adding 0.0 normalises -0.0, which the binary search would otherwise rank below 0.0.
            columns[f"{name}_of"], splits[name] = value + 0.0, [
                -math.inf,
                *scale.edges,
                math.inf,
            ]
    df = df.withColumns(columns)
    if not splits:
        return df
    bucketizer = Bucketizer(
        inputCols=[f"{name}_of" for name in splits],
        outputCols=list(splits),
        handleInvalid="keep",
    )
    return bucketizer.setSplitsArray(list(splits.values())).transform(df)


def _text_rank(value: Column, edges: list[str]) -> Column:
    return size(
        F.filter(nested_lit(edges, "array<string>"), lambda edge: edge <= value)
    ).cast("double")


def _to_sortable(df: DataFrame, col_name: str | None) -> Column:
    """Return the column as a number or string with the same sort order."""
    if col_name is None:
        return lit(0)
    return (
        to_micros(col_name)
        if isinstance(df.schema[col_name].dataType, TimestampNTZType)
        else col(col_name)
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def _boundaries_from_samples(
    quantiles: list[dict], split_ties: bool
) -> tuple[BlockBoundary, ...]:
    """Create a boundary wherever two consecutive quantiles of the sorted sample share a key.

    Tied rows stay in one block, unless `split_ties` is set and both quantiles also share the order value. That
    value then gets a boundary on each side and is split by the tiebreaker, so its blocks contain no other rows.
    """
    boundaries = set()
    for previous, current in pairwise(quantiles):
        key, order = current["key"], current["order"]
        if key == previous["key"]:
            boundaries.add(BlockBoundary(key, order, BEFORE))
            if split_ties and order == previous["order"]:
                boundaries.update(
                    (
                        BlockBoundary(key, order, AMONG, current["tie"]),
                        BlockBoundary(key, order, AFTER),
                    )
                )
    return tuple(sorted(boundaries))
