"""Exact order statistics, computed without sorting or shuffling the input rows.

The first pass builds a coarse histogram to find the bucket that contains each requested rank.
Later passes refine only those buckets, until few enough values remain to collect to the driver.
Each pass is a scan with a map-side aggregate, so skew and heavy ties add no cost, and its output
size is bounded by the grid rather than by the data. Two to four passes are typical.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log,
    shiftright,
    signum,
    xxhash64,
)

# Each grid splits a bucket of the previous grid into at most 2 ** GRID_BITS sub-buckets.
GRID_BITS = 12
MAX_LISTED_VALUES = 200_000


class RankSelection(NamedTuple):
    """The row count of a key and the sort values at each requested rank that is in range."""

    n: int
    at: dict[int, tuple]


class _Target(NamedTuple):
    key: tuple
    rank: int
    bucket: int
    place_in_bucket: int


def integer_grids(value: Column, coarsest_shift: int = 64 - GRID_BITS) -> list[Column]:
    """Return coarse-to-fine bucket expressions for a 64-bit integer, ending with the value itself."""
    return [
        *(shiftright(value, shift) for shift in range(coarsest_shift, 0, -GRID_BITS)),
        value,
    ]


def float_grids(value: Column) -> list[Column]:
    """Return coarse-to-fine bucket expressions for a finite double, log-spaced on either side of 0."""
    # No double has a logarithm below -745, so the shifted logarithm is positive.
    signed_log = coalesce(signum(value) * (log(F.abs(value)) + 750), lit(0.0))
    return [floor(signed_log * float(2**bits)) for bits in range(7, 44, GRID_BITS)]


def values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    grids: Sequence[Column],
    get_ranks: Callable[[tuple, int], Iterable[int]],
    weight_col: str | None = None,
) -> dict[tuple, RankSelection]:
    """Return the values at the given zero-based ranks for each key, ordered by the non-null `sort_cols`.

    `get_ranks` maps a key and its row count to the ranks to look up. Keys should have low cardinality, such as
    folds or features. Ordering by `grids` must be consistent with `sort_cols`, and the last grid must leave few
    distinct values per bucket. `weight_col` optionally holds the number of identical rows that each row represents.
    """
    parent = xxhash64(lit(0), *keys)
    size = (F.sum(weight_col) if weight_col else count("*")).alias("_size")
    counts = _count_buckets(rows, keys, sort_cols, parent, grids[0], size)
    selections, targets = {}, []
    for root in (
        counts.group_by([*keys, "_parent"]).aggregate([("_size", "sum")]).to_pylist()
    ):
        key, n = tuple(root[name] for name in keys), root["_size_sum"]
        selections[key] = RankSelection(n, {})
        targets += [
            _Target(key, rank, root["_parent"], rank)
            for rank in set(get_ranks(key, n))
            if 0 <= rank < n
        ]
    if not targets:
        return selections

    for grid, next_grid in zip(grids, [*grids[1:], None], strict=True):
        buckets, offsets = _locate_targets(counts, ["_step"], targets)
        targets = [
            _Target(*t[:2], b["_bucket"], offset)
            for t, b, offset in zip(targets, buckets, offsets, strict=True)
        ]
        max_distinct = {
            bucket["_bucket"]: 1 if bucket["_all_equal"] else bucket["_size"]
            for bucket in buckets
        }
        parent = xxhash64(parent, grid)
        candidates_df = rows.withColumn("_parent", parent).filter(
            f"_parent IN ({', '.join(map(str, max_distinct))})"
        )
        if next_grid is None or sum(max_distinct.values()) <= MAX_LISTED_VALUES:
            break
        counts = _count_buckets(
            candidates_df, [], sort_cols, col("_parent"), next_grid, size
        )

    value_counts = candidates_df.groupBy("_parent", *sort_cols).agg(size).toArrow()
    for target, row in zip(
        targets, _locate_targets(value_counts, sort_cols, targets)[0], strict=True
    ):
        selections[target.key].at[target.rank] = tuple(row[name] for name in sort_cols)
    return selections


def _count_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    parent: Column,
    grid: Column,
    size: Column,
) -> pa.Table:
    value_hash = xxhash64(*sort_cols)
    counts_df = rows.groupBy(*keys, parent.alias("_parent"), grid.alias("_step")).agg(
        size, (F.min(value_hash) == F.max(value_hash)).alias("_all_equal")
    )
    return counts_df.withColumn("_bucket", xxhash64("_parent", "_step")).toArrow()


def _locate_targets(
    counts: pa.Table, sort_cols: Sequence[str], targets: list[_Target]
) -> tuple[list[dict], list[int]]:
    """Return the sub-bucket that contains each target, and the target's offset within it."""
    counts = counts.sort_by([(name, "ascending") for name in ("_parent", *sort_cols)])
    sizes = counts["_size"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    first_indices = np.searchsorted(
        counts["_parent"].to_numpy(), [target.bucket for target in targets]
    )
    positions = starts[first_indices] + [target.place_in_bucket for target in targets]
    indices = np.searchsorted(starts, positions, side="right") - 1
    return counts.take(indices).to_pylist(), (positions - starts[indices]).tolist()
