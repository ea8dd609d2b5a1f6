"""2D dominance sums: aggregate the rows that precede a row on two axes, such as event time and arrival time.

No window frame can express this, and a self-join is quadratic on a skewed key. Instead, each skewed
key is partitioned into blocks along both axes. A row's sum then has two parts, each computed within one block:

* rows in the same x block that precede it on both axes;
* rows in lower x blocks that precede it on y. Those in the same y block are included individually,
  and those in lower y blocks are pre-aggregated to one total per x block.

Keys that fit in one block need only the first part. Complexity is O(n log n) for any data distribution.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwatch.operators.blocks import BlockPartitioner

_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


def dominated_sums(points: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum `value_cols` over the points with the same key, a strictly lower `x` and a lower `(y, id)`.

    `points` must have `key`, the non-null integer columns `x`, `y`, `id` and `value_cols`, and `wanted`,
    which flags the query points. Query points must have unique IDs. The result contains `id` and the sums,
    and omits points whose sums are all 0.
    """
    by_x = BlockPartitioner.plan(points, ["key"], "x", "id")
    blocked_df = by_x.place(points, "x_block")
    task_id = when(by_x.is_split, xxhash64("key", "x_block")).otherwise(
        pmod(xxhash64("key"), by_x.n_blocks)
    )
    tasks_df = blocked_df.select(task_id.alias("task"), *points.columns)
    if by_x.cuts:
        skewed_df = blocked_df.where(by_x.is_split).withColumn(
            "x", by_x.tier("x_block").cast("long")
        )
        by_y = BlockPartitioner.plan(points.where(by_x.is_split), ["key"], "y", "id")
        skewed_df = by_y.place(skewed_df, "y_block")
        y_blocks_df = skewed_df.unionByName(
            _lower_block_totals(skewed_df, by_y, value_cols), allowMissingColumns=True
        )
        tasks_df = tasks_df.union(
            y_blocks_df.select(xxhash64("key", "y_block", lit("y")), *points.columns)
        )

    def sum_block(block: pd.DataFrame) -> pd.DataFrame:
        sums = pd.DataFrame(
            _local_sums(block, value_cols),
            columns=value_cols,
            index=block["id"][block["wanted"]],
        )
        return sums[sums.any(axis="columns")].reset_index()

    partials = tasks_df.groupBy("task").applyInPandas(
        sum_block, ", ".join(f"{c} bigint" for c in ["id", *value_cols])
    )
    totals = partials.groupBy("id").agg(*(F.sum(c).alias(c) for c in value_cols))
    return totals.where(" OR ".join(f"{c} != 0" for c in value_cols))


def _lower_block_totals(
    skewed_df: DataFrame, by_y: BlockPartitioner, value_cols: Sequence[str]
) -> DataFrame:
    """For each y block, return one synthetic point per x block with the totals of its rows in lower y blocks."""
    cells = skewed_df.groupBy("key", "x", "y_block").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    cells = by_y.place(
        cells.withColumns({"y": lit(_AFTER_ALL), "id": lit(_AFTER_ALL)}), "_last_block"
    )
    window = Window.partitionBy("key", "x").orderBy("y_block")
    cumulative_df = cells.withColumns(
        {
            **{c: F.sum(c).over(window) for c in value_cols},
            "_until": coalesce(lead("y_block").over(window), "_last_block"),
        }
    )
    return cumulative_df.where("y_block < _until").select(
        "key",
        "x",
        explode(sequence(col("y_block") + 1, "_until")).alias("y_block"),
        lit(_BEFORE_ALL).alias("y"),
        lit(_BEFORE_ALL).alias("id"),
        lit(False).alias("wanted"),
        *value_cols,
    )


def _local_sums(block: pd.DataFrame, value_cols: Sequence[str]) -> np.ndarray:
    """Compute the dominance sums for the query points of one block, vectorised across all keys.

    After sorting by key and x, a point's candidates form a contiguous range. The y ranks are then compared from the
    most significant bit, as in a wavelet matrix: where the point's bit is 1, candidates with a 0 are lower and are
    added. The range then narrows to the rows with the same bit, which a stable partition on that bit keeps contiguous.
    """
    is_query = block["wanted"].to_numpy()
    key, x_rank, y_rank = (
        block.groupby(cols).ngroup().to_numpy()
        for cols in ("key", ["key", "x"], ["y", "id"])
    )
    order = np.argsort(x_rank, kind="stable")
    start = np.searchsorted(key[order], key[is_query])
    end = np.searchsorted(x_rank[order], x_rank[is_query])
    query_ranks = y_rank[is_query]
    ranks = y_rank[order]
    weights = block[list(value_cols)].to_numpy(np.int64)[order]

    sums = np.zeros((len(query_ranks), len(value_cols)), np.int64)
    for bit in reversed(range(int(y_rank.max()).bit_length())):
        is_zero = (ranks >> bit) & 1 == 0
        zeros_before = np.concatenate([[0], np.cumsum(is_zero)])
        permutation = np.concatenate(
            [np.flatnonzero(is_zero), np.flatnonzero(~is_zero)]
        )
        ranks = ranks[permutation]
        weights = weights.take(permutation, axis=0)
        prefix_sums = np.concatenate(
            [np.zeros_like(weights[:1]), np.cumsum(weights[: zeros_before[-1]], axis=0)]
        )

        query_bit_set = (query_ranks >> bit) & 1 == 1
        zero_start = zeros_before[start]
        zero_end = zeros_before[end]
        sums += (
            prefix_sums.take(zero_end, axis=0) - prefix_sums.take(zero_start, axis=0)
        ) * query_bit_set[:, None]
        start = np.where(
            query_bit_set, zeros_before[-1] + start - zero_start, zero_start
        )
        end = np.where(query_bit_set, zeros_before[-1] + end - zero_end, zero_end)
    return sums
