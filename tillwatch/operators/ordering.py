"""Skew-resistant running sums and ranks.

A standard window sends all rows of a key to one task. Here the window is partitioned by key and block,
and the contribution of the key's other blocks is joined from a table with one row per block.

The input is scanned more than once, so it should be a stored table or a cheap projection of one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, max_by, struct
from pyspark.sql.types import IntegralType

from tillwatch.operators.blocks import BLOCK, BlockPartitioner, key_hash

Sums = Mapping[str, Column]


class BlockedWindow(BlockPartitioner):
    """Per-key window functions, computed block by block. Create an instance with `plan`."""

    @property
    def window(self) -> WindowSpec:
        """The window over one block assigned by `place`. It covers the whole key unless the key is split."""
        return Window.partitionBy(*self.keys, BLOCK).orderBy(self.order)

    def running(
        self,
        df: DataFrame,
        *,
        preceding: Sums | None = None,
        earlier: Sums | None = None,
        tied: Sums | None = None,
        total: Sums | None = None,
        in_block: Sums | None = None,
        summed_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add the block number and per-key window sums of integer values. An empty frame sums to 0.

        Each mapping gives output column names and the values to sum: `preceding` over prior rows by
        order and tiebreaker, `earlier` over rows with a strictly lower order value, `tied` over rows
        with the same order value (including the current row) and `total` over all rows. `in_block`
        holds additional expressions over `window`, which are computed in the same pass.

        If `df` is pre-aggregated by key, order and tiebreaker, pass its source as `summed_from`.
        Block totals are then computed directly from the source, which avoids a second shuffle.
        """
        sums_by_frame = {
            "preceding": preceding,
            "earlier": earlier,
            "tied": tied,
            "total": total,
        }
        frame_by_col = {
            name: frame for frame, sums in sums_by_frame.items() for name in sums or ()
        }
        values = {
            name: sums_by_frame[frame][name] for name, frame in frame_by_col.items()
        }
        blocked_df = self.place(df).withColumns(values)
        local_df = _window_sums(
            blocked_df,
            [*self.keys, BLOCK],
            self.order,
            self.tie,
            frame_by_col,
            in_block or {},
        )
        if not self.cuts:
            return local_df

        if summed_from is not None:
            blocked_df = self.place(summed_from).withColumns(values)
        blocks_df = self._per_block(
            blocked_df, *(F.sum(name).alias(name) for name in frame_by_col)
        )
        block_sums = {
            name: coalesce(col(name), lit(0))
            for name in [*(tied or ()), *(total or ())]
        }
        blocks_df = blocks_df.withColumns(
            {f"_own_{name}": value for name, value in block_sums.items()}
        )
        cross_block_df = _window_sums(
            blocks_df, [*self.keys, "_key"], self.order, BLOCK, frame_by_col, {}
        )
        offsets = {
            f"_carried_{name}": (
                col(name) - col(f"_own_{name}") if name in block_sums else col(name)
            )
            for name in frame_by_col
        }
        global_sums = {
            name: expr(f"`{name}` + coalesce(`_carried_{name}`, 0)")
            for name in frame_by_col
        }
        return (
            self._join_blocks(local_df, cross_block_df, offsets)
            .withColumns(global_sums)
            .drop(*offsets)
        )

    def lag(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add `output_col` with the previous row's value of the non-null `input_col` within each key."""
        blocked_df = self.place(df)
        sort_cols = [self.order, *([self.tie] if self.tie else [])]
        blocks_df = self._per_block(
            blocked_df, max_by(input_col, struct(*sort_cols)).alias("_last")
        )
        block_lag = {
            "_carried": F.lag("_last").over(
                Window.partitionBy(*self.keys, "_key").orderBy(BLOCK)
            )
        }
        local_df = blocked_df.withColumn(
            output_col, F.lag(input_col).over(self.window.orderBy(*sort_cols))
        )
        joined_df = self._join_blocks(local_df, blocks_df, block_lag)
        return joined_df.withColumn(output_col, coalesce(output_col, "_carried")).drop(
            "_carried", BLOCK
        )

    def _per_block(self, blocked_df: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            blocked_df.filter(self.is_split)
            .groupBy(*self.keys, BLOCK)
            .agg(
                F.max(key_hash(self.keys)).alias("_key"),
                F.min(self.order).alias(self.order),
                *aggregates,
            )
        )

    def _join_blocks(
        self, blocked_df: DataFrame, blocks_df: DataFrame, block_values: Sums
    ) -> DataFrame:
        """Join per-block values. There are at most two blocks per split point, so they are broadcast."""
        key_aliases = {name: f"_of_{name}" for name in (*self.keys, BLOCK)}
        lookup_df = blocks_df.select(
            *(col(name).alias(alias) for name, alias in key_aliases.items()),
            *(value.alias(name) for name, value in block_values.items()),
        )
        join_condition = expr(
            " AND ".join(
                f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
            )
        )
        return blocked_df.join(broadcast(lookup_df), join_condition, "left").drop(
            *key_aliases.values()
        )


def with_row_index(
    df: DataFrame,
    output_col: str,
    order_col: str,
    tie_col: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, zero-based row index within each key."""
    return (
        BlockedWindow.plan(df, keys, order_col, tie_col)
        .running(df, preceding={output_col: lit(1)})
        .drop(BLOCK)
    )


def _window_sums(
    df: DataFrame,
    partition_cols: list[str],
    order_col: str,
    tie_col: str | None,
    frame_by_col: Mapping[str, str],
    extra_cols: Sums,
) -> DataFrame:
    """Replace each named column with its sum over its window frame, using one sort and at most two window operators."""
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    frames = {
        "preceding": (
            window.orderBy(order_col, tie_col) if tie_col else window
        ).rowsBetween(Window.unboundedPreceding, -1),
        "earlier": window.rangeBetween(Window.unboundedPreceding, -1),
        "tied": window.rangeBetween(Window.currentRow, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    is_integral_order = isinstance(df.schema[order_col].dataType, IntegralType)

    def sum_over_frame(name: str) -> Column:
        if frame_by_col[name] == "earlier" and not is_integral_order:
            return F.sum(name).over(window) - coalesce(
                F.sum(name).over(frames["tied"]), lit(0)
            )
        return F.sum(name).over(frames[frame_by_col[name]])

    sums = {name: coalesce(sum_over_frame(name), lit(0)) for name in frame_by_col}
    # Compute the sums that sort by the tiebreaker first, so that the others can reuse that sort.
    tiebreak_sums = {
        name: sums.pop(name)
        for name, frame in frame_by_col.items()
        if tie_col and frame == "preceding"
    }
    return df.withColumns(tiebreak_sums).withColumns({**sums, **extra_cols})
