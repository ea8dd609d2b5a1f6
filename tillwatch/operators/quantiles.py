"""Exact and approximate quantiles of multiple columns at once."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    percentile_approx,
    posexplode,
)

from tillwatch.functions.batches import rebatch, group_row_indices
from tillwatch.functions.numbers import finite
from tillwatch.operators.order_statistics import (
    RankSelection,
    float_grids,
    values_at_ranks,
)
from tillwatch.sources.records import create_small_df
from tillwatch.sources.workspace import cached

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# With this many levels or more, several passes prune few rows, so pre-aggregating duplicate values pays off.
MERGE_MIN_LEVELS = 32

# Each task pre-aggregates MERGE_BATCH_SIZE values at a time and emits arrays of at most VALUES_PER_RUN values.
MERGE_BATCH_SIZE = 2**23
VALUES_PER_RUN = 256


def even_levels(n_bins: int) -> list[Fraction]:
    """Return the quantile levels that split values into `n_bins` equal-frequency bins."""
    return [Fraction(k, n_bins) for k in range(1, n_bins)]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float | Fraction],
    by: Sequence[str] = (),
) -> dict[tuple, list[float]]:
    """Compute linearly interpolated quantiles of each column's finite values, keyed by `(*by, column)`.

    Unlike Spark's `percentile`, this does not collect a column's distinct values in a single task. Columns
    with no finite values are omitted. `by` should have low cardinality, such as folds.
    """

    def get_positions(n: int) -> list[Fraction]:
        return [(n - 1) * Fraction(str(level)) for level in levels]

    def get_adjacent_ranks(_: tuple, n: int) -> list[int]:
        return [
            rank
            for position in get_positions(n)
            for rank in (math.floor(position), math.ceil(position))
        ]

    def interpolate(selection: RankSelection, position: Fraction) -> float:
        (low,), (high,) = (
            selection.at[math.floor(position)],
            selection.at[math.ceil(position)],
        )
        return low + (high - low) * float(position % 1)

    def select_ranks(
        values_df: DataFrame, weight_col: str | None = None
    ) -> dict[tuple, RankSelection]:
        grids = float_grids(col("value"))
        return values_at_ranks(
            values_df,
            [*group_cols, "_column"],
            ["value"],
            grids,
            get_adjacent_ranks,
            weight_col,
        )

    group_cols = [f"_group_{n}" for n in range(len(by))]
    value_cols = [f"_value_{n}" for n in range(len(columns))]
    numeric_df = df.select(*by, *(col(name).cast("double") for name in columns)).toDF(
        *group_cols, *value_cols
    )
    if len(levels) < MERGE_MIN_LEVELS:
        exploded_values = posexplode(F.array(*map(finite, value_cols))).alias(
            "_column", "value"
        )
        selections = select_ranks(
            numeric_df.select(*group_cols, exploded_values).filter("value IS NOT NULL")
        )
    else:
        with cached(_value_count_runs(numeric_df, group_cols)) as runs_df:
            selections = select_ranks(
                runs_df.select(
                    *group_cols, "_column", inline(arrays_zip("value", "n"))
                ),
                "n",
            )
    return {
        (*group, columns[col_index]): [
            interpolate(selection, position) for position in get_positions(selection.n)
        ]
        for (*group, col_index), selection in selections.items()
    }


def _value_count_runs(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return arrays of finite values and their counts `n`, per group and value column (indexed by `_column`).

    Amounts, hours and counts have many duplicates, so the rank search reads far less data after this step.
    """
    rows_per_batch = math.ceil(MERGE_BATCH_SIZE / len(df.columns))

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, rows_per_batch):
            group_indices = (
                [indices for _, indices in group_row_indices(batch, group_cols)]
                if group_cols
                else [np.arange(len(batch))]
            )
            for col_index, values in enumerate(
                array.to_numpy() for array in batch.columns[len(group_cols) :]
            ):
                for indices in group_indices:
                    group_values = values.take(indices)
                    # Adding 0.0 normalises -0.0 to 0.0.
                    distinct, counts = np.unique(
                        group_values[np.isfinite(group_values)] + 0.0,
                        return_counts=True,
                    )
                    starts = range(0, len(distinct), VALUES_PER_RUN)
                    key_arrays = [
                        pa.repeat(key, len(starts))
                        for key in (
                            *(batch[name][indices[0]] for name in group_cols),
                            col_index,
                        )
                    ]
                    list_arrays = [
                        pa.ListArray.from_arrays([*starts, len(distinct)], array)
                        for array in (distinct, counts)
                    ]
                    yield pa.record_batch(
                        [*key_arrays, *list_arrays],
                        [*group_cols, "_column", "value", "n"],
                    )

    group_fields = [
        f"{name} {df.schema[name].dataType.simpleString()}" for name in group_cols
    ]
    return df.mapInArrow(
        count_values,
        ", ".join(
            [*group_fields, "_column bigint, value array<double>, n array<bigint>"]
        ),
    )


def sketched_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float | Fraction]
) -> DataFrame:
    """Approximate quantiles in one pass, with one row per column: `feature` name, non-null count `n` and `estimates`."""
    values_df = df.select(*(col(name).cast("double") for name in columns)).unpivot(
        [], None, "feature", "value"
    )
    estimates = percentile_approx(
        "value", [float(level) for level in levels], SKETCH_ACCURACY
    )
    placeholders_df = create_small_df(
        df.sparkSession,
        [(name, None) for name in columns],
        "feature string, value double",
    )
    return (
        values_df.union(placeholders_df)
        .groupBy("feature")
        .agg(count("value").alias("n"), estimates.alias("estimates"))
    )
