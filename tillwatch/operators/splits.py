"""Train/test splits and cross-validation folds for labelled transactions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, explode, lit, sequence, when

from tillwatch.functions.chance import shuffle_key, uniform
from tillwatch.functions.clock import timestamp_lit, to_micros
from tillwatch.functions.numbers import (
    nested_lit,
    floor_fraction,
    is_valid_label,
    integer_divide,
)
from tillwatch.operators.blocks import BLOCK
from tillwatch.operators.order_statistics import integer_grids, values_at_ranks
from tillwatch.operators.ordering import BlockedWindow, with_row_index
from tillwatch.policy import FIT_SHARE, SEED, TRAIN_SHARE

TRAIN = "train"
VALID = "valid"
TEST = "test"
FIT = "fit"

_DAY_BUCKET_BITS = 36


def filter_labelled(txns: DataFrame) -> DataFrame:
    """Return the rows labelled as fraud or legitimate."""
    return txns.filter(is_valid_label("is_fraud"))


def share_of(count: int, share: float) -> int:
    """Return `floor(count * share)` without floating-point error."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {share}")
    return math.floor(count * Fraction(str(share)))


def split_name(is_train: Column) -> Column:
    """Return the name of each row's split, train or test."""
    return when(is_train, TRAIN).otherwise(TEST)


def earliest_row_predicates(
    txns: DataFrame,
    get_counts: Callable[[int], Sequence[int]],
    time: str = "ts",
    split_ties: bool = True,
) -> tuple[int, list[Column]]:
    """Return the labelled row count n and, for each k in `get_counts(n)`, a predicate matching the first k rows.

    Rows are ordered by time, then `txn_id`. Only the boundary rows are looked up. The predicates compare against
    them, so they need no sort or join, push down to the Parquet scan, and work on any DataFrame with those columns.
    If `split_ties` is false, all rows with the same timestamp as a boundary row fall after the boundary.
    """
    grids = [
        *integer_grids(to_micros(time), _DAY_BUCKET_BITS),
        *integer_grids(col("txn_id")),
    ]
    selections = values_at_ranks(
        filter_labelled(txns), [], [time, "txn_id"], grids, lambda _, n: get_counts(n)
    )
    n, boundaries = selections.get((), (0, {}))

    def build_predicate(count: int) -> Column:
        if count >= n:
            return lit(True)
        cutoff_ts, cutoff_id = boundaries[count]
        is_earlier = col(time) < timestamp_lit(cutoff_ts)
        return (
            is_earlier
            | ((col(time) == timestamp_lit(cutoff_ts)) & (col("txn_id") < cutoff_id))
            if split_ties
            else is_earlier
        )

    return n, [build_predicate(count) for count in get_counts(n)]


@dataclass(frozen=True)
class TemporalSplit:
    """A chronological train/test split. The train rows are further split by time into fit and valid."""

    n_fit: int
    n_train: int
    n_test: int
    is_fit: Column
    is_train: Column

    @classmethod
    def of(
        cls,
        txns: DataFrame,
        train_share: float = TRAIN_SHARE,
        fit_share: float = FIT_SHARE,
        time: str = "ts",
        split_ties: bool = True,
    ) -> Self:
        """Find the split boundaries among the labelled rows. If `split_ties` is false, equal timestamps stay together."""

        def get_sizes(n: int) -> tuple[int, int]:
            return share_of(share_of(n, train_share), fit_share), share_of(
                n, train_share
            )

        n, predicates = earliest_row_predicates(txns, get_sizes, time, split_ties)
        n_fit, n_train = (
            get_sizes(n)
            if split_ties
            else filter_labelled(txns).agg(*map(count_if, predicates)).first()
        )
        return cls(n_fit, n_train, n - n_train, *predicates)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the labelled rows in the train split."""
        return filter_labelled(df).filter(self.is_train)

    def test(self, df: DataFrame) -> DataFrame:
        """Return the labelled rows in the test split."""
        return filter_labelled(df).filter(~self.is_train)


def indexed_split(
    txns: DataFrame, train_share: float = TRAIN_SHARE, fit_share: float = FIT_SHARE
) -> DataFrame:
    """Return the labelled rows with their chronological `row_index`, `split` and `stage`."""
    labelled_df = filter_labelled(txns)
    ordering = BlockedWindow.plan(labelled_df, [], "ts", "txn_id")
    n_train = share_of(ordering.n_rows, train_share)
    index = col("row_index")
    stage = (
        when(index < share_of(n_train, fit_share), FIT)
        .when(index < n_train, VALID)
        .otherwise(TEST)
    )
    indexed_df = ordering.running(labelled_df, preceding={"row_index": lit(1)}).drop(
        BLOCK
    )
    return indexed_df.withColumns(
        {"split": split_name(index < n_train), "stage": stage}
    )


def with_earliest_share_flag(
    df: DataFrame, output_col: str, keys: Sequence[str], share: float = TRAIN_SHARE
) -> DataFrame:
    """Flag the first `floor(share * n)` of each key's n rows, ordered by time and then `txn_id`."""
    ranked_df = BlockedWindow.plan(df, keys, "ts", "txn_id").running(
        df, preceding={"_index": lit(1)}, total={"_size": lit(1)}
    )
    return ranked_df.select(
        *df.columns,
        (col("_index") < floor_fraction(col("_size"), share)).alias(output_col),
    )


def hashed_split(
    txns: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a pseudo-random `split` that depends only on `txn_id` and the seed."""
    return filter_labelled(txns).withColumn(
        "split", split_name(uniform("split", seed, "txn_id") < train_share)
    )


def describe_split(df: DataFrame) -> DataFrame:
    """Summarise each `split`: row count, frauds, time range and number of rows overlapping the other split in time."""
    time = col("ts")
    is_train = col("split") == TRAIN
    bounds = df.agg(F.max(when(is_train, time)), F.min(when(~is_train, time))).first()
    last_train_ts, first_test_ts = (
        timestamp_lit(bound) if bound else lit(None) for bound in bounds
    )
    overlaps = when(is_train, time > first_test_ts).otherwise(time < last_train_ts)
    return (
        df.groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("is_fraud").alias("n_fraud"),
            avg("is_fraud").alias("fraud_rate"),
            F.min(time).alias("first_ts"),
            F.max(time).alias("last_ts"),
            count_if(overlaps).alias("n_overlap"),
        )
        .withColumn("in_order", col("n_overlap") == 0)
    )


@dataclass(frozen=True)
class Folds:
    """Cross-validation folds, with one row per fold and transaction, a zero-based `fold` and a `fold_role`.

    Folds built with `by_role` or `single` keep their `source` rows and `role`, so a pass can read each transaction once.
    """

    rows: DataFrame
    count: int
    source: DataFrame | None = None
    role: Column | None = None

    @classmethod
    def by_role(cls, df: DataFrame, n_folds: int, role: Column) -> Self:
        """Build folds from a `role` expression over the `fold` column. A null role excludes the row from that fold."""
        exploded_df = df.withColumn("fold", explode(sequence(lit(0), lit(n_folds - 1))))
        return cls(
            exploded_df.withColumn("fold_role", role).filter(
                col("fold_role").isNotNull()
            ),
            n_folds,
            df,
            role,
        )

    @classmethod
    def single(cls, df: DataFrame, is_train: Column) -> Self:
        """Build a single fold from the labelled rows, using the non-training rows for validation."""
        source = filter_labelled(df)
        role = _fold_role(is_train)
        return cls(
            source.withColumns({"fold": lit(0), "fold_role": role}), 1, source, role
        )

    @property
    def train(self) -> DataFrame:
        """The training rows of all folds."""
        return self.rows.filter(col("fold_role") == TRAIN)

    @property
    def valid(self) -> DataFrame:
        """The validation rows of all folds."""
        return self.rows.filter(col("fold_role") == VALID)


def walk_forward(txns: DataFrame, n_folds: int = 5) -> Folds:
    """Build expanding-window folds, each validating on the next period and training on all earlier rows."""
    return _build_temporal_folds(txns, lambda n: _walk_forward_spans(n, n_folds))


def inner_walk_forward(txns: DataFrame, n_outer: int, n_inner: int) -> Folds:
    """Build expanding-window folds within each outer fold's training rows, numbered `outer * n_inner + inner`."""
    return _build_temporal_folds(
        txns,
        lambda n: [
            span
            for start, _ in _walk_forward_spans(n, n_outer)
            for span in _walk_forward_spans(start, n_inner)
        ],
    )


def shuffle_within_class(txns: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the labelled rows with `deal_order`, their index in a seeded shuffle of their class."""
    keyed_df = filter_labelled(txns).withColumn(
        "_shuffled", shuffle_key("folds", seed, "txn_id")
    )
    return with_row_index(
        keyed_df, "deal_order", "_shuffled", "txn_id", keys=["is_fraud"]
    ).drop("_shuffled")


def round_robin_fold(n_folds: int) -> Column:
    """Return the validation fold of a shuffled row. Round-robin assignment spreads each class evenly across folds."""
    return (col("deal_order") % n_folds).cast("int")


def stratified(shuffled_df: DataFrame, n_folds: int = 5) -> Folds:
    """Build stratified k-fold splits from shuffled rows. Each fold trains on the rows of all the others."""
    return Folds.by_role(
        shuffled_df, n_folds, _fold_role(round_robin_fold(n_folds) != col("fold"))
    )


def inner_stratified(shuffled_df: DataFrame, n_outer: int, n_inner: int) -> Folds:
    """Build stratified folds within each outer fold's training rows, numbered `outer * n_inner + inner`.

    A row's index among an outer fold's training rows is its shuffled index minus the number of
    preceding rows held out by that fold, so no second shuffle is needed.
    """
    index = col("deal_order")
    outer = integer_divide(col("fold"), n_inner)
    inner = col("fold") % n_inner
    inner_fold = (
        index - integer_divide(index + n_outer - 1 - outer, n_outer)
    ) % n_inner
    return Folds.by_role(
        shuffled_df,
        n_outer * n_inner,
        when(round_robin_fold(n_outer) != outer, _fold_role(inner_fold != inner)),
    )


def _walk_forward_spans(n_rows: int, n_folds: int) -> list[tuple[int, int]]:
    """Return each fold's validation range as (start, end) row indices. With too few rows, all folds are empty."""
    fold_size = n_rows // (n_folds + 1)
    return list(
        pairwise(
            n_rows - n_remaining * fold_size if fold_size else 0
            for n_remaining in range(n_folds, -1, -1)
        )
    )


def _build_temporal_folds(
    txns: DataFrame, get_spans: Callable[[int], list[tuple[int, int]]]
) -> Folds:
    """Build one fold per row range in `get_spans(n)`, validating on that range and training on all earlier rows."""

    def get_boundaries(n: int) -> list[int]:
        return sorted({boundary for span in get_spans(n) for boundary in span})

    n, predicates = earliest_row_predicates(txns, get_boundaries)
    labelled_df = filter_labelled(txns).withColumn(
        "_passed", sum((~is_before).cast("int") for is_before in predicates)
    )
    fold_bounds = nested_lit(
        [list(map(get_boundaries(n).index, span)) for span in get_spans(n)],
        "array<array<int>>",
    )[col("fold")]
    folds = Folds.by_role(
        labelled_df,
        len(get_spans(n)),
        when(
            col("_passed") <= fold_bounds[1],
            _fold_role(col("_passed") <= fold_bounds[0]),
        ),
    )
    return replace(folds, rows=folds.rows.drop("_passed"))


def _fold_role(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(VALID)
