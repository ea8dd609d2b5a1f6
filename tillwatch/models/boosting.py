"""Gradient-boosted trees with L2 leaf regularisation, a leaf limit and early stopping, which MLlib's trees lack.

Splits depend only on each feature's bin. Rows are therefore binned and pre-aggregated into weighted
cells, and the hundreds of passes in `tree_growth` run over those cells.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from tillwatch.functions.chance import uniform
from tillwatch.functions.numbers import sigmoid
from tillwatch.models.learning import Fit, PreparedFolds, score_per_fold
from tillwatch.models.tree_growth import (
    N_BINS,
    BoostingResult,
    GrowthParams,
    ModelSpec,
    grow,
)
from tillwatch.models.trees import NODE, ShapExplainer, Scorer, Tree, base_value
from tillwatch.operators.quantiles import even_levels, exact_quantiles
from tillwatch.operators.splits import earliest_row_predicates, share_of
from tillwatch.policy import SEED
from tillwatch.sources.records import Int32
from tillwatch.sources.workspace import materialise

BinEdges = Sequence[Sequence[float]]

# Bin indices are packed into longs, one byte each, as Spark hashes and compares those keys far faster than arrays.
_BINS_PER_WORD = 7


class TreeNode(NamedTuple):
    """A node of one boosting round's tree. Node k routes values <= `split_value` to 2k, and the rest to 2k + 1."""

    round: Int32
    node: Int32
    feature: str | None
    split_value: float | None
    n_rows: int
    leaf_value: float | None


@dataclass(frozen=True)
class TreeClassifier:
    """A tree ensemble whose leaf values sum to the log-odds of fraud."""

    kind: ClassVar[str] = "gbm"
    inputs: Sequence[str]
    trees: Sequence[Tree]

    def score(self, rows: DataFrame) -> DataFrame:
        scorer = Scorer(self.trees)

        @arrow_udf("double")
        def log_odds(*columns: pa.Array) -> pa.Array:
            return pa.array(scorer.log_odds(np.vstack(columns)))

        return rows.withColumn("score", sigmoid(log_odds(*self.inputs)))

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add `base_value` and `contributions`, the SHAP value of each input. Together they sum to the log-odds."""
        explainer = ShapExplainer(self.trees)

        @arrow_udf("array<double>")
        def contributions(*columns: pa.Array) -> pa.Array:
            values = explainer.contributions(np.vstack(columns)).T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, len(columns)), values
            )

        shap_cols = {
            "base_value": lit(base_value(self.trees)),
            "contributions": contributions(*self.inputs),
        }
        return rows.withColumns(shap_cols)

    def nodes(self, feature_names: Sequence[str]) -> list[TreeNode]:
        """Return the nodes of every tree, labelling split features with `feature_names`."""
        return [
            (
                TreeNode(round_num, node, None, None, n_rows, value)
                if math.isnan(split)
                else TreeNode(
                    round_num, node, feature_names[feature], split, n_rows, None
                )
            )
            for round_num, tree in enumerate(self.trees, 1)
            for node, feature, split, _, n_rows, value in tree.tolist()
        ]

    def save(self, spark: SparkSession, folder: str) -> dict:
        trees = [
            [[None if math.isnan(x) else x for x in node] for node in tree.tolist()]
            for tree in self.trees
        ]
        return {"inputs": self.inputs, "trees": trees}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, values: dict) -> Self:
        return cls(
            values["inputs"],
            [np.array(list(map(tuple, tree)), NODE) for tree in values["trees"]],
        )


class _CellSetKey(NamedTuple):
    """The settings that determine a fit's cells. Fits that differ only in growth parameters share a cell set."""

    fold: int
    balance: str
    holdout: float
    hold_out_latest: bool
    seed: int


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting hyperparameters.

    A `holdout` fraction of the training rows is reserved for early stopping: either the latest rows or a random
    sample drawn with `seed`. Boosting stops at `max_rounds`, or after `patience` rounds without improving the
    holdout loss, and keeps the trees up to the best round. If the holdout is empty, all `max_rounds` are kept.
    """

    max_depth: int = 4
    learning_rate: float = 0.08
    max_rounds: int = 300
    l2_penalty: float = 1.0
    max_leaves: int | None = None
    min_leaf_rows: int = 20
    patience: int = 10
    balance: str = "weights"
    holdout: float = 0.1
    hold_out_latest: bool = False
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (
            all(limit is None or limit > 0 for limit in self._limits)
            and self.max_depth <= 30
        ):
            raise ValueError(
                "the booster's limits must be positive, and its depth at most 30"
            )

    @property
    def _limits(self) -> GrowthParams:
        return GrowthParams(*(getattr(self, name) for name in GrowthParams._fields))

    @classmethod
    def fit_all(cls, data: PreparedFolds, fits: Sequence[Fit]) -> list[TreeClassifier]:
        return [
            TreeClassifier(data.inputs, result.trees[: result.n_kept])
            for result in cls.grow_all(data, fits)
        ]

    @classmethod
    def score_all(
        cls,
        rows: DataFrame,
        folds: Sequence[int],
        classifiers: Sequence[TreeClassifier],
    ) -> DataFrame:
        return score_per_fold(
            rows, folds, [classifier.score for classifier in classifiers]
        )

    @classmethod
    def grow_all(cls, data: PreparedFolds, fits: Sequence[Fit]) -> list[BoostingResult]:
        """Train each fit and return every round, including discarded ones, with its holdout loss.

        Split thresholds are input values rather than bin indices.
        """
        edges = data.shared("tree edges", lambda: _compute_fold_bin_edges(data))
        fit_keys = [
            _CellSetKey(fold, cfg.balance, cfg.holdout, cfg.hold_out_latest, cfg.seed)
            for fold, cfg in fits
        ]
        keys = tuple(sorted(set(fit_keys)))
        cells, totals = data.shared(
            ("tree cells", keys), lambda: _build_cells(data, keys, edges)
        )
        specs = [
            ModelSpec(fit.learner._limits, *totals[keys.index(key)])
            for fit, key in zip(fits, fit_keys, strict=True)
        ]
        return [
            _bins_to_thresholds(result, edges[fit.fold])
            for fit, result in zip(fits, grow(cells, specs), strict=True)
        ]


def _compute_fold_bin_edges(data: PreparedFolds) -> list[BinEdges]:
    """Compute each fold's bin edges from exact quantiles of its training rows.

    Each class contributes half of the edges, so the rare fraud class is also binned finely.
    """
    quantiles = exact_quantiles(
        data.train, data.inputs, even_levels((N_BINS + 1) // 2), by=["fold", "is_fraud"]
    )
    return [
        [
            sorted(
                {
                    *quantiles.get((fold, 0, name), ()),
                    *quantiles.get((fold, 1, name), ()),
                }
            )
            for name in data.inputs
        ]
        for fold in range(data.folds.count)
    ]


def _build_cells(
    data: PreparedFolds, keys: Sequence[_CellSetKey], edges: Sequence[BinEdges]
) -> tuple[DataFrame, list[tuple]]:
    """Return the materialised cells of all sets, and each set's index, cell count, total weight and holdout weight."""
    bin_cols = [f"_bin_{name}" for name in data.inputs]
    word_to_cols = {
        f"_word_{i}": cols for i, cols in enumerate(batched(bin_cols, _BINS_PER_WORD))
    }

    def bin_fold(fold: int) -> DataFrame:
        rows = data.train.filter(col("fold") == fold)
        cell_set_structs = [
            struct(
                lit(i).alias("cell_set"),
                data.weight(key.balance, key.seed).alias("each"),
                _is_held_out(rows, key),
            )
            for i, key in enumerate(keys)
            if key.fold == fold
        ]
        # Bins are right-closed, which separates the many zeros of a count feature from its other values.
        splits = [
            [
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in col_edges),
                math.inf,
            ]
            for col_edges in edges[fold]
        ]
        binned_df = Bucketizer(
            inputCols=list(data.inputs), outputCols=bin_cols, splitsArray=splits
        ).transform(rows)
        packed_cols = (
            sum(
                shiftleft(col(name).cast("long"), 8 * i) for i, name in enumerate(cols)
            ).alias(word)
            for word, cols in word_to_cols.items()
        )
        return binned_df.select(
            *packed_cols, "is_fraud", inline(array(*cell_set_structs))
        )

    rows = reduce(DataFrame.union, map(bin_fold, sorted({key.fold for key in keys})))
    counts_df = rows.groupBy(*rows.columns).agg(
        count("*").cast("double").alias("n_rows")
    )
    bins = (
        shiftright(word, 8 * i) % 256
        for word, cols in word_to_cols.items()
        for i in range(len(cols))
    )
    unpacked_bins = array(*(bin_index.cast("short") for bin_index in bins))
    cells = materialise(
        counts_df.withColumns(
            {"label": col("is_fraud") == 1, "weight": expr("each * n_rows")}
        )
    )
    held_out_weight = F.sum(col("weight") * col("held_out").cast("int"))
    totals = cells.groupBy("cell_set").agg(count("*"), F.sum("weight"), held_out_weight)
    return cells.withColumn("bins", unpacked_bins).drop(
        *word_to_cols, "is_fraud", "weight"
    ), sorted(totals.collect())


def _is_held_out(rows: DataFrame, key: _CellSetKey) -> Column:
    if not key.hold_out_latest:
        return (uniform("holdout", key.seed, "txn_id") < key.holdout).alias("held_out")
    _, (is_train,) = earliest_row_predicates(
        rows, lambda n: [n - share_of(n, key.holdout)]
    )
    return (~is_train).alias("held_out")


def _bins_to_thresholds(result: BoostingResult, edges: BinEdges) -> BoostingResult:
    """Replace each split's bin index with that bin's upper edge, in place."""
    upper_edges = np.array(
        [[*col_edges, *[math.inf] * (N_BINS - len(col_edges))] for col_edges in edges]
    )
    for tree in result.trees:
        is_split = ~np.isnan(tree["split"])
        tree["split"][is_split] = upper_edges[
            tree["feature"][is_split], tree["split"][is_split].astype(int)
        ]
    return result
