"""Logistic regression by Newton's method, fitting many folds and hyperparameter settings in shared passes.

With few features, one pass over the data yields the exact gradient and Hessian of every fit. All fits
converge in about ten passes, whereas MLlib's quasi-Newton solver would need dozens of passes for each.
The tests check that both find the same coefficients.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import combinations_with_replacement, groupby
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    rand,
    transform,
    when,
)

from tillwatch.functions.batches import downcast_counts
from tillwatch.functions.local_copies import local_copies, aggregate_partitions
from tillwatch.functions.numbers import nested_lit, finite, sigmoid
from tillwatch.models.learning import Fit, PreparedFolds, replicate_per_fit
from tillwatch.operators.splits import TRAIN
from tillwatch.policy import SEED
from tillwatch.sources.workspace import materialise

MAX_PASSES = 1000

# Convergence threshold on the step size. Newton's method leaves an error of about its square.
STEP_TOLERANCE = 1e-5

# Above this many training rows in total, the fits are warm-started on a small sample; see `_warm_start`.
REHEARSAL_FROM_ROWS = 10_000_000
REHEARSAL_ROWS_PER_CLASS = 30_000

# Label smoothing keeps the optimum finite even if the sample misses a class.
_SMOOTHED_TARGETS = (1e-9, 1 - 1e-9)

# Each row's training fold membership is sent to the tasks as bitmasks, with this many folds per long.
_FOLDS_PER_WORD = 62

# The weight that nearly every row has under each resampling strategy.
_DEFAULT_WEIGHTS = {"over": 1.0, "under": 0.0}

# Relative tolerance for comparing losses, to absorb floating-point error from the summation order.
_LOSS_TOLERANCE = 1e-12

# A row's weighted log loss and its first and second derivatives with respect to the log-odds `_z`, in overflow-safe form.
_ROW_TERMS = (
    "exp(-abs(_z)) AS _tail",
    "weight * (greatest(_z, 0) + log1p(_tail) - target * _z) AS _loss",
    "weight * (if(_z > 0, 1, _tail) / (1 + _tail) - target) AS _slope",
    "weight * _tail / ((1 + _tail) * (1 + _tail)) AS _bend",
)


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model of the log-odds. The first coefficient is the intercept."""

    kind: ClassVar[str] = "logistic"
    inputs: Sequence[str]
    coefficients: Sequence[float]

    @property
    def log_odds(self) -> Column:
        """The linear predictor, which still ranks rows whose probabilities round to 0 or 1."""
        intercept, *slopes = self.coefficients
        return sum(
            (
                col(name) * slope
                for name, slope in zip(self.inputs, slopes, strict=True)
            ),
            lit(intercept),
        )

    def score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("score", sigmoid(self.log_odds))

    def save(self, spark: SparkSession, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, values: dict) -> Self:
        return cls(**values)


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises the weighted sum of log losses plus an L2 term, `penalty` times half the sum of squared slopes."""

    penalty: float = 1.0
    balance: str = "weights"
    seed: int = SEED

    @classmethod
    def fit_all(
        cls, data: PreparedFolds, fits: Sequence[Fit]
    ) -> list[LinearClassifier]:
        solvers = [NewtonSolver(len(data.inputs), fit.learner.penalty) for fit in fits]
        if sum(data.balancer.counts[fit.fold].n for fit in fits) > REHEARSAL_FROM_ROWS:
            _warm_start(data, fits, solvers)
        if data.balancer.folds.source is None:
            minimise_log_loss(
                _with_fit_weights(data.train, data, fits), data.inputs, solvers
            )
        else:
            _minimise_across_folds(data, fits, solvers)
        return [
            LinearClassifier(data.inputs, solver.point.tolist()) for solver in solvers
        ]

    @classmethod
    def score_all(
        cls,
        rows: DataFrame,
        folds: Sequence[int],
        classifiers: Sequence[LinearClassifier],
    ) -> DataFrame:
        coefficients = [classifier.coefficients for classifier in classifiers]
        log_odds_df = _with_log_odds(
            replicate_per_fit(rows, folds), classifiers[0].inputs, coefficients
        )
        return log_odds_df.select(
            *rows.columns, "fit", sigmoid(col("_z")).alias("score")
        )


class NewtonSolver:
    """Optimiser state for one fit: its coefficients (`point`) and the objective's latest Hessian (`curvature`)."""

    def __init__(self, n_inputs: int, penalty: float) -> None:
        size = n_inputs + 1
        self.point = np.zeros(size)
        self.curvature = np.eye(size)
        self._ridge = np.array([0.0] + [penalty] * n_inputs)
        self._step = np.zeros(size)
        self.restart()

    def restart(self) -> None:
        """Reset the convergence state for a new dataset, keeping the current coefficients as the starting point."""
        self.finished = False
        self._loss = np.inf

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step from the unpenalised sums at `point`, or backtrack by half if the last step overshot."""
        loss += self._ridge @ self.point**2 / 2
        if not loss <= self._loss * (1 + _LOSS_TOLERANCE):
            self._step /= 2
            self.point = self.point - self._step
            return
        self._loss, self.curvature = loss, hessian + np.diag(self._ridge)
        self._step = -np.linalg.lstsq(
            self.curvature, gradient + self._ridge * self.point
        )[0]
        self.point = self.point + self._step
        self.finished = bool(
            np.all(np.abs(self._step) <= STEP_TOLERANCE * (1 + np.abs(self.point)))
        )


def minimise_log_loss(
    rows: DataFrame, inputs: Sequence[str], solvers: Sequence[NewtonSolver]
) -> None:
    """Run all solvers to convergence.

    Each row must have the input columns, a `target` in [0, 1], a `weight`, and `fit`, the index of its solver.
    """
    terms = ["1", *(f"`{name}`" for name in inputs)]
    gradient_sql = ", ".join(f"sum(_slope * {term})" for term in terms)
    hessian_sql = ", ".join(
        f"sum(_bend * {a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    agg_exprs = [
        expr(sql)
        for sql in ("sum(_loss)", f"array({gradient_sql})", f"array({hessian_sql})")
    ]
    train_df = rows.select("fit", "target", "weight", *inputs)
    for _ in range(MAX_PASSES):
        coefficients = [
            None if solver.finished else solver.point.tolist() for solver in solvers
        ]
        if not any(coefficients):
            return
        loss_terms_df = _with_log_odds(train_df, inputs, coefficients).selectExpr(
            "*", *_ROW_TERMS
        )
        for fit, loss, gradient, hessian_upper in (
            loss_terms_df.groupBy("fit").agg(*agg_exprs).collect()
        ):
            solvers[fit].advance(
                loss,
                np.array(gradient),
                _to_symmetric_matrix(hessian_upper, len(terms)),
            )
    raise RuntimeError(f"logistic regression did not converge in {MAX_PASSES} passes")


def _minimise_across_folds(
    data: PreparedFolds,
    fits: Sequence[Fit],
    solvers: Sequence[NewtonSolver],
    fractions: list[float] | None = None,
) -> None:
    """Minimise the log loss on folds that may overlap, decoding each transaction once for all fits and passes.

    For a warm start, `fractions` gives each label's sampling fraction. Sampled rows are weighted by its inverse.
    """
    fit_weightings = [(fold, learner.balance, learner.seed) for fold, learner in fits]
    weightings = sorted(set(fit_weightings))
    n_inputs = len(data.inputs)
    class_weights = [
        data.balancer.class_weights(balance, fold) for fold, balance, _ in weightings
    ]
    resamplings = {
        i: weighting
        for i, weighting in enumerate(weightings)
        if class_weights[i] is None
    }
    rows = _with_folds(data, list(resamplings.values()), fractions)
    targets, inv_fractions = (
        (np.array(_SMOOTHED_TARGETS), 1 / np.array(fractions))
        if fractions
        else (np.arange(2.0), np.ones(2))
    )
    scalings = np.array(
        [
            [(s.fill_value, s.center, s.spread) for s in prep.scalings]
            for prep in data.preprocessors
        ]
    )

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy()
                for name in batch.column_names
                if name != "_weights"
            }
            if resamplings:
                weights = np.tile(
                    [
                        _DEFAULT_WEIGHTS[balance]
                        for _, balance, _ in resamplings.values()
                    ],
                    (len(batch), 1),
                )
                overrides = (
                    batch["_weights"].flatten().to_numpy().reshape(-1, len(resamplings))
                )
                weights[np.asarray(batch["_weights"].is_valid())] = overrides
                columns |= {
                    f"_weight_{i}": column
                    for i, column in zip(resamplings, weights.T, strict=True)
                }
            is_train = np.any(
                [bits for name, bits in columns.items() if name.startswith("_trains_")],
                axis=0,
            )
            block = {
                name: downcast_counts(values[is_train])
                for name, values in columns.items()
            }
            yield pa.record_batch({"value": [pickle.dumps(block)]})

    def compute_partial_sums(
        pending: dict[int, dict], blocks: Iterable[dict[str, np.ndarray]]
    ) -> dict[int, np.ndarray]:
        sums = defaultdict(float)
        for block in blocks:
            features = np.vstack(
                [block[f"_input_{i}"] for i in range(n_inputs)], dtype=float
            )
            for fold, weighting_ids in groupby(
                sorted(pending), lambda weighting_id: weightings[weighting_id][0]
            ):
                word, bit = divmod(fold, _FOLDS_PER_WORD)
                train_idx = np.flatnonzero(
                    block[f"_trains_{word}"] & np.int64(1 << bit) != 0
                )
                design = _build_design_matrix(
                    features.take(train_idx, 1), scalings[fold]
                )
                labels = block["label"].take(train_idx)
                target = targets.take(labels)
                inv_fraction = inv_fractions.take(labels)
                for i in weighting_ids:
                    weight = (
                        np.take(class_weights[i], labels)
                        if class_weights[i]
                        else block[f"_weight_{i}"].take(train_idx)
                    )
                    nonzero = slice(None) if weight.all() else np.flatnonzero(weight)
                    loss_args = (
                        design[:, nonzero],
                        target[nonzero],
                        weight[nonzero] * inv_fraction[nonzero],
                    )
                    for fit, coefficients in pending[i].items():
                        sums[fit] += _sum_loss_terms(*loss_args, coefficients)
        return sums

    def merge_sums(
        left: dict[int, np.ndarray], right: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        return {fit: left.get(fit, 0.0) + right.get(fit, 0.0) for fit in left | right}

    blocks = rows.mapInArrow(serialise_batches, "value binary").rdd.map(
        lambda row: pickle.loads(row.value)
    )
    with local_copies(blocks) as copies:
        for _ in range(MAX_PASSES):
            pending = defaultdict(dict)
            for fit, solver in enumerate(solvers):
                if not solver.finished:
                    pending[weightings.index(fit_weightings[fit])][fit] = solver.point
            if not pending:
                return
            for fit, sums in aggregate_partitions(
                blocks, copies, partial(compute_partial_sums, pending), merge_sums
            ).items():
                gradient, *hessian = sums[1:].reshape(-1, n_inputs + 1)
                solvers[fit].advance(sums[0], gradient, np.array(hessian))
    raise RuntimeError(f"logistic regression did not converge in {MAX_PASSES} passes")


def _with_folds(
    data: PreparedFolds,
    resamplings: Sequence[tuple[int, str, int]],
    fractions: list[float] | None = None,
) -> DataFrame:
    """Select each transaction's features (NaN if missing), `label`, training fold bitmasks and resampling `_weights`.

    To reduce serialisation cost, weights that depend only on the class are computed in the tasks,
    and `_weights` is null when all of a row's weights are the defaults.
    """
    folds = data.balancer.folds
    is_train = col("fold_role") == TRAIN
    rows = folds.source
    bits_by_word = defaultdict(list)
    if fractions:
        rows = rows.filter(
            rand(SEED)
            < when(col("is_fraud") == 1, fractions[1]).otherwise(fractions[0])
        )
    defaults = {
        f"_weight_{i}": _DEFAULT_WEIGHTS[balance]
        for i, (_, balance, _) in enumerate(resamplings)
    }
    for fold in range(folds.count):
        word, bit = divmod(fold, _FOLDS_PER_WORD)
        fold_cols = {
            name: when(is_train, data.weight(*balancing)).otherwise(defaults[name])
            for name, (resampled_fold, *balancing) in zip(
                defaults, resamplings, strict=True
            )
            if resampled_fold == fold
        }
        fold_cols[f"_bit_{fold}"] = when(is_train, 1 << bit).otherwise(0).cast("long")
        rows = (
            rows.withColumn("fold", lit(fold))
            .withColumn("fold_role", folds.role)
            .withColumns(fold_cols)
        )
        bits_by_word[f"_trains_{word}"].append(col(f"_bit_{fold}"))
    features = (
        coalesce(finite(scaling.feature), lit(np.nan))
        for scaling in data.preprocessors[0].scalings
    )
    # The lambda excludes this wide projection from whole-stage codegen, whose method would be too large to JIT-compile.
    label = transform(array("is_fraud"), lambda value: value.cast("int"))[0].alias(
        "label"
    )
    return rows.select(
        *(feature.alias(f"_input_{i}") for i, feature in enumerate(features)),
        label,
        *(sum(bits).alias(name) for name, bits in bits_by_word.items()),
        *(
            [nullif(array(*defaults), lit(list(defaults.values()))).alias("_weights")]
            if defaults
            else []
        ),
    )


def _build_design_matrix(values: np.ndarray, scalings: np.ndarray) -> np.ndarray:
    """Build the transposed design matrix: an intercept row of ones, then the imputed and standardised `values`."""
    (fill, center, spread), design = scalings.T[..., None], np.ones(
        (len(values) + 1, values.shape[1])
    )
    np.subtract(values, center, out=design[1:])
    np.copyto(design[1:], fill - center, where=np.isnan(values))
    design[1:] /= spread
    return design


def _sum_loss_terms(
    design: np.ndarray, target: np.ndarray, weight: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the loss, gradient and Hessian of `_ROW_TERMS` as one flat vector. `design` has one row per coefficient."""
    log_odds = coefficients @ design
    exp_neg_abs = np.exp(-np.abs(log_odds))
    max_prob = 1 / (1 + exp_neg_abs)
    loss = weight @ (
        np.maximum(log_odds, 0) + np.log1p(exp_neg_abs) - target * log_odds
    )
    first_deriv = weight * (np.maximum(exp_neg_abs, log_odds > 0) * max_prob - target)
    second_deriv = weight * exp_neg_abs * max_prob * max_prob
    return np.concatenate(
        [[loss], design @ first_deriv, ((design * second_deriv) @ design.T).ravel()]
    )


def _with_fit_weights(
    rows: DataFrame, data: PreparedFolds, fits: Sequence[Fit]
) -> DataFrame:
    fit_balancings = [(learner.balance, learner.seed) for _, learner in fits]

    def build_weight_col(balancing: tuple[str, int]) -> Column:
        applies = nested_lit(
            [fit_balancing == balancing for fit_balancing in fit_balancings],
            "array<boolean>",
        )[col("fit")]
        return when(applies, data.weight(*balancing))

    replicated_df = replicate_per_fit(rows, [fit.fold for fit in fits])
    weight = coalesce(*map(build_weight_col, dict.fromkeys(fit_balancings)))
    return replicated_df.withColumns({"target": col("is_fraud"), "weight": weight})


def _warm_start(
    data: PreparedFolds, fits: Sequence[Fit], solvers: Sequence[NewtonSolver]
) -> None:
    """Initialise the solvers by fitting them on a reweighted, stratified sample.

    This only sets the starting point. The final fit still uses all rows, and needs about half as many passes.
    """
    if data.balancer.folds.source is None:
        fraction = data.balancer.sampling_chance(REHEARSAL_ROWS_PER_CLASS)
        sample_df = _with_fit_weights(
            materialise(data.train.filter(rand(SEED) < fraction)), data, fits
        )
        target = when(col("is_fraud") == 1, _SMOOTHED_TARGETS[1]).otherwise(
            _SMOOTHED_TARGETS[0]
        )
        reweighted_df = sample_df.withColumns(
            {"target": target, "weight": col("weight") / fraction}
        )
        minimise_log_loss(reweighted_df, data.inputs, solvers)
    else:
        min_counts = map(
            min, zip(*(data.balancer.counts[fit.fold] for fit in fits), strict=True)
        )
        _minimise_across_folds(
            data,
            fits,
            solvers,
            [min(1.0, REHEARSAL_ROWS_PER_CLASS / max(n, 1)) for n in min_counts],
        )
    for solver in solvers:
        solver.restart()


def _with_log_odds(
    rows: DataFrame,
    inputs: Sequence[str],
    coefficients: Sequence[Sequence[float] | None],
) -> DataFrame:
    """Add the log-odds `_z` for each row's `fit`, dropping rows whose fit has no coefficients.

    The coefficients are passed as a single array literal, which Spark does not inline in the generated code.
    Every pass therefore reuses the same compiled code.
    """
    fit_coefficients = nested_lit(coefficients, "array<array<double>>")[col("fit")]
    log_odds_sql = " + ".join(
        ["_own[0]", *(f"_own[{i}] * `{name}`" for i, name in enumerate(inputs, 1))]
    )
    return (
        rows.withColumn("_own", fit_coefficients)
        .filter("_own IS NOT NULL")
        .withColumn("_z", expr(log_odds_sql))
    )


def _to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    matrix, (rows, columns) = np.empty((size, size)), np.triu_indices(size)
    matrix[rows, columns] = matrix[columns, rows] = upper_triangle
    return matrix
