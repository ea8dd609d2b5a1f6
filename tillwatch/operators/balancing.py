"""Class balancing within each training fold. Validation rows are not resampled.

Every strategy is a column expression over the folds' rows. Duplicating a row is equivalent to
weighting it during training, so no rows are ever copied or shuffled.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwatch.functions.chance import shuffle_key, uniform
from tillwatch.functions.numbers import nested_lit
from tillwatch.operators.order_statistics import integer_grids, values_at_ranks
from tillwatch.operators.splits import TRAIN, Folds
from tillwatch.policy import SEED
from tillwatch.sources.records import create_small_df

STRATEGIES = ("none", "weights", "over", "under")


class MissingClassError(ValueError):
    """Raised when a dataset that needs both fraudulent and legitimate payments is missing a class."""


class ClassCounts(NamedTuple):
    """Row counts per class. Indexing by label gives that class's count."""

    legitimate: int
    fraud: int

    @property
    def n(self) -> int:
        """The total number of rows."""
        return self.legitimate + self.fraud

    @property
    def has_both(self) -> bool:
        """Whether both classes are present, as required to fit or evaluate a classifier."""
        return min(self) > 0

    @property
    def fraud_rate(self) -> float | None:
        """The fraction of rows that are fraud, or None if there are no rows."""
        return self.fraud / self.n if self.n else None

    @property
    def rarer(self) -> int:
        """The label of the minority class."""
        return int(self.fraud <= self.legitimate)

    @property
    def pos_weight(self) -> float:
        """The positive-class weight that balances fraud rows against legitimate rows of weight 1."""
        return self.legitimate / max(self.fraud, 1)

    def require_both(self, split_name: str) -> Self:
        """Return these counts, or raise `MissingClassError` naming the split if a class is absent."""
        if not self.has_both:
            raise MissingClassError(
                f"the {split_name} rows lack a class: {self.legitimate} legitimate, {self.fraud} fraud"
            )
        return self

    def balanced_weight(self, label: int) -> float:
        """Return the weight that gives every class present the same total, keeping the mean weight at 1."""
        return self.n / (sum(map(bool, self)) * self[label]) if self[label] else 0.0


def count_classes(df: DataFrame, n_folds: int) -> list[ClassCounts]:
    """Count the rows per class in each `fold`, in one pass."""
    counts = {
        (fold, label): n
        for fold, label, n in df.groupBy("fold", "is_fraud").count().collect()
    }
    return [
        ClassCounts(counts.get((fold, 0), 0), counts.get((fold, 1), 0))
        for fold in range(n_folds)
    ]


@dataclass(frozen=True)
class Balancer:
    """Derives class weights and resampling expressions from each fold's training class counts."""

    folds: Folds
    counts: list[ClassCounts]

    @classmethod
    def of(cls, folds: Folds) -> Self:
        """Create a balancer by counting the classes in each fold's training rows."""
        return cls(folds, count_classes(folds.train, folds.count))

    def weight_table(self) -> DataFrame:
        """Return counts and weights, with one row per fold and class present in its training rows."""
        records = [
            (fold, label, counts.n, n, counts.balanced_weight(label), counts.pos_weight)
            for fold, counts in enumerate(self.counts)
            for label, n in enumerate(counts)
            if n
        ]
        schema = "fold int, is_fraud int, n_train bigint, n_class bigint, balanced_weight double, pos_weight double"
        return create_small_df(self.folds.rows.sparkSession, records, schema)

    def weight(self, strategy: str, seed: int = SEED) -> Column:
        """Return a training row's sample weight under one of the `STRATEGIES`."""
        match strategy:
            case "none":
                return lit(1.0)
            case "weights":
                weights = [
                    self.class_weights(strategy, fold)
                    for fold in range(len(self.counts))
                ]
                return _lookup_by_fold(weights, "array<double>")[col("is_fraud")]
            case "over":
                return self.copies(seed).cast("double")
            case "under":
                return self.kept(seed).cast("double")
        raise ValueError(
            f"unknown balancing strategy {strategy!r}; choose from {STRATEGIES}"
        )

    def class_weights(self, strategy: str, fold: int) -> list[float] | None:
        """Return each label's `weight` in a fold, or None if the strategy's weights vary within a class."""
        balanced = [self.counts[fold].balanced_weight(label) for label in (0, 1)]
        return {"none": [1.0, 1.0], "weights": balanced}.get(strategy)

    def resampled_counts(self, strategy: str, seed: int = SEED) -> list[ClassCounts]:
        """Return each fold's training class counts after any oversampling or undersampling."""
        if strategy == "under":
            return count_classes(
                self.folds.train.filter(self.kept(seed)), self.folds.count
            )
        if strategy == "over":
            return [
                ClassCounts(max(counts), max(counts)) if counts.has_both else counts
                for counts in self.counts
            ]
        return self.counts

    def copies(self, seed: int = SEED) -> Column:
        """Return each row's number of copies after oversampling the minority class to the majority's size.

        All minority rows get the same base number of copies. The remainder goes to those that come first
        in a seeded random order, which only requires finding the shuffle key at that boundary.
        """
        allocations = [
            divmod(max(counts), min(counts)) if counts.has_both else (1, 0)
            for counts in self.counts
        ]
        is_minority = self._trains & self._is_rarer
        key = shuffle_key("oversample", seed, "fold", "txn_id")
        minority_df = self.folds.rows.filter(is_minority).withColumn("shuffled", key)
        ranked_keys = values_at_ranks(
            minority_df,
            ["fold"],
            ["shuffled"],
            integer_grids(col("shuffled")),
            lambda fold, _: [allocations[fold[0]][1]],
        )
        boundaries = [
            ranked_keys[fold,].at[remainder][0] if remainder else None
            for fold, (_, remainder) in enumerate(allocations)
        ]
        gets_extra_copy = coalesce(
            key < _lookup_by_fold(boundaries, "bigint"), lit(False)
        )
        base_copies = _lookup_by_fold(
            [quotient for quotient, _ in allocations], "bigint"
        )
        return when(is_minority, base_copies + gets_extra_copy.cast("long")).otherwise(
            1
        )

    def kept(self, seed: int = SEED) -> Column:
        """Return whether a row is kept when the majority class is undersampled to about the minority's size."""
        keep_probability = _lookup_by_fold(
            [
                min(counts) / max(counts) if counts.has_both else 1.0
                for counts in self.counts
            ],
            "double",
        )
        return (
            ~self._trains
            | self._is_rarer
            | (uniform("undersample", seed, "fold", "txn_id") < keep_probability)
        )

    def sampling_chance(self, rows_per_class: int) -> Column:
        """Return the sampling probability that yields about `rows_per_class` training rows per class and fold."""
        probabilities = [
            [min(1.0, rows_per_class / max(n, 1)) for n in counts]
            for counts in self.counts
        ]
        return _lookup_by_fold(probabilities, "array<double>")[col("is_fraud")]

    @property
    def _trains(self) -> Column:
        return col("fold_role") == TRAIN

    @property
    def _is_rarer(self) -> Column:
        return col("is_fraud") == _lookup_by_fold(
            [counts.rarer for counts in self.counts], "int"
        )


def _lookup_by_fold(values: list, data_type: str) -> Column:
    return nested_lit(values, f"array<{data_type}>")[col("fold")]
