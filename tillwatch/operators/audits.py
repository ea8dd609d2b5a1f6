"""Row-level checks for look-ahead leakage and for parity between two implementations of a feature."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.clock import timestamp_lit
from tillwatch.operators.joins import lookup_join
from tillwatch.session import map_concurrently
from tillwatch.sources.workspace import materialise

LEAKY_CONTROLS = ("card_txn_count", "card_fraud_count")


def with_leaky_controls(features: DataFrame, txns: DataFrame) -> DataFrame:
    """Add two per-card aggregates with no time bound, as positive controls that a working audit must flag."""
    totals = txns.groupBy("card_id").agg(count("*"), count_if(col("is_fraud") == 1))
    return lookup_join(
        features,
        totals.toDF("card_id", *LEAKY_CONTROLS),
        ["card_id"],
        "txn_id",
        "left",
        like=txns,
    )


def audit_look_ahead(
    txns: DataFrame,
    feature_fn: Callable[[DataFrame], DataFrame],
    features: Sequence[str],
    cutoffs: Sequence[datetime],
) -> DataFrame:
    """Count, per cutoff and feature, the earlier rows whose value changes once later rows are added.

    `feature_fn` is any function from transactions to a DataFrame with `txn_id` and the features. It is run
    on all rows and, separately, on the rows before each cutoff.
    """

    def compute_features(df: DataFrame) -> DataFrame:
        return materialise(feature_fn(df).select("txn_id", *features))

    is_before_cutoff = [col("ts") < timestamp_lit(cutoff) for cutoff in cutoffs]
    full_df, *truncated_dfs = map_concurrently(
        txns.sparkSession, compute_features, [txns, *map(txns.where, is_before_cutoff)]
    )
    joined = txns.select("txn_id", "ts").join(
        _select_prefixed_features(full_df, features, "whole"), "txn_id", "left"
    )
    for index, truncated_df in enumerate(truncated_dfs):
        joined = joined.join(
            _select_prefixed_features(truncated_df, features, f"cut{index}"),
            "txn_id",
            "left",
        )

    def build_report(index: int, name: str) -> dict[str, Column]:
        changed = ~col(f"cut{index}_{name}").eqNullSafe(col(f"whole_{name}"))
        return {
            "cut_day": lit(cutoffs[index].date()),
            "feature": lit(name),
            "n_rows": count_if(is_before_cutoff[index]),
            "n_changed": count_if(is_before_cutoff[index] & changed),
        }

    reports = [
        build_report(index, name) for index in range(len(cutoffs)) for name in features
    ]
    return _aggregate_reports(joined, reports).withColumn("leaks", col("n_changed") > 0)


def compare_features(
    base: DataFrame, variant: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Full outer join on `txn_id` and run `compare_columns` on each feature. Rows missing from one side compare as null."""
    joined = _select_prefixed_features(base, features, "base").join(
        _select_prefixed_features(variant, features, "other"), "txn_id", "full"
    )
    return compare_columns(
        joined, {name: (f"base_{name}", f"other_{name}") for name in features}
    )


def compare_columns(
    df: DataFrame, features: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Report, per feature, the mismatches between its base and variant columns, and both totals to the cent.

    Equal totals alone prove little, since errors can cancel.
    """

    def sum_amounts(value: Column) -> Column:
        # Summing integer cents is order-independent. Only extreme values that don't fit in a long are summed as doubles.
        cents = rint(value * 100).try_cast("long")
        exact_sum = zeroifnull(F.sum(cents.cast("decimal(20,0)")) / 100).cast("double")
        return exact_sum + F.sum(when(cents.isNull(), value).otherwise(0))

    def build_report(name: str, base: Column, variant: Column) -> dict[str, Column]:
        max_abs_diff = F.max(F.abs(base - variant))
        amounts = {
            "max_abs_diff": max_abs_diff,
            "base_total": sum_amounts(base),
            "variant_total": sum_amounts(variant),
        }
        return {
            "feature": lit(name),
            "n_rows": count("*"),
            "n_mismatch": count_if(~base.eqNullSafe(variant)),
            **{
                field: F.round(value, 2).cast("double")
                for field, value in amounts.items()
            },
        }

    reports = [
        build_report(name, *map(col, column_pair))
        for name, column_pair in features.items()
    ]
    return _aggregate_reports(df, reports).withColumn("agrees", col("n_mismatch") == 0)


def _select_prefixed_features(
    df: DataFrame, features: Sequence[str], prefix: str
) -> DataFrame:
    return df.select(
        "txn_id", *(col(name).alias(f"{prefix}_{name}") for name in features)
    )


def _aggregate_reports(
    df: DataFrame, reports: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute the aggregates of all reports in one pass and return one row per report."""
    structs = (
        struct(*(value.alias(field) for field, value in report.items()))
        for report in reports
    )
    return df.agg(array(*structs).alias("_reports")).select(inline("_reports"))
