"""Point-in-time velocity features for payments that arrive in the ledger out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, explode, lit, when

from tillwatch.functions.clock import duration_to_micros, to_micros
from tillwatch.operators.dominance import dominated_sums
from tillwatch.operators.money import MoneyEncoding
from tillwatch.operators.ordering import BlockedWindow
from tillwatch.operators.velocity import TrailingSum, trailing_sums, velocity_terms
from tillwatch.policy import MAX_LATENESS, VELOCITY_WINDOW
from tillwatch.session import run_concurrently
from tillwatch.sources.workspace import materialise


def is_too_late(max_lateness: timedelta = MAX_LATENESS) -> Column:
    """Return whether a payment arrived more than `max_lateness` after its event time."""
    return col("arrived_at") - col("ts") > lit(max_lateness)


def with_known_velocity(
    txns: DataFrame, row_filter: Column, window: timedelta = VELOCITY_WINDOW
) -> DataFrame:
    """Return the rows matching `row_filter`, with `spend_prior` and `count_prior` over payments that arrived earlier."""
    money = MoneyEncoding.sized_for(txns)
    terms = velocity_terms(money, "amount", "prior")
    known_totals = _window_totals(
        txns, terms, row_filter, window, arrived_first=True, counts=lit(True)
    )
    joined = (
        txns.filter(row_filter)
        .join(known_totals, "txn_id", "left")
        .fillna(0, list(terms))
    )
    return joined.select(
        *txns.columns, money.joined("spend_prior").alias("spend_prior"), "count_prior"
    )


def arrival_skew(txns: DataFrame, window: timedelta = VELOCITY_WINDOW) -> DataFrame:
    """Return the rows whose window includes payments that arrived after them, with full and point-in-time velocity.

    Only payments that may have arrived out of order, and rows with such a payment in their window, are compared.
    """
    money, flagged = run_concurrently(
        txns.sparkSession,
        lambda: MoneyEncoding.sized_for(txns),
        lambda: materialise(_with_slow_arrival_flag(txns)),
    )
    prior_terms, missed_terms, known_terms = (
        velocity_terms(money, "amount", name) for name in ("prior", "missed", "known")
    )
    terms = {**prior_terms, "_n_slow": col("_is_slow").cast("int")}
    summed = trailing_sums(
        flagged, {name: TrailingSum(term, window) for name, term in terms.items()}
    )
    candidates = materialise(summed.filter("_is_slow OR _n_slow > 0"))
    late_totals = _window_totals(
        candidates,
        missed_terms,
        col("_n_slow") > 0,
        window,
        arrived_first=False,
        counts=col("_is_slow"),
    )
    known_columns = {
        name: col(prior) - col(missed)
        for name, prior, missed in zip(
            known_terms, prior_terms, missed_terms, strict=True
        )
    }
    return (
        candidates.join(late_totals, "txn_id")
        .withColumns(known_columns)
        .withColumns(
            {name: money.joined(name) for name in ("spend_prior", "spend_known")}
        )
        .select(
            "txn_id",
            "card_id",
            "count_prior",
            "spend_prior",
            "count_known",
            "spend_known",
        )
    )


def _with_slow_arrival_flag(txns: DataFrame) -> DataFrame:
    """Flag payments that arrived no earlier than the card's next payment would with the minimum observed delay."""
    with_sort_key = txns.withColumn("_back", -to_micros("ts"))
    min_delay, descending_window = run_concurrently(
        txns.sparkSession,
        lambda: with_sort_key.agg(
            F.min(to_micros("arrived_at") + col("_back"))
        ).first()[0]
        or 0,
        lambda: BlockedWindow.plan(with_sort_key, ["card_id"], "_back", "txn_id"),
    )
    is_slow = coalesce(
        to_micros("arrived_at") + col("_next_back") >= min_delay, lit(False)
    )
    return descending_window.lag(with_sort_key, "_back", "_next_back").select(
        *txns.columns, is_slow.alias("_is_slow")
    )


def _window_totals(
    txns: DataFrame,
    terms: dict[str, Column],
    row_filter: Column,
    window: timedelta,
    arrived_first: bool,
    counts: Column,
) -> DataFrame:
    """Sum `terms` over the payments in a row's window that arrived before it (`arrived_first`) or after it.

    Each payment matching `counts` adds a positive point at its event time and a negative one a window later.
    A bitwise NOT reverses the sort order of the arrival axis.
    """

    def apply_direction(value: Column) -> Column:
        return value if arrived_first else bitwise_not(value)

    sign = col("_sign")
    payments = txns.select(
        col("card_id").alias("key"),
        to_micros("ts").alias("x"),
        apply_direction(to_micros("arrived_at")).alias("y"),
        apply_direction(col("txn_id")).alias("id"),
        row_filter.alias("wanted"),
        explode(when(counts, lit([1, -1])).otherwise(lit([1]))).alias("_sign"),
        *(
            coalesce(when(counts, term), lit(0)).alias(name)
            for name, term in terms.items()
        ),
    )
    points = payments.withColumns(
        {
            "x": when(sign > 0, col("x")).otherwise(
                col("x") + duration_to_micros(window)
            ),
            "wanted": col("wanted") & (sign > 0),
            **{name: sign * col(name) for name in terms},
        }
    )
    totals = dominated_sums(points.drop("_sign"), list(terms))
    return totals.select(apply_direction(col("id")).alias("txn_id"), *terms)
