"""Point-in-time sums over trailing windows, excluding the current timestamp by default and all later rows.

Spark recomputes a sliding frame for every row, which is quadratic on a high-volume card. These sums use
only expanding frames: the cumulative sum before the row, minus the values that have expired from the
window. When a card's rows are split into blocks, each payment expires through a negated copy of itself,
timestamped one window length later, so no block needs another block's rows.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from tillwatch.functions.clock import duration_to_micros, to_micros
from tillwatch.functions.numbers import finite
from tillwatch.operators.money import MoneyEncoding
from tillwatch.operators.ordering import BlockedWindow
from tillwatch.policy import VELOCITY_WINDOW


@dataclass(frozen=True)
class TrailingSum:
    """The sum of an integer expression over [time - length, time). `closed` makes the upper bound inclusive."""

    value: Column
    length: timedelta = VELOCITY_WINDOW
    closed: bool = False

    def __post_init__(self) -> None:
        if self.length <= timedelta(0):
            raise ValueError("a trailing window needs a positive length")


def trailing_sums(
    df: DataFrame,
    sums: Mapping[str, TrailingSum],
    *,
    key: str = "card_id",
    time: Column | str = "ts",
    tie: str | None = "txn_id",
    row_count: str | None = None,
) -> DataFrame:
    """Add the named trailing sums for each key, using a single shuffle.

    `row_count` names an optional extra column that counts the key's preceding rows, ordered by time and then
    `tie`. The tiebreaker also allows many rows with the same timestamp to be spread across tasks.
    """
    window_micros = {
        name: duration_to_micros(spec.length) for name, spec in sums.items()
    }
    delay = col("_delay")
    is_original = delay == 0
    delays = array(
        *(lit(micros).cast("long") for micros in sorted({0, *window_micros.values()}))
    )

    def with_expiry_events(source_df: DataFrame) -> DataFrame:
        exploded_df = source_df.withColumn("_at", to_micros(time)).withColumn(
            "_delay", explode(delays)
        )
        return exploded_df.withColumn("_at", col("_at") + delay)

    ordering = BlockedWindow.plan(df, [key], "_at", tie, derive=with_expiry_events)

    def sum_expired(name: str) -> Column:
        expired_frame = ordering.window.rangeBetween(
            Window.unboundedPreceding, -window_micros[name] - 1
        )
        return coalesce(
            when(~ordering.is_split, F.sum(f"_entered_{name}").over(expired_frame)),
            lit(0),
        )

    events_df = ordering.running(
        with_expiry_events(df).filter(is_original | ordering.is_split),
        preceding={row_count: is_original.cast("int")} if row_count else None,
        earlier={
            f"_entered_{name}": when(is_original, spec.value).when(
                delay == window_micros[name], -spec.value
            )
            for name, spec in sums.items()
        },
        tied={
            f"_tied_{name}": when(is_original, spec.value)
            for name, spec in sums.items()
            if spec.closed
        },
        in_block={f"_expired_{name}": sum_expired(name) for name in sums},
    )

    def sum_in_window(name: str, spec: TrailingSum) -> Column:
        prior_sum = col(f"_entered_{name}") - col(f"_expired_{name}")
        return prior_sum + col(f"_tied_{name}") if spec.closed else prior_sum

    result_df = events_df.withColumns(
        {name: sum_in_window(name, spec) for name, spec in sums.items()}
    )
    output_cols = dict.fromkeys(
        [*df.columns, *sums, *([row_count] if row_count else [])]
    )
    return result_df.filter(is_original).select(*output_cols)


def velocity_terms(
    money: MoneyEncoding, amount_col: str, name: str
) -> dict[str, Column]:
    """Return the integer terms that a payment contributes to `spend_<name>` and `count_<name>`."""
    return {
        **money.split(amount_col, f"spend_{name}"),
        f"count_{name}": finite(amount_col).isNotNull().cast("int"),
    }


def with_velocity(
    df: DataFrame,
    windows: Mapping[str, timedelta] | None = None,
    *,
    key: str = "card_id",
    time: Column | str = "ts",
    amount_col: str = "amount",
    tie: str | None = "txn_id",
    closed: Collection[str] = (),
    row_count: str | None = None,
    also: Mapping[str, TrailingSum] | None = None,
) -> DataFrame:
    """Add `spend_<name>` and `count_<name>` over each key's finite amounts for each named window.

    The default is a single 24-hour window named "prior". The lower bound is inclusive. The current row
    and rows with the same timestamp are excluded, except in the windows listed in `closed`.
    `row_count` and the additional sums in `also` are computed in the same shuffle; see `trailing_sums`.
    """
    windows, money = windows or {"prior": VELOCITY_WINDOW}, MoneyEncoding.sized_for(
        df, amount_col
    )
    sums = {
        column: TrailingSum(term, length, name in closed)
        for name, length in windows.items()
        for column, term in velocity_terms(money, amount_col, name).items()
    }
    sums_df = trailing_sums(
        df, {**sums, **(also or {})}, key=key, time=time, tie=tie, row_count=row_count
    )
    spend_df = sums_df.withColumns(
        {f"spend_{name}": money.joined(f"spend_{name}") for name in windows}
    )
    velocity_cols = [
        f"{measure}_{name}" for name in windows for measure in ("spend", "count")
    ]
    return spend_df.select(
        *(
            column
            for column in sums_df.columns
            if column not in {*sums, *velocity_cols}
        ),
        *velocity_cols,
    )
