"""Distributed earliest-deadline-first (EDF) scheduling without iterating over slots. SQL functions only.

A block never waits for a lower-priority one. The higher-priority half of the blocks therefore takes exactly
the slots at which one of them is pending, which a running count of releases and slots identifies. The other
half gets the rest. Each half is bisected recursively over its own slots until every block has one slot.

While the halves are too large for one task, each time span is bisected independently. A span only needs each
group's backlog at its start, which is derived by first bisecting all spans as if there were no backlog. The
blocks are thus shuffled and materialised a constant number of times, regardless of their count.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    getbit,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)

from tillwatch.sources.workspace import materialise

# Groups of up to 2 ** GROUP_BITS blocks are bisected within one task. Larger groups are partitioned into time spans.
# For very long schedules both sizes grow with the square root, so (group, span) pairs never outnumber the blocks.
GROUP_BITS = 13
SPAN_ROWS = 2**15


def assign_slots(blocks: DataFrame, tie_break: str) -> DataFrame:
    """Add each block's 0-based `slot`, where every slot takes the released block with the earliest deadline.

    `blocks` must have `release` and `deadline` columns. Deadline ties go to the lower `tie_break` value.
    Slots with no pending block stay empty and add no processing cost.
    """
    n_blocks = blocks.count()
    ranked = materialise(
        _with_global_rank(blocks, n_blocks, "deadline", tie_break).drop("span")
    )
    releases = ranked.select(
        col("release").alias("time"), lit(False).alias("is_slot"), "rank"
    )
    slots = _occupied_slots(ranked, n_blocks).select("time", lit(True), lit(0))
    # Resolve the rank of each slot's block one bit at a time, most significant bit first.
    events = _partition_into_spans(
        releases.union(slots), 2 * n_blocks, "time", "is_slot", "rank"
    ).withColumn("n", lit(1))
    n_bits = max(n_blocks - 1, 0).bit_length()
    n_spans = _span_count(2 * n_blocks)
    group_bits = min(max(GROUP_BITS, n_bits // 2), n_bits)
    if high_bits := range(group_bits, n_bits):
        first_pass = _bisect_slot_ranks(events.repartition(n_spans, "span"), high_bits)
        with_backlog = events.unionByName(
            materialise(_backlog_at_span_start(first_pass, high_bits))
        )
        events = materialise(
            _bisect_slot_ranks(
                with_backlog.repartition(n_spans, "span"), high_bits
            ).filter("time IS NOT NULL")
        )
    events = events.withColumn("span", shiftright("rank", group_bits))
    events = _bisect_slot_ranks(
        events.repartition((n_blocks >> group_bits) + 1, "span"), range(group_bits)
    )
    return materialise(
        ranked.join(
            events.filter("is_slot").selectExpr("rank", "time AS slot"), "rank"
        ).drop("rank")
    )


def _occupied_slots(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Return the `time` of each occupied slot. Uses release (FIFO) order, which fills the same slots as EDF."""
    queue = _with_global_rank(
        blocks.select("release", col("rank").alias("urgency")),
        n_blocks,
        "release",
        "urgency",
    )
    n_idle = F.max(col("release") - col("rank"))
    spans = queue.groupBy("span").agg(n_idle.alias("idle"))
    prior_idle = spans.select(
        "span", F.max("idle").over(_before(Window.orderBy("span"))).alias("idle")
    )
    idle = greatest("idle", n_idle.over(Window.partitionBy("span").orderBy("rank")))
    return queue.join(prior_idle, "span").select((col("rank") + idle).alias("time"))


def _bisect_slot_ranks(events: DataFrame, bits: range) -> DataFrame:
    """Resolve the given bits of each slot's rank within each span. A release event represents `n` blocks.

    The balance is the running count of the higher-priority half's releases minus the slots. The lower-priority
    half gets each slot at which the balance reaches a new minimum.
    """
    time_window = Window.partitionBy("span", "group").orderBy("time", "is_slot", "rank")
    balance = F.sum("step").over(time_window.rowsBetween(Window.unboundedPreceding, 0))
    is_new_min = col("balance") < least(
        lit(0), F.min("balance").over(_before(time_window))
    )
    for bit in reversed(bits):
        step = when(col("is_slot"), -1).otherwise(
            col("n") * (1 - getbit("rank", lit(bit)))
        )
        with_steps = events.withColumns(
            {"group": shiftright("rank", bit + 1), "step": step}
        )
        rank = col("rank") + shiftleft(is_new_min.cast("long"), bit)
        events = with_steps.withColumn("balance", balance).select(
            "span", "time", "is_slot", "n", rank.alias("rank")
        )
    return events


def _backlog_at_span_start(first_pass: DataFrame, bits: range) -> DataFrame:
    """Return each group's backlog `n` at the start of each span, as a release event whose null time sorts first.

    `first_pass` was bisected assuming no backlog. For a group combined with all higher-priority groups, the
    number of slots they left to other groups in that pass is the magnitude of their minimum balance in the span.
    """
    grouped = first_pass.select(
        "span", shiftright("rank", bits.start).alias("group"), "is_slot"
    )
    all_groups = explode(sequence(lit(0), lit(2 ** len(bits) - 1)))
    counts = grouped.groupBy("span", "group").agg(
        count_if(~col("is_slot")).alias("releases"), count_if("is_slot").alias("slots")
    )
    counts = materialise(counts)
    zeros = counts.select("span").distinct().select("span", all_groups, lit(0), lit(0))
    dense_counts = (
        counts.union(zeros)
        .groupBy("span", "group")
        .agg(*(F.sum(name).alias(name) for name in ("releases", "slots")))
    )

    span_window = Window.partitionBy("span")
    prior_spans = _before(Window.partitionBy("group").orderBy("span"))
    priority_window = span_window.orderBy("group")
    n_slots = F.sum("slots").over(span_window)
    end_balance, min_balance = (
        F.sum(name).over(priority_window) - n_slots for name in ("releases", "slots")
    )
    spans = dense_counts.select(
        "span", "group", end_balance.alias("total"), min_balance.alias("low")
    )
    spans = spans.withColumn(
        "start", coalesce(F.sum("total").over(prior_spans), lit(0))
    )
    backlog = col("start") - least(
        lit(0), F.min(col("start") + col("low")).over(prior_spans)
    )
    releases = spans.withColumn("waiting", backlog).select(
        "span",
        lit(None).cast("long").alias("time"),
        lit(False).alias("is_slot"),
        (col("waiting") - lag("waiting", default=0).over(priority_window)).alias("n"),
        shiftleft("group", bits.start).alias("rank"),
    )
    return releases.filter("n > 0")


def _with_global_rank(rows: DataFrame, n_rows: int, *order_cols: str) -> DataFrame:
    """Add each row's `span` and its 0-based global `rank`, ordered by `order_cols`."""
    partitioned = _partition_into_spans(rows, n_rows, *order_cols)
    offset = coalesce(F.sum("count").over(_before(Window.orderBy("span"))), lit(0))
    span_offsets = (
        partitioned.groupBy("span").count().select("span", offset.alias("rank"))
    )
    local_rank = row_number().over(Window.partitionBy("span").orderBy(*order_cols)) - 1
    return partitioned.join(span_offsets, "span").withColumn(
        "rank", col("rank") + local_rank
    )


def _partition_into_spans(rows: DataFrame, n_rows: int, *order_cols: str) -> DataFrame:
    """Range-partition rows into numbered spans of similar size. Materialised because Spark samples the range bounds."""
    partitioned = rows.repartitionByRange(_span_count(n_rows), *order_cols)
    return materialise(partitioned.withColumn("span", spark_partition_id()))


def _span_count(n_rows: int) -> int:
    return n_rows // max(SPAN_ROWS, math.isqrt(n_rows)) + 1


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
