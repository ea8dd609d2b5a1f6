"""Interleave sources so that every prefix of the mixture matches the target weights. SQL functions only.

This is proportionate-fair scheduling. Each source is shuffled and split into equal-sized blocks, and
the mixture is a sequence of slots with one block each. Block `k` (0-based) of a source with weight `w` is
released at slot `floor(k / w)` and due before slot `ceil((k + 1) / w)`. Each slot takes the released
block with the earliest deadline. This never misses a deadline, so after any `t` slots a source's block
count differs from `w * t` by less than one.

Each weight is an integer quota divided by the sum of all quotas, so release times and deadlines use
integer arithmetic and rounding errors do not accumulate.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillwatch.functions.chance import shuffle_key
from tillwatch.functions.numbers import nested_lit
from tillwatch.llm.frames import (
    select_fields,
    row_salt,
    unique_column_name,
    with_derived_columns,
)
from tillwatch.llm.scheduling import assign_slots
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.sources.workspace import materialise

# Digits of a decimal(38, 0) reserved for quotas. The rest are left for block numbers.
QUOTA_DIGITS = 26

# Offsets are computed per bucket of a source's shuffled order, one task each. These limits bound the bucket count.
MAX_RANGE_BUCKETS = 2**17
MIN_RANGE_BUCKET_ROWS = 64

# Duplicate ids share a bucket, causing skew. A bucket above this row count, and far above its target size, is salted.
CROWDED_STRETCH_ROWS = 100_000

_BLOCKS_PER_RUN = 4096
_NULL_KEY = "null"
_OUTPUT_COLUMNS = (
    "epoch",
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


@dataclass(frozen=True)
class WeightTable:
    """A materialised table of `size`, `weight` and `quota` per `source`, including null, for any number of sources."""

    rows: DataFrame

    @property
    def named(self) -> dict[str | None, float]:
        """Collect the weights by source to the driver for inspection. Mixing only reads the table."""
        return dict(self.rows.select("source", "weight").collect())

    def quotas(self, spark: SparkSession) -> DataFrame:
        """Return the `quota` of each `source`."""
        return self.rows.select("source", "quota")


@dataclass(frozen=True)
class SourceWeights:
    """Target weights by source, on any scale. Unlisted and null sources are pooled into one with weight `others`."""

    named: Mapping[str, float]
    others: float = 0.0

    def __post_init__(self) -> None:
        values = [*self.named.values(), self.others]
        if not (all(0 <= value < math.inf for value in values) and any(values)):
            raise ValueError(
                "weights must be finite and not negative, and one must be positive"
            )

    @staticmethod
    def tempered(
        docs: DataFrame,
        exponent: float = 0.5,
        max_boost: float = 1.25,
        size: Column | None = None,
    ) -> WeightTable:
        """Compute weights proportional to source size raised to `exponent`, so that no source dominates.

        Each weight is capped at `max_boost` times the source's share of the corpus, so a tiny source can't
        end the mixture early: about `1 / max_boost` of the corpus or more is selected. Every source gets
        its own weight regardless of size, including the null source.
        """
        by_source = docs.groupBy(col("source").cast("string").alias("source"))
        sources = materialise(by_source.agg(F.sum(_size(size)).alias("size")))
        # Equal-sized sources share a weight, and a corpus of size n has fewer than sqrt(2 * n) distinct sizes.
        size_counts = sorted(
            sources.groupBy("size").count().collect(), reverse=exponent >= 1
        )
        total_size = sum(source_size * n for source_size, n in size_counts)
        suffix_sums = list(
            accumulate(
                n * source_size**exponent for source_size, n in reversed(size_counts)
            )
        )
        remaining_share, shares = 1.0, {}
        for source_size, n in size_counts:
            shares[source_size] = min(
                remaining_share * source_size**exponent / suffix_sums.pop(),
                max_boost * source_size / total_size,
            )
            remaining_share -= n * shares[source_size]
        quotas = zip(shares, _to_integer_weights(shares.values()), strict=True)
        rows = [
            {"size": source_size, "weight": shares[source_size], "quota": quota}
            for source_size, quota in quotas
        ]
        by_size = _create_literal_df(
            docs.sparkSession, rows, "size bigint, weight double, quota decimal(38, 0)"
        )
        return WeightTable(materialise(sources.join(broadcast(by_size), "size")))

    def quotas(self, spark: SparkSession) -> DataFrame:
        """Return the `quota` of each named `source`, plus a null-source row with the quota for `others`."""
        quotas = _to_integer_weights([*self.named.values(), self.others])
        rows = [
            {"source": name, "quota": quota}
            for name, quota in zip([*self.named, None], quotas, strict=True)
        ]
        return _create_literal_df(spark, rows, "source string, quota decimal(38, 0)")


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights | WeightTable,
    size: Column | None = None,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a weighted mixture of the sources. No rows are dropped.

    Weights and `block_size` are measured in documents, or in `size` if given (e.g. a token count column),
    in which case a document belongs to the block it starts in. The output has one row per document and
    `epoch`, with the source's `weight`, the `block` and its `release`, `deadline` and `slot`, and `position`,
    the cumulative size of the mixture before the document. The mixture ends at the first slot whose source
    has run out of blocks; documents before that slot are `selected`. Sort them by `position` to read the
    mixture. Remaining blocks get later slots by the same rule, with gaps where no block is released.

    A weighted source with no documents is ignored and the other weights are renormalised. Documents from
    a source with no weight are not selected and have no slot. Deadline ties are broken by source name,
    ascending. A size that is null or below 1 is treated as 1. Rows with the same id, including null, are
    adjacent within their source, in unspecified order. Raises `ValueError` if a weight is so small that its
    positions would overflow 64 bits.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    size = _size(size)
    sources = _map_sources_to_streams(docs, weights.quotas(docs.sparkSession), size)
    streams = sources.filter("quota > 0").select("stream", "quota", "size").distinct()
    schedule = _schedule_blocks(streams, block_size, epochs)
    n_slots = schedule.filter("is_missing").agg(F.min("slot")).first()[0] or 0

    key_col, stats_col, offset_col, epoch_col, schedule_col = (
        unique_column_name(docs, prefix)
        for prefix in ("key", "own", "before", "epoch", "turn")
    )
    lookup = sources.select(
        col("key").alias(key_col), struct("stream", "rows", "size").alias(stats_col)
    )
    with_stats = (
        docs.withColumn(key_col, _source_key())
        .join(broadcast_if_small(lookup), key_col, "left")
        .drop(key_col)
    )
    stream = col(stats_col)["stream"]
    draw = shuffle_key("mixture", seed, "doc_id")
    with_offsets = _with_cumulative_size(
        with_stats, offset_col, stream, size, col(stats_col)["rows"], docs.count(), draw
    )
    with_epochs = with_offsets.withColumn(
        epoch_col, explode(sequence(lit(0), lit(epochs - 1)))
    )

    offset = col(offset_col) + col(epoch_col) * col(stats_col)["size"]
    block = _floor_div(offset, lit(block_size))
    slot = col(schedule_col)["slot"]
    block_slots = schedule.select(
        struct("stream", "block").alias(key_col),
        struct("weight", "release", "deadline", "slot").alias(schedule_col),
    )
    scheduled = with_epochs.withColumn(
        key_col, struct(stream.alias("stream"), block.alias("block"))
    ).join(block_slots, key_col, "left")
    values = (
        col(epoch_col),
        coalesce(col(schedule_col)["weight"], lit(0.0)),
        block,
        col(schedule_col)["release"],
        col(schedule_col)["deadline"],
        slot,
        slot * block_size + offset % block_size,
        coalesce(slot < n_slots, lit(False)),
    )
    output = struct(
        *(
            value.alias(name)
            for name, value in zip(_OUTPUT_COLUMNS, values, strict=True)
        )
    )
    return with_derived_columns(
        scheduled, output, select_fields(*_OUTPUT_COLUMNS)
    ).drop(key_col, stats_col, offset_col, epoch_col, schedule_col)


def _map_sources_to_streams(
    docs: DataFrame, quotas: DataFrame, size: Column
) -> DataFrame:
    """Map each source `key` to its `stream` and the stream's `quota`, `rows` and `size`.

    Unlisted sources are pooled into the null source's stream.
    """
    stream_quotas = quotas.select(_source_key().alias("stream"), "quota")
    source_stats = docs.groupBy(_source_key().alias("key")).agg(
        count("*").alias("rows"), F.sum(size).alias("size")
    )
    sources = materialise(
        source_stats.join(stream_quotas, col("key") == col("stream"), "left")
    )
    is_other = coalesce("stream", lit(_NULL_KEY)) == _NULL_KEY
    other_sources = (
        sources.filter(is_other)
        .drop("quota")
        .unionByName(stream_quotas.filter(is_other), allowMissingColumns=True)
    )
    other_totals = (
        other_sources.agg(
            *(F.sum(name).alias(name) for name in ("quota", "rows", "size"))
        )
        .first()
        .asDict()
    )
    pooled = {
        name: lit(value)
        for name, value in (other_totals | {"stream": _NULL_KEY}).items()
    }
    return sources.withColumns(
        {
            name: when(is_other, value).otherwise(col(name))
            for name, value in pooled.items()
        }
    )


def _schedule_blocks(streams: DataFrame, block_size: int, epochs: int) -> DataFrame:
    """Assign a slot to every block, and to a sentinel block past the end of each stream, flagged `is_missing`."""
    n_blocks = _ceil_div(epochs * col("size"), lit(block_size))
    block = col("block")
    quota = col("quota")
    total_quota, max_blocks_per_quota = streams.agg(
        F.sum(quota), F.max((n_blocks + 1) / quota.cast("double"))
    ).first()
    if total_quota and float(total_quota) * max_blocks_per_quota * block_size >= 2**62:
        raise ValueError(
            "a weight is too small for its source's positions to fit in 64 bits"
        )
    total_quota = lit(total_quota).cast("decimal(38, 0)")
    # Repartition runs of blocks before exploding them, so that no single task expands a whole source.
    runs = streams.withColumn(
        "first", explode(sequence(lit(0), n_blocks, lit(_BLOCKS_PER_RUN)))
    )
    runs = runs.repartition(
        streams.sparkSession.sparkContext.defaultParallelism, "stream", "first"
    )
    block_numbers = sequence(
        col("first"), least(col("first") + _BLOCKS_PER_RUN - 1, n_blocks)
    )
    blocks = runs.withColumn("block", explode(block_numbers)).select(
        "stream",
        "block",
        (quota.cast("double") / total_quota.cast("double")).alias("weight"),
        _floor_div(block * total_quota, quota).alias("release"),
        _ceil_div((block + 1) * total_quota, quota).alias("deadline"),
        (block == n_blocks).alias("is_missing"),
    )
    return assign_slots(materialise(blocks), "stream")


def _with_cumulative_size(
    docs: DataFrame,
    output_col: str,
    stream: Column,
    size: Column,
    stream_rows: Column,
    n_rows: int,
    draw: Column,
) -> DataFrame:
    """Add the total size of the preceding rows in each row's stream, ordered by bucket and then by `draw`."""
    bucket_rows = max(MIN_RANGE_BUCKET_ROWS, n_rows // MAX_RANGE_BUCKETS + 1)
    bucket_col, size_col, start_col, n_salts_col = (
        unique_column_name(docs, prefix)
        for prefix in ("stretch", "size", "start", "pieces")
    )
    bucket_index = pmod(draw, _floor_div(stream_rows, lit(bucket_rows)) + 1)
    bucket_key = struct(
        stream.alias("stream"),
        bucket_index.alias("place"),
        lit(0).cast("long").alias("piece"),
    )
    bucketed = docs.withColumns({bucket_col: bucket_key, size_col: size})

    def aggregate_buckets(df: DataFrame) -> DataFrame:
        return materialise(
            df.groupBy(bucket_col).agg(
                F.sum(size_col).alias(start_col), count("*").alias("rows")
            )
        )

    totals = aggregate_buckets(bucketed)
    skew_threshold = max(CROWDED_STRETCH_ROWS, 4 * bucket_rows)
    n_salts = _floor_div(col("rows"), lit(skew_threshold)) + 1
    skewed = totals.filter(col("rows") > skew_threshold).select(
        bucket_col, n_salts.alias(n_salts_col)
    )
    if not skewed.isEmpty():
        salted_key = col(bucket_col).withField(
            "piece", pmod(row_salt(), coalesce(n_salts_col, lit(1)))
        )
        bucketed = materialise(
            bucketed.join(broadcast(skewed), bucket_col, "left")
            .withColumn(bucket_col, salted_key)
            .drop(n_salts_col)
        )
        totals = aggregate_buckets(bucketed)

    def sum_preceding(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    stream_window = Window.partitionBy(col(bucket_col)["stream"]).orderBy(bucket_col)
    bucket_starts = totals.select(
        bucket_col, sum_preceding(col(start_col), stream_window).alias(start_col)
    )
    local_offsets = bucketed.withColumn(
        output_col,
        sum_preceding(
            col(size_col), Window.partitionBy(bucket_col).orderBy(draw, size_col)
        ),
    ).drop(size_col)
    return (
        local_offsets.join(bucket_starts, bucket_col)
        .withColumn(output_col, col(output_col) + col(start_col))
        .drop(bucket_col, start_col)
    )


def _to_integer_weights(weights: Iterable[float]) -> list[int]:
    """Scale weights to integers in the same ratios, rounding up if that needs more than `QUOTA_DIGITS` digits."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    scale = min(math.lcm(*(share.denominator for share in shares)), 10**QUOTA_DIGITS)
    return [math.ceil(share * scale) for share in shares]


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        inline(nested_lit(rows, f"array<struct<{schema}>>"))
    )


def _source_key() -> Column:
    """Build a non-null join key for the source. It sorts by source name, with the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit(_NULL_KEY))


def _size(size: Column | None) -> Column:
    return (lit(1) if size is None else greatest(size, lit(1))).cast("long")


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
