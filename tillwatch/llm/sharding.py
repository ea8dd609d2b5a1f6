"""Assign documents to shards that are balanced by bytes, tokens and rows simultaneously.

This is vector bin packing with the dot-product heuristic: in descending size order, each group goes to the
bin whose remaining capacity has the highest dot product with the group's demand. The heuristic is sequential,
so it is applied hierarchically. Each task packs one partition of the groups (a lane) into intermediate bins
(parcels). These are packed recursively into larger parcels until a bounded number remains, and only the
totals of the final parcels are packed into shards.

The heuristic can only balance items that differ. Each parcel therefore holds items with the same dominant
dimension, and parcel capacities vary so that the smallest parcels can fill the remaining gaps.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillwatch.llm.frames import row_salt, unique_column_name, text_or_empty
from tillwatch.llm.words import word_count
from tillwatch.sources.workspace import materialise

RECORD_OVERHEAD_BYTES = 16
SIZE_DIMENSIONS = ("bytes", "tokens", "rows")

# Each task fills PARCELS_PER_LANE parcels. Each level has at most FAN_IN items per parcel.
PARCELS_PER_LANE = 128
FAN_IN = 256

# The final level has max(FINAL_PARCELS, FINAL_PARCELS_PER_SHARD * n_shards) parcels.
FINAL_PARCELS = 2**15
FINAL_PARCELS_PER_SHARD = 32

# Approximate maximum rows per part. A group's rows are numbered within parts.
PART_ROWS = 100_000


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a fixed header."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
    last_parcels: int = FINAL_PARCELS,
) -> DataFrame:
    """Add each document's zero-based `shard` and its zero-based, contiguous `slot` within that shard.

    Documents with the same `group` (default: the text) share a shard. A group is split only if it has
    more bytes than a whole shard. `tokens` is a document's token count (default: its word count). Bytes
    take priority when the three dimensions can't all be balanced.

    Groups are split into parts by id, so the result doesn't depend on partitioning. The exception is a row
    with enough duplicates to overflow a shard or a task: the table is then materialised and salted by position.

    Null text is treated as empty, a null group as one more group, and null tokens as 0. Ties go to the
    lowest shard. Every row gets a unique slot; the order of rows with the same group and id (including
    null) is unspecified. With fewer groups than shards, some shards may be empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_parts = max(16 * n_shards, docs.count() // PART_ROWS)
    group_key = coalesce(
        (text_or_empty() if group is None else group).cast("string"), lit("")
    )
    part_key = struct(
        unhex(sha2(group_key, 256)).substr(1, 16).alias("group"),
        pmod(xxhash64("doc_id"), lit(n_parts)).alias("number"),
    )
    tokens = (
        word_count(text_or_empty())
        if tokens is None
        else greatest(tokens.cast("long"), lit(0))
    )
    key_col, tokens_col, start_col = (
        unique_column_name(docs, prefix) for prefix in ("part", "tokens", "start")
    )
    keyed_df = docs.withColumns({key_col: part_key, tokens_col: tokens})
    parts_df, n_items, totals = _compute_part_sizes(keyed_df, key_col, tokens_col)
    exceeds_shard_size = (col("rows") > 1) & (col("bytes") * n_shards > totals[0])
    if not parts_df.filter(
        exceeds_shard_size | (col("rows") > 2 * PART_ROWS)
    ).isEmpty():
        keyed_df = materialise(
            keyed_df.withColumn(
                key_col,
                col(key_col).withField("number", pmod(row_salt(), lit(n_parts))),
            )
        )
        parts_df, n_items, totals = _compute_part_sizes(keyed_df, key_col, tokens_col)

    running_window = Window.partitionBy("part.group").orderBy("part.number")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fits_in_shard = F.sum("bytes").over(group_window) * n_shards <= totals[0]
    parts_df = parts_df.withColumns(
        {
            "item": when(fits_in_shard, xxhash64("part.group")).otherwise(
                xxhash64("part")
            ),
            "offset": when(
                fits_in_shard, F.sum("rows").over(running_window) - col("rows")
            ).otherwise(0),
        }
    )
    items = parts_df.groupBy("item").agg(*_size_aggregates())
    last_parcels = max(last_parcels, FINAL_PARCELS_PER_SHARD * n_shards)
    assignments_df = parts_df.join(
        _place(items, n_items, np.maximum(totals, 1), n_shards, last_parcels), "item"
    )

    part_start = struct("shard", (col("slot") + col("offset")).alias("slot"))
    joined_df = keyed_df.drop(tokens_col).join(
        assignments_df.select(col("part").alias(key_col), part_start.alias(start_col)),
        key_col,
    )
    row_offset = row_number().over(Window.partitionBy(key_col).orderBy("doc_id")) - 1
    return joined_df.withColumns(
        {"shard": col(start_col)["shard"], "slot": col(start_col)["slot"] + row_offset}
    ).drop(key_col, start_col)


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory, with one file per shard, sorted by slot."""
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, mode="errorifexists")
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)


def pack_bins(
    sizes: np.ndarray, scale: np.ndarray, capacities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its row offset within that bin.

    `sizes` has one column for each of the `SIZE_DIMENSIONS`, normalised by `scale`. The bin `capacities`
    are relative and are scaled so that together they exactly hold the items. Bins with too few free bytes
    for an item are skipped; if it fits in none, it goes to the bin with the most free bytes.
    """
    demands = sizes / scale
    remaining_capacity = np.outer(capacities / capacities.sum(), demands.sum(axis=0))
    free_bytes = remaining_capacity[:, 0]
    row_counts = [0] * len(capacities)
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    for item in np.argsort(-demands.sum(axis=1), kind="stable").tolist():
        demand = demands[item]
        fits = free_bytes >= demand[0]
        best_bin = np.where(fits, remaining_capacity @ demand, -np.inf).argmax()
        if not fits[best_bin]:
            best_bin = free_bytes.argmax()
        remaining_capacity[best_bin] -= demand
        bins[item], offsets[item] = best_bin, row_counts[best_bin]
        row_counts[best_bin] += sizes[item, -1]
    return bins, offsets


def _compute_part_sizes(
    keyed_df: DataFrame, key: str, n_tokens: str
) -> tuple[DataFrame, int, list[int]]:
    """Return the materialised sizes of each `part`, the number of parts and the total for each dimension."""
    sizes_df = keyed_df.select(key, record_size(), n_tokens, lit(1)).toDF(
        "part", *SIZE_DIMENSIONS
    )
    parts_df = materialise(sizes_df.groupBy("part").agg(*_size_aggregates()))
    n_parts, *totals = (
        total or 0 for total in parts_df.agg(count("*"), *_size_aggregates()).first()
    )
    return parts_df, n_parts, totals


def _place(
    items: DataFrame, n_items: int, scale: np.ndarray, n_shards: int, last_parcels: int
) -> DataFrame:
    """Return the `shard` and starting `slot` of each `item`. `n_items` is an upper bound on the item count."""
    is_final_level = n_items <= FAN_IN * last_parcels
    n_dims = len(SIZE_DIMENSIONS)
    n_lanes = (last_parcels if is_final_level else n_items // FAN_IN) // (
        n_dims * PARCELS_PER_LANE
    ) + 1
    demand = array(
        *(
            col(name) / total
            for name, total in zip(SIZE_DIMENSIONS, scale.tolist(), strict=True)
        )
    )
    dominant_dim = array_position(demand, array_max(demand)) - 1
    grouped_by_lane = items.withColumn(
        "lane", dominant_dim * n_lanes + pmod(xxhash64("item"), lit(n_lanes))
    ).groupBy("lane")
    schema = ", ".join(
        f"{name} bigint" for name in ("item", *SIZE_DIMENSIONS, "parcel", "offset")
    )
    packed_df = materialise(
        grouped_by_lane.applyInArrow(
            lambda lane_table: _pack_lane(lane_table, scale), schema
        )
    )
    parcels_df = packed_df.groupBy(col("parcel").alias("item")).agg(*_size_aggregates())
    if is_final_level:
        assignments_df = broadcast(_pack_shards(parcels_df, scale, n_shards))
    else:
        assignments_df = _place(
            parcels_df,
            n_dims * n_lanes * PARCELS_PER_LANE,
            scale,
            n_shards,
            last_parcels,
        )
    joined_df = packed_df.join(
        assignments_df.withColumnRenamed("item", "parcel"), "parcel"
    )
    return joined_df.select(
        "item", "shard", (col("slot") + col("offset")).alias("slot")
    )


def _pack_lane(lane_table: pa.Table, scale: np.ndarray) -> pa.Table:
    items = lane_table.sort_by("item")
    bins, offsets = pack_bins(
        _size_matrix(items), scale, np.arange(PARCELS_PER_LANE, 0, -1)
    )
    parcel_ids = items["lane"].to_numpy() * PARCELS_PER_LANE + bins
    return (
        items.drop_columns("lane")
        .append_column("parcel", [parcel_ids])
        .append_column("offset", [offsets])
    )


def _pack_shards(parcels_df: DataFrame, scale: np.ndarray, n_shards: int) -> DataFrame:
    parcel_sizes = parcels_df.toArrow().sort_by("item")
    shards, slots = pack_bins(_size_matrix(parcel_sizes), scale, np.ones(n_shards))
    assignments = pa.table(
        {"item": parcel_sizes["item"], "shard": shards.astype(np.int32), "slot": slots}
    )
    return parcels_df.sparkSession.createDataFrame(assignments)


def _size_matrix(items: pa.Table) -> np.ndarray:
    return np.column_stack([items[name].to_numpy() for name in SIZE_DIMENSIONS])


def _size_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in SIZE_DIMENSIONS]
