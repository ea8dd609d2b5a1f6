"""Join, deduplication and union helpers that are robust to key skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, struct

from tillwatch.operators.blocks import BlockPartitioner

BROADCAST_ROWS = 10_000


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if a narrow DataFrame has at most `max_rows` rows; otherwise let Spark plan the join.

    Triggers a count.
    """
    return broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table of any size with one row per join key. `how` must be an inner or left join type.

    Only keys that are skewed in `rows` are salted, each in proportion to its size: the salt is a hash of the
    `spread_by` column, and the lookup rows are replicated for each salt value. If `rows` is expensive to
    compute, pass a stored table with the same keys as `like` to detect skew from that instead.
    """
    partitioner = BlockPartitioner.plan(rows if like is None else like, keys, spread_by)
    salted_df = partitioner.with_block_count(rows, "_salt").withColumn(
        "_salt", pmod(F.hash(spread_by), "_salt")
    )
    key_casts = {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    all_salts = explode(sequence(lit(0), col("_salt") - 1))
    salted_lookup = partitioner.with_block_count(
        lookup.withColumns(key_casts), "_salt"
    ).withColumn("_salt", all_salts)
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values. Reduces map-side before the shuffle."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(rows.columns)


def union_with_tag(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames by name, prepending a `tag_col` column that holds each one's key in `dfs`."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(tag).alias(tag_col), "*") for tag, df in dfs.items()),
    )
