"""Synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, get, lit, size

from tillwatch.functions.chance import uniform
from tillwatch.operators.blocks import BLOCK_ROWS
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.neighbours import nearest_points
from tillwatch.operators.ordering import with_row_index
from tillwatch.policy import SEED
from tillwatch.sources.records import create_small_df
from tillwatch.sources.workspace import materialise

NEIGHBOURS = 5

_SCHEMA = "sample_no bigint, base_txn_id bigint, neighbour_txn_id bigint, gap double, features array<double>"


def generate_synthetic_frauds(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    k: int = NEIGHBOURS,
    seed: int = SEED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Generate enough synthetic frauds to balance the classes.

    Each sample is interpolated between a real fraud (its base row) and one of its k nearest fraud neighbours.
    Pass training rows only, since a sample derived from a validation row causes data leakage. The columns
    in `keep` are copied from the base row.
    """
    spark = train_df.sparkSession
    label = col("is_fraud")
    n_legitimate, n_fraud = train_df.agg(
        count_if(label == 0), count_if(label == 1)
    ).first()
    n_samples = n_legitimate - n_fraud
    if n_fraud < 2 or n_samples <= 0:
        passthrough_cols = (
            lit(None).cast(train_df.schema[name].dataType).alias(name) for name in keep
        )
        return create_small_df(spark, [], _SCHEMA).select("*", *passthrough_cols)

    frauds_df = train_df.filter(label == 1).select(
        col("txn_id").alias("id"), array(*feature_cols).alias("vector"), *keep
    )
    indexed_df = materialise(with_row_index(frauds_df, "_base", "id"))
    neighbours_excluding_self = F.slice(
        F.filter("nearest", lambda match: match["neighbour_id"] != col("id")), 1, k
    )
    matched_df = lookup_join(
        indexed_df,
        nearest_points(indexed_df.select("id", "vector"), k + 1),
        ["vector"],
        "id",
        "inner",
    )
    base_df = materialise(matched_df.withColumn("nearest", neighbours_excluding_self))

    n_partitions = max(spark.sparkContext.defaultParallelism, n_samples // BLOCK_ROWS)
    sample_ids_df = spark.range(0, n_samples, numPartitions=n_partitions).toDF(
        "sample_no"
    )
    base_rand, neighbour_rand, gap = (
        uniform(salt, seed, "sample_no") for salt in ("base", "neighbour", "gap")
    )
    neighbour = get("nearest", floor(neighbour_rand * size("nearest")).cast("int"))
    samples_df = (
        sample_ids_df.withColumn("_base", floor(base_rand * n_fraud))
        .join(base_df, "_base")
        .withColumns({"gap": gap, "_partner": neighbour})
    )
    interpolation_exprs = (
        f"vector[{i}] + gap * (_partner.neighbour[{i}] - vector[{i}])"
        for i in range(len(feature_cols))
    )
    return samples_df.selectExpr(
        "sample_no",
        "id AS base_txn_id",
        "_partner.neighbour_id AS neighbour_txn_id",
        "gap",
        f"array({', '.join(interpolation_exprs)}) AS features",
        *(f"`{name}`" for name in keep),
    )
