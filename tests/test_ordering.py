"""Test that running sums, order statistics, salted joins and dominance sums match naive versions and handle skew."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, rank, row_number, xxhash64

from tests.support import assert_same_rows, at, collect_as_pandas
from tillwatch.operators import order_statistics
from tillwatch.operators.blocks import BLOCK, BlockBoundary
from tillwatch.operators.dominance import dominated_sums
from tillwatch.operators.joins import broadcast_if_small, lookup_join
from tillwatch.operators.ordering import BlockedWindow, with_row_index
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.sources.records import create_small_df

N_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key, half of those tie on time, and many keys are null."""
    rng = np.random.default_rng(1)
    keys = rng.choice(["hot"] * 6 + [None] * 2 + ["cold"] * 4, N_ROWS)
    records = [
        (
            f"cold{rng.integers(99)}" if key == "cold" else key,
            50 if rng.random() < 0.5 else int(rng.integers(-200, 200)),
            int(row_id),
            None if rng.random() < 0.1 else int(rng.integers(-9, 99)),
        )
        for key, row_id in zip(keys, rng.permutation(N_ROWS), strict=True)
    ]
    return create_small_df(
        spark, records, "key string, time bigint, id bigint, value bigint"
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("time_type", ["bigint", "double"])
def test_running_sums_match_native_window(skewed, keys, time_type):
    df = skewed.withColumn("time", col("time").cast(time_type))
    value = col("value")
    actual_df = BlockedWindow.plan(df, keys, "time", "id").running(
        df,
        preceding={"a": value},
        earlier={"b": value},
        tied={"c": value},
        total={"d": value},
    )
    key_window = Window.partitionBy(*keys)
    windows = {
        "a": key_window.orderBy("time", "id").rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "b": key_window.orderBy("time").rangeBetween(Window.unboundedPreceding, -1),
        "c": Window.partitionBy(*keys, "time"),
        "d": key_window,
    }
    expected_df = df.withColumns(
        {name: coalesce(F.sum(value).over(w), lit(0)) for name, w in windows.items()}
    )
    assert_same_rows(actual_df.drop(BLOCK), expected_df)


def test_hot_keys_and_ties_are_split_across_blocks(skewed):
    blocked_window = BlockedWindow.plan(skewed, ["key"], "time", "id")
    max_block_size = (
        blocked_window.place(skewed)
        .groupBy("key", BLOCK)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < 4 * N_ROWS / blocked_window.n_blocks


def test_ranks_are_correct_with_many_block_boundaries(skewed):
    key_hash = skewed.select(xxhash64(lit(0))).first()[0]
    blocked_window = BlockedWindow(
        [],
        "id",
        cuts=[BlockBoundary(key_hash, edge, -1) for edge in range(0, N_ROWS, 2)],
    )
    assert (
        blocked_window.running(skewed, preceding={"rank": lit(1)})
        .where("rank = id")
        .count()
        == N_ROWS
    )


@pytest.mark.parametrize(
    "kind, values",
    [
        (
            "bigint",
            [2**62 + step for step in (-2, -1, 0, 0, 0, 0, 1, 1, 1, 1, 2)]
            + [-(2**62), 2**63 - 1],
        ),
        (
            "double",
            [
                -np.inf,
                -np.inf,
                -1e-300,
                -0.0,
                -0.0,
                0.0,
                0.0,
                5e-324,
                1.0,
                np.inf,
                np.inf,
            ],
        ),
        ("string", ["", "a", "a", "a", "a ", "ab", "é", "é", "\U0001f4b3"]),
        (
            "timestamp_ntz",
            [
                datetime.min,
                at(days=-30000),
                datetime.max - timedelta.resolution,
                *[datetime.max] * 3,
            ],
        ),
    ],
    ids=[
        "neighbours that share a double",
        "zeros and infinities",
        "text",
        "the ends of the calendar",
    ],
)
def test_ranks_are_exact_for_edge_case_values(spark, kind, values):
    records = [
        (i % 2, values[i // 2 % len(values)], 2**62 - i * 100) for i in range(N_ROWS)
    ]
    df = create_small_df(spark, records, f"key int, value {kind}, id bigint")
    ranked_df = BlockedWindow.plan(df, ["key"], "value", "id").running(
        df, preceding={"place": lit(1)}, earlier={"rank": lit(1)}
    )
    window = Window.partitionBy("key").orderBy("value")
    native_ranks = {
        "place": row_number().over(window.orderBy("value", "id")),
        "rank": rank().over(window),
    }
    assert_same_rows(
        ranked_df.drop(BLOCK),
        df.withColumns({name: n.cast("long") - 1 for name, n in native_ranks.items()}),
    )


def test_lag_crosses_block_boundaries(skewed):
    lagged_df = BlockedWindow.plan(skewed, ["key"], "time", "id").lag(
        skewed, "id", "previous"
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    assert_same_rows(lagged_df, skewed.withColumn("previous", lag("id").over(window)))


@pytest.mark.parametrize("size", [0, 1, 2])
def test_row_index_handles_empty_and_tiny_inputs(spark, size):
    assert sorted(with_row_index(spark.range(size), "index", "id").collect()) == [
        (i, i) for i in range(size)
    ]


@pytest.mark.parametrize("listed_values", [1, 200_000])
def test_exact_quantiles_match_numpy(spark, monkeypatch, listed_values):
    monkeypatch.setattr(order_statistics, "MAX_LISTED_VALUES", listed_values)
    rng = np.random.default_rng(2)
    columns = {
        "wide": rng.normal(size=500) * 10.0 ** rng.integers(-300, 300, 500),
        "narrow": 1 + rng.integers(0, 50, 500) * 2.0**-52,
        "ties": rng.choice([-1.0, -0.0, 0.0, 0.0, 3.0, np.nan, np.inf], 500),
        "empty": np.full(500, np.nan),
    }
    probabilities = [0, 0.1, 0.5, 0.95, 1]
    actual = exact_quantiles(
        spark.createDataFrame(pd.DataFrame(columns)), list(columns), probabilities
    )
    assert set(actual) == {("wide",), ("narrow",), ("ties",)}
    for (name,), quantiles in actual.items():
        values = columns[name]
        np.testing.assert_allclose(
            quantiles,
            np.quantile(values[np.isfinite(values)], probabilities),
            rtol=1e-12,
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, skewed, how):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("cold3", 2), ("absent", 3)], "key string, extra int"
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], "id", how),
        skewed.join(lookup_df, "key", how),
    )


def test_broadcast_hint_is_skipped_above_row_limit(skewed):
    assert broadcast_if_small(skewed, max_rows=N_ROWS - 1) is skewed
    assert broadcast_if_small(skewed, max_rows=N_ROWS) is not skewed


def test_dominated_sums_match_brute_force(skewed):
    points_df = skewed.fillna({"key": "other", "value": 0}).selectExpr(
        "key",
        "time AS x",
        "if(id % 3 = 0, 0, hash(id) % 300L) AS y",
        "id",
        "id % 5 > 0 AS wanted",
        "value",
    )
    pdf = collect_as_pandas(points_df)
    key, x, y, ids = (pdf[name].to_numpy() for name in ("key", "x", "y", "id"))
    precedes_on_y = (y < y[:, None]) | ((y == y[:, None]) & (ids < ids[:, None]))
    sums = (
        (key == key[:, None]) & (x < x[:, None]) & precedes_on_y
    ) @ pdf.value.to_numpy()
    expected = pd.Series(sums, ids)[pdf.wanted.to_numpy() & (sums != 0)].to_dict()
    assert dict(dominated_sums(points_df, ["value"]).collect()) == expected
