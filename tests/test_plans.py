"""Test that query plans scale: scans are pruned, with no single-partition sorts or Cartesian products."""

import re

import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from tests.support import assert_same_rows
from tillwatch.functions.clock import from_micros
from tillwatch.operators.features import engineer
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import score_curve
from tillwatch.operators.splits import (
    TemporalSplit,
    indexed_split,
    shuffle_within_class,
)
from tillwatch.plans import datasets, drift, evaluation, features, releases, serving
from tillwatch.plans.inputs import FEATURE_TABLE_SETTING, split_features
from tillwatch.sources.store import Table
from tillwatch.sources.transactions import read_ledger

N_ROWS, N_TASKS = 60_000, 16

LAZY_JOBS = [
    features.sql_feature_table,
    features.card_file_features,
    features.velocity_windows,
    features.rule_signal,
    features.late_arrival_skew,
    datasets.temporal_split,
    datasets.stratified_folds,
    evaluation.core_metrics,
    evaluation.cost_curve,
    releases.label_delay_curve,
    releases.promotion_gate,
    releases.shadow_comparison,
    drift.score_histogram_drift,
    serving.validate_requests,
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_single_partition_sort_cross_join_or_python_udf(
    spark, tiny_dir, plan_of, job
):
    plan = plan_of(job(spark, tiny_dir))
    assert not re.search(
        r"Sort \[.*\n.*Exchange SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython",
        plan,
    )


def test_temporal_split_allows_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, plan_of
):
    txns = read_ledger(spark, tiny_dir)
    plan = plan_of(TemporalSplit.of(txns).train(txns).select("is_fraud"), "formatted")
    assert re.search(r"PushedFilters: .*LessThan\(ts", plan)
    assert not any(token in plan for token in ("amount", "card_id", "Exchange"))


def test_day_filter_prunes_feature_table_partitions(spark, tiny_dir, out_dir, plan_of):
    features.point_in_time_features(spark, tiny_dir, out_dir)
    day_df = (
        Table(spark, f"{out_dir}/features", key=["txn_id"])
        .read()
        .where("day = DATE '2026-02-01'")
    )
    assert re.search(r"PartitionFilters: .*= 2026-02-01", plan_of(day_df, "formatted"))


def feature_sql(txns):
    txns.createOrReplaceTempView("txns")
    return txns.sparkSession.sql(features.FEATURE_TABLE_SQL)


def test_feature_sql_matches_dataframe_api_for_hot_cards_with_tied_timestamps(spark):
    txns = spark.range(9000).selectExpr(
        "xxhash64(id) AS txn_id",
        "least(id % 7, 2) + id DIV 8000 AS card_id",
        "id / 100 AS amount",
        "0 AS is_fraud",
    )
    hours = pmod(xxhash64("txn_id"), lit(100)) - 30
    txns = txns.withColumn("ts", from_micros(hours * 3600 * 10**6 + col("txn_id") % 2))
    actual_df = feature_sql(txns).selectExpr(
        "txn_id", "spend_prior_24h", "count_prior_24h", "txns_prior_lifetime"
    )
    expected_df = engineer(txns).select(
        "txn_id", "spend_prior", "count_prior", "txns_prior_lifetime"
    )
    assert_same_rows(actual_df.toDF(*expected_df.columns), expected_df)


def test_jobs_read_stored_feature_table_when_set_in_session_config(
    spark, tiny_dir, out_dir
):
    features.point_in_time_features(spark, tiny_dir, out_dir)
    session = spark.newSession()
    session.conf.set(FEATURE_TABLE_SETTING, f"{out_dir}/features")
    assert all(
        out_dir in path for path in split_features(session, tiny_dir)[0].inputFiles()
    )
    assert_same_rows(
        drift.psi_by_feature(session, tiny_dir), drift.psi_by_feature(spark, tiny_dir)
    )


SINGLE_KEY_CASES = {
    "features": engineer,
    "features of one instant": lambda txns: engineer(
        txns.withColumn("ts", from_micros(col("card_id")))
    ),
    "feature SQL": feature_sql,
    "feature SQL of one instant": lambda txns: feature_sql(
        txns.withColumn("ts", from_micros(col("card_id")))
    ),
    "split": indexed_split,
    "folds": shuffle_within_class,
    "score curve": lambda txns: score_curve(
        txns.selectExpr("is_fraud AS label", "amount AS score")
    ),
    "join": lambda txns: lookup_join(
        txns, txns.groupBy("card_id").count(), ["card_id"], "txn_id", "left"
    ),
}


@pytest.mark.parametrize("operator", SINGLE_KEY_CASES)
def test_skewed_key_is_spread_across_partitions(spark, operator):
    session = spark.newSession()
    settings = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": N_TASKS,
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    txns = session.range(0, N_ROWS, numPartitions=2).selectExpr(
        "id AS txn_id",
        "if(id < 100, id, 7) AS card_id",
        "id / 100 AS amount",
        "int(id < 100) AS is_fraud",
    )
    result_df = SINGLE_KEY_CASES[operator](
        txns.withColumn("ts", from_micros(col("txn_id") * 10**7))
    )
    partition_sizes = (
        result_df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == N_ROWS and partition_sizes.max() < N_ROWS / 3
