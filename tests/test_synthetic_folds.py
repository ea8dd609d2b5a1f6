"""Tests that a fold's synthetic frauds are materialised once and inherit their base transaction's timestamp."""

from pyspark.sql.functions import lit

from tillwatch.models import learning
from tillwatch.models.learning import SMOTE, PreparedFolds
from tillwatch.models.logistic import LogisticLearner
from tillwatch.sources.workspace import materialise


def test_synthetic_frauds_are_materialised_once_with_base_timestamp(spark, monkeypatch):
    ts_expr = "timestamp_ntz'2026-01-01' + make_dt_interval(0, int(id)) AS ts"
    txns_df = spark.range(400).selectExpr(
        "id AS txn_id", ts_expr, "int(id % 20 = 0) AS is_fraud", "sin(id) AS a"
    )
    materialised_dfs = []
    monkeypatch.setattr(
        learning,
        "materialise",
        lambda df: materialised_dfs.append(df) or materialise(df),
    )
    folds = PreparedFolds.holdout(txns_df, lit(True), ["a"]).sampled_for(
        LogisticLearner(balance=SMOTE)
    )
    assert folds.balancer.counts == [(380, 380)] and len(materialised_dfs) == 1
    assert folds.train.join(
        txns_df, ["txn_id", "ts", "is_fraud"], "left_anti"
    ).isEmpty()
