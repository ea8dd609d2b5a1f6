"""Test the learners on small synthetic datasets, against NumPy and against each other."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, expr

from tests import by_hand
from tests.awkward_tables import SAVED_MODEL
from tests.support import assert_same_rows, collect_as_pandas, create_table_df
from tillwatch.functions.clock import from_micros
from tillwatch.models import bayesian, logistic
from tillwatch.models.artefact import FraudModel, MissingModelError, load_deployed_model
from tillwatch.models.bayesian import logistic_posterior
from tillwatch.models.boosting import BoostedTrees
from tillwatch.models.learning import PreparedFolds
from tillwatch.models.logistic import LogisticLearner
from tillwatch.models.network import LEAKY_RELU_SLOPE, TrainingConfig, Network
from tillwatch.models.neural import NeuralNet
from tillwatch.models.preprocessing import Preprocessor
from tillwatch.operators.balancing import MissingClassError
from tillwatch.operators.splits import Folds, walk_forward
from tillwatch.policy import FEATURES
from tillwatch.sources.records import create_small_df
from tillwatch.sources.workspace import materialise

N_TRAIN = 1500
SMALL_BOOSTED_TREES = BoostedTrees(max_rounds=4)
SMALL_NEURAL_NET = NeuralNet(max_epochs=5)


@pytest.fixture(scope="module")
def local():
    """Return a pandas DataFrame with a heavy-tailed feature, missing values, a constant feature and a known signal."""
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(rng.normal(size=(2000, 6)), columns=FEATURES).assign(
        txn_id=range(2000), count_prior=3.0
    )
    pdf["is_fraud"] = (
        rng.logistic(size=2000) < 2 * pdf.hour + pdf.log_amount - 4
    ).astype("int32")
    pdf["amount"] = np.where(
        rng.random(2000) < 0.1, np.nan, rng.lognormal(0, 2.5, 2000)
    )
    return pdf


@pytest.fixture(scope="module")
def rows(spark, local):
    return materialise(
        spark.createDataFrame(local).withColumn("ts", from_micros(col("txn_id")))
    )


@pytest.fixture(scope="module")
def data(rows):
    return PreparedFolds.holdout(rows, col("txn_id") < N_TRAIN)


def test_preprocessor_uses_exact_median_and_population_stddev(spark):
    records = [(value, 7.0, None) for value in (1.0, 2.0, 3.0, 10.0, None)]
    train_df = create_small_df(spark, records, "a double, flat double, absent double")
    preprocessor = Preprocessor.fit(train_df, train_df.columns)
    assert [
        scaling[1:]
        for scaling in Preprocessor.from_frame(preprocessor.to_frame(spark)).scalings
    ] == [
        pytest.approx((5, 1, 2.5, 3.7, np.std([1, 2, 3, 10, 2.5]))),
        (5, 0, 7, 7, 1),
        (5, 5, 0, 0, 1),
    ]


def test_variance_overflow_error_includes_feature_name(spark):
    with pytest.raises(ValueError, match="amount can't be scaled"):
        Preprocessor.fit(
            create_small_df(spark, [(1.0,), (1e300,)], "amount double"), ["amount"]
        )


@pytest.mark.parametrize("penalty", [1, 10_000])
def test_logistic_coefficients_match_mllib(data, penalty):
    assembled_df = VectorAssembler(
        inputCols=data.inputs, outputCol="features"
    ).transform(data.train)
    mllib_estimator = LogisticRegression(
        labelCol="is_fraud",
        weightCol="w",
        regParam=penalty / N_TRAIN,
        standardization=False,
        tol=1e-12,
    )
    mllib_model = mllib_estimator.fit(
        assembled_df.withColumn("w", data.weight("weights", 0))
    )
    coefficients = FraudModel.fit(
        data, LogisticLearner(penalty)
    ).classifier.coefficients
    np.testing.assert_allclose(
        coefficients, [mllib_model.intercept, *mllib_model.coefficients], atol=1e-4
    )


@pytest.mark.parametrize("rows_per_class", [3, 100])
def test_warm_start_from_sample_converges_to_same_coefficients(
    data, monkeypatch, rows_per_class
):
    expected = FraudModel.fit(data, LogisticLearner()).classifier.coefficients
    monkeypatch.setattr(logistic, "REHEARSAL_FROM_ROWS", 0)
    monkeypatch.setattr(logistic, "REHEARSAL_ROWS_PER_CLASS", rows_per_class)
    np.testing.assert_allclose(
        FraudModel.fit(data, LogisticLearner()).classifier.coefficients,
        expected,
        atol=1e-8,
    )


@pytest.mark.parametrize(
    "learner",
    [LogisticLearner(), SMALL_BOOSTED_TREES, SMALL_NEURAL_NET],
    ids=["logistic", "trees", "network"],
)
def test_scores_are_invariant_to_holdout_labels_partitioning_and_save_load(
    spark, rows, data, learner, out_dir
):
    model = FraudModel.fit(data, learner)
    scores = collect_as_pandas(model.score(data.folds.valid))
    assert (
        by_hand.average_precision(scores.is_fraud, scores.score)
        > 3 * scores.is_fraud.mean()
    )

    flipped_df = rows.withColumn(
        "is_fraud", expr(f"if(txn_id < {N_TRAIN}, is_fraud, 1 - is_fraud)")
    ).repartition(3)
    FraudModel.fit(
        PreparedFolds.holdout(flipped_df, col("txn_id") < N_TRAIN), learner
    ).save(spark, out_dir)
    assert_same_rows(FraudModel.load(spark, out_dir).score(rows), model.score(rows))


def test_network_keeps_best_epoch_after_save_load(spark, data, out_dir):
    classifier, history, _ = NeuralNet(max_epochs=6, patience=2).train(
        data.scaled, data.inputs
    )
    assert len(history) == min(6, np.argmax(history) + 3)
    FraudModel(data.preprocessors[0], classifier).save(spark, out_dir)
    scores = collect_as_pandas(FraudModel.load(spark, out_dir).score(data.folds.valid))
    assert by_hand.average_precision(scores.is_fraud, scores.score) == pytest.approx(
        max(history)
    )


def test_network_weights_classes_equally_under_extreme_imbalance(spark):
    rng = np.random.default_rng(12)
    labels = (np.arange(12_000) % 300 == 0).astype("int32")
    pdf = pd.DataFrame(
        {"txn_id": range(12_000), "is_fraud": labels, "x": rng.normal(2 * labels)}
    )
    folds = Folds.single(spark.createDataFrame(pdf), col("txn_id") < 9000)
    learner = NeuralNet(
        batch_size=128, batch_norm=False, learning_rate=3e-3, max_epochs=1
    )
    classifier, *_ = learner.train(folds, ["x"])
    legit_mean, fraud_mean = (
        collect_as_pandas(classifier.score(folds.train))
        .groupby("is_fraud")
        .score.mean()
    )
    assert (legit_mean + fraud_mean) / 2 == pytest.approx(
        0.5, abs=0.05
    ) and fraud_mean - legit_mean > 0.4


@pytest.mark.parametrize("batch_norm", [True, False])
@pytest.mark.parametrize("supervised", [True, False])
def test_backpropagation_matches_numerical_gradient(supervised, batch_norm):
    rng = np.random.default_rng(7)
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(0, 2, (9, 1))
    weights = rng.random((9, 1))
    widths = [3, 5, 4, 1 if supervised else 3]
    params = Network.random(widths, batch_norm=batch_norm).weights.astype(float)

    def loss(parameters):
        network = Network(widths, parameters, batch_norm)
        if batch_norm:
            pre_activation = inputs @ network.layers[0][:-1] + network.layers[0][-1]
            hidden = np.maximum(pre_activation, LEAKY_RELU_SLOPE * pre_activation)
            network.norm[2:] = hidden.mean(axis=0), hidden.var(axis=0)
        output = network.outputs(inputs)
        return np.mean(
            weights * (np.logaddexp(0, output) - labels * output)
            if supervised
            else (output - inputs) ** 2
        )

    gradient = Network(widths, np.zeros_like(params), batch_norm)
    batch = np.hstack([inputs, labels, weights]) if supervised else inputs
    TrainingConfig(9).backpropagate(
        Network(widths, params, batch_norm), batch, rng, into=gradient
    )
    numerical_gradient = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    trainable = slice(gradient.n_parameters)
    np.testing.assert_allclose(
        gradient.weights[trainable], numerical_gradient[trainable], atol=1e-7
    )


def test_large_shard_takes_one_step_per_batch():
    rng = np.random.default_rng(0)
    _, n_steps = TrainingConfig(32).descend(
        Network.random([6, 2, 6]), rng.random((2**18, 6), np.float32), rng
    )
    assert n_steps == 2**18 // 32


@pytest.mark.parametrize("frauds_in_group", [0, 400], ids=["skewed", "normal"])
def test_posterior_matches_grid_integration(spark, frauds_in_group):
    groups = [(0.0, 3000, 500), (3.0, 1000, frauds_in_group)]
    records = [
        (x, int(i < n_fraud)) for x, size, n_fraud in groups for i in range(size)
    ]
    actual = np.array(
        logistic_posterior(
            create_small_df(spark, records, "x double, is_fraud int"), ["x"]
        )
    )

    grid = np.meshgrid(
        np.linspace(-2, -1.2, 600), np.linspace(-7, 1, 3000), indexing="ij"
    )
    log_density = -grid[1] ** 2 / 2
    for x, size, n_fraud in groups:
        log_density += n_fraud * (grid[0] + x * grid[1]) - size * np.logaddexp(
            0, grid[0] + x * grid[1]
        )
    mass = np.exp(log_density - log_density.max())
    for term, values in enumerate(grid):
        low, high = np.quantile(
            values, [0.025, 0.975], weights=mass, method="inverted_cdf"
        )
        mean = np.average(values, weights=mass)
        np.testing.assert_allclose(
            actual[:, term], [mean, low, high], atol=0.08 * (high - low)
        )


def test_posterior_raises_if_not_converged(spark, monkeypatch):
    for name, value in {
        "NORMAL_TOLERANCE": 0,
        "ENOUGH_DRAWS": 10**6,
        "MAX_ADAPTATIONS": 1,
    }.items():
        monkeypatch.setattr(bayesian, name, value)
    with pytest.raises(RuntimeError, match="did not settle"):
        logistic_posterior(
            create_small_df(spark, [(0.0, 0), (1.0, 1)], "x double, is_fraud int"),
            ["x"],
        )


def test_training_without_fraud_rows_raises(rows):
    with pytest.raises(MissingClassError, match="train rows lack a class"):
        FraudModel.fit(
            PreparedFolds.holdout(rows, col("is_fraud") == 0), LogisticLearner()
        )


def test_loading_missing_or_incomplete_model_raises(spark, out_dir):
    loaders = [
        lambda: FraudModel.load(spark, out_dir),
        lambda: load_deployed_model(spark, out_dir),
        lambda: FraudModel.from_terms(create_table_df(spark, "saved_model", [])),
        lambda: FraudModel.from_terms(
            create_table_df(spark, "saved_model", [("amount", 1.0, None, None, 1.0)])
        ),
    ]
    for load in loaders:
        with pytest.raises(MissingModelError):
            load()


def test_extreme_feature_values_yield_valid_probabilities(spark):
    extreme_df = create_small_df(
        spark,
        [[1.7e308] * 6, [-1.7e308] * 6],
        ", ".join(f"{name} double" for name in FEATURES),
    )
    decisions_df = FraudModel.from_terms(
        create_table_df(spark, "saved_model", SAVED_MODEL)
    ).decide(extreme_df)
    assert decisions_df.select("fraud_probability", "decision").collect() == [
        (1.0, "review"),
        (0.0, "approve"),
    ]
