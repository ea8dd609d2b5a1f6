"""Tests that rows are aggregated into cells by integer keys from which every bin index can be recovered."""

from collections import Counter

from pyspark.sql.functions import col, expr, lit

from tillwatch.models import boosting
from tillwatch.models.learning import PreparedFolds


def test_build_cells_groups_many_features_without_arrays_and_preserves_bins(
    spark, monkeypatch
):
    factors = range(1, 10)
    features = {f"x{k}": (col("id") * k % 255).cast("double") for k in factors}
    txns_df = spark.range(600).withColumns(
        {"txn_id": col("id"), "is_fraud": expr("int(id % 2)"), **features}
    )
    folds = PreparedFolds.holdout(txns_df, lit(True), list(features)).unscaled()
    materialised_dtypes = []
    monkeypatch.setattr(
        boosting,
        "materialise",
        lambda df: materialised_dtypes.extend(dict(df.dtypes).values()) or df,
    )
    bin_edges = [[list(range(254))] * len(features)]
    cells_df, _ = boosting._build_cells(
        folds, [boosting._CellSetKey(0, "none", 0.0, False, 1)], bin_edges
    )
    expected = Counter(
        (tuple(n * k % 255 for k in factors), n % 2 == 1) for n in range(600)
    )
    assert {
        (tuple(cell.bins), cell.label): cell.n_rows for cell in cells_df.collect()
    } == expected
    assert not any(dtype.startswith("array") for dtype in materialised_dtypes)
