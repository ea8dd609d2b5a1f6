"""Tests for source mixing, against a sequential reference scheduler and the bound on deviation from source weights."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    read_table_records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_as_pandas
from tillwatch.llm.jobs import source_mixture
from tillwatch.llm.mixing import SourceWeights, mix_sources


def make_corpus(spark, source_sizes: dict):
    sources = list(Counter(source_sizes).elements())
    return documents(
        spark, ["x" * (1 + n % 17) for n in range(len(sources))], sources=sources
    )


def earliest_deadline_first(
    weights: dict[str, Fraction], source_sizes: dict[str, int]
) -> list[str]:
    schedule, n_scheduled = [], Counter()
    while True:
        released = [
            name
            for name, weight in weights.items()
            if math.floor(n_scheduled[name] / weight) <= len(schedule)
        ]
        next_source = min(
            released,
            key=lambda name: (math.ceil((n_scheduled[name] + 1) / weights[name]), name),
        )
        if n_scheduled[next_source] == source_sizes[next_source]:
            return schedule
        n_scheduled[next_source] += 1
        schedule.append(next_source)


def assert_proportional_mix(mixture) -> None:
    assert mixture.slot.tolist() == list(range(len(mixture)))
    assert ((mixture.release <= mixture.slot) & (mixture.slot < mixture.deadline)).all()
    for (source, weight), _ in mixture.groupby(["source", "weight"]):
        assert (
            np.abs(
                (mixture.source == source).cumsum() - weight * (mixture.slot + 1)
            ).max()
            < 1
        )


def test_mixture_matches_earliest_deadline_first_schedule(spark):
    # Sorting by deadline alone would put the heavy source more than four documents ahead of its target share.
    weights = {"heavy": Fraction(1, 2)} | {
        f"light{n}": Fraction(1, 20) for n in range(10)
    }
    source_sizes = dict.fromkeys(weights, 40) | {"heavy": 900, "light7": 33}
    docs = make_corpus(spark, source_sizes)
    mixed_df = mix_sources(
        docs, SourceWeights({name: float(weight) for name, weight in weights.items()})
    )
    pdf = collect_as_pandas(mixed_df, "slot")
    assert sorted(pdf.doc_id) == list(range(sum(source_sizes.values())))
    assert pdf[pdf.selected].source.tolist() == earliest_deadline_first(
        weights, source_sizes
    )
    assert_proportional_mix(pdf[pdf.selected])
    assert_same_rows(
        mix_sources(
            docs.repartition(5),
            SourceWeights({name: 20 * w for name, w in weights.items()}),
        ),
        mixed_df,
    )


def test_job_returns_all_documents_and_mixes_proportionally(spark, small_dir):
    pdf = collect_as_pandas(source_mixture(spark, small_dir), "slot")
    assert sorted(pdf.doc_id) == sorted(
        doc["doc_id"] for doc in read_table_records(small_dir, "documents")
    )
    assert pdf.selected.mean() > 0.8
    assert_proportional_mix(pdf[pdf.selected])


def test_mixes_token_blocks_over_multiple_epochs(spark):
    docs = make_corpus(spark, {"small": 100, "large": 2000})
    mixed_df = mix_sources(
        docs,
        SourceWeights({"small": 1, "large": 3}),
        length("text"),
        block_size=50,
        epochs=2,
    )
    pdf = collect_as_pandas(mixed_df.withColumn("tokens", length("text")), "position")
    selected_pdf = pdf[pdf.selected]
    assert len(pdf) == 4200 and pdf.position.is_unique
    assert Counter(
        selected_pdf[selected_pdf.source == "small"].doc_id
    ) == dict.fromkeys(range(100), 2)
    lag = (
        selected_pdf.tokens * (selected_pdf.source == "small")
    ).cumsum() - selected_pdf.tokens.cumsum() / 4
    assert lag.abs().max() < 50 + 17


def test_tempered_weights_downweight_hot_source_and_cap_tiny_source_boost(spark):
    docs = make_corpus(spark, {"hot": 3600, "a": 900, "b": 400, "tiny": 2, None: 1})
    uncapped = SourceWeights.tempered(docs, max_boost=1000)
    assert (
        uncapped.named["hot"]
        == pytest.approx(2 * uncapped.named["a"])
        == pytest.approx(3 * uncapped.named["b"])
    )
    capped = SourceWeights.tempered(docs)
    assert set(capped.named) == {"hot", "a", "b", "tiny", None}
    assert [capped.named["tiny"], capped.named[None]] == pytest.approx(
        [1.25 * 2 / 4903, 1.25 / 4903]
    )
    selected_counts = Counter(
        row.source for row in mix_sources(docs, capped).where("selected").collect()
    )
    assert (
        selected_counts.total() == pytest.approx(4903 / 1.25, abs=10)
        and selected_counts["a"] >= 898
        and selected_counts["b"] >= 398
    )


def test_tiny_source_is_selected_without_truncating_mixture(spark):
    source_expr = "CASE WHEN id < 5 THEN NULL WHEN id % 3 = 0 THEN 'hot' ELSE string(id % 19) END AS source"
    docs = spark.range(100_000).selectExpr("id AS doc_id", source_expr)
    selected_pdf = collect_as_pandas(
        mix_sources(docs, SourceWeights.tempered(docs)).where("selected"), "slot"
    )
    assert len(selected_pdf) > 79_500 and selected_pdf.source.isna().sum() == 5
    assert_proportional_mix(selected_pdf.fillna({"source": "none"}))


def test_high_precision_weights_are_applied_exactly(spark):
    weights = {
        "a": Fraction("0.50002"),
        "b": Fraction("0.499919999999"),
        "c": Fraction("6e-5"),
        "d": Fraction("1e-12"),
    }
    source_sizes = {"a": 1500, "b": 1500, "c": 3, "d": 2}
    pdf = collect_as_pandas(
        mix_sources(
            make_corpus(spark, source_sizes),
            SourceWeights({name: float(w) for name, w in weights.items()}),
        ),
        "slot",
    )
    assert pdf.slot.notna().all() and pdf.slot.is_unique
    for row in pdf.itertuples():
        weight = weights[row.source]
        assert (row.release, row.deadline) == (
            math.floor(row.block / weight),
            math.ceil((row.block + 1) / weight),
        )
        assert row.release <= row.slot < row.deadline and row.weight == float(weight)
    assert pdf[pdf.selected].source.tolist() == earliest_deadline_first(
        weights, source_sizes
    )
    assert_proportional_mix(pdf[pdf.selected])
    with pytest.raises(ValueError, match="64 bits"):
        mix_sources(
            make_corpus(spark, {"a": 1, "b": 1}), SourceWeights({"a": 1, "b": 1e-30})
        )


def test_thousands_of_small_sources_are_weighted_and_scheduled_individually(spark):
    docs = make_corpus(spark, {"hot": 2000} | {f"small{n}": 2 for n in range(2000)})
    pdf = collect_as_pandas(mix_sources(docs, SourceWeights.tempered(docs)), "slot")
    hot_pdf = pdf[pdf.source == "hot"]
    small_pdf = pdf[pdf.source != "hot"]
    assert np.allclose(hot_pdf.weight, 1 / 6) and np.allclose(
        small_pdf.weight, 1.25 * 2 / 6000
    )
    assert (
        small_pdf.selected.all()
        and set(small_pdf.block) == {0, 1}
        and hot_pdf.selected.sum() == pytest.approx(800, abs=1)
    )
    assert_proportional_mix(pdf[pdf.selected])


def test_supports_explicit_weights_for_many_sources(spark):
    source_sizes = {f"source{n}": 1 + n % 3 for n in range(1200)}
    pdf = collect_as_pandas(
        mix_sources(make_corpus(spark, source_sizes), SourceWeights(source_sizes)),
        "slot",
    )
    assert len(pdf) == 2400 and pdf.selected.all()
    assert_proportional_mix(pdf)


def test_handles_edge_case_rows(spark):
    texts = [None, "", "x" * 2_000_000, "a", "a", "b", "c"]
    ids = [0, None, 2, 3, 3, 5, 6]
    docs = with_clashing_columns(
        documents(spark, texts, ids, ["a", "a", "a", None, None, "unnamed", "unwanted"])
    )
    weights = SourceWeights({"a": 1, "absent": 5, "unwanted": 0}, others=1)
    rows = mix_sources(docs.withColumn("slot", lit("replaced")), weights).collect()
    assert_clashing_columns_preserved(rows)
    assert sorted(row.slot for row in rows if row.source == "a") == [0, 2, 4]
    assert sorted(row.slot for row in rows if row.source in (None, "unnamed")) == [
        1,
        3,
        5,
    ]
    assert [(row.source, row.slot, row.weight) for row in rows if not row.selected] == [
        ("unwanted", None, 0)
    ]
    empty_df = documents(spark, [])
    assert (
        mix_sources(empty_df, SourceWeights.tempered(empty_df)).select("slot").collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        SourceWeights({"a": -1})
