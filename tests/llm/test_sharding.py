"""Test that shards are complete, balanced by bytes, tokens and rows, and independent of input partitioning."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    read_table_records,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_as_pandas
from tillwatch.llm import sharding
from tillwatch.llm.jobs import shard_manifest
from tillwatch.llm.sharding import assign_shards, pack_bins, record_size


def assert_slots_are_contiguous(pdf) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def spread(totals) -> float:
    return (totals.max() - totals.min()) / totals.mean()


def test_pack_bins_maximises_dot_product_with_remaining_capacity():
    # Byte sizes are equal, so only tokens and rows decide: each small item joins the large item with the opposite skew.
    sizes = np.array([[10, 9, 1], [10, 1, 9], [10, 4, 1], [10, 1, 4]])
    bins, offsets = pack_bins(sizes, sizes.sum(axis=0), np.ones(2))
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0], [0, 0, 9, 1])


def test_shard_manifest_lists_and_writes_each_document_once(spark, small_dir, out_dir):
    manifest = collect_as_pandas(
        shard_manifest(spark, small_dir, out_dir=out_dir), "doc_id"
    )
    docs = sorted(
        read_table_records(small_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    texts = [(doc["text"] or "").encode() for doc in docs]
    assert manifest.doc_id.tolist() == [doc["doc_id"] for doc in docs]
    assert manifest["size"].tolist() == [len(text) + 16 for text in texts]
    assert manifest.text_crc32.tolist() == [zlib.crc32(text) for text in texts]
    assert (
        set(manifest.shard) == set(range(40))
        and spread(manifest.groupby("shard")["size"].sum()) < 0.02
    )
    assert manifest.assign(text=texts).groupby("text").shard.nunique().max() == 1
    files = sorted(Path(out_dir).glob("shard=*/*.parquet"))
    assert len(files) == 40
    for slots in (pq.ParquetFile(file).read()["slot"].to_pylist() for file in files):
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("fan_in", [256, 4])
def test_balances_bytes_tokens_and_rows_for_any_fan_in(spark, monkeypatch, fan_in):
    monkeypatch.setattr(sharding, "FAN_IN", fan_in)
    rng = random.Random(0)
    texts = [f"{n} " + "x" * int(rng.paretovariate(2) * 40) for n in range(4000)]
    docs_df = documents(spark, texts).withColumn(
        "n_tokens", when(col("doc_id") % 9 == 0, 400).otherwise(10)
    )

    def shard_documents(df):
        return assign_shards(
            df, 6, tokens=col("n_tokens"), last_parcels=256
        ).withColumn("bytes", record_size())

    result_df = shard_documents(docs_df)
    pdf = collect_as_pandas(result_df)
    totals = pdf.groupby("shard").agg(
        {"bytes": "sum", "n_tokens": "sum", "slot": "count"}
    )
    assert len(pdf) == 4000 and spread(totals).max() < 0.04
    assert_slots_are_contiguous(pdf)
    assert_same_rows(shard_documents(docs_df.repartition(3)), result_df)


def test_splits_only_groups_larger_than_a_shard(spark):
    texts = (
        ["hot " * 20] * 1500
        + ["warm " * 16] * 200
        + [random_text(n, 12) for n in range(2800)]
    )
    pdf = collect_as_pandas(
        assign_shards(documents(spark, texts), 10).withColumn("bytes", record_size())
    )
    n_shards = pdf.groupby("text").shard.nunique()
    assert n_shards[texts[0]] >= 4 and (n_shards > 1).sum() == 1
    assert spread(pdf.groupby("shard").bytes.sum()) < 0.01
    assert_slots_are_contiguous(pdf)


def test_handles_edge_case_rows(spark):
    docs_df = documents(
        spark, [None, "", "é" * 2_000_000, "a", "a", "b"], ids=[0, 1, None, 3, 3, 3]
    )
    result_df = assign_shards(
        with_clashing_columns(docs_df).withColumn("slot", lit("replaced")), 40
    )
    assert_clashing_columns_preserved(result_df.collect())
    pdf = collect_as_pandas(result_df, "doc_id", "text")
    assert (
        len(pdf) == 6 and pdf.shard[0] == pdf.shard[1] and pdf.shard[2] == pdf.shard[3]
    )
    assert_slots_are_contiguous(pdf)
    assert (
        assign_shards(documents(spark, []), 3).select("shard", "slot").collect() == []
    )
