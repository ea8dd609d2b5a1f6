"""Test the effect of each pipeline stage on synthetic cases and edge-case tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tillwatch.llm import jobs
from tillwatch.sources.records import create_small_df
from tillwatch.sources.workspace import materialise

BENCHMARK_ITEM = random_text("item", 15)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    clean = [
        (n, random_text(n, 120), "hot" if n < 200 else f"source{n % 4}")
        for n in range(300)
    ]
    clean += [
        (300, random_text("long", 100_000), None),
        (None, random_text("no id", 120), "source0"),
    ]
    low_quality = [
        (400, None, None),
        (401, "", "hot"),
        (402, "too short", "hot"),
        (403, "spam and eggs " * 40, "hot"),
    ]
    duplicates = [
        (500, clean[0][1], "hot"),
        (501, replace_random_words(clean[1][1], 0, 1), None),
        clean[2],
    ]
    contaminated = [
        (
            600,
            f"{random_text(600, 80)} {BENCHMARK_ITEM} {random_text(601, 80)}",
            "source1",
        )
    ]
    ids, texts, sources = zip(
        *clean, *low_quality, *duplicates, *contaminated, strict=True
    )
    docs_df = with_clashing_columns(documents(spark, texts, ids, sources))
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("kept", "contaminated", "selected", "position")}
    )
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialise(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["quality_rules"] == Counter(
        doc[0] for doc in clean + duplicates + contaminated
    )
    assert ids_by_stage["near_dedup"] == Counter(doc[0] for doc in clean + contaminated)
    assert ids_by_stage["decontamination"] == Counter(doc[0] for doc in clean)
    dropped_ids = ids_by_stage["decontamination"] - ids_by_stage["source_mixing"]
    assert (
        50 < dropped_ids.total() < 70
        and sum(doc_id is None or doc_id >= 200 for doc_id in dropped_ids) <= 4
    )
    assert ids_by_stage["sharding"] == ids_by_stage[
        "source_mixing"
    ] and docs_df.columns == [*columns, "shard", "slot"]
    rows = docs_df.collect()
    assert_clashing_columns_preserved(rows)
    assert {
        (row.kept, row.contaminated, row.selected, row.position) for row in rows
    } == {("own",) * 4}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


def test_empty_input_produces_no_shards(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, data_dir)
        .select("doc_id", "text", "shard", "slot")
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "job", [jobs.secret_report, jobs.source_mixture, jobs.quality_report]
)
def test_sql_only_operators_run_no_python_on_executors(
    spark, tiny_dir, job, monkeypatch
):
    captured_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write.fget(df)),
    )
    captured_dfs.append(job(spark, tiny_dir))
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
