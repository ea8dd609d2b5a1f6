"""Data skew tests: a line, ID or duplicate row that dominates the corpus must be distributed across tasks."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_as_pandas
from tillwatch.llm import line_dedup, mixing, near_dedup, secret_scan, sharding

N_ROWS, N_TASKS = 6000, 16


@pytest.fixture
def session(spark):
    """Session with automatic broadcast joins and AQE partition coalescing disabled, to simulate a large corpus."""
    session = spark.newSession()
    sql_conf = {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": N_TASKS,
    }
    for name, value in sql_conf.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def max_partition_rows(df: DataFrame) -> int:
    return (
        collect_as_pandas(df.withColumn("task", spark_partition_id()))
        .task.value_counts()
        .max()
    )


def test_header_shared_by_all_documents_does_not_skew_join(session, monkeypatch):
    joined_dfs = []
    original_lookup_join = line_dedup.lookup_join

    def spy_lookup_join(*args, **kwargs):
        joined_dfs.append(original_lookup_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(line_dedup, "lookup_join", spy_lookup_join)
    docs = session.range(N_ROWS).selectExpr(
        "id AS doc_id", r"concat('Home | About | Contact us\n', id) AS text"
    )
    deduped_pdf = collect_as_pandas(line_dedup.drop_repeated_lines(docs), "doc_id")
    assert list(deduped_pdf.n_dropped) == [0] + [1] * (N_ROWS - 1)
    assert max_partition_rows(joined_dfs[0]) < N_ROWS / 3


JOIN_BACK_OPERATORS = {
    "n_dropped = 1": lambda docs: line_dedup.drop_repeated_lines(
        docs, max_broadcast_bytes=0
    ),
    "size(secrets) = 1": secret_scan.scan_secrets,
}


@pytest.mark.parametrize("finding", JOIN_BACK_OPERATORS)
def test_joining_findings_to_duplicate_rows_is_split_across_tasks(session, finding):
    aqe_conf = {
        "enabled": True,
        "skewJoin.skewedPartitionThresholdInBytes": 1,
        "advisoryPartitionSizeInBytes": 1,
    }
    for name, value in aqe_conf.items():
        session.conf.set(f"spark.sql.adaptive.{name}", value)
    # The password is a dummy test value.
    docs = session.range(N_ROWS, numPartitions=8).selectExpr(
        "least(id, 2) AS doc_id", "'my password = k3x9qa' AS text", "'web' AS source"
    )
    result_pdf = collect_as_pandas(
        JOIN_BACK_OPERATORS[finding](docs).selectExpr(
            "*", f"{finding} AS found", "spark_partition_id() AS task"
        )
    )
    assert len(result_pdf) == N_ROWS and result_pdf[result_pdf.doc_id > 0].found.all()
    assert result_pdf.task.value_counts().max() < N_ROWS / 3


def test_repeated_near_duplicate_pair_is_compared_once(spark, monkeypatch):
    edge_counts = []
    original_connected_components = near_dedup.connected_components

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(near_dedup, "connected_components", spy_connected_components)
    base_text = random_text("base", 200)
    docs = documents(
        spark,
        [base_text, replace_random_words(base_text, 0, 1)] * 200,
        ids=[1, 2] * 200,
    )
    groups = near_dedup.near_duplicate_groups(docs).collect()
    assert Counter(
        (row.doc_id, row.component_id, row.group_size) for row in groups
    ) == {
        (1, 1, 400): 200,
        (2, 1, 400): 200,
    }
    assert edge_counts == [1]


@pytest.mark.parametrize("doc_id", [7, None])
def test_shards_stay_balanced_when_duplicate_rows_exceed_shard_size(spark, doc_id):
    texts = [random_text(n, 30) for n in range(2000)] + [
        random_text("repeated", 30)
    ] * 1000
    docs = with_clashing_columns(
        documents(spark, texts, ids=[*range(100, 2100), *[doc_id] * 1000])
    )
    rows = sharding.assign_shards(docs, 10, group=docs["text"]).collect()
    assert_clashing_columns_preserved(rows)
    assert Counter(row.text for row in rows) == Counter(texts)
    shards = [[row for row in rows if row.shard == shard] for shard in range(10)]
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    shard_bytes = [
        sum(len(row.text.encode()) + sharding.RECORD_OVERHEAD_BYTES for row in shard)
        for shard in shards
    ]
    assert max(shard_bytes) < 1.02 * min(shard_bytes)


def test_slot_assignment_for_null_rows_in_one_shard_is_split_across_tasks(
    session, monkeypatch
):
    monkeypatch.setattr(sharding, "PART_ROWS", 100)
    docs = session.range(N_ROWS).selectExpr(
        "if(id < 100, id, NULL) AS doc_id", "repeat(doc_id || ' ', 3000) AS text"
    )
    sharded_df = sharding.assign_shards(docs, 4)
    pdf = collect_as_pandas(sharded_df, "shard", "slot")
    assert len(pdf) == N_ROWS and list(pdf.slot) == list(
        pdf.groupby("shard").cumcount()
    )
    assert pdf[pdf.doc_id.isna()].shard.nunique() == 1
    assert max_partition_rows(sharded_df) < N_ROWS / 3


def test_mixing_source_with_null_ids_is_split_across_tasks(session, monkeypatch):
    docs = session.range(N_ROWS).selectExpr(
        "if(id < 1000, id, NULL) AS doc_id",
        "if(id < 1000, 'books', 'web') AS source",
        "2 AS n_tokens",
    )

    def build_mixture() -> DataFrame:
        return mixing.mix_sources(
            docs,
            mixing.SourceWeights({"books": 1, "web": 5}),
            docs["n_tokens"],
            block_size=2,
        )

    unsplit_pdf = collect_as_pandas(build_mixture(), "position")
    monkeypatch.setattr(mixing, "CROWDED_STRETCH_ROWS", 0)
    split_df = build_mixture()
    assert list(unsplit_pdf.position) == list(range(0, 2 * N_ROWS, 2))
    assert collect_as_pandas(split_df, "position").equals(unsplit_pdf)
    assert max_partition_rows(split_df) < N_ROWS / 3
