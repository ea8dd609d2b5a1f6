"""Tests for line deduplication, against reference SQL and hand-computed cases, and for its Bloom filters."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, xxhash64

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_by_id,
    documents,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from tillwatch.llm.bloom import DuplicateBloomFilter
from tillwatch.llm.jobs import repeated_lines
from tillwatch.llm.jobs_sql import LINES_KEPT
from tillwatch.llm.line_dedup import drop_repeated_lines

FOOTER = "Subscribe to our newsletter"


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(LINES_KEPT, small_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 100
    assert_same_rows(repeated_lines(spark, small_dir), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_bloom_filter_flags_all_duplicates_with_few_false_positives(
    spark, max_broadcast_bytes
):
    distant_dupes_df = spark.range(0, 60_000, 100)
    adjacent_dupes_df = spark.range(-200, 0).select(floor(col("id") / 2))
    df = (
        spark.range(60_000, numPartitions=5)
        .union(distant_dupes_df)
        .union(adjacent_dupes_df)
    )
    candidates_df = DuplicateBloomFilter.sized_for(df).suspects(
        df, xxhash64("id"), max_broadcast_bytes
    )
    n_ids_by_frequency = Counter(
        Counter(row.id for row in candidates_df.collect()).values()
    )
    assert n_ids_by_frequency[2] == 600 + 100
    assert n_ids_by_frequency[1] < 0.03 * 60_000


def test_line_keys_ignore_ascii_case_and_padding_and_count_code_points(spark):
    short_line = "é" * 19
    long_line = "é" * 20
    two_doc_line = "only two documents hold this line"
    texts = [
        f"{FOOTER}\nfirst\n{FOOTER}\n{short_line}\n{long_line}",
        f" \t{FOOTER.upper()}\r\n{short_line}\n{long_line}\n{two_doc_line}\n{two_doc_line}\n",
        f"{FOOTER}\n{short_line}\n{long_line}\n{two_doc_line}\n{long_line.upper()}\n\xa0{FOOTER}",
        FOOTER,
    ]
    result = collect_by_id(drop_repeated_lines(documents(spark, texts)))
    assert [
        (row.text, row.n_lines, row.n_dropped) for _, row in sorted(result.items())
    ] == [
        (texts[0], 5, 0),
        (f"{short_line}\n{two_doc_line}\n{two_doc_line}\n", 6, 2),
        (f"{short_line}\n{two_doc_line}\n{long_line.upper()}\n\xa0{FOOTER}", 6, 2),
        ("", 1, 1),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join([FOOTER, "kept"] * 50_000)
    single_doc_line = "a line of one document, stored three times"
    texts = [
        None,
        "",
        long_text,
        f"{FOOTER}\na",
        f"b\n{FOOTER}",
        FOOTER,
        f"c\n{FOOTER}",
        single_doc_line,
        single_doc_line,
        single_doc_line,
    ]
    docs = documents(spark, texts, ids=[0, 1, 2, 3, 3, 9, None, 5, 5, 5]).withColumn(
        "n_lines", lit("replaced")
    )
    rows = drop_repeated_lines(with_clashing_columns(docs), keep="last").collect()
    assert_clashing_columns_preserved(rows)
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows
    ) == {
        (0, None, 1, 0): 1,
        (1, "", 1, 0): 1,
        (2, "\n".join(["kept"] * 50_000), 100_000, 50_000): 1,
        (3, "a", 2, 1): 1,
        (3, "b", 2, 1): 1,
        (9, FOOTER, 1, 0): 1,
        (None, "c", 2, 1): 1,
        (5, single_doc_line, 1, 0): 3,
    }


def test_handles_empty_input(spark):
    assert (
        drop_repeated_lines(documents(spark, []))
        .select("text", "n_lines", "n_dropped")
        .collect()
        == []
    )
