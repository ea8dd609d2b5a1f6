"""Test that the ledger's incremental totals always match a full recount of the current documents."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.llm.corpora import (
    documents,
    random_text,
    read_table_records,
    with_clashing_columns,
)
from tillwatch.llm.jobs import token_totals
from tillwatch.llm.token_ledger import TokenLedger
from tillwatch.llm.tokenizer import Tokenizer
from tillwatch.sources.records import create_small_df

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
RANKS, SAME_AS_JSON, PIECES = map(
    Tokenizer.load,
    ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"),
)

# Same vocabulary as the tiktoken rank file, loaded with a different library to give an independent count.
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(
    f"{TOKENIZER_DIR}/byte_bpe_50k.json"
)


def recompute_totals(docs) -> dict:
    counters = [Counter(), Counter(), Counter()]
    for _, text, source, lang in docs:
        counts = (
            1,
            len((text or "").encode()),
            len(REFERENCE_TOKENIZER.encode(text or "")),
        )
        for counter, count in zip(counters, counts, strict=True):
            counter[source, lang] += count
    return {
        group: tuple(counter[group] for counter in counters) for group in counters[0]
    }


def totals(df, tokenizer=RANKS) -> dict:
    rows = df.filter(col("tokenizer") == tokenizer.version).collect()
    return {
        (row.source, row.lang): (row.n_docs, row.n_bytes, row.n_tokens) for row in rows
    }


def table(spark, docs):
    return with_clashing_columns(
        create_small_df(
            spark, docs, "doc_id bigint, text string, source string, lang string"
        )
    )


def test_token_totals_counts_every_document(spark, tiny_dir, out_dir):
    expected = recompute_totals(
        (0, doc["text"], doc["source"], doc["lang"])
        for doc in read_table_records(tiny_dir, "documents")
    )
    assert totals(token_totals(spark, tiny_dir, out_dir)) == expected
    assert totals(token_totals(spark, tiny_dir, out_dir)) == expected


def test_commit_applies_upserts_and_deletes_idempotently(spark, out_dir):
    ledger, current_docs = TokenLedger(spark, out_dir, fold_every=2), []
    batches = [
        (
            [(n, random_text(n, 20), "web", "en") for n in range(5)]
            + [(5, None, None, None), (None, "no id", "a", "de")],
            [],
        ),
        (
            [
                (0, "revised", "web", "en"),
                (1, random_text(1, 20), "books", "fr"),
                *[(7, "twice", "web", "en")] * 2,
            ],
            [2, 99],
        ),
        (
            [(2, "back again", "web", "en"), (3, "deleted and new", "web", "en")],
            [3, 5, 5],
        ),
        ([], [1, 7, None]),
        ([], []),
    ]
    for batch_index, (upserts, deleted_ids) in enumerate(batches):
        deletes_df = create_small_df(
            spark, [(doc_id,) for doc_id in deleted_ids], "doc_id int"
        )
        assert ledger.commit(
            f"day-{batch_index}", [RANKS], table(spark, upserts), deletes_df
        )
        assert not ledger.commit("day-0", [RANKS], table(spark, batches[0][0]))
        changed_ids = {*deleted_ids, *(doc[0] for doc in upserts)}
        current_docs = [
            doc for doc in current_docs if doc[0] not in changed_ids
        ] + upserts
        assert totals(ledger.totals()) == recompute_totals(current_docs)
    assert len({path.rsplit("/", 1)[0] for path in ledger._entries().inputFiles()}) <= 2


def test_failed_batch_is_not_counted_until_retried(spark, out_dir):
    ledger = TokenLedger(spark, out_dir)
    docs = [(n, random_text(n, 9), "web", "en") for n in range(6)]
    failing_text = when(col("doc_id") == 5, raise_error("lost")).otherwise(col("text"))
    with pytest.raises(PySparkException):
        ledger.commit(
            "first",
            [RANKS],
            table(spark, docs).repartition(2).withColumn("text", failing_text),
        )
    assert ledger.batch_ids() == [] and totals(ledger.totals()) == {}
    assert ledger.commit("first", [RANKS], table(spark, docs))
    assert totals(ledger.totals()) == recompute_totals(docs)


def test_sync_writes_only_changes_and_backfills_new_tokenizer(spark, out_dir):
    ledger = TokenLedger(spark, out_dir)
    before = [(n, random_text(n, 20), "web", "en") for n in range(30)]
    after = [
        (0, "revised", "web", "en"),
        (1, before[1][1], "en", "web"),
        *before[3:],
        (30, "new", None, "en"),
    ]
    ledger.sync("monday", [RANKS], table(spark, before))
    ledger.sync("tuesday", [RANKS, SAME_AS_JSON], table(spark, after))
    assert (
        totals(ledger.totals())
        == totals(ledger.totals(), SAME_AS_JSON)
        == recompute_totals(after)
    )
    entries_df = spark.read.parquet(f"{out_dir}/stored_version=2/entries").filter(
        col("tokenizer") == RANKS.version
    )
    assert Counter(row.n_docs for row in entries_df.collect()) == {-1: 3, 1: 3}
    ledger.sync("wednesday", [RANKS], table(spark, []))
    assert totals(ledger.totals()) == {} and totals(
        ledger.totals(), SAME_AS_JSON
    ) == recompute_totals(after)


def test_each_tokenizer_format_handles_edge_case_texts(spark):
    texts = [None, "", "a <|endoftext|> b", "é😀\x00\n\n  x", random_text(0, 20_000)]
    count_cols = [
        tokenizer.count(spark, col("text"))
        for tokenizer in (RANKS, SAME_AS_JSON, PIECES)
    ]
    tiktoken_counts, json_counts, sp_counts = zip(
        *documents(spark, texts).coalesce(1).select(count_cols).collect(), strict=True
    )
    sp_processor = sentencepiece.SentencePieceProcessor(
        model_file=f"{TOKENIZER_DIR}/piece_bpe_32k.model"
    )
    assert (
        tiktoken_counts == json_counts
        and tiktoken_counts[:2] == (0, 0)
        and tiktoken_counts[2] > 4
    )
    assert list(sp_counts) == [len(sp_processor.encode(text or "")) for text in texts]
    assert (
        documents(spark, [" " * 2_000_000 + "x"]).select(count_cols[0]).first()[0]
        == 2_000_000
    )
