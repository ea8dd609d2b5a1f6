"""Batch jobs, one per corpus operator. Each reads full tables from a data directory and returns a compact report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    lit,
    sha2,
    size,
    transform,
)

from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.frames import text_or_empty
from tillwatch.llm.license_templates import CORE_TEMPLATES
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.line_dedup import drop_repeated_lines
from tillwatch.llm.minhash import SimilarityConfig
from tillwatch.llm.mixing import SourceWeights, mix_sources
from tillwatch.llm.near_dedup import near_duplicate_groups
from tillwatch.llm.quality import BASE_RULES, RuleCascade, load_corpus_rules
from tillwatch.llm.secret_scan import EXAMPLE, GENERIC_DETECTORS, LIVE, scan_secrets
from tillwatch.llm.sharding import assign_shards, record_size, write_shards
from tillwatch.llm.tables import read_corpus_table
from tillwatch.llm.text_measures import get_required_measures
from tillwatch.llm.token_ledger import TokenLedger
from tillwatch.llm.tokenizer import Tokenizer
from tillwatch.llm.url_filter import ALLOW, BLOCK, UrlClassifier, filter_urls
from tillwatch.sources.store import Outputs

N_SHARDS = 40

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def repeated_lines(
    spark: SparkSession, data_dir: str, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Deduplicate lines across documents, keeping them in the newest one, and hash each document's remaining text."""
    deduped_df = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"),
        min_chars,
        min_docs,
        keep="last",
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and its best match score.

    Matches of the three core templates are also reported separately: `n_base` is their count, `first_word`
    and `last_word` are the start positions of the first and last match, and `base_labels` lists their labels.
    """
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    core_matches = F.filter(
        "matches", lambda match: match["template"] < len(CORE_TEMPLATES)
    )
    return scanned_df.withColumn("core", core_matches).select(
        "doc_id",
        "n_words",
        size("core").cast("long").alias("n_base"),
        array_min("core.first_word").alias("first_word"),
        array_max("core.first_word").alias("last_word"),
        _format_labels(col("core.label")).alias("base_labels"),
        _format_labels(concat("core.label", "licenses")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labelled: DataFrame | None = None,
    rules: Mapping[str, str] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by URL, falling back to a classifier when no rule matches.

    The classifier is trained on `labelled`, which defaults to the `url_labels` table.
    """
    classifier = UrlClassifier.fit(
        read_corpus_table(spark, data_dir, "url_labels")
        if labelled is None
        else labelled
    )
    verdicts_df = filter_urls(
        read_corpus_table(spark, data_dir, "pages"), classifier, rules
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def contamination_report(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and hash the matching item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document and count likely live credentials and copied examples.

    Each source is treated as an owner and each document as a repository. `spans` lists every match as
    kind:start:end, and `base_sha256` hashes that list restricted to the three generic kinds.
    """
    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in generic_kinds),
        sha2(
            format_spans(
                F.filter("secrets", lambda secret: secret.kind.isin(generic_kinds))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_join("secrets.verdict", ",").alias("verdicts"),
        count_secrets("verdict", LIVE),
        count_secrets("verdict", EXAMPLE),
    )


def shard_manifest(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = N_SHARDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign documents to shards balanced by bytes, words and rows, and return a manifest of their locations.

    Identical texts go to the same shard. If `out_dir` is set, it must be a new directory; the shards are
    written there and the manifest is built from the files. Assignment is by size (`law`) rather than by ID,
    so a document has no predetermined shard when the shard count grows and `grown_shard` is null.
    """
    integrity_cols = {
        "size": record_size(),
        "text_crc32": crc32(text_or_empty().cast("binary")),
    }
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents").withColumns(integrity_cols),
        n_shards,
    )
    return (write_shards(sharded_df, out_dir) if out_dir else sharded_df).select(
        "doc_id",
        *integrity_cols,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents by Jaccard similarity of their five-word shingles, and flag one per cluster to keep."""
    groups_df = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", "kept", "group_size"
    )


def source_mixture(
    spark: SparkSession, data_dir: str, exponent: float = 0.5, seed: int = 0
) -> DataFrame:
    """Interleave documents across sources, weighting each source by its size raised to `exponent`.

    Every document is returned with its slot; those after the first source is exhausted are not `selected`.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    mixed_df = mix_sources(docs, SourceWeights.tempered(docs, exponent), seed=seed)
    return mixed_df.select(
        "doc_id", "source", "weight", "block", "release", "deadline", "slot", "selected"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and report whether it passes the quality rules.

    `base_failed` flags documents that are too short or repetitive, regardless of the other rules.
    Additional abusive terms are learned from the `labels` table, if it exists.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = greatest(
        *(rule(*map(col, get_required_measures(rule))) for rule in BASE_RULES.values())
    )
    evaluated_df = RuleCascade.fit(docs, load_corpus_rules(spark, data_dir)).judge(
        docs, measures
    )
    return evaluated_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabularies: Sequence[str] = ("byte_bpe_50k.tiktoken",),
    tokenizer_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Incrementally update token totals by source, language and tokenizer from the documents table.

    The first run counts all documents. Later runs with the same `out_dir` apply only the inserts, updates
    and deletes since the previous run. A run is a no-op if its `batch_id` has already been committed.
    """
    ledger = TokenLedger(
        spark, Outputs.at(spark, out_dir, "token_totals").under("ledger").path
    )
    tokenizers = [Tokenizer.load(name, tokenizer_dir) for name in vocabularies]
    docs = read_corpus_table(spark, data_dir, "documents")
    ledger.sync(batch_id or f"snapshot-{len(ledger.batch_ids()) + 1}", tokenizers, docs)
    return ledger.totals()


def _format_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
