"""Token totals by source, language and tokenizer version, maintained incrementally from signed entries.

An insert appends an entry with the document's counts. A delete appends a retraction that negates its current
entry, and an update appends both. Each batch adds the sum of its entries to the previous totals, so only new
texts are tokenised. A batch is one directory, published by a commit marker. Commits are atomic and
idempotent: a batch id that is already committed is ignored. Assumes a single writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from tillwatch.llm.frames import text_or_empty
from tillwatch.llm.tokenizer import Tokenizer
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.sources.records import create_small_df
from tillwatch.sources.store import Version, VersionLog
from tillwatch.sources.workspace import materialise, scratch_scope

GROUP_COLUMNS = ("source", "lang", "tokenizer")
COUNT_COLUMNS = ("n_docs", "n_bytes", "n_tokens")

# Broadcast up to this many changed ids (8 bytes each). Larger sets use a regular join.
MAX_BROADCAST_IDS = 1_000_000

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"
_ENTRY_SCHEMA = f"doc bigint, fingerprint bigint, {_TOTALS_SCHEMA}"
_ENTRY_KEY = ("doc", "fingerprint", *GROUP_COLUMNS)


@dataclass(frozen=True)
class TokenLedger:
    """A token ledger stored at `path`, for documents with `doc_id`, `text`, `source` and `lang`.

    Every `fold_every` batches the entries are also compacted into a snapshot, which bounds the number of
    directories a batch reads. Null text has no tokens, and a null source or language forms its own group.
    Rows that share an id (including null) are all counted, and are updated or deleted together. A group
    is dropped from the totals when its last document is removed; an empty batch leaves them unchanged.
    """

    spark: SparkSession
    path: str
    fold_every: int = 32

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [version.kind for version in self._versions.finished()]

    def totals(self) -> DataFrame:
        """Return `n_docs`, `n_bytes` and `n_tokens` for each `source`, `lang` and `tokenizer`."""
        return self._read(
            [f"{version.folder}/totals" for version in self._versions.finished()[-1:]],
            _TOTALS_SCHEMA,
        )

    def commit(
        self,
        batch_id: str,
        tokenizers: Sequence[Tokenizer],
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply `upserts` and remove the ids in `deletes`. Return False if the batch was already committed.

        An id's existing entries are retracted for all tokenizers, so pass every tokenizer whose totals must
        stay complete. Deleting an unknown id is a no-op, and an id in both inputs keeps its upserted rows.
        """
        if self._has(batch_id):
            return False
        id_dfs = [df.select(_doc_key()) for df in (upserts, deletes) if df is not None]
        changed_ids_df = reduce(DataFrame.union, id_dfs, self._read([], "doc bigint"))
        entry_dfs = [
            self._retracted(broadcast_if_small(changed_ids_df, MAX_BROADCAST_IDS))
        ]
        if upserts is not None:
            entry_dfs += [
                _build_ledger_entries(upserts, tokenizer)
                for tokenizer in _deduplicate_tokenizers(tokenizers)
            ]
        self._store(batch_id, entry_dfs)
        return True

    def sync(
        self, batch_id: str, tokenizers: Sequence[Tokenizer], docs: DataFrame
    ) -> bool:
        """Commit the inserts, updates and deletes needed for these tokenizers' totals to match `docs`.

        Changes are detected by comparing fingerprints, so unchanged documents are not tokenised again.
        """
        if self._has(batch_id):
            return False
        entry_dfs = []
        with scratch_scope(self.spark):
            for tokenizer in _deduplicate_tokenizers(tokenizers):
                matches_tokenizer = col("tokenizer") == tokenizer.version
                if self.totals().filter(matches_tokenizer).isEmpty():
                    entry_dfs.append(_build_ledger_entries(docs, tokenizer))
                    continue
                incoming_df = docs.select(
                    _doc_key(), _fingerprint(), lit(-1).alias("n_docs")
                )
                combined_df = (
                    self._entries()
                    .filter(matches_tokenizer)
                    .select(incoming_df.columns)
                    .union(incoming_df)
                )
                diff_df = (
                    combined_df.groupBy("doc", "fingerprint")
                    .agg(F.sum("n_docs").alias("net"))
                    .filter("net != 0")
                )
                changed_ids_df = broadcast_if_small(
                    materialise(diff_df.select("doc")), MAX_BROADCAST_IDS
                )
                upserts_df = docs.select(
                    "doc_id", "text", "source", "lang", _doc_key()
                ).join(changed_ids_df, "doc", "left_semi")
                entry_dfs += [
                    self._retracted(changed_ids_df).filter(matches_tokenizer),
                    _build_ledger_entries(upserts_df, tokenizer),
                ]
            self._store(batch_id, entry_dfs)
        return True

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, self.path)

    def _has(self, batch_id: str) -> bool:
        if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
            raise ValueError(
                "a batch id consists of letters, digits, dots, dashes and underscores"
            )
        return batch_id in self.batch_ids()

    def _entries(self) -> DataFrame:
        """Read the latest snapshot and all later batches, whose entries sum to each document's current counts."""
        return self._read(self._entry_folders(self._versions.finished()), _ENTRY_SCHEMA)

    def _entry_folders(self, versions: list[Version]) -> list[str]:
        folders = []
        for version in reversed(versions):
            if self._versions.note(version) == "folded":
                return [*folders, f"{version.folder}/standing"]
            folders.append(f"{version.folder}/entries")
        return folders

    def _retracted(self, changed_ids_df: DataFrame) -> DataFrame:
        current_df = _aggregate_net_counts(
            self._entries().join(changed_ids_df, "doc", "left_semi"), _ENTRY_KEY
        )
        return current_df.withColumns({name: -col(name) for name in COUNT_COLUMNS})

    def _store(self, batch_id: str, entry_dfs: list[DataFrame]) -> None:
        previous_folders = self._entry_folders(self._versions.finished())
        previous_totals_df = self.totals()
        should_compact = len(previous_folders) >= self.fold_every
        with self._versions.write(
            batch_id, note="folded" if should_compact else ""
        ) as folder:
            reduce(
                DataFrame.unionByName, entry_dfs, self._read([], _ENTRY_SCHEMA)
            ).write.parquet(f"{folder}/entries")
            batch_df = self._read([f"{folder}/entries"], _ENTRY_SCHEMA)
            _aggregate_net_counts(
                previous_totals_df.union(batch_df.select(previous_totals_df.columns)),
                GROUP_COLUMNS,
            ).write.parquet(f"{folder}/totals")
            if should_compact:
                _aggregate_net_counts(
                    self._read(previous_folders, _ENTRY_SCHEMA).union(batch_df),
                    _ENTRY_KEY,
                ).write.parquet(f"{folder}/standing")

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_df(self.spark, [], schema)
        )


def _build_ledger_entries(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    return docs.select(
        _doc_key(),
        _fingerprint(),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(tokenizer.version).alias("tokenizer"),
        lit(1).cast("long").alias("n_docs"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        tokenizer.count(docs.sparkSession, text_or_empty()).alias("n_tokens"),
    )


def _aggregate_net_counts(entries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        entries_df.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        .filter("n_docs != 0")
    )


def _deduplicate_tokenizers(tokenizers: Sequence[Tokenizer]) -> list[Tokenizer]:
    return list(dict.fromkeys(tokenizers))


def _doc_key() -> Column:
    """Return a non-null surrogate key for `doc_id`. Distinct ids never collide."""
    return xxhash64(col("doc_id").cast("long")).alias("doc")


def _fingerprint() -> Column:
    return xxhash64(text_or_empty(), xxhash64("source"), xxhash64("lang")).alias(
        "fingerprint"
    )
