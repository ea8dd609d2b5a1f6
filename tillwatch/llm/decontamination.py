"""Detect and remove evaluation benchmark contamination in training documents."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from tillwatch.functions.numbers import integer_divide
from tillwatch.llm.frames import (
    ROW_KEY,
    select_fields,
    row_key,
    unique_column_name,
    text_or_empty,
    join_annotations,
    with_derived_columns,
)
from tillwatch.llm.postings import PostingsIndex
from tillwatch.llm.words import PUNCTUATION_SPLIT_TABLE, TokenizedTexts, map_texts
from tillwatch.operators.ordering import BlockedWindow
from tillwatch.sources.workspace import materialise

# Bytes of benchmark text per broadcast. The index is about eight times this size.
BLOCK_BYTES = 16 * 2**20

_HITS_SCHEMA = "struct<runs array<array<bigint>>, items array<string>>"
_SCAN_SCHEMA = (
    "n_words bigint, n_hit bigint, runs array<array<bigint>>, items array<string>, "
    "spans array<struct<start bigint, end bigint>>, rest binary"
)
_SCAN_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "runs": pa.list_(pa.list_(pa.int64())),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "rest": pa.binary(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with a benchmark of `item_id` and `text`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Any `window`
    consecutive words of an item form an n-gram; a shorter item forms a single n-gram. A document word
    is a hit if it falls inside a matching n-gram. The added columns are `n_words`, `n_hit`,
    `contaminated`, `items` (matched item ids as sorted strings), `spans` (code point ranges of the
    hits, end exclusive) and `clean_text` (the text with those spans removed).

    The n-grams are broadcast as a hash set and every hash match is verified word by word, in one
    pass without a shuffle. A benchmark larger than `block_bytes` is split into blocks, with one pass each.

    Null and empty texts have no words, in both documents and items; `clean_text` preserves nulls. An item
    with a null id produces hits but is omitted from `items`. Document ids may be null or duplicated.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = _split_benchmark(benchmark, block_bytes)
    prior_hits_col = unique_column_name(docs, "known")
    prior_hits = None
    for block in blocks[:-1]:
        scanned = docs.select(row_key(), _scan(block, window, lit(None)).alias("scan"))
        hits = (
            scanned.filter("scan.n_hit > 0")
            .select(ROW_KEY, "scan.runs", "scan.items")
            .dropDuplicates([ROW_KEY])
        )
        prior_hits = materialise(
            hits if prior_hits is None else _combine_hits(prior_hits.union(hits))
        )
    if prior_hits is None:
        docs = docs.withColumn(prior_hits_col, lit(None))
    else:
        docs = join_annotations(
            docs, prior_hits, lambda annotation: {prior_hits_col: annotation}
        )

    def build_output_columns(scan: Column) -> dict[str, Column]:
        return {
            **select_fields("n_words", "n_hit", "items", "spans")(scan),
            "contaminated": scan["n_hit"] > 0,
            "clean_text": coalesce(scan["rest"].cast("string"), "text"),
        }

    return with_derived_columns(
        docs, _scan(blocks[-1], window, col(prior_hits_col)), build_output_columns
    ).drop(prior_hits_col)


class _WindowIndex(NamedTuple):
    """Hash index of benchmark n-grams. N-gram `i` is `plain[starts[i]:ends[i]]`, from item `item_ids[item[i]]`."""

    lengths: list[int]
    postings: tuple[np.ndarray, ...]
    plain: bytes
    starts: np.ndarray
    ends: np.ndarray
    item: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: Sequence[Row], window: int) -> Self:
        words = TokenizedTexts(
            [bytes(item.text) for item in items], PUNCTUATION_SPLIT_TABLE
        )
        ngram_length = np.minimum(words.counts, window)[words.text_of]
        lengths = np.unique(ngram_length).tolist()
        hashes = np.zeros(len(ngram_length), np.uint64)
        is_ngram_start = np.zeros(len(ngram_length), bool)
        for length in lengths:
            first_words, ngram_hashes = words.windows(length)
            has_length = ngram_length[first_words] == length
            hashes[first_words[has_length]], is_ngram_start[first_words[has_length]] = (
                ngram_hashes[has_length],
                True,
            )
        first_words = np.flatnonzero(is_ngram_start)
        starts = words.starts[first_words].astype(np.int32)
        ends = words.ends[first_words + ngram_length[first_words] - 1].astype(np.int32)
        postings = tuple(PostingsIndex.of(hashes[first_words]))
        item_ids = [item.item_id for item in items]
        return cls(
            lengths,
            postings,
            words.plain,
            starts,
            ends,
            words.text_of[first_words],
            item_ids,
        )

    def scan(self, texts: list[bytes], prior_hits: list[dict | None]) -> pa.Array:
        """Find the indexed n-grams in each text and summarise the matches together with `prior_hits`."""
        words = TokenizedTexts(texts, PUNCTUATION_SPLIT_TABLE)
        runs = [hits["runs"] if hits else [] for hits in prior_hits]
        item_id_sets = [
            {frozenset(hits["items"])} if hits else set() for hits in prior_hits
        ]
        for text_index, start, end, item_ids in self._occurrences(words):
            runs[text_index].append([start, end])
            item_id_sets[text_index].add(item_ids)
        summaries = [
            _summarise_contamination(
                words, i, text, _merge_runs(runs[i]), item_id_sets[i]
            )
            for i, text in enumerate(texts)
        ]
        return pa.array(summaries, _SCAN_ARROW_TYPE)

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        postings = PostingsIndex(*self.postings)
        item_ids_by_ngram = {}
        for length in self.lengths:
            first_words, hashes = words.windows(length)
            matched, starts, n_entries = postings.runs(hashes)
            for first_word, start, count in zip(
                first_words[matched].tolist(),
                starts.tolist(),
                n_entries.tolist(),
                strict=True,
            ):
                tokens = words.spelt(first_word, first_word + length)
                ngram = b" ".join(tokens)
                if ngram not in item_ids_by_ngram:
                    item_ids_by_ngram[ngram] = frozenset(
                        self.item_ids[self.item[entry]]
                        for entry in postings.entries[start : start + count]
                        if self.plain[self.starts[entry] : self.ends[entry]].split()
                        == tokens
                    )
                if item_ids_by_ngram[ngram]:
                    text_index = int(words.text_of[first_word])
                    word_offset = first_word - int(words.bounds[text_index])
                    yield text_index, word_offset, word_offset + length, item_ids_by_ngram[
                        ngram
                    ]


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more blocks, each of at most `block_bytes` plus one item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    item_bytes = F.length("text") + coalesce(octet_length("item_id"), lit(0)) + 64
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        return [items]
    items = materialise(
        items.distinct().withColumn("place", monotonically_increasing_id())
    )
    with_offsets = BlockedWindow.plan(items, [], "place").running(
        items, preceding={"before": item_bytes}
    )
    with_blocks = materialise(
        with_offsets.select(
            "item_id", "text", integer_divide(col("before"), block_bytes).alias("block")
        )
    )
    return [
        with_blocks.filter(col("block") == block)
        for (block,) in with_blocks.select("block").distinct().collect()
    ]


def _scan(block: DataFrame, window: int, prior_hits: Column) -> Column:
    # Broadcast a plain tuple of arrays so that executors without this package can unpickle it.
    broadcast_index = block.sparkSession.sparkContext.broadcast(
        tuple(_WindowIndex.of(block.collect(), window))
    )
    return map_texts(
        lambda *batch: _WindowIndex(*broadcast_index.value).scan(*batch),
        _SCAN_SCHEMA,
        text_or_empty(),
        prior_hits.cast(_HITS_SCHEMA),
    )


def _combine_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy(ROW_KEY).agg(
        *(flatten(collect_list(name)).alias(name) for name in ("runs", "items"))
    )


def _merge_runs(runs: list[list[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent word intervals."""
    merged = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _summarise_contamination(
    words: TokenizedTexts,
    text_index: int,
    text: bytes,
    runs: list[list[int]],
    item_id_sets: set[frozenset],
) -> tuple:
    if not runs:
        return words.counts[text_index], 0, [], [], [], None
    first_word = words.bounds[text_index]
    text_start = words.text_starts[text_index]
    spans = []
    clean_segments = []
    byte_offset = 0
    char_offset = 0
    for start, end in runs:
        start_byte = words.starts[first_word + start] - text_start
        end_byte = words.ends[first_word + end - 1] - text_start
        clean_segments.append(text[byte_offset:start_byte])
        start_char = char_offset + len(clean_segments[-1].decode(errors="replace"))
        byte_offset = end_byte
        char_offset = start_char + len(
            text[start_byte:end_byte].decode(errors="replace")
        )
        spans.append((start_char, char_offset))
    item_ids = sorted(frozenset().union(*item_id_sets) - {None})
    n_hit = sum(end - start for start, end in runs)
    return (
        words.counts[text_index],
        n_hit,
        runs,
        item_ids,
        spans,
        b"".join([*clean_segments, text[byte_offset:]]),
    )
