"""Line-level deduplication of boilerplate shared across documents, such as menus and footers."""

import hashlib
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tillwatch.llm.bloom import MAX_BROADCAST_BYTES, DuplicateBloomFilter
from tillwatch.llm.frames import (
    ROW_KEY,
    let,
    row_key,
    row_salt,
    text_or_empty,
    join_annotations,
)
from tillwatch.llm.words import map_texts
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.workspace import materialise

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Per-document overhead of broadcasting the dropped line numbers, on top of four bytes per line.
_ANNOTATION_BYTES = 160


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    keep: Literal["first", "last"] = "first",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove repeated lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least `min_chars` code points and occurs in at least `min_docs` documents,
    its lines are kept only in the document with the lowest (`first`) or highest (`last`) `doc_id`.

    Bloom filters prune lines that occur only once. The remaining candidates are grouped by the SHA-256 of
    their key to get exact document counts and select the document that keeps them. Dropped line numbers are
    broadcast if they fit in `max_broadcast_bytes`, which avoids shuffling text; otherwise a regular join is used.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same ID count as one
    document. Rows with a null ID are never counted or selected to keep a line, but are still deduplicated.
    """
    if min_docs < 2:
        raise ValueError("a line repeats only if at least 2 documents hold it")
    digests = map_texts(
        partial(_line_digests, min_chars),
        "array<struct<line int, digest binary>>",
        text_or_empty(),
    )
    doc_digests_df = docs.select("doc_id", row_key(), digests.alias("lines"))
    lines_df = materialise(doc_digests_df.select("doc_id", ROW_KEY, inline("lines")))
    candidates_df = DuplicateBloomFilter.sized_for(lines_df).suspects(
        lines_df, xxhash64("digest"), max_broadcast_bytes
    )
    candidates_df = materialise(candidates_df.withColumn("scatter", row_salt()))
    duplicates_df = (
        candidates_df.groupBy("digest")
        .agg(
            count_distinct("doc_id").alias("n_docs"),
            _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        .filter(col("n_docs") >= min_docs)
    )
    dropped_df = materialise(
        lookup_join(candidates_df, duplicates_df, ["digest"], "scatter", "inner")
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(ROW_KEY)
        .agg(collect_set("line").alias("lines"))
    )
    if (
        dropped_df.agg(
            F.sum(_ANNOTATION_BYTES + 4 * size("lines").cast("long"))
        ).first()[0]
        or 0
    ) <= max_broadcast_bytes:
        dropped_df = broadcast(dropped_df)
    return join_annotations(
        docs,
        dropped_df,
        lambda annotation: _build_deduplicated_columns(annotation["lines"]),
    )


def _line_digests(min_chars: int, texts: list[bytes]) -> pa.Array:
    def meets_min_length(key: bytes) -> bool:
        return (
            len(key) >= 4 * min_chars
            or len(key.translate(None, _CONTINUATION_BYTES)) >= min_chars
        )

    digests = [
        [
            (line_number, hashlib.sha256(key).digest())
            for line_number, line in enumerate(text.lower().split(b"\n"))
            if meets_min_length(key := line.strip())
        ]
        for text in texts
    ]
    return pa.array(
        digests, pa.list_(pa.struct({"line": pa.int32(), "digest": pa.binary()}))
    )


def _build_deduplicated_columns(dropped_indices: Column) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    lines = split(text_or_empty(), "\n")
    return {
        "text": when(dropped_indices.isNull(), col("text")).otherwise(
            let(lines, rebuild_text)
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(dropped_indices), lit(0)).cast("long"),
    }
