"""Vectorised word splitting and hashing for batches of texts, run on executors without a Python object per word."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

SPACE = 0x20

# Translation tables that lower-case A-Z and map every separator to a space. Bytes above 127 are never separators.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

# Texts are processed in slices of about this size to bound task memory and make good use of the CPU cache.
SLICE_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words of a batch of texts as one flat sequence. Text `i` spans word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.plain = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.plain, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Words up to `_LONG_WORD_BYTES` are hashed in vectorised 8-byte chunks."""
        uint64_view = np.ndarray(len(self.plain) - 7, "<u8", self.plain, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        spans = zip(
            self.starts[pending].tolist(), self.ends[pending].tolist(), strict=True
        )
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.plain[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes ^ lengths.astype(np.uint64)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and hash of every n-gram of `length` words that lies within a single text."""
        n_windows = max(len(self.starts) - length + 1, 0)
        hashes = self.hashes[:n_windows].copy()
        for offset in range(1, length):
            hashes *= _GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + n_windows]
        start_indices = np.flatnonzero(
            self.text_of[:n_windows] == self.text_of[length - 1 :]
        )
        return start_indices, hashes[start_indices]

    def spelt(self, start: int, end: int) -> list[bytes]:
        """Return the normalised words from index `start` (inclusive) to `end` (exclusive)."""
        return (
            self.plain[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices, each totalling at most `target_size` plus one item."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    batch_fn: Callable[..., pa.Array], data_type: str, text: Column, *other_cols: Column
) -> Column:
    """Apply `batch_fn` as an Arrow UDF, passing it a list of UTF-8 texts and a list of values for each other column."""

    @arrow_udf(data_type)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(columns[0]).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays(
            [
                batch_fn(*(column[row_slice].to_pylist() for column in columns))
                for row_slice in slices
            ]
        )

    # The UDF is deterministic. The flag stops Catalyst from inlining it into a later filter and evaluating it twice.
    return apply_in_slices.asNondeterministic()(
        coalesce(text, lit("")).cast("binary"), *other_cols
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return map_texts(
        lambda texts: pa.array(TokenizedTexts(texts, WHITESPACE_SPLIT_TABLE).counts),
        "bigint",
        text,
    )
